"""Numbering the rows of a whole table in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.storage import stored_once

# A row's id holds the number of its partition above these bits and its place in
# the partition below them.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: 1, 2, ... without gaps over the whole table, by the
    columns ``order``, ascending with NULLs first.  ``order`` should tell all rows
    apart; otherwise ties are numbered in any order.

    The rows are dealt into ranges of the order and sorted within each.  Stored
    that way, they only need the number of rows in the ranges before theirs, which
    is one small row per partition."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored_once(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_place", _PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")  # a row per partition
        .select(*df.columns, (F.col("_start") + place + 1).cast("long").alias(name))
    )
