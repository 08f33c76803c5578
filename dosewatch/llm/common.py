"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewatch.storage import checkpoint_root

#: The key and the value that this Python worker holds on to.
_held: list = []


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/dosewatch/corpus/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so that steps which read the rows several times compute
    them once and a lost executor costs no more than a reread."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from: those
    whose CRC-32 of the id, written in decimal, is divisible by five."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def remembered(key: object, build: Callable[[], object]) -> object:
    """What ``build`` gives, kept between the tasks of a Python worker until one
    asks for another ``key``.  Workers are reused from job to job, so keeping
    more would add up."""
    if not _held or _held[0] != key:
        _held.clear()
        _held.extend((key, build()))
    return _held[1]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def chosen(df: DataFrame, rows: int, *per: str) -> DataFrame:
    """Ids of at most ``rows`` documents (for each value of ``per``, if given),
    chosen by a hash of the id, so the same ones on every run.  For fitting
    models on samples of bounded size."""
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    if not per:
        return df.select("doc_id").orderBy(*order).limit(rows)
    place = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.select("doc_id", *per).withColumn("place", place).where(F.col("place") <= rows).select("doc_id")


def excerpt(text: str, chars: int, pieces: int = 20) -> Column:
    """The texts of a column, of which those over ``chars`` characters give that many
    from ``pieces`` places spread over their whole length.  For fitting models on texts
    of any length with bounded memory."""
    step = F.floor(F.length(text) / pieces).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda k: F.substr(F.col(text), k * step + 1, F.lit(chars // pieces)))
    return F.when(F.length(text) <= chars, F.col(text)).otherwise(F.array_join(parts, " "))
