"""Reading the five source relations from the hospital's SQL database.

Each relation is read in parallel ranges of a numeric or time column, with
the declared column types passed to the reader, then checked like a file
source.  Which column splits a relation well depends on the database; the
defaults use ids and admission times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewatch.sources.files import Sources, check_schema
from dosewatch.sources.schemas import SOURCE_SCHEMAS

# Column each relation is split on, and how many ranges to read at once.
DEFAULT_SPLITS: dict[str, str] = {
    "spells": "admitted_at",
    "patients": "born_at",
    "ward_stays": "spell_id",
    "form_answers": "answer_id",
    "med_orders": "order_id",
}


def _custom_schema(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in SOURCE_SCHEMAS[name].fields)


def scan_database(
    spark: SparkSession,
    url: str,
    name: str,
    table: str,
    split_column: str | None = None,
    bounds: tuple | None = None,
    partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read relation ``name`` from ``table`` at the JDBC ``url``.

    With ``bounds`` (lowest, highest value of ``split_column``) the read
    runs as ``partitions`` parallel range queries; without them it is one
    query.  Rows outside the bounds are still read, by the first and last
    ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("customSchema", _custom_schema(name)).option("fetchsize", "10000")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    column = split_column or DEFAULT_SPLITS[name]
    if bounds is not None:
        low, high = bounds
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(low))
            .option("upperBound", str(high))
            .option("numPartitions", str(partitions))
        )
    return check_schema(reader.load(), SOURCE_SCHEMAS[name], name)


def scan_database_sources(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    bounds: dict[str, tuple] | None = None,
    partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> Sources:
    """All five relations from the database; ``tables`` maps each relation to
    its table name there."""
    bounds = bounds or {}
    return Sources(**{
        name: scan_database(spark, url, name, tables[name], bounds=bounds.get(name), partitions=partitions,
                            properties=properties)
        for name in SOURCE_SCHEMAS
    })
