"""Reading the source relations from files or catalog tables.

Every read checks the stored schema against the declared one and selects the
declared columns in declared order, so column pruning still reaches the scan
and later code can rely on names and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dosewatch.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Reject ``df`` unless it holds every declared column with its declared type.

    Names match case-insensitively, as Spark resolves them; extra columns are
    allowed and dropped.  Returns the declared columns in declared order.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for want in declared.fields:
        have = stored.get(want.name.lower())
        if have is None:
            problems.append(f"missing column {want.name!r}")
        elif have.dataType != want.dataType:
            problems.append(
                f"column {want.name!r} is {have.dataType.simpleString()}, "
                f"declared {want.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*[df[stored[f.name.lower()].name].alias(f.name) for f in declared.fields])


def read_source(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source relation ``name`` stored under ``location``.

    ``location`` is a folder holding ``<name>.parquet`` (a file or a folder of
    part files), or ``catalog:<database>`` to read ``<database>.<name>`` from
    the session catalog.
    """
    declared = (SOURCE_SCHEMAS | FEED_SCHEMAS)[name]
    if location.startswith("catalog:"):
        df = spark.table(f"{location[len('catalog:'):]}.{name}")
    else:
        df = spark.read.format(fmt).load(f"{location.rstrip('/')}/{name}.{fmt}")
    return check_schema(df, declared, name)


@dataclass(frozen=True)
class Sources:
    """The five source relations of the report, schema-checked and lazily read."""

    spells: DataFrame
    patients: DataFrame
    ward_stays: DataFrame
    form_answers: DataFrame
    med_orders: DataFrame

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Sources":
        """Wrap already loaded frames, checking each against its declared schema."""
        return cls(**{name: check_schema(df, SOURCE_SCHEMAS[name], name) for name, df in frames.items()})


def scan_sources(spark: SparkSession, location: str, fmt: str = "parquet") -> Sources:
    """Read all five source relations from ``location`` with declared schemas."""
    return Sources(**{name: read_source(spark, location, name, fmt) for name in SOURCE_SCHEMAS})
