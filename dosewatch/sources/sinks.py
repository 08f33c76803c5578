"""Writing results as stored tables: whole, or by calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewatch.storage import PartTable, store_path


def replace_table(
    spark: SparkSession, df: DataFrame, job: str, location: str, store: str | None = None
) -> DataFrame:
    """Write ``df`` as the job's table, replacing the earlier version whole,
    and return the table as read back (which also cuts the lineage)."""
    table = PartTable(spark, store or store_path(spark, job, location))
    table.replace(df)
    return table.read(df.schema)


def month_key(column: str = "month") -> Column:
    """A month as ``YYYY-MM`` text, independent of time zones."""
    return F.date_format(column, "yyyy-MM")


def replace_months(table: PartTable, df: DataFrame, months: list[str], mark: str | None = None) -> None:
    """Replace the listed months (``YYYY-MM``) of a table kept by month with the
    rows of ``df``; other months stay as stored."""
    table.replace(df, month_key(), months, mark)
