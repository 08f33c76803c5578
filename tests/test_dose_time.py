"""Reading dose times out of order display lines.  The lines are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dosewatch.functions.times import clock_hours, dose_time

LINES = [
    ("5,000 units, SC, start 03/Mar/23 23:16:00", dt.datetime(2023, 3, 3, 23, 16), dt.datetime(2023, 3, 3, 23, 16)),
    ("start 03/mar/98 10:00:00  5,000 units", dt.datetime(1998, 3, 3, 10, 0), dt.datetime(1998, 3, 3, 10, 0)),
    ("start 03/Mar/49 10:00:00", dt.datetime(2049, 3, 3, 10, 0), dt.datetime(2049, 3, 3, 10, 0)),
    ("start 03/Mar/50 10:00:00", dt.datetime(1950, 3, 3, 10, 0), dt.datetime(1950, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00 GMT", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00 BST", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00.5", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start:03/Mar/23 10:00:00\t", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00\n", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00 \n", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00\r\n", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00 x", None, dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00  x", dt.datetime(2023, 3, 3, 10, 0), dt.datetime(2023, 3, 3, 10, 0)),
    ("start 03/Mar/23 10:00:00 ", dt.datetime(2023, 3, 3, 10, 0), dt.datetime(2023, 3, 3, 10, 0)),
    ("start 31/Feb/99 10:00:00", None, None),
    ("start 03/Mar/23 24:00:00", None, None),
    ("start 03/Mar/23 23:00:60", None, None),
    ("start 03/Mzr/23 10:00:00, then 04/Mar/23 10:00:00", None, None),
    ("start 3/Mar/23 10:00:00", None, None),
    ("first dose 2023-06-01 18:00", None, None),
    ("as directed", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("line,strict,lax", LINES)
def test_dose_time(spark, line, strict, lax):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(dose_time("line", True).alias("s"), dose_time("line", False).alias("l")).first()
    assert row.s == strict and row.l == lax


@pytest.mark.parametrize(
    "start,end,hours",
    [
        ("2025-06-10 08:59:00", "2025-06-10 23:00:00", 15),
        ("2025-06-10 08:00:00", "2025-06-10 22:59:59", 14),
        ("2025-06-10 08:00:00", "2025-06-10 07:59:00", -1),
        ("2025-03-30 00:30:00", "2025-03-30 03:10:00", 3),
        ("2024-12-31 23:59:59", "2025-01-01 00:00:00", 1),
    ],
)
def test_clock_hours(spark, start, end, hours):
    df = spark.createDataFrame([(start, end)], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(clock_hours("a", "b")).first()[0] == hours
