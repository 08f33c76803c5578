"""Sources are rejected before any work when a declared column is missing or mistyped."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dosewatch.sources.files import SourceSchemaError, check_schema, read_source, scan_sources
from dosewatch.sources.schemas import SOURCE_SCHEMAS


def test_declared_schemas_read(spark):
    s = scan_sources(spark, data_dir("sf0.001"))
    for name, schema in SOURCE_SCHEMAS.items():
        assert getattr(s, name).schema == schema


def test_missing_column_rejected(spark):
    df = read_source(spark, data_dir("sf0.001"), "med_orders").drop("display_line")
    with pytest.raises(SourceSchemaError, match="display_line"):
        check_schema(df, SOURCE_SCHEMAS["med_orders"], "med_orders")


def test_mistyped_column_rejected(spark):
    df = read_source(spark, data_dir("sf0.001"), "spells").withColumn("age", F.col("age").cast("string"))
    with pytest.raises(SourceSchemaError, match="age"):
        check_schema(df, SOURCE_SCHEMAS["spells"], "spells")
