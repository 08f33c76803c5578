"""A Spark session configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time, splits skewed joins, and zoneless times stay
# zoneless.  Scan splits and shuffle partitions aim at 256 MB tasks; set
# ``spark.sql.shuffle.partitions`` to about the shuffled bytes / 256 MB for
# the largest job (adaptive execution merges the small ones).  Streaming
# state lives in RocksDB, since no lateness limit ever lets it shrink.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "dosewatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
