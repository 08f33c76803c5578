"""Where jobs keep the tables they own.

Stored tables live under the session's checkpoint folder, which a cluster
points at shared storage (``spark.checkpoint.dir``), in a folder per job and
per input location, so two extracts never mix.  Spark reads and writes all of
them, so they can lie on local disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StorageNotConfigured(RuntimeError):
    """The session names no shared checkpoint folder for stored tables."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfigured("set spark.checkpoint.dir to a shared folder before running stored jobs")
    return root.rstrip("/")


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read back,
    so that steps which read it several times compute it once."""
    path = f"{checkpoint_root(df.sparkSession)}/dosewatch/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_path(spark: SparkSession, job: str, location: str, rules: object = None) -> str:
    """The folder a job keeps its table in, for input read from ``location``.

    The library version and the ``rules`` applied are part of the name, so
    tables written under other rules are never read or extended."""
    from dosewatch import __version__

    tag = hashlib.sha1(f"{location.rstrip('/')}|{__version__}|{rules!r}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/dosewatch/{job}/{tag}"


#: Parts that a table kept by key has; a batch rewrites only those it touches.
BUCKETS = 64
WHOLE = "all"

_PUBLISHED = "part string, run string, turn long, mark string"


def bucket(keys: list[str]) -> Column:
    """The part that a key belongs to in a table kept by key."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string")


def _read_if_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class PartTable:
    """A table that is replaced part by part: by months, by buckets of a key, or whole.

    It is two Parquet tables that are only ever added to.  ``rows`` is partitioned
    by part and by the run that wrote it.  ``published`` says, once a run's rows are
    all written, which parts they replace.  Readers take each part from the run that
    published it last, so a run that stops midway changes nothing, and one that is
    repeated replaces its own rows.  Each publication may carry a ``mark`` of how far
    the job has come.  One job at a time may write a table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _published(self) -> DataFrame:
        return _read_if_stored(self.spark, f"{self.path}/published", _PUBLISHED)

    def mark(self) -> str | None:
        """The latest mark, NULL if there is none yet."""
        return self._published().agg(F.max_by("mark", F.when(F.col("mark").isNotNull(), F.col("turn")))).first()[0]

    def parts(self) -> dict[str, str]:
        """Each published part and the run that holds its rows."""
        latest = self._published().filter(F.col("part").isNotNull()).groupBy("part").agg(F.max_by("run", "turn"))
        return dict(map(tuple, latest.collect()))  # a row per part

    def replace(self, df: DataFrame, part: str | Column = WHOLE, parts: list[str] | None = None,
                mark: str | None = None, gather: bool = True) -> None:
        """Replace the listed ``parts`` by the rows of ``df``, which ``part`` deals to
        them; a part without rows becomes empty.  Without ``parts``, ``df`` is the
        whole table.

        Rows of a part are gathered first, so that many parts don't make many small
        files.  A single part, or a few without ``gather``, is written from where its
        rows are."""
        run = uuid.uuid4().hex
        parts = [WHOLE] if parts is None else parts
        if parts:
            dealt = df.withColumns({"part": F.lit(part) if isinstance(part, str) else part, "run": F.lit(run)})
            if gather and not isinstance(part, str):
                dealt = dealt.hint("rebalance", F.col("part"))
            dealt.write.partitionBy("part", "run").mode("append").parquet(f"{self.path}/rows")
        self._publish([(p, run) for p in parts] or [(None, run)], mark)

    def set_mark(self, mark: str) -> None:
        """Note how far the job has come when it had nothing to write."""
        self._publish([(None, None)], mark)

    def _publish(self, parts: list[tuple[str | None, str | None]], mark: str | None) -> None:
        turn = (self._published().agg(F.max("turn")).first()[0] or 0) + 1
        rows = [(part, run, turn, mark) for part, run in parts]
        self.spark.createDataFrame(rows, _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.path}/published")

    def read(self, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
        """The table as last published, or only some of its ``parts``."""
        held = {p: run for p, run in self.parts().items() if parts is None or p in parts}
        stored = T.StructType([*schema.fields, T.StructField("part", T.StringType()), T.StructField("run", T.StringType())])
        rows = _read_if_stored(self.spark, f"{self.path}/rows", stored)
        current = F.concat_ws("/", "part", "run").isin([f"{p}/{run}" for p, run in held.items()])
        return rows.filter(current).select(*schema.fieldNames())
