"""Exact removal of repeated texts, safe against texts with very many copies.

Texts are compared by the SHA-256 of their form with every run of ASCII white
space replaced by one space; null counts as empty.  A Misra-Gries sketch names
the digests that may be frequent.  Their groups are counted exactly, and the
bounded list of results is broadcast, so rows of frequent texts are settled
where they are read.  The rows of all other texts meet in an ordinary shuffle,
where no group can be large.

The row with the smallest ``doc_id`` of each group stays.  Rows that repeat a
``doc_id`` count as further copies and share its decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.llm.common import staged

#: Counters of the sketch: any digest held by more than about 1/300 of the rows is found.
TRACKED = 1024
#: Digests settled by broadcast, at most.
FREQUENT = 512


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``digest`` of the normalised text, one row per document."""
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", F.sha2(normal.cast("binary"), 256).alias("digest"))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Digests that may be frequent, from Misra-Gries sketches merged in two steps."""
    sketch = f"approx_top_k_accumulate(digest, {TRACKED})"
    # The second step has a key, always 0, since sketches of partitions without
    # rows can't be combined.
    merged = (digests.groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("part")).agg(F.expr(sketch).alias("sketch"))
              .groupBy((F.col("part") * 0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")))
    return merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {FREQUENT}))")).select(F.col("item").alias("digest"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id with
    an equal text), ``group_size``, ``kept`` and ``text_sha256``."""
    digests = staged(text_digests(docs), "text-digests")
    group = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = staged(digests.join(F.broadcast(frequent_digests(digests)), "digest", "left_semi")
                     .groupBy("digest").agg(*group), "frequent-texts")
    settled = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = (digests.join(F.broadcast(winners), "digest", "left_anti")
              .withColumns({"keep_id": F.min("doc_id").over(same), "group_size": F.count("*").over(same)}))
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier document has."""
    dropped = copy_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
