"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code has one bit per dimension, its sign.  Codes are cut into parts,
so long that a handful of them share a part's value, and indexed by each part.
All values within r bits of each part of a query are looked up, and r grows.  Of
m parts, numbered from 0, two codes that differ in d bits or fewer have one, p, in
which they differ in r bits with m r + p <= d, or there would be more than d in
all.  So a search ends when no such r and p are left for the k-th distance found.

Null vectors are neither found nor searched for; null dimensions count as zero.
Ties go to the smallest id, and a query finds itself.  Of equal codes only the k
smallest ids can be results, so only these are indexed, and queries with equal
codes are searched for once.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.llm.common import staged

#: Longest part, in bits: its values are integers.
LONGEST_PART = 30
#: Codes that share a part's value, on average: to look a value up costs as much
#: as to compare several codes.
SHARING = 8


def part_bits(codes: int, dimensions: int) -> int:
    """Bits of each part when ``codes`` of them are indexed."""
    parts = max(round(dimensions / log2(codes / SHARING + 2)), -(-dimensions // LONGEST_PART), 1)
    return -(-dimensions // parts)


def sign_parts(vector: Column, dimensions: int, width: int) -> Column:
    """The code of ``vector`` as one integer for each ``width`` bits."""
    bits = [F.when(F.get(vector, F.lit(i)) > 0, 1 << i % width).otherwise(0) for i in range(dimensions)]
    return F.array(*[sum(bits[i + 1:i + width], bits[i]) for i in range(0, dimensions, width)])


def _flips(width: int, radius: int) -> Column:
    """Every number with ``radius`` of ``width`` bits set, as one constant."""
    masks = (sum(1 << b for b in bits) for bits in combinations(range(width), radius))
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<int>")


def nearest_codes(vectors: DataFrame, queries: DataFrame, dimensions: int, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``distance`` in bits of the
    ``k`` nearest ``vectors`` of each of ``queries`` (both ``id``, ``vector``)."""
    width = part_bits(vectors.count(), dimensions)
    parts = -(-dimensions // width)
    coded, asked = [x.where("vector is not null").select("id", sign_parts(F.col("vector"), dimensions, width).alias("code"))
                    for x in (vectors, queries)]
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = staged(coded.withColumn("place", place).where(F.col("place") <= k)
                   .select("id", "code", F.posexplode("code").alias("part", "value")), "code-index")
    asked = staged(asked.select(F.col("id").alias("query_id"), F.col("code").alias("wanted")), "code-queries")
    full = min(k, index.where("part = 0").count())

    apart = [F.bit_count(F.get("code", F.lit(p)).bitwiseXOR(F.get("wanted", F.lit(p)))) for p in range(parts)]
    distance = sum(apart[1:], apart[0])
    rank = F.row_number().over(Window.partitionBy("wanted").orderBy("distance", "id"))
    waiting, top = asked.select("wanted", F.lit(dimensions).alias("farthest")).distinct(), None
    for radius in range(width + 1):
        probes = (waiting.select("wanted", "farthest", F.posexplode("wanted").alias("part", "own"))
                  .where(F.col("part") + parts * radius <= F.col("farthest"))
                  .withColumn("flip", F.explode(_flips(width, radius)))
                  .select("wanted", "farthest", "part", F.col("own").bitwiseXOR(F.col("flip")).alias("value")))
        # A code counts in the first of its nearest parts alone, so once in all
        # rounds, and only if it isn't farther than the k-th found so far.
        here = ((probes["part"] == index["part"]) & (probes["value"] == index["value"]) & (distance <= F.col("farthest"))
                & (F.array_min(F.array(*apart)) == radius) & (F.array_position(F.array(*apart), radius) == probes["part"] + 1))
        # Spark can't foresee how many probes there are, so it mustn't broadcast them.
        found = probes.join(index.hint("merge"), here).select("wanted", "id", distance.alias("distance"))
        found = found if top is None else found.unionByName(top.drop("rank"))
        top = staged(found.withColumn("rank", rank).where(F.col("rank") <= k), "nearest")
        farthest = top.where(F.col("rank") == full).select("wanted", F.col("distance").alias("kth"))
        waiting = staged(waiting.join(farthest, "wanted", "left")
                         .where(F.col("kth").isNull() | (F.col("kth") >= parts * (radius + 1)))
                         .select("wanted", F.coalesce("kth", "farthest").alias("farthest")), "code-queries")
        if waiting.isEmpty():
            break
    return asked.join(top, "wanted").select("query_id", "rank", "id", "distance")
