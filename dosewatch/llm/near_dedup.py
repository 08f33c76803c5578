"""Groups of near-duplicate documents by a chosen-path set-similarity join.

A document is the set of its word shingles, and two documents are linked if the
sets' Jaccard similarity reaches a threshold.  Documents with equal sets form one
class and are represented by their smallest ``doc_id`` from then on.

Independent trees branch the classes: each node chooses one or two of the
documents' minwise tokens, by a hash of its own path, and a document goes to the
child of each token it has there.  That keeps similar pairs together at any
depth while others part.  The members of nodes that are still too large are compared
with a few of them, its hubs, and branch again, by one token a level, so that the work
stays in proportion.  Members of such a family part more often, but have more partners
to stay with.

All members of other nodes are compared by short signatures.  Links are then confirmed
on the full sets in two steps, so that a large group of copies costs no more than a
few comparisons for each member.  First each class meets the most similar one of
those with a smaller id, which joins nearly all.  What is still in different groups,
but looks similar, is compared fully: as pairs in nodes with few members, and
within the node in others, where only links that join groups are given out.

Null texts and texts without words have an empty set and are linked with nothing.
Rows that repeat a document share its component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewatch.llm.common import remembered, staged

#: Minwise tokens per document, independent trees, and levels that a node branches
#: at a time.  A pair of similarity 0.8 stays together for that many levels of a
#: tree with probability 0.64, so it escapes ten trees once in 30,000 times.
TOKENS, TREES, LEVELS = 128, 10, 3
#: Where a tree starts.
ROOT = "cast(tree as long) * 7919 + 1"
#: Nodes up to this size are compared pair by pair, up to the next one member by
#: member, and larger ones branch again.
FEW, MOST = 16, 2048
#: Members of a larger node that all its others are compared with.
HUBS = 8
#: Bits of each token that a signature keeps, and how far the similarity by signatures
#: may lie below the threshold: nearly four standard deviations.
BITS, SLACK = 2, 0.16
#: Words that a task remembers the hashes of.
MEMO_ENTRIES = 200_000

_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, TOKENS, np.uint64) << np.uint64(1) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * _MIX
        x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


class Shingler:
    """The shingle sets of texts, as sorted 64-bit hashes."""

    def __init__(self, words: int):
        self.words = words
        self._memo: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # both know ASCII only, as the definition does
        memo = self._memo
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        for w in set(words).difference(memo):
            memo[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        if not size:
            return hashes
        shingles = hashes[:len(words) - size + 1]
        for k in range(1, size):
            shingles = _mixed(shingles) + hashes[k:len(words) - size + 1 + k]
        return np.unique(_mixed(shingles + np.uint64(size)))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit token per hash function: equal with the sets' similarity as probability."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, len(shingles), 2048):
            np.minimum(least, (_FACTORS[:, None] * shingles[None, at:at + 2048]).min(1), out=least)
    return (_mixed(least) >> np.uint64(48)).astype("<u2")


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set and its tokens."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = remembered(("shingles", words), lambda: Shingler(words))
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = [shingler(t) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([minwise_tokens(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "set_digest", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_digest binary, tokens binary")


def signature(tokens: np.ndarray) -> np.ndarray:
    """The lowest BITS of each token in rows of ``tokens``, packed into bytes."""
    bits = (tokens[:, :, None] >> np.arange(BITS, dtype=np.uint16)) & 1
    return np.packbits(bits.astype(bool).transpose(0, 2, 1).reshape(len(tokens), -1), axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity that signatures point to: the share of tokens that agree,
    without those that agree by chance.  ``a`` and ``b`` hold signatures as 64-bit
    words in their last axis."""
    differ = a ^ b
    words = differ.shape[-1] // BITS
    either = differ[..., :words]
    for bit in range(1, BITS):
        either = either | differ[..., bit * words:(bit + 1) * words]
    agree = 1 - np.bitwise_count(either).sum(-1, dtype=np.int32) / TOKENS
    chance = 0.5 ** BITS
    return ((agree - chance) / (1 - chance)).astype(np.float32)


def branch(nodes: DataFrame, spread: bool) -> DataFrame:
    """The nodes that each row of ``nodes`` (``node``, ``id``, ``tokens``) reaches
    LEVELS further down, with its signature.  With ``spread``, some nodes choose two
    tokens."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "<u2").reshape(-1, TOKENS)
            signatures = pa.array([s.tobytes() for s in signature(tokens)], pa.binary())
            tokens = tokens.astype(np.uint64)
            row, node = np.arange(batch.num_rows), batch.column("node").to_numpy().view(np.uint64)
            for _ in range(LEVELS):
                # One token, or two at every fourth node: 1.25 on average, so
                # that a pair of similarity 0.8 stays together in one child.
                twice = np.flatnonzero(_mixed(node + np.uint64(7)) % np.uint64(4) == 0) if spread else []
                second = np.r_[np.zeros(len(node), np.uint64), np.ones(len(twice), np.uint64)]
                row, node = np.r_[row, row[twice]] if spread else row, np.r_[node, node[twice]] if spread else node
                choice = _mixed(node + second) % np.uint64(TOKENS)
                node = _mixed(_mixed(node) ^ (choice << np.uint64(16) | tokens[row, choice.astype(int)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), batch.column("id").take(pa.array(row)), signatures.take(pa.array(row))],
                names=["node", "id", "signature"])

    return nodes.select("node", "id", "tokens").mapInArrow(descend, "node long, id long, signature binary")


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents with these ``ids`` (``doc_id``)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = remembered(("shingles", words), lambda: Shingler(words))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingler(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())],
                names=["doc_id", "shingles"])

    # Joined alike at every size: at scale the ids are too many for a broadcast.
    return staged(docs.select("doc_id", "text").join(ids.distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(sets, "doc_id long, shingles binary"), "shingle-sets")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full ``sets`` share at least ``percent`` per cent of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return staged(pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
                  .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                  .select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long"), "confirmed-links")


def _by_node(members: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``work`` on tables that hold whole nodes of ``members``, sorted by node and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column("node").to_numpy()
            first = int(np.searchsorted(node, node[-1]))  # the last node may go on in the next batch
            if first or (waiting and waiting[-1].column("node")[0].as_py() != node[0]):
                yield from work(pa.Table.from_batches([*waiting, batch.slice(0, first)]))
                waiting = []
            waiting.append(batch.slice(first))
        if waiting:
            yield from work(pa.Table.from_batches(waiting))

    # The node's number alone deals the rows: no node holds more than MOST.
    return members.repartition("node").sortWithinPartitions("node", "id").mapInArrow(run, schema)


def _bounds(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each node's members begin and end."""
    starts = np.append(0, np.flatnonzero(np.diff(node)) + 1) if len(node) else np.zeros(0, int)
    return starts, np.append(starts[1:], len(node)) if len(node) else starts


def _large(node: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of the nodes with more than FEW members."""
    starts, ends = _bounds(node)
    large = ends - starts > FEW
    return zip(starts[large].tolist(), ends[large].tolist())


def _close_pairs(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within the other nodes, smaller place first."""
    starts, ends = _bounds(node)
    small = np.repeat(ends - starts <= FEW, ends - starts)
    pairs = [np.flatnonzero((node[step:] == node[:-step]) & small[:-step]) for step in range(1, FEW)]
    return np.concatenate(pairs), np.concatenate([at + step for step, at in enumerate(pairs, 1)])


def _words(table: pa.Table | pa.RecordBatch | dict[str, pa.Array]) -> np.ndarray:
    signatures = table["signature"].to_pylist()
    return np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1)


def nearest_before(members: DataFrame, least: float) -> DataFrame:
    """For each id (``b``) that signatures take for similar to another one in a node, the
    most similar one with a smaller id (``a``), NULL if there is only a larger one."""

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        node, ids, words = table["node"].to_numpy(), table["id"].to_numpy(), _words(table)
        a, b = _close_pairs(node)
        like = likeness(words[a], words[b])
        keep = (like >= least) & (ids[a] != ids[b])  # a path that takes a token twice repeats a member
        found, partnered = [(a[keep], b[keep], like[keep])], [a[keep]]
        for start, end in _large(node):
            for at in range(start, end, 128):
                rows = np.arange(at, min(at + 128, end))
                like = likeness(words[rows, None], words[None, start:rows[-1] + 1])
                like[ids[None, start:rows[-1] + 1] >= ids[rows, None]] = -1
                best = like.argmax(1)
                most = like[np.arange(len(rows)), best]
                keep = most >= least
                found.append((start + best[keep], rows[keep], most[keep]))
                partnered.append(start + np.flatnonzero((like >= least).any(0)))
        a, b, like = (np.concatenate(x) for x in zip(*found))
        alone = np.unique(ids[np.concatenate(partnered)])
        yield pa.RecordBatch.from_arrays([
            pa.chunked_array([ids[a], pa.nulls(len(alone), pa.int64())]).combine_chunks(), pa.array(np.append(ids[b], alone)),
            pa.array(np.append(like, np.full(len(alone), -1, np.float32)), pa.float32())], names=["a", "b", "like"])

    pairs = _by_node(members, work, "a long, b long, like float")
    return pairs.groupBy("b").agg(F.max(F.struct("like", "a")).alias("best")).select("best.a", "b")


def still_apart(members: DataFrame, least: float) -> DataFrame:
    """Pairs in different groups that signatures take for similar: as ``a`` < ``b`` in
    nodes of few members, and as the ``node`` of either in others."""

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        node, ids, group, words = *(table[c].to_numpy() for c in ("node", "id", "group")), _words(table)
        a, b = _close_pairs(node)
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        keep = likeness(words[a], words[b]) >= least
        a, b = ids[a[keep]], ids[b[keep]]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(a), pa.array(b)], names=["node", "a", "b"])
        for start, end in _large(node):
            if (group[start:end] == group[start]).all():
                continue
            near = np.zeros(end - start, bool)
            for at in range(start, end, 128):
                rows = slice(at, min(at + 128, end))
                like = likeness(words[rows, None], words[None, start:end]) >= least
                near[rows.start - start:rows.stop - start] = (like & (group[rows, None] != group[None, start:end])).any(1)
            open_ids = ids[start:end][near]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(open_ids), node[start])), pa.array(open_ids), pa.nulls(len(open_ids), pa.int64())],
                                             names=["node", "a", "b"])

    return _by_node(members, work, "node long, a long, b long")


def links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links that join the groups of ``members`` (``node``, ``id``, ``group``,
    ``shingles``) of each node, by comparing full sets."""

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node, ids, group = table["node"].to_numpy(), table["id"].to_numpy(), table["group"].to_numpy()
        found = []
        for start, end in zip(*(x.tolist() for x in _bounds(node))):
            mine, named = group[start:end].copy(), ids[start:end]
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"].slice(start, end - start)]
            sizes = np.array([len(s) for s in sets])
            shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            groups, members = np.unique(mine, return_counts=True)
            for k in np.flatnonzero(mine != groups[members.argmax()]):
                # Against all others, by looking up whose sets hold this one's shingles.
                low, high = np.searchsorted(shingles, sets[k]), np.searchsorted(shingles, sets[k], "right")
                both = np.bincount(np.concatenate([owner[i:j] for i, j in zip(low, high)]), minlength=len(sets))
                for other in np.flatnonzero(100 * both >= percent * (sizes + sizes[k] - both)):
                    if mine[other] != mine[k]:
                        found.append(sorted((int(named[k]), int(named[other]))))
                        mine[mine == mine[other]] = mine[k]
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return staged(_by_node(members, work, "a long, b long").distinct(), "links-within")


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the ``group`` of each ``id``: the smallest id that ``links`` reach."""
    return rows.join(components(links), "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")


def nearest_hub(large: DataFrame, least: float) -> DataFrame:
    """For each member of ``large`` nodes, the most similar hub of its nodes, if
    signatures say that they may be similar: ``a`` < ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, words, hubs = batch.column("id").to_numpy(), _words(batch), batch.column("hubs").flatten()
            own, other = ids[:, None], hubs.field("id").to_numpy().reshape(len(ids), -1)
            like = likeness(words[:, None], _words({"signature": hubs.field("signature")}).reshape(*other.shape, -1))
            like[own == other] = -1
            best = like.argmax(1)
            like, other = like[np.arange(len(ids)), best], other[np.arange(len(ids)), best]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(other), pa.array(like, pa.float32())],
                                             names=["id", "other", "like"]).filter(pa.array(like >= least))

    chosen = [F.min(F.struct(F.xxhash64("id", F.lit(k)).alias("order"), "id", "signature")) for k in range(HUBS)]
    pairs = (large.join(large.groupBy("node").agg(F.array(*chosen).alias("hubs")), "node").select("id", "signature", "hubs")
             .mapInArrow(compare, "id long, other long, like float"))
    best = pairs.groupBy("id").agg(F.max(F.struct("like", "other")).alias("best"))
    return best.select(F.least("id", "best.other").alias("a"), F.greatest("id", "best.other").alias("b"))


def tree_nodes(classes: DataFrame, least: float) -> tuple[DataFrame, list[DataFrame]]:
    """Members (``node``, ``id``, ``signature``) of nodes with at most MOST of them, and
    pairs of members of larger nodes with hubs."""
    first = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    members = staged(branch(classes.select("id", "tokens", first.alias("tree")).withColumn("node", F.expr(ROOT)), True), "tree-nodes")
    done, pairs = [], []
    while True:
        large = staged(members.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > MOST).select("node"), "large-nodes")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, members), pairs
        done.append(members.join(large, "node", "left_anti"))
        unfinished = staged(members.join(large, "node", "left_semi"), "unfinished-nodes")
        pairs.append(staged(nearest_hub(unfinished, least), "hub-pairs"))
        members = staged(branch(unfinished.select("node", "id").distinct().join(classes, "id"), False), "tree-nodes")


def similar_links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a`` < ``b`` that join all similar ``classes`` (``id``, ``n_shingles``, ``tokens``)."""
    least = percent / 100 - SLACK
    members, pairs = tree_nodes(classes, least)

    nearest = staged(reduce(DataFrame.unionByName, pairs, nearest_before(members, least)).distinct(), "nearest")
    # Whatever is compared from here on is among these.
    sets = shingle_sets(docs, nearest.select(F.explode(F.array_compact(F.array("a", "b"))).alias("doc_id")), words)
    links = confirmed_links(nearest.where("a is not null"), sets, percent)
    members = members.join(sets.select(F.col("doc_id").alias("id")).hint("merge"), "id", "left_semi")
    apart = staged(still_apart(_grouped(members, links), least), "still-apart")
    links = links.unionByName(confirmed_links(apart.where("node is null").select("a", "b").distinct(), sets, percent))
    rest = _grouped(apart.where("node is not null").select("node", F.col("a").alias("id")), links)
    return links.unionByName(links_within(rest.join(sets.withColumnRenamed("doc_id", "id"), "id"), percent))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) of every id in
    ``links`` (``a``, ``b``), by passing labels along links and following them."""
    edges = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = staged(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                    .select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("via"), F.col("component").alias("old"))
        follow = labels.select(F.col("id").alias("via"), F.col("component").alias("next"))
        moved = staged(lower.join(follow, "via", "left").select(
            "id", F.least("via", "next").alias("component"), "old"), "labels")
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links reach) and ``kept`` (whether that is its
    own)."""
    sets = staged(describe_sets(docs, words), "described-sets")
    classes = staged(sets.where("set_digest is not null").groupBy("set_digest")
                     .agg(F.min(F.struct("doc_id", "n_shingles", "tokens")).alias("first"))
                     .select("set_digest", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.tokens"), "classes")
    labels = components(similar_links(docs, classes.drop("set_digest"), words, percent))
    of_class = staged(classes.select("set_digest", "id").join(labels, "id", "left")
                      .select("set_digest", F.coalesce("component", "id").alias("component_id")), "class-components")
    return sets.join(of_class, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest id."""
    dropped = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
