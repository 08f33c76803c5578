"""Removing passages that an earlier document already holds, byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller ``doc_id``.  Three steps find all such strings:

1. Each string of that length has an anchor, the 24-byte part of the smallest
   hash in it, so equal strings meet at equal anchors.  Neighbouring strings with
   one anchor form a piece.  Where an earlier document has the same piece, all of
   it goes.
2. The pieces left at an anchor differ, at the edges of what documents share.
   Of these, pieces that agree with no other around the anchor can't share a
   string.  The texts of the rest are suffix-sorted together, and the strings in
   them that are equal then lie side by side.
3. The spans found are cut out of the whole texts.

Suffixes are sorted by linear grouping: suffixes are grouped by their longest
Lyndon prefix, working from the last group down and following pointers to the
previous smaller suffix, and then each group's order is emitted from the order of
the suffixes after it, without renaming and sorting again.

Null texts count as empty.  Rows that repeat a ``doc_id`` count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewatch.llm.common import shuffle_partitions, staged

#: Bytes that count as a passage, and bytes of an anchor.
LENGTH, ANCHOR = 50, 24
#: Each string has its anchor and at least so many bytes before and after it, for
#: one of these: 0 to 5 before and so 21 or more after, 6 to 12 before, and so on.
AROUND = ((0, 21), (6, 14), (13, 7), (20, 0))
#: Text whose pieces one task matches, and text that is suffix-sorted at a time: what
#: fits into a processor's cache is sorted fastest.
MATCH_BYTES, SORT_BYTES = 1 << 24, 1 << 14
#: Text that is scanned for anchors at a time, which takes some 100 times as much memory.
SCAN_BYTES = 1 << 17

_ENTRY = np.dtype([("anchor", "<u8"), ("digest", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("size", "u1"),
                   ("inset", "u1")])  # where the anchor is in the piece
_BYTE_CODES = np.random.default_rng(50).integers(0, 1 << 63, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def sort_suffixes(text: list[int]) -> list[int]:
    """The suffix array of ``text``, by linear grouping."""
    n = len(text)
    if not n:
        return []
    order = sorted(range(n), key=text.__getitem__)
    # A group is a range of ``order``, named by where it starts.
    place, group, stop = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for at, i in enumerate(order):
        if at and text[i] != text[order[at - 1]]:
            stop[first] = at
            first = at
        place[i], group[i] = at, first
    stop[first] = n
    smaller = [-1] * n  # the previous suffix of a smaller group
    end = n
    while end:
        first = group[order[end - 1]]
        if end - first == 1:  # most groups: no need to sort or count
            i = order[first]
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = smaller[j]
            smaller[i] = j
            end = first
            if j >= 0:
                old = group[j]
                last = stop[old] - 1
                if last > old:
                    at, other = place[j], order[last]
                    order[at], order[last] = other, j
                    place[other], place[j] = at, last
                    stop[old], stop[last], group[j] = last, last + 1, last
            continue
        followers: dict[int, int] = {}
        for i in (sorted(order[first:end]) if end - first > 1 else order[first:end]):
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                followers[j] = followers.get(j, 0) + 1
        # What this group follows most often sorts last among its like.
        if len(followers) == 1:
            waves = [list(followers)]
        else:
            by_times: dict[int, list[int]] = {}
            for j, times in followers.items():
                by_times.setdefault(times, []).append(j)
            waves = [by_times[t] for t in sorted(by_times, reverse=True)]
        for wave in waves:
            moved: dict[int, int] = {}
            for j in wave:
                old = group[j]
                count = moved[old] = moved.get(old, 0) + 1
                last, at = stop[old] - count, place[j]
                other = order[last]
                order[at], order[last] = other, j
                place[other], place[j] = at, last
            for old, count in moved.items():
                limit = stop[old]
                new = limit - count
                if new > old:
                    stop[old], stop[new] = new, limit
                    for at in range(new, limit):
                        group[order[at]] = new
        end = first
    # The end of the text comes before everything, then each suffix places the
    # one before it and those that lead to it.
    result, free, done = [0] * n, list(range(n)), bytearray(n)
    for at in range(-1, n):
        j = (n if at < 0 else result[at]) - 1
        while j >= 0 and not done[j]:
            first = group[j]
            result[free[first]] = j
            free[first] += 1
            done[j] = 1
            j = smaller[j]
    return result


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def find_pieces(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """The pieces of ``texts``, as entries with their anchor and a digest of the piece."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    found = []
    for low in range(0, max(len(joined) - LENGTH + 1, 0), SCAN_BYTES):
        block = joined[low:low + SCAN_BYTES + LENGTH - 1]
        eights, factor = _BYTE_CODES[block], _MIX
        with np.errstate(over="ignore"):
            for step in (1, 2, 4):
                eights = eights[:-step] * factor + eights[step:]
                factor = factor * factor
            hashes = _mixed((eights[:-16] * factor + eights[8:-8]) * factor + eights[16:])
        # The smallest hash of each string, the first among equals: its place is
        # in the lowest bits.
        bits = np.uint64((1 << 23) - 1)
        least = (hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64)
        for step in (1, 2, 4, 8, 11):  # 27 anchors begin in each string
            least = np.minimum(least[:-step], least[step:])
        a, b = np.searchsorted(ends, (low, low + len(block) - 1), "right")
        owner = np.repeat(np.arange(a, b + 1), np.diff(np.r_[low, np.minimum(ends[a:b + 1], low + len(block))]))
        inside = np.flatnonzero(owner[:len(least)] == owner[LENGTH - 1:])
        if not len(inside):
            continue
        place = (least[inside] & bits).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)])
        start = inside[new]
        size = np.diff(np.r_[new, len(inside)]) + LENGTH - 1
        digest = size.astype(np.uint64)
        for offset in range(0, 2 * LENGTH, ANCHOR):  # covers the longest piece
            digest = _mixed(digest + hashes[start + np.minimum(offset, size - ANCHOR)])
        entries = np.empty(len(new), _ENTRY)
        entries["anchor"], entries["digest"] = hashes[place[new]], digest >> np.uint64(16)  # zero bytes compress well
        doc = owner[start]
        entries["doc"], entries["start"] = ids[doc], low + start - begins[doc]
        entries["size"] = size
        entries["inset"] = place[new] - inside[new]
        found.append(entries)
    return np.concatenate(found) if found else np.empty(0, _ENTRY)


def _split_repeats(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of each piece in the earliest document that has it, in order of
    anchor, and those in later documents."""
    order = np.argsort(entries["anchor"])
    anchor = entries["anchor"][order]
    same = anchor[1:] == anchor[:-1]
    shared = np.flatnonzero((np.r_[False, same] | np.r_[same, False])[:len(order)])  # few, so the full sort is short
    some = entries[order[shared]]
    order[shared] = order[shared][np.lexsort((some["doc"], some["digest"], some["anchor"]))]
    entries = entries[order]
    new = np.r_[True, (entries["anchor"][1:] != entries["anchor"][:-1]) | (entries["digest"][1:] != entries["digest"][:-1])][:len(entries)]
    later = entries["doc"] > entries["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
    return entries[~later], entries[later]


def _contested(entries: np.ndarray) -> np.ndarray:
    """Those of ``entries``, in order of anchor, whose anchor several documents
    have, each once."""
    new = np.flatnonzero(np.r_[True, entries["anchor"][1:] != entries["anchor"][:-1]])
    several = np.minimum.reduceat(entries["doc"], new) < np.maximum.reduceat(entries["doc"], new)
    found = entries[np.repeat(several, np.diff(np.r_[new, len(entries)]))]
    found = found[np.lexsort((found["start"], found["doc"]))]
    again = (found["doc"][1:] == found["doc"][:-1]) & (found["start"][1:] == found["start"][:-1])  # rows may repeat a document
    return found[np.r_[True, ~again][:len(found)]]


def _packed(entries: np.ndarray) -> bytes:
    """Entries compressed column by column and, within these, byte by byte, since
    most of their bytes are zero."""
    return zstandard.compress(entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T.tobytes(), 1)


def _unpacked(packed: bytes | pa.Buffer) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(_ENTRY.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(_ENTRY)[:, 0]


def packed_texts(docs: DataFrame, *carried: Column) -> DataFrame:
    """``doc_id``, the compressed UTF-8 ``body`` of each text, for shuffles, and
    what is ``carried`` along as one struct."""
    given = docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *carried).alias("carried"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                bodies = [zstandard.compress((t or "").encode(), 1) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bodies, pa.binary()), batch.column("carried")],
                                                 names=["doc_id", "body", "carried"])

    return given.mapInArrow(pack, T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("body", T.BinaryType()), given.schema["carried"]]))


def _spans(entries: np.ndarray, open_: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(c)) for c in (entries["doc"], entries["start"], entries["start"] + entries["size"])]
        + [pa.array(entries["anchor"].astype(np.int64) if open_ else [None] * len(entries), pa.int64()),
           pa.array(entries["inset"].astype(np.int32))],
        names=["doc_id", "start", "stop", "anchor", "inset"])


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """Spans that an earlier document repeats whole (``anchor`` null), and the
    pieces whose anchor has others that differ."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(docs.sparkSession), total // MATCH_BYTES + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
                first, repeats = _split_repeats(find_pieces(texts, batch.column("doc_id").to_numpy()))
                bucket = (first["anchor"] % np.uint64(buckets)).astype(np.int64)
                first = first[np.argsort(bucket, kind="stable")]
                ends = np.cumsum(np.bincount(bucket, minlength=buckets)) if len(first) else []
                rows = [(k, False, _packed(first[a:b]))
                        for k, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
                if len(repeats):
                    rows.append((at % buckets, True, _packed(repeats)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.bool_(), pa.binary()))],
                    names=["bucket", "settled", "entries"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            for settled, packed in zip(batch.column("settled").to_pylist(), batch.column("entries")):
                entries = _unpacked(packed.as_buffer())
                if settled:
                    yield _spans(entries, False)
                else:
                    waiting.append(entries)
        if waiting:
            first, repeats = _split_repeats(np.concatenate(waiting))
            yield _spans(repeats, False)
            yield _spans(_contested(first), True)

    return (docs.select("doc_id", "text").mapInArrow(deal, "bucket long, settled boolean, entries binary")
            .repartitionById(buckets, F.col("bucket").cast("int")).mapInArrow(match, "doc_id long, start long, stop long, anchor long, inset int"))


def shared_strings(text: bytes, ends: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where in ``text``, pieces that end at ``ends`` and belong to documents
    ``ids``, strings of LENGTH bytes start that a document before has too."""
    symbols: list[int] = []
    for a, b in zip([0, *ends], ends):
        symbols += text[a:b]
        symbols.append(-1)
    order = np.array(sort_suffixes(symbols))
    piece = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]) + 1)[order]
    order = order - piece  # without the marks between pieces
    whole = order + LENGTH <= ends[piece]
    order, doc = order[whole], ids[piece[whole]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)[order]
    new = np.flatnonzero(np.r_[True, (strings[1:] != strings[:-1]).any(1)])
    earliest = np.repeat(np.minimum.reduceat(doc, new), np.diff(np.r_[new, len(order)]))
    return order[doc > earliest]


def may_share(pieces: list[tuple[int, bytes, int]]) -> list[bool]:
    """Whether each piece, given with its document and the place of its anchor,
    agrees with one of another document on what a shared string would have AROUND
    the anchor."""
    agree = [False] * len(pieces)
    for before, after in AROUND:
        parts = [text[at - before:at + ANCHOR + after] if before <= at <= len(text) - ANCHOR - after else None
                 for _, text, at in pieces]
        owners = dict(zip(parts, (doc for doc, _, _ in pieces)))
        shared = {part for part, (doc, _, _) in zip(parts, pieces) if owners[part] != doc} - {None}
        agree = [known or part in shared for known, part in zip(agree, parts)]
    return agree


def shared_edges(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Spans within ``pieces`` that pieces of earlier documents at the same anchor share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                rows = [(p["anchor"], r["doc_id"], p["start"], text[p["start"]:p["stop"]], p["inset"])
                        for r in whole.slice(at, 256).to_pylist() for text in [zstandard.decompress(r["body"])] for p in r["pieces"]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32()))], names=["anchor", "doc_id", "start", "piece", "inset"])

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        rows = [r for r, may in zip(rows, may_share([(r[1], *r[3:]) for r in rows])) if may]
        if not rows:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names=["doc_id", "start", "stop"])
        text, ends = b"".join([r[3] for r in rows]), np.cumsum([len(r[3]) for r in rows])
        ids, starts = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        at = shared_strings(text, ends, ids)
        piece = np.searchsorted(ends, at, "right")
        begin = starts[piece] + at - np.r_[0, ends][piece]
        return pa.RecordBatch.from_arrays([pa.array(ids[piece]), pa.array(begin), pa.array(begin + LENGTH)],
                                          names=["doc_id", "start", "stop"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size >= SORT_BYTES and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield compare(rows)

    by_doc = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "anchor", "inset")).alias("pieces"))
    return (packed_texts(docs).join(by_doc, "doc_id")
            .mapInArrow(cut, "anchor long, doc_id long, start long, piece binary, inset int")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(sort, "doc_id long, start long, stop long"))


def _merged(start: np.ndarray, stop: np.ndarray) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    if not len(start):
        return []
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(stop[order])
    apart = start[1:] > reach[:-1]
    return list(zip(start[np.r_[True, apart]].tolist(), reach[np.r_[apart, True]].tolist()))


def cut_repeats(docs: DataFrame, *carried: Column, whole_characters: bool = False) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept``, the bytes that are left, and the struct
    ``carried``.  With ``whole_characters``, a character that loses part of its
    bytes isn't kept."""
    found = staged(repeated_pieces(docs), "repeated-pieces")
    edges = shared_edges(docs, found.where("anchor is not null"))
    spans = (found.where("anchor is null").select("doc_id", "start", "stop").unionByName(edges)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                rows = []
                batch = whole.slice(at, 256)
                spans = batch.column("spans")
                start, stop = (spans.values.field(k).to_numpy() for k in (0, 1))
                limits = spans.offsets.to_pylist()
                for doc_id, body, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist(), limits, limits[1:]):
                    text, runs = zstandard.decompress(body), _merged(start[a:b], stop[a:b])
                    edges = [0, *[x for run in runs for x in run], len(text)]
                    kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
                    if whole_characters and runs:
                        kept = kept.decode(errors="ignore").encode()
                    rows.append((doc_id, len(text), len(text) - len(kept), len(runs), kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))] + [batch.column("carried")],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "carried"])

    texts = packed_texts(docs, *carried)
    numbers = [T.StructField(c, T.LongType()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")]
    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, T.StructType([*numbers, T.StructField("kept", T.BinaryType()), texts.schema["carried"]]))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars``, if
    there is one, counted anew.  A character that loses part of its bytes goes."""
    others = [c for c in docs.columns if c != "text"]
    kept = cut_repeats(docs, F.col("text").isNull().alias("no text"), F.struct(*others).alias("others"), whole_characters=True)
    text = F.when(~F.col("carried")["no text"], F.col("kept").cast("string"))
    found = {c: F.col("carried")["others"][c] for c in others} | {"text": text}
    if "n_chars" in docs.columns:
        found["n_chars"] = F.when(F.col("n_removed") > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(found["n_chars"])
    return kept.select(*[found[c].alias(c) for c in docs.columns])
