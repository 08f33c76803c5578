"""Which tokens of two tokenizers cover the same text, and how often corpus-wide.

Both tokenizers' tokens lie on one line of bytes: a byte-level BPE (A) reads a
space and the text, a piece model (B) adds that space itself.  Each token ends where
the tokenizer's own span says, unless it ends within a character or stands for a
single byte; such tokens take as many bytes as they decode to.

Neither vocabulary holds a token that goes on from a word over a space, so texts are
parted there.  New words are encoded joined into one text, and what they give is
remembered.

Offsets where tokens of both end part the text into aligned groups.  Tokens whose
bytes overlap are linked.  A pair of ids counts once per document that links it, and
each link is held against the commonest partner of its A id.

Texts are handled in blocks of a few megabytes.  A block keeps a table of its
own pairs and refers to them by number, so only one row per pair and block, instead
of one per link, is shuffled to count pairs and to bring the counts back.

Null and empty texts have no tokens, nor do texts that either tokenizer doesn't give
back byte for byte.  Rows that repeat a document are aligned, and counted, once each.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dosewatch.llm.common import remembered, staged

#: Characters of text in a block.
BLOCK_CHARS = 4 << 20

#: Words that a task remembers, and the longest that it does.
MEMO_ENTRIES, MEMO_CHARS = 500_000, 100

_DOC_FIELDS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
_BLOCK = "block string, docs binary, links binary, pairs binary, held binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible letter: itself if it is
    visible Latin-1, otherwise the next free one from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Side:
    """The tokens of one vocabulary as bytes."""

    def __init__(self, tokens: list[bytes], inside: np.ndarray):
        self.tokens = tokens
        self.names = [str(i) for i in range(len(tokens))]
        self._lengths = np.array([len(t) for t in tokens], np.int64)
        self._inside = inside  # tokens whose span doesn't tell where their bytes end

    def ends(self, ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """The byte offset where each token ends.  ``spans`` are the ends by the
        tokenizer's spans."""
        inside = self._inside[ids]
        return np.where(inside, np.cumsum(self._lengths[ids]), spans) if inside.any() else spans


def _whole_characters(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


class Aligner:
    """Aligns the tokens of a byte-level BPE (its JSON definition) and of a piece
    model with byte fallback (its serialised model)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True  # their strings are ordinary text
        letters = _byte_of_letter()
        tokens = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            tokens[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
        self.a = Side(tokens, np.array([not _whole_characters(t) for t in tokens]))
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self._b.get_piece_size())
        single = np.array([self._b.is_byte(i) for i in ids])
        names = map(self._b.id_to_piece, ids)
        self.b = Side([bytes([int(n[3:5], 16)]) if one else n.replace("▁", " ").encode() for n, one in zip(names, single)], single)
        over = re.compile("[\\w!-~\ufffd] ")
        whole = any(over.search(t.decode(errors="replace")) for side in (self.a, self.b) for t in side.tokens)
        self._parts = re.compile(r"(?!)" if whole else r"(?<=[\w!-~]) (?=[\w!-~])")
        self._memo: dict[str, tuple] = {}

    def align(self, texts: list[str]) -> list[tuple[int, int, int, bytes, str] | None]:
        """For each text: tokens of either side, groups, linked id pairs (as 64-bit
        numbers) and the groups as text; nothing if a side loses bytes."""
        if len(self._memo) > MEMO_ENTRIES:
            self._memo.clear()
        memo, parted = self._memo, [self._parts.split(t) for t in texts]
        new = list(set().union(*parted).difference(memo))
        inner = [w for w in new if self._parts.search(f"{w[-1:]} {w[:1]}")]  # these can stand side by side
        memo.update(self._align_words(inner))
        for word in set(new).difference(inner):
            memo.update(self._align_words([word]))
        results = []
        for words in parted:
            found = list(map(memo.__getitem__, words))
            if None in found:
                results.append(None)
                continue
            n_a, n_b, n_groups, links, groups = zip(*found)
            results.append((sum(n_a), sum(n_b), sum(n_groups), b"".join(links), ";".join(groups)))
        for word in new:
            if len(word) > MEMO_CHARS:
                del memo[word]
        return results

    def _align_words(self, words: list[str]) -> Iterator[tuple[str, tuple | None]]:
        """Each word with what ``align`` gives for it alone."""
        if not words:
            return
        raw = [b" " + w.encode() for w in words]
        encoded = self.encode(" ".join(words), b"".join(raw))
        if encoded is None:  # find out which words lose bytes
            if len(words) == 1:
                yield words[0], None
            else:
                half = len(words) // 2
                yield from self._align_words(words[:half])
                yield from self._align_words(words[half:])
            return
        ids_a, ends_a, ids_b, ends_b = encoded
        cuts = np.union1d(ends_a, ends_b)  # each stretch between cuts lies in one token of either side
        links = (ids_a[np.searchsorted(ends_a, cuts)] << 32 | ids_b[np.searchsorted(ends_b, cuts)]).tobytes()
        shared, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        groups = self.groups(ids_a, ids_b, last_a, last_b)
        ends = np.cumsum([len(r) for r in raw])
        a, b, g, c = (np.append(0, np.searchsorted(e, ends, "right")) for e in (ends_a, ends_b, shared, cuts))
        counts = zip(np.diff(a).tolist(), np.diff(b).tolist(), np.diff(g).tolist())
        g, c = g.tolist(), (8 * c).tolist()
        for k, (word, n) in enumerate(zip(words, counts)):
            yield word, (*n, links[c[k]:c[k + 1]], ";".join(groups[g[k]:g[k + 1]]))

    def encode(self, text: str, raw: bytes) -> tuple[np.ndarray, ...] | None:
        """Ids and byte ends of both sides, or nothing if a side loses bytes."""
        a = self._a.encode(" " + text, add_special_tokens=False)
        ids_a = a.ids
        if b"".join(map(self.a.tokens.__getitem__, ids_a)) != raw:
            return None
        pieces = self._b.encode(text, return_type="proto").pieces
        ids_b = [p.id for p in pieces]
        if b"".join(map(self.b.tokens.__getitem__, ids_b)) != raw:
            return None
        ends_a = np.array([end for _, end in a.offsets], np.int64)
        if len(raw) > len(text) + 1:  # spans count characters
            starts = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
            ends_a = np.append(starts, len(raw))[ends_a]
        ends_b = np.array([p.end for p in pieces], np.int64) + 1  # these leave out the added space
        ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        return ids_a, self.a.ends(ids_a, ends_a), ids_b, self.b.ends(ids_b, ends_b)

    def groups(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """``a1,a2|b1``: the ids of each group, of which ``last_a`` and ``last_b`` are
        the places of the last tokens."""
        a, b = (list(map(side.names.__getitem__, ids.tolist())) for side, ids in ((self.a, ids_a), (self.b, ids_b)))
        ends = zip((last_a + 1).tolist(), (last_b + 1).tolist())
        parts, i, k = [], 0, 0
        for j, m in ends:
            parts.append((a[i] if j - i == 1 else ",".join(a[i:j])) + "|" + (b[k] if m - k == 1 else ",".join(b[k:m])))
            i, k = j, m
        return parts


def _block(aligner: Aligner, docs: list[tuple[int | None, str | None]], digest: bool) -> list:
    """A row of the block table."""
    columns = {name: [] for name in _DOC_FIELDS}
    links, rows = [], []
    some = [text for _, text in docs if text]
    given = chain.from_iterable(aligner.align(some[at:at + 64]) for at in range(0, len(some), 64))
    for row, (doc_id, text) in enumerate(docs):
        aligned = next(given) if text else None
        counts, groups = (0, 0, 0, 0), ""
        if aligned:
            *counts, found, groups = aligned
            links.append(np.frombuffer(found, np.int64))
            rows.append(np.full(len(links[-1]), row))
            counts.append(len(links[-1]))
            if digest:
                groups = hashlib.sha256(groups.encode()).hexdigest()
        for name, value in zip(_DOC_FIELDS, (doc_id, *counts, groups)):
            columns[name].append(value)
    table = pa.table({n: pa.array(v, pa.large_string() if n == "groups" else pa.int64()) for n, v in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    keys = np.concatenate(links) if links else np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], (np.concatenate(rows) if rows else keys)[order]
    new = np.diff(keys, prepend=-1) != 0
    of_link = np.empty(len(keys), np.uint32)
    of_link[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    # A pair counts once for each document of the block that links it.
    held = np.add.reduceat(new | (np.diff(rows, prepend=-1) != 0), first, dtype=np.int64) if len(first) else first
    if len(first) <= 1 << 16:
        of_link = of_link.astype(np.uint16)
    return [uuid.uuid4().hex, sink.getvalue().to_pybytes(), of_link.tobytes(), keys[first].tobytes(), held.tobytes()]


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: bytes, digest: bool = False, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): tokens, aligned groups and
    links; ``n_best``, the links whose pair is held by as many documents as any with
    the same A id; ``count_sum``, the documents that hold each link's pair, summed over
    links; and the ``groups`` as text (``a1,a2|b1;a3|b2,b3``), or with ``digest`` its SHA-256."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = remembered(shared, lambda: Aligner(*shared.value))
        waiting, size = [], 0

        def block() -> pa.RecordBatch:
            row = _block(aligner, waiting, digest)
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["block", "docs", "links", "pairs", "held"])

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    waiting.append((doc_id, text))
                    size += len(text or "") + 100
                    if size >= block_chars:
                        yield block()
                        waiting, size = [], 0
        if waiting:
            yield block()

    def own_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, held in zip(*(batch.column(c).to_pylist() for c in ("block", "pairs", "held"))):
                pairs = np.frombuffer(pairs, np.int64)
                for at in range(0, len(pairs), 1 << 17):
                    some = pairs[at:at + (1 << 17)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([block] * len(some)), pa.array(np.arange(at, at + len(some), dtype=np.int32)),
                        pa.array((some >> 32).astype(np.int32)), pa.array((some & 0xFFFFFFFF).astype(np.int32)),
                        pa.array(np.frombuffer(held, np.int64)[at:at + len(some)])], names=["block", "place", "a", "b", "held"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                docs, links, pairs, found = (batch.column(c)[k].as_buffer() if c != "found" else batch.column(c)[k].values
                                             for c in ("docs", "links", "pairs", "found"))
                table = pa.ipc.open_stream(docs).read_all()
                n = table["n_links"].to_numpy()
                many = len(pairs) // 8
                links = np.frombuffer(links, np.uint16 if many <= 1 << 16 else np.uint32)
                count, best = np.zeros(many, np.int64), np.zeros(many, np.int64)
                if found is not None and len(found):
                    place = found.field("place").to_numpy()
                    count[place] = found.field("count").to_numpy()
                    best[place] = found.field("best").to_numpy()
                upto = np.append(0, np.cumsum(n))
                sums = [np.diff(np.append(0, np.cumsum(values[links]))[upto]) for values in (best, count)]
                for part in table.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).select(
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]).to_batches(1024):
                    yield part.set_column(7, "groups", part.column("groups").cast(pa.string()))

    blocks = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _BLOCK), "aligned-blocks")
    pairs = blocks.select("block", "pairs", "held").mapInArrow(own_pairs, "block string, place int, a int, b int, held long")
    counts = staged(pairs.groupBy("a", "b").agg(F.sum("held").alias("count")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(F.broadcast(most), "a")  # at most a row per token of one vocabulary
    found = pairs.join(counts, ["a", "b"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))).alias("found"))
    return blocks.drop("held").join(found, "block", "left").select("docs", "links", "pairs", "found").mapInArrow(sum_up, RESULT)
