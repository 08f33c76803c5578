"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into full sequences and a rest.  The
histogram of piece lengths, never more rows than a sequence has tokens, is all
that the plan needs: lengths are placed longest first, each into the packs that
are shortest so far and still have room, and only the counts of packing
patterns change.  The plan then says, for each length, which ranks of its
pieces go to which sequence and offset, and a join gives every piece its place.

A null text counts as empty: its document is the closing id alone.  Rows that
repeat a document are packed once each.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dosewatch.llm.common import remembered, shuffle_partitions

#: Words whose ids a task remembers.
MEMO_ENTRIES = 300_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def _word_pattern(last: int) -> re.Pattern:
    """What the tokenizer treats as one word: a contraction's end, letters, one
    digit or other marks.  For texts whose characters go up to code ``last``."""
    kinds = {"L": "", "N": "", " ": ""}
    codes = range(last + 1)
    for kind, run in groupby(codes, lambda i: " " if chr(i).isspace() and i not in range(28, 32) else unicodedata.category(chr(i))[0]):
        if kind in kinds:
            ends = list(run)
            kinds[kind] += f"\\U{ends[0]:08x}-\\U{ends[-1]:08x}"
    letters, digits, blanks = kinds.values()
    return re.compile(f"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[{letters}]+|[{digits}]|[^{letters}{digits}{blanks}]+")


class WordTokens:
    """Ids of whole texts by a tokenizer that closes every word and drops white
    space, so that each word can be encoded once and remembered."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._western, self._any = _word_pattern(255), _word_pattern(sys.maxunicode)
        self._memo: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str] | None:
        """The words of ``text``, or nothing if it holds a letter that becomes two in
        lower case, of different kinds, so that words show only in the whole text."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            text = unicodedata.normalize("NFC", text)  # which can make that letter out of two
            return None if "\u0130" in text else self._any.findall(text)
        return self._western.findall(text.lower())

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words``.  Encodes them as one text, which takes half as
        long, and parts it after each token that closes a word."""
        ids = self._encode(" ".join(words))
        ends = (4 * (np.flatnonzero(self._closes_word[ids]) + 1)).tolist()
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Unsigned 32-bit ids of each text, little-endian."""
        if len(self._memo) > MEMO_ENTRIES:
            self._memo.clear()
        memo = self._memo
        parted = [self._words(t or "") for t in texts]
        new = list(set().union(*[w for w in parted if w is not None]).difference(memo))
        ids = self._encode_new(new)
        if len(ids) != len(new):  # a word isn't what the tokenizer takes for one
            return [self._encode(t or "").tobytes() for t in texts]
        memo.update(zip(new, ids))
        return [self._encode(t).tobytes() if words is None else b"".join(map(memo.__getitem__, words))
                for t, words in zip(texts, parted)]


def tokenised_pieces(docs: DataFrame, definition: str, size: int = 2048, closing_id: int = 1) -> DataFrame:
    """The ids of every whole text, followed by ``closing_id``, in pieces of at
    most ``size``: one row per piece with its document's ids before it
    (``start``), its ``length`` and its ``ids`` as little-endian unsigned 32-bit
    numbers.  ``definition`` is the tokenizer's JSON."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    closing = np.array([closing_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = remembered(shared, lambda: WordTokens(shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                batch = whole.slice(at, 128)
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                       tokens.encode_batch(batch.column("text").to_pylist())):
                    ids += closing
                    n = len(ids) // 4
                    rows += [(doc_id, start, min(size, n - start), ids[4 * start:4 * (start + size)], n)
                             for start in range(0, n, size)]
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def packing_plan(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces of each length go, as rows (length, first rank, count,
    first sequence, offset): the pieces of that length from that rank on go to
    consecutive sequences, all at the same offset."""
    # Per free space, the patterns that leave it, each with its number of packs.
    open_packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    closed = []

    def keep(count: int, pattern: tuple, free: int) -> None:
        if free:
            open_packs[free].append((count, pattern))
        else:
            closed.append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left, free = histogram[length], size
        while left:
            while free >= length and not open_packs.get(free):
                free -= 1
            if free >= length:
                count, pattern = open_packs[free].pop()
                used = min(count, left)
                if count > used:
                    open_packs[free].append((count - used, pattern))
                keep(used, (*pattern, length), free - length)
                left -= used
            else:  # no pack has room: open some, filled with this length
                each = min(left, size // length)
                count = left // each
                keep(count, (length,) * each, size - each * length)
                left -= count * each
                free = size
    placed: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, pattern in closed + [p for free in sorted(open_packs) for p in open_packs[free]]:
        offset = 0
        for length in pattern:
            rows.append((length, placed[length], count, sequence, offset))
            placed[length] += count
            offset += length
        sequence += count
    return rows


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` (``doc_id``, ``start``, ``length``, at most ``size``) with
    ``sequence_id`` and ``offset``.  Reads ``pieces`` three times, so pass a
    stored table."""
    spark = pieces.sparkSession
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = spark.createDataFrame(packing_plan(histogram, size),
                                 "plan_length long, first long, packs long, sequence long, offset long")
    # A length may be that of most pieces, so each is ranked in buckets whose
    # sizes give the ranks before them.
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(16 * shuffle_partitions(spark))))
    before = (dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
                      .alias("before")))
    ranked = (dealt.withColumn("place", F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "start")) - 1)
        .join(before, ["length", "bucket"]).withColumn("place", F.col("place") + F.col("before")))
    here = ((F.col("length") == F.col("plan_length")) & (F.col("place") >= F.col("first"))
            & (F.col("place") < F.col("first") + F.col("packs")))
    return (ranked.join(F.broadcast(plan), here)
            .select(*[pieces[c] for c in pieces.columns],
                    (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), "offset"))
