"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into lines, and two of the boundaries between lines part it into
prefix, middle and suffix, which are then written in another order between
markers.  Which boundaries are taken, and in which order the parts come, follows
from a hash of the document's id, so a text is rearranged alike on every run.

Boundaries are kept as a compressed set of byte offsets in the manner of Roaring
bitmaps: one container for every 64 KiB of text, which lists its offsets, or holds
them as a bitmap or as runs, whichever is smallest.  Numbers of boundaries up to
each container say which one holds the boundary of a given rank, so a cut in a very
long text looks at one container only.

Null texts count as empty.  Texts that are empty or contain a marker stay as they
are.  Rows that repeat a document are rearranged alike, and other columns are left
out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"

_BITS = 16
_SPAN = 1 << _BITS


@dataclass(frozen=True)
class Markers:
    """What stands before each part.  No marker may begin as another one ends."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class ArrayContainer:
    """The offsets themselves."""

    def __init__(self, low: np.ndarray):
        self._low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._low[rank])


class BitmapContainer:
    """A bit for every possible offset."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(_SPAN, bool)
        bits[low] = True
        self._bytes = np.packbits(bits)

    def select(self, rank: int) -> int:
        upto = np.cumsum(np.bitwise_count(self._bytes), dtype=np.int64)
        at = int(np.searchsorted(upto, rank, "right"))
        inside = np.flatnonzero(np.unpackbits(self._bytes[at:at + 1]))
        return 8 * at + int(inside[rank - (int(upto[at - 1]) if at else 0)])


class RunContainer:
    """The first offset of each run of neighbours, and how many lie before it."""

    def __init__(self, low: np.ndarray):
        self._ranks = np.flatnonzero(np.diff(low, prepend=-2) != 1).astype(np.uint16)
        self._firsts = low[self._ranks].astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._ranks, rank, "right")) - 1
        return int(self._firsts[run]) + rank - int(self._ranks[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for these offsets."""
    runs = 1 + np.count_nonzero(np.diff(low) != 1)
    sizes = {ArrayContainer: 2 * len(low), BitmapContainer: _SPAN // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.get)(low)


class BoundarySet:
    """Where the lines of a UTF-8 text end."""

    def __init__(self, text: np.ndarray):
        self._bases, self._containers, sizes = [], [], []
        for base in range(0, len(text), _SPAN):
            block = text[base:base + _SPAN]
            last = np.flatnonzero(block == 10)  # the last byte of each line
            if base + _SPAN >= len(text) and block[-1] != 10:
                last = np.append(last, len(block) - 1)
            if len(last):
                self._bases.append(base)
                self._containers.append(container(last))
                sizes.append(len(last))
        self._upto = np.cumsum(sizes, dtype=np.int64)

    def __len__(self) -> int:
        return int(self._upto[-1]) if len(self._upto) else 0

    def cut_after(self, lines: int) -> int:
        """The length in bytes of the first ``lines`` lines."""
        if not lines:
            return 0
        at = int(np.searchsorted(self._upto, lines - 1, "right"))
        before = int(self._upto[at - 1]) if at else 0
        return self._bases[at] + self._containers[at].select(lines - 1 - before) + 1


def _characters(text: np.ndarray) -> int:
    return sum(int(np.count_nonzero((text[at:at + (1 << 20)] & 0xC0) != 0x80)) for at in range(0, len(text), 1 << 20))


def rearrange_texts(
    docs: DataFrame, seed: int = 7, rearranged: int = 100, suffix_first: int = 50, markers: Markers = Markers()
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its number of lines ``n``,
    its ``form``, the lengths of prefix and middle in characters (NULL if plain), and
    the ``output``.

    ``rearranged`` per cent of the texts are, and of these ``suffix_first`` per cent
    begin with the suffix."""
    p, s, m = (x.encode() for x in (markers.prefix, markers.suffix, markers.middle))

    def one(doc_id: int | None, text: bytes) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        h1, h2, h3, h4 = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
        view = np.frombuffer(text, np.uint8)
        lines = BoundarySet(view)
        n = len(lines)
        if not text or h3 % 100 >= rearranged or any(x in text for x in (p, s, m)):
            return doc_id, n, PLAIN, None, None, text
        a, b = (lines.cut_after(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        form = SUFFIX_FIRST if h4 % 100 < suffix_first else PREFIX_FIRST
        parts = (s, suffix, p, prefix) if form == SUFFIX_FIRST else (p, prefix, s, suffix)
        return doc_id, n, form, _characters(view[:a]), _characters(view[a:b]), b"".join((*parts, m, middle))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = batch.column("text").to_pylist()
                rows = [one(i, t or b"") for i, t in zip(batch.column("doc_id").to_pylist(), texts)]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        rearrange, SCHEMA).withColumn("output", F.col("output").cast("string"))


def restored(output: str | Column, form: str | Column, markers: Markers = Markers()) -> Column:
    """The original text of an ``output`` of ``rearrange_texts`` and its ``form``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    first, second = (
        F.when(form == SUFFIX_FIRST, F.lit(a)).otherwise(F.lit(b)) for a, b in
        ((markers.suffix, markers.prefix), (markers.prefix, markers.suffix))
    )
    # Each marker occurs once, so the text parts cleanly at it.
    head = F.call_function("substring_index", output, F.lit(markers.middle), F.lit(1))
    middle = F.call_function("substring_index", output, F.lit(markers.middle), F.lit(-1))
    one = F.call_function("substring_index", F.call_function("substring_index", head, second, F.lit(1)), first, F.lit(-1))
    two = F.call_function("substring_index", head, second, F.lit(-1))
    prefix, suffix = F.when(form == SUFFIX_FIRST, two).otherwise(one), F.when(form == SUFFIX_FIRST, one).otherwise(two)
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))
