"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
merged on its own: as long as two neighbouring tokens form a known token, the
pair of the lowest rank is joined, the leftmost first among equals.  A segment
tree over the piece's byte positions holds the rank of the pair that starts at
each live token, so the next merge is at the root and each merge changes three
leaves: time grows with n log n even for one piece of many megabytes.

A null text counts as empty and gives no ids.  Text between white space repeats
a great deal, so each task remembers the ids of what it has met, in a memo of
bounded size that affects speed only.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dosewatch.llm.common import remembered

#: White space as the split pattern means it (Unicode's White_Space property).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the rank files.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: No match of the split pattern crosses the borders that this one finds.
COARSE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Each task remembers the ids of between one and two times so many chunks of
#: at most so many characters.
MEMO_ENTRIES, MEMO_KEY = 250_000, 48
#: Children of a node of the segment tree: so few that their minimum costs one call.
FAN_BITS = 4
FAN = 1 << FAN_BITS


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base-64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Memo(dict):
    """A dictionary that works out what it lacks."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        return self.find(key)


class BytePairCodec:
    """Encodes and decodes with the byte-level vocabulary ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT)
        self._memo = _Memo(self._chunk)
        self._older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n, look = len(piece), ranks.get
        none = 1 << 62  # above every key
        # A key holds a pair's rank and its position, so the smallest key is
        # the leftmost pair of the lowest rank.
        keys = [none] * n
        for i in range(n - 1):
            rank = look(piece[i:i + 2])
            if rank is not None:
                keys[i] = rank << 32 | i
        levels = [keys]
        while len(levels[-1]) > FAN:
            below = levels[-1]
            levels.append([min(below[i:i + FAN]) for i in range(0, len(below), FAN)])
        top = levels[-1]
        after = list(range(1, n + 2))  # start of the next live token
        before = list(range(-1, n))  # start of the previous one
        while (least := min(top)) != none:
            at = least & 0xFFFFFFFF
            gone = after[at]
            end = after[at] = after[gone]
            keys[gone] = keys[at] = none
            if end < n:
                before[end] = at
                rank = look(piece[at:after[end]])
                if rank is not None:
                    keys[at] = rank << 32 | at
            start = before[at]
            if start >= 0:
                rank = look(piece[start:end])
                keys[start] = none if rank is None else rank << 32 | start
            for depth in range(1, len(levels)):
                below, level = levels[depth - 1], levels[depth]
                for i in {x >> FAN_BITS * depth for x in (start, at, gone) if x >= 0}:
                    level[i] = min(below[i << FAN_BITS:(i + 1) << FAN_BITS])
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def _chunk(self, chunk: str) -> bytes:
        packed = self._older.get(chunk)
        if packed is None:
            pieces = self._split.findall(chunk)
            if len(pieces) == 1:
                packed = array("i", self.merge(chunk.encode())).tobytes()
            else:
                packed = b"".join(map(self._memo.__getitem__, pieces))
        if len(chunk) <= MEMO_KEY:
            if len(self._memo) >= MEMO_ENTRIES:
                self._older = dict(self._memo)
                self._memo.clear()
            self._memo[chunk] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        return np.frombuffer(b"".join(map(self._memo.__getitem__, COARSE.findall(text or ""))), np.int32)

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` in the new column ``ids``."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = remembered(shared, lambda: BytePairCodec(shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = [codec.encode(x) for x in batch.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield _with_column(batch, ids, pa.ListArray.from_arrays(ends, np.concatenate(found)))

    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return df.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that column ``ids`` stands for in the new column
    ``decoded`` (binary, since ids may end within a character)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = remembered(shared, lambda: BytePairCodec(shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = [codec.decode(x or ()) for x in batch.column(ids).to_pylist()]
                yield _with_column(batch, decoded, pa.array(found, pa.binary()))

    schema = T.StructType([*df.schema.fields, T.StructField(decoded, T.BinaryType())])
    return df.mapInArrow(decode, schema)
