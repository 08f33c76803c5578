"""Toxicity by compression distance.

One zstandard dictionary holds what toxic documents say and others don't, one
what ordinary documents say.  Every word of a text is a window that both
compress: the more the toxic dictionary shortens it beyond the ordinary one,
the more it speaks for toxicity.  How many windows of each distance a text may
hold is calibrated on labelled documents that the dictionaries haven't seen,
which gives a probability.

Null and empty texts have no window and get the calibrated score of a text
that shows no sign of toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.llm.common import chosen, excerpt, remembered

#: Labelled documents that are learnt from, and characters of each; longer texts give
#: some from all over.
SAMPLE_DOCS, SAMPLE_CHARS = 16_000, 20_000
#: Word beginnings of this many characters, the blank before them included,
#: make up the dictionaries.
STEM = 6
#: A stem is toxic if it is in so large a share of the toxic documents and so
#: many times as often as in ordinary ones.
SHARE, RATIO = 0.003, 20.0
TOXIC_BYTES, ORDINARY_BYTES = 8_000, 30_000
#: Both dictionaries end with this and each window starts with it, since
#: zstandard stores very short inputs uncompressed.
LEAD = b"0123456789abcdefghijklmnopqrstuvwxyz#"
#: Distances from 1 to this one are counted apart.
FARTHEST = 4
MEMO_ENTRIES = 400_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Detector:
    """Dictionary contents and the weights that turn counts into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    def __post_init__(self):
        self._memo: dict[str, int] = {}
        self._compress = [
            zstandard.ZstdCompressor(level=12, write_content_size=False, write_dict_id=False, dict_data=(
                zstandard.ZstdCompressionDict(text + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT))).compress
            for text in (self.ordinary, self.toxic)]

    def __reduce__(self):
        return Detector, (self.toxic, self.ordinary, self.weights)

    def distance(self, word: str) -> int:
        """Bytes by which the toxic dictionary does better, from 0 to FARTHEST."""
        window = LEAD + f" {word} ".encode()
        ordinary, toxic = (len(compress(window)) for compress in self._compress)
        if len(self._memo) >= MEMO_ENTRIES:
            self._memo.clear()
        found = self._memo[word] = min(max(ordinary - toxic, 0), FARTHEST)
        return found

    def features(self, text: str | None) -> np.ndarray:
        """What the score depends on: how many windows lie at each distance."""
        memo, distance = self._memo, self.distance
        words = _WORD.findall((text or "").lower())
        found = bytes([memo[w] if w in memo else distance(w) for w in words])
        counts = np.array([found.count(k) for k in range(FARTHEST + 1)], float)
        return np.array([1.0, *np.log1p(counts), *(counts[1:] > 0)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _dictionary(stems: list[tuple[str, int]], size: int) -> bytes:
    """The most frequent stems, the best last, where matches cost least."""
    return "".join(s for s, _ in sorted(stems, key=lambda x: (x[1], x[0]))).encode()[-size:]


def fit_detector(texts: list[str], toxic: list[int]) -> Detector:
    """A detector whose dictionaries come from two thirds of the labelled
    texts and whose calibration comes from the rest."""
    seen: dict[str, list[int]] = {}
    sizes = [1, 1]
    for k, (text, label) in enumerate(zip(texts, toxic)):
        if k % 3:
            sizes[label] += 1
            for stem in {f" {w} "[:STEM] for w in _WORD.findall(text.lower())}:
                seen.setdefault(stem, [0, 0])[label] += 1
    marks = {s for s, (o, t) in seen.items()
             if t >= max(3, SHARE * sizes[1]) and t / sizes[1] >= RATIO * (o + 0.5) / sizes[0]}
    detector = Detector(_dictionary([(s, seen[s][1]) for s in marks], TOXIC_BYTES),
                        _dictionary([(s, n[0]) for s, n in seen.items() if s not in marks and n[0] > 1], ORDINARY_BYTES))
    rest = [k for k in range(len(texts)) if k % 3 == 0]
    detector.weights = logistic_weights(np.array([detector.features(texts[k]) for k in rest]),
                                        np.array([toxic[k] for k in rest], float))
    return detector


def train(docs: DataFrame, labels: DataFrame) -> Detector | None:
    """A detector learnt from a bounded sample of the documents that ``labels``
    (``doc_id``, ``toxic``) covers; nothing if it covers none."""
    labelled = docs.select("doc_id", "text").join(
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    usable = labelled.where(F.col("text").isNotNull())
    rows = usable.join(F.broadcast(chosen(usable, SAMPLE_DOCS)), "doc_id", "left_semi").select(
        "doc_id", excerpt("text", SAMPLE_CHARS).alias("text"), "toxic").collect()
    rows.sort(key=lambda r: r.doc_id)
    if not rows:
        return None
    return fit_detector([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, detector: Detector | None) -> DataFrame:
    """``doc_id`` and ``score`` (the probability that a text is toxic) for every
    row of ``docs``; 0 without a ``detector``."""
    if detector is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = remembered(shared, lambda: shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = [local.score(t) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())],
                                                 names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
