"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the characters in its words.  The probabilities of
all languages lie side by side in arrays sorted by the hash of the n-gram, so
one search finds them for every language.  A text gets the language whose
model gives it the lowest cross-entropy per character, over its whole length.
It is rejected if that exceeds the limit found for the language on labelled
texts that the models have not seen; a language with too few texts to spare any
has no limit.

Null texts and texts without a letter get ``und`` with score 0 and are
rejected.  Texts of a few letters are never rejected for their cross-entropy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewatch.llm.common import chosen, excerpt, remembered

UNDETERMINED = "und"
#: Longest n-gram; characters that stand for a word's start and end.
ORDER, START, END = 4, "\x02", "\x03"
#: Labelled documents per language that the models are fitted on, fewer if there are
#: more languages than that many documents in all allow; a further quarter as many set
#: the rejection limits.
SAMPLE_DOCS, ALL_SAMPLE_DOCS = 400, 20_000
#: Characters of each that are used; longer texts give some from all over.
SAMPLE_CHARS = 20_000
#: Labelled documents that a language needs for a rejection limit.
FEWEST_DOCS = 5
#: A text is rejected at this multiple of the highest cross-entropy seen, if it
#: has so many letters.
SLACK, SURE_LETTERS = 1.15, 20
#: Strings between white space that a task remembers the entropies of.
MEMO_ENTRIES = 200_000
#: How fast the score falls as other languages come near.
SHARPNESS = 8.0

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _words(chunk: str) -> list[str]:
    """The runs of letters in ``chunk``, in lower case."""
    chunk = chunk.lower()
    if chunk.isalpha():
        return [chunk]
    return "".join([c if c.isalpha() else " " for c in chunk]).split()


def _grams(words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each character to predict lies, and for every length up to ORDER
    the hash of the n-gram that ends at each place."""
    text = "".join([START * (ORDER - 1) + w + END for w in words])
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = [np.zeros(len(codes), np.uint64)]
    with np.errstate(over="ignore"):
        for _ in range(ORDER):
            longer = codes + np.uint64(1)
            longer[1:] += hashes[-1][:-1] * _MULTIPLIER
            hashes.append(longer)
    return np.flatnonzero(codes != ord(START)), hashes


@dataclass
class CharacterModels:
    """For each n-gram length, sorted hashes with a column of values for each
    language: probabilities of n-grams, and the share that a context leaves to
    shorter ones."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    limits: np.ndarray | None = None

    def probability(self, length: int, ends: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """Per language, the probability of characters whose n-grams of each
        length have the hashes ``ends`` and the contexts ``before``."""
        if not length:
            return np.full((len(ends[0]), len(self.languages)), self.unseen)
        keys, values = self.grams[length]
        at = np.minimum(np.searchsorted(keys, ends[length]), len(keys) - 1)
        out = values[at]
        new = np.flatnonzero(keys[at] != ends[length])
        if len(new):
            shorter = self.probability(length - 1, [h[new] for h in ends], [h[new] for h in before])
            out[new] = shorter * self._left(length, before[length][new])
        return out

    def _left(self, length: int, context: np.ndarray) -> np.ndarray:
        keys, values = self.contexts[length]
        at = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
        return np.where((keys[at] == context)[:, None], values[at], 1.0)

    def entropies(self, chunks: list[str]) -> np.ndarray:
        """For each chunk, its letters and word ends, then its total negative
        log-probability by language."""
        words = [_words(c) for c in chunks]
        flat = [w for ws in words for w in ws]
        out = np.zeros((len(chunks), 1 + len(self.languages)))
        if not flat:
            return out
        places, hashes = _grams(flat)
        logs = -np.log(self.probability(ORDER, [h[places] for h in hashes],
                                        [hashes[0][places], *[h[places - 1] for h in hashes[:-1]]]))
        owner = np.repeat(np.arange(len(chunks)), [sum(len(w) + 1 for w in ws) for ws in words])
        out[:, 0] = np.bincount(owner, minlength=len(chunks))
        for k in range(len(self.languages)):
            out[:, k + 1] = np.bincount(owner, logs[:, k], len(chunks))
        return out


def fit_models(texts: dict[str, list[str]]) -> CharacterModels:
    """Interpolated Kneser-Ney models of the words in each language's texts."""
    languages = sorted(texts)
    n = len(languages)
    counted = [Counter(w for t in texts[lang] for c in t.split() for w in _words(c)) for lang in languages]
    words = [w for c in counted for w in c]
    places, hashes = _grams(words)
    sizes = np.array([len(w) + 1 for w in words], int)
    weight = np.repeat(np.array([v for c in counted for v in c.values()], float), sizes)
    language = np.repeat(np.repeat(np.arange(n), [len(c) for c in counted]), sizes)
    # From the longest n-grams down: these count occurrences, shorter ones the
    # different characters seen before them.
    tables: dict[int, tuple] = {}
    for length in range(ORDER, 0, -1):
        keys, first, group = np.unique(hashes[length][places], return_index=True, return_inverse=True)
        counts = np.bincount(group * n + language, weight, len(keys) * n).reshape(-1, n)
        tables[length] = keys, places[first], counts
        held, language = np.nonzero(counts)
        places, weight = places[first][held], np.ones(len(held))
    models = CharacterModels(languages, [(np.zeros(0), np.zeros(0))], [(np.zeros(0), np.zeros(0))],
                             1 / (len(tables[1][0]) + 1))
    for length in range(1, ORDER + 1):
        keys, ends, counts = tables[length]
        once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        before = hashes[length - 1][ends - 1] if length > 1 else np.zeros(len(ends), np.uint64)
        contexts, group = np.unique(before, return_inverse=True)
        total, kinds = (np.stack([np.bincount(group, x[:, k], len(contexts)) for k in range(n)], 1)
                        for x in (counts, (counts > 0).astype(float)))
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        shorter = models.probability(length - 1, [h[ends] for h in hashes],
                                     [hashes[0][ends], *[h[ends - 1] for h in hashes[:-1]]])
        seen = np.maximum(counts - discount, 0) / np.maximum(total[group], 1)
        models.grams.append((keys, seen + left[group] * shorter))
        models.contexts.append((contexts, left))
    return models


class Identifier:
    """Applies ``models`` to texts, remembering the strings it has met."""

    def __init__(self, models: CharacterModels):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self._memo: dict[str, int] = {}
        self._rows = np.zeros((0, 1 + len(self.models.languages)))

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """The rows of ``entropies`` summed over each whole text."""
        if len(self._memo) > MEMO_ENTRIES:
            self._forget()
        memo = self._memo
        chunks = [(t or "").split() for t in texts]
        new = list(set().union(*chunks).difference(memo))
        memo.update(zip(new, range(len(memo), len(memo) + len(new))))
        self._rows = np.concatenate([self._rows, self.models.entropies(new)])
        return np.stack([self._rows[np.fromiter(map(memo.__getitem__, one), int, len(one))].sum(0) if one else np.zeros(self._rows.shape[1])
                         for one in chunks])

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, cross-entropy per character and rejection of each text."""
        totals = self.totals(texts)
        entropy = totals[:, 1:] / np.maximum(totals[:, :1], 1)
        best = entropy.argmin(1)
        least = entropy.min(1)
        empty = totals[:, 0] == 0
        score = np.where(empty, 0.0, 1 / np.exp(SHARPNESS * (least[:, None] - entropy)).sum(1))
        limits = self.models.limits
        far = np.zeros(len(texts), bool) if limits is None else (
            (least > limits[best]) & (totals[:, 0] >= SURE_LETTERS))
        names = [UNDETERMINED if e else self.models.languages[b] for e, b in zip(empty, best)]
        return names, score, least, empty | far


def train(labelled: DataFrame) -> CharacterModels | None:
    """Models learnt from a bounded sample of the rows of ``labelled``
    (``doc_id``, ``text``, ``lang``) that have a text and a language; nothing if there
    are none."""
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    languages = usable.agg(F.approx_count_distinct("lang")).first()[0] or 1
    docs = max(1, min(SAMPLE_DOCS, ALL_SAMPLE_DOCS // languages))
    ids = chosen(usable, docs + docs // 4, "lang")
    rows = usable.join(F.broadcast(ids), "doc_id", "left_semi").withColumn("text", excerpt("text", SAMPLE_CHARS)).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        texts.setdefault(row.lang, []).append(row.text)
    if not texts:
        return None
    models = fit_models({lang: [t for k, t in enumerate(ts) if k % 5 or len(ts) < FEWEST_DOCS] for lang, ts in texts.items()})
    limits = []
    for k, lang in enumerate(models.languages):
        if len(texts[lang]) < FEWEST_DOCS:  # the model has seen them all
            limits.append(np.inf)
            continue
        totals = Identifier(models).totals(texts[lang][::5])
        sure = totals[totals[:, 0] >= SURE_LETTERS]
        limits.append(SLACK * (sure[:, k + 1] / sure[:, 0]).max() if len(sure) else np.inf)
    models.limits = np.array(limits)
    return models


def identify_languages(docs: DataFrame, models: CharacterModels | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1, how far the language leads),
    ``cross_entropy`` and ``rejected`` for every row of ``docs``.  Without ``models``
    every language is undetermined, and only texts without letters are rejected."""
    if models is None:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("cross_entropy"),
            (~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = remembered(shared, lambda: Identifier(shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = identifier.identify(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *[pa.array(x) for x in found]],
                    names=["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("cross_entropy", T.DoubleType()),
                           T.StructField("rejected", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(identify, schema)
