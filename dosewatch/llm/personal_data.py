"""Finding e-mail and network addresses, card and phone numbers in texts.

Strict patterns give the base spans.  They miss what stands too close to something
else: a phone number followed by another number is read as one number that is too
long.  So looser patterns propose spans as well, which may overlap, and boosted trees
judge each by its format and by the words around it.  They learn from the strict
patterns' own decisions, but aren't told of other numbers near a span, so that they go
by what such data looks like.  For each kind, proposals above a threshold are added
where no base span of that kind lies.  The threshold is the lowest at which
``PRECISION`` of the proposals in documents not learnt from belong to base spans.

Everything runs in Spark's own functions.  Null texts count as empty.  Rows that repeat
a document get a result each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.llm.common import held_out, staged

#: Proposals that the trees learn from, chosen by a hash.
TRAINING_ROWS = 20_000
#: Share of accepted proposals that must be right where that can be told.
PRECISION = 0.9
#: Characters around a span in which words are looked for, and how many of them count.
NEAR, CONTEXT = 64, 24
CUE_WORDS = r"(?i)\b(?:e-?mail|mail|phone|tel|call|fax|mobile|contact|card|visa|account|ip|host|server|address)\b"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _digits_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda span: F.length(_digits(span)).between(least, most)


_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _in_range(span: Column) -> Column:
    """Four numbers of at most 255."""
    return span.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """``pattern`` and ``accepted`` define base spans, ``proposal`` is the looser pattern.

    Patterns only start where a run of their characters does, and don't step back,
    so a long text without a match takes no longer than others."""

    name: str
    pattern: str
    accepted: Callable[[Column], Column]
    proposal: str


_LOCAL = r"A-Za-z0-9._%+-"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda span: F.lit(True),
         r"(?<![^\s@<>(),;:])[^\s@<>(),;:]++@[^\s@<>(),;:]++"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _in_range,
         r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda span: _digits_between(16, 19)(span) & F.call_function("luhn_check", _digits(span)),
         r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![0-9])"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digits_between(8, 15),
         r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _running_sum(values: Column, step: int = 256) -> Column:
    """The sum of an array up to each of its elements, by way of sums of ``step``
    elements, so that texts with very many spans stay cheap."""

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("long"), lambda a, b: a + b)

    def build(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / step).cast("int")),
                             lambda b: total(F.slice(v, b * step + 1, F.lit(step))))
        before = _let(blocks, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))
        return _let(before, lambda s: F.transform(
            v, lambda _, i: s[F.floor(i / step).cast("int")] + total(F.slice(v, i - i % step + 1, i % step + 1))))

    return F.when(F.size(values) > 0, _let(values, build)).otherwise(F.array().cast("array<long>"))


def _matches(text: Column, pattern: str, fields: Callable[..., Column]) -> Column:
    """An array of ``fields(span, start, text before, text after)`` for each match of
    ``pattern``.  Positions follow from the lengths of the matches and of what lies
    between them."""

    def place(spans: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            lengths = F.transform(spans, lambda _, i: (
                F.length(gaps[i]) + F.when(i > 0, F.length(spans[i - 1])).otherwise(0)).cast("long"))
            return _let(_running_sum(lengths), lambda starts: F.transform(
                spans, lambda span, i: fields(span, starts[i], gaps[i], gaps[i + 1])))

        return F.when(F.size(spans) > 0, _let(F.split(text, pattern, -1), with_gaps))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


_SPAN = "struct<kind:int,start:long,end:long>"
FORMAT = ("length", "digits", "marks", "dots", "plus", "bracket", "checksum", "in_range")
AROUND = ("letter_before", "letter_after", "cue_before", "letters_before", "letters_after")
_PROPOSAL = f"struct<kind:int,start:long,end:long,{','.join(f'{f}:double' for f in FORMAT + AROUND)}>"


def _features(span: Column, before: Column, after: Column) -> list[Column]:
    digits = _digits(span)
    before, after = F.right(before, F.lit(NEAR)), F.left(after, F.lit(NEAR))
    # Without the numbers and marks next to the span.
    near = F.right(F.regexp_replace(before, r"[^\p{L}]++$", ""), F.lit(CONTEXT))
    next_to = F.left(F.regexp_replace(after, r"^[^\p{L}]++", ""), F.lit(CONTEXT))
    return [
        F.length(span), F.length(digits), F.length(span) - F.length(digits), F.length(F.regexp_replace(span, r"[^.]", "")),
        span.startswith("+"), span.contains("("), F.call_function("luhn_check", digits), _in_range(span),
        before.rlike(r"\p{L}$"), after.rlike(r"^\p{L}"), near.rlike(CUE_WORDS),
        F.length(F.regexp_replace(near, r"[^\p{L}]", "")), F.length(F.regexp_replace(next_to, r"[^\p{L}]", "")),
    ]


def _scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, numbered, its ``base`` spans and the ``proposed`` ones."""
    base, proposed = [], []
    for k, kind in enumerate(KINDS):
        def one(span, start, *_, k=k, kind=kind):
            return F.struct(F.lit(k), start, start + F.length(span), F.coalesce(kind.accepted(span), F.lit(False)))

        def guess(span, start, before, after, k=k):
            features = [F.coalesce(c.cast("double"), F.lit(0.0)) for c in _features(span, before, after)]
            return F.struct(F.lit(k), start, start + F.length(span), *features)

        found = F.filter(_matches(F.col("text"), kind.pattern, one), lambda s: s["col4"])
        base.append(F.coalesce(F.transform(found, lambda s: F.struct(s["col1"], s["col2"], s["col3"])).cast(f"array<{_SPAN}>"),
                               F.array().cast(f"array<{_SPAN}>")))
        proposed.append(F.coalesce(_matches(F.col("text"), kind.proposal, guess).cast(f"array<{_PROPOSAL}>"),
                                   F.array().cast(f"array<{_PROPOSAL}>")))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return staged(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*base).alias("base"),
                               F.concat(*proposed).alias("proposed")), "personal-spans")


def _proposals(scanned: DataFrame) -> DataFrame:
    """The proposed spans as rows; ``label`` is 1 for those that overlap a base span of
    their kind."""
    nothing = F.lit(None).cast(_PROPOSAL)
    base = scanned.select("row", "doc_id", F.explode("base").alias("b"), nothing.alias("p"))
    rows = base.unionByName(scanned.select("row", "doc_id", F.lit(None).cast(_SPAN).alias("b"), F.explode("proposed").alias("p")))
    rows = rows.withColumns({"kind": F.coalesce("b.kind", "p.kind"), "start": F.coalesce("b.start", "p.start"),
                             "turn": F.col("p").isNotNull()})
    forth = Window.partitionBy("row", "kind").orderBy("start", "turn").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("row", "kind").orderBy(F.desc("start"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, 0)
    near = rows.withColumns({"reached": F.max("b.end").over(forth), "ahead": F.min("b.start").over(back)}).filter("turn")
    overlaps = (F.col("reached") > F.col("p.start")) | (F.col("ahead") < F.col("p.end"))
    return staged(near.select("row", "doc_id", F.coalesce(overlaps, F.lit(False)).cast("double").alias("label"), "p.*"), "proposals")


def train(proposals: DataFrame) -> tuple[PipelineModel, dict[int, float]] | None:
    """Trees that tell base spans from other proposals, and each kind's threshold;
    nothing if there aren't both to learn from."""
    held = held_out(F.col("doc_id"))
    sample = staged(proposals.where(~held).orderBy(F.xxhash64("doc_id", "kind", "start"), "doc_id", "kind", "start")
                    .limit(TRAINING_ROWS), "training-proposals")
    if sample.select("label").distinct().count() < 2:
        return None
    features = VectorAssembler(inputCols=["kind", *FORMAT, *AROUND], outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=4, minInstancesPerNode=20, seed=1).fit(features.transform(sample))
    model = PipelineModel([features, trees])
    scores = (score(proposals.where(held), model).groupBy("kind", F.floor(F.col("score") * 200).cast("int").alias("step"))
              .agg(F.count("*").alias("n"), F.sum("label").alias("right")).collect())  # at most 201 rows a kind
    thresholds = {}
    for kind in {r.kind for r in scores}:
        n = right = 0
        for r in sorted((r for r in scores if r.kind == kind), key=lambda r: -r.step):
            n, right = n + r.n, right + r.right
            if right >= PRECISION * n:
                thresholds[kind] = r.step / 200
    return model, thresholds


def score(proposals: DataFrame, model: PipelineModel) -> DataFrame:
    """``proposals`` with how likely each is what its kind says."""
    return model.transform(proposals).withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): how many base spans of each
    kind it has, these as text (``base``: ``kind:start:end`` in characters, by kind and
    start, joined by commas), how many the trees add, and all ``spans`` written alike."""
    scanned = _scan(docs)
    proposals = _proposals(scanned)
    learnt = train(proposals)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind.name}")
              for k, kind in enumerate(KINDS)]
    found = scanned.select("row", "doc_id", *counts, "base")
    if learnt is None or not learnt[1]:
        added = F.array().cast(f"array<{_SPAN}>")
    else:
        model, thresholds = learnt
        least = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
        chosen = score(proposals.where("label = 0"), model).where(F.col("score") >= least[F.col("kind")])
        found = found.join(chosen.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")), "row", "left")
        added = F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))
    return found.select(
        "doc_id", *[f"n_{kind.name}" for kind in KINDS], _written(F.col("base")).alias("base"),
        F.size(added).cast("long").alias("n_added"), _written(F.array_sort(F.concat("base", added))).alias("spans"))
