"""Structured Streaming jobs over the source feeds.

Rows may arrive in any order and at any delay, and none is dropped for
lateness, so there is no watermark: per-key state is kept by streaming
aggregation (checkpointed with the query) or re-derived from keyed stores.
Each micro-batch is folded into a stored table by key through
``foreachBatch``.  Values written are totals, never increments, and the
table's mark is the last batch applied, so replaying a batch after a restart
writes the same rows again rather than doubling them.

Tables are kept in buckets of their key; a batch rewrites only the
buckets it touches, so a small late batch does not rewrite the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewatch.functions.times import TimeLike, clock_hours, within
from dosewatch.operators.doses import first_dose_rows
from dosewatch.operators.measures import compliance_summary_of
from dosewatch.operators.orders import drug_selected, with_dose_time
from dosewatch.plans.analyses import alert_time
from dosewatch.plans.incremental import _month_filter, _months_of
from dosewatch.rules import DEFAULT_RULES, Rules
from dosewatch.sources.files import Sources
from dosewatch.sources.schemas import SOURCE_SCHEMAS, SPELL_FIRST_DOSE
from dosewatch.sources.sinks import replace_months
from dosewatch.storage import PartTable, bucket


def source_stream(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of source ``name`` under ``location`` with its declared
    schema.  The table may be one file or a folder of part files."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{location.rstrip('/')}/{name}[.]parquet")


def upsert_by_key(store: PartTable, rows: DataFrame, keys: list[str], schema: T.StructType,
                  mark: str | None = None) -> None:
    """Replace the stored rows of every key in ``rows`` with ``rows``, rewriting
    only the buckets they touch."""
    touched = rows.select(*keys).distinct()
    buckets = [r[0] for r in touched.select(bucket(keys)).distinct().collect()]
    kept = store.read(schema, buckets).join(touched, keys, "left_anti")
    store.replace(kept.unionByName(rows.select(*schema.fieldNames())), bucket(keys), buckets, mark)


def _exactly_once(store: PartTable, apply: Callable[[DataFrame, int], None]):
    """Wrap a batch function so a batch already applied is skipped."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if int(store.mark() or -1) < batch_id:
            apply(batch, batch_id)

    return run


def _run(stream: DataFrame, checkpoint: str, fn, output_mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Landing the form log once ---------------------------------------------------------------

FORM_COPIES = T.StructType(list(SOURCE_SCHEMAS["form_answers"].fields) + [T.StructField("copies", T.LongType())])


def streaming_form_dedup(spark: SparkSession, location: str, store: str, max_files: int | None = None) -> DataFrame:
    """Land the streamed form log with each distinct row once and the number
    of times it arrived."""
    table = PartTable(spark, f"{store}/landing")
    keys = ["answer_id", "updated_at"]
    others = [c for c in SOURCE_SCHEMAS["form_answers"].fieldNames() if c not in keys]
    counted = source_stream(spark, location, "form_answers", max_files).groupBy(*keys).agg(
        F.first(F.struct(*others)).alias("r"), F.count(F.lit(1)).alias("copies")
    )
    rows = counted.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others], "copies")

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(table, batch, keys, FORM_COPIES, mark=str(batch_id))

    _run(rows, f"{store}/checkpoint", _exactly_once(table, apply))
    return table.read(FORM_COPIES).select(*keys, *others, "copies")


# First readable dose per spell ---------------------------------------------------------

ORDER_STATE = T.StructType([
    T.StructField("spell_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("first_dose_at", T.TimestampNTZType()),
    T.StructField("unreadable_versions", T.LongType()),
])
SPELL_DOSE = T.StructType([
    T.StructField("spell_id", T.StringType()),
    T.StructField("first_dose_at", T.TimestampNTZType()),
    T.StructField("orders", T.LongType()),
    T.StructField("unreadable", T.LongType()),
])


def streaming_first_dose(
    spark: SparkSession, location: str, store: str, rules: Rules = DEFAULT_RULES, max_files: int | None = None
) -> DataFrame:
    """Keep each spell's earliest readable prophylaxis dose current as orders
    stream in, with its distinct orders and those with an unreadable version.

    Streaming state is per order (a bounded key, unlike a spell); per-spell
    rows are re-derived for the spells a batch touches."""
    orders_store = PartTable(spark, f"{store}/orders")
    spells_store = PartTable(spark, f"{store}/spells")
    orders = with_dose_time(
        source_stream(spark, location, "med_orders", max_files).filter(
            drug_selected("drug", rules) & F.col("spell_id").isNotNull()
        ),
        rules,
    )
    per_order = orders.groupBy("spell_id", "order_id").agg(
        F.min("dose_at").alias("first_dose_at"),
        F.count_if(F.col("dose_at").isNull()).alias("unreadable_versions"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(orders_store, batch, ["spell_id", "order_id"], ORDER_STATE)
        touched = batch.select("spell_id").distinct()
        spells = (
            orders_store.read(ORDER_STATE).join(touched, "spell_id", "left_semi")
            .groupBy("spell_id")
            .agg(
                F.min("first_dose_at").alias("first_dose_at"),
                F.count(F.lit(1)).alias("orders"),
                F.count_if(F.col("unreadable_versions") > 0).alias("unreadable"),
            )
        )
        upsert_by_key(spells_store, spells, ["spell_id"], SPELL_DOSE, mark=str(batch_id))

    _run(per_order, f"{store}/checkpoint", _exactly_once(spells_store, apply))
    return spells_store.read(SPELL_DOSE)


# Breach alerts -------------------------------------------------------------------------------

ALERT_STATE = T.StructType([
    T.StructField("spell_id", T.StringType()),
    T.StructField("admitted_at", T.TimestampNTZType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("first_dose_at", T.TimestampNTZType()),
])

def alerts_of(state: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adult admissions whose earliest readable dose is missing or later than
    the limit in clock hours, with the instant the breach became certain."""
    late = F.col("first_dose_at").isNull() | (
        clock_hours("admitted_at", "first_dose_at") > rules.dose_limit_hours
    )
    return state.filter(F.col("admitted_at").isNotNull() & (F.col("age") >= rules.min_age) & late).select(
        "spell_id", "admitted_at", alert_time("admitted_at", rules.dose_limit_hours).alias("alert_at"), "first_dose_at"
    )


def streaming_breach_alerts(
    spark: SparkSession, location: str, store: str, rules: Rules = DEFAULT_RULES, as_of: TimeLike = None
) -> DataFrame:
    """Alerts due at ``as_of`` (by default, after all data) for adult admissions
    without a readable prophylaxis dose within the limit.

    Spells and orders arrive as one tagged stream.  The per-spell state
    (admission, age, earliest dose) is kept by streaming aggregation and stored,
    and alerts are read off it: one appears once its ``alert_at`` has passed, even
    if no row arrived since, and is withdrawn if a dose in time arrives late."""
    state_store = PartTable(spark, f"{store}/state")
    spells = source_stream(spark, location, "spells").select(
        "spell_id", "admitted_at", "age", F.lit(None).cast("timestamp_ntz").alias("dose_at")
    )
    doses = with_dose_time(source_stream(spark, location, "med_orders").filter(drug_selected("drug", rules)), rules)
    doses = doses.filter(F.col("spell_id").isNotNull() & F.col("dose_at").isNotNull()).select(
        "spell_id", F.lit(None).cast("timestamp_ntz").alias("admitted_at"), F.lit(None).cast("int").alias("age"), "dose_at"
    )
    state = spells.unionByName(doses).groupBy("spell_id").agg(
        F.max("admitted_at").alias("admitted_at"), F.max("age").alias("age"), F.min("dose_at").alias("first_dose_at")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(state_store, batch, ["spell_id"], ALERT_STATE, mark=str(batch_id))

    _run(state, f"{store}/checkpoint", _exactly_once(state_store, apply))
    return alerts_of(state_store.read(ALERT_STATE), rules).filter(within("alert_at", None, as_of))


# Live compliance counts -------------------------------------------------------------------

LIVE_TABLES = ("spells", "ward_stays", "form_answers", "med_orders")
#: A landed row has the fields of its own table, and the others are null.
LANDED = T.StructType([T.StructField(t, SOURCE_SCHEMAS[t]) for t in LIVE_TABLES])


def landed_rows(landing: PartTable, table: str, batches: list[int] | None = None) -> DataFrame:
    """The rows of ``table`` that landed, or those of some ``batches``."""
    parts = [p for p in landing.parts() if p.startswith(f"{table}-")] if batches is None else [f"{table}-{b}" for b in batches]
    return landing.read(LANDED, parts).select(f"{table}.*")


def streaming_compliance_counts(
    spark: SparkSession,
    location: str,
    store: str,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Keep the spell-level summary current as spells, ward rows, answers and
    orders arrive.  The four feeds form one tagged stream; each batch lands
    its rows in one pass (as a part per table named by the batch, so a replay
    rewrites the same parts) and recomputes only the first doses of the admission
    months of the spells it names, from everything landed so far.  The period
    applies to what is returned, not to what is kept."""
    landing = PartTable(spark, f"{store}/landing")
    first_doses = PartTable(spark, f"{store}/first-doses")
    empty = {t: F.lit(None).cast(SOURCE_SCHEMAS[t]) for t in LIVE_TABLES}
    tagged = None
    for t in LIVE_TABLES:
        s = source_stream(spark, location, t)
        s = s.select(*[(F.struct(*s.columns) if u == t else empty[u]).alias(u) for u in LIVE_TABLES])
        tagged = s if tagged is None else tagged.unionByName(s)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = F.coalesce(*[F.when(F.col(t).isNotNull(), t) for t in LIVE_TABLES])
        landing.replace(batch, F.concat(table, F.lit(f"-{batch_id}")), [f"{t}-{batch_id}" for t in LIVE_TABLES], gather=False)
        touched = None
        for t in LIVE_TABLES:
            ids = landed_rows(landing, t, [batch_id]).select("spell_id")
            touched = ids if touched is None else touched.unionByName(ids)
        landed = Sources(
            patients=spark.createDataFrame([], SOURCE_SCHEMAS["patients"]),
            **{t: landed_rows(landing, t) for t in LIVE_TABLES},
        )
        months = _months_of(
            landed.spells.join(touched.distinct(), "spell_id", "left_semi").select(F.trunc("admitted_at", "month").alias("month"))
        )
        if months:
            rows = first_dose_rows(replace(landed, spells=landed.spells.filter(_month_filter(months))), rules=rules)
            replace_months(first_doses, rows, months, str(batch_id))
        else:
            first_doses.set_mark(str(batch_id))

    _run(tagged, f"{store}/checkpoint", _exactly_once(first_doses, apply), output_mode="append")
    return compliance_summary_of(first_doses.read(SPELL_FIRST_DOSE).filter(within("admitted_at", start, end)))
