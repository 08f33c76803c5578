"""Jobs that keep a table current as the extract changes.

They write tables kept in parts (see ``PartTable``), whose parts are replaced
once their new rows are complete, so a rerun, or a restart after a stop
mid-write, leaves exactly one consistent table.  Merges take the newest version
per key with one partially aggregated ``max_by``, so no key ever needs its
versions sorted in one task.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewatch.functions.times import TimeLike, month_start, ntz_literal, time_text, within
from dosewatch.operators.doses import FIRST_DOSE_COLUMNS, first_dose_rows
from dosewatch.operators.measures import compliance_summary_of
from dosewatch.rules import DEFAULT_RULES, Rules
from dosewatch.sources.files import Sources
from dosewatch.sources.schemas import DETAIL, SOURCE_SCHEMAS, SPELL_FIRST_DOSE, SUMMARY
from dosewatch.sources.sinks import replace_months
from dosewatch.storage import PartTable, bucket, stored_once


# Latest version per key -----------------------------------------------------------


def newest_per_key(rows: DataFrame, key: str, version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the largest ``version``.  Rows sharing
    key and version are copies, so the pick is unique."""
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("r"))
    return picked.select(key, *[F.col(f"r.{c}").alias(c) for c in others])


def merge_latest(
    spark: SparkSession,
    store: str,
    batch: DataFrame,
    key: str,
    version: str = "updated_at",
    with_versions: bool = True,
) -> DataFrame:
    """Merge a batch into the stored current table.

    The store keeps the current rows and the distinct (key, version) pairs
    ever seen, so ``versions`` counts each version once however often a
    batch is replayed, and the result does not depend on batch order or
    splitting: it is the newest version per key over the union of all
    batches.  A stored version newer than an incoming one is kept.

    Both are kept in buckets of the key, and a batch rewrites only those it
    touches."""
    part = bucket([key])
    batch = stored_once(batch, "batch")
    touched = [r[0] for r in batch.select(part).distinct().collect()]
    rows, seen = PartTable(spark, f"{store}/rows"), PartTable(spark, f"{store}/versions")
    schema, pairs = batch.schema, T.StructType([batch.schema[key], batch.schema[version]])
    if touched:
        rows.replace(newest_per_key(rows.read(schema, touched).unionByName(batch), key, version), part, touched)
    current = rows.read(schema)
    if not with_versions:
        return current
    if touched:
        known = seen.read(pairs, touched).unionByName(batch.select(key, version)).distinct()
        seen.replace(known, part, touched)
    counts = seen.read(pairs).groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return current.join(counts, key, "left")


# Month refresh by high-water mark -------------------------------------------------

_MARKED = ("spells", "form_answers", "med_orders")


def _latest_update(sources: Sources) -> str | None:
    stamps = [getattr(sources, t).agg(F.max("updated_at").alias("m")) for t in _MARKED]
    both = stamps[0].unionByName(stamps[1]).unionByName(stamps[2]).agg(F.max("m")).first()[0]
    return None if both is None else time_text(both)


def _months_of(df: DataFrame, column: str = "month") -> list[str]:
    """The distinct months of ``df`` as ``YYYY-MM`` (one value per calendar
    month, so the list stays small however large ``df`` is)."""
    return sorted(r[0] for r in df.select(F.date_format(column, "yyyy-MM")).distinct().collect() if r[0])


def _month_filter(months: list[str]) -> Column:
    """Admitted in one of ``months``, as ranges of the time itself, which reach
    the scan; neighbouring months share a range."""
    ranges: list[list[str]] = []
    for month in sorted(months):
        year, number = map(int, month.split("-"))
        after = f"{year + number // 12:04d}-{number % 12 + 1:02d}"
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = after
        else:
            ranges.append([month, after])
    wanted = F.lit(False)
    for first, after in ranges:
        low, high = (F.lit(f"{m}-01 00:00:00").cast("timestamp_ntz") for m in (first, after))
        wanted = wanted | ((F.col("admitted_at") >= low) & (F.col("admitted_at") < high))
    return wanted


WARD_STATE = T.StructType([T.StructField("spell_id", T.StringType()), T.StructField("wards", T.LongType())])


def _ward_state(ward_stays: DataFrame) -> DataFrame:
    """Per spell, one number that changes with its ward rows, in any order.  The
    table carries no stamps, so this is how its changes show."""
    one = F.pmod(F.xxhash64("admission_ward", "last_ward"), F.lit(1 << 40))
    return ward_stays.groupBy("spell_id").agg(F.sum(one + 1).alias("wards"))


def refresh_changed_months(
    spark: SparkSession,
    sources: Sources,
    store: str,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fold rows that arrived since the last run into the stored first-dose
    table, recomputing only the admission months they touch.

    Rows updated after the stored mark name spells, and so do ward rows that
    differ from those of the last run.  Every admission month of such a spell is
    recomputed from all input rows and replaces that month in the store; the new
    mark is published with it.  The first run (no mark) computes every month.
    The store always holds whole months of all history; ``start`` and ``end``
    choose what is returned, so the result doesn't depend on the periods of
    earlier runs.
    """
    table, ward_table = PartTable(spark, f"{store}/months"), PartTable(spark, f"{store}/wards")
    mark, new_mark = table.mark(), _latest_update(sources)
    wards = stored_once(_ward_state(sources.ward_stays), "ward-state")
    if mark is None:
        months = _months_of(sources.spells.select(month_start("admitted_at").alias("month")))
    else:
        after = F.col("updated_at") > F.lit(mark).cast("timestamp_ntz")
        known = ward_table.read(WARD_STATE).withColumnRenamed("wards", "known")
        rewarded = wards.join(known, "spell_id", "full").filter(~F.col("wards").eqNullSafe(F.col("known")))
        touched = (
            sources.spells.filter(after).select("spell_id")
            .unionByName(sources.form_answers.filter(after).select("spell_id"))
            .unionByName(sources.med_orders.filter(after).select("spell_id"))
            .unionByName(rewarded.select("spell_id"))
            .filter(F.col("spell_id").isNotNull())
            .distinct()
        )
        now = sources.spells.join(touched, "spell_id", "left_semi").select(month_start("admitted_at").alias("month"))
        before = table.read(SPELL_FIRST_DOSE).join(touched, "spell_id", "left_semi").select("month")
        months = _months_of(now.unionByName(before))
    if months:
        rows = first_dose_rows(replace(sources, spells=sources.spells.filter(_month_filter(months))), rules=rules)
        replace_months(table, rows, months, new_mark)
        ward_table.replace(wards)  # last: a run that stops before it finds the same months again
    elif new_mark != mark:
        table.set_mark(new_mark)
    return table.read(SPELL_FIRST_DOSE).filter(within("admitted_at", start, end)).select(*FIRST_DOSE_COLUMNS)


# Month-by-month backfill --------------------------------------------------------------


def _month_range(first: _dt.datetime, last: _dt.datetime) -> list[str]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_history(
    spark: SparkSession,
    sources: Sources,
    store: str,
    months_per_pass: int = 6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the spell summary for every admission month from the earliest
    to the latest admission, a few months per pass.

    Every pass publishes its months when their rows are complete, with a mark that
    names the months done so far, so a restart of a run that stopped midway skips
    them.  A call after a finished run starts again, so it sees rows that came
    since.  A spell's result never depends on other spells, so each pass filters
    the spells to its months and every month equals the single run over the whole
    span."""
    table = PartTable(spark, store)
    bounds = sources.spells.agg(F.min("admitted_at"), F.max("admitted_at")).first()
    if bounds[0] is not None:
        done = (table.mark() or "").split()
        pending = [m for m in _month_range(bounds[0], bounds[1]) if m not in done]
        for i in range(0, len(pending), months_per_pass):
            chunk = pending[i:i + months_per_pass]
            summary = compliance_summary_of(
                first_dose_rows(replace(sources, spells=sources.spells.filter(_month_filter(chunk))), rules=rules)
            )
            done = done + chunk if i + months_per_pass < len(pending) else []
            replace_months(table, summary, chunk, " ".join(done))
    return table.read(SUMMARY)


# Quarantine ------------------------------------------------------------------------------

MISSING_SPELL, UNKNOWN_SPELL, UNKNOWN_PATIENT, REPEAT = "missing_spell", "unknown_spell", "unknown_patient", "repeat"


def _flag_known(df: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: whether ``df[key]`` is among ``ids``.

    The unknown keys are found by comparing the distinct keys of both sides
    (one row per key, so no hot key survives) and stored, and rows are then
    flagged by joining to that short list.  Spark knows the size of what is stored,
    so it broadcasts a small list without shuffling the rows first."""
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    unknown = keys.join(ids.select(key).distinct(), key, "left_anti")
    unknown = stored_once(unknown, "unknown-ids").withColumn(name, F.lit(False))
    return df.join(unknown, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(True)))


def quarantine_rows(sources: Sources) -> dict[str, DataFrame]:
    """Per source table, its distinct rows with how many copies arrived and
    the first reason (if any) that sets them aside."""
    spells_ids = sources.spells.select("spell_id")
    out = {}
    for name in SOURCE_SCHEMAS:
        df = getattr(sources, name)
        cols = df.columns
        copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        reason = F.lit(None).cast("string")
        if name in ("form_answers", "med_orders", "ward_stays"):
            copies = _flag_known(copies, spells_ids, "spell_id", "known")
            reason = F.when(F.col("spell_id").isNull(), F.lit(MISSING_SPELL)).when(~F.col("known"), F.lit(UNKNOWN_SPELL))
        elif name == "spells":
            copies = _flag_known(copies, sources.patients.select("patient_id"), "patient_id", "known")
            reason = F.when(~F.col("known"), F.lit(UNKNOWN_PATIENT))
        out[name] = copies.withColumn("reason", reason).select(*cols, "copies", "reason")
    return out


CLEAN, SET_ASIDE = "clean", "quarantine"


def _with_reason(name: str) -> T.StructType:
    return T.StructType([*SOURCE_SCHEMAS[name].fields, T.StructField("reason", T.StringType())])


def quarantine_bad_rows(spark: SparkSession, sources: Sources, store: str) -> DataFrame:
    """Set aside rows that cannot be used, with a reason, write clean and
    quarantined rows per table, and count quarantined rows per table and
    reason.  Of exact copies of a usable row, one stays clean.

    Both kinds of rows of a table are the two parts of one stored table, so each
    source is compared and written once, and the counts are taken from what is stored."""
    result = None
    for name, rows in quarantine_rows(sources).items():
        times = F.col("copies").cast("int")
        reasons = F.when(F.col("reason").isNotNull(), F.array_repeat("reason", times)).otherwise(
            F.concat(F.array(F.lit(None).cast("string")), F.array_repeat(F.lit(REPEAT), times - 1)))
        arrived = rows.withColumn("reason", F.explode(reasons)).select(*_with_reason(name).fieldNames())
        part = F.when(F.col("reason").isNull(), CLEAN).otherwise(SET_ASIDE)
        PartTable(spark, f"{store}/{name}").replace(arrived, part, [CLEAN, SET_ASIDE], gather=False)
        counts = read_quarantine(spark, store, name).groupBy(F.lit(name).alias("source_table"), "reason").agg(
            F.count(F.lit(1)).alias("rows"))
        result = counts if result is None else result.unionByName(counts)
    return result


def read_quarantine(spark: SparkSession, store: str, name: str) -> DataFrame:
    return PartTable(spark, f"{store}/{name}").read(_with_reason(name), [SET_ASIDE])


def read_clean(spark: SparkSession, store: str, name: str) -> DataFrame:
    return PartTable(spark, f"{store}/{name}").read(SOURCE_SCHEMAS[name], [CLEAN])


# Publishing the report rows ----------------------------------------------------------------


def whole_months(start: TimeLike, end: TimeLike) -> tuple[_dt.datetime | None, _dt.datetime | None]:
    """The period from the start of ``start``'s month to the last microsecond of ``end``'s."""
    first, last = (None if t is None else _dt.datetime.fromisoformat(time_text(t)) for t in (start, end))
    if first is not None:
        first = _dt.datetime(first.year, first.month, 1)
    if last is not None:
        last = _dt.datetime(last.year + last.month // 12, last.month % 12 + 1, 1) - _dt.timedelta(microseconds=1)
    return first, last


def publish_detail(
    spark: SparkSession, detail: DataFrame, store: str, start: TimeLike = None, end: TimeLike = None
) -> DataFrame:
    """Write report rows as a typed table partitioned by admission month and
    return the whole published table.  ``detail`` holds the rows of the whole
    months from ``start`` to ``end``; these months are replaced, and those
    without rows become empty."""
    typed = stored_once(detail.to(DETAIL), "report-rows")
    table = PartTable(spark, store)
    first, last = (None if t is None else f"{t:%Y-%m}" for t in whole_months(start, end))
    covered = {m for m in table.parts() if (first is None or m >= first) and (last is None or m <= last)}
    months = sorted(covered | set(_months_of(typed)))
    if months:
        replace_months(table, typed, months)
    return table.read(DETAIL)


# Each source table that records an event, with the column holding the event time.
EVENT_TIME_COLUMNS = (("form_answers", "answered_at"), ("med_orders", "ordered_at"))


def late_arrival_report(sources: Sources, late_hours: int = 24) -> DataFrame:
    """Per source table and arrival day (the date of ``updated_at``): rows that
    arrived, those that arrived more than ``late_hours`` after the event they
    record, and those with no event time.  Repeated rows count each time.

    Late rows are what make ``refresh_changed_months`` reopen closed months, so
    this shows how far back each day's extract reaches.  Each table is grouped
    on its own with map-side partial counts, so a day holding most of the rows
    still sends one partial row per task to the shuffle; the two small results
    are then unioned."""
    late_after = F.expr(f"INTERVAL {int(late_hours)} HOURS")
    parts = []
    for name, event in EVENT_TIME_COLUMNS:
        df = getattr(sources, name)
        parts.append(
            df.groupBy(F.lit(name).alias("table_name"), F.to_date("updated_at").alias("arrival_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("updated_at") > F.col(event) + late_after).alias("late_rows"),
                F.count_if(F.col(event).isNull()).alias("untimed_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


# Which months later arrivals reopen ---------------------------------------------------------


def stale_report_months(
    spells: DataFrame,
    changed: dict[str, DataFrame],
    patient_changes: DataFrame,
    since: TimeLike = None,
) -> DataFrame:
    """Per admission month and source table, the spells with a row updated after
    ``since`` (NULL: ever): the months to publish again.

    ``changed`` holds the tables whose rows name a spell.  A change to a patient
    touches all of that patient's spells.  Each table is reduced to distinct ids
    before it meets the spells, so a spell or patient with very many changes joins
    as one row."""

    def ids(rows: DataFrame, key: str) -> DataFrame:
        if since is not None:
            rows = rows.filter(F.col("updated_at") > ntz_literal(since))
        return rows.select(key).distinct()

    known = spells.groupBy("spell_id").agg(F.first("patient_id").alias("patient_id"), F.first("admitted_at").alias("admitted_at"))
    touched = None
    for name, rows in changed.items():
        named = ids(rows, "spell_id").select(F.lit(name).alias("source"), "spell_id")
        touched = named if touched is None else touched.unionByName(named)
    hits = known.join(touched, "spell_id").select("source", "admitted_at")
    of_patients = known.join(ids(patient_changes, "patient_id"), "patient_id").select(
        F.lit("patient_changes").alias("source"), "admitted_at"
    )
    return hits.unionByName(of_patients).groupBy(month_start("admitted_at").alias("month"), "source").agg(
        F.count(F.lit(1)).alias("changed_spells")
    )


def late_arrival_months(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table and month of the event that a row records: how many rows arrived
    after that month had ended, and how many months later the last one came.

    ``tables`` maps a name to its rows and the column that holds the event time."""
    parts = None
    for name, (rows, event) in tables.items():
        month = month_start(event)
        late = F.col("updated_at") >= F.add_months(month, 1).cast("timestamp_ntz")
        counted = (
            rows.filter(F.col(event).isNotNull())
            .groupBy(F.lit(name).alias("table_name"), month.alias("month"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.max(F.when(late, F.col("updated_at"))).alias("last_arrival"),
            )
        )
        parts = counted if parts is None else parts.unionByName(counted)
    back = F.months_between(month_start("last_arrival"), "month").cast("int")
    return parts.withColumn("months_back", F.coalesce(back, F.lit(0)))
