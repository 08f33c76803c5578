"""Analyses that combine first-dose rows with the form log, the orders, the
patients or the summary itself.  Every join here is on a key with at most one
row per side (a spell, a patient, a ward-month), built by a partially
aggregated group-by first, so no join multiplies rows and no hot key reaches
one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.functions.text import fold
from dosewatch.functions.times import clock_hours, hour_start
from dosewatch.operators.cohort import cohort_ward_rows
from dosewatch.operators.doses import spell_dose_facts
from dosewatch.operators.forms import first_assessment, prescription_status, risk_labels
from dosewatch.operators.measures import WARD_KEY, rate, summary_ward_rows, with_ward_key
from dosewatch.operators.orders import prophylaxis_order_rows
from dosewatch.rules import DEFAULT_RULES, PRESCRIBED_LABEL, RISK_LABEL, Rules
from dosewatch.sources.files import Sources


def _spell_flag(df: DataFrame, name: str) -> DataFrame:
    return df.select("spell_id").distinct().withColumn(name, F.lit(True))


def _flag(name: str):
    return F.coalesce(F.col(name), F.lit(False))


def at_risk_spells(form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _spell_flag(risk_labels(form_answers, rules).filter(F.col("risk_status") == RISK_LABEL), "at_risk")


def assessment_compliance_summary(rows: DataFrame, sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ward-month: cohort spells, those with a qualifying assessment, those
    labelled at risk, and the assessed share."""
    assessed = _spell_flag(first_assessment(sources.form_answers, rules), "assessed")
    j = rows.join(assessed, "spell_id", "left").join(at_risk_spells(sources.form_answers, rules), "spell_id", "left")
    agg = with_ward_key(j).groupBy("month", WARD_KEY).agg(
        F.min("admission_ward").alias("admission_ward"),
        F.countDistinct("spell_id").alias("spells"),
        F.countDistinct(F.when(_flag("assessed"), F.col("spell_id"))).alias("assessed"),
        F.countDistinct(F.when(_flag("at_risk"), F.col("spell_id"))).alias("at_risk"),
    )
    return agg.select(
        "month", "admission_ward", "spells", "assessed", "at_risk", rate("assessed", "spells").alias("assessed_rate")
    )


def risk_treatment_gaps(rows: DataFrame, sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Undosed rows of spells labelled at risk, with whether the form said
    prophylaxis was prescribed and whether any prophylaxis order exists."""
    prescribed = _spell_flag(
        prescription_status(sources.form_answers, rules).filter(F.col("prescription_status") == PRESCRIBED_LABEL),
        "prescribed",
    )
    ordered = _spell_flag(spell_dose_facts(sources.med_orders, rules), "any_order")
    gaps = rows.filter(F.col("first_dose_at").isNull()).join(
        at_risk_spells(sources.form_answers, rules), "spell_id", "inner"
    )
    j = gaps.join(prescribed, "spell_id", "left").join(ordered, "spell_id", "left")
    return j.select(
        "spell_id", "admission_ward", "month", _flag("prescribed").alias("prescribed"), _flag("any_order").alias("any_order")
    )


def order_placement_timeliness(rows: DataFrame, sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ward-month, rows whose spell had a prophylaxis order placed within
    the limit in clock hours of admission.  Clock hours never fall as the
    end time grows, so the earliest placement time decides."""
    placed = (
        prophylaxis_order_rows(sources.med_orders, rules)
        .groupBy("spell_id")
        .agg(F.min("ordered_at").alias("first_ordered_at"))
    )
    j = rows.join(placed, "spell_id", "left")
    on_time = F.coalesce(clock_hours("admitted_at", "first_ordered_at") <= rules.dose_limit_hours, F.lit(False))
    agg = with_ward_key(j).groupBy("month", WARD_KEY).agg(
        F.min("admission_ward").alias("admission_ward"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(on_time).alias("ordered_on_time"),
    )
    return agg.select("month", "admission_ward", "rows", "ordered_on_time", rate("ordered_on_time", "rows").alias("ordered_rate"))


def assessment_timeliness(rows: DataFrame, sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per row: whether the spell was assessed, when, and the clock hours from
    admission to that assessment."""
    fa = first_assessment(sources.form_answers, rules).select("spell_id", "assessed_at", F.lit(True).alias("assessed"))
    j = rows.join(fa, "spell_id", "left")
    return j.select(
        "spell_id",
        "admission_ward",
        "month",
        _flag("assessed").alias("assessed"),
        "assessed_at",
        clock_hours("admitted_at", "assessed_at").alias("hours_to_assessment"),
    )


def spell_event_timeline(rows: DataFrame, sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each cohort spell's key moments as one long list of timed events."""
    spells = rows.groupBy("spell_id").agg(F.min("first_dose_at").alias("first_dose_at"))
    facts = sources.spells.dropDuplicates(["spell_id"]).select("spell_id", "decided_at", "admitted_at", "discharged_at")
    fa = first_assessment(sources.form_answers, rules).select("spell_id", "assessed_at")
    pr = (
        prescription_status(sources.form_answers, rules)
        .groupBy("spell_id")
        .agg(F.min("prescribed_at").alias("prescribed_at"))
    )
    j = spells.join(facts, "spell_id", "left").join(fa, "spell_id", "left").join(pr, "spell_id", "left")
    events = F.array(
        *[
            F.struct(F.lit(name).alias("event"), F.col(c).alias("at"))
            for name, c in (
                ("decided", "decided_at"),
                ("admitted", "admitted_at"),
                ("assessed", "assessed_at"),
                ("prescribed", "prescribed_at"),
                ("first_dose", "first_dose_at"),
                ("discharged", "discharged_at"),
            )
        ]
    )
    return (
        j.select("spell_id", F.explode(events).alias("e"))
        .select("spell_id", "e.event", "e.at")
        .filter(F.col("at").isNotNull())
    )


def named_patient_list(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """First-dose rows with the patient's name and birth time as stored."""
    return rows.join(patients.select("patient_id", "full_name", "born_at"), "patient_id", "left").select(
        *rows.columns, "full_name", "born_at"
    )


def ward_discrepancies(
    sources: Sources, start=None, end=None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cohort spells per month counted by admission ward against by last ward."""
    pairs = cohort_ward_rows(sources.spells, sources.form_answers, sources.ward_stays, start, end, rules).select(
        "spell_id", "month", "admission_ward", "last_ward"
    )
    adm = pairs.groupBy("month", fold("admission_ward").alias(WARD_KEY)).agg(
        F.min("admission_ward").alias("adm_name"), F.countDistinct("spell_id").alias("by_admission")
    )
    last = pairs.groupBy(F.col("month").alias("l_month"), fold("last_ward").alias("l_key")).agg(
        F.min("last_ward").alias("last_name"), F.countDistinct("spell_id").alias("by_last")
    )
    cond = (F.col("month") == F.col("l_month")) & F.col(WARD_KEY).eqNullSafe(F.col("l_key"))
    j = adm.join(last, cond, "full")
    by_adm = F.coalesce(F.col("by_admission"), F.lit(0))
    by_last = F.coalesce(F.col("by_last"), F.lit(0))
    return j.select(
        F.coalesce(F.col("month"), F.col("l_month")).alias("month"),
        F.least(F.col("adm_name"), F.col("last_name")).alias("ward"),
        by_adm.alias("by_admission"),
        by_last.alias("by_last"),
        (by_adm - by_last).alias("difference"),
    )


def ward_display_order(sources: Sources, start=None, end=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The order the report lists admission wards: by the smallest folded last
    ward among each ward's rows, then by folded name, NULL first.  The final
    numbering runs over one row per ward, a table the size of the ward list."""
    pairs = cohort_ward_rows(sources.spells, sources.form_answers, sources.ward_stays, start, end, rules)
    groups = pairs.groupBy(fold("admission_ward").alias(WARD_KEY)).agg(
        F.min("admission_ward").alias("admission_ward"), F.min(fold("last_ward")).alias("sort_key")
    )
    w = Window.orderBy(F.asc_nulls_first("sort_key"), F.asc_nulls_first(WARD_KEY))
    return groups.select("admission_ward", "sort_key", F.row_number().over(w).cast("long").alias("position"))


def ward_rankings(summary: DataFrame, k: int = 5) -> DataFrame:
    """Per month, wards ranked by on-time share (ties share a rank), top ``k``."""
    wards = summary_ward_rows(summary).filter(F.col("on_time_rate").isNotNull())
    w = Window.partitionBy("month").orderBy(F.desc("on_time_rate"))
    return (
        wards.withColumn("ranking", F.rank().over(w).cast("int"))
        .filter(F.col("ranking") <= k)
        .select("month", "admission_ward", "on_time_rate", "administered", "ranking")
    )


def _month_index(c: str = "month"):
    return F.year(c) * 12 + F.month(c)


def rolling_compliance_trend(summary: DataFrame, months: int = 3) -> DataFrame:
    """Per ward row, on-time share over that month and the previous two
    calendar months of the same ward (missing months add nothing)."""
    wards = summary_ward_rows(summary).withColumn("mi", _month_index())
    w = Window.partitionBy(WARD_KEY).orderBy("mi").rangeBetween(-(months - 1), 0)
    out = wards.select(
        "month",
        "admission_ward",
        F.sum("on_time").over(w).alias("window_on_time"),
        F.sum("administered").over(w).alias("window_administered"),
    )
    return out.withColumn("rolling_rate", rate("window_on_time", "window_administered"))


def month_over_month_change(summary: DataFrame) -> DataFrame:
    """Per ward row, the change in on-time rate and in total from the same
    ward's previous calendar month."""
    cur = summary_ward_rows(summary).withColumn("mi", _month_index())
    prev = cur.select(
        F.col(WARD_KEY).alias("p_key"),
        (F.col("mi") + 1).alias("p_mi"),
        F.col("on_time_rate").alias("previous_rate"),
        F.col("total").alias("previous_total"),
    )
    j = cur.join(prev, cur[WARD_KEY].eqNullSafe(prev["p_key"]) & (cur["mi"] == prev["p_mi"]), "left")
    return j.select(
        "month",
        "admission_ward",
        "on_time_rate",
        "previous_rate",
        (F.col("on_time_rate") - F.col("previous_rate")).alias("rate_change"),
        (F.col("total") - F.coalesce(F.col("previous_total"), F.lit(0))).alias("total_change"),
    )


def tail_rule_sensitivity(strict: DataFrame, lax: DataFrame) -> DataFrame:
    """Summary values under the strict and the lax dose-time reading, side by
    side for every key present in either."""
    s = with_ward_key(strict).select(
        "month", WARD_KEY, "is_total", "admission_ward",
        F.col("administered").alias("administered_strict"), F.col("on_time_rate").alias("on_time_rate_strict"),
    )
    x = with_ward_key(lax).select(
        F.col("month").alias("x_month"), F.col(WARD_KEY).alias("x_key"), F.col("is_total").alias("x_total"),
        F.col("admission_ward").alias("x_ward"),
        F.col("administered").alias("administered_lax"), F.col("on_time_rate").alias("on_time_rate_lax"),
    )
    cond = (s["month"] == x["x_month"]) & s[WARD_KEY].eqNullSafe(x["x_key"]) & (s["is_total"] == x["x_total"])
    j = s.join(x, cond, "full")
    return j.select(
        F.coalesce("month", "x_month").alias("month"),
        F.least("admission_ward", "x_ward").alias("admission_ward"),
        F.coalesce("is_total", "x_total").alias("is_total"),
        F.coalesce("administered_strict", F.lit(0)).cast("long").alias("administered_strict"),
        F.coalesce("administered_lax", F.lit(0)).cast("long").alias("administered_lax"),
        "on_time_rate_strict",
        "on_time_rate_lax",
    )


def summary_display(summary: DataFrame) -> DataFrame:
    """Printable captions: month as 'Mon yy', the organisation row as
    'Trust', and rates as percentages with two decimals or a dash."""

    def pct(c: str):
        rounded = F.round(F.col(c).cast("decimal(38,18)") * 100, 2).cast("decimal(38,2)")
        return F.when(F.col(c).isNull(), F.lit("-")).otherwise(F.concat(rounded.cast("string"), F.lit("%")))

    return summary.select(
        "month",
        "admission_ward",
        "is_total",
        F.date_format("month", "MMM yy").alias("month_label"),
        F.when(F.col("is_total"), F.lit("Trust")).otherwise(F.col("admission_ward")).alias("ward_label"),
        pct("on_time_rate").alias("on_time_pct"),
        pct("administered_rate").alias("administered_pct"),
    )


def age_mismatch(spells: DataFrame, patients: DataFrame, min_age: int = 16) -> DataFrame:
    """Spells whose recorded age is missing or differs from the age computed
    from the patient's birth date, and whether the difference crosses the
    cohort's age limit."""
    s = spells.dropDuplicates(["spell_id"]).select("spell_id", "patient_id", "admitted_at", "age")
    p = patients.filter(F.col("born_at").isNotNull()).select("patient_id", "born_at")
    j = s.join(p, "patient_id", "inner")
    years = F.year("admitted_at") - F.year("born_at")
    before_birthday = (F.month("admitted_at") < F.month("born_at")) | (
        (F.month("admitted_at") == F.month("born_at")) & (F.dayofmonth("admitted_at") < F.dayofmonth("born_at"))
    )
    computed = (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
    j = j.withColumn("computed_age", computed)
    a_adult = F.coalesce(F.col("age") >= min_age, F.lit(False))
    c_adult = F.col("computed_age") >= min_age
    return j.filter(F.col("age").isNull() | (F.col("age") != F.col("computed_age"))).select(
        "spell_id", "patient_id", "age", "computed_age", (a_adult != c_adult).alias("crosses_16")
    )


FAR_FUTURE = "9999-12-31 23:59:59"


def overlapping_spell_groups(spells: DataFrame) -> DataFrame:
    """Spells of one patient whose stays share an instant, grouped
    transitively; one row per spell in a group of two or more.

    Sorting a patient's spells by admission and carrying the latest end seen
    so far starts a new group whenever a stay begins after every earlier one
    ended, which yields the transitive closure in one ordered pass per patient.
    """
    s = spells.dropDuplicates(["spell_id"]).filter(F.col("patient_id").isNotNull())
    end = F.when(F.col("discharged_at").isNull(), F.lit(FAR_FUTURE).cast("timestamp_ntz")).otherwise(
        F.greatest("admitted_at", "discharged_at")
    )
    s = s.select("patient_id", "spell_id", "admitted_at", end.alias("covers_to"))
    order = Window.partitionBy("patient_id").orderBy("admitted_at", "spell_id")
    prior_end = F.max("covers_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("starts_group", F.when(prior_end.isNull() | (F.col("admitted_at") > prior_end), 1).otherwise(0))
    s = s.withColumn("group_no", F.sum("starts_group").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    g = Window.partitionBy("patient_id", "group_no")
    s = s.withColumn("group_start", F.min("admitted_at").over(g)).withColumn("group_size", F.count(F.lit(1)).over(g))
    return s.filter(F.col("group_size") >= 2).select("patient_id", "spell_id", "group_start", "group_size")


def alert_time(admitted_at: str = "admitted_at", limit_hours: int = 14):
    """The first instant a first dose is certainly late: the start of the
    admission's clock hour plus one hour more than the limit."""
    return hour_start(admitted_at) + F.make_dt_interval(hours=F.lit(limit_hours + 1))
