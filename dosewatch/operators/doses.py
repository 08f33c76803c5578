"""Each cohort spell's first readable prophylaxis dose and its 14-hour flag.

A spell counts as dosed only when it has prophylaxis orders and every one of
them carries a readable dose time: as in the report, one unreadable order
hides the others.  Orders are reduced to one row per spell by a partially
aggregated group-by before they meet the cohort, so the join is one row per
spell on both sides and a spell with many orders costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.times import TimeLike, clock_hours
from dosewatch.operators.cohort import ADMISSION, cohort_ward_rows
from dosewatch.operators.orders import prophylaxis_order_rows
from dosewatch.rules import DEFAULT_RULES, Rules
from dosewatch.sources.files import Sources

FIRST_DOSE_COLUMNS = [
    "spell_id",
    "patient_id",
    "admitted_at",
    "month",
    "admission_ward",
    "first_dose_at",
    "hours_to_dose",
    "breach",
]


def spell_dose_facts(med_orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell with a prophylaxis order: order rows, rows with a dose time,
    and the earliest and latest dose time.  Copies do not change any of the
    facts the cohort jobs use, so no deduplicating shuffle is needed."""
    return (
        prophylaxis_order_rows(med_orders, rules)
        .filter(F.col("spell_id").isNotNull())
        .groupBy("spell_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count("dose_at").alias("read_rows"),
            F.min("dose_at").alias("earliest_dose_at"),
            F.max("dose_at").alias("latest_dose_at"),
        )
    )


def first_dose_rows(
    sources: Sources,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
    basis: str = ADMISSION,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cohort spells with their first dose, one row per spell and distinct
    grouping ward (admission ward; last ward for the discharge basis, output
    under ``admission_ward``).  ``keep`` names extra spell columns to carry."""
    rows = cohort_ward_rows(
        sources.spells, sources.form_answers, sources.ward_stays, start, end, rules, basis
    )
    if basis != ADMISSION:
        rows = rows.drop("admission_ward").withColumnRenamed("last_ward", "admission_ward")
    carry = ["spell_id", "patient_id", "admitted_at", "month", "admission_ward", *keep]
    rows = rows.select(*carry).dropDuplicates(["spell_id", "admission_ward"])
    facts = spell_dose_facts(sources.med_orders, rules)
    joined = rows.join(facts, "spell_id", "left")
    dosed = (F.col("order_rows") > 0) & (F.col("order_rows") == F.col("read_rows"))
    first = F.when(dosed, F.col("earliest_dose_at"))
    hours = clock_hours("admitted_at", "first_dose_at")
    return (
        joined.withColumn("first_dose_at", first)
        .withColumn("hours_to_dose", hours)
        .withColumn("breach", F.coalesce((hours > rules.dose_limit_hours).cast("int"), F.lit(0)))
        .select(*FIRST_DOSE_COLUMNS, *keep)
    )


def spell_first_dose(
    sources: Sources, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per eligible spell and admission ward: the first readable prophylaxis
    dose time, clock hours from admission to it, and the breach flag."""
    return first_dose_rows(sources, start, end, rules)


def last_dose(
    sources: Sources, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Besides the first dose: the last readable dose and the number of
    distinct dose times of each dosed spell."""
    rows = first_dose_rows(sources, start, end, rules).select("spell_id", "admission_ward", "first_dose_at")
    orders = prophylaxis_order_rows(sources.med_orders, rules).filter(F.col("dose_at").isNotNull())
    times = orders.groupBy("spell_id").agg(
        F.max("dose_at").alias("latest"), F.countDistinct("dose_at").alias("distinct_times")
    )
    j = rows.join(times, "spell_id", "left")
    dosed = F.col("first_dose_at").isNotNull()
    return j.select(
        "spell_id",
        "admission_ward",
        "first_dose_at",
        F.when(dosed, F.col("latest")).alias("last_dose_at"),
        F.when(dosed, F.col("distinct_times")).otherwise(F.lit(0)).cast("long").alias("dose_times"),
    )


def hidden_dose_spells(
    sources: Sources, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Undosed cohort rows whose spell has readable prophylaxis orders that an
    unreadable one hides, with what the hours would be if it were read."""
    rows = first_dose_rows(sources, start, end, rules).filter(F.col("first_dose_at").isNull())
    orders = (
        prophylaxis_order_rows(sources.med_orders, rules)
        .select("spell_id", "order_id", "updated_at", "dose_at")
        .dropDuplicates(["order_id", "updated_at"])
    )
    per_spell = orders.groupBy("spell_id").agg(
        F.count_if(F.col("dose_at").isNotNull()).alias("readable_orders"),
        F.count_if(F.col("dose_at").isNull()).alias("unreadable_orders"),
        F.min("dose_at").alias("earliest_readable_at"),
    )
    j = rows.join(per_spell.filter(F.col("readable_orders") > 0), "spell_id", "inner")
    return j.select(
        "spell_id",
        "admission_ward",
        "month",
        "readable_orders",
        "unreadable_orders",
        "earliest_readable_at",
        clock_hours("admitted_at", "earliest_readable_at").alias("hours_if_read"),
    )
