"""Where the time before a first dose goes, what lateness to expect of a ward, and
how soon each clinical form is charted.

Counts group wards and forms ignoring case and trailing blanks and show the
smallest spelling among the rows counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.functions.text import fold
from dosewatch.functions.times import clock_hours, elapsed_hours, month_start
from dosewatch.operators.cohort import unique_spells
from dosewatch.operators.forms import first_assessment
from dosewatch.operators.measures import rate, with_ward_key
from dosewatch.operators.orders import drug_selected
from dosewatch.rules import DEFAULT_RULES, Rules

#: What a patient waits for, in this order.
STAGES = ("assessment", "order", "dose")


def late_dose_delays(
    rows: DataFrame, form_answers: DataFrame, med_orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per month, ward and stage, the hours that late first doses among first-dose
    ``rows`` spent waiting for the assessment, the order and the dose itself.

    A stage that ended before it could start, or whose end isn't known, took no time;
    one that ended after the dose is cut there."""
    placed = (
        med_orders.filter(drug_selected("drug", rules)).groupBy("spell_id").agg(F.min("ordered_at").alias("ordered_at"))
    )
    dose = F.col("first_dose_at")
    late = (
        rows.filter(F.col("breach") == 1)
        .join(first_assessment(form_answers, rules).select("spell_id", "assessed_at"), "spell_id", "left")
        .join(placed, "spell_id", "left")
        .withColumn("assessed", F.least(dose, F.greatest("admitted_at", "assessed_at")))
        .withColumn("ordered", F.least(dose, F.greatest("assessed", "ordered_at")))
        .withColumns({
            "assessment": elapsed_hours("admitted_at", "assessed"),
            "order": elapsed_hours("assessed", "ordered"),
            "dose": elapsed_hours("ordered", "first_dose_at"),
        })
    )
    most = F.greatest(*STAGES)
    longest = F.when(F.col("assessment") == most, "assessment").when(F.col("order") == most, "order").otherwise("dose")
    cells = (
        with_ward_key(late.withColumn("slowest", longest))
        .groupBy("month", "ward_key")
        .agg(
            F.min("admission_ward").alias("admission_ward"),
            F.count(F.lit(1)).alias("doses"),
            F.array(*[
                F.struct(F.lit(s).alias("stage"), F.sum(s).alias("hours"), F.count_if(F.col("slowest") == s).alias("longest"))
                for s in STAGES
            ]).alias("stages"),
        )
    )
    return cells.select("month", "admission_ward", "doses", F.inline("stages")).select(
        "month", "admission_ward", "stage", "doses", "hours", "longest"
    )


def expected_late_doses(rows: DataFrame) -> DataFrame:
    """Per admission ward, late first doses against the number to expect if patients
    admitted in the same way at the same hour were late equally often everywhere.

    ``rows`` are first-dose rows with ``admission_method``.  They are counted per
    ward and kind of patient first, so the shares come from a small table."""
    kind = ["method", "hour"]
    alike = Window.partitionBy(*kind)
    return (
        with_ward_key(rows.filter(F.col("first_dose_at").isNotNull()))
        .groupBy("ward_key", fold("admission_method").alias("method"), F.hour("admitted_at").alias("hour"))
        .agg(
            F.min("admission_ward").alias("admission_ward"),
            F.count(F.lit(1)).alias("doses"),
            F.count_if(F.col("breach") == 1).alias("late"),
        )
        .withColumn("expected", F.col("doses") * F.sum("late").over(alike) / F.sum("doses").over(alike))
        .groupBy("ward_key")
        .agg(
            F.min("admission_ward").alias("admission_ward"),
            F.sum("doses").alias("doses"),
            F.sum("late").alias("late"),
            F.sum("expected").alias("expected"),
        )
        .select("admission_ward", "doses", "late", "expected", rate("late", "expected").alias("ratio"))
    )


def form_timeliness(spells: DataFrame, ward_stays: DataFrame, form_answers: DataFrame, limit: int = 14) -> DataFrame:
    """Per admission month, ward and clinical form: all spells, those with the form
    charted, and those with it charted within ``limit`` clock hours of admission.

    Every form appears for every month and ward, so the list of form names is held in
    one array.  The form log shrinks to its earliest answer per spell and form before
    it is joined."""
    admitted = unique_spells(spells).select("spell_id", "admitted_at")
    placed = (
        admitted.join(ward_stays.select("spell_id", "admission_ward"), "spell_id", "left")
        .groupBy("spell_id", "admitted_at", fold("admission_ward").alias("ward_key"))
        .agg(F.min("admission_ward").alias("ward"))
        .withColumn("month", month_start("admitted_at"))
    )
    charted = (
        form_answers.filter(F.col("form").isNotNull())
        .groupBy("spell_id", fold("form").alias("form_key"))
        .agg(F.min("form").alias("form"), F.min("answered_at").alias("answered_at"))
    )
    names = charted.groupBy("form_key").agg(F.min("form").alias("form")).agg(F.collect_list(F.struct("form_key", "form"))).scalar()
    cell = ["month", "ward_key", "form_key"]
    every = (
        placed.groupBy("month", "ward_key")
        .agg(F.min("ward").alias("ward"), F.count(F.lit(1)).alias("spells"))
        .select("month", "ward_key", "ward", "spells", F.inline(names))
    )
    in_time = clock_hours("admitted_at", "answered_at") <= limit
    found = (
        placed.join(charted, "spell_id")
        .groupBy(*cell)
        .agg(F.count(F.lit(1)).alias("charted"), F.count_if(in_time).alias("on_time"))
    )
    return (
        every.unionByName(found, allowMissingColumns=True)
        .groupBy(*cell)
        .agg(
            F.max("ward").alias("admission_ward"),
            F.max("form").alias("form"),
            F.max("spells").alias("spells"),
            F.coalesce(F.max("charted"), F.lit(0)).alias("charted"),
            F.coalesce(F.max("on_time"), F.lit(0)).alias("on_time"),
        )
        .select("month", "admission_ward", "form", "spells", "charted", "on_time", rate("on_time", "spells").alias("on_time_rate"))
    )
