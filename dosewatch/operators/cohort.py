"""Selecting the spells the compliance report covers.

A spell is in the cohort for a period when it was admitted in the period,
its recorded age is at least the minimum, no VTE form recorded a bleeding
risk, the stay crossed midnight (or a VTE risk was recorded), and it has a
ward row whose last ward is known and not excluded by the ward rules.

The form log is scanned once for both form-based rules: rows that can
matter are filtered at the scan and reduced to one flag row per spell by a
partially aggregated group-by, so the largest table never shuffles whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.text import fold, text_eq
from dosewatch.functions.times import TimeLike, month_start, within
from dosewatch.operators.forms import is_bleeding_yes, is_risk_yes
from dosewatch.rules import DEFAULT_RULES, Rules

ADMISSION = "admission"
DISCHARGE = "discharge"


def unique_spells(spells: DataFrame) -> DataFrame:
    """One row per spell; rows sharing a spell id are copies."""
    return spells.dropDuplicates(["spell_id"])


def ward_rule_matched(ward: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The index (1-based) of the first ward rule the name matches, 0 if none.

    NULL names give NULL.  Names compare ignoring case and trailing blanks.
    """
    w = fold(ward)
    expr = F.lit(0)
    for i, rule in reversed(list(enumerate(rules.ward_rules, start=1))):
        if rule in rules.ward_exact_names:
            hit = text_eq(ward, rule)
        else:
            hit = w.like(rule.lower())
        expr = F.when(hit, F.lit(i)).otherwise(expr)
    return F.when(w.isNotNull(), expr)


def ward_passes(ward: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """A known last ward that no exclusion rule drops."""
    return F.coalesce(ward_rule_matched(ward, rules) == 0, F.lit(False))


def passing_ward_rows(ward_stays: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ward rows whose last ward is known and not excluded."""
    return ward_stays.filter(ward_passes("last_ward", rules)).select("spell_id", "admission_ward", "last_ward")


def form_flags(form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell named by a relevant answer: ``bleeding`` (a VTE bleeding-risk
    yes) and ``risk_yes`` (a VTE risk yes on any form)."""
    bleed, risk = is_bleeding_yes(rules), is_risk_yes(rules)
    return (
        form_answers.filter(bleed | risk)
        .groupBy("spell_id")
        .agg(
            F.max(F.coalesce(bleed, F.lit(False))).alias("bleeding"),
            F.max(F.coalesce(risk, F.lit(False))).alias("risk_yes"),
        )
    )


def stay_crossed_midnight(rules: Rules = DEFAULT_RULES) -> Column:
    """Stay length in hours on the calendar dates exceeds the minimum."""
    return F.coalesce(F.datediff("discharged_on", "admitted_on") * 24 > rules.min_stay_hours, F.lit(False))


def period_column(basis: str) -> str:
    return "admitted_at" if basis == ADMISSION else "discharged_on"


def in_period(start: TimeLike, end: TimeLike, basis: str = ADMISSION) -> Column:
    """The spell falls in the period: admission time within [start, end], or
    for the discharge basis the discharge date within the dates of the bounds."""
    if basis == ADMISSION:
        return within("admitted_at", start, end)
    c = F.col("discharged_on")
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.to_date(F.lit(str(start)[:10])))
    if end is not None:
        cond = cond & (c <= F.to_date(F.lit(str(end)[:10])))
    return cond


def cohort_spells(
    spells: DataFrame,
    form_answers: DataFrame,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
    basis: str = ADMISSION,
) -> DataFrame:
    """Spells passing the period, age, bleeding and stay rules (ward rule not
    yet applied), one row per spell, with all spell columns."""
    candidates = unique_spells(spells.filter(in_period(start, end, basis))).filter(
        F.col("age") >= rules.min_age
    )
    flags = form_flags(form_answers, rules)
    joined = candidates.join(flags, "spell_id", "left")
    keep = ~F.coalesce(F.col("bleeding"), F.lit(False)) & (
        stay_crossed_midnight(rules) | F.coalesce(F.col("risk_yes"), F.lit(False))
    )
    return joined.filter(keep).drop("bleeding", "risk_yes")


def cohort_ward_rows(
    spells: DataFrame,
    form_answers: DataFrame,
    ward_stays: DataFrame,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
    basis: str = ADMISSION,
) -> DataFrame:
    """Cohort spells joined to their passing ward rows (one row per ward row),
    with ``month`` from the basis date."""
    spells_in = cohort_spells(spells, form_answers, start, end, rules, basis)
    wards = passing_ward_rows(ward_stays, rules)
    month = month_start("admitted_at" if basis == ADMISSION else "discharged_on")
    return spells_in.join(wards, "spell_id", "inner").withColumn("month", month)


def eligible_cohort(
    spells: DataFrame,
    form_answers: DataFrame,
    ward_stays: DataFrame,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The spells the report covers for a period, one row per spell and
    distinct admission ward of its passing ward rows."""
    rows = cohort_ward_rows(spells, form_answers, ward_stays, start, end, rules)
    return rows.select("spell_id", "patient_id", "admitted_at", "age", "admission_ward", "month").dropDuplicates(
        ["spell_id", "admission_ward"]
    )


def cohort_attrition(
    spells: DataFrame,
    form_answers: DataFrame,
    ward_stays: DataFrame,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Per admission month: spells admitted in the period and how many each
    cohort rule removed, each spell counted at the first rule it fails."""
    admitted = unique_spells(spells.filter(within("admitted_at", start, end)))
    flags = form_flags(form_answers, rules)
    wards = passing_ward_rows(ward_stays, rules).select("spell_id").distinct().withColumn("ward_ok", F.lit(True))
    s = admitted.join(flags, "spell_id", "left").join(wards, "spell_id", "left")
    age_bad = F.coalesce(F.col("age") < rules.min_age, F.lit(True))
    bleed_bad = F.coalesce(F.col("bleeding"), F.lit(False))
    stay_bad = ~(stay_crossed_midnight(rules) | F.coalesce(F.col("risk_yes"), F.lit(False)))
    ward_bad = ~F.coalesce(F.col("ward_ok"), F.lit(False))
    stage = (
        F.when(age_bad, 1).when(bleed_bad, 2).when(stay_bad, 3).when(ward_bad, 4).otherwise(5)
    )
    s = s.withColumn("stage", stage).withColumn("month", month_start("admitted_at"))
    return s.groupBy("month").agg(
        F.count(F.lit(1)).alias("admitted"),
        F.count_if(F.col("stage") == 1).alias("dropped_age"),
        F.count_if(F.col("stage") == 2).alias("dropped_bleeding"),
        F.count_if(F.col("stage") == 3).alias("dropped_stay"),
        F.count_if(F.col("stage") == 4).alias("dropped_ward"),
        F.count_if(F.col("stage") == 5).alias("kept"),
    )


def ward_exclusion_audit(ward_stays: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per folded last-ward name that a rule drops: the first rule matching it
    and how many ward rows it removes.  NULL last wards fall under 'missing'."""
    rule_names = F.array(*[F.lit(r) for r in rules.ward_rules])
    idx = ward_rule_matched("last_ward", rules)
    rule = F.when(F.col("last_ward").isNull(), F.lit("missing")).when(idx > 0, F.element_at(rule_names, idx))
    return (
        ward_stays.groupBy(fold("last_ward").alias("last_ward"))
        .agg(F.count(F.lit(1)).alias("ward_rows"), F.first(rule, ignorenulls=True).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .select("last_ward", "rule", "ward_rows")
    )


def ward_name_variants(ward_stays: DataFrame) -> DataFrame:
    """Ward names that fold together, over both ward columns of every row:
    the smallest spelling, how many spellings, and how many cells use it."""
    names = ward_stays.select(
        F.explode(F.array(F.col("admission_ward"), F.col("last_ward"))).alias("name")
    ).filter(F.col("name").isNotNull())
    return names.groupBy(fold("name").alias("ward")).agg(
        F.min("name").alias("shown"),
        F.countDistinct("name").alias("spellings"),
        F.count(F.lit(1)).alias("uses"),
    )
