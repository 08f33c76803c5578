"""How far the published summary has moved since each month was first reported."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.text import fold
from dosewatch.functions.times import TimeLike, month_start
from dosewatch.operators.cohort import unique_spells
from dosewatch.operators.doses import first_dose_rows
from dosewatch.operators.measures import compliance_summary_of
from dosewatch.rules import DEFAULT_RULES, Rules
from dosewatch.sources.files import Sources

COUNTS, RATES = ("total", "administered", "late"), ("on_time_rate",)


def as_first_reported(sources: Sources, days: int = 0) -> Sources:
    """``sources`` with only those answers and orders that had arrived ``days`` days
    after the end of their spell's admission month.

    The jobs' own row filters move below this join, so the form log isn't joined whole."""
    reported = F.date_add(F.add_months(month_start("admitted_at"), 1), days).cast("timestamp_ntz")
    cutoffs = unique_spells(sources.spells).select("spell_id", reported.alias("reported_at"))

    def arrived(rows: DataFrame) -> DataFrame:
        return rows.join(cutoffs, "spell_id").filter(F.col("updated_at") < F.col("reported_at")).select(*rows.columns)

    return replace(sources, form_answers=arrived(sources.form_answers), med_orders=arrived(sources.med_orders))


def report_revisions(
    sources: Sources, start: TimeLike = None, end: TimeLike = None, days: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The spell summary per month and ward as first reported and as it is now.

    A ward that one of the two lacks has counts of 0 and no rate there."""

    def side(found: Sources, name: str) -> DataFrame:
        summary = compliance_summary_of(first_dose_rows(found, start, end, rules))
        return summary.select("month", "admission_ward", "is_total", *[F.col(c).alias(f"{c}_{name}") for c in COUNTS + RATES])

    both = side(as_first_reported(sources, days), "first").unionByName(side(sources, "now"), allowMissingColumns=True)
    columns = [F.coalesce(F.max(f"{c}_{s}"), F.lit(0)).alias(f"{c}_{s}") for c in COUNTS for s in ("first", "now")]
    columns += [F.max(f"{c}_{s}").alias(f"{c}_{s}") for c in RATES for s in ("first", "now")]
    return (
        both.groupBy("month", fold("admission_ward").alias("ward_key"), "is_total")
        .agg(F.min("admission_ward").alias("admission_ward"), *columns)
        .select("month", "admission_ward", "is_total", *[f"{c}_{s}" for c in COUNTS + RATES for s in ("first", "now")])
    )
