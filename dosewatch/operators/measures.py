"""Compliance measures over spell-level first-dose rows, and the patient lists
behind each measure.

Ward names group ignoring case and trailing blanks (NULL is its own group)
and each group shows its smallest original spelling.  Every summary is one
grouping-sets aggregate: a row per month and ward plus an organisation row
per month, with ``F.grouping`` telling that row from a NULL ward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.functions.text import fold, null_safe_text_eq
from dosewatch.functions.times import month_end

WARD_KEY = "ward_key"
SUMMARY_COLUMNS = [
    "month",
    "admission_ward",
    "is_total",
    "total",
    "administered",
    "late",
    "on_time",
    "not_administered",
    "on_time_rate",
    "administered_rate",
]


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """A share as a double, NULL when the denominator is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def with_ward_key(rows: DataFrame, ward: str = "admission_ward") -> DataFrame:
    return rows.withColumn(WARD_KEY, fold(ward))


def compliance_summary_of(rows: DataFrame) -> DataFrame:
    """Seven measures by month and folded admission ward, plus an organisation
    row per month (``is_total``); no row across months.

    total: rows; administered: rows with a first dose; late: breaches;
    on_time: administered minus late; not_administered: total minus
    administered; rates are NULL when their denominator is 0.
    """
    keyed = with_ward_key(rows)
    agg = keyed.groupingSets([["month", WARD_KEY], ["month"]], "month", WARD_KEY).agg(
        F.grouping(WARD_KEY).alias("g"),
        F.min("admission_ward").alias("admission_ward"),
        F.count(F.lit(1)).alias("total"),
        F.count("first_dose_at").alias("administered"),
        F.count_if(F.col("breach") == 1).alias("late"),
    )
    return agg.select(
        "month",
        F.when(F.col("g") == 0, F.col("admission_ward")).alias("admission_ward"),
        (F.col("g") == 1).alias("is_total"),
        "total",
        "administered",
        "late",
        (F.col("administered") - F.col("late")).alias("on_time"),
        (F.col("total") - F.col("administered")).alias("not_administered"),
        rate(F.col("administered") - F.col("late"), "administered").alias("on_time_rate"),
        rate("administered", "total").alias("administered_rate"),
    )


def summary_ward_rows(summary: DataFrame) -> DataFrame:
    """The ward rows of a summary, with their folded ward key."""
    return with_ward_key(summary.filter(~F.col("is_total")))


class _AllWards:
    def __repr__(self) -> str:
        return "ALL_WARDS"


# Drill-through ward parameter meaning every ward of the month.
ALL_WARDS = _AllWards()

# Row filter behind each drill-through measure.
DRILL_FILTERS = {
    "all": lambda: None,
    "late": lambda: F.col("breach") == 1,
    "on_time": lambda: F.col("first_dose_at").isNotNull() & (F.col("breach") == 0),
    "not_administered": lambda: F.col("first_dose_at").isNull(),
    "administered": lambda: F.col("first_dose_at").isNotNull(),
}


def drill(rows: DataFrame, measure: str, ward: str | None | _AllWards = ALL_WARDS) -> DataFrame:
    """The rows behind one measure cell: ``rows`` is spell_first_dose for the
    cell's whole calendar month; ward compares ignoring case and trailing
    blanks, NULL matching only NULL."""
    out = rows
    if not isinstance(ward, _AllWards):
        out = out.filter(null_safe_text_eq("admission_ward", ward))
    cond = DRILL_FILTERS[measure]()
    return out if cond is None else out.filter(cond)


def month_bounds_of(summary: DataFrame) -> DataFrame:
    """Per summary month, the last second of that month."""
    return summary.select("month").distinct().select("month", month_end("month").alias("month_end"))


def _by_ward(rows: DataFrame, *aggs: Column) -> DataFrame:
    keyed = with_ward_key(rows)
    return keyed.groupBy("month", WARD_KEY).agg(F.min("admission_ward").alias("admission_ward"), *aggs)


def count_consistency(rows: DataFrame) -> DataFrame:
    """Report rows against distinct spells and distinct patients per ward-month."""
    return _by_ward(
        rows,
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("spell_id").alias("spells"),
        F.countDistinct("patient_id").alias("patients"),
    ).select("month", "admission_ward", "report_rows", "spells", "patients")


HOUR_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("before", None, -1),
    ("0-6", 0, 6),
    ("7-14", 7, 14),
    ("15-24", 15, 24),
    ("25-48", 25, 48),
    ("over 48", 49, None),
)


def hour_band(hours: Column) -> Column:
    """Fixed bands of clock hours to first dose; 'none' when undosed."""
    expr = F.when(hours.isNull(), F.lit("none"))
    for label, low, high in HOUR_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (hours >= low)
        if high is not None:
            cond = cond & (hours <= high)
        expr = expr.when(cond, F.lit(label))
    return expr


def hours_to_dose_histogram(rows: DataFrame) -> DataFrame:
    banded = with_ward_key(rows).withColumn("band", hour_band(F.col("hours_to_dose")))
    return (
        banded.groupBy("month", WARD_KEY, "band")
        .agg(F.min("admission_ward").alias("admission_ward"), F.count(F.lit(1)).alias("spells"))
        .select("month", "admission_ward", "band", "spells")
    )


def breach_by_admission_hour(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(F.hour("admitted_at").alias("admission_hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("first_dose_at").alias("administered"),
            F.count_if(F.col("breach") == 1).alias("late"),
        )
        .withColumn("late_rate", rate("late", "administered"))
    )


def patient_compliance_history(rows: DataFrame) -> DataFrame:
    return rows.groupBy("patient_id").agg(
        F.countDistinct("spell_id").alias("spells"),
        F.countDistinct(F.when(F.col("first_dose_at").isNotNull(), F.col("spell_id"))).alias("dosed"),
        F.countDistinct(F.when(F.col("breach") == 1, F.col("spell_id"))).alias("late"),
        F.max("admitted_at").alias("last_admitted_at"),
    )


def approx_distinct_patients(rows: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct patients per ward-month from mergeable HLL sketches.

    The sketch keeps exact coupons for small groups, and at ``lg_config_k=12``
    its relative standard error is about 1.6%, so 95% of large groups land
    within about 3.2%.  Distinct spells stay exact.
    """
    return _by_ward(
        rows,
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k)).alias("patients"),
        F.countDistinct("spell_id").alias("spells"),
    ).select("month", "admission_ward", "patients", "spells")


def approx_hours_to_dose_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of hours to first dose per ward-month."""
    q = F.percentile_approx("hours_to_dose", [0.5, 0.9], accuracy)
    return (
        _by_ward(rows.filter(F.col("hours_to_dose").isNotNull()), F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "month",
            "admission_ward",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def audit_sample(rows: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """Up to ``k`` rows per ward-month, every subset equally likely.

    Each row draws a key from a seeded hash of its identity, so the sample
    does not depend on partitioning; keeping the ``k`` smallest keys per group
    plans as a map-side group limit, so no task ever holds a whole group.
    """
    keyed = with_ward_key(rows).withColumn(
        "draw", F.xxhash64(F.lit(seed), F.col("spell_id"), F.col("admission_ward"))
    )
    w = Window.partitionBy("month", WARD_KEY).orderBy("draw", "spell_id", "admission_ward")
    return keyed.withColumn("pick", F.row_number().over(w)).filter(F.col("pick") <= k).select(*rows.columns)


def decision_to_admission_wait(rows: DataFrame) -> DataFrame:
    """Waits from decision to admit to admission per ward-month, in hours."""
    wait = F.timestamp_diff("MICROSECOND", F.col("decided_at"), F.col("admitted_at")) / F.lit(3.6e9)
    return _by_ward(
        rows.withColumn("wait", F.when(F.col("decided_at").isNotNull(), wait)),
        F.count("wait").alias("with_decision"),
        F.avg("wait").alias("mean_wait_hours"),
        F.max("wait").alias("max_wait_hours"),
    ).select("month", "admission_ward", "with_decision", "mean_wait_hours", "max_wait_hours")
