"""Laws that hold between jobs, checked on a regular data set."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dosewatch import jobs
from dosewatch.operators.measures import compliance_summary_of
from dosewatch.operators.doses import first_dose_rows
from dosewatch.sources.files import scan_sources

LOC = data_dir("sf0.01")


@pytest.fixture(scope="module")
def summary(spark):
    return jobs.spell_compliance_summary(spark, LOC).cache()


def test_on_time_plus_late_is_administered(summary):
    assert summary.filter(F.col("on_time") + F.col("late") != F.col("administered")).count() == 0
    assert summary.filter(F.col("administered") + F.col("not_administered") != F.col("total")).count() == 0


def test_ward_rows_sum_to_total_row(summary):
    wards = summary.filter(~F.col("is_total")).groupBy("month").agg(
        F.sum("total").alias("t"), F.sum("administered").alias("a"), F.sum("late").alias("l"))
    total = summary.filter("is_total").select("month", "total", "administered", "late")
    bad = wards.join(total, "month").filter(
        (F.col("t") != F.col("total")) | (F.col("a") != F.col("administered")) | (F.col("l") != F.col("late")))
    assert bad.count() == 0


def test_cohort_keys_equal_first_dose_keys(spark):
    a = jobs.eligible_cohort(spark, LOC).select("spell_id", "admission_ward")
    b = jobs.spell_first_dose(spark, LOC).select("spell_id", "admission_ward")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_drill_counts_equal_cells(spark, summary):
    month = "2024-02-01 00:00:00"
    cells = {r.admission_ward: r for r in summary.filter((F.col("month") == F.lit(month).cast("timestamp_ntz")) & ~F.col("is_total")).collect()}
    ward = next(w for w in cells if w is not None)
    cell = cells[ward]
    assert jobs.drill_all(spark, LOC, ward=ward, month=month).count() == cell.total
    assert jobs.drill_late(spark, LOC, ward=ward, month=month).count() == cell.late
    assert jobs.drill_on_time(spark, LOC, ward=ward, month=month).count() == cell.on_time
    assert jobs.drill_administered(spark, LOC, ward=ward, month=month).count() == cell.administered
    assert jobs.drill_not_administered(spark, LOC, ward=ward, month=month).count() == cell.not_administered
    # The ward compares ignoring case and trailing blanks.
    assert jobs.drill_all(spark, LOC, ward=ward.upper() + "  ", month=month).count() == cell.total


def test_strict_reading_never_exceeds_lax(spark):
    t = jobs.tail_rule_sensitivity(spark, LOC)
    assert t.filter(F.col("administered_strict") > F.col("administered_lax")).count() == 0
    d = jobs.extract_dose_times(spark, LOC)
    assert d.filter(F.col("dose_at").isNotNull() & ~F.col("dose_at").eqNullSafe(F.col("dose_at_lax"))).count() == 0


def test_attrition_adds_up_and_keeps_the_cohort(spark):
    a = jobs.cohort_attrition(spark, LOC)
    parts = F.col("dropped_age") + F.col("dropped_bleeding") + F.col("dropped_stay") + F.col("dropped_ward") + F.col("kept")
    assert a.filter(parts != F.col("admitted")).count() == 0
    kept = a.agg(F.sum("kept")).first()[0]
    assert kept == jobs.spell_first_dose(spark, LOC).select("spell_id").distinct().count()


def test_report_rows_measures(spark):
    s = jobs.compliance_summary(spark, LOC)
    assert s.filter(F.col("administered") + F.col("not_administered") > F.col("total")).count() == 0
    d = jobs.timeliness_detail(spark, LOC)
    assert d.filter(F.col("dose_seq") == 1).groupBy("spell_id").count().filter("count > 1").count() == 0


def test_results_do_not_depend_on_partitioning_or_zone(spark):
    src = scan_sources(spark, LOC)
    base = compliance_summary_of(first_dose_rows(src)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        other = compliance_summary_of(first_dose_rows(src)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    key = lambda r: (str(r.month), str(r.admission_ward), r.is_total)
    assert sorted(base, key=key) == sorted(other, key=key)


def test_approximate_quantiles_within_rank_bound(spark):
    rows = jobs.spell_first_dose(spark, LOC).filter(F.col("hours_to_dose").isNotNull())
    exact = {}
    for r in rows.select("month", F.lower(F.rtrim("admission_ward")).alias("k"), "hours_to_dose").collect():
        exact.setdefault((r.month, r.k), []).append(r.hours_to_dose)
    for r in jobs.approx_hours_to_dose_quantiles(spark, LOC).collect():
        values = sorted(exact[(r.month, None if r.admission_ward is None else r.admission_ward.rstrip(" ").lower())])
        n = len(values)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= slack + 1 for rank in ranks)


def test_approximate_distinct_patients(spark):
    got = jobs.approx_distinct_patients(spark, LOC).collect()
    exact = {
        (r.month, r.k): r.n
        for r in jobs.spell_first_dose(spark, LOC)
        .groupBy("month", F.lower(F.rtrim("admission_ward")).alias("k"))
        .agg(F.countDistinct("patient_id").alias("n"))
        .collect()
    }
    for r in got:
        n = exact[(r.month, None if r.admission_ward is None else r.admission_ward.rstrip(" ").lower())]
        if n <= 100:
            assert r.patients == n
        else:
            assert abs(r.patients - n) <= 0.05 * n


def test_audit_sample_is_a_bounded_subset(spark):
    rows = jobs.spell_first_dose(spark, LOC)
    sample = jobs.audit_sample(spark, LOC, k=3, seed=7)
    picked = sample.collect()
    assert set(picked) <= set(rows.collect()) and len(set(picked)) == len(picked)
    per_group = sample.groupBy("month", F.lower(F.rtrim("admission_ward"))).count()
    assert per_group.filter("count > 3").count() == 0
    sizes = rows.groupBy("month", F.lower(F.rtrim("admission_ward")).alias("k")).count()
    expected = sizes.select(F.sum(F.least(F.col("count"), F.lit(3)))).first()[0]
    assert sample.count() == expected
    again = jobs.audit_sample(spark, LOC, k=3, seed=7).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, picked), key=str)
