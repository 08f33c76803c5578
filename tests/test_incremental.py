"""Tables kept current: merges are independent of batch order and replay,
month refreshes catch up with late rows, and backfills resume."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dosewatch import jobs
from dosewatch.operators.doses import first_dose_rows
from dosewatch.operators.measures import compliance_summary_of
from dosewatch.plans.incremental import (
    backfill_history,
    merge_latest,
    quarantine_bad_rows,
    read_clean,
    read_quarantine,
    refresh_changed_months,
)
from dosewatch.sources.files import Sources, read_source, scan_sources
from dosewatch.storage import PartTable
from helpers import as_rows

LOC = data_dir("sf0.01")


def batches(df, n, key):
    return [df.filter(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


@pytest.mark.parametrize("table,key", [("form_answers", "answer_id"), ("med_orders", "order_id")])
def test_merge_is_order_and_replay_independent(spark, scratch, table, key):
    src = read_source(spark, LOC, table)
    one = merge_latest(spark, f"{scratch}/one", src, key).toPandas()
    parts = batches(src, 3, "updated_at")
    for b in (parts[2], parts[0], parts[1], parts[0]):
        got = merge_latest(spark, f"{scratch}/many", b, key)
    got = got.toPandas()[list(one.columns)]
    assert as_rows(got) == as_rows(one)
    assert one[key].is_unique


def test_refresh_catches_up_with_late_rows(spark, scratch):
    full = scan_sources(spark, LOC)
    cut = F.col("updated_at") <= F.lit("2024-06-01 00:00:00").cast("timestamp_ntz")
    early = Sources(
        spells=full.spells.filter(cut), patients=full.patients, ward_stays=full.ward_stays,
        form_answers=full.form_answers.filter(cut), med_orders=full.med_orders.filter(cut),
    )
    store = f"{scratch}/store"
    first = refresh_changed_months(spark, early, store)
    assert as_rows(first.toPandas()) == as_rows(first_dose_rows(early).toPandas())
    second = refresh_changed_months(spark, full, store).toPandas()
    want = first_dose_rows(full).toPandas()
    assert as_rows(second) == as_rows(want)
    again = refresh_changed_months(spark, full, store).toPandas()
    assert as_rows(again) == as_rows(want)


def test_backfill_resumes_and_equals_one_run(spark, scratch):
    full = scan_sources(spark, LOC)
    store = f"{scratch}/backfill"
    first_year = Sources(
        spells=full.spells.filter(F.year("admitted_at") == 2023), patients=full.patients,
        ward_stays=full.ward_stays, form_answers=full.form_answers, med_orders=full.med_orders,
    )
    partial = backfill_history(spark, first_year, store, months_per_pass=5)
    assert partial.select("month").distinct().count() == 12
    result = backfill_history(spark, full, store, months_per_pass=7).toPandas()
    want = compliance_summary_of(first_dose_rows(full)).toPandas()[list(result.columns)]
    assert as_rows(result) == as_rows(want)


def test_refresh_does_not_depend_on_earlier_periods(spark, scratch):
    full = scan_sources(spark, data_dir("sf0.001"))
    narrow, whole = ("2024-03-05", "2024-03-15"), (None, None)
    for name, periods in (("a", (narrow, whole, narrow)), ("b", (whole, narrow, whole))):
        for start, end in periods:
            got = refresh_changed_months(spark, full, f"{scratch}/{name}", start, end)
            assert as_rows(got.toPandas()) == as_rows(first_dose_rows(full, start, end).toPandas())


def test_backfill_after_a_finished_run_sees_new_orders(spark, scratch):
    full = scan_sources(spark, data_dir("sf0.001"))
    before = replace(full, med_orders=full.med_orders.filter("ordered_at < '2023-09-01'"))
    for sources in (before, full):
        got = backfill_history(spark, sources, f"{scratch}/history").toPandas()
        want = compliance_summary_of(first_dose_rows(sources)).toPandas()[list(got.columns)]
        assert as_rows(got) == as_rows(want)


def test_publishing_part_of_a_month_keeps_its_other_rows(spark, scratch):
    loc = data_dir("sf0.001")
    whole = jobs.publish_detail(spark, loc, store=f"{scratch}/report").toPandas()
    part = jobs.publish_detail(spark, loc, "2024-03-05", "2024-03-10", store=f"{scratch}/report").toPandas()
    assert len(whole) and as_rows(part) == as_rows(whole)


def test_quarantine_keeps_every_row(spark, scratch):
    full = scan_sources(spark, data_dir("odd"))
    quarantine_bad_rows(spark, full, scratch)
    for name in ("spells", "ward_stays", "med_orders"):
        kept = read_clean(spark, scratch, name)
        both = kept.unionByName(read_quarantine(spark, scratch, name).drop("reason"))
        source = getattr(full, name)
        assert both.count() == source.count() and both.exceptAll(source).isEmpty()


def test_quarantine_writes_each_source_once(spark, scratch):
    """Without comparing or moving the rows again for the clean rows, the others and the counts."""
    full = scan_sources(spark, LOC)
    plan = quarantine_bad_rows(spark, full, scratch)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert len(scans) == 5 and all(scratch in line and "ReadSchema: struct<reason:string>" in line for line in scans)
    assert "Join" not in plan


def test_one_part_is_written_from_all_its_tasks(spark, scratch):
    """Also where adaptive execution is off, as it can be in streams."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = session.range(0, 1000, numPartitions=4)
    table = PartTable(session, scratch)
    table.replace(rows, "7", ["7"])
    stored = table.read(rows.schema)
    assert stored.count() == 1000 and stored.select(F.input_file_name()).distinct().count() == 4


def test_late_arrival_report_counts_by_arrival_day(spark):
    """Made-up rows: an answer exactly 24 hours old on arrival is on time, one
    second more is late, a row without an event time is untimed, a row with no
    arrival stamp falls in the NULL day, and a repeated row counts twice."""
    from dosewatch.plans.incremental import late_arrival_report
    from helpers import sources, ts

    def answer(i, at, arrived):
        return dict(answer_id=i, spell_id="S1", form="F", section="S", field="x", value="v",
                    answered_at=ts(at), updated_at=ts(arrived))

    def order(i, at, arrived):
        return dict(order_id=i, spell_id="S1", drug="Dalteparin", display_line="line", ordered_at=ts(at),
                    order_status="Ordered", updated_at=ts(arrived))

    src = sources(
        spark,
        form_answers=[
            answer(1, "2025-06-10 08:00:00", "2025-06-11 08:00:00"),
            answer(2, "2025-06-10 08:00:00", "2025-06-11 08:00:01"),
            answer(2, "2025-06-10 08:00:00", "2025-06-11 08:00:01"),
            answer(3, None, "2025-06-11 23:59:59"),
            answer(4, "2025-06-10 08:00:00", None),
        ],
        med_orders=[
            order(5, "2025-06-01 00:00:00", "2025-06-11 00:00:00"),
            order(6, "2025-06-11 00:00:00", "2025-06-11 12:00:00"),
        ],
    )
    got = {(r.table_name, r.arrival_date): (r.rows, r.late_rows, r.untimed_rows)
           for r in late_arrival_report(src).collect()}
    d = ts("2025-06-11 00:00:00").date()
    assert got == {
        ("form_answers", d): (4, 2, 1),
        ("form_answers", None): (1, 0, 0),
        ("med_orders", d): (2, 1, 0),
    }


def test_refresh_sees_changed_ward_rows(spark, scratch):
    """The ward table has no stamps: a changed, a new and a missing row each show."""
    full = scan_sources(spark, data_dir("sf0.001"))
    ids = [r[0] for r in full.ward_stays.select("spell_id").distinct().orderBy("spell_id").limit(90).collect()]
    ward = F.when(F.col("spell_id").isin(ids[:30]), F.lit("New Ward")).otherwise(F.col("admission_ward"))
    changed = full.ward_stays.filter(~F.col("spell_id").isin(ids[60:])).withColumn("admission_ward", ward)
    for wards in (full.ward_stays.filter(~F.col("spell_id").isin(ids[30:60])), changed, full.ward_stays):
        sources = replace(full, ward_stays=wards)
        got = refresh_changed_months(spark, sources, f"{scratch}/store")
        assert as_rows(got.toPandas()) == as_rows(first_dose_rows(sources).toPandas())


def test_stored_parts(spark, scratch):
    """Parts are replaced alone, a stopped run changes nothing, and a part can end empty."""
    table = PartTable(spark, f"{scratch}/table")
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")

    def stored(*parts):
        return sorted(tuple(r) for r in table.read(rows.schema, list(parts) or None).collect())

    assert stored() == [] and table.mark() is None
    table.replace(rows, F.col("k"), ["a", "b"], "first")
    assert stored() == [("a", 1), ("a", 2), ("b", 3)] and stored("b") == [("b", 3)]
    # As a run leaves it that wrote its rows and stopped.
    rows.withColumns({"part": F.col("k"), "run": F.lit("stopped")}).write.partitionBy("part", "run").mode("append").parquet(f"{scratch}/table/rows")
    assert len(stored()) == 3
    table.replace(rows.filter("v = 2"), F.col("k"), ["a"])
    assert stored() == [("a", 2), ("b", 3)] and table.mark() == "first"
    table.replace(table.read(rows.schema).filter("k = 'a'"), F.col("k"), ["a", "b"], "last")
    assert stored() == [("a", 2)] and table.mark() == "last"
