"""Streams over several micro-batches, restarts and late repeated rows give
the same final tables as the batch statements."""

import os

import duckdb
from pyspark.sql import functions as F

from conftest import data_dir
from dosewatch import jobs
from dosewatch.reference_sql import reference_sql
from dosewatch.streaming.jobs import (
    streaming_breach_alerts, streaming_compliance_counts, streaming_first_dose, streaming_form_dedup)
from helpers import Case, as_rows, build


def split_copy(spark, src, dst, name, parts, extra=None):
    df = spark.read.parquet(f"{src}/{name}.parquet")
    df.repartition(parts).write.parquet(f"{dst}/{name}.parquet")
    if extra is not None:
        extra(df).coalesce(1).write.mode("append").parquet(f"{dst}/{name}.parquet")


def want(location, name):
    con = duckdb.connect()
    for t in ("form_answers", "med_orders"):
        if not os.path.isdir(f"{location}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet/*.parquet')")
    return con.execute(reference_sql(name)).fetchdf()


def test_form_dedup_over_batches_and_restart(spark, scratch):
    loc = f"{scratch}/feed"
    split_copy(spark, data_dir("sf0.001"), loc, "form_answers", 4)
    store = f"{scratch}/store"
    first = streaming_form_dedup(spark, loc, store, max_files=1).toPandas()
    assert as_rows(first) == as_rows(want(loc, "streaming_form_dedup")[list(first.columns)])
    # A late file repeating rows already landed: the copies grow, no row appears twice.
    spark.read.parquet(f"{loc}/form_answers.parquet").limit(50).coalesce(1).write.mode("append").parquet(
        f"{loc}/form_answers.parquet")
    again = streaming_form_dedup(spark, loc, store, max_files=1).toPandas()
    assert as_rows(again) == as_rows(want(loc, "streaming_form_dedup")[list(again.columns)])
    assert again[["answer_id", "updated_at"]].duplicated().sum() == 0


def test_first_dose_over_batches(spark, scratch):
    loc = f"{scratch}/feed"
    split_copy(spark, data_dir("sf0.001"), loc, "med_orders", 3)
    got = streaming_first_dose(spark, loc, f"{scratch}/store", max_files=1).toPandas()
    assert as_rows(got) == as_rows(want(loc, "streaming_first_dose")[list(got.columns)])
    assert len(got) > 0


def test_alerts_appear_when_due(spark, scratch):
    """Made-up spells admitted at 08:10, whose alerts are due at 23:00: one dosed in
    time, one late, one never, and a child.  A time that passes raises alerts without
    new rows, and a dose that arrives late withdraws one."""
    cases = [Case(admitted="2025-06-10 08:10:00", age=age) for age in (50, 50, 50, 10)]
    cases[0].dose("20:00:00")
    cases[1].dose("23:30:00")
    tables = build(spark, cases)
    for name in ("spells", "med_orders"):
        getattr(tables, name).coalesce(1).write.parquet(f"{scratch}/feed/{name}.parquet")

    def alerts(as_of):
        got = streaming_breach_alerts(spark, f"{scratch}/feed", f"{scratch}/store", as_of=as_of)
        return {(r.spell_id, str(r.alert_at)) for r in got.collect()}

    late, never = ((cases[i].spell, "2025-06-10 23:00:00") for i in (1, 2))
    assert alerts("2025-06-10 22:59:59") == set()
    assert alerts("2025-06-10 23:00:00") == {late, never} == alerts(None)
    cases[2].dose("09:00:00")
    build(spark, [cases[2]]).med_orders.coalesce(1).write.mode("append").parquet(f"{scratch}/feed/med_orders.parquet")
    assert alerts(None) == {late}


def test_live_counts_follow_late_rows_without_caching_the_feed(spark, scratch, monkeypatch):
    """A batch can be far larger than what one task should hold."""
    loc, store = f"{scratch}/feed", f"{scratch}/store"
    for name in ("spells", "ward_stays", "form_answers", "med_orders"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        late = F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == 0
        rows.filter(~late).write.parquet(f"{loc}/{name}.parquet")
        rows.filter(late).write.parquet(f"{scratch}/late/{name}.parquet")
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: cached.append(df) or df)
    streaming_compliance_counts(spark, loc, store)
    for name in ("spells", "ward_stays", "form_answers", "med_orders"):
        spark.read.parquet(f"{scratch}/late/{name}.parquet").write.mode("append").parquet(f"{loc}/{name}.parquet")
    got = streaming_compliance_counts(spark, loc, store).toPandas()
    expected = jobs.spell_compliance_summary(spark, data_dir("sf0.001"), store=f"{scratch}/batch").toPandas()
    assert len(got) and as_rows(got) == as_rows(expected[list(got.columns)]) and not cached
