"""Ward moves and the drug chart on hand-worked rows.

All spells, wards, orders and doses here are made up for the test.
"""

import datetime as dt

import pytest
from dosewatch.operators.measures import compliance_summary_of
from dosewatch.operators.ordering import number_rows
from dosewatch.plans.incremental import late_arrival_months, stale_report_months
from dosewatch.sources.schemas import SPELL_FIRST_DOSE
from helpers import frame, ts


def day(text: str) -> dt.datetime:
    """``text`` is ``DD HH:MM`` of June 2025."""
    return ts(f"2025-06-{text}:00")


def moves(spark, *rows):
    return frame(spark, "ward_moves", [
        dict(move_id=i, spell_id=s, ward=w, entered_at=e, left_at=l, updated_at=day("30 00:00")) for i, s, w, e, l in rows
    ])


def spells(spark, **admitted):
    return frame(spark, "spells", [
        dict(spell_id=s, patient_id="P" + s, admitted_at=at, admitted_on=at.date(), age=50, updated_at=at)
        for s, at in admitted.items()
    ])


def order(order_id, spell_id, drug, ordered_at, updated_at=None):
    return dict(order_id=order_id, spell_id=spell_id, drug=drug, ordered_at=ordered_at, order_status="Ordered",
                updated_at=updated_at or day("10 00:00"))


def dose(administration_id, order_id, due_at, given_at, outcome, updated_at=None):
    return dict(administration_id=administration_id, order_id=order_id, due_at=due_at, given_at=given_at, outcome=outcome,
                updated_at=updated_at or day("10 00:00"))


ORDERS = [
    order(1, "A", "Dalteparin", day("01 09:10")),
    order(2, "A", "HEPARIN ", day("01 08:50")),
    order(3, "B", "Dalteparin", day("01 09:00")), order(3, "B", "Apixaban", day("01 09:00"), day("11 00:00")),
    order(4, "C", "Apixaban", day("01 09:00")), order(4, "C", "Fondaparinux", None, day("11 00:00")),
    order(5, None, "Dalteparin", day("01 09:00")),
]
DOSES = [
    dose(1, 1, day("01 18:00"), day("01 18:05"), "given "),
    dose(2, 1, day("02 18:00"), day("02 18:00"), "Given"), dose(2, 1, day("02 18:00"), None, "Refused", day("12 00:00")),
    dose(3, 2, day("01 12:00"), None, "Given"),
    dose(4, 2, day("01 13:00"), day("01 13:00"), "Entered in error"),
    dose(5, 2, day("01 14:00"), None, None),
    dose(6, 3, day("01 14:00"), day("01 14:00"), "Given"),
    dose(7, 4, None, day("01 14:00"), "Given"),
    dose(8, 5, day("01 14:00"), day("01 14:00"), "Given"),
    dose(9, None, day("01 14:00"), day("01 14:00"), "Given"),
]


def first_doses(spark):
    """Two wards: a late dose, a dose in time and an undosed spell in Elm, one in Oak."""
    june = ts("2025-06-01 00:00:00")
    at = day("01 08:00")
    rows = [
        ("A", "PA", at, june, "Elm", day("02 08:00"), 24, 1), ("B", "PB", at, june, "elm", day("01 10:00"), 2, 0),
        ("C", "PC", at, june, "Elm", None, None, 0), ("A", "PA", at, june, "Oak", day("02 08:00"), 24, 1),
    ]
    return spark.createDataFrame(rows, SPELL_FIRST_DOSE)


@pytest.mark.parametrize("partitions", ["1", "3", "50"])
def test_numbers_do_not_depend_on_partitions(spark, partitions):
    rows = [(f"S{i % 700:04d}", None if i % 5 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((r.n, r.k, r.v) for r in number_rows(df, ["k", "v"], "n").collect())
        assert number_rows(df.limit(0), ["k"], "n").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    assert got == [(n, *r) for n, r in enumerate(want, 1)]


def test_stale_months(spark):
    """A patient's change touches both spells; unknown ids touch nothing."""
    s = spells(spark, A=day("01 08:00"), B=ts("2025-07-01 08:00:00")).replace({"PB": "PA"}, subset="patient_id")
    changed = {"spells": s, "med_orders": frame(spark, "med_orders", ORDERS)}
    patients = frame(spark, "patient_changes", [dict(patient_id="PA", updated_at=day("15 00:00")), dict(patient_id="PX", updated_at=day("20 00:00"))])
    june, july = ts("2025-06-01 00:00:00"), ts("2025-07-01 00:00:00")

    def run(since):
        return {(r.month, r.source): r.changed_spells for r in stale_report_months(s, changed, patients, since).collect()}

    everything = run(None)
    assert everything == {(june, "spells"): 1, (july, "spells"): 1, (june, "med_orders"): 1, (july, "med_orders"): 1,
                          (june, "patient_changes"): 1, (july, "patient_changes"): 1}
    later = run("2025-06-10 00:00:00")
    assert later == {(july, "spells"): 1, (july, "med_orders"): 1, (june, "patient_changes"): 1, (july, "patient_changes"): 1}
    assert all(n <= later[k] for k, n in run("2025-06-15 00:00:00").items())
    assert run("2025-06-15 00:00:00") == {(july, "spells"): 1}


def test_late_arrivals_by_month(spark):
    rows = frame(spark, "ward_moves", [
        dict(move_id=1, spell_id="A", entered_at=day("30 23:00"), updated_at=ts("2025-06-30 23:59:59")),
        dict(move_id=2, spell_id="A", entered_at=day("01 00:00"), updated_at=ts("2025-07-01 00:00:00")),
        dict(move_id=3, spell_id="A", entered_at=day("01 00:00"), updated_at=ts("2026-02-01 00:00:00")),
        dict(move_id=4, spell_id="A", entered_at=None, updated_at=ts("2026-02-01 00:00:00")),
        dict(move_id=5, spell_id="A", entered_at=ts("2025-08-01 00:00:00"), updated_at=ts("2025-08-01 00:00:00")),
    ])
    got = {tuple(r) for r in late_arrival_months({"moves": (rows, "entered_at")}).collect()}
    assert got == {
        ("moves", ts("2025-06-01 00:00:00"), 3, 2, ts("2026-02-01 00:00:00"), 8),
        ("moves", ts("2025-08-01 00:00:00"), 1, 0, None, 0),
    }
