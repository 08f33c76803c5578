"""The report's views and checks on hand-worked rows, all made up for the test."""

import datetime as dt

import pytest

from dosewatch.functions.times import previous_month_bounds
from dosewatch.operators.cohort import DISCHARGE
from dosewatch.operators.doses import first_dose_rows, last_dose
from dosewatch.operators.measures import compliance_summary_of, count_consistency, month_bounds_of
from dosewatch.operators.orders import all_anticoagulant_orders, dose_labels
from dosewatch.plans.analyses import summary_display, ward_discrepancies, ward_display_order
from dosewatch.plans.report import month_matrix
from dosewatch.sources.schemas import DETAIL_SUMMARY, SPELL_FIRST_DOSE, SUMMARY
from helpers import Case, build, ts

MAY, JUNE, JULY = (ts(f"2025-0{m}-01 00:00:00") for m in (5, 6, 7))


@pytest.mark.parametrize("as_of, start, end", [
    ("2025-07-01", "2025-06-01 00:00:00", "2025-06-30 23:59:59"),
    ("2025-01-31 23:59:59", "2024-12-01 00:00:00", "2024-12-31 23:59:59"),
    ("2024-03-15", "2024-02-01 00:00:00", "2024-02-29 23:59:59"),
    (dt.datetime(2025, 3, 31, 12), "2025-02-01 00:00:00", "2025-02-28 23:59:59"),
])
def test_previous_month(as_of, start, end):
    assert previous_month_bounds(as_of) == (start, end)


def summary_row(month, ward, total, administered, late, is_total=False):
    on_time = administered - late
    return (month, ward, is_total, total, administered, late, on_time, total - administered,
            on_time / administered if administered else None, administered / total if total else None)


def test_month_bounds_and_captions(spark):
    december = ts("2024-12-01 00:00:00")
    summary = spark.createDataFrame([
        summary_row(december, "Elm", 32, 32, 31), summary_row(december, None, 3, 0, 0),
        summary_row(december, None, 35, 32, 31, True), summary_row(ts("2024-02-01 00:00:00"), "Oak", 1, 1, 0),
    ], SUMMARY)
    assert {tuple(r) for r in month_bounds_of(summary).collect()} == {
        (december, ts("2024-12-31 23:59:59")), (ts("2024-02-01 00:00:00"), ts("2024-02-29 23:59:59"))}
    shown = {(r.month_label, r.ward_label, r.on_time_pct, r.administered_pct) for r in summary_display(summary).collect()}
    assert shown == {("Dec 24", "Elm", "3.13%", "100.00%"), ("Dec 24", None, "-", "0.00%"),
                     ("Dec 24", "Trust", "3.13%", "91.43%"), ("Feb 24", "Oak", "100.00%", "100.00%")}


def test_display_order_and_discrepancies(spark):
    """Wards are listed by their smallest last ward: Zebra's is Ash, Elm's and an
    unknown ward's is Birch, of which the unknown one comes first."""
    cases = [Case(wards=((a, z),)) for a, z in
             (("Zebra", "Oak"), ("zebra ", "Ash"), ("Elm", "birch"), (None, "Birch"), ("Oak", "Yew"))]
    src = build(spark, cases)
    order = ward_display_order(src).orderBy("position").collect()
    assert [tuple(r) for r in order] == [("Zebra", "ash", 1), (None, "birch", 2), ("Elm", "birch", 3), ("Oak", "yew", 4)]
    got = {(r.ward, r.by_admission, r.by_last, r.difference) for r in ward_discrepancies(src).collect()}
    assert got == {("Zebra", 2, 0, 2), ("Oak", 1, 1, 0), ("Ash", 0, 1, -1), ("Elm", 1, 0, 1), ("Birch", 0, 2, -2),
                   (None, 1, 0, 1), ("Yew", 0, 1, -1)}
    assert sum(d for *_, d in got) == 0


def test_discharge_basis(spark):
    """Admitted in June, counted in the month and last ward of the discharge."""
    cases = [Case(admitted="2025-06-29 08:00:00", discharged="2025-07-02 10:00:00").order("start 29/Jun/25 23:30:00"),
             Case(), Case(admitted="2025-07-01 08:00:00", discharged=None)]
    rows = compliance_summary_of(first_dose_rows(build(spark, cases), basis=DISCHARGE)).filter("not is_total")
    assert {(r.month, r.admission_ward, r.total, r.administered, r.late) for r in rows.collect()} == {
        (JULY, "Ward B", 1, 1, 1), (JUNE, "Ward B", 1, 0, 0)}


def test_last_dose(spark):
    """Equal times count once, and an unreadable order hides all."""
    cases = [Case().dose("12:00:00").dose("12:00:00").dose("23:30:00"), Case().dose("12:00:00").order("as directed"), Case()]
    got = {r.spell_id: tuple(r)[2:] for r in last_dose(build(spark, cases)).collect()}
    assert got == {cases[0].spell: (ts("2025-06-10 12:00:00"), ts("2025-06-10 23:30:00"), 2),
                   cases[1].spell: (None, None, 0), cases[2].spell: (None, None, 0)}


def test_wider_drugs_and_labels(spark):
    case = Case()
    for drug in ("Apixaban 5 mg", "WARFARIN ", "Dalteparin", "Heparin flush", "Paracetamol", None):
        case.dose("12:00:00", drug=drug)
    case.med_orders[0].update(strength=" 1", unit=None)
    case.med_orders[1].update(strength=None)
    orders = build(spark, [case]).med_orders
    assert {r.drug for r in all_anticoagulant_orders(orders).collect()} == {"Apixaban 5 mg", "WARFARIN ", "Dalteparin"}
    labels = {r.order_id: r.dose_label for r in dose_labels(orders).collect()}
    first = case.med_orders[0]["order_id"]
    assert [labels[first + i] for i in range(3)] == [" 1 ", " unit(s)", "5,000 unit(s)"]


def test_count_consistency(spark):
    rows = [("A", "P1", JUNE, JUNE, "Elm", None, None, 0), ("A", "P1", JUNE, JUNE, "elm ", None, None, 0),
            ("B", "P1", JUNE, JUNE, "Elm", None, None, 0), ("C", "P2", JUNE, JUNE, None, None, None, 0)]
    got = count_consistency(spark.createDataFrame(rows, SPELL_FIRST_DOSE)).collect()
    assert {tuple(r)[1:] for r in got} == {("Elm", 3, 2, 1), (None, 1, 1, 1)}


def test_month_matrix(spark):
    """One row for a ward however its name is spelt in each month; a month without
    rows shows a total of 0 and nothing else."""
    def row(month, ward, is_total, total):
        return (month, ward, is_total, total, 0.5, 1, 1, 0.25, 2, 2)

    summary = spark.createDataFrame([
        row(MAY, "Elm", False, 8), row(JUNE, "ELM", False, 4), row(JUNE, None, False, 3), row(MAY, None, True, 8), row(JUNE, None, True, 7),
    ], DETAIL_SUMMARY)
    wide = month_matrix(summary, ["2025-05", "2025-06", "2025-07"])
    assert wide.columns[2:9] == ["2025_05_" + m for m in (
        "total", "on_time_rate", "late", "on_time", "administered_rate", "not_administered", "administered")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in wide.collect()}
    shown, empty = (0.5, 1, 1, 0.25, 2, 2), (0,) + (None,) * 6
    assert got == {
        ("ELM", False): (8, *shown, 4, *shown, *empty),
        (None, False): (*empty, 3, *shown, *empty),
        (None, True): (8, *shown, 7, *shown, *empty),
    }
