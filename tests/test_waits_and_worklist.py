"""Waits, the worklist, coverage and revisions on hand-worked rows.

All spells, wards, orders and doses here are made up for the test.
"""

import datetime as dt

import pytest
from dosewatch.operators.revisions import report_revisions
from dosewatch.operators.waits import expected_late_doses, form_timeliness, late_dose_delays
from helpers import Case, build, frame, ts

LATER = ts("2025-07-01 00:00:00")
FIRST_DOSE = ("spell_id string, admitted_at timestamp_ntz, month timestamp_ntz, admission_ward string, "
              "first_dose_at timestamp_ntz, breach int, admission_method string")


def day(text: str) -> dt.datetime:
    """``text`` is ``DD HH:MM`` of June 2025."""
    return ts(f"2025-06-{text}:00")


def spell(name, admitted, discharged=None, age=50):
    return dict(spell_id=name, patient_id="P" + name, admitted_at=admitted, admitted_on=admitted.date(),
                discharged_at=discharged, age=age, updated_at=admitted)


def order(number, name, at, drug="Dalteparin"):
    return dict(order_id=number, spell_id=name, drug=drug, ordered_at=at, order_status="Ordered", updated_at=LATER)


def given(number, order_id, at, outcome="Given"):
    return dict(administration_id=number, order_id=order_id, due_at=at, given_at=at, outcome=outcome, updated_at=LATER)


def answer(number, name, field, value, at, form="VTE Risk Assessment"):
    return dict(answer_id=number, spell_id=name, form=form, section="Risk", field=field, value=value, answered_at=at, updated_at=LATER)


def late(name, ward, first, method="Emergency", admitted="01 08:00", breach=1):
    return name, day(admitted), ts("2025-06-01 00:00:00"), ward, first and day(first), breach, method


@pytest.mark.parametrize("assessed, ordered, hours, longest", [
    ("01 10:30", "01 20:30", (2.5, 10.0, 11.5), "dose"),
    ("01 07:00", None, (0.0, 0.0, 24.0), "dose"),  # assessed before admission, never ordered
    ("01 20:00", "01 09:00", (12.0, 0.0, 12.0), "assessment"),  # ordered first; of equal waits, the earlier
    ("03 00:00", "01 09:00", (24.0, 0.0, 0.0), "assessment"),  # assessed after the dose
    (None, "01 20:00", (0.0, 12.0, 12.0), "order"),
])
def test_late_dose_stages(spark, assessed, ordered, hours, longest):
    rows = spark.createDataFrame([late("A", "Elm", "02 08:00"), late("B", "elm ", "01 09:00", breach=0)], FIRST_DOSE)
    answers = [] if assessed is None else [
        answer(1, "A", "VTE Override", "No Override", day(assessed)) | dict(section="Mobility")]
    orders = [order(1, "A", ordered and day(ordered)), order(2, "A", day("01 08:00"), "Aspirin")]
    got = late_dose_delays(rows, frame(spark, "form_answers", answers), frame(spark, "med_orders", orders)).collect()
    assert {r.stage: (r.admission_ward, r.doses, r.hours, r.longest) for r in got} == {
        s: ("Elm", 1, pytest.approx(h), int(s == longest)) for s, h in zip(("assessment", "order", "dose"), hours)}


def test_expected_late_doses(spark):
    """Emergencies at 8 are late in two of three cases, the others never."""
    rows = spark.createDataFrame([
        late("A", "Elm", "02 08:00"), late("B", "ELM", "02 08:00", "emergency "), late("C", None, "01 09:00", breach=0),
        late("D", "Oak", "01 09:00", None, breach=0), late("E", "Oak", None, breach=0),
        late("F", "Elm", "01 10:00", admitted="01 09:59", breach=0),
    ], FIRST_DOSE)
    got = {r.admission_ward: tuple(r)[1:] for r in expected_late_doses(rows).collect()}
    assert got == {"ELM": (3, 2, pytest.approx(4 / 3), pytest.approx(1.5)), None: (1, 0, pytest.approx(2 / 3), 0.0), "Oak": (1, 0, 0.0, None)}


def test_form_timeliness(spark):
    june = day("01 08:59")
    s = frame(spark, "spells", [spell("A", june), spell("A", june), spell("B", june), spell("C", ts("2025-07-01 08:00:00"))])
    w = frame(spark, "ward_stays", [dict(spell_id=i, admission_ward=a, last_ward=l) for i, a, l in
                                    [("A", "elm", "X"), ("A", "Elm ", "Y"), ("A", "Oak", "X"), ("B", "ELM", "X")]])
    f = frame(spark, "form_answers", [
        answer(1, "A", "x", "y", day("01 22:59"), "Falls"), answer(2, "B", "x", "y", day("01 23:00"), "falls "),
        answer(3, "B", "x", "y", None, "Pain"), answer(4, "C", "x", "y", ts("2025-06-30 08:00:00"), "Pain"),
        answer(5, "GONE", "x", "y", june, "Diet"), answer(6, "A", "x", "y", june, None),
    ])
    got = {(r.month.month, r.admission_ward, r.form): tuple(r)[3:] for r in form_timeliness(s, w, f).collect()}
    assert got == {
        (6, "ELM", "Falls"): (2, 2, 1, 0.5), (6, "ELM", "Pain"): (2, 1, 0, 0.0), (6, "ELM", "Diet"): (2, 0, 0, 0.0),
        (6, "Oak", "Falls"): (1, 1, 1, 1.0), (6, "Oak", "Pain"): (1, 0, 0, 0.0), (6, "Oak", "Diet"): (1, 0, 0, 0.0),
        (7, None, "Falls"): (1, 0, 0, 0.0), (7, None, "Pain"): (1, 1, 1, 1.0), (7, None, "Diet"): (1, 0, 0, 0.0),
    }


def test_revisions(spark):
    """Of two spells, one was reported as dosed and the other got a bleeding risk, both
    by rows that arrived at the first instant of the next month."""
    dosed, bleeds = Case().dose("10:00:00"), Case(wards=(("Ward C", "Ward B"),))
    bleeds.answer("VTE Risk Assessment", "Risk", "Bleeding Risk", "Yes", "2025-06-10 09:00:00")
    tables = build(spark, [dosed, bleeds])

    def run(days):
        return {(r.admission_ward, r.is_total): tuple(r)[3:] for r in report_revisions(tables, days=days).collect()}

    assert run(0) == {("Ward A", False): (1, 1, 0, 1, 0, 0, None, 1.0), ("Ward C", False): (1, 0, 0, 0, 0, 0, None, None),
                      (None, True): (2, 1, 0, 1, 0, 0, None, 1.0)}
    assert run(1) == {("Ward A", False): (1, 1, 1, 1, 0, 0, 1.0, 1.0), (None, True): (1, 1, 1, 1, 0, 0, 1.0, 1.0)}
