"""Hand-worked cases of the report rules, each on a spell built for it.

All patients, stays, answers and orders here are made up for the test.  A
spell defaults to: admitted 2025-06-10 08:00 to Ward A, discharged
2025-06-12 10:00 from Ward B, aged 50, no answers and no orders.  "Dose
12:00" is a Dalteparin order whose line reads 'start 10/Jun/25 12:00:00'.
"""

from __future__ import annotations

import pytest

from dosewatch.plans.report import compliance_summary, report_measures, timeliness_detail
from dosewatch.operators.doses import spell_first_dose
from dosewatch.rules import DEFAULT_RULES
from helpers import Case, build

PERIOD = ("2025-06-01 00:00:00", "2025-06-30 23:59:59")

def detail_by_spell(spark, cases, period=PERIOD, rules=DEFAULT_RULES):
    rows = timeliness_detail(build(spark, cases), *period, rules).collect()
    out = {}
    for r in rows:
        out.setdefault(r.spell_id, []).append(r)
    return out


def tup(r):
    return (r.dose_seq, r.dose_count, r.hours_to_dose, r.breach)


UNDOSED = (0, 0, None, 0)


@pytest.fixture(scope="module")
def cases():
    c = {}
    c[1] = Case().dose("12:00:00")
    c[2] = Case().dose("22:59:59")
    c[3] = Case(admitted="2025-06-10 08:59:00").dose("23:00:00")
    c[4] = Case().dose("07:59:00")
    c[5] = Case().dose("12:00:00").dose("18:00:00").dose("23:30:00")
    c[6] = Case()
    c[7] = Case().answer("VTE Risk Assessment", "Prescribing", "VTE Prophylaxis Prescribed", "Yes", "2025-06-10 09:00:00")
    c[8] = Case().dose("12:00:00").order("as directed")
    c[9] = Case().risk("Yes").risk("No")
    c[10] = Case().risk("Yes").risk("No").dose("12:00:00")
    c[11] = (Case().answer("VTE Risk Assessment", "Bleeding", "Bleeding Risk", "Yes", "2025-06-10 09:00:00")
             .answer("VTE Risk Assessment", "Bleeding", "Bleeding Risk", "No", "2025-06-10 10:00:00"))
    c[12] = Case(discharged="2025-06-10 20:00:00")
    c[13] = Case(discharged="2025-06-10 20:00:00").risk("Yes").risk("No")
    c[14] = Case(discharged=None)
    c["15a"] = Case(age=15)
    c["15b"] = Case(age=16)
    c["16a"] = Case(wards=(("Ward A", "rs cdu 2"),))
    c["16b"] = Case(wards=())
    c[17] = Case(wards=(("RS ED", "Ward B"),))
    c["18a"] = Case().dose("12:00:00", drug="Heparin flush")
    c["18b"] = Case().dose("12:00:00", drug="HEPARIN ")
    c[19] = (Case().answer("VTE Risk Assessment", "Patient Group", "VTE Override", "No Override", "2025-06-10 09:00:00")
             .answer("VTE Risk Assessment", "Mobility", "VTE Override", "No Override", "2025-06-10 11:00:00"))
    c[20] = (Case().answer("VTE Risk Assessment", "Patient Group", "VTE Override", "No Override", None)
             .answer("VTE Risk Assessment", "Mobility", "VTE Override", "No Override", "2025-06-10 09:00:00"))
    c[21] = (Case().answer("Adult Anticoagulant Dose Check", "Check", "Weight", "70", "2025-06-10 09:00:00")
             .risk("Yes", section="Risk").risk("Yes", section="Review"))
    c[22] = Case(admitted="2025-06-30 09:00:00", discharged="2025-07-02 10:00:00")
    c[23] = Case().dose("12:00:00", placed="2025-06-10 09:00:00").dose("12:00:00", placed="2025-06-10 23:30:00")
    c[24] = Case().order("5,000 unit(s), start 10/Jun/25 12:00:00 GMT")
    return c


@pytest.fixture(scope="module")
def detail(spark, cases):
    return detail_by_spell(spark, list(cases.values()))


def test_first_dose_hours_and_breach(detail, cases):
    assert [tup(r) for r in detail[cases[1].spell]] == [(1, 1, 4, 0)]
    assert [tup(r) for r in detail[cases[2].spell]] == [(1, 1, 14, 0)]
    assert [tup(r) for r in detail[cases[3].spell]] == [(1, 1, 15, 1)]
    assert [tup(r) for r in detail[cases[4].spell]] == [(1, 1, -1, 0)]
    assert [tup(r) for r in detail[cases[5].spell]] == [(1, 3, 4, 0)]


def test_undosed_rows(detail, cases):
    (r6,) = detail[cases[6].spell]
    assert tup(r6) == UNDOSED and r6.notes == ": " and r6.notes_clean == "No Notes"
    (r7,) = detail[cases[7].spell]
    assert tup(r7) == UNDOSED and str(r7.effective_dose_at) == "2025-06-10 09:00:00"
    assert [tup(r) for r in detail[cases[8].spell]] == [UNDOSED]
    assert sorted(tup(r) for r in detail[cases[9].spell]) == [UNDOSED, UNDOSED]


def test_conflicting_risk_picks_first_label(detail, cases):
    (r,) = detail[cases[10].spell]
    assert tup(r) == (1, 2, 4, 0) and r.risk_status == "No VTE Risk"


def test_cohort_rules(detail, cases):
    for k in (11, 12, 14, "15a", "16a", "16b"):
        assert cases[k].spell not in detail, k
    (r13,) = detail[cases[13].spell]
    assert tup(r13) == UNDOSED and r13.risk_status == "VTE Risk"
    assert len(detail[cases["15b"].spell]) == 1
    (r17,) = detail[cases[17].spell]
    assert r17.admission_ward == "RS ED"


def test_drug_names_fold(detail, cases):
    assert [tup(r) for r in detail[cases["18a"].spell]] == [UNDOSED]
    assert [tup(r) for r in detail[cases["18b"].spell]] == [(1, 1, 4, 0)]


def test_assessments(detail, cases):
    (r19,) = detail[cases[19].spell]
    assert r19.assessment_status == "VTE Risk Assessment Done" and str(r19.assessed_at) == "2025-06-10 09:00:00"
    (r20,) = detail[cases[20].spell]
    assert r20.assessment_status == "VTE Risk Assessment Done" and r20.assessed_at is None


def test_notes_repeat_per_joined_row(detail, cases):
    (r21,) = detail[cases[21].spell]
    assert r21.notes == "Weight: 70, Weight: 70" and r21.notes_clean == r21.notes


def test_period_end_as_date(spark, cases):
    assert len(detail_by_spell(spark, [cases[22]])[cases[22].spell]) == 1
    assert detail_by_spell(spark, [cases[22]], ("2025-06-01", "2025-06-30")) == {}


def test_order_placement_splits_groups(detail, cases):
    assert [tup(r) for r in detail[cases[23].spell]] == [(1, 2, 4, 0)]


def test_tail_after_dose_time(spark, detail, cases):
    assert [tup(r) for r in detail[cases[24].spell]] == [UNDOSED]
    lax = detail_by_spell(spark, [cases[24]], rules=DEFAULT_RULES.lax())
    assert [tup(r) for r in lax[cases[24].spell]] == [(1, 1, 4, 0)]


def test_report_summary_of_first_ten(spark, cases):
    src = build(spark, [cases[k] for k in range(1, 11)])
    rows = compliance_summary(timeliness_detail(src, *PERIOD)).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.admission_ward == ("Ward A" if not r.is_total else None)
        assert (r.total, r.late, r.on_time, r.not_administered, r.administered) == (11, 1, 5, 4, 6)
        assert r.on_time_rate == pytest.approx(5 / 6) and r.administered_rate == pytest.approx(6 / 11)


def test_spell_first_dose_counts_spells(spark, cases):
    src = build(spark, [cases[k] for k in (1, 8, 9, 10, 13, 23, 24)])
    got = {r.spell_id: r for r in spell_first_dose(src, *PERIOD).collect()}
    assert (got[cases[1].spell].hours_to_dose, got[cases[1].spell].breach) == (4, 0)
    assert got[cases[8].spell].first_dose_at is None
    assert got[cases[9].spell].first_dose_at is None
    assert got[cases[10].spell].hours_to_dose == 4
    assert got[cases[13].spell].first_dose_at is None
    assert got[cases[23].spell].hours_to_dose == 4
    assert got[cases[24].spell].first_dose_at is None
    assert len(got) == 7


def test_report_reads_the_form_log_once(spark):
    """The parts of the log are stored before the report is planned, so its own
    plan holds no scan of the log."""
    from conftest import data_dir
    from dosewatch.sources.files import scan_sources

    plan = timeliness_detail(scan_sources(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "form-parts" in plan and "form_answers.parquet" not in plan


def test_measures_count_the_rows_of_the_detail(spark):
    """An undosed spell has 2 unreadable orders (one text placed in time and late
    counts once), 2 risk labels, 3 prescribing answers and 2 wards: 24 rows, 16 of
    them without a yes-time.  The others: a short stay that keeps its risk label
    only, a dosed spell with two wards, a late one, and one without anything."""
    many = Case(wards=(("Ward A", "Ward B"), ("Ward A", "Ward C")))
    many.order("no time").order("no time", placed="2025-06-12 09:00:00").order("none at all").risk("Yes").risk("No")
    for field, value in (("VTE Prophylaxis Prescribed", "Yes"), ("VTE Prophylaxis Prescribed", "No"), ("Other", "x")):
        many.answer("VTE Risk Assessment", "Prescribing", field, value, "2025-06-10 10:00:00")
    short = Case(discharged="2025-06-10 20:00:00").risk("Yes").risk("No")
    cases = [many, short, Case(wards=(("Ward B", "Ward C"), ("Ward A", "Ward B"))).dose("12:00:00"), Case().dose("23:30:00"), Case()]
    tables = build(spark, cases)
    got = report_measures(tables, *PERIOD)
    total = got.filter("is_total").first()
    assert (total.total, total.not_administered, total.administered, total.late, total.on_time) == (28, 18, 2, 1, 1)
    assert sorted(map(str, got.collect())) == sorted(map(str, compliance_summary(timeliness_detail(tables, *PERIOD)).collect()))
