"""Runnable jobs: each reads the sources under ``location`` and returns one
result DataFrame.

Every job takes ``(spark, location)`` and keyword parameters with defaults a
data team can schedule as is: the period defaults to the whole admission
history (``start``/``end`` of ``None`` leave that side open), and jobs that
keep a table store it under the session's checkpoint folder unless given
``store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewatch.functions.times import TimeLike, month_bounds, previous_month_bounds
from dosewatch.operators import chart as CH
from dosewatch.operators import cohort as C
from dosewatch.operators import doses as D
from dosewatch.operators import forms as FM
from dosewatch.operators import measures as M
from dosewatch.operators import moves as MV
from dosewatch.operators import orders as O
from dosewatch.operators import revisions as R
from dosewatch.operators import waits as W
from dosewatch.plans import analyses as A
from dosewatch.rules import DEFAULT_RULES, Rules
from dosewatch.sources.files import Sources, read_source, scan_sources
from dosewatch.sources.sinks import replace_table

ALL_WARDS = M.ALL_WARDS


def _sources(spark: SparkSession, location: str) -> Sources:
    return scan_sources(spark, location)


# Orders -----------------------------------------------------------------------


def extract_dose_times(spark: SparkSession, location: str) -> DataFrame:
    """Dose start time of every distinct order row, strict and lax readings."""
    return O.extract_dose_times(read_source(spark, location, "med_orders"))


def prophylaxis_orders(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The clot-prevention orders the report counts, with dose times."""
    return O.prophylaxis_orders(read_source(spark, location, "med_orders"), rules)


def all_anticoagulant_orders(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prophylaxis drugs plus oral anticoagulants, with dose times."""
    return O.all_anticoagulant_orders(read_source(spark, location, "med_orders"), rules)


def dose_labels(spark: SparkSession, location: str) -> DataFrame:
    """Printable 'strength unit' label per distinct order row."""
    return O.dose_labels(read_source(spark, location, "med_orders"))


def dose_text_quality(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per prophylaxis drug name, how many order lines yield a dose time."""
    return O.dose_text_quality(read_source(spark, location, "med_orders"), rules)


# Form log ---------------------------------------------------------------------


def first_assessment(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, whether and when a non-overridden risk assessment was first recorded."""
    return FM.first_assessment(read_source(spark, location, "form_answers"), rules)


def risk_labels(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, the distinct VTE risk labels recorded on any form."""
    return FM.risk_labels(read_source(spark, location, "form_answers"), rules)


def prescription_status(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, prescription labels and yes-times of the prescribing section."""
    return FM.prescription_status(read_source(spark, location, "form_answers"), rules)


def review_notes(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, the anticoagulant check and review answers as one note."""
    return FM.review_notes(read_source(spark, location, "form_answers"), rules)


def bleeding_exclusions(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spells a VTE form flagged with a bleeding risk."""
    return FM.bleeding_exclusions(read_source(spark, location, "form_answers"), rules)


def assessment_form_wide(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per spell with the latest value of each risk-assessment field."""
    return FM.assessment_form_wide(read_source(spark, location, "form_answers"), rules)


def form_answer_profile(spark: SparkSession, location: str) -> DataFrame:
    """Volume, spells, empty answers, distinct values and time range per form field."""
    return FM.form_answer_profile(read_source(spark, location, "form_answers"))


# Cohort and wards ---------------------------------------------------------------


def eligible_cohort(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The spells the report covers for a period, with admission ward and month."""
    s = _sources(spark, location)
    return C.eligible_cohort(s.spells, s.form_answers, s.ward_stays, start, end, rules)


def cohort_attrition(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per admission month, spells admitted and how many each cohort rule removed."""
    s = _sources(spark, location)
    return C.cohort_attrition(s.spells, s.form_answers, s.ward_stays, start, end, rules)


def ward_exclusion_audit(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which last-ward names the ward rules drop, by which rule, and how many rows."""
    return C.ward_exclusion_audit(read_source(spark, location, "ward_stays"), rules)


def ward_name_variants(spark: SparkSession, location: str) -> DataFrame:
    """Ward names that differ only by case or trailing blanks."""
    return C.ward_name_variants(read_source(spark, location, "ward_stays"))


def age_mismatch(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recorded admission ages that disagree with the birth date."""
    return A.age_mismatch(
        read_source(spark, location, "spells"), read_source(spark, location, "patients"), rules.min_age
    )


def overlapping_spell_groups(spark: SparkSession, location: str) -> DataFrame:
    """Patients' spells whose stays overlap, grouped transitively."""
    return A.overlapping_spell_groups(read_source(spark, location, "spells"))


# First doses and their measures ---------------------------------------------------


def spell_first_dose(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per eligible spell and admission ward: first readable dose, hours, breach."""
    return D.spell_first_dose(_sources(spark, location), start, end, rules)


def _rows(spark, location, start, end, rules, keep=()):
    return D.first_dose_rows(_sources(spark, location), start, end, rules, keep=keep)


def spell_compliance_summary(
    spark: SparkSession,
    location: str,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
    store: str | None = None,
) -> DataFrame:
    """Compliance measures by admission ward and month plus an organisation row
    per month, over spells.  The summary table is written (replaced whole on
    every run) and returned as read back."""
    summary = M.compliance_summary_of(_rows(spark, location, start, end, rules))
    return replace_table(spark, summary, "spell_compliance_summary", location, store)


def previous_month_summary(
    spark: SparkSession,
    location: str,
    as_of: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The report's default run: the summary for the calendar month before
    ``as_of``.  Without ``as_of`` the run date is the latest admission in the
    extract, so reruns over the same extract give the same report."""
    if as_of is None:
        latest = read_source(spark, location, "spells").agg(F.max("admitted_at")).first()[0]
        if latest is None:
            return M.compliance_summary_of(_rows(spark, location, "1900-01-01", "1900-01-01", rules)).limit(0)
        as_of = latest
    start, end = previous_month_bounds(as_of)
    return M.compliance_summary_of(_rows(spark, location, start, end, rules))


def discharge_basis_summary(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The earlier report: period and month from the discharge date, grouped by last ward."""
    rows = D.first_dose_rows(_sources(spark, location), start, end, rules, basis=C.DISCHARGE)
    return M.compliance_summary_of(rows)


def _drill(spark, location, measure, ward, month, rules):
    start, end = month_bounds(month) if month is not None else (None, None)
    return M.drill(_rows(spark, location, start, end, rules), measure, ward)


def drill_all(spark: SparkSession, location: str, ward=ALL_WARDS, month: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Patient list behind a ward-month's total (every cell when no ward or month is given)."""
    return _drill(spark, location, "all", ward, month, rules)


def drill_late(spark: SparkSession, location: str, ward=ALL_WARDS, month: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Patient list behind a ward-month's late first doses."""
    return _drill(spark, location, "late", ward, month, rules)


def drill_on_time(spark: SparkSession, location: str, ward=ALL_WARDS, month: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Patient list behind a ward-month's first doses within the limit."""
    return _drill(spark, location, "on_time", ward, month, rules)


def drill_not_administered(spark: SparkSession, location: str, ward=ALL_WARDS, month: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Patient list behind a ward-month's spells without a readable dose."""
    return _drill(spark, location, "not_administered", ward, month, rules)


def drill_administered(spark: SparkSession, location: str, ward=ALL_WARDS, month: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Patient list behind a ward-month's spells with a readable first dose."""
    return _drill(spark, location, "administered", ward, month, rules)


def month_bounds_job(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per summary month, the inclusive end instant drill-through links pass."""
    return M.month_bounds_of(M.compliance_summary_of(_rows(spark, location, start, end, rules)))


def count_consistency(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report rows against distinct spells and patients per ward-month."""
    return M.count_consistency(_rows(spark, location, start, end, rules))


def hours_to_dose_histogram(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hours from admission to first dose in fixed bands per ward-month."""
    return M.hours_to_dose_histogram(_rows(spark, location, start, end, rules))


def breach_by_admission_hour(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Breach share by clock hour of admission."""
    return M.breach_by_admission_hour(_rows(spark, location, start, end, rules))


def patient_compliance_history(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per patient: cohort spells, dosed spells, late spells, last admission."""
    return M.patient_compliance_history(_rows(spark, location, start, end, rules))


def approx_distinct_patients(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate distinct patients per ward-month from mergeable sketches."""
    return M.approx_distinct_patients(_rows(spark, location, start, end, rules))


def approx_hours_to_dose_quantiles(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 90th percentile of hours to first dose per ward-month."""
    return M.approx_hours_to_dose_quantiles(_rows(spark, location, start, end, rules))


def audit_sample(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, k: int = 10, seed: int = 0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A seeded random sample of up to k cohort rows per ward-month."""
    return M.audit_sample(_rows(spark, location, start, end, rules), k, seed)


def decision_to_admission_wait(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Waits between decision to admit and admission per ward-month."""
    return M.decision_to_admission_wait(_rows(spark, location, start, end, rules, keep=("decided_at",)))


def last_dose(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per cohort row, the last readable dose and the number of distinct dose times."""
    return D.last_dose(_sources(spark, location), start, end, rules)


def hidden_dose_spells(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Undosed rows whose readable orders an unreadable one hides."""
    return D.hidden_dose_spells(_sources(spark, location), start, end, rules)


def assessment_compliance_summary(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ward-month, assessed and at-risk cohort spells."""
    s = _sources(spark, location)
    return A.assessment_compliance_summary(D.first_dose_rows(s, start, end, rules), s, rules)


def risk_treatment_gaps(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """At-risk cohort spells without a readable dose."""
    s = _sources(spark, location)
    return A.risk_treatment_gaps(D.first_dose_rows(s, start, end, rules), s, rules)


def order_placement_timeliness(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ward-month, spells with a prophylaxis order placed within the limit."""
    s = _sources(spark, location)
    return A.order_placement_timeliness(D.first_dose_rows(s, start, end, rules), s, rules)


def assessment_timeliness(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per cohort row, clock hours from admission to the first assessment."""
    s = _sources(spark, location)
    return A.assessment_timeliness(D.first_dose_rows(s, start, end, rules), s, rules)


def spell_event_timeline(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each cohort spell's key moments as a long list of timed events."""
    s = _sources(spark, location)
    return A.spell_event_timeline(D.first_dose_rows(s, start, end, rules), s, rules)


def named_patient_list(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cohort first-dose rows with the patient's name and birth time."""
    s = _sources(spark, location)
    return A.named_patient_list(D.first_dose_rows(s, start, end, rules), s.patients)


def ward_discrepancies(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cohort spells by admission ward against by last ward, per month."""
    return A.ward_discrepancies(_sources(spark, location), start, end, rules)


def ward_display_order(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The order in which the report lists admission wards."""
    return A.ward_display_order(_sources(spark, location), start, end, rules)


def _summary(spark, location, start, end, rules):
    return M.compliance_summary_of(_rows(spark, location, start, end, rules))


def ward_rankings(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, k: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month, the top k wards by on-time share of first doses."""
    return A.ward_rankings(_summary(spark, location, start, end, rules), k)


def rolling_compliance_trend(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ward, on-time share over the month and the two before it."""
    return A.rolling_compliance_trend(_summary(spark, location, start, end, rules))


def month_over_month_change(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ward-month, change in on-time rate and total from the month before."""
    return A.month_over_month_change(_summary(spark, location, start, end, rules))


def summary_display(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Printable captions and percentages for the summary."""
    return A.summary_display(_summary(spark, location, start, end, rules))


def tail_rule_sensitivity(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summary values under the strict against the lax dose-time reading."""
    s = _sources(spark, location)
    strict = M.compliance_summary_of(D.first_dose_rows(s, start, end, rules))
    lax = M.compliance_summary_of(D.first_dose_rows(s, start, end, rules.lax()))
    return A.tail_rule_sensitivity(strict, lax)


# Ward moves and the drug chart ---------------------------------------------------


def ward_transfer_timeline(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every stay of a spell in a ward, marking the one that held the patient when
    the first dose fell due."""
    return MV.ward_transfer_timeline(
        read_source(spark, location, "spells"), read_source(spark, location, "ward_moves"), rules
    )


def ward_stay_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Spells whose row in the flattened ward table isn't what their moves give."""
    return MV.ward_stay_reconciliation(
        read_source(spark, location, "ward_stays"), read_source(spark, location, "ward_moves")
    )


def breach_responsibility(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Late and missing first doses by admission ward and by the ward that held the
    patient when the dose fell due."""
    return MV.breach_responsibility(_rows(spark, location, start, end, rules), ward_transfer_timeline(spark, location, rules))


def dose_administration_delay(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, clock hours from its first prophylaxis order to the first dose
    charted as given."""
    return CH.dose_administration_delay(
        read_source(spark, location, "med_orders"), read_source(spark, location, "administrations"), rules
    )


def missed_doses(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prophylaxis doses due, given and missed per month and the ward that held the
    patient at that moment."""
    return CH.missed_doses(
        read_source(spark, location, "med_orders"),
        read_source(spark, location, "administrations"),
        read_source(spark, location, "ward_moves"),
        rules,
    )


def report_accuracy(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far dose times read from order text agree with the drug chart."""
    delays = dose_administration_delay(spark, location, rules)
    return CH.report_accuracy(_rows(spark, location, start, end, rules), delays, rules)


def dose_worklist(
    spark: SparkSession, location: str, as_of: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Patients in hospital at ``as_of`` (the latest admission, if not given) still
    without a first prophylaxis dose, with their ward and deadline."""
    read = {name: read_source(spark, location, name)
            for name in ("spells", "form_answers", "med_orders", "administrations", "ward_moves")}
    if as_of is None:
        as_of = read["spells"].agg(F.max("admitted_at")).first()[0]
    return CH.dose_worklist(**read, as_of=as_of, rules=rules)


def prophylaxis_coverage(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, days with and without a charted dose once prophylaxis had begun."""
    return CH.prophylaxis_coverage(
        read_source(spark, location, "spells"),
        read_source(spark, location, "med_orders"),
        read_source(spark, location, "administrations"),
        rules,
    )


# Waits and revisions ---------------------------------------------------------


def late_dose_delays(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hours that late first doses waited for the assessment, the order and the dose."""
    s = _sources(spark, location)
    return W.late_dose_delays(D.first_dose_rows(s, start, end, rules), s.form_answers, s.med_orders, rules)


def expected_late_doses(spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Late first doses per ward against those to expect from how and when its
    patients were admitted."""
    return W.expected_late_doses(_rows(spark, location, start, end, rules, keep=("admission_method",)))


def form_timeliness(spark: SparkSession, location: str, limit: int = 14) -> DataFrame:
    """Per month, ward and clinical form, spells with the form charted in time."""
    s = _sources(spark, location)
    return W.form_timeliness(s.spells, s.ward_stays, s.form_answers, limit)


def report_revisions(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, days: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The spell summary as first reported, ``days`` after each month's end, and now."""
    return R.report_revisions(_sources(spark, location), start, end, days, rules)


# The report ------------------------------------------------------------------


def timeliness_detail(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The report's patient-level rows: first dose or undosed rows per cohort spell."""
    from dosewatch.plans.report import timeliness_detail as detail

    return detail(_sources(spark, location), start, end, rules)


def compliance_summary(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The report: seven measures by admission ward and month over report rows."""
    from dosewatch.plans.report import report_measures

    return report_measures(_sources(spark, location), start, end, rules)


def sort_detail(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The report's rows numbered in the order it prints them, so that the order
    survives storage."""
    from dosewatch.plans.report import dose_times_shown, sort_detail as in_order

    s = _sources(spark, location)
    return in_order(dose_times_shown(D.first_dose_rows(s, start, end, rules), s.form_answers, rules), s.patients)


def month_matrix(
    spark: SparkSession,
    location: str,
    months: list[str] | None = None,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cross-tab of the report: a row per ward, a block of measures per month
    (``YYYY-MM``; by default every month of the period)."""
    from dosewatch.plans.incremental import _months_of
    from dosewatch.plans.report import month_matrix as matrix, report_measures
    from dosewatch.storage import stored_once

    s = stored_once(report_measures(_sources(spark, location), start, end, rules), "summary")
    if months is None:
        months = _months_of(s)
    return matrix(s, months)


def publish_detail(
    spark: SparkSession,
    location: str,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
    store: str | None = None,
) -> DataFrame:
    """Publish the report rows as a month-partitioned table, replacing the whole
    months that the period touches; returns the whole published table."""
    from dosewatch.plans.incremental import publish_detail as publish, whole_months
    from dosewatch.plans.report import timeliness_detail as detail

    rows = detail(_sources(spark, location), *whole_months(start, end), rules)
    return publish(spark, rows, _store(spark, "publish_detail", location, store, rules), start, end)


# Tables kept current ------------------------------------------------------------


def _store(spark, job, location, store, rules=None):
    from dosewatch.storage import store_path

    return store or store_path(spark, job, location, rules)


def current_spells(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Merge the spell extract into the current spell table, one row per spell."""
    from dosewatch.plans.incremental import merge_latest

    batch = read_source(spark, location, "spells")
    return merge_latest(spark, _store(spark, "current_spells", location, store), batch, "spell_id", with_versions=False)


def latest_form_answers(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Merge the form-answer feed into the current table, newest version per answer."""
    from dosewatch.plans.incremental import merge_latest

    batch = read_source(spark, location, "form_answers")
    return merge_latest(spark, _store(spark, "latest_form_answers", location, store), batch, "answer_id")


def latest_order_versions(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Merge the medication-order feed into the current table, newest version per order."""
    from dosewatch.plans.incremental import merge_latest

    batch = read_source(spark, location, "med_orders")
    return merge_latest(spark, _store(spark, "latest_order_versions", location, store), batch, "order_id")


def refresh_changed_months(
    spark: SparkSession,
    location: str,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
    store: str | None = None,
) -> DataFrame:
    """Fold rows that arrived since the last run into the stored first-dose
    table, recomputing only the admission months they touch."""
    from dosewatch.plans.incremental import refresh_changed_months as refresh

    return refresh(spark, _sources(spark, location), _store(spark, "refresh_changed_months", location, store, rules),
                   start, end, rules)


def backfill_history(
    spark: SparkSession,
    location: str,
    months_per_pass: int = 6,
    rules: Rules = DEFAULT_RULES,
    store: str | None = None,
) -> DataFrame:
    """Rebuild the spell summary month by month over the whole admission history."""
    from dosewatch.plans.incremental import backfill_history as backfill

    return backfill(spark, _sources(spark, location), _store(spark, "backfill_history", location, store, rules),
                    months_per_pass, rules)


def quarantine_bad_rows(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Set aside unusable source rows with a reason; count them per table and reason."""
    from dosewatch.plans.incremental import quarantine_bad_rows as quarantine

    return quarantine(spark, _sources(spark, location), _store(spark, "quarantine_bad_rows", location, store))


def late_arrival_report(spark: SparkSession, location: str, late_hours: int = 24) -> DataFrame:
    """Form answers and orders per arrival day: all, those over a day late, and untimed."""
    from dosewatch.plans.incremental import late_arrival_report as report

    return report(_sources(spark, location), late_hours)


def late_arrival_months(spark: SparkSession, location: str) -> DataFrame:
    """Per source table and event month, the rows that arrived after the month ended."""
    from dosewatch.plans.incremental import late_arrival_months as report

    events = {"spells": "admitted_at", "form_answers": "answered_at", "med_orders": "ordered_at", "ward_moves": "entered_at"}
    return report({name: (read_source(spark, location, name), event) for name, event in events.items()})


def stale_report_months(spark: SparkSession, location: str, since: TimeLike = None) -> DataFrame:
    """Which admission months must be published again because of rows updated
    after ``since``: per month and source, the spells they touch.  A change to the
    flattened ward table shows as a change to the moves behind it."""
    from dosewatch.plans.incremental import stale_report_months as stale

    changed = {name: read_source(spark, location, name) for name in ("spells", "form_answers", "med_orders", "ward_moves")}
    return stale(changed["spells"], changed, read_source(spark, location, "patient_changes"), since)


# Streams ---------------------------------------------------------------------


def streaming_form_dedup(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Land the streamed form log once per distinct row, with arrival counts."""
    from dosewatch.streaming.jobs import streaming_form_dedup as run

    return run(spark, location, _store(spark, "streaming_form_dedup", location, store))


def streaming_first_dose(spark: SparkSession, location: str, store: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each spell's earliest readable prophylaxis dose, kept current as orders stream in."""
    from dosewatch.streaming.jobs import streaming_first_dose as run

    return run(spark, location, _store(spark, "streaming_first_dose", location, store, rules), rules)


def streaming_breach_alerts(
    spark: SparkSession, location: str, store: str | None = None, rules: Rules = DEFAULT_RULES, as_of: TimeLike = None
) -> DataFrame:
    """Alerts due at ``as_of`` for adult admissions without a readable dose within the limit."""
    from dosewatch.streaming.jobs import streaming_breach_alerts as run

    return run(spark, location, _store(spark, "streaming_breach_alerts", location, store, rules), rules, as_of)


def streaming_compliance_counts(
    spark: SparkSession,
    location: str,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
    store: str | None = None,
) -> DataFrame:
    """The spell-level summary kept current as the four feeds stream in."""
    from dosewatch.streaming.jobs import streaming_compliance_counts as run

    return run(spark, location, _store(spark, "streaming_compliance_counts", location, store, rules), start, end, rules)


# Learning from history -------------------------------------------------------------


def breach_risk_model(
    spark: SparkSession,
    location: str,
    holdout_months: int = 3,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score the latest admissions with their risk of a late first dose,
    learnt from the months before them."""
    from dosewatch.plans.models import breach_risk_model as model

    rows = _rows(spark, location, start, end, rules, keep=("age", "admission_method"))
    return model(rows, holdout_months)


def compliance_forecast(
    spark: SparkSession, location: str, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Next month's on-time rate per ward, forecast from the monthly history."""
    from dosewatch.plans.models import compliance_forecast as forecast

    return forecast(_summary(spark, location, start, end, rules))
