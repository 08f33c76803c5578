"""The patient-level report rows and the report built on them.

The report joins every spell to all its prophylaxis orders, risk answers,
prescribing answers, review notes, patient and ward rows, groups the product
on 22 keys, numbers the groups of a spell by dose time (an unreadable order
sorts first), and keeps the first dose or every undosed group.  A spell's
groups are therefore the product of independent per-component keys:

* order keys: (drug, display line, dose time, order placed on time);
* risk labels that survive the stay rule;
* prescribing keys: (label, prescribed time) and, for undosed groups, the
  yes-time that stands in for the dose time;
* ward keys: (admission ward, last ward);

and each group's row count is the product of the per-component counts (times
the number of surviving assessment rows).  This module computes those
components with partially aggregated group-bys and never builds the join
product itself:

* a dosed spell yields one row, the smallest group in report order, found
  per component with ``min`` over ordered structs; its recorded-dose count is
  the product of the component key counts;
* an undosed spell yields one row per undosed group, built as a product of
  the (small) undosed components, which is exactly the size of the output.

Review notes repeat once per joined row of the group, so each row's note is
the spell's sorted pairs, each repeated by the group's row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewatch.functions.text import fold
from dosewatch.functions.times import TimeLike, clock_hours, month_start, within
from dosewatch.operators.cohort import form_flags, stay_crossed_midnight, unique_spells, ward_passes
from dosewatch.operators.forms import (
    clean_notes,
    is_assessment,
    is_bleeding_yes,
    is_prescribing,
    is_review,
    is_risk_answer,
    is_risk_yes,
    note_pair,
    prescribed_time,
    prescription_label,
    risk_status,
    yes_time,
)
from dosewatch.operators.measures import WARD_KEY, rate, with_ward_key
from dosewatch.operators.ordering import number_rows
from dosewatch.operators.orders import distinct_order_rows, drug_selected, with_dose_time
from dosewatch.rules import ASSESSMENT_DONE, ASSESSMENT_NOT_DONE, DEFAULT_RULES, RISK_LABEL, Rules
from dosewatch.sources.files import Sources
from dosewatch.sources.schemas import DETAIL
from dosewatch.storage import stored_once

DETAIL_COLUMNS = [f.name for f in DETAIL.fields]


def _nulls_first(c: Column) -> Column:
    """A struct that sorts NULL before every value, then by the value."""
    return F.struct(c.isNotNull().alias("known"), c.alias("v"))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def report_spells(
    sources: Sources, start: TimeLike, end: TimeLike, rules: Rules, flags: DataFrame | None = None
) -> DataFrame:
    """Spells that can yield report rows: admitted in the period, old enough,
    no bleeding risk, a long enough stay or a recorded risk, and at least one
    ward row (a spell without one has a NULL last ward and is excluded)."""
    spells = unique_spells(sources.spells.filter(within("admitted_at", start, end))).filter(
        F.col("age") >= rules.min_age
    )
    if flags is None:
        flags = form_flags(sources.form_answers, rules)
    with_ward = sources.ward_stays.select("spell_id").distinct()
    s = spells.join(flags, "spell_id", "left").join(with_ward, "spell_id", "left_semi")
    s = s.filter(~_true(F.col("bleeding"))).withColumn("stay_ok", stay_crossed_midnight(rules))
    s = s.filter(F.col("stay_ok") | _true(F.col("risk_yes")))
    patients = sources.patients.select("patient_id", "full_name", "born_at")
    return s.join(patients, "patient_id", "left").select(
        "spell_id",
        "patient_id",
        "full_name",
        "admitted_at",
        "discharged_at",
        "decided_at",
        "born_at",
        "stay_ok",
        month_start("admitted_at").alias("month"),
    )


FORM_PARTS = ("bleeding", "risk_yes", "risk", "prescribing", "assessment", "note")


def form_components(
    form_answers: DataFrame, rules: Rules = DEFAULT_RULES, kinds: tuple[str, ...] = FORM_PARTS, texts: bool = True
) -> DataFrame:
    """Everything the report needs from the form log, in one pass.

    Each relevant answer is tagged with every part it feeds (bleeding flag,
    risk-yes flag, risk label, prescribing answer, assessment, review note)
    and its distinctness key; one partially aggregated group-by then keeps
    one row per spell, part and key with the number of answers behind it.
    The parts are read off this one result, so the log is scanned once.

    ``kinds`` picks parts.  Without ``texts``, answers that give the same label
    and times count as one, whatever their wording."""
    fa = F.col
    folded = [fold("form"), fold("section"), fold("field"), fold("value")]
    exact = [fa("form"), fa("section"), fa("field"), fa("value")]
    none_s, none_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")

    def part(kind, label=none_s, t1=none_t, t2=none_t, keys=(none_s,) * 4):
        if not texts:
            keys = (none_s,) * 4
        body = F.struct(
            F.lit(kind).alias("kind"), label.alias("label"), t1.alias("t1"), t2.alias("t2"),
            *[k.alias(f"k{i}") for i, k in enumerate(keys)],
        )
        return F.when(_true(belongs[kind]), body)

    belongs = {
        "bleeding": is_bleeding_yes(rules),
        "risk_yes": is_risk_yes(rules),
        "risk": is_risk_answer(rules),
        "prescribing": is_prescribing(rules),
        "assessment": is_assessment(rules),
        "note": is_review(rules),
    }
    parts = {
        "bleeding": part("bleeding"),
        "risk_yes": part("risk_yes"),
        "risk": part("risk", label=risk_status(rules), keys=folded),
        "prescribing": part("prescribing", label=prescription_label(rules), t1=prescribed_time(rules), t2=yes_time(),
                            keys=folded),
        "assessment": part("assessment", t1=fa("answered_at")),
        "note": part("note", label=note_pair(), keys=exact),
    }
    relevant = reduce(Column.__or__, [belongs[k] for k in kinds])
    chosen = F.array_compact(F.array(*[parts[k] for k in kinds]))
    tagged = form_answers.filter(relevant).select("spell_id", F.explode(chosen).alias("p"))
    return tagged.groupBy("spell_id", "p.kind", "p.label", "p.t1", "p.t2", "p.k0", "p.k1", "p.k2", "p.k3").agg(
        F.count(F.lit(1)).alias("n")
    )


def _part(components: DataFrame, kind: str) -> DataFrame:
    return components.filter(F.col("kind") == kind)


def flags_of(components: DataFrame) -> DataFrame:
    """Per spell: bleeding-risk yes on a VTE form, VTE risk yes on any form."""
    return components.filter(F.col("kind").isin("bleeding", "risk_yes")).groupBy("spell_id").agg(
        F.max(F.col("kind") == "bleeding").alias("bleeding"),
        F.max(F.col("kind") == "risk_yes").alias("risk_yes"),
    )


def _timed_orders(sources: Sources, rules: Rules) -> DataFrame:
    """Distinct order rows of known spells with the keys that group them: folded
    drug and display line, dose time, and whether they were placed on time."""
    orders = with_dose_time(distinct_order_rows(sources.med_orders.filter(drug_selected("drug", rules))), rules)
    admitted = unique_spells(sources.spells).select("spell_id", "admitted_at")
    hours = clock_hours("admitted_at", "ordered_at")
    placed = F.when(hours <= rules.dose_limit_hours, F.lit(1)).when(hours > rules.dose_limit_hours, F.lit(0))
    return orders.join(admitted, "spell_id", "inner").withColumns(
        {"order_on_time": placed, "drug_key": fold("drug"), "line_key": fold("display_line")}
    )


def _order_keys(sources: Sources, rules: Rules) -> DataFrame:
    """Per spell and order key (drug, display line, dose time, placed on
    time): distinct order rows in it and their smallest spellings."""
    return (
        _timed_orders(sources, rules)
        .groupBy("spell_id", "drug_key", "line_key", "dose_at", "order_on_time")
        .agg(
            F.count(F.lit(1)).alias("n_order"),
            F.min("drug").alias("drug"),
            F.min("display_line").alias("display_line"),
        )
    )


def _risk_keys(components: DataFrame) -> DataFrame:
    """Per spell and risk label: distinct risk rows (compared ignoring case and
    trailing blanks) giving it."""
    return _part(components, "risk").groupBy("spell_id", F.col("label").alias("risk_status")).agg(
        F.count(F.lit(1)).alias("n_risk")
    )


def _prescribing_keys(components: DataFrame) -> DataFrame:
    """Per spell and (label, prescribed time, yes time): distinct prescribing rows."""
    return _part(components, "prescribing").groupBy(
        "spell_id",
        F.col("label").alias("prescription_status"),
        F.col("t1").alias("prescribed_at"),
        F.col("t2").alias("yes_at"),
    ).agg(F.count(F.lit(1)).alias("n_presc"))


def _assessment(components: DataFrame) -> DataFrame:
    """Per assessed spell: the assessment time the report shows and how many
    assessment rows survive its first-assessment rule (all untimed ones, or
    the single earliest timed one)."""
    return (
        _part(components, "assessment")
        .groupBy("spell_id")
        .agg(F.min("t1").alias("t"), F.sum(F.when(F.col("t1").isNull(), F.col("n")).otherwise(0)).alias("u"))
        .select(
            "spell_id",
            F.lit(ASSESSMENT_DONE).alias("assessment_status"),
            F.when(F.col("u") == 0, F.col("t")).alias("assessed_at"),
            F.when(F.col("u") > 0, F.col("u")).otherwise(F.lit(1)).cast("long").alias("n_assess"),
        )
    )


def _ward_keys(sources: Sources, rules: Rules) -> DataFrame:
    """Per spell and folded (admission ward, last ward): rows, spellings, and
    whether the last ward passes the ward rules."""
    return sources.ward_stays.groupBy(
        "spell_id", fold("admission_ward").alias("adm_key"), fold("last_ward").alias("last_key")
    ).agg(
        F.count(F.lit(1)).alias("n_ward"),
        F.min("admission_ward").alias("admission_ward"),
        F.min("last_ward").alias("last_ward"),
    ).withColumn("ward_ok", ward_passes("last_ward", rules))


def _notes(components: DataFrame) -> DataFrame:
    """Per spell with review answers, its sorted note pairs."""
    return _part(components, "note").groupBy("spell_id").agg(F.array_sort(F.collect_list("label")).alias("pairs"))


def _repeat_notes(pairs: Column, times: Column) -> Column:
    """Each sorted pair repeated ``times`` times, joined with ', '."""
    p = F.coalesce(pairs, F.array(F.lit(": ")))
    return F.array_join(F.flatten(F.transform(p, lambda x: F.array_repeat(x, times.cast("int")))), ", ")


def _ordered(*parts: Column, carry: tuple[str, ...]) -> Column:
    """A struct ordering by ``parts`` (NULL first each) and carrying columns."""
    return F.struct(
        *[_nulls_first(c).alias(f"k{i}") for i, c in enumerate(parts)], *[F.col(c).alias(c) for c in carry]
    )


def timeliness_detail(
    sources: Sources,
    start: TimeLike = None,
    end: TimeLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The report query: per cohort spell its first prophylaxis dose, or one
    row per undosed group, in the report's 24 typed columns.

    The form log, the largest source, is read once for all its parts (see
    ``form_components``), and these much smaller per-spell parts are kept in the
    session's checkpoint folder.

    Every component is aggregated once over its whole table, keyed by spell;
    the period and cohort restrict it only through joins on the spell id, so
    each source is scanned a fixed number of times however many components
    it feeds."""
    components = stored_once(form_components(sources.form_answers, rules), "form-parts")
    spells = report_spells(sources, start, end, rules, flags_of(components))
    rkeys, pkeys = _risk_keys(components), _prescribing_keys(components)
    assessment, notes = _assessment(components), _notes(components)
    okeys = _order_keys(sources, rules)
    wkeys = _ward_keys(sources, rules)

    order_facts = okeys.groupBy("spell_id").agg(
        F.count(F.lit(1)).alias("k_o"),
        F.count("dose_at").alias("k_dosed"),
        F.min(
            _ordered(F.col("dose_at"), F.col("drug_key"), F.col("line_key"), F.col("order_on_time"),
                     carry=("n_order", "drug", "display_line", "dose_at"))
        ).alias("o"),
    )
    attrs = (
        spells.join(order_facts, "spell_id", "left")
        .join(assessment, "spell_id", "left")
        .join(notes, "spell_id", "left")
        .withColumn("dosed", _true((F.col("k_o") > 0) & (F.col("k_o") == F.col("k_dosed"))))
        .withColumn("assessment_status", F.coalesce("assessment_status", F.lit(ASSESSMENT_NOT_DONE)))
        .withColumn("n_assess", F.coalesce("n_assess", F.lit(1).cast("long")))
    )
    dosed = _first_dose_rows(attrs.filter("dosed"), rkeys, pkeys, wkeys, rules.dose_limit_hours)
    undosed = _undosed_rows(attrs.filter(~F.col("dosed")), okeys, rkeys, pkeys, wkeys)
    return dosed.unionByName(undosed).select(*DETAIL_COLUMNS)


def _surviving_risk(rows: DataFrame) -> DataFrame:
    """Risk keys of the joined spells after the stay rule, with the NULL label
    standing in for spells without risk answers."""
    label = F.col("risk_status")
    rows = rows.withColumn("n_risk", F.coalesce("n_risk", F.lit(1).cast("long")))
    return rows.filter(F.col("stay_ok") | _true(label == RISK_LABEL))


def _first_dose_rows(attrs, rkeys, pkeys, wkeys, limit_hours: int) -> DataFrame:
    """One row per dosed spell: its smallest group in report order."""
    ids = attrs.select("spell_id", "stay_ok")
    r = (
        _surviving_risk(ids.join(rkeys, "spell_id", "left"))
        .groupBy("spell_id")
        .agg(F.count(F.lit(1)).alias("k_r"), F.min(_ordered(F.col("risk_status"), carry=("n_risk", "risk_status"))).alias("r"))
    )
    p = (
        pkeys.groupBy("spell_id", "prescription_status", "prescribed_at")
        .agg(F.sum("n_presc").alias("n_presc"))
        .groupBy("spell_id")
        .agg(
            F.count(F.lit(1)).alias("k_p"),
            F.min(
                _ordered(F.col("prescription_status"), F.col("prescribed_at"),
                         carry=("n_presc", "prescription_status", "prescribed_at"))
            ).alias("p"),
        )
    )
    w = wkeys.groupBy("spell_id").agg(
        F.count(F.lit(1)).alias("k_w"),
        F.min(
            _ordered(F.col("adm_key"), F.col("last_key"), carry=("n_ward", "admission_ward", "last_ward", "ward_ok"))
        ).alias("w"),
    )
    j = attrs.join(r, "spell_id").join(p, "spell_id", "left").join(w, "spell_id")
    j = j.filter(F.col("w.ward_ok"))
    n_presc = F.coalesce(F.col("p.n_presc"), F.lit(1))
    times = F.col("n_assess") * F.col("o.n_order") * F.col("r.n_risk") * n_presc * F.col("w.n_ward")
    groups = F.col("k_o") * F.col("k_r") * F.coalesce(F.col("k_p"), F.lit(1)) * F.col("k_w")
    hours = clock_hours("admitted_at", "o.dose_at")
    return j.select(
        "spell_id", "patient_id", "full_name", "admitted_at", "discharged_at", "decided_at",
        "assessment_status",
        F.col("r.risk_status").alias("risk_status"),
        "assessed_at",
        F.col("p.prescription_status").alias("prescription_status"),
        F.col("p.prescribed_at").alias("prescribed_at"),
        _repeat_notes(F.col("pairs"), times).alias("notes"),
        F.col("o.drug").alias("drug"),
        F.col("o.display_line").alias("display_line"),
        F.lit(1).cast("long").alias("dose_seq"),
        groups.cast("long").alias("dose_count"),
        F.col("o.dose_at").alias("effective_dose_at"),
        hours.alias("hours_to_dose"),
        F.when(hours > F.lit(limit_hours), 1).otherwise(0).alias("breach"),
        "born_at",
        F.col("w.admission_ward").alias("admission_ward"),
        F.col("w.last_ward").alias("last_ward"),
        "month",
    ).withColumn("notes_clean", clean_notes(F.col("notes")))


def _undosed_rows(attrs, okeys, rkeys, pkeys, wkeys) -> DataFrame:
    """One row per undosed group of each undosed spell, after the ward rules.

    The product is built from the spell outward, smallest component first,
    and has exactly one row per output row.  Order keys that differ only in
    placement timeliness collapse when their rows are otherwise equal, as the
    report's final DISTINCT does."""
    null_orders = (
        okeys.filter(F.col("dose_at").isNull())
        .groupBy("spell_id", "drug_key", "line_key", "n_order")
        .agg(F.min("drug").alias("drug"), F.min("display_line").alias("display_line"))
        .drop("drug_key", "line_key")
    )
    base = attrs.drop("o").join(wkeys.filter("ward_ok"), "spell_id")
    with_orders = base.join(null_orders, "spell_id", "left").withColumn(
        "n_order", F.coalesce("n_order", F.lit(1).cast("long"))
    )
    with_risk = _surviving_risk(with_orders.join(rkeys, "spell_id", "left"))
    j = with_risk.join(pkeys, "spell_id", "left").withColumn("n_presc", F.coalesce("n_presc", F.lit(1).cast("long")))
    times = F.col("n_assess") * F.col("n_order") * F.col("n_risk") * F.col("n_presc") * F.col("n_ward")
    return j.select(
        "spell_id", "patient_id", "full_name", "admitted_at", "discharged_at", "decided_at",
        "assessment_status", "risk_status", "assessed_at", "prescription_status", "prescribed_at",
        _repeat_notes(F.col("pairs"), times).alias("notes"),
        "drug", "display_line",
        F.lit(0).cast("long").alias("dose_seq"),
        F.lit(0).cast("long").alias("dose_count"),
        F.col("yes_at").alias("effective_dose_at"),
        F.lit(None).cast("int").alias("hours_to_dose"),
        F.lit(0).alias("breach"),
        "born_at", "admission_ward", "last_ward", "month",
    ).withColumn("notes_clean", clean_notes(F.col("notes")))


def dose_times_shown(rows: DataFrame, form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First-dose ``rows`` with each dose time that the report shows for them
    (``effective_dose_at``): the first dose, or for an undosed spell each distinct
    time at which a prescribing answer said yes, and NULL for other answers."""
    answers = form_answers.filter(is_prescribing(rules)).select("spell_id", yes_time().alias("yes_at")).distinct()
    undosed = F.col("first_dose_at").isNull()
    shown = (
        rows.filter(undosed).join(answers, "spell_id", "left").withColumnRenamed("yes_at", "effective_dose_at")
        .unionByName(rows.filter(~undosed).withColumn("effective_dose_at", F.col("first_dose_at")))
    )
    return shown.drop("first_dose_at")


def sort_detail(shown: DataFrame, patients: DataFrame) -> DataFrame:
    """The report's rows with their ``position`` in the order it prints them: by
    spell id as text, then dose time, then admission ward, NULLs first."""
    named = shown.join(patients.select("patient_id", "full_name"), "patient_id", "left")
    return number_rows(named, ["spell_id", "effective_dose_at", "admission_ward"], "position").select(
        "position", "spell_id", "effective_dose_at", "admission_ward", "patient_id", "full_name", "admitted_at", "month",
        "hours_to_dose", "breach",
    )


def _summary_of(counts: DataFrame) -> DataFrame:
    """The report's measures from rows that hold counts of report rows."""
    agg = with_ward_key(counts).groupingSets([["month", WARD_KEY], ["month"]], "month", WARD_KEY).agg(
        F.grouping(WARD_KEY).alias("g"),
        F.min("admission_ward").alias("admission_ward"),
        *[F.sum(c).cast("long").alias(c) for c in ("total", "late", "on_time", "administered", "not_administered")],
    )
    return agg.select(
        "month",
        F.when(F.col("g") == 0, F.col("admission_ward")).alias("admission_ward"),
        (F.col("g") == 1).alias("is_total"),
        "total",
        rate("on_time", "administered").alias("on_time_rate"),
        "late",
        "on_time",
        rate("administered", "total").alias("administered_rate"),
        "not_administered",
        "administered",
    )


def compliance_summary(detail: DataFrame) -> DataFrame:
    """The report's seven measures over report rows by admission month and
    folded admission ward, plus an organisation row per month.

    total counts rows; late sums the breach flag; on time and administered
    sum the dose sequence (0 or 1), so undosed rows with a prescription time
    fall in neither administered nor not administered."""
    return _summary_of(detail.select(
        "month", "admission_ward",
        F.lit(1).alias("total"),
        F.col("breach").alias("late"),
        F.when(F.col("breach") == 0, F.col("dose_seq")).otherwise(0).alias("on_time"),
        F.col("dose_seq").alias("administered"),
        F.col("effective_dose_at").isNull().cast("int").alias("not_administered"),
    ))


def _order_counts(sources: Sources, rules: Rules) -> DataFrame:
    """Per spell with orders: the earliest dose time and how many groups its
    unreadable orders form (0: it counts as dosed).

    Orders of one text placed in time, late and at an unknown time are a group
    each, unless equally many rows stand behind them."""
    placed = F.col("order_on_time")
    by_text = _timed_orders(sources, rules).groupBy("spell_id", "drug_key", "line_key", "dose_at").agg(
        F.array(F.count_if(placed == 1), F.count_if(placed == 0), F.count_if(placed.isNull())).alias("n")
    )
    groups = F.size(F.array_distinct(F.filter("n", lambda x: x > 0)))
    return by_text.groupBy("spell_id").agg(
        F.min("dose_at").alias("first_dose_at"),
        F.sum(F.when(F.col("dose_at").isNull(), groups).otherwise(0)).alias("unreadable"),
    )


def _answer_counts(form_answers: DataFrame, rules: Rules) -> DataFrame:
    """Per spell: the bleeding and risk flags, how many risk labels it has, and
    how many different prescribing answers, with and without a yes-time."""
    kind = F.col("kind")
    parts = form_components(form_answers, rules, ("bleeding", "risk_yes", "risk", "prescribing"), texts=False)
    return parts.groupBy("spell_id").agg(
        F.max(kind == "bleeding").alias("bleeding"),
        F.max(kind == "risk_yes").alias("risk_yes"),
        F.count_if(kind == "risk").alias("labels"),
        F.count_if(kind == "prescribing").alias("answers"),
        F.count_if((kind == "prescribing") & F.col("t2").isNull()).alias("untimed"),
    )


def report_measures(
    sources: Sources, start: TimeLike = None, end: TimeLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """``compliance_summary`` of ``timeliness_detail``, without building its rows.

    An undosed spell has a row for every combination of an unreadable order, a
    risk label, a prescribing answer and a ward.  Their numbers are multiplied
    here, so no step holds more rows than there are spells and wards."""
    spells = unique_spells(sources.spells.filter(within("admitted_at", start, end))).filter(F.col("age") >= rules.min_age)
    stay_ok = stay_crossed_midnight(rules)
    facts = (
        spells.join(_answer_counts(sources.form_answers, rules), "spell_id", "left")
        .filter(~_true(F.col("bleeding")) & (stay_ok | _true(F.col("risk_yes"))))
        .join(_order_counts(sources, rules), "spell_id", "left")
    )
    dosed = F.col("unreadable").eqNullSafe(0)
    hours = clock_hours("admitted_at", "first_dose_at")

    def at_least_one(c: str) -> Column:
        return F.greatest(F.coalesce(c, F.lit(0)), F.lit(1))

    # A stay that is too short keeps only its risk label.
    others = at_least_one("unreadable") * F.when(stay_ok, at_least_one("labels")).otherwise(1)
    no_time = F.when(F.coalesce("answers", F.lit(0)) == 0, 1).otherwise(F.col("untimed"))
    counts = facts.select(
        "spell_id",
        month_start("admitted_at").alias("month"),
        dosed.alias("dosed"),
        F.when(dosed, 1).otherwise(others * at_least_one("answers")).alias("total"),
        F.when(dosed & (hours > rules.dose_limit_hours), 1).otherwise(0).alias("late"),
        F.when(dosed & (hours <= rules.dose_limit_hours), 1).otherwise(0).alias("on_time"),
        dosed.cast("int").alias("administered"),
        F.when(dosed, 0).otherwise(others * no_time).alias("not_administered"),
    )
    # A dosed spell shows the first of its wards only; there are never more rows
    # here than pairs of ward names.
    first = Window.partitionBy("spell_id").orderBy("adm_key", "last_key")
    wards = _ward_keys(sources, rules).withColumn("place", F.row_number().over(first)).filter("ward_ok")
    return _summary_of(counts.join(wards, "spell_id").filter(~F.col("dosed") | (F.col("place") == 1)))


MATRIX_MEASURES = ("total", "on_time_rate", "late", "on_time", "administered_rate", "not_administered", "administered")


def month_matrix(summary: DataFrame, months: list[str]) -> DataFrame:
    """Cross-tab of a summary: one row per ward (the organisation row last
    as ward NULL with ``is_total``), one block of the seven measures per
    requested month (``YYYY-MM``); a ward-month without rows shows a total of 0."""
    keyed = with_ward_key(summary).withColumn("period", F.date_format("month", "yyyy-MM"))
    wide = keyed.groupBy(WARD_KEY, "is_total").pivot("period", months).agg(
        *[F.first(m).alias(m) for m in MATRIX_MEASURES], F.min("admission_ward").alias("name")
    )
    names = [F.col(f"`{m}_name`") for m in months]
    shown = F.least(*names) if len(names) > 1 else (names[0] if names else F.lit(None).cast("string"))
    cols = [shown.alias("admission_ward"), F.col("is_total")]
    for m in months:
        for measure in MATRIX_MEASURES:
            c = F.col(f"`{m}_{measure}`")
            if measure == "total":
                c = F.coalesce(c, F.lit(0).cast("long"))
            cols.append(c.alias(f"{m.replace('-', '_')}_{measure}"))
    return wide.select(*cols)
