"""Jobs over the clinical form log (one answered field per row).

The log is the largest input and one spell can hold a large share of it, so
every per-spell result here is a hash aggregate with map-side partial
aggregation: a hot spell contributes one partial row per task, never a whole
group in one task.  Corrected versions and repeats of an answer are all kept,
as the log holds them, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.text import fold, text_contains, text_endswith, text_eq, text_in
from dosewatch.rules import (
    DEFAULT_RULES,
    NO_NOTES_LABEL,
    NO_RISK_LABEL,
    NOT_PRESCRIBED_LABEL,
    PRESCRIBED_LABEL,
    RISK_LABEL,
    Rules,
)


# Row predicates ---------------------------------------------------------------


def is_assessment(rules: Rules = DEFAULT_RULES) -> Column:
    """A completed, non-overridden VTE risk assessment answer."""
    return (
        text_eq("form", rules.assessment_form)
        & text_in("section", rules.assessment_sections)
        & text_eq("field", rules.assessment_field)
        & text_eq("value", rules.assessment_value)
    )


def is_risk_answer(rules: Rules = DEFAULT_RULES) -> Column:
    """A VTE risk answer on any form, whatever its value."""
    return text_eq("field", rules.risk_field)


def is_risk_yes(rules: Rules = DEFAULT_RULES) -> Column:
    return is_risk_answer(rules) & text_eq("value", rules.risk_yes)


def is_bleeding_yes(rules: Rules = DEFAULT_RULES) -> Column:
    """A recorded bleeding risk on a VTE form; it excludes the spell for good."""
    return (
        text_contains("form", rules.bleeding_form_contains)
        & text_eq("field", rules.bleeding_field)
        & text_eq("value", rules.bleeding_value)
    )


def is_prescribing(rules: Rules = DEFAULT_RULES) -> Column:
    """Any field in the prescribing section of the risk assessment."""
    return text_eq("form", rules.prescribing_form) & text_eq("section", rules.prescribing_section)


def is_review(rules: Rules = DEFAULT_RULES) -> Column:
    """An anticoagulant dose-check or review answer."""
    return text_endswith("form", rules.review_form_endswith) | text_contains("form", rules.review_form_contains)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# Labels -----------------------------------------------------------------------


def risk_status(rules: Rules = DEFAULT_RULES) -> Column:
    """'VTE Risk' for a yes, 'No VTE Risk' for a no, NULL otherwise."""
    return F.when(text_eq("value", rules.risk_yes), F.lit(RISK_LABEL)).when(
        text_eq("value", rules.risk_no), F.lit(NO_RISK_LABEL)
    )


def prescription_label(rules: Rules = DEFAULT_RULES) -> Column:
    """Prescription label of one prescribing answer, NULL when it says nothing."""
    prescribed = text_eq("field", rules.prescribed_field)
    return (
        F.when(text_eq("field", rules.not_prescribed_reason_field), F.lit(NOT_PRESCRIBED_LABEL))
        .when(prescribed & text_eq("value", "no"), F.lit(NOT_PRESCRIBED_LABEL))
        .when(prescribed & text_eq("value", "yes"), F.lit(PRESCRIBED_LABEL))
    )


def prescribed_time(rules: Rules = DEFAULT_RULES) -> Column:
    """Answer time of a 'prescribed: yes' answer, else NULL."""
    return F.when(text_eq("field", rules.prescribed_field) & text_eq("value", "yes"), F.col("answered_at"))


def yes_time() -> Column:
    """Answer time of any prescribing answer whose value is yes, else NULL."""
    return F.when(text_eq("value", "yes"), F.col("answered_at"))


def note_pair() -> Column:
    """``field: value`` with NULL read as empty text, spelling as stored."""
    return F.concat(F.coalesce("field", F.lit("")), F.lit(": "), F.coalesce("value", F.lit("")))


def clean_notes(notes: Column) -> Column:
    """'No Notes' where the notes hold only empty pairs, else the notes."""
    return F.when((notes == F.lit(": ")) | notes.contains(": , : "), F.lit(NO_NOTES_LABEL)).otherwise(notes)


# Per-spell jobs ---------------------------------------------------------------


def first_assessment(form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell with a qualifying assessment: when it was first recorded.

    An untimed answer sorts first in the report's numbering, so any untimed
    qualifying answer makes ``assessed_at`` NULL; otherwise the earliest time.
    ``answers`` counts every qualifying row.
    """
    return (
        form_answers.filter(is_assessment(rules))
        .groupBy("spell_id")
        .agg(
            F.min("answered_at").alias("first_at"),
            F.count_if(F.col("answered_at").isNull()).alias("untimed"),
            F.count(F.lit(1)).alias("answers"),
        )
        .select(
            "spell_id",
            F.when(F.col("untimed") == 0, F.col("first_at")).alias("assessed_at"),
            "answers",
        )
    )


def risk_labels(form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, each distinct VTE risk label recorded on any form."""
    return (
        form_answers.filter(is_risk_answer(rules))
        .select("spell_id", risk_status(rules).alias("risk_status"))
        .distinct()
    )


def prescription_status(form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, each distinct (label, prescribed time, yes time) of its
    prescribing answers."""
    return (
        form_answers.filter(is_prescribing(rules))
        .select(
            "spell_id",
            prescription_label(rules).alias("prescription_status"),
            prescribed_time(rules).alias("prescribed_at"),
            yes_time().alias("yes_at"),
        )
        .distinct()
    )


def review_notes(form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per spell, its anticoagulant check and review answers as one note.

    Each distinct (form, section, field, value) row gives one ``field: value``
    pair; pairs are sorted by code point and joined with ', ', repeats kept.
    The note is one row per spell by definition, so its size follows the
    number of distinct answers of that spell; the distinct step runs before
    collection so repeated answers never reach the collecting task.
    """
    pairs = (
        form_answers.filter(is_review(rules))
        .select("spell_id", "form", "section", "field", "value")
        .distinct()
        .select("spell_id", note_pair().alias("pair"))
    )
    notes = F.array_join(F.array_sort(F.collect_list("pair")), ", ")
    return pairs.groupBy("spell_id").agg(notes.alias("notes")).select(
        "spell_id", "notes", clean_notes(F.col("notes")).alias("notes_clean")
    )


def bleeding_exclusions(form_answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Spells a VTE form flagged with a bleeding risk; a later 'no' does not
    lift the exclusion."""
    return (
        form_answers.filter(is_bleeding_yes(rules))
        .groupBy("spell_id")
        .agg(F.min("answered_at").alias("first_flagged_at"), F.count(F.lit(1)).alias("answers"))
    )


# Fields of the risk-assessment form, as output column and field name.
ASSESSMENT_FORM_FIELDS: tuple[tuple[str, str], ...] = (
    ("override", "VTE Override"),
    ("vte_risk", "VTE Risk"),
    ("bleeding_risk", "Bleeding Risk"),
    ("prescribed", "VTE Prophylaxis Prescribed"),
    ("not_prescribed_reason", "VTE Reason Prophylaxis Not Prescribed"),
    ("stockings", "Stockings"),
)


def assessment_form_wide(
    form_answers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    fields: tuple[tuple[str, str], ...] = ASSESSMENT_FORM_FIELDS,
) -> DataFrame:
    """One row per spell with the latest stored value of each assessment field.

    Latest means largest answer time (untimed lowest), then largest update
    time, then largest answer id.  A single aggregate: each field keeps the
    maximum of an (order, value) struct, which combines map-side.
    """
    answers = form_answers.filter(_true(text_eq("form", rules.assessment_form)))
    latest = []
    for name, field_name in fields:
        ordered = F.struct("answered_at", "updated_at", "answer_id", "value")
        latest.append(F.max(F.when(text_eq("field", field_name), ordered)).alias(name))
    agg = answers.groupBy("spell_id").agg(*latest, F.count(F.lit(1)).alias("answers"))
    return agg.select("spell_id", *[F.col(f"{name}.value").alias(name) for name, _ in fields], "answers")


def form_answer_profile(form_answers: DataFrame) -> DataFrame:
    """Volume, spells, empty answers, distinct values and time range per
    folded (form, section, field)."""
    return form_answers.groupBy(
        fold("form").alias("form"), fold("section").alias("section"), fold("field").alias("field")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("spell_id").alias("spells"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.countDistinct(fold("value")).alias("distinct_values"),
        F.min("answered_at").alias("first_at"),
        F.max("answered_at").alias("last_at"),
    )
