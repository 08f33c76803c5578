"""Declared schemas of the source relations and of the published outputs.

Nothing is inferred: a source that lacks a declared column, or holds it with
another type, is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, NTZ, D, I, L, B, DBL = (
    T.StringType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.DoubleType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SPELLS = _struct(
    ("spell_id", S),
    ("patient_id", S),
    ("admitted_at", NTZ),
    ("discharged_at", NTZ),
    ("decided_at", NTZ),
    ("admitted_on", D),
    ("discharged_on", D),
    ("age", I),
    ("admission_method", S),
    ("updated_at", NTZ),
)

PATIENTS = _struct(
    ("patient_id", S),
    ("full_name", S),
    ("born_at", NTZ),
)

WARD_STAYS = _struct(
    ("spell_id", S),
    ("admission_ward", S),
    ("last_ward", S),
)

FORM_ANSWERS = _struct(
    ("answer_id", L),
    ("spell_id", S),
    ("form", S),
    ("section", S),
    ("field", S),
    ("value", S),
    ("answered_at", NTZ),
    ("updated_at", NTZ),
)

MED_ORDERS = _struct(
    ("order_id", L),
    ("spell_id", S),
    ("drug", S),
    ("display_line", S),
    ("ordered_at", NTZ),
    ("strength", S),
    ("unit", S),
    ("order_status", S),
    ("updated_at", NTZ),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "spells": SPELLS,
    "patients": PATIENTS,
    "ward_stays": WARD_STAYS,
    "form_answers": FORM_ANSWERS,
    "med_orders": MED_ORDERS,
}

# One bed that a spell occupied; the flattened ward table is made from these.
WARD_MOVES = _struct(
    ("move_id", L),
    ("spell_id", S),
    ("ward", S),
    ("entered_at", NTZ),
    ("left_at", NTZ),
    ("updated_at", NTZ),
)

# One dose that fell due on the drug chart; a correction keeps the id.
ADMINISTRATIONS = _struct(
    ("administration_id", L),
    ("order_id", L),
    ("due_at", NTZ),
    ("given_at", NTZ),
    ("outcome", S),
    ("updated_at", NTZ),
)

# When a patient's row was made or changed.
PATIENT_CHANGES = _struct(
    ("patient_id", S),
    ("updated_at", NTZ),
)

# Feeds that only some jobs read, beside the report's five relations.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "ward_moves": WARD_MOVES,
    "administrations": ADMINISTRATIONS,
    "patient_changes": PATIENT_CHANGES,
}

# Columns that must never be NULL, by the extract's own guarantees.
REQUIRED_NOT_NULL: dict[str, tuple[str, ...]] = {
    "spells": ("spell_id", "patient_id", "admitted_at", "admitted_on", "updated_at"),
    "patients": ("patient_id",),
    "ward_stays": ("spell_id",),
    "form_answers": ("answer_id", "spell_id", "updated_at"),
    "med_orders": ("order_id", "order_status", "updated_at"),
}

# One row per cohort spell and admission ward.
SPELL_FIRST_DOSE = _struct(
    ("spell_id", S),
    ("patient_id", S),
    ("admitted_at", NTZ),
    ("month", NTZ),
    ("admission_ward", S),
    ("first_dose_at", NTZ),
    ("hours_to_dose", I),
    ("breach", I),
)

# Seven measures by month and ward, plus one organisation row per month.
SUMMARY = _struct(
    ("month", NTZ),
    ("admission_ward", S),
    ("is_total", B),
    ("total", L),
    ("administered", L),
    ("late", L),
    ("on_time", L),
    ("not_administered", L),
    ("on_time_rate", DBL),
    ("administered_rate", DBL),
)

# The patient-level report rows, in the report's column order.
DETAIL = _struct(
    ("spell_id", S),
    ("patient_id", S),
    ("full_name", S),
    ("admitted_at", NTZ),
    ("discharged_at", NTZ),
    ("decided_at", NTZ),
    ("assessment_status", S),
    ("risk_status", S),
    ("assessed_at", NTZ),
    ("prescription_status", S),
    ("prescribed_at", NTZ),
    ("notes", S),
    ("drug", S),
    ("display_line", S),
    ("dose_seq", L),
    ("dose_count", L),
    ("effective_dose_at", NTZ),
    ("hours_to_dose", I),
    ("breach", I),
    ("born_at", NTZ),
    ("admission_ward", S),
    ("last_ward", S),
    ("month", NTZ),
    ("notes_clean", S),
)

# Report measures over report rows, in the report's column order.
DETAIL_SUMMARY = _struct(
    ("month", NTZ),
    ("admission_ward", S),
    ("is_total", B),
    ("total", L),
    ("on_time_rate", DBL),
    ("late", L),
    ("on_time", L),
    ("administered_rate", DBL),
    ("not_administered", L),
    ("administered", L),
)
