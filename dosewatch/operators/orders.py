"""Medication-order jobs: drug selection, dose-time reading, dose labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.text import fold, folded_value
from dosewatch.functions.times import dose_time
from dosewatch.rules import DEFAULT_RULES, Rules

ORDER_VERSION_KEY = ["order_id", "updated_at"]


def distinct_order_rows(med_orders: DataFrame) -> DataFrame:
    """One row per stored order version.

    Rows sharing ``order_id`` and ``updated_at`` are copies, so the key alone
    decides; deduplicating on it shuffles two columns' worth of hash instead of
    whole rows.
    """
    return med_orders.dropDuplicates(ORDER_VERSION_KEY)


def drug_selected(drug: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The drug description matches the rule set: contains one of
    ``rules.drug_contains`` or equals one of ``rules.drug_equals``, ignoring
    case and trailing blanks.  NULL drugs are never selected."""
    d = fold(drug)
    cond = F.lit(False)
    for text in rules.drug_contains:
        cond = cond | d.contains(folded_value(text))
    if rules.drug_equals:
        cond = cond | d.isin([folded_value(t) for t in rules.drug_equals])
    return F.coalesce(cond, F.lit(False))


def with_dose_time(orders: DataFrame, rules: Rules = DEFAULT_RULES, name: str = "dose_at") -> DataFrame:
    """Add the dose time read from ``display_line`` under ``rules.strict_tail``."""
    return orders.withColumn(name, dose_time("display_line", rules.strict_tail))


def prophylaxis_order_rows(med_orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prophylaxis order rows with their dose time, copies not removed.

    For per-spell minima and "any unreadable" tests repeats do not matter,
    so callers that aggregate skip the deduplicating shuffle.
    """
    return with_dose_time(med_orders.filter(drug_selected("drug", rules)), rules)


def prophylaxis_orders(med_orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The clot-prevention drug orders the report counts, one row per stored
    version, with the dose time read from the display line."""
    rows = distinct_order_rows(med_orders.filter(drug_selected("drug", rules)))
    return with_dose_time(rows, rules).select("order_id", "updated_at", "spell_id", "drug", "dose_at")


def all_anticoagulant_orders(med_orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prophylaxis drugs plus oral anticoagulants, with dose times."""
    return prophylaxis_orders(med_orders, rules.with_wide_drugs())


def extract_dose_times(med_orders: DataFrame) -> DataFrame:
    """Every distinct order row with its dose time under the strict and the lax
    reading of the characters that follow the time."""
    rows = distinct_order_rows(med_orders)
    return rows.select(
        "order_id",
        "updated_at",
        "spell_id",
        "drug",
        dose_time("display_line", strict_tail=True).alias("dose_at"),
        dose_time("display_line", strict_tail=False).alias("dose_at_lax"),
    )


def dose_labels(med_orders: DataFrame) -> DataFrame:
    """A printable dose label per distinct order row: strength, a space, unit,
    each NULL read as empty text and nothing trimmed."""
    rows = distinct_order_rows(med_orders)
    return rows.select(
        "order_id",
        "updated_at",
        F.concat(F.coalesce("strength", F.lit("")), F.lit(" "), F.coalesce("unit", F.lit(""))).alias("dose_label"),
    )


def dose_text_quality(med_orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per prophylaxis drug name (grouped ignoring case and trailing blanks),
    how many distinct order rows have no line, and how many yield a dose time
    under the strict and the lax reading."""
    rows = distinct_order_rows(med_orders.filter(drug_selected("drug", rules)))
    return (
        rows.groupBy(fold("drug").alias("drug_key"))
        .agg(
            F.min("drug").alias("drug"),
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if(F.col("display_line").isNull()).alias("null_lines"),
            F.count(dose_time("display_line", True)).alias("strict_read"),
            F.count(dose_time("display_line", False)).alias("lax_read"),
        )
        .select("drug", "order_rows", "null_lines", "strict_read", "lax_read")
    )
