"""Clinical rules of the thromboprophylaxis timeliness report.

Every value the report hard-codes lives here, with the report's values as
defaults, so a hospital can change a deadline, a form name or a ward rule
without touching the jobs.  Text values are written as the source systems
spell them; the jobs compare them case-insensitively and ignore trailing
blanks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Ward exclusion rules, applied to the last ward of a stay.  The first entry
# is an exact name, the rest are LIKE patterns; together they drop emergency,
# assessment, theatre, maternity and same-day units from compliance reporting.
WARD_EXACT_NAMES: tuple[str, ...] = ("RS Emergency Department",)
WARD_PATTERNS: tuple[str, ...] = (
    "%RS ED%",
    "%RS AEC%",
    "%RS AECU%",
    "%RS CDU%",
    "%RS Mortuary%",
    "%RS Frailty%",
    "%RS Delivery%",
    "%RS Maternity%",
    "%RS Cardiac%",
    "%RS Main Theatre%",
    "%RS Endo Theatre%",
    "%RS%Theatre%",
    "%RS CHILWORTH%",
    "%RS MAX%FAC%",
    "%RS HASCOMBE PAU%",
    "%RS MIDWIFE%",
    "%RE%AEC%",
    "%SDEC%",
)

# Clot-prevention drugs the report counts: catalogue descriptions containing
# one of the first list, or equal to one of the second.
PROPHYLAXIS_CONTAINS: tuple[str, ...] = ("daltep", "fondaparinux")
PROPHYLAXIS_EQUALS: tuple[str, ...] = ("heparin",)
# Oral anticoagulants the wider selection adds.
ORAL_ANTICOAGULANTS: tuple[str, ...] = ("apixaban", "warfarin", "rivaroxaban", "edoxaban", "dabigatran")

# English month abbreviations used in order display lines, January first.
MONTH_ABBREVIATIONS: tuple[str, ...] = (
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
)


@dataclass(frozen=True)
class Rules:
    """Parameters of the compliance rules.

    ``dose_limit_hours``: a first dose more than this many clock hours after
    admission is a breach.  ``min_stay_hours``: stays must last longer than
    this (measured on the calendar dates of admission and discharge) unless a
    VTE risk was recorded.  ``min_age``: youngest age at admission reported.
    """

    dose_limit_hours: int = 14
    min_stay_hours: int = 6
    min_age: int = 16

    assessment_form: str = "VTE Risk Assessment"
    assessment_sections: tuple[str, ...] = ("Patient Group", "Mobility")
    assessment_field: str = "VTE Override"
    assessment_value: str = "No Override"

    risk_field: str = "VTE Risk"
    risk_yes: str = "Yes"
    risk_no: str = "No"

    bleeding_form_contains: str = "vte"
    bleeding_field: str = "Bleeding Risk"
    bleeding_value: str = "Yes"

    prescribing_form: str = "VTE Risk Assessment"
    prescribing_section: str = "Prescribing"
    prescribed_field: str = "VTE Prophylaxis Prescribed"
    not_prescribed_reason_field: str = "VTE Reason Prophylaxis Not Prescribed"

    review_form_endswith: str = "anticoagulant dose check"
    review_form_contains: str = "anticoagulant review"

    drug_contains: tuple[str, ...] = PROPHYLAXIS_CONTAINS
    drug_equals: tuple[str, ...] = PROPHYLAXIS_EQUALS

    ward_exact_names: tuple[str, ...] = WARD_EXACT_NAMES
    ward_patterns: tuple[str, ...] = WARD_PATTERNS

    # True: the two characters after a dose time must be blank or absent.
    strict_tail: bool = True

    def with_wide_drugs(self) -> "Rules":
        """The wider drug selection: prophylaxis drugs plus oral anticoagulants."""
        return replace(self, drug_contains=self.drug_contains + ORAL_ANTICOAGULANTS)

    def lax(self) -> "Rules":
        """The same rules with the dose-time tail check switched off."""
        return replace(self, strict_tail=False)

    @property
    def ward_rules(self) -> tuple[str, ...]:
        """All ward rules in order: exact names first, then patterns."""
        return self.ward_exact_names + self.ward_patterns


DEFAULT_RULES = Rules()

# Labels the report writes into its rows.
ASSESSMENT_DONE = "VTE Risk Assessment Done"
ASSESSMENT_NOT_DONE = "VTE Risk Assessment Not Done"
RISK_LABEL = "VTE Risk"
NO_RISK_LABEL = "No VTE Risk"
PRESCRIBED_LABEL = "VTE Prophylaxis Prescribed"
NOT_PRESCRIBED_LABEL = "VTE Prophylaxis Not Prescribed"
NO_NOTES_LABEL = "No Notes"
TOTAL_LABEL = "Trust"

__all__ = [
    "Rules",
    "DEFAULT_RULES",
    "WARD_EXACT_NAMES",
    "WARD_PATTERNS",
    "MONTH_ABBREVIATIONS",
]
