"""dosewatch: timeliness of first clot-prevention doses for hospital admissions,
as composable Spark DataFrame jobs."""

__version__ = "0.1.0"

from dosewatch.rules import DEFAULT_RULES, Rules
from dosewatch.sources.files import Sources, scan_sources

__all__ = ["Rules", "DEFAULT_RULES", "Sources", "scan_sources"]
