"""Plan checks: no Python UDFs, no cartesian products, filters reach the scans."""

import pytest

from conftest import data_dir
from dosewatch import jobs

NAMES = [
    "timeliness_detail", "compliance_summary", "spell_first_dose", "eligible_cohort", "extract_dose_times",
    "review_notes", "assessment_form_wide", "ward_discrepancies", "overlapping_spell_groups", "audit_sample",
    "late_arrival_report",
]


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_form_filters_and_columns_are_pushed_to_the_scan(spark):
    df = jobs.first_assessment(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "PushedFilters: [IsNotNull(form), IsNotNull(section), IsNotNull(field), IsNotNull(value)" in scan
    assert "ReadSchema: struct<spell_id:string,form:string,section:string,field:string,value:string,answered_at:timestamp" in scan


def test_late_arrivals_read_only_the_time_columns(spark):
    df = jobs.late_arrival_report(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert len(scans) == 2
    schemas = sorted(line.split("ReadSchema: ")[1] for line in scans)
    assert schemas == [
        "struct<answered_at:timestamp_ntz,updated_at:timestamp_ntz>",
        "struct<ordered_at:timestamp_ntz,updated_at:timestamp_ntz>",
    ]
    assert plan.count("Exchange hashpartitioning") == 2 and "partial_count" in plan
