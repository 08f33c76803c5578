"""The breach-risk model on held-out months, and the forecast on histories
whose answer is known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dosewatch import jobs
from dosewatch.plans.models import compliance_forecast, held_out_log_loss
from dosewatch.sources.schemas import SUMMARY


def test_model_scores_held_out_months(spark):
    scored = jobs.breach_risk_model(spark, data_dir("sf0.1"), holdout_months=3).cache()
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert scored.select("month").distinct().count() == 3
    loss, base = held_out_log_loss(scored)
    assert loss <= base * 1.02


def test_forecast_of_a_constant_history(spark):
    rows = []
    for m in range(1, 7):
        month = dt.datetime(2024, m, 1)
        rows.append((month, "Ward A", False, 10, 8, 2, 6, 2, 0.75, 0.8))
        rows.append((month, "Ward B", False, 4, 4, 0, 4, 0, 1.0, 1.0))
    summary = spark.createDataFrame(rows, SUMMARY)
    got = {r.admission_ward: r for r in compliance_forecast(summary, prior_doses=0.0).collect()}
    assert got["Ward A"].forecast_rate == pytest.approx(0.75)
    assert got["Ward B"].forecast_rate == pytest.approx(1.0)
    assert got["Ward A"].forecast_month == dt.datetime(2024, 7, 1)
    shrunk = {r.admission_ward: r for r in compliance_forecast(summary).collect()}
    assert 0.75 < shrunk["Ward A"].forecast_rate < shrunk["Ward B"].forecast_rate < 1.0


def test_forecast_runs_on_the_history(spark):
    f = jobs.compliance_forecast(spark, data_dir("sf0.01"))
    assert f.count() > 0
    assert f.filter((F.col("forecast_rate") < 0) | (F.col("forecast_rate") > 1)).count() == 0
