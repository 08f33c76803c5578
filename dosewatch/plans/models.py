"""Learning from the history of first doses: a breach-risk model for new
admissions and a forecast of next month's on-time rate per ward.

Both train on Spark: the model is an MLlib pipeline fitted on the
distributed rows, the forecast is a weighted aggregate per ward.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.text import fold
from dosewatch.operators.measures import WARD_KEY, summary_ward_rows

CATEGORICAL = ("ward", "admission_hour", "weekday", "method")


def breach_features(rows: DataFrame) -> DataFrame:
    """Model inputs of a first-dose row: folded admission ward, clock hour and
    weekday of admission, age and admission method."""
    return rows.select(
        "*",
        F.coalesce(fold("admission_ward"), F.lit("(none)")).alias("ward"),
        F.hour("admitted_at").cast("string").alias("admission_hour"),
        F.dayofweek("admitted_at").cast("string").alias("weekday"),
        F.coalesce(fold("admission_method"), F.lit("(none)")).alias("method"),
        F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age_value"),
    )


def breach_pipeline(reg_param: float = 0.01) -> Pipeline:
    """One-hot categorical inputs and a scaled age into a regularised
    logistic regression on the breach flag."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    age = VectorAssembler(inputCols=["age_value"], outputCol="age_vec")
    scaler = StandardScaler(inputCol="age_vec", outputCol="age_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["age_scaled"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, age, scaler, features, model])


def split_by_month(rows: DataFrame, holdout_months: int) -> tuple[DataFrame, DataFrame, str]:
    """Training rows before the last ``holdout_months`` admission months and
    the rows from then on (the admissions to score)."""
    last = rows.agg(F.max("month")).first()[0]
    cutoff = rows.select(F.add_months(F.lit(last), -(holdout_months - 1)).cast("timestamp_ntz")).first()[0]
    return rows.filter(F.col("month") < F.lit(cutoff)), rows.filter(F.col("month") >= F.lit(cutoff)), str(cutoff)


def breach_risk_model(rows: DataFrame, holdout_months: int = 3, reg_param: float = 0.01) -> DataFrame:
    """Fit on dosed spells of the earlier months and score every admission of
    the held-out months with its probability of a late first dose.

    ``rows`` are first-dose rows carrying ``age`` and ``admission_method``.
    Returned: the scored rows with ``risk`` and, where the spell was dosed,
    the observed ``breach``; ``trained_until`` names the first scored month.
    """
    data = breach_features(rows).withColumn("label", F.col("breach").cast("double"))
    train, score, cutoff = split_by_month(data, holdout_months)
    model = breach_pipeline(reg_param).fit(train.filter(F.col("first_dose_at").isNotNull()))
    scored = model.transform(score)
    return scored.select(
        "spell_id", "admission_ward", "month", "admitted_at",
        F.when(F.col("first_dose_at").isNotNull(), F.col("breach")).alias("breach"),
        vector_to_array("probability")[1].alias("risk"),
        F.lit(cutoff).cast("timestamp_ntz").alias("trained_until"),
    )


def compliance_forecast(summary: DataFrame, decay: float = 0.7, prior_doses: float = 10.0) -> DataFrame:
    """Forecast next month's on-time rate per ward from its monthly history.

    Each past month counts with weight ``decay`` to the power of its age in
    months; the ward's weighted on-time and administered counts are pooled
    with ``prior_doses`` doses at the organisation's weighted rate, so a
    ward with little history is pulled towards the organisation rather
    than swinging on a handful of doses.
    """
    wards = summary_ward_rows(summary).withColumn("mi", F.year("month") * 12 + F.month("month"))
    last = wards.agg(F.max("mi")).first()[0]
    if last is None:
        empty = summary.sparkSession.createDataFrame(
            [], "forecast_month timestamp_ntz, admission_ward string, history_months bigint, "
            "last_rate double, forecast_rate double"
        )
        return empty
    weighted = wards.withColumn("w", F.pow(F.lit(decay), F.lit(last) - F.col("mi")))
    org_rate = weighted.agg(
        F.try_divide(F.sum(F.col("w") * F.col("on_time")), F.sum(F.col("w") * F.col("administered")))
    ).first()[0] or 0.0
    per_ward = weighted.groupBy(WARD_KEY).agg(
        F.min("admission_ward").alias("admission_ward"),
        F.count(F.lit(1)).alias("history_months"),
        F.sum(F.col("w") * F.col("on_time")).alias("won"),
        F.sum(F.col("w") * F.col("administered")).alias("wad"),
        F.max_by(F.col("on_time_rate"), F.col("mi")).alias("last_rate"),
    )
    forecast = (F.col("won") + F.lit(prior_doses * org_rate)) / (F.col("wad") + F.lit(prior_doses))
    # ``mi`` is year * 12 + month, so a remainder of 0 is December of the year before.
    year, month0 = divmod(last, 12)
    nxt = f"{year:04d}-01-01 00:00:00" if month0 == 0 else f"{year:04d}-{month0 + 1:02d}-01 00:00:00"
    return per_ward.select(
        F.lit(nxt).cast("timestamp_ntz").alias("forecast_month"),
        "admission_ward",
        "history_months",
        "last_rate",
        forecast.alias("forecast_rate"),
    )


def held_out_log_loss(scored: DataFrame) -> tuple[float, float]:
    """Log loss of the scores on dosed held-out spells, and of a constant
    forecast at the held-out breach rate (the bar a useful model clears)."""
    dosed = scored.filter(F.col("breach").isNotNull())
    p = F.least(F.greatest(F.col("risk"), F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -(F.col("breach") * F.log(p) + (1 - F.col("breach")) * F.log(1 - p))
    base = dosed.agg(F.avg("breach")).first()[0] or 0.0
    b = min(max(base, 1e-6), 1 - 1e-6)
    base_loss = -(base * math.log(b) + (1 - base) * math.log(1 - b))
    return dosed.agg(F.avg(loss)).first()[0], base_loss


__all__ = ["breach_risk_model", "compliance_forecast", "held_out_log_loss"]
