"""Forecasts of weekly income per category.

A Poisson regression on the weekly income of the last half year gives every
category its own level and all of them one rate of growth, so that small
categories don't get a trend from chance. The fitted model is a Spark ML
pipeline that can be saved and used again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _weeks(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last))).alias("week")


def weekly_income(clean: DataFrame, cutoff: str, weeks: int = 26) -> DataFrame:
    """``income`` per category and week, week -1 being the seven days before the
    date ``cutoff``. Weeks without a sale have 0; categories without income in
    all ``weeks`` weeks have no row. Rows from the cutoff on are not read."""
    week = F.floor(F.date_diff(F.to_date("ts"), F.lit(cutoff).cast("date")) / 7).cast("int")
    sums = clean.where((F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("category").isNotNull()) \
        .select("category", "amount", week.alias("week")).where(F.col("week") >= -weeks) \
        .groupBy("category", "week").agg(F.sum("amount").cast("double").alias("income")).where("income > 0")
    every = sums.select("category").distinct().select("category", _weeks(-weeks, -1))
    return every.join(sums, ["category", "week"], "left").fillna(0.0, ["income"])


def train_income_model(income: DataFrame, damping: float = 0.1) -> PipelineModel:
    """Fit the model to rows of ``weekly_income``; up to 4,000 categories.

    Each week moves by ``damping`` towards its category's mean, which flattens
    the growth a little and keeps it finite where only few weeks have sales.
    """
    mean = F.avg("income").over(Window.partitionBy("category"))
    damped = income.withColumn("income", (1 - damping) * F.col("income") + damping * mean)
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="_index", handleInvalid="skip"),
        OneHotEncoder(inputCol="_index", outputCol="_level", dropLast=False),
        VectorAssembler(inputCols=["_level", "week"], outputCol="_features"),
        GeneralizedLinearRegression(
            family="poisson", link="log", featuresCol="_features", labelCol="income", predictionCol="forecast", fitIntercept=False),
    ]).fit(damped)


def forecast_income(model: PipelineModel | None, categories: DataFrame, cutoff: str, weeks: int = 4) -> DataFrame:
    """Expected income of each of ``categories`` for the ``weeks`` weeks from
    ``cutoff``; 0 for categories that the model doesn't know."""
    asked = categories.select("category", _weeks(0, weeks - 1))
    if model is None:
        known = asked.withColumn("forecast", F.lit(0.0))
    else:
        known = asked.join(model.transform(asked).select("category", "week", "forecast"), ["category", "week"], "left")
    start = F.date_add(F.lit(cutoff).cast("date"), 7 * F.col("week"))
    return known.select("category", start.alias("week_start"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
