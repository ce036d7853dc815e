"""Customer churn scoring with Spark ML.

Features are per-customer aggregates of the clean purchase rows (activity,
spend, returns, age, category breadth, recency and tenure), computed with
one grouped aggregation; the label is whether any of the customer's rows
carries churn = 1. Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "transactions", "spend", "avg_amount", "return_rate", "age", "categories",
    "avg_quantity", "recency_days", "tenure_days",
)


def customer_features(clean: DataFrame) -> DataFrame:
    """One row per cust_id: label and behaviour features (churn excluded)."""
    end = clean.agg(F.max("ts").alias("_end"))
    per_customer = clean.groupBy("cust_id").agg(
        F.max(F.when(F.col("churn") == 1, 1).otherwise(0)).cast("double").alias("label"),
        F.count(F.lit(1)).cast("double").alias("transactions"),
        F.sum("amount").cast("double").alias("spend"),
        F.avg("amount").alias("avg_amount"),
        F.avg("returned").alias("return_rate"),
        F.avg("age").alias("age"),
        F.count_distinct("category").cast("double").alias("categories"),
        F.avg("quantity").alias("avg_quantity"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return (
        per_customer.crossJoin(F.broadcast(end))
        .withColumn("recency_days", F.expr("timestampdiff(SECOND, _last, _end)") / 86400.0)
        .withColumn("tenure_days", F.expr("timestampdiff(SECOND, _first, _last)") / 86400.0)
        .withColumn("age", F.coalesce(F.col("age"), F.lit(-1.0)))
        .drop("_first", "_last", "_end")
    )


def churn_pipeline(seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, seed=seed),
    ])


def train_churn_model(features: DataFrame, train_rows: Column | None = None, seed: int = 7) -> PipelineModel:
    """Fit the model on the rows selected by ``train_rows`` (all by default)."""
    train = features if train_rows is None else features.where(train_rows)
    return churn_pipeline(seed).fit(train)


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """cust_id and churn_probability in [0, 1] for every customer."""
    scored = model.transform(features)
    return scored.select("cust_id", vector_to_array("probability")[1].alias("churn_probability"))
