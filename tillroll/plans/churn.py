"""Churn scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import churn as ops
from tillroll.operators.cleaning import clean_purchases
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_table


def churn_model(spark: SparkSession, base_dir: str, holdout_modulus: int = 5) -> DataFrame:
    """Train on customers whose cust_id is not a multiple of
    ``holdout_modulus`` (the rest are held out for evaluation), save the
    fitted model to a new run folder, and score every customer."""
    folder = new_run_folder(spark, "churn_model")
    features_path = f"{folder}/features"
    ops.customer_features(clean_purchases(read_table(spark, base_dir, "purchases"))).write.parquet(features_path)
    features = spark.read.parquet(features_path)
    model = ops.train_churn_model(features, F.col("cust_id") % holdout_modulus != 0)
    model.write().save(f"{folder}/model")
    return ops.score_customers(model, features)
