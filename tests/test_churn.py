from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rowcompare import data_dir
from tillroll.operators import churn
from tillroll.operators.cleaning import clean_purchases


def test_held_out_auc(spark, tmp_path):
    clean = clean_purchases(spark.read.parquet(f"{data_dir('sf0.01')}/purchases.parquet"))
    features = churn.customer_features(clean).cache()
    model = churn.train_churn_model(features, F.col("cust_id") % 5 != 0)
    scores = churn.score_customers(model, features)
    assert scores.count() == features.count() == clean.select("cust_id").distinct().count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    held = scores.join(features.select("cust_id", "label"), "cust_id").where(F.col("cust_id") % 5 == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(held)
    assert auc >= 0.75
    path = str(tmp_path / "model")
    model.write().save(path)
    again = churn.score_customers(PipelineModel.load(path), features)
    assert sorted(again.collect()) == sorted(scores.collect())
