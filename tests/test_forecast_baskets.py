"""Products bought together against SQL, and the income forecast on later sales."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, data_dir

from tillroll.operators import forecasts
from tillroll.operators.baskets import products_bought_together
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans import catalog, periods
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bought_together_matches_sql(spark, tables):
    base = data_dir(tables)
    assert_same_rows(catalog.products_bought_together(spark, base), base, catalog.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_companions_rank_by_share_then_size(spark):
    # Product 1 is bought with 2 (half of its buyers) and 3 (all of them); the shared account 1000 counts nowhere.
    baskets = {1: (1, 2, 3), 2: (1, 2, 3), 3: (2,), 4: (2,), 1000: (1, 2, 4)}
    lines = [(i, cust, product) for i, (cust, product) in enumerate((c, p) for c, ps in baskets.items() for p in ps)]
    frame = spark.createDataFrame(lines, "purchase_id long, cust_id long, product_id long")
    found = products_bought_together(frame.drop("product_id"), frame.drop("cust_id"), min_shared=2).where("product_id = 1")
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 3, 2, 2.0), (1, 2, 2, 2, 1.0)]


@pytest.mark.parametrize("tables,cutoff,limit", [("sf0.1", "2024-06-01", 0.2), ("sf0.1", "2024-03-01", 0.2), ("sf0.01", "2024-06-01", 0.35)])
def test_forecast_is_close_to_later_income(spark, tables, cutoff, limit):
    base = data_dir(tables)
    found = periods.sales_forecast(spark, base, cutoff)
    week = F.date_add(F.lit(cutoff).cast("date"), (7 * F.floor(F.date_diff(F.to_date("ts"), F.lit(cutoff)) / 7)).cast("int"))
    later = clean_purchases(read_table(spark, base, "purchases")).groupBy("category", week.alias("week_start")).agg(F.sum("amount").alias("income"))
    error, income = found.join(later, ["category", "week_start"], "left").fillna(0, ["income"]) \
        .agg(F.sum(F.abs(F.col("forecast") - F.col("income"))), F.sum("income")).first()
    assert error <= limit * income


def test_later_rows_do_not_change_the_forecast(spark, tmp_path):
    purchases = read_table(spark, data_dir("sf0.001"), "purchases")
    purchases.where("ts < '2024-06-01'").write.parquet(str(tmp_path / "purchases.parquet"))
    whole, past = (periods.sales_forecast(spark, base).orderBy("category", "week_start").collect() for base in (data_dir("sf0.001"), str(tmp_path)))
    assert [r[:2] for r in whole] == [r[:2] for r in past]
    assert [r.forecast for r in whole] == pytest.approx([r.forecast for r in past])


def test_forecast_of_sparse_sales(spark, tmp_path):
    rows = [("new", "2024-05-31 10:00:00", 700), ("old", "2022-01-01 10:00:00", 50), (None, "2024-05-30 10:00:00", 5)]
    sales = spark.createDataFrame(rows, "category string, ts string, amount long").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    model = forecasts.train_income_model(forecasts.weekly_income(sales, "2024-06-01"))
    model.write().save(str(tmp_path / "model"))
    asked = sales.where("category is not null").select("category")
    found = forecasts.forecast_income(PipelineModel.load(str(tmp_path / "model")), asked, "2024-06-01").collect()
    assert len(found) == 8
    assert all(r.forecast == 0 for r in found if r.category == "old")
    assert all(0 < r.forecast < 100_000 for r in found if r.category == "new")
    assert {r.forecast for r in forecasts.forecast_income(None, asked, "2024-06-01").collect()} == {0.0}
