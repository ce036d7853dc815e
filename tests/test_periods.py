import pytest

from rowcompare import assert_same_rows, data_dir
from tillroll.plans import periods

CASES = [
    ("daily_sales", periods.DAILY_SALES_SQL),
    ("monthly_sales", periods.MONTHLY_SALES_SQL),
    ("yearly_sales", periods.YEARLY_SALES_SQL),
    ("period_series", periods.PERIOD_SERIES_SQL),
    ("comparable_periods", periods.COMPARABLE_PERIODS_SQL),
    ("period_totals", periods.PERIOD_TOTALS_SQL),
    ("sales_growth", periods.SALES_GROWTH_SQL),
    ("monthly_sales_by_category", periods.MONTHLY_SALES_BY_CATEGORY_SQL),
    ("category_growth", periods.CATEGORY_GROWTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same_rows(getattr(periods, name)(spark, base), base, sql)


def test_monthly_total(spark):
    base = data_dir("sf0.01")
    df = periods.monthly_sales(spark, base)
    row = df.agg({"transactions": "sum", "sum_amount": "sum"}).collect()[0]
    assert row[0] > 0 and row[1] > 0


def test_days_add_up_to_months(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.01")
    days = periods.daily_sales(spark, base).groupBy("year", "month").agg(
        F.sum("transactions").alias("t"), F.sum("sum_amount").alias("a"))
    months = periods.monthly_sales(spark, base).select("year", "month", "transactions", "sum_amount")
    diff = days.join(months, ["year", "month"], "full").where(
        (F.col("t") != F.col("transactions")) | (F.col("a") != F.col("sum_amount"))
        | F.col("t").isNull() | F.col("transactions").isNull())
    assert diff.count() == 0


def test_unknown_grain_is_an_error(spark):
    with pytest.raises(ValueError):
        periods.period_series(spark, data_dir("sf0.001"), grain="weekly")


def test_period_series_measures(spark):
    from tillroll.operators.cleaning import clean_purchases
    from tillroll.operators.periods import period_series

    clean = clean_purchases(spark.read.parquet(f"{data_dir('odd')}/purchases.parquet"))
    out = period_series(clean, "yearly", ["transactions", "avg_price"])
    assert out.columns == ["period_label", "period_start", "transactions", "avg_price"]
    assert all(r.period_label.endswith("-Jan-01") for r in out.collect())
