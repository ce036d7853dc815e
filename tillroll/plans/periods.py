"""Period sales, like-for-like comparison and growth jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecasts
from tillroll.operators import periods as ops
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans.sqltext import CLEAN_CTE, half_up
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_purchases(read_table(spark, base_dir, "purchases"))


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine sales measures per calendar day of clean purchases."""
    return ops.sales_by_period(_clean(spark, base_dir), "daily")


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine sales measures per calendar month of clean purchases."""
    return ops.sales_by_period(_clean(spark, base_dir), "monthly")


def yearly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine sales measures per calendar year of clean purchases."""
    return ops.sales_by_period(_clean(spark, base_dir), "yearly")


def _period_sql(keys: list[str]) -> str:
    parts = {"year": "CAST(year(ts) AS INT)", "month": "CAST(month(ts) AS INT)",
             "day": "CAST(day(ts) AS INT)"}
    select_keys = ", ".join(f"{parts[k]} AS {k}" for k in keys)
    start = "make_date({}, {}, {})".format(
        "year", "month" if "month" in keys else "1", "day" if "day" in keys else "1")
    return f"""
WITH {CLEAN_CTE},
g AS (
  SELECT {select_keys}, count(*) AS transactions,
         CAST(sum(cust_id) AS DECIMAL(38,0)) AS sum_cust_id,
         CAST(sum(amount) AS BIGINT) AS sum_amount, sum(amount) AS s_amount, count(amount) AS n_amount,
         sum(price) AS s_price, count(price) AS n_price,
         CAST(sum(quantity) AS BIGINT) AS sum_quantity, sum(quantity) AS s_quantity, count(quantity) AS n_quantity,
         sum(age) AS s_age, count(age) AS n_age,
         sum(returned) AS sum_returned, CAST(sum(churn) AS BIGINT) AS sum_churn
  FROM clean GROUP BY ALL
)
SELECT {", ".join(keys)}, {start} AS period_start, transactions, sum_cust_id, sum_amount,
       {half_up('s_amount', 'n_amount')} AS avg_amount,
       {half_up('s_price', 'n_price')} AS avg_price,
       {half_up('s_quantity', 'n_quantity')} AS avg_quantity,
       sum_quantity,
       {half_up('s_age', 'n_age')} AS avg_age,
       sum_returned, sum_churn
FROM g"""


DAILY_SALES_SQL = _period_sql(["year", "month", "day"])
MONTHLY_SALES_SQL = _period_sql(["year", "month"])
YEARLY_SALES_SQL = _period_sql(["year"])


def period_series(spark: SparkSession, base_dir: str, grain: str = "monthly") -> DataFrame:
    """Income per period at ``grain`` (daily, monthly or yearly), labelled."""
    return ops.period_series(_clean(spark, base_dir), grain)


PERIOD_SERIES_SQL = f"""
WITH {CLEAN_CTE}
SELECT strftime(make_date(year(ts), month(ts), 1), '%Y-%b-%d') AS period_label,
       make_date(year(ts), month(ts), 1) AS period_start,
       CAST(sum(amount) AS BIGINT) AS sum_amount
FROM clean GROUP BY ALL"""


def comparable_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months of the latest year and the same months a year earlier."""
    return ops.comparable_periods(monthly_sales(spark, base_dir))


_MONTHLY_COLS = (
    "year, month, period_start, transactions, sum_cust_id, sum_amount, avg_amount, "
    "avg_price, sum_quantity, avg_age, sum_returned, sum_churn"
)

COMPARABLE_PERIODS_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL}),
b AS (
  SELECT max(year) AS y FROM m
),
mm AS (
  SELECT b.y, min(month) AS m1, max(month) AS m2 FROM m JOIN b ON m.year = b.y GROUP BY b.y
)
SELECT CASE WHEN m.year = mm.y THEN 'current' ELSE 'past' END AS side, {_MONTHLY_COLS}
FROM m, mm
WHERE m.year = mm.y OR (m.year = mm.y - 1 AND m.month BETWEEN mm.m1 AND mm.m2)"""


def period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the current and past comparable periods."""
    return ops.period_totals(comparable_periods(spark, base_dir))


PERIOD_TOTALS_SQL = f"""
WITH c AS ({COMPARABLE_PERIODS_SQL})
SELECT side, year, CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(sum_cust_id) AS DECIMAL(38,0)) AS sum_cust_id,
       CAST(sum(sum_amount) AS BIGINT) AS sum_amount, avg(avg_price) AS avg_price,
       CAST(sum(sum_quantity) AS BIGINT) AS sum_quantity, avg(avg_age) AS avg_age,
       sum(sum_returned) AS sum_returned, CAST(sum(sum_churn) AS BIGINT) AS sum_churn
FROM c GROUP BY side, year"""


def sales_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year growth of each comparable-period total."""
    return ops.sales_growth(period_totals(spark, base_dir))


def _growth_sql() -> str:
    exact = ("transactions", "sum_cust_id", "sum_amount", "sum_quantity", "sum_churn")
    rows = []
    for m in ops.GROWTH_METRICS:
        if m in exact:
            g = f"CASE WHEN p.{m} IS NULL OR p.{m} = 0 THEN NULL ELSE {half_up(f'100 * (c.{m} - p.{m})', f'p.{m}')} END"
        else:
            g = (f"CASE WHEN p.{m} IS NULL OR p.{m} = 0 THEN NULL "
                 f"ELSE round(100 * (c.{m} - p.{m}) / p.{m}, 2) END")
        rows.append(
            f"SELECT c.year, '{m}' AS metric, CAST(c.{m} AS DOUBLE) AS current_value, "
            f"CAST(p.{m} AS DOUBLE) AS past_value, {g} AS growth_pct "
            f"FROM (SELECT * FROM t WHERE side = 'current') c "
            f"LEFT JOIN (SELECT * FROM t WHERE side = 'past') p ON true"
        )
    return f"WITH t AS ({PERIOD_TOTALS_SQL})\n" + "\nUNION ALL\n".join(rows)


SALES_GROWTH_SQL = _growth_sql()


def monthly_sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly transactions, income, units and returns per category."""
    return ops.sales_by_category_month(_clean(spark, base_dir))


MONTHLY_SALES_BY_CATEGORY_SQL = f"""
WITH {CLEAN_CTE}
SELECT category, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS sum_amount,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity, sum(returned) AS sum_returned
FROM clean GROUP BY ALL"""


def category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income growth per category over the comparable periods."""
    return ops.category_growth(_clean(spark, base_dir))


CATEGORY_GROWTH_SQL = f"""
WITH {CLEAN_CTE},
b AS (SELECT max(year(ts)) AS y FROM clean),
mm AS (SELECT b.y, min(month(ts)) AS m1, max(month(ts)) AS m2
       FROM clean JOIN b ON year(clean.ts) = b.y GROUP BY b.y),
s AS (
  SELECT category,
         CAST(coalesce(sum(amount) FILTER (WHERE year(ts) = mm.y), 0) AS BIGINT) AS current_amount,
         CAST(coalesce(sum(amount) FILTER (WHERE year(ts) = mm.y - 1), 0) AS BIGINT) AS past_amount
  FROM clean, mm
  WHERE year(ts) = mm.y OR (year(ts) = mm.y - 1 AND month(ts) BETWEEN mm.m1 AND mm.m2)
  GROUP BY category
)
SELECT category, current_amount, past_amount,
       CASE WHEN past_amount = 0 THEN NULL
            ELSE {half_up('100 * (current_amount - past_amount)', 'past_amount')} END AS growth_pct
FROM s"""


def sales_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales as known at month end and today, and what lies between."""
    return ops.sales_restatement(read_table(spark, base_dir, "purchases"))


def _restatement_sql() -> str:
    sums = "count(*) FILTER (WHERE {0}) AS {1}_n, coalesce(sum(amount) FILTER (WHERE {0}), 0) AS {1}_a, coalesce(sum(returned) FILTER (WHERE {0}), 0) AS {1}_r"
    views = {"closed": "ingested_at = at_close", "final": "ingested_at = last_load", "late": "ingested_at = last_load AND first_load >= close"}
    columns = {part: [f"{part}_{m}" for m in "nar"] for part in views}
    columns["corrected"] = [f"final_{m} - closed_{m} - late_{m}" for m in "nar"]
    parts = [f"SELECT year, month, '{part}' AS part, CAST({n} AS BIGINT) AS transactions, CAST({a} AS BIGINT) AS sum_amount, CAST({r} AS DOUBLE) AS sum_returned FROM s"
             for part, (n, a, r) in columns.items()]
    return f"""
WITH d AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT *, date_trunc('month', ts) + INTERVAL 1 MONTH AS close FROM d),
known AS (
  SELECT c.*, (SELECT max(x.ingested_at) FROM d x WHERE x.purchase_id = c.purchase_id AND x.ingested_at < c.close) AS at_close,
         max(ingested_at) OVER (PARTITION BY purchase_id) AS last_load, min(ingested_at) OVER (PARTITION BY purchase_id) AS first_load
  FROM c
),
{CLEAN_CTE.replace("FROM purchases", "FROM known")},
s AS (
  SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, {", ".join(sums.format(test, part) for part, test in views.items())}
  FROM clean WHERE ingested_at = at_close OR ingested_at = last_load GROUP BY ALL
)
{" UNION ALL ".join(parts)}"""


SALES_RESTATEMENT_SQL = _restatement_sql()

# Monthly sales of the current version of each purchase line.
CORRECTED_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchases),
latest AS (SELECT * FROM d QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY purchase_id)),
{CLEAN_CTE.replace("FROM purchases", "FROM latest")}
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity, CAST(sum(amount) AS BIGINT) AS sum_amount, sum(returned) AS sum_returned
FROM clean GROUP BY ALL"""



def sales_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2024-06-01") -> DataFrame:
    """Expected income of every category for the four weeks from ``cutoff``,
    learned from the sales before it. The model is saved to a new run folder."""
    clean = _clean(spark, base_dir)
    income = forecasts.weekly_income(clean, cutoff).cache()
    model = None
    if not income.isEmpty():
        model = forecasts.train_income_model(income)
        model.write().save(f"{new_run_folder(spark, 'sales_forecast')}/model")
    sold = clean.where((F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("category").isNotNull())
    return forecasts.forecast_income(model, sold.select("category").distinct(), cutoff)
