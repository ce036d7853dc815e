"""The full sales report: clean once, compute every named result, save each
to its own folder, and build the KPI cards from what was saved, so a
replay from the folders returns exactly the same cards."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import categories as cat
from tillroll.operators import customers as cust
from tillroll.operators import periods as per
from tillroll.operators import report as rep
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans.cleaning import run_prepare_purchases
from tillroll.session import new_run_folder
from tillroll.sources import results as saved
from tillroll.sources.tables import read_table

_PERIOD_TAIL = (
    "transactions bigint, sum_cust_id decimal(38,0), sum_amount bigint, avg_amount double, "
    "avg_price double, avg_quantity double, sum_quantity bigint, avg_age double, "
    "sum_returned double, sum_churn bigint"
)
_CUSTOMER_ROW = (
    "position bigint, cust_id bigint, name string, age bigint, transactions bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, sum_amount bigint, avg_age double, "
    "sum_returned double, sum_churn bigint, client_type string, return_rate double, revenue_pct double"
)
_TOTALS = (
    "side string, year int, transactions bigint, sum_cust_id decimal(38,0), sum_amount bigint, "
    "avg_price double, sum_quantity bigint, avg_age double, sum_returned double, sum_churn bigint"
)

# Declared schema of every saved result, by folder name.
RESULT_SCHEMAS = {
    "daily_sales": f"year int, month int, day int, period_start date, {_PERIOD_TAIL}",
    "monthly_sales": f"year int, month int, period_start date, {_PERIOD_TAIL}",
    "yearly_sales": f"year int, period_start date, {_PERIOD_TAIL}",
    "period_totals": _TOTALS,
    "sales_growth": "year int, metric string, current_value double, past_value double, growth_pct double",
    "customer_segments": (
        "total_clients bigint, loyal_clients bigint, recurring_clients bigint, "
        "new_clients bigint, mean_return_rate double"
    ),
    "top_categories": "position bigint, category string, transactions bigint, total bigint, pct double",
    "top_customers": _CUSTOMER_ROW,
    "bottom_customers": _CUSTOMER_ROW,
    "category_gender_pivot": (
        "category string, female bigint, male bigint, total bigint, pct double, "
        "male_pct double, female_pct double"
    ),
    "gender_ratio": "female_ratio double, male_ratio double",
}
REPORT_RESULTS = tuple(RESULT_SCHEMAS)
RECORDS_SCHEMA = "section string, position bigint, record_json string"


def report_inputs(clean: DataFrame) -> dict:
    """The three reduced tables that every report result is made from: sums
    per day, one row per customer, and rows per category and gender."""
    return {
        "daily_sums": per.daily_sums(clean),
        "customers": cust.customer_summary(clean),
        "category_genders": cat.category_gender_counts(clean),
    }


def stored_inputs(inputs: dict, folder: str) -> dict:
    """Write each table under ``folder`` and return them read back, so the
    purchase rows are scanned once for each and not for each result."""
    def store(name: str) -> DataFrame:
        inputs[name].write.parquet(f"{folder}/{name}")
        return inputs[name].sparkSession.read.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(inputs)) as pool:
        return dict(zip(inputs, pool.map(store, inputs)))


def report_results(inputs: dict, top_n: int = 5) -> dict:
    """Every named report result as a lazy DataFrame over ``report_inputs``."""
    daily, customers, genders = inputs["daily_sums"], inputs["customers"], inputs["category_genders"]
    monthly = per.roll_up(daily, "monthly")
    totals = per.period_totals(per.comparable_periods(monthly))
    shares = cust.with_revenue_share(customers)
    pivot = cat.pivot_gender_counts(genders)
    return {
        "daily_sales": per.roll_up(daily, "daily"),
        "monthly_sales": monthly,
        "yearly_sales": per.roll_up(daily, "yearly"),
        "period_totals": totals,
        "sales_growth": per.sales_growth(totals),
        "customer_segments": cust.customer_segments(customers),
        "top_categories": cat.rank_categories(genders.groupBy("category").agg(F.sum("purchases").alias("transactions")), top_n),
        "top_customers": cust.top_customers(shares, top_n),
        "bottom_customers": cust.bottom_customers(shares, top_n),
        "category_gender_pivot": pivot,
        "gender_ratio": cat.gender_ratio(pivot),
    }


def records_from_results(results: dict) -> DataFrame:
    """The report payload: monthly, yearly, past, current and top customers."""
    totals = results["period_totals"]
    return rep.report_records({
        "monthly": (results["monthly_sales"], ["period_start"]),
        "yearly": (results["yearly_sales"], ["period_start"]),
        "past": (totals.where(F.col("side") == "past"), ["year"]),
        "current": (totals.where(F.col("side") == "current"), ["year"]),
        "top_customers": (results["top_customers"], ["position"]),
    })


def load_report_results(spark: SparkSession, root: str) -> dict:
    """Every saved result read with its declared schema; fails on a missing one."""
    return {name: saved.load_result(spark, root, name, schema) for name, schema in RESULT_SCHEMAS.items()}


def replay_kpi_cards(spark: SparkSession, results_root: str) -> DataFrame:
    """KPI cards rebuilt only from saved results, without purchase data."""
    r = load_report_results(spark, results_root)
    return rep.kpi_cards(r["period_totals"], r["sales_growth"], r["customer_segments"],
                         r["top_categories"], r["gender_ratio"])


def run_sales_report(spark: SparkSession, purchases: DataFrame, folder: str | None = None,
                     top_n: int = 5) -> dict:
    """Clean, save every result and the report records, return the cards.

    The clean rows are written once and reduced to three small stored tables,
    which all results share; each result goes to ``<folder>/results/<name>``.
    """
    folder = folder or new_run_folder(spark, "sales_report")
    prepared = run_prepare_purchases(spark, purchases, f"{folder}/prepare")
    results = report_results(stored_inputs(report_inputs(prepared["clean"]), f"{folder}/inputs"), top_n)
    root = f"{folder}/results"
    written = saved.save_results(spark, results, root)
    saved.save_result(records_from_results(load_report_results(spark, root)), f"{folder}/records")
    cards = replay_kpi_cards(spark, root)
    return {"folder": folder, "results_root": root, "written": written, "cards": cards}


def sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full report run over the purchase table; returns the KPI cards."""
    return run_sales_report(spark, read_table(spark, base_dir, "purchases"))["cards"]


def save_report_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute and save the eleven report results; rows written per result."""
    folder = new_run_folder(spark, "save_report_results")
    inputs = report_inputs(clean_purchases(read_table(spark, base_dir, "purchases")))
    return saved.save_results(spark, report_results(stored_inputs(inputs, f"{folder}/inputs")), f"{folder}/results")


def report_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report payload records (section, position, record_json), written to
    a run folder and returned read back."""
    folder = new_run_folder(spark, "report_records")
    inputs = report_inputs(clean_purchases(read_table(spark, base_dir, "purchases")))
    # No record needs the counts by category and gender, so they stay a plan.
    used = {name: inputs[name] for name in ("daily_sums", "customers")}
    records_from_results(report_results(inputs | stored_inputs(used, f"{folder}/inputs"))).write.parquet(f"{folder}/records")
    return spark.read.parquet(f"{folder}/records")


def _kpi_sql() -> str:
    from tillroll.plans.categories import GENDER_RATIO_SQL, TOP_CATEGORIES_SQL
    from tillroll.plans.customers import CUSTOMER_SEGMENTS_SQL
    from tillroll.plans.periods import PERIOD_TOTALS_SQL, SALES_GROWTH_SQL
    from tillroll.plans.sqltext import half_up

    def trunc(x):
        return f"CAST(CASE WHEN {x} >= 0 THEN floor({x}) ELSE ceil({x}) END AS DOUBLE)"

    period = "\nUNION ALL\n".join(
        f"SELECT '{card}' AS kpi, "
        + (f"CAST(round(CAST(t.{col} AS DECIMAL(38,10)), 1) AS DOUBLE)" if card == "price" else trunc(f"t.{col}"))
        + f" AS value, g.growth_pct AS rate FROM t LEFT JOIN g ON g.metric = '{col}' WHERE t.side = 'current'"
        for card, col in (("transactions", "transactions"), ("income", "sum_amount"), ("price", "avg_price"),
                          ("returns", "sum_returned"), ("churns", "sum_churn"))
    )
    clients = "\nUNION ALL\n".join(
        f"SELECT '{c}', CAST({c} AS DOUBLE), 100.0::DOUBLE * {c} / total_clients FROM s"
        for c in ("total_clients", "recurring_clients", "new_clients", "loyal_clients")
    )
    return f"""
WITH t AS ({PERIOD_TOTALS_SQL}),
g AS ({SALES_GROWTH_SQL}),
s AS ({CUSTOMER_SEGMENTS_SQL}),
c AS ({TOP_CATEGORIES_SQL}),
r AS ({GENDER_RATIO_SQL}),
cards AS (
  {period}
  UNION ALL
  {clients}
  UNION ALL
  SELECT 'satisfaction', CAST(round(CAST(mean_return_rate AS DECIMAL(38,10)), 3) AS DOUBLE), 0.0 FROM s
  UNION ALL
  SELECT 'category:' || category, CAST(transactions AS DOUBLE), {half_up('100 * transactions', 'total')} FROM c
  UNION ALL
  SELECT 'male_ratio', male_ratio, NULL FROM r
  UNION ALL
  SELECT 'female_ratio', female_ratio, NULL FROM r
)
SELECT kpi, value,
       CASE WHEN value IS NULL THEN NULL
            ELSE rtrim(rtrim(format('{{:,.3f}}', value), '0'), '.') END AS display_value,
       rate,
       CASE WHEN rate > 0 THEN 'up' WHEN rate < 0 THEN 'down' ELSE 'flat' END AS trend
FROM cards"""


# KPI cards of a report run, as plain SQL over the purchase table.
SALES_REPORT_SQL = _kpi_sql()
