from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcompare import data_dir
from tillroll.functions import half_up_div, half_up_div_decimal
from tillroll.operators import categories, cleaning, customers, distributions, periods


def _python_half_up(n, d, places):
    q = Decimal(n) / Decimal(d)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15),
                          st.integers(-10**7, 10**7).filter(lambda d: d != 0)), min_size=1, max_size=40),
       st.integers(0, 3))
def test_half_up_matches_decimal(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_div_decimal("n", "d", places).alias("r")).collect()
    for row in got:
        assert row.r == _python_half_up(row.n, row.d, places), (row.n, row.d, places)


def test_half_up_ties_and_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 0), (None, 3), (5, 8)], "n long, d long")
    got = [r[0] for r in df.select(half_up_div("n", "d")).collect()]
    assert got == [1.01, -1.01, None, None, 0.63]


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet")
    spread = raw.repartition(11, "name")
    for build in (
        lambda df: periods.sales_by_period(cleaning.clean_purchases(df), "daily"),
        lambda df: customers.customer_summary(cleaning.clean_purchases(df)),
        lambda df: customers.customer_segments(customers.customer_summary(cleaning.clean_purchases(df))),
        lambda df: categories.category_gender_pivot(cleaning.clean_purchases(df)),
        lambda df: distributions.box_stats(
            customers.purchase_frequency(cleaning.clean_purchases(df)), "gender", "purchases"),
        lambda df: cleaning.deduplicate_purchases(df),
    ):
        _same(build(raw), build(spread))


def test_new_plus_recurring_is_total_and_top_plus_others(spark):
    clean = cleaning.clean_purchases(spark.read.parquet(f"{data_dir('sf0.01')}/purchases.parquet"))
    seg = customers.customer_segments(customers.customer_summary(clean)).first()
    assert seg.new_clients + seg.recurring_clients == seg.total_clients
    reach = categories.category_reach_with_others(clean).agg(F.sum("customers")).first()[0]
    pairs = clean.select("category", "cust_id").distinct().count()
    assert reach == pairs


def test_cohort_and_category_laws(spark):
    clean = cleaning.clean_purchases(spark.read.parquet(f"{data_dir('odd')}/purchases.parquet"))
    cohorts = customers.customer_yearly_cohorts(clean)
    first_year = cohorts.where(F.col("cohort_year") == F.col("year")).select("cohort_year", "active_customers")
    sizes = (clean.groupBy("cust_id").agg(F.min(F.year("ts")).alias("cohort_year"))
             .groupBy("cohort_year").agg(F.count(F.lit(1)).alias("active_customers")))
    _same(first_year, sizes)
    by_cat = periods.sales_by_category_month(clean).groupBy("year", "month").agg(
        F.sum("transactions").alias("transactions"), F.sum("sum_amount").alias("sum_amount"),
        F.sum("sum_quantity").alias("sum_quantity"))
    monthly = periods.sales_by_period(clean, "monthly").select(
        "year", "month", "transactions", "sum_amount", "sum_quantity")
    _same(by_cat, monthly)


def test_histogram_counts_add_up(spark):
    base = data_dir("odd")
    clean = cleaning.clean_purchases(spark.read.parquet(f"{base}/purchases.parquet"))
    ages = distributions.range_histogram(clean, ["category"], "age", 10)
    per_cat = ages.groupBy("category").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("bins"))
    want = clean.where(F.col("age").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    _same(per_cat.select("category", "n"), want)
    assert per_cat.where(F.col("bins") != 10).count() == 0
    traces = spark.read.parquet(f"{base}/traces.parquet")
    hours = distributions.fixed_histogram(traces, ["category", "gender"], "purchase_start_time", 0, 23, 12)
    got = hours.groupBy("category", "gender").agg(F.sum("count").alias("n"))
    h = F.col("purchase_start_time")
    want = traces.where(h.isNotNull()).groupBy("category", "gender").agg(
        F.count_if(h.between(0, 23)).alias("n"))
    _same(got, want)
