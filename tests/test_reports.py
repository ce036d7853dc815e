import pytest

from rowcompare import assert_same_rows, data_dir
from tillroll.plans import categories, customers, profiling

CASES = [
    (customers, "customer_summary", customers.CUSTOMER_SUMMARY_SQL),
    (customers, "customer_segments", customers.CUSTOMER_SEGMENTS_SQL),
    (customers, "loyal_customers", customers.LOYAL_CUSTOMERS_SQL),
    (customers, "customer_revenue_share", customers.CUSTOMER_REVENUE_SHARE_SQL),
    (customers, "top_customers", customers.TOP_CUSTOMERS_SQL),
    (customers, "bottom_customers", customers.BOTTOM_CUSTOMERS_SQL),
    (customers, "customer_first_purchase", customers.CUSTOMER_FIRST_PURCHASE_SQL),
    (customers, "purchase_frequency", customers.PURCHASE_FREQUENCY_SQL),
    (customers, "customers_with_n_purchases", customers.CUSTOMERS_WITH_N_PURCHASES_SQL),
    (customers, "qualified_customers", customers.QUALIFIED_CUSTOMERS_SQL),
    (customers, "qualified_share", customers.QUALIFIED_SHARE_SQL),
    (customers, "single_purchase_flag", customers.SINGLE_PURCHASE_FLAG_SQL),
    (customers, "customer_yearly_cohorts", customers.CUSTOMER_YEARLY_COHORTS_SQL),
    (customers, "build_customer_table", customers.BUILD_CUSTOMER_TABLE_SQL),
    (categories, "top_categories", categories.TOP_CATEGORIES_SQL),
    (categories, "category_gender_counts", categories.CATEGORY_GENDER_COUNTS_SQL),
    (categories, "category_gender_pivot", categories.CATEGORY_GENDER_PIVOT_SQL),
    (categories, "gender_ratio", categories.GENDER_RATIO_SQL),
    (categories, "gender_share_by_category", categories.GENDER_SHARE_BY_CATEGORY_SQL),
    (categories, "return_rate_by_category", categories.RETURN_RATE_BY_CATEGORY_SQL),
    (categories, "category_reach_with_others", categories.CATEGORY_REACH_WITH_OTHERS_SQL),
    (categories, "gender_pivot_with_others", categories.GENDER_PIVOT_WITH_OTHERS_SQL),
    (categories, "box_stats", categories.BOX_STATS_SQL),
    (categories, "age_histogram", categories.AGE_HISTOGRAM_SQL),
    (categories, "hour_histogram", categories.HOUR_HISTOGRAM_SQL),
    (profiling, "missing_profile", profiling.MISSING_PROFILE_SQL),
    (profiling, "trace_missing_profile", profiling.TRACE_MISSING_PROFILE_SQL),
    (profiling, "describe_columns", profiling.DESCRIBE_COLUMNS_SQL),
    (profiling, "distinct_categories", profiling.DISTINCT_CATEGORIES_SQL),
    (profiling, "distinct_customer_genders", profiling.DISTINCT_CUSTOMER_GENDERS_SQL),
    (profiling, "earliest_purchases", profiling.EARLIEST_PURCHASES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, folder, module, name, sql):
    base = data_dir(folder)
    assert_same_rows(getattr(module, name)(spark, base), base, sql)


def test_approx_distinct_within_five_percent(spark):
    from pyspark.sql import functions as F

    from tillroll.operators.cleaning import clean_purchases

    base = data_dir("sf0.01")
    clean = clean_purchases(spark.read.parquet(f"{base}/purchases.parquet"))
    exact = {r.category: r.n for r in clean.groupBy("category").agg(F.countDistinct("cust_id").alias("n")).collect()}
    approx = {r.category: r.customers for r in categories.approx_distinct_customers(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_box_stats_rank_error(spark):
    base = data_dir("sf0.01")
    freq = customers.purchase_frequency(spark, base).collect()
    groups = {}
    for r in freq:
        groups.setdefault(r.gender, []).append(r.purchases)
    for row in categories.approx_box_stats(spark, base).collect():
        vals = sorted(groups[row.gender])
        n = len(vals)
        assert row.n == n
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
        lo, hi = row.q1 - 1.5 * (row.q3 - row.q1), row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.lower_whisker == min(v for v in vals if v >= lo)
        assert row.upper_whisker == max(v for v in vals if v <= hi)
        assert row.outliers == sum(1 for v in vals if v < lo or v > hi)
