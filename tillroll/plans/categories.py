"""Category and gender breakdown jobs, histograms and box plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import categories as ops
from tillroll.operators import distributions as dist
from tillroll.operators.cleaning import clean_purchases
from tillroll.operators.customers import purchase_frequency
from tillroll.plans.sqltext import CLEAN_CTE, half_up
from tillroll.sources.tables import read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_purchases(read_table(spark, base_dir, "purchases"))


def top_categories(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` categories with the most clean rows and their share."""
    return ops.top_categories(_clean(spark, base_dir), n)


TOP_CATEGORIES_SQL = f"""
WITH {CLEAN_CTE},
c AS (SELECT category, count(*) AS transactions FROM clean GROUP BY category),
r AS (SELECT row_number() OVER (ORDER BY transactions DESC, category ASC NULLS FIRST) AS position,
             category, transactions, sum(transactions) OVER () AS total FROM c)
SELECT position, category, transactions, CAST(total AS BIGINT) AS total,
       100.0::DOUBLE * transactions / total AS pct
FROM r WHERE position <= 5"""


def category_gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows per category and gender."""
    return ops.category_gender_counts(_clean(spark, base_dir))


_COUNTS_CTE = f"""{CLEAN_CTE},
cg AS (SELECT category, gender, count(*) AS purchases FROM clean GROUP BY category, gender)"""

CATEGORY_GENDER_COUNTS_SQL = f"WITH {_COUNTS_CTE} SELECT * FROM cg"


def category_gender_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: Female/Male counts, total, share and gender percentages."""
    return ops.category_gender_pivot(_clean(spark, base_dir))


_PIVOT_CTE = f"""{CLEAN_CTE},
pc AS (
  SELECT category, count(*) FILTER (WHERE gender = 'Female') AS female,
         count(*) FILTER (WHERE gender = 'Male') AS male
  FROM clean GROUP BY category
),
pt AS (SELECT *, female + male AS total FROM pc),
piv AS (
  SELECT category, female, male, total,
         {half_up('100 * total', '(SELECT sum(total) FROM pt)')} AS pct,
         {half_up('100 * male', 'total')} AS male_pct,
         {half_up('100 * female', 'total')} AS female_pct
  FROM pt
)"""

CATEGORY_GENDER_PIVOT_SQL = f"WITH {_PIVOT_CTE} SELECT * FROM piv"


def gender_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male shares of clean rows over all categories."""
    return ops.gender_ratio(category_gender_pivot(spark, base_dir))


GENDER_RATIO_SQL = f"""
WITH {_PIVOT_CTE},
s AS (SELECT sum(female) AS f, sum(male) AS m FROM piv),
f2 AS (SELECT CAST({half_up('100 * f', 'f + m')} AS DECIMAL(18,2)) AS fr FROM s)
SELECT CAST(round(fr, 1) AS DOUBLE) AS female_ratio, CAST(round(100 - fr, 1) AS DOUBLE) AS male_ratio
FROM f2"""


def gender_share_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gender value's percentage of its category's clean rows."""
    return ops.gender_share_by_category(category_gender_counts(spark, base_dir))


GENDER_SHARE_BY_CATEGORY_SQL = f"""
WITH {_COUNTS_CTE}
SELECT *, 100.0::DOUBLE * purchases / sum(purchases) OVER (PARTITION BY category) AS pct FROM cg"""


def return_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned share of clean rows per category."""
    return ops.return_rate_by_category(_clean(spark, base_dir))


RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {CLEAN_CTE}
SELECT category, count(*) AS transactions, sum(returned) AS sum_returned,
       {half_up('100 * sum(returned)', 'count(*)')} AS return_rate
FROM clean GROUP BY category"""


def category_reach_with_others(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Top categories by distinct customers plus an ``others`` row."""
    return ops.category_reach_with_others(_clean(spark, base_dir), n)


CATEGORY_REACH_WITH_OTHERS_SQL = f"""
WITH {CLEAN_CTE},
reach AS (SELECT category, count(DISTINCT cust_id) AS customers FROM clean GROUP BY category),
r AS (SELECT *, row_number() OVER (ORDER BY customers DESC, category ASC NULLS FIRST) AS rn FROM reach),
tot AS (SELECT coalesce(sum(customers), 0) AS pairs FROM reach),
u AS (
  SELECT category, customers FROM r WHERE rn <= 5
  UNION ALL
  SELECT 'others', CAST((SELECT pairs FROM tot) - coalesce((SELECT sum(customers) FROM r WHERE rn <= 5), 0) AS BIGINT)
)
SELECT category, customers,
       CASE WHEN pairs = 0 THEN NULL ELSE 100.0::DOUBLE * customers / pairs END AS pct
FROM u, tot"""


def gender_pivot_with_others(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Top pivot rows by total plus an ``others`` row summing the rest."""
    return ops.gender_pivot_with_others(category_gender_pivot(spark, base_dir), n)


GENDER_PIVOT_WITH_OTHERS_SQL = f"""
WITH {_PIVOT_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, category ASC NULLS FIRST) AS rn FROM piv),
o AS (
  SELECT CAST(coalesce(sum(female) FILTER (WHERE rn > 5), 0) AS BIGINT) AS female,
         CAST(coalesce(sum(male) FILTER (WHERE rn > 5), 0) AS BIGINT) AS male,
         CAST(coalesce(sum(total) FILTER (WHERE rn > 5), 0) AS BIGINT) AS total,
         sum(total) AS grand
  FROM r
)
SELECT category, female, male, total, pct, male_pct, female_pct FROM r WHERE rn <= 5
UNION ALL
SELECT 'others', female, male, total, {half_up('100 * total', 'grand')},
       {half_up('100 * male', 'total')}, {half_up('100 * female', 'total')}
FROM o"""


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per category (HyperLogLog, ~1% error)."""
    return ops.approx_distinct_customers(_clean(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of purchases per customer, by gender (exact)."""
    return dist.box_stats(purchase_frequency(_clean(spark, base_dir)), "gender", "purchases")


BOX_STATS_SQL = f"""
WITH {CLEAN_CTE},
freq AS (SELECT cust_id, gender, count(*) AS purchases FROM clean GROUP BY cust_id, gender),
q AS (
  SELECT gender, count(*) AS n,
         quantile_cont(purchases, 0.25) AS q1, quantile_cont(purchases, 0.5) AS median,
         quantile_cont(purchases, 0.75) AS q3
  FROM freq GROUP BY gender
)
SELECT q.gender, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       CAST(min(purchases) FILTER (WHERE purchases >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(purchases) FILTER (WHERE purchases <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE purchases < q1 - 1.5 * (q3 - q1) OR purchases > q3 + 1.5 * (q3 - q1)) AS outliers
FROM freq JOIN q ON freq.gender IS NOT DISTINCT FROM q.gender
GROUP BY q.gender"""


def approx_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures with approximate quartiles (bounded memory)."""
    return dist.box_stats(
        purchase_frequency(_clean(spark, base_dir)), "gender", "purchases", approximate=True
    )


def age_histogram(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """Equal-width age bins per category over the category's own range."""
    return dist.range_histogram(_clean(spark, base_dir), ["category"], "age", n_bins)


AGE_HISTOGRAM_SQL = f"""
WITH {CLEAN_CTE},
v AS (SELECT category, age FROM clean WHERE age IS NOT NULL),
r AS (SELECT category, min(age) AS lo, max(age) AS hi FROM v GROUP BY category),
b AS (
  SELECT v.category,
         CAST(CASE WHEN lo = hi THEN 5 ELSE least((10 * (age - lo)) // (hi - lo), 9) END AS INT) AS bin
  FROM v JOIN r ON v.category IS NOT DISTINCT FROM r.category
),
c AS (SELECT category, bin, count(*) AS n FROM b GROUP BY category, bin),
g AS (
  SELECT r.category, CAST(s.bin AS INT) AS bin,
         CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS start,
         CASE WHEN lo = hi THEN 0.1 ELSE (hi - lo) / 10.0 END AS w
  FROM r, range(10) s(bin)
)
SELECT g.category, g.bin, CAST(start + g.bin * w AS DOUBLE) AS bin_start,
       CAST(start + (g.bin + 1) * w AS DOUBLE) AS bin_end, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.category IS NOT DISTINCT FROM c.category AND g.bin = c.bin"""


def hour_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve bins of session start hour over [0, 23] per activity and gender."""
    traces = read_table(spark, base_dir, "traces")
    return dist.fixed_histogram(traces, ["category", "gender"], "purchase_start_time", 0, 23, 12)


HOUR_HISTOGRAM_SQL = """
WITH v AS (SELECT category, gender, purchase_start_time AS h FROM traces
           WHERE purchase_start_time IS NOT NULL),
p AS (SELECT DISTINCT category, gender FROM v),
c AS (SELECT category, gender, CAST(least((12 * h) // 23, 11) AS INT) AS bin, count(*) AS n
      FROM v WHERE h BETWEEN 0 AND 23 GROUP BY ALL),
g AS (SELECT p.category, p.gender, CAST(s.bin AS INT) AS bin FROM p, range(12) s(bin))
SELECT g.category, g.gender, g.bin, g.bin * (23 / 12.0) AS bin_start,
       (g.bin + 1) * (23 / 12.0) AS bin_end, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.category IS NOT DISTINCT FROM c.category
  AND g.gender IS NOT DISTINCT FROM c.gender AND g.bin = c.bin"""


def purchase_distribution_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases in each hour of the day, per product category."""
    return dist.purchases_by_hour(_clean(spark, base_dir))


PURCHASE_DISTRIBUTION_BY_HOUR_SQL = f"""
WITH {CLEAN_CTE},
k AS (SELECT DISTINCT category FROM clean)
SELECT k.category, CAST(h AS INTEGER) AS hour, count(c.ts) AS purchases
FROM k CROSS JOIN range(24) r(h)
LEFT JOIN clean c ON c.category IS NOT DISTINCT FROM k.category AND hour(c.ts) = h
GROUP BY ALL"""
