"""Customer summary, segment, ranking and cohort jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import accounts, recommendations
from tillroll.operators import active_customers as sketches
from tillroll.operators import customers as ops
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans.sqltext import CLEAN_CTE, half_up
from tillroll.session import checkpoint_root, new_run_folder
from tillroll.sources.tables import read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_purchases(read_table(spark, base_dir, "purchases"))


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (cust_id, name, age): counts, spend, returns, type and return rate."""
    return ops.customer_summary(_clean(spark, base_dir))


_SUMMARY_CTE = f"""{CLEAN_CTE},
summary AS (
  SELECT cust_id, name, age, count(*) AS transactions, min(ts) AS first_ts, max(ts) AS last_ts,
         CAST(sum(amount) AS BIGINT) AS sum_amount, avg(age) AS avg_age,
         sum(returned) AS sum_returned, CAST(sum(churn) AS BIGINT) AS sum_churn,
         CASE WHEN count(*) = 1 THEN 'New' ELSE 'Recurring' END AS client_type,
         {half_up('100 * sum(returned)', 'count(*)')} AS return_rate
  FROM clean GROUP BY cust_id, name, age
)"""

CUSTOMER_SUMMARY_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summary"


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of all, loyal, recurring and new customers; mean return rate."""
    return ops.customer_segments(customer_summary(spark, base_dir))


CUSTOMER_SEGMENTS_SQL = f"""
WITH {_SUMMARY_CTE},
st AS (SELECT avg(transactions) + 3 * stddev_samp(transactions) AS threshold FROM summary)
SELECT count(*) AS total_clients,
       count(*) FILTER (WHERE transactions >= threshold) AS loyal_clients,
       count(*) FILTER (WHERE transactions > 1) AS recurring_clients,
       count(*) FILTER (WHERE transactions = 1) AS new_clients,
       avg(return_rate) AS mean_return_rate
FROM summary, st"""


def loyal_customers(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Customers at least ``k`` standard deviations above the mean count."""
    return ops.loyal_customers(customer_summary(spark, base_dir), k)


LOYAL_CUSTOMERS_SQL = f"""
WITH {_SUMMARY_CTE},
st AS (SELECT avg(transactions) + 3 * stddev_samp(transactions) AS threshold FROM summary)
SELECT cust_id, name, age, transactions, threshold
FROM summary, st WHERE transactions >= threshold"""


def customer_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's share of all clean spend, percent to 2 places."""
    clean = _clean(spark, base_dir)
    shared = ops.with_revenue_share(ops.customer_summary(clean), clean)
    return shared.select("cust_id", "name", "age", "sum_amount", "revenue_pct")


_SHARE_CTE = f"""{_SUMMARY_CTE},
tot AS (SELECT sum(sum_amount) AS total FROM summary),
shared AS (
  SELECT summary.*, {half_up('100 * sum_amount', 'total')} AS revenue_pct FROM summary, tot
)"""

CUSTOMER_REVENUE_SHARE_SQL = f"""
WITH {_SHARE_CTE}
SELECT cust_id, name, age, sum_amount, revenue_pct FROM shared"""


def top_customers(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` customers with the most transactions, with spend share."""
    clean = _clean(spark, base_dir)
    return ops.top_customers(ops.with_revenue_share(ops.customer_summary(clean), clean), n)


def bottom_customers(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` customers at the bottom of the transaction ranking. The summary
    is checkpointed, so spend and ranking totals do not scan the purchases again."""
    checkpoint_root(spark)
    summary = ops.customer_summary(_clean(spark, base_dir)).checkpoint()
    return ops.bottom_customers(ops.with_revenue_share(summary), n)


_RANKED_CTE = f"""{_SHARE_CTE},
ranked AS (
  SELECT row_number() OVER (ORDER BY transactions DESC, cust_id ASC NULLS FIRST,
                            name ASC NULLS FIRST, age ASC NULLS FIRST) AS position,
         count(*) OVER () AS total_rows, shared.*
  FROM shared
)"""

TOP_CUSTOMERS_SQL = f"""
WITH {_RANKED_CTE}
SELECT * EXCLUDE (total_rows) FROM ranked WHERE position <= 5"""

BOTTOM_CUSTOMERS_SQL = f"""
WITH {_RANKED_CTE}
SELECT * EXCLUDE (total_rows) FROM ranked WHERE position > total_rows - 5"""


def customer_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (cust_id, name): purchase count and first purchase, newest first."""
    return ops.customer_first_purchase(_clean(spark, base_dir))


CUSTOMER_FIRST_PURCHASE_SQL = f"""
WITH {CLEAN_CTE}
SELECT cust_id, name, count(*) AS transactions, min(ts) AS first_ts
FROM clean GROUP BY cust_id, name"""


def purchase_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per customer and gender."""
    return ops.purchase_frequency(_clean(spark, base_dir))


_FREQ_CTE = f"""{CLEAN_CTE},
freq AS (SELECT cust_id, gender, count(*) AS purchases FROM clean GROUP BY cust_id, gender)"""

PURCHASE_FREQUENCY_SQL = f"WITH {_FREQ_CTE} SELECT * FROM freq"


def customers_with_n_purchases(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """(customer, gender) pairs with exactly ``n`` rows, and their total."""
    return ops.customers_with_n_purchases(purchase_frequency(spark, base_dir), n)


CUSTOMERS_WITH_N_PURCHASES_SQL = f"""
WITH {_FREQ_CTE},
picked AS (SELECT * FROM freq WHERE purchases = 1)
SELECT picked.*, (SELECT CAST(coalesce(sum(purchases), 0) AS BIGINT) FROM picked) AS total_purchases
FROM picked"""


def qualified_customers(spark: SparkSession, base_dir: str, threshold: int = 5) -> DataFrame:
    """(category, customer, gender) groups with at least ``threshold`` rows."""
    return ops.qualified_customers(_clean(spark, base_dir), threshold)


_QUALIFIED_CTE = f"""{CLEAN_CTE},
q AS (
  SELECT category, cust_id, gender, count(*) AS purchases FROM clean
  GROUP BY category, cust_id, gender HAVING count(*) >= 5
)"""

QUALIFIED_CUSTOMERS_SQL = f"WITH {_QUALIFIED_CTE} SELECT * FROM q"


def qualified_share(spark: SparkSession, base_dir: str, threshold: int = 5) -> DataFrame:
    """Qualified customers per gender and the whole-percent qualifying share."""
    clean = _clean(spark, base_dir)
    return ops.qualified_share(ops.qualified_customers(clean, threshold), clean)


QUALIFIED_SHARE_SQL = f"""
WITH {_QUALIFIED_CTE},
tq AS (SELECT count(DISTINCT cust_id) AS total_qualified FROM q),
ac AS (SELECT count(DISTINCT cust_id) AS all_customers FROM clean)
SELECT gender, count(DISTINCT cust_id) AS qualified_customers,
       any_value(total_qualified) AS total_qualified, any_value(all_customers) AS all_customers,
       {half_up('100 * any_value(total_qualified)', 'any_value(all_customers)', 0)} AS share_pct
FROM q, tq, ac GROUP BY gender"""


def single_purchase_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows flagged when their customer has exactly one clean row."""
    return ops.single_purchase_flag(_clean(spark, base_dir))


SINGLE_PURCHASE_FLAG_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, CAST(CASE WHEN count(*) OVER (PARTITION BY cust_id) = 1 THEN 1 ELSE 0 END AS INT)
       AS single_purchase
FROM clean"""


def customer_yearly_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers and income per year by first-purchase year."""
    return ops.customer_yearly_cohorts(_clean(spark, base_dir))


CUSTOMER_YEARLY_COHORTS_SQL = f"""
WITH {CLEAN_CTE},
first AS (SELECT cust_id, CAST(min(year(ts)) AS INT) AS cohort_year FROM clean GROUP BY cust_id)
SELECT cohort_year, CAST(year(ts) AS INT) AS year, count(DISTINCT clean.cust_id) AS active_customers,
       count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS sum_amount
FROM clean JOIN first USING (cust_id) GROUP BY ALL"""


def customer_category_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many product categories each customer buys in."""
    return ops.category_breadth(_clean(spark, base_dir))


CUSTOMER_CATEGORY_BREADTH_SQL = f"""
WITH {CLEAN_CTE},
b AS (SELECT cust_id, count(DISTINCT category) AS categories FROM clean GROUP BY cust_id)
SELECT cust_id, categories, count(*) FILTER (categories > 1) OVER () AS multi_category_customers,
       100.0::DOUBLE * count(*) FILTER (categories > 1) OVER () / count(*) OVER () AS multi_category_pct
FROM b"""


def build_customer_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of customers that the flat purchases lack and return
    it read back."""
    folder = f"{new_run_folder(spark, 'customer_table')}/customers"
    ops.customer_table(read_table(spark, base_dir, "purchases")).write.parquet(folder)
    return spark.read.parquet(folder)


BUILD_CUSTOMER_TABLE_SQL = """
WITH names AS (
  SELECT cust_id, trim(name, ' ') AS name, count(*) AS n FROM purchases WHERE trim(name, ' ') <> '' GROUP BY ALL
),
best AS (
  SELECT cust_id, name FROM names QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY n DESC, name) = 1
),
facts AS (
  SELECT cust_id,
         count(*) FILTER (WHERE lower(trim(gender, ' ')) = 'female') AS f,
         count(*) FILTER (WHERE lower(trim(gender, ' ')) = 'male') AS m,
         (list(age ORDER BY ts DESC NULLS LAST, age DESC) FILTER (WHERE age IS NOT NULL))[1] AS age,
         CAST(count(*) FILTER (WHERE churn = 1) > 0 AS INT) AS churned,
         min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT name) AS name_spellings
  FROM purchases GROUP BY cust_id
)
SELECT facts.cust_id, best.name,
       CASE WHEN f > m THEN 'Female' WHEN m > f THEN 'Male' ELSE 'unknown' END AS gender,
       age, churned, first_ts, last_ts, name_spellings
FROM facts LEFT JOIN best ON facts.cust_id IS NOT DISTINCT FROM best.cust_id"""


def recommend_categories(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Three categories per customer, the likeliest next purchase first,
    learned from purchases before ``cutoff``."""
    return recommendations.recommend_categories(clean_purchases(read_table(spark, base_dir, "purchases")), cutoff)


def active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers of the last 7, 30 and 365 days for every day, from
    sketches that are stored and can answer any other range of days."""
    clean = clean_purchases(read_table(spark, base_dir, "purchases"))
    return sketches.active_customers(sketches.write_customer_sketches(clean, new_run_folder(spark, "customer_sketches")))


def merge_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind each customer account, and how many accounts they have."""
    return accounts.merge_accounts(read_table(spark, base_dir, "customer_accounts"))
