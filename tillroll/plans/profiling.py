"""Profiling jobs: missing values, numeric summaries, distinct values and
an ordered preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profiling as ops
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans.sqltext import CLEAN_CTE, half_up
from tillroll.sources.tables import read_table

NUMERIC_PURCHASE_COLUMNS = (
    "purchase_id", "cust_id", "age", "price", "quantity", "amount", "returned", "churn",
)


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, kind and missing count/percentage of every purchase column."""
    return ops.missing_profile(read_table(spark, base_dir, "purchases"))


def _missing_sql(table: str, columns) -> str:
    parts = []
    for name, dtype, kind, test in columns:
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, '{kind}' AS kind, "
            f"count(*) FILTER (WHERE {test}) AS missing_count, "
            f"{half_up(f'100 * count(*) FILTER (WHERE {test})', 'count(*)')} AS missing_pct "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_PURCHASE_TYPES = [
    ("purchase_id", "bigint", "numeric"), ("cust_id", "bigint", "numeric"),
    ("name", "string", "string"), ("age", "bigint", "numeric"), ("gender", "string", "string"),
    ("ts", "timestamp_ntz", "timestamp"), ("category", "string", "string"),
    ("price", "bigint", "numeric"), ("quantity", "bigint", "numeric"),
    ("amount", "bigint", "numeric"), ("returned", "double", "numeric"),
    ("churn", "bigint", "numeric"), ("source_file", "string", "string"),
    ("ingested_at", "timestamp_ntz", "timestamp"),
]

MISSING_PROFILE_SQL = _missing_sql("purchases", [
    (n, t, k, f"{n} IS NULL OR isnan({n})" if t == "double" else f"{n} IS NULL")
    for n, t, k in _PURCHASE_TYPES
])


def trace_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing or invalid values per trace column, arrays included."""
    return ops.missing_profile(read_table(spark, base_dir, "traces"))


def _array_test(name: str, numeric: bool) -> str:
    bad = "x IS NULL OR isnan(x) OR x = 0" if numeric else "x IS NULL"
    return f"{name} IS NULL OR len(list_filter({name}, lambda x: {bad})) > 0"


TRACE_MISSING_PROFILE_SQL = _missing_sql("traces", [
    ("id", "bigint", "numeric", "id IS NULL"),
    ("cust_id", "bigint", "numeric", "cust_id IS NULL"),
    ("gender", "string", "string", "gender IS NULL"),
    ("category", "string", "string", "category IS NULL"),
    ("purchase_start_time", "bigint", "numeric", "purchase_start_time IS NULL"),
    ("date_time", "array<timestamp_ntz>", "array", _array_test("date_time", False)),
] + [
    (n, "array<double>", "array", _array_test(n, True))
    for n in ("interval", "heart_rate", "longitude", "latitude", "altitude")
])


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, quartiles, min and max of numeric purchase columns."""
    return ops.describe_columns(read_table(spark, base_dir, "purchases"), NUMERIC_PURCHASE_COLUMNS)


def _describe_sql() -> str:
    parts = []
    for n in NUMERIC_PURCHASE_COLUMNS:
        v = f"(CASE WHEN NOT isnan({n}) THEN {n} END)" if n == "returned" else f"CAST({n} AS DOUBLE)"
        parts.append(
            f"SELECT '{n}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v} - (SELECT min({v}) FROM purchases)) AS stddev, CAST(min({v}) AS DOUBLE) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS median, "
            f"quantile_cont({v}, 0.75) AS q75, CAST(max({v}) AS DOUBLE) AS max FROM purchases"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()


def distinct_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct category values among clean purchases."""
    clean = clean_purchases(read_table(spark, base_dir, "purchases"))
    return ops.distinct_values(clean, ["category"])


DISTINCT_CATEGORIES_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT category FROM clean"


def distinct_customer_genders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (customer, gender) pairs and the number of customers."""
    return ops.distinct_customer_genders(clean_purchases(read_table(spark, base_dir, "purchases")))


DISTINCT_CUSTOMER_GENDERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT DISTINCT cust_id, gender, (SELECT count(DISTINCT cust_id) FROM clean) AS customers
FROM clean"""


def earliest_purchases(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` purchase rows in time order, all columns breaking ties."""
    return ops.earliest_rows(read_table(spark, base_dir, "purchases"), n, "ts")


EARLIEST_PURCHASES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ts, purchase_id NULLS FIRST, cust_id NULLS FIRST,
           name NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, category NULLS FIRST,
           price NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, returned NULLS FIRST,
           churn NULLS FIRST, source_file NULLS FIRST, ingested_at NULLS FIRST) AS position, *
  FROM purchases
) WHERE position <= 5"""
