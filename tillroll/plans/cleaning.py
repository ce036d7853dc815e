"""Cleaning jobs over the purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning as ops
from tillroll.operators.profiling import missing_profile
from tillroll.plans.sqltext import CLEAN_CTE, half_up
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_table

PURCHASE_COLS = (
    "purchase_id, cust_id, name, age, gender, ts, category, price, quantity, "
    "amount, returned, churn, source_file, ingested_at"
)


def fill_missing_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase row with a missing return flag read as 0."""
    return ops.fill_missing_returns(read_table(spark, base_dir, "purchases"))


FILL_MISSING_RETURNS_SQL = """
SELECT * REPLACE (
  CASE WHEN returned IS NULL OR isnan(returned) THEN 0.0 ELSE returned END AS returned)
FROM purchases"""


def drop_negative_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase rows, as stored, whose measures are present and non-negative."""
    return ops.drop_negative_rows(read_table(spark, base_dir, "purchases"))


DROP_NEGATIVE_ROWS_SQL = """
SELECT * FROM purchases
WHERE price >= 0 AND quantity >= 0 AND amount >= 0
  AND returned >= 0 AND NOT isnan(returned) AND churn >= 0"""


def drop_inconsistent_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase rows, as stored, whose amount equals price x quantity."""
    return ops.drop_inconsistent_amounts(read_table(spark, base_dir, "purchases"))


DROP_INCONSISTENT_AMOUNTS_SQL = """
SELECT * FROM purchases WHERE CAST(price AS HUGEINT) * quantity = amount"""


def clean_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean purchase rows every sales figure is computed from."""
    return ops.clean_purchases(read_table(spark, base_dir, "purchases"))


CLEAN_PURCHASES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def prepare_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the purchase table, write the clean rows, their missing-value
    profile and the per-rule audit to a new run folder, and return the
    clean rows read back from the written table."""
    result = run_prepare_purchases(spark, read_table(spark, base_dir, "purchases"))
    return result["clean"]


def run_prepare_purchases(spark: SparkSession, purchases: DataFrame, folder: str | None = None) -> dict:
    """Write clean rows, profile and audit under ``folder``; return them
    as DataFrames read back from storage (lineage cut at the clean table).

    The per-rule audit is observed while the clean rows are written, so the
    purchase table is scanned once for both.
    """
    folder = folder or new_run_folder(spark, "prepare_purchases")
    clean_path = f"{folder}/clean"
    clean_rows, observation = ops.clean_and_observe(purchases)
    clean_rows.write.parquet(clean_path)
    ops.observed_audit(spark, observation).write.parquet(f"{folder}/audit")
    clean = spark.read.parquet(clean_path)
    missing_profile(clean).write.parquet(f"{folder}/profile")
    return {
        "folder": folder,
        "clean": clean,
        "profile": spark.read.parquet(f"{folder}/profile"),
        "audit": spark.read.parquet(f"{folder}/audit"),
    }


PREPARE_PURCHASES_SQL = CLEAN_PURCHASES_SQL


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows examined, dropped and kept by each cleaning rule."""
    return ops.cleaning_audit(read_table(spark, base_dir, "purchases"))


CLEANING_AUDIT_SQL = f"""
WITH filled AS (
  SELECT * REPLACE (
    CASE WHEN returned IS NULL OR isnan(returned) THEN 0.0 ELSE returned END AS returned)
  FROM purchases
),
flags AS (
  SELECT
    coalesce(price >= 0 AND quantity >= 0 AND amount >= 0 AND NOT isnan(returned)
             AND returned >= 0 AND churn >= 0, false) AS ok,
    coalesce(price < 0, false) OR coalesce(quantity < 0, false) OR coalesce(amount < 0, false)
      OR coalesce(returned < 0, false) OR coalesce(churn < 0, false) AS neg,
    coalesce(CAST(price AS HUGEINT) * quantity = amount, false) AS consistent
  FROM filled
),
t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT ok AND neg) AS neg_invalid,
         count(*) FILTER (WHERE NOT ok AND NOT neg) AS neg_missing,
         count(*) FILTER (WHERE ok) AS neg_out,
         count(*) FILTER (WHERE ok AND NOT consistent) AS amt_invalid
  FROM flags
)
SELECT 'non_negative' AS rule, n AS rows_in, neg_invalid AS rows_invalid,
       neg_missing AS rows_missing, neg_out AS rows_out,
       {half_up('100 * neg_invalid', 'n')} AS invalid_pct
FROM t
UNION ALL
SELECT 'consistent_amount', neg_out, amt_invalid, 0, neg_out - amt_invalid,
       {half_up('100 * amt_invalid', 'neg_out')}
FROM t"""


def missing_rows(spark: SparkSession, base_dir: str, column: str = "returned") -> DataFrame:
    """Purchase rows where ``column`` is missing."""
    return ops.missing_rows(read_table(spark, base_dir, "purchases"), column)


MISSING_ROWS_SQL = "SELECT * FROM purchases WHERE returned IS NULL OR isnan(returned)"


def deduplicate_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current version of every purchase line to a new folder and
    return it read back."""
    folder = new_run_folder(spark, "deduplicate_purchases")
    ops.deduplicate_purchases(read_table(spark, base_dir, "purchases")).write.parquet(folder)
    return spark.read.parquet(folder)


DEDUPLICATE_PURCHASES_SQL = """
WITH latest AS (
  SELECT purchase_id, max(ingested_at) AS ingested_at FROM purchases GROUP BY purchase_id
)
SELECT DISTINCT p.* FROM purchases p
JOIN latest l ON p.purchase_id = l.purchase_id AND p.ingested_at = l.ingested_at"""
