"""Cleaning rules for purchase rows, their audit, and de-duplication.

A clean row has present, non-NaN, non-negative price, quantity, amount,
returned and churn, and an amount equal to price x quantity. A missing
return flag means "not returned" and is filled with 0 before the rules run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import half_up_div, is_missing

MEASURES = ("price", "quantity", "amount", "returned", "churn")


def fill_missing_returns(df: DataFrame, column: str = "returned", value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN in ``column`` with ``value``; other columns untouched."""
    c = F.col(column)
    return df.withColumn(
        column, F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)
    )


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def measures_valid(df: DataFrame, columns=MEASURES) -> Column:
    """True where every column is present, not NaN and >= 0."""
    parts = []
    for name in columns:
        c = F.col(name)
        ok = c.isNotNull() & (c >= 0)
        if _is_float(df, name):
            ok = ok & ~F.isnan(c)
        parts.append(ok)
    return reduce(lambda a, b: a & b, parts)


def any_negative(columns=MEASURES) -> Column:
    """True where some column holds a negative value (NULL and NaN are not)."""
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(name) < 0, F.lit(False)) for name in columns],
    )


def amount_consistent(tolerance: float = 0) -> Column:
    """True where price x quantity equals amount (within ``tolerance``).

    The product is computed with ``try_multiply`` so an overflowing product
    is NULL, and the row is judged inconsistent instead of failing the job.
    """
    product = F.try_multiply(F.col("price"), F.col("quantity"))
    if tolerance:
        ok = F.abs(product - F.col("amount")) <= F.lit(tolerance)
    else:
        ok = product == F.col("amount")
    return F.coalesce(ok, F.lit(False))


def drop_negative_rows(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Keep rows whose measures are all present, not NaN and non-negative."""
    return df.where(measures_valid(df, columns))


def drop_inconsistent_amounts(df: DataFrame, tolerance: float = 0) -> DataFrame:
    """Keep rows where price x quantity equals amount; NULLs never match."""
    return df.where(amount_consistent(tolerance))


def clean_purchases(df: DataFrame, tolerance: float = 0) -> DataFrame:
    """Fill missing returns, then drop invalid and inconsistent rows.

    Nothing is de-duplicated and text is kept as stored: repeats count as
    often as they occur, which is what the sales figures are defined on.
    """
    filled = fill_missing_returns(df)
    return filled.where(measures_valid(filled) & amount_consistent(tolerance))


def audit_measures(filled: DataFrame, tolerance: float = 0) -> list:
    """Aggregate expressions of the per-rule audit over the filled rows.

    A row failing the first rule is "invalid" when one of its measures is
    negative and "missing" when it only has a NULL or NaN.
    """
    valid = measures_valid(filled)
    negative = any_negative()
    consistent = amount_consistent(tolerance)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid & negative).alias("neg_invalid"),
        F.count_if(~valid & ~negative).alias("neg_missing"),
        F.count_if(valid).alias("neg_out"),
        F.count_if(valid & ~consistent).alias("amt_invalid"),
    ]


def audit_rows(totals: DataFrame) -> DataFrame:
    """Two audit rows (one per rule) from the one-row ``audit_measures``."""
    rules = F.array(
        F.struct(
            F.lit("non_negative").alias("rule"),
            F.col("rows").alias("rows_in"),
            F.col("neg_invalid").alias("rows_invalid"),
            F.col("neg_missing").alias("rows_missing"),
            F.col("neg_out").alias("rows_out"),
        ),
        F.struct(
            F.lit("consistent_amount").alias("rule"),
            F.col("neg_out").alias("rows_in"),
            F.col("amt_invalid").alias("rows_invalid"),
            F.lit(0).cast("bigint").alias("rows_missing"),
            (F.col("neg_out") - F.col("amt_invalid")).alias("rows_out"),
        ),
    )
    return totals.select(F.inline(rules)).withColumn(
        "invalid_pct", half_up_div(F.col("rows_invalid") * 100, F.col("rows_in"))
    )


def cleaning_audit(df: DataFrame, tolerance: float = 0) -> DataFrame:
    """Rows examined, dropped as invalid or missing, and kept, per rule,
    from one aggregation over the filled table."""
    filled = fill_missing_returns(df)
    return audit_rows(filled.agg(*audit_measures(filled, tolerance)))


def clean_and_observe(df: DataFrame, tolerance: float = 0):
    """Clean rows plus an Observation that collects the audit figures while
    the clean rows are being written: one pass serves both.

    Returns ``(clean, observation)``; after an action on ``clean``,
    ``observed_audit`` gives the audit.
    """
    filled = fill_missing_returns(df)
    observation = Observation()
    observed = filled.observe(observation, *audit_measures(filled, tolerance))
    clean = observed.where(measures_valid(filled) & amount_consistent(tolerance))
    return clean, observation


def observed_audit(spark: SparkSession, observation: Observation) -> DataFrame:
    """The rows of ``cleaning_audit`` from what was observed during a write."""
    names = ("rows", "neg_invalid", "neg_missing", "neg_out", "amt_invalid")
    figures = observation.get
    return audit_rows(spark.createDataFrame(
        [tuple(int(figures[name]) for name in names)], ", ".join(f"{name} bigint" for name in names)))


def missing_rows(df: DataFrame, column: str = "returned") -> DataFrame:
    """Rows where ``column`` is NULL (or NaN for a floating column)."""
    return df.where(is_missing(column, df.schema[column].dataType))


def deduplicate_purchases(df: DataFrame) -> DataFrame:
    """One current version of each purchase line.

    Exact repeats collapse first (a hash aggregate on the whole row), then
    only versions loaded at their purchase id's latest ``ingested_at`` stay.
    The semi-join is keyed on (purchase_id, ingested_at), so even a purchase
    id with many versions spreads over several shuffle partitions.
    """
    distinct_rows = df.dropDuplicates()
    latest = distinct_rows.groupBy("purchase_id").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    kept = distinct_rows.join(latest, ["purchase_id", "ingested_at"], "left_semi")
    return kept.select(*df.columns)
