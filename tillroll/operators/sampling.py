"""Repeatable random samples.

Randomness comes from a seeded 64-bit hash of each row (or key), so a
sample depends only on the seed and the data, never on how the input is
partitioned, and a lost task recomputes exactly the same choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _row_hash(seed: int, columns) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def sample_rows(df: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement.

    Rows are ranked by a seeded hash of all their columns (ties broken by the
    columns themselves) and the first n are kept: a distributed top-k, so
    each task sends at most n rows onwards.
    """
    cols = df.columns
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    return df.withColumn("_h", _row_hash(seed, cols)).orderBy(*order).limit(n).drop("_h")


def _pick_per_group(pairs: DataFrame, group: str, key: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` random keys per group value (NULL a group of its own).

    ``row_number() <= k`` over a partitioned window is planned with a
    group limit applied inside each task before the shuffle, so a very
    large group sends only k candidates per task.
    """
    w = Window.partitionBy(group).orderBy(F.col("_h"), F.col(key).asc_nulls_first())
    return (
        pairs.withColumn("_h", _row_hash(seed, [group, key]))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .drop("_h", "_rn")
    )


def stratified_sample(df: DataFrame, customers_per_gender: int = 20,
                      ids_per_category: int = 15, seed: int = 0) -> DataFrame:
    """Up to x customers per gender, then up to y purchase ids per category
    among their rows; returns those customers' rows with a picked id.

    The picked sets hold at most x rows per gender value and y per
    category. Adaptive execution broadcasts them when their measured size
    allows it; the purchase table is then filtered in place.
    """
    customers = _pick_per_group(
        df.select("gender", "cust_id").distinct(), "gender", "cust_id", customers_per_gender, seed
    )
    theirs = df.join(
        customers,
        df["gender"].eqNullSafe(customers["gender"]) & (df["cust_id"] == customers["cust_id"]),
        "left_semi",
    )
    ids = _pick_per_group(
        theirs.select("category", "purchase_id").distinct(), "category", "purchase_id",
        ids_per_category, seed + 1,
    )
    picked = theirs.join(
        ids,
        theirs["category"].eqNullSafe(ids["category"])
        & theirs["purchase_id"].eqNullSafe(ids["purchase_id"]),
        "left_semi",
    )
    return picked.select(*df.columns)
