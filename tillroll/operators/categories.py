"""Category and gender breakdowns.

Everything here first reduces the purchase rows to one row per category
(or category and gender) with a partial-then-final aggregation; rankings,
shares and "others" rows are then computed on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import half_up_div, half_up_div_decimal, percent_of


def _rank_order(measure: str):
    return [F.col(measure).desc(), F.col("category").asc_nulls_first()]


def top_categories(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` categories with the most rows, with total and unrounded share."""
    return rank_categories(clean.groupBy("category").agg(F.count(F.lit(1)).alias("transactions")), n)


def rank_categories(counts: DataFrame, n: int = 5) -> DataFrame:
    """:func:`top_categories` from one row of ``transactions`` per category."""
    total = counts.agg(F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("total"))
    order = _rank_order("transactions")
    top = counts.orderBy(*order).limit(n)
    return (
        top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        .crossJoin(F.broadcast(total))
        .select("position", "category", "transactions", "total",
                percent_of("transactions", "total").alias("pct"))
    )


def category_gender_counts(clean: DataFrame) -> DataFrame:
    """Rows per (category, gender), both as stored."""
    return clean.groupBy("category", "gender").agg(F.count(F.lit(1)).alias("purchases"))


def _pivot_shares(df: DataFrame, grand: str) -> DataFrame:
    return df.select(
        "category", "female", "male", "total",
        half_up_div(F.col("total") * 100, F.col(grand)).alias("pct"),
        half_up_div(F.col("male") * 100, F.col("total")).alias("male_pct"),
        half_up_div(F.col("female") * 100, F.col("total")).alias("female_pct"),
    )


def category_gender_pivot(clean: DataFrame) -> DataFrame:
    """Per category: Female and Male counts (exact spelling), their total,
    share of all categories and gender percentages, 2 places.

    A conditional aggregation gives the pivot in one pass with declared
    columns, so other gender spellings are left out and absent ones are 0.
    """
    return _gender_pivot(clean.groupBy("category").agg(
        F.count_if(F.col("gender") == "Female").alias("female"),
        F.count_if(F.col("gender") == "Male").alias("male"),
    ))


def pivot_gender_counts(counts: DataFrame) -> DataFrame:
    """:func:`category_gender_pivot` from the rows of :func:`category_gender_counts`."""
    of = lambda gender: F.sum(F.when(F.col("gender") == gender, F.col("purchases")).otherwise(0))
    return _gender_pivot(counts.groupBy("category").agg(of("Female").alias("female"), of("Male").alias("male")))


def _gender_pivot(counts: DataFrame) -> DataFrame:
    counts = counts.withColumn("total", F.col("female") + F.col("male"))
    grand = counts.agg(F.sum("total").alias("_grand"))
    return _pivot_shares(counts.crossJoin(F.broadcast(grand)), "_grand")


def gender_ratio(pivot: DataFrame) -> DataFrame:
    """Female and male shares over all categories, 1 place; the female share
    is rounded to 2 places first and male is 100 minus that."""
    sums = pivot.agg(F.sum("female").alias("f"), F.sum("male").alias("m"))
    female2 = half_up_div_decimal(F.col("f") * 100, F.col("f") + F.col("m"), 2)
    return sums.select(
        F.round(female2, 1).cast("double").alias("female_ratio"),
        F.round(F.lit(100).cast("decimal(5,0)") - female2, 1).cast("double").alias("male_ratio"),
    )


def gender_share_by_category(counts: DataFrame) -> DataFrame:
    """Each gender's unrounded percentage of its category's rows. The window
    runs over the per-(category, gender) counts, not over purchases."""
    total = F.sum("purchases").over(Window.partitionBy("category"))
    return counts.withColumn("pct", percent_of(F.col("purchases"), total))


def return_rate_by_category(clean: DataFrame) -> DataFrame:
    """Rows, returned rows and return rate (percent, 2 places) per category."""
    return (
        clean.groupBy("category")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("returned").alias("sum_returned"))
        .withColumn("return_rate", half_up_div(F.col("sum_returned") * 100, F.col("transactions")))
    )


def category_reach_with_others(clean: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` categories by distinct customers plus an ``others`` row.

    Shares are out of all distinct (category, customer) pairs; the others
    row is always present, possibly 0.
    """
    reach = clean.groupBy("category").agg(F.count_distinct("cust_id").alias("customers"))
    total = reach.agg(F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("_pairs"))
    top = reach.orderBy(*_rank_order("customers")).limit(n)
    kept = top.agg(F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("_kept"))
    others = total.crossJoin(kept).select(
        F.lit("others").alias("category"),
        (F.col("_pairs") - F.col("_kept")).alias("customers"),
    )
    return (
        top.unionByName(others)
        .crossJoin(F.broadcast(total))
        .select("category", "customers", percent_of("customers", "_pairs").alias("pct"))
    )


def gender_pivot_with_others(pivot: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` pivot rows by total plus an ``others`` row summing the rest."""
    top = pivot.orderBy(*_rank_order("total")).limit(n)
    sums = ["female", "male", "total"]
    all_sums = pivot.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"_all_{c}") for c in sums])
    top_sums = top.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"_top_{c}") for c in sums])
    rest = all_sums.crossJoin(top_sums).select(
        F.lit("others").alias("category"),
        *[(F.col(f"_all_{c}") - F.col(f"_top_{c}")).alias(c) for c in sums],
        F.col("_all_total").alias("_grand"),
    )
    return top.unionByName(_pivot_shares(rest, "_grand"))


def approx_distinct_customers(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per category; the sketch
    merges map-side, so hot categories cost no more than others."""
    return clean.groupBy("category").agg(
        F.approx_count_distinct("cust_id", rsd=relative_sd).alias("customers")
    )
