"""Table profiles: missing values per column, numeric summaries, distinct
values and an ordered preview. Each profile is a single scan: all columns
are measured inside one aggregation and reshaped with ``inline``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import column_kind, half_up_div, is_missing
from tillroll.operators.quantiles import exact_percentiles


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, kind, missing count and percentage.

    Scalars count NULL (and NaN for floating types); numeric arrays also
    count a NULL, NaN or 0 element; other arrays a NULL element.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(column_kind(f.dataType)).alias("kind"),
            F.col(f"_m{i}").alias("missing_count"),
            F.col("_rows").alias("_rows"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows)).select(
        "column_name",
        "data_type",
        "kind",
        "missing_count",
        half_up_div(F.col("missing_count") * 100, F.col("_rows")).alias("missing_pct"),
    )


def describe_columns(df: DataFrame, columns=None, approximate: bool = False) -> DataFrame:
    """Count, mean, sample stddev, quartiles, min and max of numeric columns.

    NULL and NaN are ignored. The columns are stacked into (column_name,
    value) rows inside each task; moments and exact quartiles (interpolated at
    (count - 1) x p) come from :func:`exact_percentiles`, which never holds a
    column's values in one task. ``approximate=True`` takes the quartiles from
    a sketch instead. Columns without values get a row of NULLs.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("v"))
        for name in columns
    ])))
    if approximate:
        clean = stacked.where(F.col("v").isNotNull() & ~F.isnan("v")).withColumn("_v", F.col("v"))
        stats = clean.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("stddev"),
            F.min("_v").alias("min"), F.max("_v").alias("max"),
            F.percentile_approx("_v", [0.25, 0.5, 0.75], 10000).alias("percentiles"),
        )
    else:
        stats = exact_percentiles(stacked, ["column_name"], "v", [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _order int")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min",
        F.col("percentiles")[0].alias("q25"),
        F.col("percentiles")[1].alias("median"),
        F.col("percentiles")[2].alias("q75"),
        "max",
    )


def distinct_values(df: DataFrame, columns) -> DataFrame:
    """Distinct combinations of ``columns``; NULL is a value of its own."""
    return df.select(*columns).distinct()


def distinct_customer_genders(clean: DataFrame) -> DataFrame:
    """Distinct (cust_id, gender) pairs with the number of distinct customers.

    The customer count is a one-row global aggregate, broadcast to the pairs.
    """
    pairs = clean.select("cust_id", "gender").distinct()
    customers = clean.agg(F.count_distinct("cust_id").alias("customers"))
    return pairs.crossJoin(F.broadcast(customers))


def earliest_rows(df: DataFrame, n: int = 5, order_first: str = "ts") -> DataFrame:
    """The first ``n`` rows by ``order_first`` then every other column in table
    order (NULL first, NaN last), with their 1-based position.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps
    its n best rows, so only n rows per task reach the final merge.
    """
    order = [F.col(order_first).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in df.columns if c != order_first
    ]
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("position", *df.columns)

