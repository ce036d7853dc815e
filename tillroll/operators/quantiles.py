"""Exact percentiles and moments without holding a group's values in one task.

The values are counted per group first. The counts are range-partitioned and
sorted by group and value, so a large group spreads over many partitions. A
value's rank is the sum of the group's counts in earlier partitions plus the
running count inside its own partition; the wanted ranks are then picked and
interpolated. Groups of every size take this path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def exact_percentiles(values: DataFrame, groups, value: str, probs) -> DataFrame:
    """Per group: ``n`` (non-NULL, non-NaN values), ``min``, ``max``, ``mean``,
    ``stddev`` (of a sample) and ``percentiles`` (array of doubles in ``probs``
    order, interpolated at position (n - 1) x p).

    ``values`` is scanned once. The sorted counts are checkpointed, so every
    later step, and a retried task, sees the same partitions.
    """
    groups, probs = list(groups), [float(p) for p in probs]
    spark = values.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = values.withColumn("_v", F.col(value).cast("double")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = (
        clean.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
        .repartitionByRange(parts, *groups, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    # One row per group and partition: where the partition's ranks begin.
    sizes = counts.groupBy(*groups, "_part").agg(
        F.sum("_c").alias("_size"), F.sum(F.col("_v") * F.col("_c")).alias("_sum"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_part").alias("_g_part"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"), F.sum("_size").over(whole).alias("n"),
        F.min("_min").over(whole).alias("min"), F.max("_max").over(whole).alias("max"),
        (F.sum("_sum").over(whole) / F.sum("_size").over(whole)).alias("mean"),
    )
    running = F.sum("_c").over(Window.partitionBy(*groups, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups], F.col("_part") == F.col("_g_part"))
    ranked = counts.withColumn("_running", running).join(places, same).withColumn("_upto", F.col("_before") + F.col("_running"))

    def at(rank: Column) -> Column:
        """The value that holds the 0-based ``rank``."""
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_c") <= rank), F.col("_v")))

    picked = ranked.groupBy(*groups, "n", "min", "max", "mean").agg(
        F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("mean"), 2)).alias("_squares"),
        *[at(edge((F.col("n") - 1) * F.lit(p))).alias(f"_{name}{i}") for i, p in enumerate(probs) for name, edge in (("low", F.floor), ("high", F.ceil))],
    )

    def between(i: int, p: float) -> Column:
        position = (F.col("n") - 1) * F.lit(p)
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        mixed = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        return F.when(low == high, low).otherwise(mixed)

    return picked.select(
        *groups, "n", "min", "max", "mean", F.when(F.col("n") > 1, F.sqrt(F.col("_squares") / (F.col("n") - 1))).alias("stddev"),
        F.array(*[between(i, p) for i, p in enumerate(probs)]).alias("percentiles"),
    )
