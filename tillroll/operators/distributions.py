"""Box-plot figures and histograms.

Values are first reduced to counts per distinct value (or per bin), so the
shuffle carries one row per group and value, and hot groups are merged
inside each task before leaving it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def box_stats(values: DataFrame, group: str, value: str, approximate: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per ``group``.

    The values are first reduced to a histogram (group, value, count), which
    for counts or other discrete values is tiny. Exact quartiles interpolate
    between order statistics at (n - 1) x p, using ``percentile`` weighted by
    the counts; ``approximate=True`` uses ``percentile_approx`` over the raw
    values instead (rank error 1/accuracy, bounded memory for any values).
    Whiskers are the furthest values within 1.5 IQR of the box.
    """
    v = F.col(value).cast("double")
    hist = values.groupBy(group, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    if approximate:
        q = values.groupBy(group).agg(
            F.count(v).alias("n"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>").alias("_q"),
        )
    else:
        q = hist.where(F.col("_v").isNotNull()).groupBy(group).agg(
            F.sum("_c").alias("n"),
            F.percentile(F.col("_v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_c")).alias("_q"),
        )
    quart = q.select(
        F.col(group).alias("_g"), "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    x = F.col("_v")
    joined = hist.join(quart, F.col(group).eqNullSafe(F.col("_g")))
    return joined.groupBy("_g", "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((x < lo) | (x > hi), F.col("_c"))), F.lit(0)).alias("outliers"),
    ).select(F.col("_g").alias(group), "n", "q1", "median", "q3",
             "lower_whisker", "upper_whisker", "outliers")


def _bins(n_bins: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")


def range_histogram(values: DataFrame, groups, value: str, n_bins: int = 10) -> DataFrame:
    """``n_bins`` equal-width bins per group over that group's own range.

    Bin b covers [lo + b w, lo + (b + 1) w), the last bin also holds the
    maximum; a constant group is widened to lo - 0.5 .. hi + 0.5. Values
    are integers, so the bin index is computed exactly from
    n_bins x (v - lo) / (hi - lo). Every bin of every group is output.
    """
    groups = list(groups)
    counts = (
        values.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranges = counts.groupBy(*groups).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    r = ranges.select(*[F.col(g).alias(f"_r_{g}") for g in groups], "_lo", "_hi")
    join_cond = None
    for g in groups:
        c = counts[g].eqNullSafe(r[f"_r_{g}"])
        join_cond = c if join_cond is None else join_cond & c
    lo, hi = F.col("_lo"), F.col("_hi")
    idx = F.when(lo == hi, F.lit(n_bins // 2)).otherwise(
        F.least(F.floor((F.col(value) - lo) * n_bins / (hi - lo)), F.lit(n_bins - 1))
    ).cast("int")
    binned = (
        counts.join(r, join_cond)
        .groupBy(*[f"_r_{g}" for g in groups], idx.alias("bin"))
        .agg(F.sum("_c").alias("count"))
    )
    start = F.when(lo == hi, lo - 0.5).otherwise(lo.cast("double"))
    width = F.when(lo == hi, F.lit(1.0) / n_bins).otherwise((hi - lo) / n_bins)
    grid = r.select("*", _bins(n_bins)).select(
        *[f"_r_{g}" for g in groups], "bin",
        (start + F.col("bin") * width).alias("bin_start"),
        (start + (F.col("bin") + 1) * width).alias("bin_end"),
    )
    keys = [f"_r_{g}" for g in groups] + ["bin"]
    out = grid.join(binned, [grid[k].eqNullSafe(binned[k]) for k in keys], "left")
    return out.select(
        *[grid[f"_r_{g}"].alias(g) for g in groups],
        grid["bin"], "bin_start", "bin_end",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def fixed_histogram(values: DataFrame, groups, value: str, lo: float, hi: float,
                    n_bins: int) -> DataFrame:
    """``n_bins`` equal-width bins over the fixed range [lo, hi] per group.

    Values outside the range are not counted; a group with any non-NULL
    value gets every bin. Integer values are binned exactly.
    """
    groups = list(groups)
    counts = (
        values.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    present = counts.select(*groups).distinct()
    idx = F.least(
        F.floor((F.col(value) - F.lit(lo)) * n_bins / F.lit(hi - lo)), F.lit(n_bins - 1)
    ).cast("int")
    binned = (
        counts.where(F.col(value).between(lo, hi))
        .groupBy(*groups, idx.alias("bin"))
        .agg(F.sum("_c").alias("count"))
    )
    width = (hi - lo) / n_bins
    grid = present.select("*", _bins(n_bins)).select(
        *groups, "bin",
        (F.lit(float(lo)) + F.col("bin") * width).alias("bin_start"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * width).alias("bin_end"),
    )
    keys = groups + ["bin"]
    out = grid.join(binned, [grid[k].eqNullSafe(binned[k]) for k in keys], "left")
    return out.select(
        *[grid[g] for g in groups], grid["bin"], "bin_start", "bin_end",
        F.coalesce(binned["count"], F.lit(0)).cast("bigint").alias("count"),
    )


def purchases_by_hour(clean: DataFrame) -> DataFrame:
    """Clean rows per category and hour of the day, all 24 hours for each
    category. The rows are counted first; the empty hours are added to the
    counts, one row per category."""
    hours = F.array(*[F.count_if(F.hour("ts") == h) for h in range(24)])
    return clean.groupBy("category").agg(hours.alias("_hours")) \
        .select("category", F.posexplode("_hours").alias("hour", "purchases"))
