"""Statistics over activity traces held as parallel arrays.

Arrays are exploded into one row per reading and re-aggregated with
code-generated aggregations; the partial step runs in the task that
exploded the arrays, so shuffles carry one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import exact_percentiles

COORDINATES = ("longitude", "latitude", "altitude")


def elapsed_seconds(traces: DataFrame, times: str = "date_time") -> DataFrame:
    """One row per reading: seconds since the trace's earliest reading.

    Differences are taken in microseconds, so they are never wrapped at
    24 hours; out-of-order readings still measure from the minimum.
    """
    exploded = traces.select(
        "id",
        F.array_min(times).alias("_t0"),
        F.posexplode(times).alias("_pos", "_t"),
    )
    return exploded.select(
        "id",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        (F.expr("timestampdiff(MICROSECOND, _t0, _t)") / 1e6).alias("elapsed_seconds"),
    )


def max_elapsed_by_category(traces: DataFrame, times: str = "date_time") -> DataFrame:
    """Per category: traces with a duration and the longest duration (s)."""
    durations = traces.select(
        "category",
        (F.expr(f"timestampdiff(MICROSECOND, array_min({times}), array_max({times}))") / 1e6)
        .alias("_d"),
    ).where(F.col("_d").isNotNull())
    return durations.groupBy("category").agg(
        F.count(F.lit(1)).alias("traces"), F.max("_d").alias("max_elapsed_seconds")
    )


def trace_bounds(traces: DataFrame, coordinates=COORDINATES) -> DataFrame:
    """One row per trace and coordinate: [min - sd, max + sd] of the
    non-NULL, non-NaN readings, moved inward by 1/48 of its width; NULL for
    a NULL array or fewer than two readings.

    Arrays are exploded and re-aggregated per (trace, coordinate). The
    aggregation is code-generated and its partial step runs in the task that
    exploded the array, so only one row per trace and coordinate is shuffled.
    """
    rows = F.array(*[F.struct(F.lit(c).alias("coordinate"), F.col(c).alias("_v")) for c in coordinates])
    readings = traces.select("id", F.inline(rows)).select(
        "id", "coordinate", F.explode_outer("_v").alias("_x")
    )
    x = F.when(F.col("_x").isNotNull() & ~F.isnan("_x"), F.col("_x"))
    stats = readings.groupBy("id", "coordinate").agg(
        F.count(x).alias("_n"), F.min(x).alias("_mn"), F.max(x).alias("_mx"),
        F.stddev_samp(x).alias("_sd"),
    )
    a = F.col("_mn") - F.col("_sd")
    b = F.col("_mx") + F.col("_sd")
    ok = F.col("_n") >= 2
    return stats.select(
        "id", "coordinate",
        F.when(ok, a + (b - a) / 48).alias("lo"),
        F.when(ok, b - (b - a) / 48).alias("hi"),
    )


def _pooled(traces: DataFrame, column: str) -> DataFrame:
    return traces.select("category", F.explode(column).alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )


PERCENTILES = (0.25, 0.5, 0.75, 0.95)


def pooled_stats(traces: DataFrame, column: str) -> DataFrame:
    """n, min, max, mean, sample stdev and exact p25/p50/p75/p95 of the
    array elements pooled per category (NULL and NaN skipped, 0 kept).

    A category's values are never gathered in one task (see :func:`tillroll.operators.quantiles.exact_percentiles`).
    """
    stats = exact_percentiles(_pooled(traces, column), ["category"], "v", PERCENTILES)
    return stats.select(
        "category", "n", "min", "max", "mean", F.col("stddev").alias("stdev"),
        *[F.col("percentiles")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(PERCENTILES)],
    )


def approx_pooled_percentiles(traces: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p25/p50/p75/p95 per category with bounded memory: each
    returned value is a pooled value within n/accuracy ranks of exact."""
    pooled = _pooled(traces, column)
    q = F.percentile_approx(F.col("v"), list(PERCENTILES), accuracy)
    return pooled.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n",
        *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(PERCENTILES)],
    )


ARRAY_STATS = ("min", "max", "mean", "stdev", "p25", "p50", "p75", "p95")


def array_stats(traces: DataFrame, column: str, stats=ARRAY_STATS) -> DataFrame:
    """Statistics of an array column pooled per category, in the order asked
    (any of min, max, mean, stdev, p25, p50, p75, p95)."""
    unknown = [s for s in stats if s not in ARRAY_STATS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}; choose from {ARRAY_STATS}")
    return pooled_stats(traces, column).select("category", "n", *stats)


POSITION_STATS = ("min", "p25", "mean", "p50", "p75", "p95", "max", "stdev")


def position_stats(traces: DataFrame, stats=POSITION_STATS) -> DataFrame:
    """Statistics of all longitudes and latitudes per activity category, in the
    order asked. NULL and NaN readings are skipped; both arrays are read in one
    scan."""
    unknown = [s for s in stats if s not in POSITION_STATS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}; choose from {POSITION_STATS}")
    readings = traces.select("category", F.inline(F.array(*[
        F.struct(F.lit(c).alias("coordinate"), F.col(c).alias("values")) for c in ("longitude", "latitude")
    ]))).select("category", "coordinate", F.explode("values").alias("v"))
    found = exact_percentiles(readings, ["category", "coordinate"], "v", PERCENTILES).withColumnRenamed("stddev", "stdev")
    places = {f"p{int(p * 100)}": F.col("percentiles")[i] for i, p in enumerate(PERCENTILES)}
    return found.select("category", "coordinate", "n", *[places.get(s, F.col(s)).alias(s) for s in stats])


EARTH_KM = 6371.0


def great_circle_km(lon_a, lat_a, lon_b, lat_b):
    """Distance of two points in degrees on a sphere of 6371 km radius."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _steps(values, change):
    """Sum of ``change`` over neighbours in an array: 0 for one entry, NULL for none."""
    later = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    moves = F.zip_with(F.slice(values, 1, F.size(later)), later, change)
    return F.when(F.size(values) > 0, F.aggregate(moves, F.lit(0.0), lambda total, x: total + x))


def session_summary(traces: DataFrame) -> DataFrame:
    """One row per trace: its readings, duration, distance, climb and mean
    heart rate.

    Positions are pairs of longitude and latitude at the same place of their
    arrays; pairs that lack one or lie off the globe are skipped. Only rises
    between successive altitudes count as climb. Everything is folded within
    the row, so nothing is shuffled.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = traces.select(
        "id", "cust_id", "category", F.size("date_time").alias("readings"),
        (F.expr("timestampdiff(MICROSECOND, array_min(date_time), array_max(date_time))") / 60e6).alias("duration_minutes"),
        F.filter(F.arrays_zip("longitude", "latitude"), lambda p: p["longitude"].between(-180, 180) & p["latitude"].between(-90, 90)).alias("_places"),
        F.filter("altitude", finite).alias("_heights"), F.filter("heart_rate", finite).alias("_rates"),
    )
    beats = F.aggregate("_rates", F.lit(0.0), lambda total, x: total + x)
    return usable.select(
        "id", "cust_id", "category", "readings", "duration_minutes",
        _steps(F.col("_places"), lambda a, b: great_circle_km(a["longitude"], a["latitude"], b["longitude"], b["latitude"])).alias("distance_km"),
        _steps(F.col("_heights"), lambda a, b: F.greatest(b - a, F.lit(0.0))).alias("climb_m"),
        F.when(F.size("_rates") > 0, beats / F.size("_rates")).alias("mean_heart_rate"),
    )
