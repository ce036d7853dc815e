"""Outdoor sessions that passed close to each other at the same time.

Readings are placed in space (metres from the centre of the earth) and time,
and both are cut into cells. A reading looks only into the cells that its
surroundings touch, mostly one or two in each direction. In space there is no
180th meridian and there are no poles, so neighbours are neighbours anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.traces import EARTH_KM, great_circle_km

AXES = ("x", "y", "z", "t")


def readings(traces: DataFrame) -> DataFrame:
    """One row per usable reading: its time in seconds and its place in metres."""
    each = traces.select("id", "cust_id", F.inline(F.arrays_zip("date_time", "longitude", "latitude")))
    usable = each.where(F.col("date_time").isNotNull() & F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
    lon, lat, r = F.radians("longitude"), F.radians("latitude"), F.lit(EARTH_KM * 1000)
    return usable.select("*", (r * F.cos(lat) * F.cos(lon)).alias("x"), (r * F.cos(lat) * F.sin(lon)).alias("y"), (r * F.sin(lat)).alias("z"),
                         (F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', date_time)") / 1e6).alias("t"))


def sessions_together(traces: DataFrame, metres: float = 30, seconds: float = 10) -> DataFrame:
    """Pairs of sessions of different customers that met: readings at most
    ``seconds`` and ``metres`` apart.

    Returns ``session_a`` (the smaller id), ``session_b``, the earliest time of a
    reading that takes part in a meeting, and the smallest distance. Cells hold
    all readings of a busy place and moment; adaptive execution splits the join
    there.
    """
    # Cells four times as wide as the reach: a reading touches 1.5 of them in each direction on average.
    reach = {"x": metres, "y": metres, "z": metres, "t": seconds}
    places = readings(traces)
    cell = lambda axis, move=0.0: F.floor((F.col(axis) + move) / (4 * reach[axis])).alias(f"cell_{axis}")
    own = places.select(*[F.col(c).alias(f"{c}_a") for c in ("id", "cust_id", "date_time", "longitude", "latitude", "t")], *[cell(a) for a in AXES])
    near = places
    for axis in AXES:
        # A little more than the reach, for rounding.
        near = near.withColumn(f"cell_{axis}", F.explode(F.sequence(cell(axis, -1.001 * reach[axis]), cell(axis, 1.001 * reach[axis]))))
    pairs = own.join(near, [f"cell_{a}" for a in AXES]).where((F.col("id_a") < F.col("id")) & (F.col("cust_id_a") != F.col("cust_id")) & (F.abs(F.col("t_a") - F.col("t")) <= seconds))
    apart = pairs.withColumn("_m", 1000 * great_circle_km(F.col("longitude_a"), F.col("latitude_a"), F.col("longitude"), F.col("latitude"))).where(F.col("_m") <= metres)
    return apart.groupBy(F.col("id_a").alias("session_a"), F.col("id").alias("session_b")).agg(
        F.min(F.least("date_time_a", "date_time")).alias("first_met"), F.min("_m").alias("min_distance_m"))
