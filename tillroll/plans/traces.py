"""Activity trace jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import meetings
from tillroll.operators import traces as ops
from tillroll.sources.tables import read_table


def _traces(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "traces")


def trace_elapsed_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds since each trace's first reading, per reading."""
    return ops.elapsed_seconds(_traces(spark, base_dir))


TRACE_ELAPSED_SECONDS_SQL = """
SELECT id, CAST(pos AS INT) AS pos,
       CASE WHEN t IS NULL THEN NULL
            ELSE epoch_us(t) / 1e6 - epoch_us(t0) / 1e6 END AS elapsed_seconds
FROM (
  SELECT id, list_min(date_time) AS t0, unnest(date_time) AS t,
         unnest(generate_series(1, len(date_time))) AS pos
  FROM traces
)"""


def trace_max_elapsed_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest activity duration per category, in seconds."""
    return ops.max_elapsed_by_category(_traces(spark, base_dir))


TRACE_MAX_ELAPSED_BY_CATEGORY_SQL = """
WITH d AS (
  SELECT category, (epoch_us(list_max(date_time)) - epoch_us(list_min(date_time))) / 1e6 AS dur
  FROM traces
)
SELECT category, count(*) AS traces, max(dur) AS max_elapsed_seconds
FROM d WHERE dur IS NOT NULL GROUP BY category"""


def trace_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Padded bounding range of each trace's coordinates."""
    return ops.trace_bounds(_traces(spark, base_dir))


def _bounds_sql() -> str:
    parts = []
    for c in ops.COORDINATES:
        parts.append(f"""
SELECT id, '{c}' AS coordinate, v, len(v) AS n FROM (
  SELECT id, CASE WHEN {c} IS NULL THEN NULL
                  ELSE list_filter({c}, lambda x: x IS NOT NULL AND NOT isnan(x)) END AS v
  FROM traces)""")
    return f"""
WITH arr AS ({" UNION ALL ".join(parts)}),
s AS (
  SELECT id, coordinate, n, list_min(v) AS mn, list_max(v) AS mx,
         (SELECT stddev_samp(x) FROM unnest(v) t(x)) AS sd
  FROM arr
),
ab AS (SELECT id, coordinate, n, mn - sd AS a, mx + sd AS b FROM s)
SELECT id, coordinate,
       CASE WHEN n >= 2 THEN a + (b - a) / 48 END AS lo,
       CASE WHEN n >= 2 THEN b - (b - a) / 48 END AS hi
FROM ab"""


TRACE_BOUNDS_SQL = _bounds_sql()


def _pooled_sql(column: str) -> str:
    return f"""
WITH v AS (
  SELECT category, unnest({column}) AS v FROM traces
)
SELECT category, count(*) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
       stddev_samp(v) AS stdev, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95
FROM v WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY category"""


def trace_interval_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading-interval statistics pooled per activity category."""
    return ops.pooled_stats(_traces(spark, base_dir), "interval")


TRACE_INTERVAL_STATS_SQL = _pooled_sql("interval")


def trace_heart_rate_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heart-rate statistics pooled per activity category."""
    return ops.pooled_stats(_traces(spark, base_dir), "heart_rate")


TRACE_HEART_RATE_STATS_SQL = _pooled_sql("heart_rate")


def approx_heart_rate_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate heart-rate percentiles pooled per activity category."""
    return ops.approx_pooled_percentiles(_traces(spark, base_dir), "heart_rate")


def trace_altitude_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Altitude statistics pooled per activity category (terrain profile of
    each activity): n, min, max, mean, stdev and p25/p50/p75/p95."""
    return ops.pooled_stats(_traces(spark, base_dir), "altitude")


TRACE_ALTITUDE_STATS_SQL = _pooled_sql("altitude")


def trace_position_stats(spark: SparkSession, base_dir: str, stats=ops.POSITION_STATS) -> DataFrame:
    """Longitude and latitude statistics pooled per activity category."""
    return ops.position_stats(_traces(spark, base_dir), stats)


TRACE_POSITION_STATS_SQL = """
WITH v AS (SELECT category, 'longitude' AS coordinate, unnest(longitude) AS x FROM traces
           UNION ALL SELECT category, 'latitude', unnest(latitude) FROM traces)
SELECT category, coordinate, count(*) AS n, min(x) AS min, quantile_cont(x, 0.25) AS p25, avg(x) AS mean,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) AS max,
       stddev_samp(x) AS stdev
FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL"""


def trace_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, duration, distance, climb and mean heart rate per session."""
    return ops.session_summary(_traces(spark, base_dir))


TRACE_SESSION_SUMMARY_SQL = """
WITH r AS (
  SELECT id, generate_subscripts(i, 1) AS pos, unnest(i), unnest(lon) AS lon, unnest(lat) AS lat, unnest(alt) AS alt FROM (
    SELECT id, longitude AS lon, latitude AS lat, altitude AS alt,
           generate_series(1, greatest(coalesce(len(longitude), 0), coalesce(len(latitude), 0), coalesce(len(altitude), 0))) AS i
    FROM traces)
),
p AS (
  SELECT id, lon, lat, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0
  FROM r WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 WINDOW w AS (PARTITION BY id ORDER BY pos)
),
d AS (
  SELECT id, coalesce(sum(2 * 6371 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
         + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))), 0) AS distance_km
  FROM p GROUP BY id
),
h AS (SELECT id, alt - lag(alt) OVER (PARTITION BY id ORDER BY pos) AS rise FROM r WHERE isfinite(alt)),
c AS (SELECT id, coalesce(sum(rise) FILTER (WHERE rise > 0), 0) AS climb_m FROM h GROUP BY id),
b AS (SELECT id, avg(x) AS mean_heart_rate FROM (SELECT id, unnest(heart_rate) AS x FROM traces) WHERE isfinite(x) GROUP BY id)
SELECT id, cust_id, category, CAST(len(date_time) AS INT) AS readings,
       (epoch_us(list_max(date_time)) - epoch_us(list_min(date_time))) / 60e6 AS duration_minutes,
       distance_km, climb_m, mean_heart_rate
FROM traces LEFT JOIN d USING (id) LEFT JOIN c USING (id) LEFT JOIN b USING (id)"""


def sessions_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of sessions of different customers that passed close to each other."""
    return meetings.sessions_together(read_table(spark, base_dir, "group_traces"))


SESSIONS_TOGETHER_SQL = """
WITH r AS (
  SELECT id, cust_id, unnest(date_time) AS t, unnest(longitude) AS lon, unnest(latitude) AS lat FROM group_traces
),
u AS (SELECT * FROM r WHERE t IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
m AS (
  SELECT a.id AS session_a, b.id AS session_b, least(a.t, b.t) AS t,
         12742000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS d
  FROM u a JOIN u b ON a.id < b.id AND a.cust_id <> b.cust_id
   AND b.t BETWEEN a.t - INTERVAL 10 SECOND AND a.t + INTERVAL 10 SECOND
)
SELECT session_a, session_b, min(t) AS first_met, min(d) AS min_distance_m FROM m WHERE d <= 30 GROUP BY ALL"""
