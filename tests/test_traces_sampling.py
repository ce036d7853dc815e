import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, data_dir
from tillroll.plans import sampling, traces

CASES = [
    ("trace_elapsed_seconds", traces.TRACE_ELAPSED_SECONDS_SQL),
    ("trace_max_elapsed_by_category", traces.TRACE_MAX_ELAPSED_BY_CATEGORY_SQL),
    ("trace_bounds", traces.TRACE_BOUNDS_SQL),
    ("trace_interval_stats", traces.TRACE_INTERVAL_STATS_SQL),
    ("trace_heart_rate_stats", traces.TRACE_HEART_RATE_STATS_SQL),
    ("trace_altitude_stats", traces.TRACE_ALTITUDE_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_traces_match_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same_rows(getattr(traces, name)(spark, base), base, sql)


def test_approx_percentiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    approx = {r.category: r for r in traces.approx_heart_rate_percentiles(spark, base).collect()}
    pooled = (spark.read.parquet(f"{base}/traces.parquet")
              .select("category", F.explode("heart_rate").alias("v"))
              .where(F.col("v").isNotNull() & ~F.isnan("v")))
    by_cat = {}
    for r in pooled.collect():
        by_cat.setdefault(r.category, []).append(r.v)
    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        row = approx[cat]
        assert row.n == n
        for p, got in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_exact_and_stable(spark):
    base = data_dir("odd")
    purchases = spark.read.parquet(f"{base}/purchases.parquet")
    from tillroll.operators.sampling import sample_rows

    a = sample_rows(purchases, 50, seed=7).collect()
    b = sample_rows(purchases.repartition(7), 50, seed=7).collect()
    c = sample_rows(purchases, 50, seed=8).collect()
    assert len(a) == 50
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert sorted(map(repr, a)) != sorted(map(repr, c))
    everything = purchases.count()
    assert len(sample_rows(purchases, everything + 10, seed=1).collect()) == everything


def test_stratified_sample_limits(spark):
    base = data_dir("sf0.01")
    out = sampling.stratified_sample(spark, base, 20, 15, seed=3)
    per_gender = out.groupBy("gender").agg(F.countDistinct("cust_id").alias("c")).collect()
    assert all(r.c <= 20 for r in per_gender)
    per_cat = out.groupBy("category").agg(F.countDistinct("purchase_id").alias("c")).collect()
    assert all(r.c <= 15 for r in per_cat)
    again = sampling.stratified_sample(spark, base, 20, 15, seed=3)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, again.collect()))
    purchases = spark.read.parquet(f"{base}/purchases.parquet")
    assert out.exceptAll(purchases).count() == 0


def test_array_stats_in_order_asked(spark):
    from tillroll.operators.traces import array_stats

    t = spark.read.parquet(f"{data_dir('odd')}/traces.parquet")
    out = array_stats(t, "altitude", ["p95", "min", "mean"])
    assert out.columns == ["category", "n", "p95", "min", "mean"]
    assert all(r["min"] <= r["mean"] <= r["p95"] or r["p95"] < r["mean"] for r in out.collect())
    with pytest.raises(ValueError):
        array_stats(t, "altitude", ["mode"])


def test_sample_written_as_csv(spark, tmp_path):
    from tillroll.sources.csv_files import read_purchases_csv

    folder = str(tmp_path / "sample")
    sample = sampling.sample_purchases(spark, data_dir("odd"), n=50, seed=3, csv_folder=folder)
    back = read_purchases_csv(spark, folder)
    assert back.count() == 50
    assert back.exceptAll(sample).count() == 0 and sample.exceptAll(back).count() == 0
