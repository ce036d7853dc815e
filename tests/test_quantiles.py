import math

from pyspark.sql import functions as F

from rowcompare import data_dir
from tillroll.operators.quantiles import exact_percentiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]


def _spark_percentile(df, groups, value):
    q = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(p) for p in PROBS]))
    ok = F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))
    return {r[0]: (r[-2], r[-1]) for r in
            df.where(ok).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).collect()}


def test_matches_percentile_on_purchases(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/purchases.parquet")
    for value in ("amount", "purchase_id", "returned"):
        got = {r[0]: (r.n, r.percentiles) for r in
               exact_percentiles(df, ["category"], value, PROBS).collect()}
        want = _spark_percentile(df, ["category"], value)
        assert got.keys() == want.keys()
        for k, (n, qs) in want.items():
            assert got[k][0] == n
            for a, b in zip(got[k][1], qs):
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9), (value, k, a, b)


def test_ties_and_tiny_groups(spark):
    # Made-up values: one group of heavy ties, one single value, one NULL key.
    rows = [("a", float(i % 3)) for i in range(500)] + [("b", 7.0)] + \
           [(None, float(i)) for i in range(100)] + [("c", None), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.percentiles) for r in exact_percentiles(df, ["g"], "v", PROBS).collect()}
    want = _spark_percentile(df, ["g"], "v")
    assert set(got) == set(want) and "c" not in got
    for k, (n, qs) in want.items():
        assert got[k][0] == n
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got[k][1], qs))


def test_values_are_scanned_once(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/purchases.parquet")
    plan = exact_percentiles(df, ["category"], "amount", PROBS)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "purchases" not in plan  # later steps read the sorted counts
