"""Sales as known at different times, catalog versions and session summaries."""

import math

import pytest
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, data_dir

from tillroll.operators import catalog as catalog_ops, traces as trace_ops
from tillroll.plans import catalog, periods, traces


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [
    (periods, "sales_restatement"), (catalog, "product_history"), (traces, "trace_session_summary"), (catalog, "apply_product_changes"),
    (catalog, "product_sales"),
])
def test_jobs_match_sql(spark, tables, module, name):
    base = data_dir(tables)
    assert_same_rows(getattr(module, name)(spark, base), base, getattr(module, f"{name.upper()}_SQL"))


def test_parts_of_a_month_add_up(spark):
    totals = periods.sales_restatement(spark, data_dir("sf0.01")).groupBy("year", "month").pivot("part").agg(F.sum("sum_amount"))
    assert totals.where("closed + late + corrected <> final").count() == 0
    assert totals.where("late > 0").count() > 0


def test_a_correction_after_the_close(spark):
    # Made-up loads of four purchases of May 2023.
    rows = [
        (1, 10, "2023-05-02", "2023-05-03"), (1, 12, "2023-05-02", "2023-06-09"),  # corrected later
        (2, 5, "2023-05-31", "2023-06-01"),  # late
        (3, 7, "2023-05-05", "2023-05-06"), (3, 7, "2023-05-05", "2023-05-06"),  # loaded twice
        (4, 9, "2023-05-05", "2023-05-06"), (4, -9, "2023-05-05", "2023-07-01"),  # taken back
    ]
    frame = spark.createDataFrame(rows, "purchase_id long, amount long, ts string, ingested_at string").selectExpr(
        "purchase_id", "amount", "cast(ts as timestamp_ntz) ts", "cast(ingested_at as timestamp_ntz) ingested_at",
        "amount price", "1L quantity", "0D returned", "0L churn", "'f' source_file")
    found = {r.part: (r.transactions, r.sum_amount) for r in periods.ops.sales_restatement(frame).collect()}
    assert found == {"closed": (3, 26), "final": (3, 24), "late": (1, 5), "corrected": (-1, -7)}


def test_open_versions_are_the_current_catalog(spark):
    products, changes = catalog._inputs(spark, data_dir("sf0.01"))
    history = catalog_ops.product_history(products, changes).cache()
    now = catalog_ops.apply_product_changes(products, changes)["table"]
    for same in (catalog_ops.as_of(history, "2100-01-01 00:00:00"), history.where("valid_to is null").select(*catalog_ops.PRODUCT_COLUMNS)):
        assert same.exceptAll(now).count() == 0 and now.exceptAll(same).count() == 0
    before = catalog_ops.as_of(history, "2000-01-01 00:00:00")
    assert before.exceptAll(products.select(*catalog_ops.PRODUCT_COLUMNS)).count() == 0 and before.count() == products.count()


def plain_summary(r):
    places = [(x, y) for x, y in zip(r.longitude or [], r.latitude or []) if x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90]
    km = 0.0
    for (x0, y0), (x1, y1) in zip(places, places[1:]):
        a, b, c, d = map(math.radians, (x0, y0, x1, y1))
        km += 12742 * math.asin(math.sqrt(math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2))
    heights = [h for h in r.altitude or [] if h is not None and math.isfinite(h)]
    return km if places else None, sum(max(0, b - a) for a, b in zip(heights, heights[1:])) if heights else None


def test_sessions_match_a_plain_loop(spark):
    nan = math.nan
    # Made-up readings with gaps, falls and places off the globe.
    rows = [
        (1, [1.0, None, 1.1, nan, 200.0, 1.2], [50.0, 50.1, 50.2, 50.3, 0.0, 50.4], [5.0, 9.0, None, 7.0, nan, 8.0]),
        (2, [179.9, -179.9], [0.0, 0.0, 1.0], [3.0]), (3, [], [], []), (4, None, [1.0], None), (5, [0.0], [0.0], [4.0, 1.0]),
    ]
    frame = spark.createDataFrame(rows, "id long, longitude array<double>, latitude array<double>, altitude array<double>") \
        .selectExpr("*", "1L cust_id", "'run' category", "array(timestamp_ntz'2024-01-01 00:00:00', null, timestamp_ntz'2024-01-02 01:00:00') date_time", "array(0D, 100D, double('nan')) heart_rate")
    wanted = {r.id: plain_summary(r) for r in frame.collect()}
    for r in trace_ops.session_summary(frame).collect():
        assert (r.readings, r.duration_minutes, r.mean_heart_rate) == (3, 1500.0, 50.0)
        for got, want in zip((r.distance_km, r.climb_m), wanted[r.id]):
            assert got == want if want is None else math.isclose(got, want, abs_tol=1e-9)
