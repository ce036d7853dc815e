"""Recommendations, sketches of active customers, merged accounts and meetings."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, data_dir

from tillroll.operators import accounts, active_customers as sketches, meetings, recommendations
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans import customers, traces


def _clean(spark, tables):
    return clean_purchases(spark.read.parquet(f"{data_dir(tables)}/purchases.parquet"))


def test_recommended_categories_are_bought(spark):
    clean, cutoff = _clean(spark, "sf0.01"), "2024-01-01 00:00:00"
    found = customers.recommend_categories(spark, data_dir("sf0.01")).cache()
    later = clean.where(F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz")).where("category is not null").select("cust_id", F.col("category").alias("bought"))
    hits = later.join(found.where("rank = 1"), "cust_id").agg(F.avg((F.col("bought") == F.col("category")).cast("int"))).first()[0]
    assert hits >= 0.35
    per_customer = found.groupBy("cust_id").agg(F.count_distinct("category").alias("n"), F.max("rank").alias("m"), F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("s"))
    assert per_customer.where("n <> 3 or m <> 3 or s[0].score < s[1].score or s[1].score < s[2].score").count() == 0
    before = clean.where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz"))
    assert per_customer.count() == before.where("category is not null").select("cust_id").distinct().count()
    again = recommendations.recommend_categories(before, cutoff)
    assert again.exceptAll(found).count() == 0


def test_recommendations_of_small_tables(spark):
    rows = [(1, dt.datetime(2023, 5, 1), "Books"), (1, dt.datetime(2023, 6, 1), "Toys"), (2, dt.datetime(2023, 6, 1), None), (3, dt.datetime(2024, 6, 1), "Home")]
    frame = spark.createDataFrame(rows, "cust_id long, ts timestamp_ntz, category string")
    assert [(r.cust_id, r.rank, r.category) for r in recommendations.recommend_categories(frame).orderBy("rank").collect()] == [(1, 1, "Toys"), (1, 2, "Books")]
    assert recommendations.recommend_categories(frame.where("cust_id = 9")).count() == 0


def test_active_customers_within_the_stated_error(spark):
    seen = {}
    for r in _clean(spark, "sf0.01").select("cust_id", F.to_date("ts").alias("d")).distinct().collect():
        seen.setdefault(r.d, set()).add(r.cust_id)
    found = {(r.day, r.days): r.customers for r in customers.active_customers(spark, data_dir("sf0.01")).collect()}
    first, last = min(seen), max(seen)
    assert len(found) == 3 * ((last - first).days + 1)
    errors = []
    for (day, days), estimate in found.items():
        exact = len(set().union(*(seen.get(day - dt.timedelta(i), ()) for i in range(days))))
        errors.append((abs(estimate - exact), exact))
        assert exact or estimate == 0
    assert sum(e <= max(1, 0.05 * n) for e, n in errors) >= 0.95 * len(errors)
    assert all(e <= max(2, 0.15 * n) for e, n in errors)


def test_any_range_of_days(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.randrange(60), dt.datetime(2023, 1, 1) + dt.timedelta(rng.randrange(300))) for _ in range(400)]
    stored = sketches.write_customer_sketches(spark.createDataFrame(rows, "cust_id long, ts timestamp_ntz"), str(tmp_path / "sketches"))
    ranges = [(dt.date(2022, 12, 1) + dt.timedelta(a), dt.date(2022, 12, 1) + dt.timedelta(a + n)) for a, n in ((rng.randrange(330), rng.choice([0, 1, 5, 40, 200, 900])) for _ in range(60))]
    for r in sketches.customers_in_ranges(stored, spark.createDataFrame(ranges, "first_day date, last_day date").distinct()).collect():
        exact = len({c for c, t in rows if r.first_day <= t.date() <= r.last_day})
        assert abs(r.customers - exact) <= 1
    none = sketches.write_customer_sketches(spark.createDataFrame([], "cust_id long, ts timestamp_ntz"), str(tmp_path / "none"))
    assert sketches.active_customers(none).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def plain_persons(rows):
    """All pairs of accounts compared, links followed to the end."""
    clean = [(i, (n or "").strip(" ").lower(), (e or "").strip(" ").lower(), d) for i, n, e, d in rows]
    person = {i: i for i, *_ in rows}
    for (a, n, e, d), (b, m, f, g) in itertools.combinations(clean, 2):
        if (e and e == f) or (n and m and d and d == g and abs(len(n) - len(m)) <= 2 and edits(n, m) <= 2):
            old, new = max(person[a], person[b]), min(person[a], person[b])
            person = {i: new if p == old else p for i, p in person.items()}
    return {(i, p, list(person.values()).count(p)) for i, p in person.items()}


def test_persons_match_a_full_comparison(spark):
    rng = random.Random(7)
    days = [dt.date(1980, 1, 1), dt.date(1990, 5, 5), None]
    # Made-up people whose names differ by a few letters.
    rows = [(1000 - i, rng.choice(["", " "]) + "".join(rng.choice("abÉ") for _ in range(rng.randrange(0, 9))), rng.choice([None, "", f"m{rng.randrange(400)}@x", f"M{rng.randrange(400)}@X "]), rng.choice(days)) for i in range(260)]
    rows += [(i, "Anna Maria Sm" + "i" * (i % 5) + "th", None, days[1]) for i in range(1, 30)] + [(40, None, None, None), (41, "é" * 200, None, days[0]), (42, "é" * 199 + "e", None, days[0])]
    frame = spark.createDataFrame(rows, "cust_id long, name string, email string, birth_date date")
    assert {tuple(r) for r in accounts.merge_accounts(frame).collect()} == plain_persons(rows)


def test_persons_of_the_account_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.001')}/customer_accounts.parquet").select("cust_id", "name", "email", "birth_date").collect()]
    assert {tuple(r) for r in customers.merge_customer_accounts(spark, data_dir("sf0.001")).collect()} == plain_persons(rows)


def test_long_chains_reach_the_smallest_id(spark):
    nodes = spark.range(1, 301)
    edges = nodes.where("id < 200").selectExpr("id a", "id + 1 b")
    found = {r.id: r.root for r in accounts.smallest_reachable(nodes, edges).collect()}
    assert found == {i: 1 if i <= 200 else i for i in range(1, 301)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_meetings_match_sql(spark, tables):
    assert_same_rows(traces.sessions_together(spark, data_dir(tables)), data_dir(tables), traces.SESSIONS_TOGETHER_SQL)


def test_meetings_across_the_180th_meridian(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 1, [t], [179.9999], [0.0]), (2, 2, [t + dt.timedelta(seconds=10)], [-179.9999], [0.0]), (3, 1, [t], [-179.9999], [0.0]),
            (4, 4, [t + dt.timedelta(seconds=11)], [179.9999], [0.0]), (5, 5, [t], [10.0], [90.0]), (6, 6, [t], [-100.0], [90.0])]
    frame = spark.createDataFrame(rows, "id long, cust_id long, date_time array<timestamp_ntz>, longitude array<double>, latitude array<double>")
    found = {(r.session_a, r.session_b) for r in meetings.sessions_together(frame).collect()}
    assert found == {(1, 2), (2, 3), (2, 4), (5, 6)}
