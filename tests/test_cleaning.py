import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, data_dir
from tillroll.operators import cleaning as ops
from tillroll.plans import cleaning

CASES = [
    ("fill_missing_returns", cleaning.FILL_MISSING_RETURNS_SQL),
    ("drop_negative_rows", cleaning.DROP_NEGATIVE_ROWS_SQL),
    ("drop_inconsistent_amounts", cleaning.DROP_INCONSISTENT_AMOUNTS_SQL),
    ("prepare_purchases", cleaning.PREPARE_PURCHASES_SQL),
    ("cleaning_audit", cleaning.CLEANING_AUDIT_SQL),
    ("missing_rows", cleaning.MISSING_ROWS_SQL),
    ("deduplicate_purchases", cleaning.DEDUPLICATE_PURCHASES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same_rows(getattr(cleaning, name)(spark, base), base, sql)


def _hand_rows(spark):
    # Small hand-made purchases covering NULL, NaN, negative and wrong amounts.
    rows = [
        (1, 1, "A", 30, "Female", "2022-01-10 10:00:00", "Books", 10, 2, 20, 0.0, 0),
        (2, 1, "A", 30, "Female", "2022-02-10 10:00:00", "Home", 30, 1, 30, 1.0, 0),
        (3, 2, "B", 40, "Male", "2022-03-10 10:00:00", "Books", 50, 2, 100, 0.0, 1),
        (4, 1, "A", 30, "Female", "2023-01-05 10:00:00", "Books", 10, 1, 10, None, 0),
        (5, 2, "B", 40, "Male", "2023-01-20 10:00:00", "Books", 20, 1, 20, float("nan"), 1),
        (6, 3, "C", 50, "Female", "2023-02-01 10:00:00", "Home", 45, 1, 45, 1.0, 0),
        (7, 4, "D", 20, "Male", "2023-02-02 10:00:00", "Home", 10, -1, 10, 0.0, 0),
        (8, 4, "D", 20, "Male", "2023-02-03 10:00:00", "Home", 10, 2, 25, 0.0, 0),
        (9, 4, "D", 20, "Male", "2023-02-04 10:00:00", "Home", None, 1, 10, 0.0, 0),
    ]
    schema = ("purchase_id long, cust_id long, name string, age long, gender string, ts string, "
              "category string, price long, quantity long, amount long, returned double, churn long")
    return spark.createDataFrame(rows, schema).withColumn("ts", F.to_timestamp_ntz("ts"))


def test_hand_case(spark):
    df = _hand_rows(spark)
    clean = ops.clean_purchases(df)
    assert sorted(r.purchase_id for r in clean.collect()) == [1, 2, 3, 4, 5, 6]
    audit = {r.rule: r for r in ops.cleaning_audit(df).collect()}
    assert audit["non_negative"].rows_invalid == 1
    assert audit["non_negative"].rows_missing == 1
    assert audit["consistent_amount"].rows_invalid == 1
    assert audit["consistent_amount"].rows_out == 6


def test_idempotent_and_partition_independent(spark):
    df = _hand_rows(spark)
    once = ops.clean_purchases(df)
    twice = ops.clean_purchases(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    spread = ops.clean_purchases(df.repartition(5))
    assert sorted(once.collect()) == sorted(spread.collect())


def test_kept_plus_dropped_is_input(spark):
    base = data_dir("odd")
    purchases = spark.read.parquet(f"{base}/purchases.parquet")
    audit = {r.rule: r for r in ops.cleaning_audit(purchases).collect()}
    kept = ops.clean_purchases(purchases).count()
    assert audit["consistent_amount"].rows_out == kept
    first = audit["non_negative"]
    assert first.rows_in == purchases.count()
    assert first.rows_out + first.rows_invalid + first.rows_missing == first.rows_in


def test_dedup_is_idempotent(spark):
    base = data_dir("odd")
    purchases = spark.read.parquet(f"{base}/purchases.parquet")
    once = ops.deduplicate_purchases(purchases)
    twice = ops.deduplicate_purchases(once)
    assert once.count() == twice.count()
    assert (once.select("purchase_id").distinct().count()
            == purchases.select("purchase_id").distinct().count())


def test_observed_audit_equals_aggregate(spark):
    from tillroll.plans.cleaning import run_prepare_purchases

    base = data_dir("odd")
    purchases = spark.read.parquet(f"{base}/purchases.parquet")
    run = run_prepare_purchases(spark, purchases)
    assert sorted(run["audit"].collect()) == sorted(ops.cleaning_audit(purchases).collect())
    assert run["clean"].count() == ops.clean_purchases(purchases).count()
