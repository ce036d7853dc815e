from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcompare import data_dir
from tillroll.operators.catalog import apply_product_changes
from tillroll.operators.cleaning import clean_purchases
from tillroll.operators.periods import sales_by_period
from tillroll.streaming import catalog as cat_stream
from tillroll.streaming import purchases as pur_stream


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _feed(df, order, parts, source):
    """Append ``df`` to ``source`` as ``parts`` files in ``order`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(source)
        yield i


def test_catalog_stream_with_restart(spark, tmp_path):
    base = data_dir("odd")
    products = spark.read.parquet(f"{base}/products.parquet")
    changes = spark.read.parquet(f"{base}/product_changes.parquet")
    root, source, ckpt = str(tmp_path / "cat"), str(tmp_path / "src"), str(tmp_path / "ckpt")
    for i in _feed(changes, ["requested_at", "change_id"], 4, source):
        if i in (2, 4):
            stream = cat_stream.change_stream(spark, source, max_files_per_trigger=1)
            q = cat_stream.start_catalog_changes(stream, products, root, ckpt, compact_every=2)
            q.awaitTermination()
    _same(cat_stream.read_current_catalog(spark, root, products),
          apply_product_changes(products, changes)["table"])


def test_current_catalog_is_partitioned_after_its_parts_are_united(spark, tmp_path):
    """Otherwise joins on id fail once one of the parts is joined by broadcast."""
    changed = spark.sql("SELECT 1L AS id, 'new' AS name, 'changed' AS description, CAST(2 AS DECIMAL(10,2)) AS price, false AS deleted")
    changed.write.parquet(str(tmp_path / "deltas" / "batch_id=0"))
    spark.sql("SELECT 3L AS high_water, -1L AS base_batch").write.parquet(str(tmp_path / "marks" / "batch_id=0"))
    products = spark.range(1, 4).selectExpr("id", "'old' AS name", "'kept' AS description", "CAST(1 AS DECIMAL(10,2)) AS price")
    current = cat_stream.read_current_catalog(spark, str(tmp_path), products)
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("RepartitionByExpression [id") and "Union" in plan
    assert sorted((r.id, r.name) for r in current.collect()) == [(1, "new"), (2, "old"), (3, "old")]


def test_monthly_stream_with_restart(spark, tmp_path):
    base = data_dir("odd")
    purchases = spark.read.parquet(f"{base}/purchases.parquet")
    target, source, ckpt = str(tmp_path / "sales"), str(tmp_path / "src"), str(tmp_path / "ckpt")
    for i in _feed(purchases, ["ingested_at", "purchase_id"], 3, source):
        if i in (1, 3):
            stream = pur_stream.purchase_stream(spark, source, max_files_per_trigger=1)
            pur_stream.start_period_sales(stream, "monthly", target, ckpt).awaitTermination()
    want = sales_by_period(clean_purchases(purchases), "monthly")
    _same(pur_stream.read_period_sales(spark, "monthly", target).select(*want.columns), want)
