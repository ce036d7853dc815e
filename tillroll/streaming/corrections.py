"""Sales and customer segments kept current while purchases are loaded.

Each load is reduced to what later loads need to know of it (the versions of
its purchase lines, or the sums of its customers) and stored under its own
number. The figures after a load follow from what was stored up to it, so a
load that is repeated after a stop gives the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import half_up_div
from tillroll.operators.cleaning import amount_consistent, clean_purchases, fill_missing_returns, measures_valid
from tillroll.operators.customers import CUSTOMER_KEYS, segments_of_counts
from tillroll.streaming.sinks import read_batches, write_batch

MONTHS = "year int, month int, transactions long, sum_quantity long, sum_amount long, sum_returned double"
COUNTS = "transactions long, _c long, _rate_sum decimal(38,2), _rate_n long"
MONTH_FIELDS = ["year", "month", "transactions", "sum_quantity", "sum_amount", "sum_returned"]


def _start_loads(rows: DataFrame, each_load, checkpoint: str) -> StreamingQuery:
    return rows.writeStream.foreachBatch(each_load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_totals(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """Totals after the latest load, or after the last one before load ``before``."""
    found = read_batches(spark, f"{target}/totals")
    if found is None:
        return None
    # The marks name the loads, also those after which no total is left.
    loads = read_batches(spark, f"{target}/loads")
    if before is not None:
        loads = loads.where(F.col("batch_id") < before)
    latest = loads.agg(F.max("batch_id")).first()[0]
    return None if latest is None else found.where(F.col("batch_id") == latest).drop("batch_id")


def _write_totals(totals: DataFrame, target: str, batch_id: int) -> None:
    write_batch(totals, f"{target}/totals", batch_id)
    write_batch(totals.sparkSession.range(1), f"{target}/loads", batch_id)


def _month_changes(lines: DataFrame, batch_id: int) -> DataFrame:
    """Signed changes of monthly sales by load ``batch_id``. ``lines`` are the
    versions of the purchase lines in it, from this load and all before."""
    earlier = F.col("batch_id") < batch_id
    versions = lines.groupBy("purchase_id", "load", "digest").agg(
        F.min("batch_id").alias("batch_id"), *[F.first(c).alias(c) for c in ("clean", "year", "month", "quantity", "amount", "returned")])
    line = Window.partitionBy("purchase_id")
    counts_now = F.col("load") == F.max("load").over(line)
    counted_before = earlier & (F.col("load") == F.max(F.when(earlier, F.col("load"))).over(line))
    sign = counts_now.cast("int") - F.coalesce(counted_before, F.lit(False)).cast("int")
    return versions.withColumn("sign", sign).where(F.col("clean") & (F.col("sign") != 0)).groupBy("year", "month").agg(
        F.sum("sign").alias("transactions"), *[F.sum(F.col("sign") * F.col(c)).alias(f"sum_{c}") for c in ("quantity", "amount", "returned")])


def start_corrected_sales(purchases: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep monthly sales current from a stream of purchase rows, corrections
    replacing the version of their purchase line that was loaded before.

    Of each purchase id the rows of its latest load count, exact copies once,
    and only if they are clean. Nothing is dropped for lateness.
    """
    digest = F.xxhash64(*purchases.columns)
    filled = fill_missing_returns(purchases.where(F.col("purchase_id").isNotNull() & F.col("ingested_at").isNotNull()).withColumn("digest", digest))
    rows = filled.select(
        "purchase_id", F.col("ingested_at").alias("load"), "digest", F.coalesce(measures_valid(filled) & amount_consistent(), F.lit(False)).alias("clean"),
        F.year("ts").alias("year"), F.month("ts").alias("month"), "quantity", "amount", "returned",
    )

    def each_load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{target}/lines", batch_id)
        lines = read_batches(spark, f"{target}/lines").where(F.col("batch_id") <= batch_id)
        touched = lines.where(F.col("batch_id") == batch_id).select("purchase_id")
        changes = _month_changes(lines.join(touched, "purchase_id", "left_semi"), batch_id)
        known = read_totals(spark, target, batch_id)
        moved = changes if known is None else changes.unionByName(known)
        _write_totals(moved.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in MONTH_FIELDS[2:]]).where("transactions <> 0"), target, batch_id)

    return _start_loads(rows, each_load, checkpoint)


def read_corrected_sales(spark: SparkSession, target: str) -> DataFrame:
    """Monthly sales of the rows loaded so far."""
    found = read_totals(spark, target)
    return spark.createDataFrame([], MONTHS) if found is None else found.select(*MONTH_FIELDS)


def _count_histogram(customers: DataFrame) -> DataFrame:
    """Customers per number of purchases, with the sum and number of their
    return rates. Customers with equal sums have equal rates, so a rate is
    worked out once for all of them."""
    alike = customers.groupBy("transactions", "sum_returned").agg(F.count(F.lit(1)).alias("_c"))
    rate = half_up_div(F.col("sum_returned") * 100, F.col("transactions")).cast("decimal(38,2)")
    return alike.withColumn("_rate", rate).groupBy("transactions").agg(
        F.sum("_c").alias("_c"), F.sum(F.col("_rate") * F.col("_c")).cast("decimal(38,2)").alias("_rate_sum"),
        F.coalesce(F.sum(F.when(F.col("_rate").isNotNull(), F.col("_c"))), F.lit(0)).alias("_rate_n"))


def start_customer_segments(purchases: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the number of customers per count of purchases, and their return
    rates, current from a stream of purchase rows. A customer is a distinct
    combination of id, name and age; every clean row counts."""
    rows = clean_purchases(purchases).select(*CUSTOMER_KEYS, "returned")

    def each_load(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*CUSTOMER_KEYS).agg(F.count(F.lit(1)).alias("transactions"), F.sum("returned").alias("sum_returned")),
                    f"{target}/customers", batch_id)
        customers = read_batches(batch.sparkSession, f"{target}/customers").where(F.col("batch_id") <= batch_id) \
            .groupBy(*CUSTOMER_KEYS).agg(F.sum("transactions").alias("transactions"), F.sum("sum_returned").alias("sum_returned"))
        _write_totals(_count_histogram(customers), target, batch_id)

    return _start_loads(rows, each_load, checkpoint)


def read_customer_segments(spark: SparkSession, target: str) -> DataFrame:
    """Segment counts and mean return rate after the latest load, in one row."""
    found = read_totals(spark, target)
    return segments_of_counts(spark.createDataFrame([], COUNTS) if found is None else found)
