"""Streaming purchase cleaning and period sales.

The purchase stream is any Structured Streaming source of purchase rows (a
folder of Parquet files in production). Cleaning is stateless, so clean
rows are appended per micro-batch; period sales keep running sums and
counts per period in the state store with no watermark, because a row that
arrives months late must still update its own period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import clean_and_observe, clean_purchases, observed_audit
from tillroll.operators.periods import GRAINS, sales_by_period
from tillroll.schemas import PURCHASES
from tillroll.streaming.sinks import read_batches, write_batch


def purchase_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase rows arriving as Parquet files in ``source``."""
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_builder, available_now: bool) -> StreamingQuery:
    if available_now:
        query_builder = query_builder.trigger(availableNow=True)
    return query_builder.start()


def start_clean_purchases(stream: DataFrame, target: str, audit: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append the clean rows of each micro-batch to ``target`` and the
    batch's per-rule drop counts to ``audit``. The counts are taken while the
    rows are written, so each batch is read once."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        clean, observation = clean_and_observe(batch)
        write_batch(clean, target, batch_id)
        write_batch(observed_audit(batch.sparkSession, observation), audit, batch_id)

    builder = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(builder, available_now)


def read_clean_target(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows appended so far, with the purchase columns."""
    df = read_batches(spark, target)
    if df is None:
        return spark.createDataFrame([], PURCHASES)
    return df.select(*PURCHASES.fieldNames())


def start_period_sales(stream: DataFrame, grain: str, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain period sales of clean rows; each micro-batch writes the rows
    of the periods it changed to ``target`` (update output mode)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
    sales = sales_by_period(clean_purchases(stream), grain)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    builder = (
        sales.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _run(builder, available_now)


def read_period_sales(spark: SparkSession, grain: str, target: str) -> DataFrame:
    """Current period sales: for each period, its row from the latest batch
    that updated it."""
    df = read_batches(spark, target)
    keys = list(GRAINS[grain])
    if df is None:
        raise FileNotFoundError(f"no period sales written under {target}")
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (
        df.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .drop("_rn", "batch_id")
    )
