"""Streaming catalog changes.

Requests arrive in request order across micro-batches. A streaming
``dropDuplicates`` on change_id (state kept in the checkpoint) makes a
request logged twice count once even across batches.

The catalog is kept as a base snapshot plus per-batch deltas: a batch
writes only the final state of the ids it changed (with a delete flag), and
every ``compact_every`` batches it writes a full snapshot as the new base
instead. The current catalog is the base without the changed ids plus the
latest surviving delta row of each id, so a micro-batch costs in proportion
to its changes, not to the catalog. Each batch reads the state committed by
earlier batches (their marks: id high-water mark and base), writes its own
folders and its mark last; a replayed batch sees the same earlier marks and
rewrites the same folders, so restarts neither lose nor repeat a change.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.catalog import PRODUCT_COLUMNS, apply_product_changes
from tillroll.schemas import PRODUCT_CHANGES, PRODUCTS
from tillroll.session import new_run_folder
from tillroll.streaming.sinks import read_batches, write_batch

DELTA_SCHEMA = "id bigint, name string, description string, price decimal(10,2), deleted boolean"
MARK_SCHEMA = "high_water bigint, base_batch bigint"


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change requests arriving as Parquet files in ``source``."""
    reader = spark.readStream.schema(PRODUCT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _state(spark: SparkSession, root: str, initial: DataFrame, before: int | None):
    """(catalog, high-water mark, base batch, last batch) committed by the
    batches before ``before`` (all batches when None)."""
    marks = read_batches(spark, f"{root}/marks")
    last = None
    if marks is not None:
        upto = marks if before is None else marks.where(F.col("batch_id") < before)
        last = upto.agg(F.max("batch_id").alias("b")).first().b
    if last is None:
        return initial.select(*PRODUCT_COLUMNS), None, -1, -1
    mark = marks.where(F.col("batch_id") == last).first()
    base_batch = mark.base_batch
    base = (initial.select(*PRODUCT_COLUMNS) if base_batch < 0
            else spark.read.schema(PRODUCTS).parquet(f"{root}/base/batch_id={base_batch}"))
    deltas = read_batches(spark, f"{root}/deltas")
    if deltas is None:
        return base, mark.high_water, base_batch, last
    live = deltas.where((F.col("batch_id") > base_batch) & (F.col("batch_id") <= last))
    # Stored once, since every branch of a batch reads the catalog.
    changed = new_run_folder(spark, "changed_products")
    live.groupBy("id").agg(
        F.max_by(F.struct("name", "description", "price", "deleted"), F.col("batch_id")).alias("_r")
    ).write.parquet(changed)
    latest = spark.read.parquet(changed)
    # Spark moves later joins on id into both parts of the union and then takes the
    # parts as partitioned alike, which ends once one becomes a broadcast join at
    # run time. Partitioning the union itself keeps such joins valid.
    current = base.join(latest.select("id"), "id", "left_anti").unionByName(
        latest.where(~F.col("_r.deleted")).select(
            "id", F.col("_r.name").alias("name"), F.col("_r.description").alias("description"),
            F.col("_r.price").alias("price"))
    ).repartition("id")
    return current, mark.high_water, base_batch, last


def start_catalog_changes(stream: DataFrame, initial: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Apply each micro-batch of requests to the committed catalog."""
    spark = initial.sparkSession
    unique = stream.dropDuplicates(["change_id"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        current, mark, base_batch, _ = _state(spark, root, initial, batch_id)
        out = apply_product_changes(current, batch, high_water=mark)
        writes = [(out["quarantine"], f"{root}/quarantine"), (out["not_found"], f"{root}/not_found")]
        if batch_id - base_batch >= compact_every:
            writes.append((out["table"], f"{root}/base"))
            base_batch = batch_id
        else:
            writes.append((out["changed"], f"{root}/deltas"))
        # The batch's folders are independent Spark jobs; the mark that
        # commits them is written only after all of them have finished.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            list(pool.map(lambda w: write_batch(w[0], w[1], batch_id), writes))
        write_batch(out["high_water"].select(
            F.col("high_water").cast("bigint"), F.lit(base_batch).cast("bigint").alias("base_batch")),
            f"{root}/marks", batch_id)

    builder = unique.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        builder = builder.trigger(availableNow=True)
    return builder.start()


def read_current_catalog(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    """The catalog after the last committed micro-batch."""
    return _state(spark, root, initial, None)[0]
