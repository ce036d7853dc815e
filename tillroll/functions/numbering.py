"""Gap-free sequence numbers in a global order, computed in parallel.

A global ``row_number()`` without a partition runs in one task. Instead the
rows are range-partitioned and sorted on the order key, every partition
counts its rows, and each row's number is its partition's offset (the sum of
the counts of earlier partitions, a table with one row per partition) plus
its place inside the partition. The sorted frame is checkpointed to the
shared checkpoint folder first, so the counts and the numbering read the
same materialised partitions, and a retried task cannot see other range
boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def number_in_order(df: DataFrame, order_cols, name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_cols`` order.

    ``order_cols`` should identify rows uniquely, otherwise tied rows are
    numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper bits.
    local = F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_pid", "_local", "_offset")
    )
