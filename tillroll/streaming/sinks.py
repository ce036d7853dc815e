"""Helpers for batch-keyed folders written from ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``, replacing a
    partial write of the same batch left by an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All batch folders under ``root`` with their ``batch_id``; None when
    nothing has been written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(root)
        df.schema
        return df
    except AnalysisException as error:
        # A folder without a single finished file counts as not written yet.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
