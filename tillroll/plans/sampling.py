"""Sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sampling as ops
from tillroll.sources.tables import read_table


def sample_purchases(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 0,
                     csv_folder: str | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` random purchase rows, repeatable by seed;
    optionally also written as headered CSV to ``csv_folder``."""
    sample = ops.sample_rows(read_table(spark, base_dir, "purchases"), n, seed)
    if csv_folder:
        from tillroll.sources.csv_files import write_purchases_csv

        write_purchases_csv(sample, csv_folder)
    return sample


def stratified_sample(spark: SparkSession, base_dir: str, customers_per_gender: int = 20,
                      ids_per_category: int = 15, seed: int = 0) -> DataFrame:
    """Up to x customers per gender, up to y purchase ids per category."""
    return ops.stratified_sample(
        read_table(spark, base_dir, "purchases"), customers_per_gender, ids_per_category, seed
    )
