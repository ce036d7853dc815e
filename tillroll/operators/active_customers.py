"""Distinct customers over any range of days, from stored sketches.

A sketch estimates the distinct customers of a block of days, and sketches of
neighbouring blocks can be merged. Blocks of 1, 2, 4, 8, ... days are stored,
so any range is made of a few of them and purchases are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Day 0 of the block numbers; earlier than any purchase.
ORIGIN = "1000-01-01"
#: Size of a sketch: 2**12 registers give a standard error of about 1.6 %.
PRECISION = 12


def _day_number(day):
    return F.date_diff(day, F.lit(ORIGIN).cast("date"))


def write_customer_sketches(clean: DataFrame, folder: str) -> DataFrame:
    """Store sketches of the customers per block of days under ``folder`` and
    return them read back: ``level`` (the block has 2**level days), ``block``
    and ``sketch``. Blocks grow until one holds all days."""
    spark = clean.sparkSession
    days = clean.where(F.col("ts").isNotNull() & F.col("cust_id").isNotNull()).groupBy(_day_number(F.to_date("ts")).alias("block")) \
        .agg(F.hll_sketch_agg("cust_id", F.lit(PRECISION)).alias("sketch"))
    days.write.parquet(f"{folder}/level=0")
    first, last = spark.read.parquet(f"{folder}/level=0").agg(F.min("block"), F.max("block")).first()
    level = 0
    while first is not None and first >> level != last >> level:
        below = spark.read.parquet(f"{folder}/level={level}")
        level += 1
        below.groupBy(F.shiftright("block", 1).alias("block")).agg(F.hll_union_agg("sketch").alias("sketch")).write.parquet(f"{folder}/level={level}")
    return read_customer_sketches(spark, folder)


def read_customer_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("block int, sketch binary, level int").parquet(folder)


def customers_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with ``customers``: the estimated number of distinct customers
    from ``first_day`` to ``last_day``. Ranges without a purchase have 0.

    Going up the levels, a block is taken at either end of the range where it
    does not fit into a block of the next level.
    """
    levels = sketches.agg(F.max("level")).first()[0]
    parts = []
    for level in range((levels or 0) + 1):
        size = 1 << level
        start, end = F.ceil(F.col("_start") / size).cast("int"), F.floor(F.col("_end") / size).cast("int")
        # Nothing larger than the largest block is stored, so that level takes all that is left.
        if level == levels:
            parts.append(F.when(start < end, F.transform(F.sequence(start, end - 1), lambda b, n=level: F.struct(F.lit(n).alias("level"), b.alias("block")))))
            continue
        parts.append(F.when((start < end) & (start % 2 == 1), F.array(F.struct(F.lit(level).alias("level"), start.alias("block")))))
        parts.append(F.when((start + start % 2 < end) & (end % 2 == 1), F.array(F.struct(F.lit(level).alias("level"), (end - 1).alias("block")))))
    none = F.array().cast("array<struct<level:int,block:int>>")
    numbered = ranges.withColumns({"_start": _day_number(F.col("first_day")), "_end": _day_number(F.col("last_day")) + 1})
    blocks = numbered.withColumn("_part", F.explode_outer(F.concat(*[F.coalesce(p, none) for p in parts]))).select(*ranges.columns, "_part.level", "_part.block")
    merged = blocks.join(sketches, ["level", "block"], "left").groupBy(*ranges.columns).agg(F.hll_union_agg("sketch").alias("_all"), F.count("sketch").alias("_n"))
    return merged.select(*ranges.columns, F.when(F.col("_n") > 0, F.hll_sketch_estimate("_all")).otherwise(F.lit(0)).cast("bigint").alias("customers"))


def active_customers(sketches: DataFrame, periods: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """For every day from the first to the last with a purchase, the distinct
    customers of the last 7, 30 and 365 days."""
    span = sketches.where("level = 0").agg(F.min("block").alias("a"), F.max("block").alias("b")).where("a is not null")
    day = F.date_add(F.lit(ORIGIN).cast("date"), F.col("_day"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("_day")).select(day.alias("last_day"), F.explode(F.array(*[F.lit(p) for p in periods])).alias("days"))
    ranges = days.select(F.date_sub("last_day", F.col("days") - 1).alias("first_day"), "last_day", "days")
    return customers_in_ranges(sketches, ranges).select(F.col("last_day").alias("day"), "days", "customers")
