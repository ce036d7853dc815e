"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_run_folder

PAIRS_PER_TASK = 1_000_000


def products_bought_together(
    clean: DataFrame, sold: DataFrame, n: int = 5, min_shared: int = 5, shared_accounts: tuple[int, ...] = (1000,),
) -> DataFrame:
    """The ``n`` companions of each product that its buyers favour most.

    ``sold`` names the ``product_id`` of a ``purchase_id``. A companion's rank
    follows the share of its buyers who also bought the product; at least
    ``min_shared`` customers must have bought both. ``lift`` compares them with
    the number expected if customers chose both independently. Accounts that
    many people use say nothing about one person's taste and are left out.

    A product with fewer than ``min_shared`` buyers can't have a companion, so
    it is dropped before products are paired. Each pair is counted once, where
    its product with fewer buyers is: a basket is sent there as one list of the
    products to pair it with, so pairs are made and counted without being moved.
    """
    spark = clean.sparkSession
    folder = new_run_folder(spark, "baskets")
    clean.where(F.col("cust_id").isNotNull() & ~F.col("cust_id").isin(*shared_accounts)).select("purchase_id", "cust_id") \
        .join(sold.where("product_id is not null").select("purchase_id", "product_id"), "purchase_id") \
        .select("cust_id", "product_id").distinct().write.parquet(folder)
    bought = spark.read.parquet(folder)

    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= min_shared)
    baskets = bought.join(buyers, "product_id").groupBy("cust_id").agg(F.sort_array(F.collect_list(F.struct("buyers", "product_id"))).alias("basket")) \
        .select(F.col("basket.product_id").alias("basket"))
    sent = baskets.select("basket", F.posexplode("basket").alias("at", "a")).where(F.col("at") + 1 < F.size("basket")) \
        .select("a", F.slice("basket", F.col("at") + 2, F.size("basket")).alias("others"))
    # A list is short for the pairs it makes, so the tasks are set by the pairs.
    size = F.col("count").cast("double")
    most = bought.groupBy("cust_id").count().agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    pairs = sent.repartition(1 + int(most // PAIRS_PER_TASK), "a").select("a", F.explode("others").alias("b")) \
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= min_shared)
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "shared"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"), "shared"),
    )).alias("pair")).select("pair.*")

    companions = buyers.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("companion_buyers"))
    favoured = Window.partitionBy("product_id").orderBy(F.desc(F.col("shared") / F.col("companion_buyers")), F.desc("shared"), "companion_id")
    best = both_ways.join(companions, "companion_id").withColumn("rank", F.row_number().over(favoured)).where(F.col("rank") <= n)
    customers = bought.agg(F.count_distinct("cust_id").cast("double").alias("customers"))
    expected = F.col("buyers").cast("double") * F.col("companion_buyers")
    return best.join(buyers, "product_id").crossJoin(F.broadcast(customers)).select(
        "product_id", "rank", "companion_id", "shared", (F.col("shared") * F.col("customers") / expected).alias("lift"))
