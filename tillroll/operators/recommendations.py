"""Product categories that each customer is likeliest to buy next.

The chance of a category is the share of the customer's own purchases that
fell into it, recent ones counting more, mixed with its share among all
purchases. How fast old purchases fade and how much the general taste counts
is learned: every setting predicts the last months before the cutoff from what
came before them, and the one that is right most often is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days after which a purchase counts half, and purchases that the general taste is worth.
HALF_LIVES = (90, 365, 1460)
PRIORS = (0.5, 2.0, 8.0)


def _faded(moment: Column, half_life: int) -> Column:
    days = F.timestamp_diff("MINUTE", F.col("ts"), moment) / 1440
    return F.sum(F.when(F.col("ts") < moment, F.pow(F.lit(0.5), days / half_life)))


def _shares(history: DataFrame) -> DataFrame:
    """Every category with its share of all rows."""
    sizes = history.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.crossJoin(F.broadcast(sizes.agg(F.sum("_n").alias("_all")))).select("category", (F.col("_n") / F.col("_all")).alias("share"))


def learn_settings(history: DataFrame, cutoff: str, trial_days: int = 180) -> tuple[int, float]:
    """The half-life and prior that would have hit most purchases of the last
    ``trial_days`` days before ``cutoff`` with a single guess per customer.

    All settings are tried in one aggregation: a customer's purchases of the
    trial period are summed for the category that each setting puts first.
    """
    start = F.lit(cutoff).cast("timestamp_ntz") - F.make_dt_interval(F.lit(trial_days))
    shares = _shares(history.where(F.col("ts") < start))
    # The most popular category is a candidate for everyone, bought before or not.
    favourite = shares.orderBy(F.desc("share"), "category").limit(1).select("category")
    bought = history.groupBy("cust_id", "category").agg(
        F.count_if(F.col("ts") >= start).alias("_trial"), *[F.coalesce(_faded(start, h), F.lit(0.0)).alias(f"_w{h}") for h in HALF_LIVES])
    blank = [F.lit(0).cast("bigint").alias("_trial"), *[F.lit(0.0).alias(f"_w{h}") for h in HALF_LIVES]]
    everyone = bought.select("cust_id").distinct().crossJoin(F.broadcast(favourite)).select("cust_id", "category", *blank)
    candidates = bought.unionByName(everyone).groupBy("cust_id", "category").agg(*[F.sum(c).alias(c) for c in bought.columns[2:]])
    scored = candidates.join(F.broadcast(shares), "category", "left").fillna(0.0, ["share"])
    settings = [(h, p) for h in HALF_LIVES for p in PRIORS]
    first = [F.max_by("_trial", F.struct(F.col(f"_w{h}") + p * F.col("share"), "category")).alias(f"_hit{i}") for i, (h, p) in enumerate(settings)]
    known = scored.groupBy("cust_id").agg(F.max(f"_w{HALF_LIVES[-1]}").alias("_known"), *first).where("_known > 0")
    hits = known.agg(*[F.sum(f"_hit{i}") for i in range(len(settings))]).first()
    return settings[max(range(len(settings)), key=lambda i: (hits[i] or 0, -i))]


def recommend_categories(clean: DataFrame, cutoff: str = "2024-01-01 00:00:00", n: int = 3, settings: tuple[int, float] | None = None) -> DataFrame:
    """``n`` categories for every customer with a purchase before ``cutoff``,
    rank 1 being the likeliest, with the estimated chance as ``score``.

    Only rows before the cutoff are used, rows without a category are left out.
    Beside their own categories customers are offered the ``n`` most popular
    ones; no other category could rank among the first ``n``.
    """
    history = clean.where((F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("category").isNotNull()).select("cust_id", "ts", "category")
    half_life, prior = settings or learn_settings(history, cutoff)
    shares = _shares(history)
    own = history.groupBy("cust_id", "category").agg(_faded(F.lit(cutoff).cast("timestamp_ntz"), half_life).alias("_w"))
    popular = shares.orderBy(F.desc("share"), "category").limit(n).select("category")
    offered = own.select("cust_id").distinct().crossJoin(F.broadcast(popular)).withColumn("_w", F.lit(0.0))
    weights = own.unionByName(offered.select("cust_id", "category", "_w")).groupBy("cust_id", "category").agg(F.sum("_w").alias("_w"))
    chance = (F.col("_w") + prior * F.col("share")) / (F.sum("_w").over(Window.partitionBy("cust_id")) + prior)
    scored = weights.join(shares, "category").withColumn("score", F.round(chance, 9))
    best = Window.partitionBy("cust_id").orderBy(F.desc("score"), "category")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("cust_id", "rank", "category", "score")
