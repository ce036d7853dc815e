"""Sales by calendar period, like-for-like comparison and growth.

All period results are partial-then-final aggregations keyed by calendar
parts, so the shuffle carries one row per period per task, whatever the
size of the purchase table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import half_up_div
from tillroll.operators.cleaning import clean_purchases
from tillroll.session import checkpoint_root

GRAINS = {
    "daily": ("year", "month", "day"),
    "monthly": ("year", "month"),
    "yearly": ("year",),
}

_PART = {"year": F.year, "month": F.month, "day": F.dayofmonth}

# Metrics compared year on year, in report order.
GROWTH_METRICS = (
    "transactions", "sum_cust_id", "sum_amount", "avg_price",
    "sum_quantity", "avg_age", "sum_returned", "sum_churn",
)
# Metrics that are exact sums; their growth is rounded exactly.
_EXACT_METRICS = ("transactions", "sum_cust_id", "sum_amount", "sum_quantity", "sum_churn")


def _grain_keys(grain: str):
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
    return GRAINS[grain]


def _period_start(keys) -> Column:
    month = F.col("month") if "month" in keys else F.lit(1)
    day = F.col("day") if "day" in keys else F.lit(1)
    return F.make_date(F.col("year"), month, day)


def _sums(clean: DataFrame, keys, ts: str) -> DataFrame:
    """Exact counts and sums of clean purchase rows per calendar period."""
    return clean.groupBy(*[_PART[k](F.col(ts)).alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("cust_id").cast("decimal(38,0)")).alias("sum_cust_id"),
        F.sum("amount").alias("sum_amount"),
        F.count("amount").alias("_n_amount"),
        F.sum("price").alias("_sum_price"),
        F.count("price").alias("_n_price"),
        F.sum("quantity").alias("sum_quantity"),
        F.count("quantity").alias("_n_quantity"),
        F.sum("age").alias("_sum_age"),
        F.count("age").alias("_n_age"),
        F.sum("returned").alias("sum_returned"),
        F.sum("churn").alias("sum_churn"),
    )


def _measures(sums: DataFrame, keys) -> DataFrame:
    return sums.select(
        *keys,
        _period_start(keys).alias("period_start"),
        "transactions",
        "sum_cust_id",
        "sum_amount",
        half_up_div("sum_amount", "_n_amount").alias("avg_amount"),
        half_up_div("_sum_price", "_n_price").alias("avg_price"),
        half_up_div("sum_quantity", "_n_quantity").alias("avg_quantity"),
        "sum_quantity",
        half_up_div("_sum_age", "_n_age").alias("avg_age"),
        "sum_returned",
        "sum_churn",
    )


def sales_by_period(clean: DataFrame, grain: str = "monthly", ts: str = "ts") -> DataFrame:
    """Nine sales measures per calendar period of clean purchase rows.

    Counts and sums are exact (``sum_cust_id`` as decimal(38,0) so it cannot
    overflow); averages are rounded half-up to 2 places from those sums.
    Periods without rows have no row.
    """
    keys = _grain_keys(grain)
    return _measures(_sums(clean, keys, ts), keys)


def daily_sums(clean: DataFrame, ts: str = "ts") -> DataFrame:
    """Counts and sums per day, from which :func:`roll_up` makes every grain."""
    return _sums(clean, GRAINS["daily"], ts)


def roll_up(daily: DataFrame, grain: str = "monthly") -> DataFrame:
    """:func:`sales_by_period` from the rows of :func:`daily_sums`."""
    keys = _grain_keys(grain)
    totals = [F.sum(c).alias(c) for c in daily.columns if c not in _PART]
    return _measures(daily.groupBy(*keys).agg(*totals), keys)


def period_series(clean: DataFrame, grain: str = "monthly", measures=("sum_amount",)) -> DataFrame:
    """Chart series: a label such as ``2021-Mar-01``, the period start and the
    chosen measures of :func:`sales_by_period` (income by default)."""
    sales = sales_by_period(clean, grain)
    return sales.select(
        F.date_format("period_start", "yyyy-MMM-dd").alias("period_label"),
        "period_start",
        *measures,
    )


def comparable_periods(monthly: DataFrame) -> DataFrame:
    """Months of the latest year and the same month range one year earlier.

    ``monthly`` is the output of :func:`sales_by_period` at monthly grain
    (one row per month, so tiny); the latest year and its first and last
    month are found with windows over these rows.
    """
    months = Window.partitionBy(F.lit(0))
    latest = F.when(F.col("year") == F.col("_y"), F.col("month"))
    bounded = (
        monthly.withColumn("_y", F.max("year").over(months))
        .withColumn("_m1", F.min(latest).over(months)).withColumn("_m2", F.max(latest).over(months))
    )
    current = F.col("year") == F.col("_y")
    past = (F.col("year") == F.col("_y") - 1) & F.col("month").between(F.col("_m1"), F.col("_m2"))
    columns = [c for c in monthly.columns if c != "avg_quantity"]
    return (
        bounded.where(current | past)
        .select(F.when(current, "current").otherwise("past").alias("side"), *columns)
    )


def _exact_mean(name: str) -> Column:
    """Mean of 2-place values, summed exactly as decimals and divided once,
    so the result does not depend on the order rows are added in."""
    c = F.col(name)
    return F.try_divide(F.sum(c.cast("decimal(38,2)")).cast("double"), F.count(c).cast("double"))


def period_totals(comparable: DataFrame) -> DataFrame:
    """Re-aggregate the month rows of each side; averages are unweighted
    means of the months' rounded averages."""
    return comparable.groupBy("side", "year").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("sum_cust_id").alias("sum_cust_id"),
        F.sum("sum_amount").alias("sum_amount"),
        _exact_mean("avg_price").alias("avg_price"),
        F.sum("sum_quantity").alias("sum_quantity"),
        _exact_mean("avg_age").alias("avg_age"),
        F.sum("sum_returned").alias("sum_returned"),
        F.sum("sum_churn").alias("sum_churn"),
    )


def growth_pct(current: Column, past: Column, exact: bool) -> Column:
    """``100 * (current - past) / past`` rounded half-up to 2 places.

    NULL when past is NULL or 0. Exact sums are rounded with decimal
    arithmetic; averages (already doubles) with Spark's half-up round.
    """
    if exact:
        value = half_up_div((current - past) * 100, past)
    else:
        value = F.round(F.try_divide((current - past) * 100.0, past), 2)
    return F.when(past.isNull() | (past == 0), F.lit(None).cast("double")).otherwise(value)


def sales_growth(totals: DataFrame) -> DataFrame:
    """One row per metric: current and past totals and their growth."""
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    sides = totals.agg(of("current", "year").alias("year"), *[
        of(side, m).alias(f"{side}_{m}") for side in ("current", "past") for m in GROWTH_METRICS
    ]).where(F.col("year").isNotNull())
    joined = sides.select("year", F.inline(F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            *[F.col(f"{side}_{m}").cast("decimal(38,6)").alias(f"{short}_exact") for side, short in (("current", "cur"), ("past", "past"))],
            *[F.col(f"{side}_{m}").cast("double").alias(f"{side}_value") for side in ("current", "past")],
        )
        for m in GROWTH_METRICS
    ])))
    exact = F.col("metric").isin(*_EXACT_METRICS)
    return joined.select(
        "year",
        "metric",
        "current_value",
        "past_value",
        F.when(exact, growth_pct(F.col("cur_exact"), F.col("past_exact"), True))
        .otherwise(growth_pct(F.col("current_value"), F.col("past_value"), False))
        .alias("growth_pct"),
    )


def sales_by_category_month(clean: DataFrame) -> DataFrame:
    """Monthly transactions, income, units and returns per category."""
    return clean.groupBy(
        "category", F.year("ts").alias("year"), F.month("ts").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("sum_amount"),
        F.sum("quantity").alias("sum_quantity"),
        F.sum("returned").alias("sum_returned"),
    )


def category_growth(clean: DataFrame) -> DataFrame:
    """Income growth per category over the comparable current/past periods.

    The clean rows are first reduced to one row per (category, year, month),
    which are checkpointed: the bounds (latest year, its first and last month)
    and the two sums per category come from that small table.
    """
    checkpoint_root(clean.sparkSession)
    cat_month = clean.groupBy(
        "category", F.year("ts").alias("year"), F.month("ts").alias("month")
    ).agg(F.sum("amount").alias("amount")).checkpoint()
    latest = cat_month.agg(F.max("year").alias("_y"))
    bounds = (
        cat_month.join(F.broadcast(latest), F.col("year") == F.col("_y"))
        .groupBy("_y")
        .agg(F.min("month").alias("_m1"), F.max("month").alias("_m2"))
    )
    is_current = F.col("year") == F.col("_y")
    is_past = (F.col("year") == F.col("_y") - 1) & F.col("month").between(F.col("_m1"), F.col("_m2"))
    sums = (
        cat_month.crossJoin(F.broadcast(bounds))
        .where(is_current | is_past)
        .groupBy("category")
        .agg(
            F.sum(F.when(is_current, F.col("amount")).otherwise(F.lit(0))).alias("current_amount"),
            F.sum(F.when(is_past, F.col("amount")).otherwise(F.lit(0))).alias("past_amount"),
        )
    )
    return sums.select(
        "category",
        "current_amount",
        "past_amount",
        growth_pct(F.col("current_amount").cast("decimal(38,0)"), F.col("past_amount").cast("decimal(38,0)"), True).alias("growth_pct"),
    )


def sales_restatement(purchases: DataFrame) -> DataFrame:
    """How each month's sales changed after the month closed.

    A month closes at the first instant of the next one. Four rows per month:
    ``closed`` (sales as known at the close), ``final`` (as known today),
    ``late`` (purchases of which nothing was loaded at the close) and
    ``corrected`` (the rest of the difference), so that closed + late +
    corrected = final.

    At any time a purchase id counts with its latest load before that time. A
    row is therefore part of what was known at a close if it was loaded before
    it and the next load of its id was not. The loads of an id are ranked in
    one window, so the table is shuffled once and no view is built per month.
    """
    kept = ["purchase_id", "ingested_at", "ts", "price", "quantity", "amount", "returned", "churn"]
    # The other columns only tell exact repeats from different rows.
    rest = F.xxhash64(*[c for c in purchases.columns if c not in kept]).alias("_rest")
    rows = purchases.where(F.col("purchase_id").isNotNull() & F.col("ingested_at").isNotNull()).select(*kept, rest).dropDuplicates()
    loads = Window.partitionBy("purchase_id").orderBy("ingested_at")
    ranked = rows.withColumn("_first", F.first("ingested_at").over(loads)).withColumn("_load", F.dense_rank().over(loads))
    after = Window.partitionBy("purchase_id").orderBy("_load").rangeBetween(1, 1)
    clean = clean_purchases(ranked.withColumn("_next", F.min("ingested_at").over(after)))

    close = F.add_months(F.trunc("ts", "month"), 1).cast("timestamp_ntz")
    views = {
        "closed": (F.col("ingested_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close)),
        "final": F.col("_next").isNull(),
        "late": F.col("_next").isNull() & (F.col("_first") >= close),
    }
    sums = []
    for part, counts in views.items():
        sums += [
            F.count_if(counts).alias(f"{part}_transactions"),
            F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0)).alias(f"{part}_sum_amount"),
            F.coalesce(F.sum(F.when(counts, F.col("returned"))), F.lit(0.0)).alias(f"{part}_sum_returned"),
        ]
    months = clean.where(views["closed"] | views["final"]).groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(*sums)
    measures = ("transactions", "sum_amount", "sum_returned")
    parts = [F.struct(F.lit(part).alias("part"), *[F.col(f"{part}_{m}").alias(m) for m in measures]) for part in views]
    changed = [(F.col(f"final_{m}") - F.col(f"closed_{m}") - F.col(f"late_{m}")).alias(m) for m in measures]
    return months.select("year", "month", F.inline(F.array(*parts, F.struct(F.lit("corrected").alias("part"), *changed))))
