"""Customer summaries, segments, rankings and cohorts.

Customer-level results are grouped aggregations with partial aggregation,
so a heavily used key (the shared walk-in account) is pre-aggregated inside
each task before the shuffle. Global figures (totals, means, thresholds) are
one-row aggregates broadcast back; rankings are distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import half_up_div

CUSTOMER_KEYS = ("cust_id", "name", "age")


def customer_summary(clean: DataFrame, keys=CUSTOMER_KEYS) -> DataFrame:
    """Per customer key: purchase count, first/last purchase, spend, mean
    age, returns, churn, New/Recurring and return rate (percent, 2 places)."""
    grouped = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("amount").alias("sum_amount"),
        F.avg("age").alias("avg_age"),
        F.sum("returned").alias("sum_returned"),
        F.sum("churn").alias("sum_churn"),
    )
    return grouped.select(
        *keys,
        "transactions", "first_ts", "last_ts", "sum_amount", "avg_age",
        "sum_returned", "sum_churn",
        F.when(F.col("transactions") == 1, "New").otherwise("Recurring").alias("client_type"),
        half_up_div(F.col("sum_returned") * 100, F.col("transactions")).alias("return_rate"),
    )


def _count_histogram(summary: DataFrame) -> DataFrame:
    """Customers per transaction count: one row per distinct count, so a few
    hundred rows however many customers there are."""
    return summary.groupBy("transactions").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(F.col("return_rate").cast("decimal(38,2)")).alias("_rate_sum"),
        F.count("return_rate").alias("_rate_n"),
    )


def _threshold(hist: DataFrame, k: float) -> DataFrame:
    """One row: mean + k x sample stddev of transactions over customers.

    Computed from the count histogram with exact decimal sums, so the
    variance has no cancellation error; NULL with fewer than two customers.
    """
    t = F.col("transactions").cast("decimal(38,0)")
    c = F.col("_c").cast("decimal(38,0)")
    sums = hist.agg(F.sum(c).alias("n"), F.sum(t * c).alias("s1"), F.sum(t * t * c).alias("s2"))
    n = F.col("n")
    var = (F.col("s2") - F.col("s1") * F.col("s1") / n).cast("double") / (n - 1).cast("double")
    mean = F.col("s1").cast("double") / n.cast("double")
    return sums.select(
        F.when(n >= 2, mean + F.lit(k) * F.sqrt(F.greatest(var, F.lit(0.0)))).alias("threshold")
    )


def loyal_customers(summary: DataFrame, k: float = 3.0, keys=CUSTOMER_KEYS) -> DataFrame:
    """Customers whose count is at least mean + k x stddev of all counts."""
    stats = _threshold(_count_histogram(summary), k)
    return (
        summary.crossJoin(F.broadcast(stats))
        .where(F.col("transactions") >= F.col("threshold"))
        .select(*keys, "transactions", "threshold")
    )


def customer_segments(summary: DataFrame, k: float = 3.0) -> DataFrame:
    """Counts of all, loyal, recurring and new customers and the mean
    return rate. Loyal overlaps the other two segments.

    Everything comes from the histogram of transaction counts (one row per
    distinct count). The threshold is a whole-frame window over that small
    histogram, so the plan has a single lineage and the purchase rows are
    scanned and shuffled once.
    """
    return segments_of_counts(_count_histogram(summary), k)


def segments_of_counts(hist: DataFrame, k: float = 3.0) -> DataFrame:
    """``customer_segments`` from rows of ``transactions``, the customers that
    have so many (``_c``), and the sum and number of their return rates."""
    whole = Window.partitionBy()
    t = F.col("transactions").cast("decimal(38,0)")
    c = F.col("_c").cast("decimal(38,0)")
    n = F.sum(c).over(whole)
    s1 = F.sum(t * c).over(whole)
    s2 = F.sum(t * t * c).over(whole)
    var = (s2 - s1 * s1 / n).cast("double") / (n - 1).cast("double")
    threshold = F.when(n >= 2, s1.cast("double") / n.cast("double")
                       + F.lit(k) * F.sqrt(F.greatest(var, F.lit(0.0))))
    staged = hist.withColumn("threshold", threshold)
    return staged.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("total_clients"),
        F.coalesce(F.sum(F.when(F.col("transactions") >= F.col("threshold"), F.col("_c"))), F.lit(0)).alias("loyal_clients"),
        F.coalesce(F.sum(F.when(F.col("transactions") > 1, F.col("_c"))), F.lit(0)).alias("recurring_clients"),
        F.coalesce(F.sum(F.when(F.col("transactions") == 1, F.col("_c"))), F.lit(0)).alias("new_clients"),
        F.try_divide(F.sum("_rate_sum").cast("double"), F.sum("_rate_n").cast("double")).alias("mean_return_rate"),
    )


def with_revenue_share(summary: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Add revenue_pct: each row's share of all spend, before any cut.

    The total is a one-row aggregate; when the clean rows are given it is
    summed from them directly (a scan with no shuffle) instead of from the
    customer summary.
    """
    source = summary.select(F.col("sum_amount").alias("_a")) if clean is None else clean.select(
        F.col("amount").alias("_a"))
    total = source.agg(F.sum("_a").alias("_total"))
    return (
        summary.crossJoin(F.broadcast(total))
        .withColumn("revenue_pct", half_up_div(F.col("sum_amount").cast("decimal(38,0)") * 100, F.col("_total")))
        .drop("_total")
    )


def _ranking(keys, descending: bool = True):
    if descending:
        return [F.col("transactions").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    return [F.col("transactions").asc()] + [F.col(k).desc_nulls_last() for k in keys]


def top_customers(shared: DataFrame, n: int = 5, keys=CUSTOMER_KEYS) -> DataFrame:
    """The first ``n`` customers by transaction count (not spend); ties by
    key ascending with NULL first. A distributed top-k, then numbered."""
    order = _ranking(keys)
    top = shared.orderBy(*order).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("position", *shared.columns)


def bottom_customers(shared: DataFrame, n: int = 5, keys=CUSTOMER_KEYS) -> DataFrame:
    """The last ``n`` customers of the same ranking, positioned within the
    whole ranking (total - n + 1 .. total)."""
    reverse = _ranking(keys, descending=False)
    total = shared.agg(F.count(F.lit(1)).alias("_total"))
    tail = shared.orderBy(*reverse).limit(n)
    ranked = tail.withColumn("_back", F.row_number().over(Window.orderBy(*reverse)))
    return (
        ranked.crossJoin(F.broadcast(total))
        .withColumn("position", (F.col("_total") - F.col("_back") + 1).cast("bigint"))
        .select("position", *shared.columns)
    )


def customer_first_purchase(clean: DataFrame) -> DataFrame:
    """Per (cust_id, name): purchase count and first purchase, newest first."""
    return (
        clean.groupBy("cust_id", "name")
        .agg(F.count(F.lit(1)).alias("transactions"), F.min("ts").alias("first_ts"))
        .orderBy(F.col("first_ts").desc())
    )


def purchase_frequency(clean: DataFrame) -> DataFrame:
    """Rows per (cust_id, gender), gender as stored."""
    return clean.groupBy("cust_id", "gender").agg(F.count(F.lit(1)).alias("purchases"))


def customers_with_n_purchases(frequency: DataFrame, n: int = 1) -> DataFrame:
    """(cust_id, gender) pairs with exactly ``n`` rows, with their total."""
    picked = frequency.where(F.col("purchases") == n)
    total = picked.agg(F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("total_purchases"))
    return picked.crossJoin(F.broadcast(total))


def qualified_customers(clean: DataFrame, threshold: int = 5) -> DataFrame:
    """(category, cust_id, gender) groups with at least ``threshold`` rows."""
    return (
        clean.groupBy("category", "cust_id", "gender")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .where(F.col("purchases") >= threshold)
    )


def qualified_share(qualified: DataFrame, clean: DataFrame) -> DataFrame:
    """Qualified customers per gender, and the whole-percent share of all
    customers that qualify (the ratio is rounded to 2 places first)."""
    per_gender = qualified.groupBy("gender").agg(
        F.count_distinct("cust_id").alias("qualified_customers")
    )
    total_q = qualified.agg(F.count_distinct("cust_id").alias("total_qualified"))
    all_c = clean.agg(F.count_distinct("cust_id").alias("all_customers"))
    return (
        per_gender.crossJoin(F.broadcast(total_q))
        .crossJoin(F.broadcast(all_c))
        .withColumn(
            "share_pct",
            half_up_div(F.col("total_qualified") * 100, F.col("all_customers"), 0),
        )
    )


def single_purchase_flag(clean: DataFrame) -> DataFrame:
    """Every clean row with single_purchase = 1 when its customer has exactly
    one clean row.

    Counts come from a grouped aggregation (skew-safe); only the customers
    with one row are joined back. Their row is known by its purchase id, so the
    join is on both ids, which spreads the rows of a busy customer.
    """
    singles = (
        clean.groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("purchase_id").alias("_purchase"))
        .where(F.col("_n") == 1)
        .select(F.col("cust_id").alias("_cust"), "_purchase", F.lit(1).alias("_single"))
    )
    only_row = (F.col("cust_id") == F.col("_cust")) & F.col("purchase_id").eqNullSafe(F.col("_purchase"))
    return clean.join(singles, only_row, "left").select(
        *clean.columns,
        F.coalesce(F.col("_single"), F.lit(0)).cast("int").alias("single_purchase"),
    )


def customer_yearly_cohorts(clean: DataFrame) -> DataFrame:
    """Active customers, rows and income per (first-purchase year, year).

    Rows are pre-aggregated to one row per (customer, year) before the
    cohort year is attached, so the window below sees a handful of rows per
    customer however many purchases they made.
    """
    per_year = clean.groupBy("cust_id", F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("sum_amount")
    )
    cohort = per_year.withColumn(
        "cohort_year", F.min("year").over(Window.partitionBy("cust_id"))
    )
    return cohort.groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("transactions").alias("transactions"),
        F.sum("sum_amount").alias("sum_amount"),
    )


def category_breadth(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL categories of each customer, and on every row how many
    customers have more than one and their percentage of all customers."""
    breadth = clean.groupBy("cust_id").agg(F.count_distinct("category").alias("categories"))
    totals = breadth.agg(
        F.count_if(F.col("categories") > 1).alias("multi_category_customers"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("categories") > 1), F.count(F.lit(1))).alias("multi_category_pct"),
    )
    return breadth.crossJoin(F.broadcast(totals))


def customer_table(purchases: DataFrame) -> DataFrame:
    """One row per customer with conflicting names, ages and genders settled.

    The most frequent trimmed name wins (the smallest on a tie), the more
    frequent gender, and the age of the latest purchase that has one. Rows are
    reduced per stored name, then per trimmed name, then per customer, so each
    step merges a busy customer's rows before they are shuffled.
    """
    gender = F.lower(F.trim("gender"))
    aged = F.when(F.col("age").isNotNull(), F.struct("ts", "age"))
    stored = purchases.groupBy("cust_id", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(aged).alias("aged"), F.count_if(F.col("churn") == 1).alias("churns"),
        F.count_if(gender == "female").alias("female"), F.count_if(gender == "male").alias("male"),
    )
    merged = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("aged").alias("aged"),
              *[F.sum(c).alias(c) for c in ("churns", "female", "male")]]
    trimmed = stored.groupBy("cust_id", F.nullif(F.trim("name"), F.lit("")).alias("name")).agg(
        F.sum("rows").alias("rows"), F.count(stored["name"]).alias("name_spellings"), *merged)
    best_name = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("rows")).alias("rank"), "name")))
    settled = trimmed.groupBy("cust_id").agg(
        best_name.alias("best"), F.sum("name_spellings").alias("name_spellings"), *merged)
    return settled.select(
        "cust_id", F.col("best.name").alias("name"),
        F.when(F.col("female") > F.col("male"), "Female").when(F.col("male") > F.col("female"), "Male").otherwise("unknown").alias("gender"),
        F.col("aged.age").alias("age"), (F.col("churns") > 0).cast("int").alias("churned"),
        "first_ts", "last_ts", "name_spellings",
    )
