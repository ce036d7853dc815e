"""KPI cards and string records for the report payload.

Cards are assembled from small results (period totals, growth, segments,
category ranking, gender ratio), each one row or a handful, with
``unionByName``; nothing here touches purchase rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import half_up_div, percent_of

# (card name, period_totals column), in report order.
PERIOD_CARDS = (
    ("transactions", "transactions"),
    ("income", "sum_amount"),
    ("price", "avg_price"),
    ("returns", "sum_returned"),
    ("churns", "sum_churn"),
)
CLIENT_CARDS = ("total_clients", "recurring_clients", "new_clients", "loyal_clients")


def _truncate(v: Column) -> Column:
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")


def _card(kpi: Column, value: Column, rate: Column) -> list:
    return [kpi.alias("kpi"), value.cast("double").alias("value"), rate.cast("double").alias("rate")]


def kpi_cards(totals: DataFrame, growth: DataFrame, segments: DataFrame,
              top_categories: DataFrame, ratio: DataFrame) -> DataFrame:
    """One row per card: kpi, value, display_value, rate, trend.

    Values are truncated toward zero except price (1 place), satisfaction
    (3 places) and the gender ratios; display_value has thousands
    separators and no padding zeros; trend follows the sign of rate.
    """
    current = totals.where(F.col("side") == "current")
    period = current.select(F.inline(F.array(*[
        F.struct(F.lit(card).alias("kpi"), F.lit(col).alias("metric"),
                 (F.round(F.col(col), 1) if card == "price" else _truncate(F.col(col))).alias("value"))
        for card, col in PERIOD_CARDS
    ])))
    period = period.join(growth.select("metric", F.col("growth_pct").alias("rate")), "metric", "left")
    period = period.select(*_card(F.col("kpi"), F.col("value"), F.col("rate")))
    clients = segments.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("kpi"), F.col(c).cast("double").alias("value"),
                 percent_of(F.col(c), F.col("total_clients")).alias("rate"))
        for c in CLIENT_CARDS
    ] + [
        F.struct(F.lit("satisfaction").alias("kpi"), F.round("mean_return_rate", 3).alias("value"),
                 F.lit(0.0).alias("rate"))
    ])))
    categories = top_categories.select(*_card(
        F.concat(F.lit("category:"), F.col("category")),
        F.col("transactions"),
        half_up_div(F.col("transactions") * 100, F.col("total")),
    ))
    ratios = ratio.select(F.inline(F.array(
        F.struct(F.lit("male_ratio").alias("kpi"), F.col("male_ratio").alias("value"),
                 F.lit(None).cast("double").alias("rate")),
        F.struct(F.lit("female_ratio").alias("kpi"), F.col("female_ratio").alias("value"),
                 F.lit(None).cast("double").alias("rate")),
    )))
    cards = period.unionByName(clients).unionByName(categories).unionByName(ratios)
    return cards.select(
        "kpi",
        "value",
        F.call_function("format_number", F.col("value"), F.lit("#,##0.###")).alias("display_value"),
        "rate",
        F.when(F.col("rate") > 0, "up").when(F.col("rate") < 0, "down").otherwise("flat").alias("trend"),
    )


def _as_strings(df: DataFrame) -> Column:
    """A JSON object of the row's values as strings, doubles to 1 place and
    never in scientific notation (except beyond 36 digits)."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            plain = F.round(c, 1).cast("decimal(38,1)").cast("string")
            c = F.when(F.abs(c) < 1e36, plain).otherwise(c.cast("string"))
        fields.append(c.cast("string").alias(f.name))
    return F.to_json(F.struct(*fields))


def report_records(sections: dict) -> DataFrame:
    """Stack named tables as (section, position, record_json) rows.

    ``sections`` maps a section name to (DataFrame, ordering columns). Each
    section is a small result (months, years, a top-N), so numbering rows
    within it is cheap.
    """
    stacked = None
    for name, (df, order) in sections.items():
        rows = df.select(
            F.lit(name).alias("section"),
            F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
            _as_strings(df).alias("record_json"),
        )
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked
