"""Benchmark questions leaked into documents, also with changed parameters.

Text is reduced to a template: numbers, names and units become typed
placeholders, other words are lower-cased. Windows of template words are
joined by hash with those of the benchmark. Where enough of an item's windows
appear in one place of a document, the values behind the placeholders are
compared: a question with other parameters uses one new value for each old one
throughout, which chance matches do not.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import join_measured, written
from tillroll.sources.tables import read_table

#: Placeholders are letters that ordinary text does not use: click consonants.
NUMBER, NAME, UNIT = "ǀ", "ǁ", "ǂ"
UNITS = (
    "mm", "cm", "km", "mg", "kg", "ml", "lb", "lbs", "oz", "ft", "mph", "kmh", "hz", "khz", "mhz", "kw", "kwh",
    "meter", "meters", "metre", "metres", "kilometer", "kilometers", "kilometre", "kilometres", "mile", "miles",
    "inch", "inches", "foot", "feet", "yard", "yards", "gram", "grams", "kilogram", "kilograms", "pound", "pounds",
    "ounce", "ounces", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute",
    "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "dollar",
    "dollars", "euro", "euros", "cent", "cents", "percent", "degrees",
)
WORD = r"\d+(?:[.,:]\d+)*|\p{L}+"


def template_words(text: Column) -> Column:
    """Template of a text as an array of words. A name is a capitalised word
    that does not begin a sentence. There is one entry for each match of
    ``WORD`` in the text."""
    slots = F.regexp_replace(F.coalesce(text, F.lit("")), r"\d+(?:[.,:]\d+)*", f" {NUMBER} ")
    slots = F.regexp_replace(slots, rf"(?<=[\p{{Ll}}{NUMBER},;:] {{1,2}})\p{{Lu}}\p{{Ll}}+(?!\p{{L}})", NAME)
    slots = F.regexp_replace(F.lower(slots), rf"(?<!\p{{L}})(?:{'|'.join(UNITS)})(?!\p{{L}})", UNIT)
    return F.filter(F.split(slots, r"[^\p{L}]+"), lambda w: w != "")


def _windows(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` words; a shorter text is one window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(size)))))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = 5, min_coverage: float = 0.5, min_consistency: float = 0.8,
) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    The shift of a window is its distance between document and item. Windows of
    one shift, and those whose shifts differ by less than the item's length, as
    after words put in between, are an alignment. Each pair is judged by its best
    one that passes both limits. Returns ``id_col``, ``item_col``, ``coverage``
    (share of the item's windows found), ``slots`` (distinct placeholder values
    of the item that were compared) and ``consistency`` (share of them that stand
    for one value in the document; 1 without slots). An item shorter than the window
    only matches a document with the same whole template. Rows without an id
    or without a word match nothing; repeated rows and items give one pair.
    """
    items = written(benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text"),
        template_words(F.col(item_text_col)).alias("item_template"),
    ).dropDuplicates(["item"]), "benchmark_templates")
    asked = written(items.select(
        "item", F.size("item_template").alias("item_words"), F.posexplode(_windows(F.col("item_template"), window)).alias("item_at", "window"),
    ), "benchmark_windows")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = texts.select("id", template_words(F.col("text")).alias("template")) \
        .select("id", F.posexplode(_windows(F.col("template"), window)).alias("at", "window"))
    found = written(join_measured(held, written(asked.select("window").distinct(), "benchmark_vocabulary"), "window"), "benchmark_found")

    # Tables of numbers hold the same window very often. Whether a document has
    # enough of an item's windows is told from distinct ones, before places are paired.
    total = F.greatest(F.first("item_words") - window + 1, F.lit(1))
    shares = asked.groupBy("item", "window").agg(F.count(F.lit(1)).alias("places"), F.first("item_words").alias("item_words"))
    likely = written(
        found.select("id", "window").distinct().join(shares, "window").groupBy("id", "item")
        .agg((F.sum("places") / total).alias("held")).where(F.col("held") >= min_coverage).select("id", "item"), "benchmark_likely")
    hits = written(found.join(likely.join(asked, "item"), ["id", "window"]).drop("window"), "benchmark_hits")

    # Stretches of shifts overlap by half, so that one of them holds any
    # alignment; each shift also counts alone.
    shift = F.col("at") - F.col("item_at")
    stretch = F.floor(shift / F.greatest("item_words", F.lit(window)))
    kinds = F.array(*[F.struct(F.lit(wide).alias("wide"), place.cast("long").alias("place")) for wide, place in (
        (False, shift), (True, stretch), (True, stretch - 1))])
    aligned = hits.select("id", "item", "item_words", "item_at", "at", shift.alias("shift"), F.explode(kinds).alias("alignment"))
    covered = aligned.groupBy("id", "item", "alignment", "item_at").agg(F.first("item_words").alias("item_words")) \
        .groupBy("id", "item", "alignment").agg((F.count(F.lit(1)) / total).alias("coverage")).where(F.col("coverage") >= min_coverage)
    covered = written(covered, "benchmark_candidates")

    # The words behind the placeholders, for the candidate documents alone.
    suspects = written(covered.select("id").distinct(), "benchmark_suspects")
    words = lambda text: F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"), F.lit(1))
    doc_words = join_measured(texts, suspects, "id").select("id", words(F.col("text")).alias("doc_words"))
    item_words = items.select("item", "item_template", words(F.col("item_text")).alias("item_words"))
    part = lambda name, at: F.slice(name, F.col(at) + 1, F.lit(window))
    candidates = aligned.drop("item_words").join(covered.drop("coverage"), ["id", "item", "alignment"])
    compared = written(
        candidates.select("id", "item", "item_at", "at", "shift").distinct().join(item_words, "item").join(doc_words, "id")
        .select("id", "item", "item_at", "shift", F.filter(F.arrays_zip(
            part("item_template", "item_at").alias("kind"), part("item_words", "item_at").alias("asked"), part("doc_words", "at").alias("found"),
        ), lambda slot: slot["kind"].isin(NUMBER, NAME, UNIT)).alias("slots")), "benchmark_slots")

    # Text that repeats itself matches at several shifts. Each of the item's
    # windows counts at the shift that fits most of the item.
    same = (F.min("slot.found") == F.max("slot.found")).cast("int")
    fits = compared.groupBy("id", "item", "shift").agg(F.count_distinct("item_at").alias("windows")).join(
        compared.select("id", "item", "shift", F.explode("slots").alias("slot")).groupBy("id", "item", "shift", "slot.asked")
        .agg(same.alias("same")).groupBy("id", "item", "shift").agg(F.avg("same").alias("same")), ["id", "item", "shift"], "left",
    ).select("id", "item", "shift", (F.col("windows") * F.coalesce("same", F.lit(1.0))).alias("fit"))
    chosen = candidates.select("id", "item", "alignment", "item_at", "shift").join(fits, ["id", "item", "shift"]) \
        .groupBy("id", "item", "alignment", "item_at").agg(F.max_by("shift", F.struct("fit", "shift")).alias("shift"))
    slots = (
        chosen.join(compared, ["id", "item", "item_at", "shift"])
        .select("id", "item", "alignment", "shift", F.explode("slots").alias("slot"))
        .groupBy("id", "item", "alignment", "shift", "slot.asked").agg(same.alias("same"))
        .groupBy("id", "item", "alignment").agg(F.count_distinct("asked").alias("slots"), F.avg("same").alias("consistency"))
    )
    best = F.max(F.struct("coverage", "consistency", "slots")).alias("best")
    return covered.join(slots, ["id", "item", "alignment"], "left") \
        .select("id", "item", "coverage", F.coalesce("slots", F.lit(0)).alias("slots"), F.coalesce("consistency", F.lit(1.0)).alias("consistency")) \
        .where(F.col("consistency") >= min_consistency).groupBy("id", "item").agg(best) \
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.coverage", "best.slots", "best.consistency")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or with other names,
    numbers or units."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
