"""Keyed changes to the product catalog, as whole-table snapshots.

Parquet tables cannot be updated in place, so every change returns the next
snapshot of the catalog, to be written to a new location. Change requests
are de-duplicated by ``change_id``, their ``op`` is read trimmed and
lower-cased, and invalid ones are tagged with the first reason they fail.

Request order matters only per product id, so ordering is resolved with
grouped aggregations keyed by id (first effective delete, latest found
update) rather than by replaying requests one at a time; new ids come from a
distributed numbering of the valid inserts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbering import number_in_order
from tillroll.session import checkpoint_root, new_run_folder

PRODUCT_COLUMNS = ("id", "name", "description", "price")
MAX_NAME_LENGTH = 100
# Prices are stored as decimal(10,2): absolute values below 10^8.
PRICE_LIMIT = 100_000_000


def normalize_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id, with ``op_n`` = op trimmed and lower-cased."""
    return changes.dropDuplicates(["change_id"]).withColumn("op_n", F.lower(F.trim(F.col("op"))))


def rejection_reason(op_n: Column | None = None) -> Column:
    """The first check a normalised request fails, or NULL when it is valid."""
    op_n = F.col("op_n") if op_n is None else op_n
    price = F.col("price")
    payload = op_n.isin("insert", "update")
    return (
        F.when(~op_n.isin("insert", "update", "delete") | op_n.isNull(), "bad_op")
        .when(op_n.isin("update", "delete") & F.col("item_id").isNull(), "missing_id")
        .when(payload & F.col("name").isNull(), "missing_name")
        .when(payload & (F.char_length("name") > MAX_NAME_LENGTH), "name_too_long")
        .when(payload & F.col("description").isNull(), "missing_description")
        .when(payload & price.isNull(), "missing_price")
        .when(payload & (F.isnan(price) | (F.abs(price) == float("inf"))), "bad_price")
        .when(payload & (F.abs(F.round(price, 2)) >= PRICE_LIMIT), "price_out_of_range")
    )


def validate_product_changes(changes: DataFrame) -> DataFrame:
    """Failing requests: change_id, op as stored and the reason."""
    tagged = normalize_changes(changes).withColumn("reason", rejection_reason())
    return tagged.where(F.col("reason").isNotNull()).select("change_id", "op", "reason")


def valid_changes(changes: DataFrame) -> DataFrame:
    """Valid requests with ``price_d`` = price rounded half-up as decimal(10,2)."""
    tagged = normalize_changes(changes).withColumn("reason", rejection_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    price_d = F.when(
        F.col("op_n").isin("insert", "update"),
        F.round(F.col("price"), 2).cast("decimal(10,2)"),
    )
    return valid.withColumn("price_d", price_d)


def _catalog_hits(products: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """Catalog rows whose id is among ``ids[column]``.

    The catalog is filtered by a semi-join against the (small) requested
    ids, which adaptive execution broadcasts, so the catalog is scanned and
    never shuffled; later joins then pair two small frames.
    """
    wanted = ids.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()
    return products.join(wanted, "id", "left_semi")


def lookup_by_id(products: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per requested id: found flag and the catalog row's values."""
    wanted = ids.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
    hits = _catalog_hits(products.select(*PRODUCT_COLUMNS), wanted).withColumn("_hit", F.lit(True))
    return wanted.join(hits, "id", "left").select(
        "id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "name", "description", "price",
    )


def _high_water(products: DataFrame, floor: int | None) -> DataFrame:
    """One row: the largest id ever used (catalog max, or a stored mark)."""
    top = products.agg(F.max("id").alias("_hwm"))
    if floor is not None:
        top = top.select(F.greatest(F.coalesce(F.col("_hwm"), F.lit(floor)), F.lit(floor)).alias("_hwm"))
    return top.select(F.coalesce(F.col("_hwm"), F.lit(0)).cast("bigint").alias("_hwm"))


def numbered_inserts(valid: DataFrame, products: DataFrame, high_water: int | None = None) -> DataFrame:
    """Valid inserts with new ids: 1 + high-water mark, then consecutively in
    (requested_at, change_id) order. Any item_id on the request is ignored."""
    inserts = valid.where(F.col("op_n") == "insert")
    numbered = number_in_order(inserts, ["requested_at", "change_id"], name="_seq")
    return numbered.crossJoin(F.broadcast(_high_water(products, high_water))).withColumn(
        "new_id", F.col("_hwm") + F.col("_seq")
    ).drop("_seq", "_hwm")


def insert_products(products: DataFrame, changes: DataFrame, high_water: int | None = None) -> DataFrame:
    """Catalog plus one row per valid insert request, with new ids."""
    new_rows = numbered_inserts(valid_changes(changes), products, high_water).select(
        F.col("new_id").alias("id"), "name", "description", F.col("price_d").alias("price")
    )
    return products.select(*PRODUCT_COLUMNS).unionByName(new_rows)


def _latest_updates(valid: DataFrame) -> DataFrame:
    """Per item_id, the payload of the update latest by (requested_at, change_id)."""
    key = F.struct("requested_at", "change_id")
    return valid.where(F.col("op_n") == "update").groupBy(F.col("item_id").alias("id")).agg(
        F.max_by(F.struct("name", "description", "price_d"), key).alias("_new")
    )


def update_products(products: DataFrame, changes: DataFrame):
    """Replace name, description and price of rows named by valid updates
    (latest request per id wins). Returns (catalog, unknown-id requests)."""
    valid = valid_changes(changes)
    latest = _latest_updates(valid)
    table = products.join(latest, "id", "left").select(
        "id",
        F.when(F.col("_new").isNotNull(), F.col("_new.name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_new").isNotNull(), F.col("_new.description")).otherwise(F.col("description")).alias("description"),
        F.when(F.col("_new").isNotNull(), F.col("_new.price_d")).otherwise(F.col("price")).alias("price"),
    )
    updates = valid.where(F.col("op_n") == "update")
    known = _catalog_hits(products.select("id"), updates, "item_id")
    unknown = updates.join(known.select(F.col("id").alias("item_id")), "item_id", "left_anti").select(
        "change_id", "op", "item_id")
    return table, unknown


def delete_products(products: DataFrame, changes: DataFrame):
    """Drop rows named by valid deletes. Returns (catalog, unknown-id requests)."""
    deletes = valid_changes(changes).where(F.col("op_n") == "delete")
    table = products.join(deletes.select(F.col("item_id").alias("id")), "id", "left_anti")
    known = _catalog_hits(products.select("id"), deletes, "item_id")
    unknown = deletes.join(known.select(F.col("id").alias("item_id")), "item_id", "left_anti").select(
        "change_id", "op", "item_id")
    return table.select(*PRODUCT_COLUMNS), unknown


def judge_changes(products: DataFrame, valid: DataFrame, inserts: DataFrame) -> DataFrame:
    """Every valid request with the ``id`` it is about, and ``_found``: whether
    it took effect, that is, whether its row existed at its moment."""
    key = F.struct("requested_at", "change_id")
    events = (
        inserts.select(F.col("new_id").alias("id"), F.lit("insert").alias("kind"), "change_id", "op",
                       "requested_at", "name", "description", "price_d")
        .unionByName(
            valid.where(F.col("op_n").isin("update", "delete")).select(
                F.col("item_id").alias("id"), F.col("op_n").alias("kind"), "change_id", "op",
                "requested_at", "name", "description", "price_d")
        )
        .withColumn("_key", key)
    )
    # Only the catalog ids that the batch touches are needed: the distinct
    # touched ids (small, broadcast at run time when they are) filter the
    # catalog's id column, so the catalog is scanned rather than shuffled.
    catalog_ids = _catalog_hits(products.select("id"), events).select(
        "id", F.lit(True).alias("_in_catalog"))
    per_id = (
        events.join(catalog_ids, "id", "left")
        .groupBy("id")
        .agg(
            F.max(F.coalesce(F.col("_in_catalog"), F.lit(False))).alias("_in_catalog"),
            F.min(F.when(F.col("kind") == "insert", F.col("_key"))).alias("_created"),
        )
    )
    exists_from = F.col("_in_catalog") | (F.col("_created").isNotNull() & (F.col("_key") >= F.col("_created")))
    staged = events.join(per_id, "id").withColumn("_effective", exists_from)
    first_delete = staged.where((F.col("kind") == "delete") & F.col("_effective")).groupBy("id").agg(
        F.min("_key").alias("_deleted_at")
    )
    return staged.join(first_delete, "id", "left").withColumn(
        "_found",
        F.col("_effective") & (F.col("_deleted_at").isNull() | (F.col("_key") <= F.col("_deleted_at"))),
    )


def apply_product_changes(products: DataFrame, changes: DataFrame, high_water: int | None = None) -> dict:
    """Apply valid requests in (requested_at, change_id) order.

    Returns a dict of DataFrames: ``table`` (next snapshot), ``changed``
    (final state of every id the batch changed, with a ``deleted`` flag),
    ``quarantine``
    (invalid requests and reasons), ``not_found`` (updates and deletes whose
    row did not exist at their moment) and ``high_water`` (one row, the
    largest id assigned so far).

    Per id: a catalog row exists from the start, an inserted row from its
    insert; the first delete after that removes it for good (ids are never
    reused); updates before that delete replace the payload, the latest one
    winning. Each of these is a grouped aggregation keyed by id.

    The validated requests feed several branches, so they are checkpointed
    once (to the shared checkpoint folder) instead of being de-duplicated and
    validated again in each branch.
    """
    checkpoint_root(changes.sparkSession)
    valid = valid_changes(changes).checkpoint(eager=True)
    inserts = numbered_inserts(valid, products, high_water)
    judged = judge_changes(products, valid, inserts)
    final = judged.groupBy("id").agg(
        F.max(F.col("_deleted_at").isNotNull()).alias("_deleted"),
        F.max(F.col("_created").isNotNull()).alias("_is_new"),
        F.max_by(
            F.struct("name", "description", "price_d"),
            F.when(F.col("_found") & F.col("kind").isin("insert", "update"), F.col("_key")),
        ).alias("_new"),
    )
    kept = products.select(*PRODUCT_COLUMNS).join(final, "id", "left").where(
        ~F.coalesce(F.col("_deleted"), F.lit(False))
    ).select(
        "id",
        F.when(F.col("_new").isNotNull(), F.col("_new.name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_new").isNotNull(), F.col("_new.description")).otherwise(F.col("description")).alias("description"),
        F.when(F.col("_new").isNotNull(), F.col("_new.price_d")).otherwise(F.col("price")).alias("price"),
    )
    created = final.where(F.col("_is_new") & ~F.col("_deleted")).select(
        "id", F.col("_new.name").alias("name"), F.col("_new.description").alias("description"),
        F.col("_new.price_d").alias("price"),
    )
    not_found = judged.where(F.col("kind").isin("update", "delete") & ~F.col("_found")).select(
        "change_id", "op", F.col("id").alias("item_id"), "requested_at"
    )
    changed = final.where(F.col("_deleted") | F.col("_new").isNotNull()).select(
        "id",
        F.when(~F.col("_deleted"), F.col("_new.name")).alias("name"),
        F.when(~F.col("_deleted"), F.col("_new.description")).alias("description"),
        F.when(~F.col("_deleted"), F.col("_new.price_d")).alias("price"),
        F.col("_deleted").alias("deleted"),
    )
    quarantine = validate_product_changes(changes)
    high = _high_water(products, high_water).join(
        inserts.agg(F.max("new_id").alias("_top")), how="cross"
    ).select(F.greatest(F.col("_hwm"), F.coalesce(F.col("_top"), F.col("_hwm"))).alias("high_water"))
    return {
        "table": kept.unionByName(created),
        "changed": changed,
        "quarantine": quarantine,
        "not_found": not_found,
        "high_water": high,
    }


def product_history(products: DataFrame, changes: DataFrame, high_water: int | None = None) -> DataFrame:
    """Every version of each product and when it was valid.

    Catalog rows are version 1 of their id, applied inserts version 1 of a new
    id, and each applied update starts the next version. ``valid_to`` is when
    the next update or the delete came, NULL for current versions. Products
    that no request changed pass without a shuffle.
    """
    spark = changes.sparkSession
    checkpoint_root(spark)
    valid = valid_changes(changes).checkpoint(eager=True)
    applied = new_run_folder(spark, "applied_changes")
    judge_changes(products, valid, numbered_inserts(valid, products, high_water)).where("_found").select(
        "id", "name", "description", F.col("price_d").alias("price"), "change_id", F.col("requested_at").alias("valid_from"), "kind",
    ).write.parquet(applied)
    found = spark.read.parquet(applied)
    start = {"change_id": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp_ntz"), "kind": F.lit("catalog")}
    changed = _catalog_hits(products.select(*PRODUCT_COLUMNS), found).withColumns(start)
    steps = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("change_id"))
    history = changed.unionByName(found).withColumn("version", F.row_number().over(steps)).withColumn("valid_to", F.lead("valid_from").over(steps))
    same = products.select(*PRODUCT_COLUMNS).join(found.select("id").distinct(), "id", "left_anti").withColumns(start) \
        .withColumns({"version": F.lit(1), "valid_to": F.lit(None).cast("timestamp_ntz")})
    return history.where("kind <> 'delete'").unionByName(same).select("id", "version", "name", "description", "price", "change_id", "valid_from", "valid_to")


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The catalog as it was at ``moment`` (yyyy-MM-dd HH:mm:ss)."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*PRODUCT_COLUMNS)


def search_products(products: DataFrame, criteria: dict | None = None) -> DataFrame:
    """Rows equal to every (column, value) pair; all rows when there are none.

    Values are typed literals (price as decimal(10,2)); text compares
    exactly and a NULL column never matches. The predicates reach the scan
    (or a JDBC source) as pushed filters.
    """
    if not criteria:
        return products
    conds = []
    for column, value in criteria.items():
        literal = F.lit(value)
        if column == "price":
            literal = literal.cast("decimal(10,2)")
        conds.append(F.col(column) == literal)
    return products.where(reduce(lambda a, b: a & b, conds))


def duplicate_products(products: DataFrame) -> DataFrame:
    """Groups of rows with identical name, description and price (NULL equal
    to NULL, text compared exactly), with size and id range."""
    return (
        products.groupBy("name", "description", "price")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("copies") > 1)
    )


def product_sales(products: DataFrame, clean: DataFrame, sold: DataFrame) -> DataFrame:
    """Sales per product: every catalog product, products that are no longer in
    the catalog, and one row without an id for lines of unknown product.

    ``sold`` names the ``product_id`` of a ``purchase_id``. Sales are summed per
    product before they meet the catalog.
    """
    lines = clean.select("purchase_id", "quantity", "amount").join(sold.select("purchase_id", "product_id"), "purchase_id", "left")
    sums = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("sum_quantity"), F.sum("amount").alias("sum_amount"))
    listed = products.select("id", "name").join(sums, F.col("id") == F.col("product_id"), "full_outer")
    measures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("transactions", "sum_quantity", "sum_amount")]
    return listed.select(F.coalesce("id", "product_id").alias("product_id"), "name", F.col("id").isNotNull().alias("in_catalog"), *measures)
