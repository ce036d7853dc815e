"""Product catalog jobs: validation, lookups, keyed changes, search and
duplicate detection. Jobs that change the catalog write the next snapshot
(and their reports) to a new run folder and return the snapshot read back,
never writing over the table they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.operators import catalog as ops
from tillroll.operators.cleaning import clean_purchases
from tillroll.plans.sqltext import CLEAN_CTE
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "products"), read_table(spark, base_dir, "product_changes")


def validate_product_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that cannot be applied, with the first reason; they are
    written to a quarantine folder and returned read back."""
    _, changes = _inputs(spark, base_dir)
    folder = new_run_folder(spark, "validate_product_changes")
    ops.validate_product_changes(changes).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


# Requests de-duplicated by change_id with op trimmed and lower-cased.
_NORMALIZED_CTE = """
n AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(trim(op)) AS op_n, row_number() OVER (PARTITION BY change_id) AS rn
    FROM product_changes) WHERE rn = 1
),
tagged AS (
  SELECT *, CASE
    WHEN op_n IS NULL OR op_n NOT IN ('insert', 'update', 'delete') THEN 'bad_op'
    WHEN op_n IN ('update', 'delete') AND item_id IS NULL THEN 'missing_id'
    WHEN op_n IN ('insert', 'update') AND name IS NULL THEN 'missing_name'
    WHEN op_n IN ('insert', 'update') AND length(name) > 100 THEN 'name_too_long'
    WHEN op_n IN ('insert', 'update') AND description IS NULL THEN 'missing_description'
    WHEN op_n IN ('insert', 'update') AND price IS NULL THEN 'missing_price'
    WHEN op_n IN ('insert', 'update') AND (isnan(price) OR isinf(price)) THEN 'bad_price'
    WHEN op_n IN ('insert', 'update') AND abs(round(price, 2)) >= 100000000 THEN 'price_out_of_range'
  END AS reason
  FROM n
),
valid AS (
  SELECT * EXCLUDE (price),
         CASE WHEN op_n IN ('insert', 'update')
              THEN CAST(round(CAST(price AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS price
  FROM tagged WHERE reason IS NULL
)"""

VALIDATE_PRODUCT_CHANGES_SQL = f"""
WITH {_NORMALIZED_CTE}
SELECT change_id, op, reason FROM tagged WHERE reason IS NOT NULL"""


def lookup_products_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows for every id named by a change request, with a found flag."""
    products, changes = _inputs(spark, base_dir)
    return ops.lookup_by_id(products, changes.selectExpr("item_id AS id"))


LOOKUP_PRODUCTS_BY_ID_SQL = """
WITH ids AS (SELECT DISTINCT item_id AS id FROM product_changes WHERE item_id IS NOT NULL)
SELECT ids.id, p.id IS NOT NULL AS found, p.name, p.description, p.price
FROM ids LEFT JOIN products p ON ids.id = p.id"""


def _write_snapshot(spark: SparkSession, label: str, table: DataFrame, reports: dict) -> DataFrame:
    folder = new_run_folder(spark, label)
    for name, df in reports.items():
        df.write.parquet(f"{folder}/{name}")
    table.write.parquet(f"{folder}/snapshot")
    return spark.read.parquet(f"{folder}/snapshot")


def insert_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog with valid insert requests appended under new ids."""
    products, changes = _inputs(spark, base_dir)
    return _write_snapshot(spark, "insert_products", ops.insert_products(products, changes), {})


INSERT_PRODUCTS_SQL = f"""
WITH {_NORMALIZED_CTE},
m AS (SELECT coalesce(max(id), 0) AS hwm FROM products)
SELECT id, name, description, price FROM products
UNION ALL
SELECT hwm + row_number() OVER (ORDER BY requested_at, change_id), name, description, price
FROM valid, m WHERE op_n = 'insert'"""


def update_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog with rows replaced by the latest valid update for their id;
    updates naming unknown ids are written to a report."""
    products, changes = _inputs(spark, base_dir)
    table, unknown = ops.update_products(products, changes)
    return _write_snapshot(spark, "update_products", table, {"not_found": unknown})


UPDATE_PRODUCTS_SQL = f"""
WITH {_NORMALIZED_CTE},
u AS (
  SELECT * FROM (
    SELECT item_id, name, description, price,
           row_number() OVER (PARTITION BY item_id ORDER BY requested_at DESC, change_id DESC) AS rn
    FROM valid WHERE op_n = 'update') WHERE rn = 1
)
SELECT p.id, CASE WHEN u.item_id IS NULL THEN p.name ELSE u.name END AS name,
       CASE WHEN u.item_id IS NULL THEN p.description ELSE u.description END AS description,
       CASE WHEN u.item_id IS NULL THEN p.price ELSE u.price END AS price
FROM products p LEFT JOIN u ON p.id = u.item_id"""


def delete_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog without the rows named by valid delete requests; deletes of
    unknown ids are written to a report."""
    products, changes = _inputs(spark, base_dir)
    table, unknown = ops.delete_products(products, changes)
    return _write_snapshot(spark, "delete_products", table, {"not_found": unknown})


DELETE_PRODUCTS_SQL = f"""
WITH {_NORMALIZED_CTE}
SELECT * FROM products
WHERE id NOT IN (SELECT item_id FROM valid WHERE op_n = 'delete')"""


# Requests by product id; found: the row existed at that moment.
_JUDGED_CTE = """
m AS (SELECT coalesce(max(id), 0) AS hwm FROM products),
ev AS (
  SELECT hwm + row_number() OVER (ORDER BY requested_at, change_id) AS id, 'insert' AS kind,
         requested_at, change_id, name, description, price
  FROM valid, m WHERE op_n = 'insert'
  UNION ALL
  SELECT item_id, op_n, requested_at, change_id, name, description, price
  FROM valid WHERE op_n IN ('update', 'delete')
),
k AS (
  SELECT ev.*, CAST(epoch_us(requested_at) AS HUGEINT) * 10000000000 + change_id AS key,
         ev.id IN (SELECT id FROM products) AS in_cat
  FROM ev
),
c AS (
  SELECT *, min(key) FILTER (WHERE kind = 'insert') OVER (PARTITION BY id) AS created FROM k
),
e AS (
  SELECT *, in_cat OR (created IS NOT NULL AND key >= created) AS effective FROM c
),
d AS (
  SELECT *, min(key) FILTER (WHERE kind = 'delete' AND effective) OVER (PARTITION BY id) AS first_del
  FROM e
),
f AS (
  SELECT *, effective AND (first_del IS NULL OR key <= first_del) AS found FROM d
)"""


def apply_product_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next catalog snapshot after every valid request in request order.

    Writes the snapshot, the quarantined requests, the not-found report and
    the id high-water mark to a new run folder.
    """
    products, changes = _inputs(spark, base_dir)
    out = ops.apply_product_changes(products, changes)
    return _write_snapshot(
        spark, "apply_product_changes", out["table"],
        {"quarantine": out["quarantine"], "not_found": out["not_found"], "high_water": out["high_water"]},
    )


APPLY_PRODUCT_CHANGES_SQL = f"""
WITH {_NORMALIZED_CTE},
{_JUDGED_CTE},
fin AS (
  SELECT id, bool_or(first_del IS NOT NULL) AS deleted, bool_or(created IS NOT NULL) AS is_new,
         arg_max(name, key) FILTER (WHERE found AND kind IN ('insert', 'update')) AS name,
         arg_max(description, key) FILTER (WHERE found AND kind IN ('insert', 'update')) AS description,
         arg_max(price, key) FILTER (WHERE found AND kind IN ('insert', 'update')) AS price,
         count(*) FILTER (WHERE found AND kind IN ('insert', 'update')) AS n_payload
  FROM f GROUP BY id
)
SELECT p.id,
       CASE WHEN coalesce(fin.n_payload, 0) > 0 THEN fin.name ELSE p.name END AS name,
       CASE WHEN coalesce(fin.n_payload, 0) > 0 THEN fin.description ELSE p.description END AS description,
       CASE WHEN coalesce(fin.n_payload, 0) > 0 THEN fin.price ELSE p.price END AS price
FROM products p LEFT JOIN fin ON p.id = fin.id
WHERE NOT coalesce(fin.deleted, false)
UNION ALL
SELECT id, name, description, price FROM fin WHERE is_new AND NOT deleted"""


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each catalog product with the time it was valid."""
    return ops.product_history(*_inputs(spark, base_dir))


PRODUCT_HISTORY_SQL = f"""
WITH {_NORMALIZED_CTE},
{_JUDGED_CTE},
u AS (
  SELECT id, name, description, price, NULL AS change_id, NULL AS valid_from, 0 AS key, 'catalog' AS kind FROM products
  UNION ALL
  SELECT id, name, description, price, change_id, requested_at, key, kind FROM f WHERE found
),
v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY key) AS INT) AS version,
         lead(valid_from) OVER (PARTITION BY id ORDER BY key) AS valid_to
  FROM u
)
SELECT id, version, name, description, price, change_id, valid_from, valid_to FROM v WHERE kind <> 'delete'"""


def search_products(spark: SparkSession, base_dir: str, criteria: dict | None = None) -> DataFrame:
    """Catalog rows equal to every given (column, value) pair; all rows
    when no pair is given."""
    products, _ = _inputs(spark, base_dir)
    return ops.search_products(products, criteria)


SEARCH_PRODUCTS_SQL = "SELECT * FROM products"


def duplicate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of catalog rows with identical name, description and price."""
    products, _ = _inputs(spark, base_dir)
    return ops.duplicate_products(products)


DUPLICATE_PRODUCTS_SQL = """
SELECT name, description, price, count(*) AS copies, min(id) AS min_id, max(id) AS max_id
FROM products GROUP BY name, description, price HAVING count(*) > 1"""


def product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per product, unsold and discontinued products included."""
    clean = clean_purchases(read_table(spark, base_dir, "purchases"))
    return ops.product_sales(read_table(spark, base_dir, "products"), clean, read_table(spark, base_dir, "purchase_products"))


PRODUCT_SALES_SQL = f"""
WITH {CLEAN_CTE},
s AS (
  SELECT product_id, count(*) AS n, sum(quantity) AS q, sum(amount) AS a
  FROM clean LEFT JOIN purchase_products USING (purchase_id) GROUP BY product_id
)
SELECT coalesce(id, product_id) AS product_id, name, id IS NOT NULL AS in_catalog, coalesce(n, 0) AS transactions,
       CAST(coalesce(q, 0) AS BIGINT) AS sum_quantity, CAST(coalesce(a, 0) AS BIGINT) AS sum_amount
FROM products FULL JOIN s ON id = product_id"""



def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products that each product's buyers favour most."""
    clean = clean_purchases(read_table(spark, base_dir, "purchases"))
    return baskets.products_bought_together(clean, read_table(spark, base_dir, "purchase_products"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_CTE},
bought AS (
  SELECT DISTINCT cust_id, product_id FROM clean JOIN purchase_products USING (purchase_id)
  WHERE product_id IS NOT NULL AND cust_id <> 1000
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL),
shared AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared
  FROM bought a JOIN bought b ON a.cust_id = b.cust_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT s.product_id,
       CAST(row_number() OVER (PARTITION BY s.product_id ORDER BY s.shared / c.n DESC, s.shared DESC, companion_id) AS INT) AS rank,
       companion_id, s.shared,
       CAST(s.shared AS DOUBLE) * (SELECT count(DISTINCT cust_id) FROM bought) / (p.n * c.n) AS lift
FROM shared s JOIN buyers p ON p.product_id = s.product_id JOIN buyers c ON c.product_id = companion_id
QUALIFY rank <= 5"""
