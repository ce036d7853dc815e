"""Catalog table and SQL jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.catalog import PRODUCT_COLUMNS
from tillroll.sources import catalog_tables as tables
from tillroll.sources.tables import read_table


def store_product_table(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Create a catalog table named ``name`` (a fresh name by default),
    insert every product row and return the rows read back from it. A table
    that exists already is returned as it is, so a repeated run inserts
    nothing twice. The table stays until :func:`tillroll.sources.catalog_tables.drop_table`."""
    name = name or f"products_{uuid.uuid4().hex[:12]}"
    if not tables.table_exists(spark, name):
        tables.create_table(spark, name)
        tables.insert_rows(read_table(spark, base_dir, "products").select(*PRODUCT_COLUMNS), name)
    return spark.table(name)


STORE_PRODUCT_TABLE_SQL = "SELECT * FROM products"

# Demand and offer by price band: purchases and catalog products whose price
# falls into the same band of ``width`` currency units.
DEFAULT_QUERY = """
SELECT COALESCE(s.band, c.band) * :width AS price_from, COALESCE(s.purchases, 0) AS purchases,
       s.sum_amount, COALESCE(c.products, 0) AS products
FROM (SELECT CAST(FLOOR(price / CAST(:width AS DECIMAL(10,2))) AS BIGINT) AS band, COUNT(*) AS purchases, SUM(amount) AS sum_amount
      FROM purchases WHERE price IS NOT NULL GROUP BY 1) s
FULL JOIN (SELECT CAST(FLOOR(price / CAST(:width AS DECIMAL(10,2))) AS BIGINT) AS band, COUNT(*) AS products
           FROM products WHERE price IS NOT NULL GROUP BY 1) c ON s.band = c.band
ORDER BY price_from
"""


def run_sql_query(spark: SparkSession, base_dir: str, query: str = DEFAULT_QUERY,
                  args: dict | None = None) -> DataFrame:
    """Register the purchase and product tables as views and run ``query``
    with named parameters ``args`` bound as typed literals."""
    for name in ("purchases", "products"):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    if args is None and query is DEFAULT_QUERY:
        args = {"width": 100}
    return spark.sql(query, args=args)


RUN_SQL_QUERY_SQL = """
WITH s AS (SELECT price // 100 - CASE WHEN price < 0 AND price % 100 <> 0 THEN 1 ELSE 0 END AS band,
                  COUNT(*) AS purchases, SUM(amount) AS sum_amount
           FROM purchases WHERE price IS NOT NULL GROUP BY 1),
     c AS (SELECT CAST(FLOOR(price / 100) AS BIGINT) AS band, COUNT(*) AS products FROM products WHERE price IS NOT NULL GROUP BY 1)
SELECT COALESCE(s.band, c.band) * 100 AS price_from, COALESCE(purchases, 0) AS purchases, sum_amount, COALESCE(products, 0) AS products
FROM s FULL JOIN c ON s.band = c.band"""
