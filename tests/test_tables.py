import pytest

from rowcompare import assert_same_rows, data_dir
from tillroll.plans import tables
from tillroll.sources import catalog_tables

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_store_table_lifecycle(spark):
    base = data_dir("odd")
    name = "products_lifecycle_test"
    catalog_tables.drop_table(spark, name)
    assert not catalog_tables.table_exists(spark, name)
    back = tables.store_product_table(spark, base, name)
    assert catalog_tables.table_exists(spark, name)
    products = spark.read.parquet(f"{base}/products.parquet")
    assert back.exceptAll(products).count() == 0 and products.exceptAll(back).count() == 0
    catalog_tables.create_table(spark, name)
    assert spark.table(name).count() == products.count()
    catalog_tables.drop_table(spark, name)
    assert not catalog_tables.table_exists(spark, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_sql_query(spark, folder):
    base = data_dir(folder)
    assert_same_rows(tables.run_sql_query(spark, base), base, tables.RUN_SQL_QUERY_SQL)
