import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, data_dir
from tillroll.operators import catalog as ops
from tillroll.plans import catalog

CASES = [
    ("validate_product_changes", catalog.VALIDATE_PRODUCT_CHANGES_SQL),
    ("lookup_products_by_id", catalog.LOOKUP_PRODUCTS_BY_ID_SQL),
    ("insert_products", catalog.INSERT_PRODUCTS_SQL),
    ("update_products", catalog.UPDATE_PRODUCTS_SQL),
    ("delete_products", catalog.DELETE_PRODUCTS_SQL),
    ("apply_product_changes", catalog.APPLY_PRODUCT_CHANGES_SQL),
    ("search_products", catalog.SEARCH_PRODUCTS_SQL),
    ("duplicate_products", catalog.DUPLICATE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same_rows(getattr(catalog, name)(spark, base), base, sql)


def _catalog(spark):
    # A made-up three-row catalog.
    return spark.createDataFrame(
        [(1, "kettle", "steel", 10.0), (2, "mug", "white", 3.5), (3, "mug", "white", 3.5)],
        "id long, name string, description string, price double",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))


def _changes(spark, rows):
    # Change requests made up for the tests, including malformed ones.
    return spark.createDataFrame(
        rows, "change_id long, requested_at string, op string, item_id long, name string, "
              "description string, price double",
    ).withColumn("requested_at", F.to_timestamp_ntz("requested_at"))


def test_sequential_semantics(spark):
    changes = _changes(spark, [
        (10, "2024-01-01 00:00:01", "insert", None, "lamp", "new", 12.345),
        (11, "2024-01-01 00:00:02", " UPDATE", 4, "lamp2", "newer", 13.0),   # the lamp, id 4
        (12, "2024-01-01 00:00:03", "delete", 4, None, None, None),
        (13, "2024-01-01 00:00:04", "update", 4, "ghost", "gone", 1.0),      # after delete
        (14, "2024-01-01 00:00:00", "update", 5, "early", "x", 1.0),         # before id 5 exists
        (15, "2024-01-01 00:00:05", "insert", 99, "desk", "oak", 50.0),      # gets id 5
        (16, "2024-01-01 00:00:06", "update", 1, "kettle", "steel", 11.0),
        (17, "2024-01-01 00:00:07", "drop", 1, None, None, None),
        (18, "2024-01-01 00:00:08", "update", 2, "x" * 101, "d", 1.0),
        (16, "2024-01-01 00:00:06", "update", 1, "kettle", "steel", 11.0),  # logged twice
    ])
    out = ops.apply_product_changes(_catalog(spark), changes)
    table = {r.id: (r.name, r.description, float(r.price)) for r in out["table"].collect()}
    assert table == {
        1: ("kettle", "steel", 11.0),
        2: ("mug", "white", 3.5),
        3: ("mug", "white", 3.5),
        5: ("desk", "oak", 50.0),
    }
    assert sorted(r.change_id for r in out["not_found"].collect()) == [13, 14]
    assert {r.change_id: r.reason for r in out["quarantine"].collect()} == {
        17: "bad_op", 18: "name_too_long"}
    assert out["high_water"].collect()[0].high_water == 5


def test_search_and_duplicates(spark):
    products = _catalog(spark)
    assert ops.search_products(products, {"name": "mug"}).count() == 2
    assert ops.search_products(products, {"name": "Mug"}).count() == 0
    assert ops.search_products(products, {"price": 10}).count() == 1
    assert ops.search_products(products, {}).count() == 3
    dup = ops.duplicate_products(products).collect()
    assert [(r.copies, r.min_id, r.max_id) for r in dup] == [(2, 2, 3)]


def test_search_existing_name(spark):
    base = data_dir("sf0.01")
    products = spark.read.parquet(f"{base}/products.parquet")
    name = products.orderBy("id").first().name
    hits = ops.search_products(products, {"name": name})
    assert hits.count() == products.where(F.col("name") == name).count() >= 1


def test_unknown_ids_reported(spark):
    changes = _changes(spark, [
        (1, "2024-01-01 00:00:01", "update", 2, "mug", "blue", 4.0),
        (2, "2024-01-01 00:00:02", "update", 77, "ghost", "none", 1.0),
        (3, "2024-01-01 00:00:03", "delete", 88, None, None, None),
        (4, "2024-01-01 00:00:04", "delete", 3, None, None, None),
    ])
    table, unknown = ops.update_products(_catalog(spark), changes)
    assert [r.change_id for r in unknown.collect()] == [2]
    assert {r.id: r.description for r in table.collect()}[2] == "blue"
    table, unknown = ops.delete_products(_catalog(spark), changes)
    assert [r.change_id for r in unknown.collect()] == [3]
    assert sorted(r.id for r in table.collect()) == [1, 2]
    found = {r.id: r.found for r in ops.lookup_by_id(_catalog(spark), changes.selectExpr("item_id AS id")).collect()}
    assert found == {2: True, 77: False, 88: False, 3: True}
