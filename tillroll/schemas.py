"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

PURCHASE_FIELDS = [
    T.StructField("purchase_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("returned", T.DoubleType()),
    T.StructField("churn", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
]
PURCHASES = T.StructType(PURCHASE_FIELDS)
PURCHASE_COLUMNS = [f.name for f in PURCHASE_FIELDS]

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
])
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

PRODUCT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TRACES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("purchase_start_time", T.LongType()),
    T.StructField("date_time", T.ArrayType(T.TimestampNTZType())),
    T.StructField("interval", T.ArrayType(T.DoubleType())),
    T.StructField("heart_rate", T.ArrayType(T.DoubleType())),
    T.StructField("longitude", T.ArrayType(T.DoubleType())),
    T.StructField("latitude", T.ArrayType(T.DoubleType())),
    T.StructField("altitude", T.ArrayType(T.DoubleType())),
])
