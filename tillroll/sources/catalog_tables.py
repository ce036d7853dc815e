"""Catalog tables in the session's metastore: exists, create, insert, drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_TABLE_DDL = "id BIGINT, name STRING, description STRING, price DECIMAL(10,2)"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, ddl: str = PRODUCT_TABLE_DDL,
                 file_format: str = "parquet") -> None:
    """Create ``name`` with the given columns; nothing changes if it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {file_format}")


def insert_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to ``name``, matching columns by name."""
    columns = df.sparkSession.table(name).columns
    df.select(*columns).write.insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
