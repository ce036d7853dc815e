"""Headered CSV files that read back to exactly the rows written.

NULL is written as ``\\N`` so it stays distinct from an empty string; text
that reads ``\\N`` itself gets one more backslash, taken off on reading;
quotes are doubled, surrounding spaces are kept, NaN is written as ``NaN``
and timestamps keep their microseconds. Values may hold commas, quotes and
line breaks, so files are read with ``multiLine``, each whole by one task; a
file therefore holds at most ``MAX_FILE_ROWS`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import PURCHASES

MAX_FILE_ROWS = 250_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace ``pattern`` in all text columns."""
    return df.withColumns({
        f.name: F.regexp_replace(F.col(f"`{f.name}`"), pattern, replacement)
        for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    })


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as headered CSV part files into a new ``folder``."""
    _texts(df, r"^(\\+N)$", r"\\$1").write.options(**CSV_OPTIONS).option("maxRecordsPerFile", MAX_FILE_ROWS).mode("errorifexists").csv(folder)
    return folder


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    rows = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(folder)
    return _texts(rows, r"^\\(\\+N)$", "$1")


def write_purchases_csv(df: DataFrame, folder: str) -> str:
    return write_csv(df, folder)


def read_purchases_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv(spark, folder, PURCHASES)
