"""Uploaded purchase CSV files: raw lines, per-file metadata and typed rows.

Uploads are small files written by people and spreadsheets, so they are
read as whole files (one task per file, many files in parallel) into a
table of numbered lines; parsing and typing then run as Spark expressions
over that line table. Lines that do not fit the declared schema are kept in
a quarantine table with the reason, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The upload header, in file order.
UPLOAD_HEADER = [
    "Cust_ID", "Name", "Age", "Gender", "Date", "Category",
    "Price", "Quantity", "Purch_Amt", "Returns", "Churn",
]
# Purchase column each header field fills.
UPLOAD_TARGETS = [
    "cust_id", "name", "age", "gender", "ts", "category",
    "price", "quantity", "amount", "returned", "churn",
]

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_FIRST_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
_QUOTED = r'"([^"]|"")*"'


def read_upload_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Raw upload files under ``path`` as (file_name, line_no, line).

    Each file is decoded as UTF-8 and split on line feeds; a carriage
    return before the feed stays on the line, as in the uploaded bytes.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    text = F.decode(F.col("content"), "UTF-8")
    lines = files.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.split(text, "\n", -1).alias("_lines"),
    )
    exploded = lines.select("file_name", F.size("_lines").alias("_n"),
                            F.posexplode("_lines").alias("_pos", "line"))
    # A final line feed leaves one empty element that is not a line.
    return exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("line") == ""))).select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def rejected_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` that are neither CSV files nor workbooks, with the
    reason. Only names are read, no content."""
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return spark.read.format("binaryFile").load(path).where(~name.rlike(r"\.(csv|xlsx|xltx)$")) \
        .select(name.alias("file_name"), F.lit("unsupported_type").alias("reason"))


def _line_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without a trailing carriage return, and for
    line 1 without a leading byte-order mark."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\uFEFF", "")).otherwise(text)
    return lines.withColumn("text", text)


def _headers(texted: DataFrame) -> DataFrame:
    """One row per file: its header text (line 1)."""
    return texted.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))


def upload_metadata(lines: DataFrame) -> DataFrame:
    """Per file: name, data rows, number of columns and column names.

    Data rows are all lines after the first that are neither blank nor a
    repeat of the header; malformed lines still count. Equal lines of a file are
    counted first, so the header's count falls out of the same pass.
    """
    texted = _line_text(lines)
    first = F.col("line_no") == 1
    counted = texted.groupBy("file_name", F.xxhash64("text").alias("_line")).agg(
        F.max(F.when(first, F.col("text"))).alias("header"), F.count_if(~first & (F.trim("text") != "")).alias("_n"))
    files = counted.groupBy("file_name").agg(
        F.max("header").alias("header"), F.sum(F.when(F.col("header").isNull(), F.col("_n")).otherwise(0)).alias("num_rows"))
    names = F.transform(F.split(F.col("header"), ",", -1), lambda s: F.trim(s))
    return files.where(F.col("header").isNotNull()).select("file_name", "num_rows", F.size(names).alias("num_columns"), names.alias("column_names"))


def _field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    return F.size(F.split(F.regexp_replace(text, _QUOTED, ""), ",", -1))


def _parse_timestamp(raw: Column) -> Column:
    iso = F.when(raw.rlike(_ISO_TIME), raw)
    day_first = F.when(
        raw.rlike(_DAY_FIRST_TIME), F.regexp_replace(raw, _DAY_FIRST_TIME, "$3-$2-$1 $4:$5:00")
    )
    return F.coalesce(iso, day_first).try_cast("timestamp_ntz")


UPLOAD_REQUIRED = ("cust_id", "ts", "quantity", "amount", "churn")


def type_purchase_fields(raw: DataFrame, prefix: str = "f_", ts_parser=None,
                         required=UPLOAD_REQUIRED) -> DataFrame:
    """Type raw text fields (``f_cust_id`` ... ``f_churn``, NULL = empty) and
    add ``reason``: NULL when every field fits, else the first that does not.

    Integers must be plain digits ('123.0' is not an integer); Age and Price
    may be empty; Returns is a number or empty; Date is
    ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm`` unless ``ts_parser``
    says otherwise. Fields named in ``required`` may not be empty.
    """
    def f(name):
        return F.col(prefix + name)

    def integer(name):
        return F.when(f(name).rlike(_INTEGER), f(name)).try_cast("bigint")

    typed = {
        "cust_id": integer("cust_id"),
        "name": f("name"),
        "age": integer("age"),
        "gender": f("gender"),
        "ts": (ts_parser or _parse_timestamp)(f("ts")),
        "category": f("category"),
        "price": integer("price"),
        "quantity": integer("quantity"),
        "amount": integer("amount"),
        "returned": F.when(f("returned").rlike(_NUMBER), f("returned")).try_cast("double"),
        "churn": integer("churn"),
    }
    # The reason is a step of its own, so that each field is typed once.
    fields = raw.select("*", *[typed[n].alias(n) for n in UPLOAD_TARGETS])
    checks = [(name, F.col(name).isNull() & (f(name).isNotNull() | F.lit(name in required)))
              for name in ("cust_id", "age", "ts", "price", "quantity", "amount", "returned", "churn")]
    reason = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        reason = F.when(bad, F.lit(f"bad_{name}")).otherwise(reason)
    return fields.withColumn("reason", reason)


def parse_upload_lines(lines: DataFrame) -> dict:
    """Typed purchase rows and quarantined lines from a line table.

    Returns ``{"parsed": every line with its reason, "rows": ...,
    "quarantine": ...}``. Header lines, blank lines
    and repeated headers are skipped; every other line is either a typed row
    (file_name, line_no and the purchase columns) or a quarantine row
    (file_name, line_no, line, reason).
    """
    texted = _line_text(lines)
    body = texted.join(_headers(texted), "file_name").where(
        (F.col("line_no") > 1) & (F.trim(F.col("text")) != "") & (F.col("text") != F.col("header"))
    )
    schema = ", ".join(f"f_{c} string" for c in UPLOAD_TARGETS)
    fields = F.from_csv(
        F.col("text"), schema,
        {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "true",
         "ignoreTrailingWhiteSpace": "true", "mode": "PERMISSIVE"},
    )
    parsed = body.select("file_name", "line_no", "line", "text",
                         _field_count(F.col("text")).alias("_fields"), fields.alias("_f")).select(
        "file_name", "line_no", "line", "_fields", "_f.*"
    )
    typed = type_purchase_fields(parsed).withColumn(
        "reason",
        F.when(F.col("_fields") != len(UPLOAD_TARGETS), F.lit("field_count")).otherwise(F.col("reason")),
    )
    parsed = typed.select("file_name", "line_no", "line", *UPLOAD_TARGETS, "reason")
    return {"parsed": parsed, "rows": typed_rows(parsed), "quarantine": quarantined_lines(parsed)}


def typed_rows(parsed: DataFrame) -> DataFrame:
    """The lines that fit the schema, as typed purchase rows."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *UPLOAD_TARGETS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The lines that do not fit, with their text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
