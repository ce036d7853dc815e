"""Upload jobs: parse uploaded CSV lines, report file metadata, export
purchases as CSV, and run the full report on uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.report import run_sales_report
from tillroll.session import new_run_folder
from tillroll.sources import csv_files
from tillroll.sources import uploads as up
from tillroll.sources.tables import read_table


def ingest_lines(spark: SparkSession, lines: DataFrame, folder: str) -> dict:
    """Parse upload lines once, write the parsed lines, split them into typed
    rows and quarantine, write per-file metadata, and return them read back."""
    parsed = up.parse_upload_lines(lines)
    parsed["parsed"].write.parquet(f"{folder}/parsed")
    stored = spark.read.parquet(f"{folder}/parsed")
    up.typed_rows(stored).write.parquet(f"{folder}/rows")
    up.quarantined_lines(stored).write.parquet(f"{folder}/quarantine")
    up.upload_metadata(lines).write.parquet(f"{folder}/metadata")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("rows", "quarantine", "metadata")}


def ingest_purchase_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed purchase rows from every uploaded line that fits the schema."""
    lines = read_table(spark, base_dir, "purchase_uploads")
    return ingest_lines(spark, lines, new_run_folder(spark, "ingest_purchase_uploads"))["rows"]


def upload_dataset_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: data rows, number of columns and column names."""
    return up.upload_metadata(read_table(spark, base_dir, "purchase_uploads"))


UPLOAD_DATASET_METADATA_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM purchase_uploads
),
h AS (SELECT file_name, text AS header FROM t WHERE line_no = 1),
c AS (
  SELECT t.file_name, count(*) FILTER (WHERE text <> header) AS n
  FROM t JOIN h USING (file_name) WHERE line_no > 1 AND trim(text) <> '' GROUP BY t.file_name
)
SELECT h.file_name, CAST(coalesce(c.n, 0) AS BIGINT) AS num_rows,
       CAST(len(string_split(header, ',')) AS INT) AS num_columns,
       list_transform(string_split(header, ','), lambda s: trim(s)) AS column_names
FROM h LEFT JOIN c USING (file_name)"""


def export_purchases_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all purchase rows as headered CSV to a new folder and return
    them read back with the purchase schema."""
    folder = new_run_folder(spark, "export_purchases_csv")
    csv_files.write_purchases_csv(read_table(spark, base_dir, "purchases"), folder)
    return csv_files.read_purchases_csv(spark, folder)


EXPORT_PURCHASES_CSV_SQL = "SELECT * FROM purchases"


def upload_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every uploaded line, quarantine bad ones, record per-file
    metadata, then run the full sales report on the typed rows."""
    folder = new_run_folder(spark, "upload_and_report")
    ingested = ingest_lines(spark, read_table(spark, base_dir, "purchase_uploads"), f"{folder}/upload")
    return run_sales_report(spark, ingested["rows"], f"{folder}/report")["cards"]


def load_workbooks_to_table(spark: SparkSession, path: str, folder: str | None = None) -> dict:
    """Decode every workbook under ``path`` once, write the typed rows, the
    quarantined rows and the metadata per file under ``folder`` and return them
    read back."""
    from tillroll.sources import workbooks

    folder = folder or new_run_folder(spark, "load_purchase_workbooks")
    workbooks.load_purchase_workbooks(spark, path)["parsed"].write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    workbooks.workbook_rows(parsed).write.parquet(f"{folder}/rows")
    workbooks.workbook_quarantine(parsed).write.parquet(f"{folder}/quarantine")
    workbooks.workbook_metadata(parsed).write.parquet(f"{folder}/metadata")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("rows", "quarantine", "metadata")}


def report_from_folder(spark: SparkSession, path: str, folder: str | None = None) -> dict:
    """Sales report over every uploaded CSV file and workbook under ``path``.

    The extension decides how a file is read; files of other types are
    rejected. Returns the KPI ``cards``, the ``rejected`` files, quarantined
    CSV ``lines`` and workbook ``rows`` (damaged files included), each with a
    reason, and ``metadata`` per file. Everything is stored under ``folder``,
    the report's named results in ``<folder>/report/results``.
    """
    folder = folder or new_run_folder(spark, "report_from_folder")
    up.rejected_files(spark, path).write.parquet(f"{folder}/rejected")
    texts = ingest_lines(spark, up.read_upload_files(spark, path), f"{folder}/csv")
    books = load_workbooks_to_table(spark, path, f"{folder}/workbooks")
    uploaded = texts["rows"].select(*up.UPLOAD_TARGETS).unionByName(books["rows"].select(*up.UPLOAD_TARGETS))
    return {
        "cards": run_sales_report(spark, uploaded, f"{folder}/report")["cards"],
        "rejected": spark.read.parquet(f"{folder}/rejected"),
        "lines": texts["quarantine"],
        "rows": books["quarantine"],
        "metadata": texts["metadata"].unionByName(books["metadata"]),
    }
