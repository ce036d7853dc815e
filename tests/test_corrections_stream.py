"""Streams whose totals follow corrections, and damaged workbooks."""

import io
import re
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, data_dir
from test_added_jobs import _workbook

from tillroll.functions import half_up_div
from tillroll.operators import customers as customer_operators
from tillroll.plans import customers, periods
from tillroll.plans.uploads import load_workbooks_to_table
from tillroll.streaming import corrections
from tillroll.streaming.purchases import purchase_stream


@pytest.mark.parametrize("start,read,sql", [
    (corrections.start_corrected_sales, corrections.read_corrected_sales, periods.CORRECTED_SALES_SQL),
    (corrections.start_customer_segments, corrections.read_customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
], ids=["sales", "segments"])
def test_totals_after_every_load_equal_a_recomputation(spark, tmp_path, start, read, sql):
    """Made-up loads: the odd table in three parts, the stream restarted for each."""
    rows = spark.read.parquet(f"{data_dir('odd')}/purchases.parquet").withColumn("_part", F.ntile(3).over(Window.orderBy("ingested_at"))).cache()
    for part in (1, 2, 3):
        rows.where(F.col("_part") == part).drop("_part").coalesce(2).write.mode("append").parquet(str(tmp_path / "source"))
        start(purchase_stream(spark, str(tmp_path / "source")), str(tmp_path / "totals"), str(tmp_path / "checkpoint")).awaitTermination()
        rows.where(F.col("_part") <= part).drop("_part").coalesce(1).write.parquet(str(tmp_path / f"known{part}" / "all"))
        known = next((tmp_path / f"known{part}" / "all").glob("*.parquet"))
        known.rename(tmp_path / f"known{part}" / "purchases.parquet")
        assert_same_rows(read(spark, str(tmp_path / "totals")), str(tmp_path / f"known{part}"), sql)


@pytest.mark.parametrize("start", [corrections.start_corrected_sales, corrections.start_customer_segments], ids=["sales", "segments"])
def test_loads_are_summed_without_a_state_entry_per_line_or_customer(spark, tmp_path, start):
    spark.read.parquet(f"{data_dir('odd')}/purchases.parquet").limit(20).write.parquet(str(tmp_path / "source"))
    query = start(purchase_stream(spark, str(tmp_path / "source")), str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert len(query.lastProgress["stateOperators"]) == 0


def test_return_rates_are_worked_out_once_for_customers_with_equal_sums(spark):
    sums = spark.range(1000).selectExpr("id % 3 + 1 AS transactions", "CASE WHEN id % 5 > 0 THEN double(id % 2) END AS sum_returned")
    found = corrections._count_histogram(sums)
    rated = sums.withColumn("return_rate", half_up_div(F.col("sum_returned") * 100, F.col("transactions")))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, customer_operators._count_histogram(rated).collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first = [line for line in plan if "Aggregate [transactions" in line][-1]
    assert re.search(r"Aggregate \[transactions#\w+, sum_returned#\w+\]", first)


def _changed(content, change):
    """A copy of a workbook with every part passed through ``change``."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, change(name, old.read(name).decode()))
    return out.getvalue()


def test_damaged_workbooks_do_not_stop_the_others(spark, tmp_path):
    good = _workbook(0)
    packed = bytearray(_changed(good, lambda name, text: text + "<!-- " + "padding " * 200 + "-->" if name.endswith("a.xml") else text))
    at = packed.index(b"xl/worksheets/a.xml") + 60
    packed[at:at + 80] = b"\xff" * 80  # deliberately corrupted compressed data
    only_header = lambda name, text: text[:text.index("</row>") + 6] + "</sheetData></worksheet>" if name.endswith("a.xml") else text
    (tmp_path / "good.xlsx").write_bytes(good)
    (tmp_path / "corrupt.xlsx").write_bytes(bytes(packed))
    (tmp_path / "no_sheet.xlsx").write_bytes(_changed(good, lambda name, text: text.replace("<sheet ", "<other ")))
    (tmp_path / "header.xlsx").write_bytes(_changed(good, only_header))
    (tmp_path / "extra.xlsx").write_bytes(_changed(good, lambda name, text: text.replace("</row>", "<c t='inlineStr'><is><t>More</t></is></c></row>") if name.endswith("a.xml") else text))
    found = load_workbooks_to_table(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(r.source_file for r in found["rows"].collect()) == ["extra.xlsx", "good.xlsx"]
    assert sorted((r.source_file, r.reason) for r in found["quarantine"].collect()) == [(f"{n}.xlsx", "damaged_file") for n in ("corrupt", "no_sheet")]
    assert sorted((r.file_name, r.num_rows, r.num_columns) for r in found["metadata"].collect()) == [("extra.xlsx", 1, 12), ("good.xlsx", 1, 11), ("header.xlsx", 0, 11)]
