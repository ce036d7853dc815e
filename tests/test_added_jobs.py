"""New summary jobs against SQL, and values that used to be written wrongly."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, data_dir

from tillroll.operators import customers as customer_ops
from tillroll.operators import report, traces as trace_ops
from tillroll.plans import categories, customers, periods, traces
from tillroll.plans.uploads import report_from_folder
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.workbooks import load_purchase_workbooks
from tillroll.streaming.sinks import read_batches


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [
    (customers, "customer_category_breadth"), (categories, "purchase_distribution_by_hour"), (traces, "trace_position_stats"),
])
def test_jobs_match_sql(spark, tables, module, name):
    base = data_dir(tables)
    assert_same_rows(getattr(module, name)(spark, base), base, getattr(module, f"{name.upper()}_SQL"))


def test_position_stats_in_the_order_asked(spark):
    frame = spark.read.parquet(f"{data_dir('sf0.001')}/traces.parquet")
    assert trace_ops.position_stats(frame, ["stdev", "p50"]).columns == ["category", "coordinate", "n", "stdev", "p50"]


@pytest.mark.parametrize("name", ["comparable_periods", "period_totals", "sales_growth"])
def test_one_scan_of_the_purchases(spark, name):
    plan = getattr(periods, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_text_like_the_null_marker_survives_csv(spark, tmp_path):
    rows = [("\\N",), ("\\\\N",), ("N",), (None,), ("",), ("a\\N",)]
    df = spark.createDataFrame(rows, "t string")
    back = read_csv(spark, write_csv(df, str(tmp_path / "csv")), df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_large_numbers_are_written_out(spark):
    df = spark.createDataFrame([(12_000_000.0, 1), (0.25, 2), (None, 3)], "v double, k int")
    found = [r.record_json for r in report.report_records({"s": (df, ["k"])}).orderBy("position").collect()]
    assert found == ['{"v":"12000000.0","k":"1"}', '{"v":"0.3","k":"2"}', '{"k":"3"}']


def test_share_of_very_large_spend(spark):
    summary = spark.createDataFrame([(1, 3 * 10**17), (2, 10**17)], "cust_id long, sum_amount long")
    shares = customer_ops.with_revenue_share(summary).orderBy("cust_id").collect()
    assert [r.revenue_pct for r in shares] == [75.0, 25.0]


def test_unreadable_marks_are_an_error(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none")) is None
    (tmp_path / "batch_id=0").mkdir()
    (tmp_path / "batch_id=0" / "part-0.parquet").write_bytes(b"damaged for this test")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path)).count()


# A made-up workbook with shared strings, reading guides, rows without numbers and 1904 dates.
def _workbook(date1904):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    header = ["Cust_ID", "Name", "Age", "Gender", "Date", "Category", "Price", "Quantity", "Purch_Amt", "Returns", "Churn"]
    strings = "".join(f"<si><t>{h}</t></si>" for h in header) + "<si><r><t>東</t></r><r><t>京</t></r><rPh sb='0' eb='2'><t>トウキョウ</t></rPh></si>"
    first = "".join(f"<c t='s'><v>{i}</v></c>" for i in range(len(header)))
    values = ["<c><v>7</v></c>", "<c t='s'><v>11</v></c>", "<c><v>30</v></c>", "<c t='s'><v>3</v></c>", "<c><v>42000.5</v></c>", "<c t='s'><v>5</v></c>"]
    second = "".join(values) + "".join(f"<c><v>{v}</v></c>" for v in (5, 2, 10, 0, 0))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook xmlns='{ns}' xmlns:r='{rel}'><workbookPr date1904='{date1904}'/><sheets><sheet name='s' sheetId='1' r:id='r1'/></sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'><Relationship Id='r1' Target='worksheets/a.xml'/></Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst xmlns='{ns}'>{strings}</sst>")
        z.writestr("xl/worksheets/a.xml", f"<worksheet xmlns='{ns}'><sheetData><row>{first}</row><row>{second}</row></sheetData></worksheet>")
    return out.getvalue()


def test_workbooks_as_spreadsheet_programs_write_them(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(_workbook(0))
    (tmp_path / "b.xltx").write_bytes(_workbook(1))
    (tmp_path / "c.xlsx").write_bytes(b"not a workbook")
    found = load_purchase_workbooks(spark, f"file:{tmp_path}")
    rows = {r.source_file: r for r in found["rows"].withColumn("day", F.to_date("ts")).collect()}
    assert {k: (r.name, str(r.day)) for k, r in rows.items()} == {"a.xlsx": ("東京", "2014-12-27"), "b.xltx": ("東京", "2018-12-28")}
    assert [(r.source_file, r.reason) for r in found["quarantine"].collect()] == [("c.xlsx", "damaged_file")]


def test_report_from_a_folder_of_uploads(spark, tmp_path):
    # Made-up uploads: two good rows, a bad line, a damaged workbook and a file of another type.
    header = "Cust_ID,Name,Age,Gender,Date,Category,Price,Quantity,Purch_Amt,Returns,Churn"
    (tmp_path / "a.csv").write_text(f"{header}\n1,Ann,30,Female,2023-05-01 10:00:00,Books,5,2,10,0,0\nx,y\n")
    (tmp_path / "b.xltx").write_bytes(_workbook(0))
    (tmp_path / "c.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "d.pdf").write_bytes(b"%PDF")
    found = report_from_folder(spark, str(tmp_path))
    cards = {r.kpi: r.value for r in found["cards"].collect()}
    assert (cards["total_clients"], cards["transactions"], cards["income"]) == (2, 1, 10)
    assert [tuple(r) for r in found["rejected"].collect()] == [("d.pdf", "unsupported_type")]
    assert [(r.file_name, r.line_no, r.reason) for r in found["lines"].collect()] == [("a.csv", 3, "field_count")]
    assert [(r.source_file, r.reason) for r in found["rows"].collect()] == [("c.xlsx", "damaged_file")]
    assert {(r.file_name, r.num_rows, r.num_columns) for r in found["metadata"].collect()} == {("a.csv", 2, 11), ("b.xltx", 1, 11)}
