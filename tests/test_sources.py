import pytest

from rowcompare import data_dir
from tillroll import schemas
from tillroll.sources import uploads


@pytest.mark.parametrize("table,schema", [
    ("purchases", schemas.PURCHASES), ("products", schemas.PRODUCTS),
    ("product_changes", schemas.PRODUCT_CHANGES), ("purchase_uploads", schemas.UPLOAD_LINES),
    ("traces", schemas.TRACES),
])
def test_tables_have_declared_schemas(spark, table, schema):
    df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_read_upload_files(spark, tmp_path):
    # Two made-up upload files: one with a byte-order mark and CRLF endings.
    header = "Cust_ID,Name,Age,Gender,Date,Category,Price,Quantity,Purch_Amt,Returns,Churn"
    (tmp_path / "a.csv").write_bytes(
        ("\ufeff" + header + "\r\n" + '7,"Doe, Jane",30,Female,2021-03-01 10:00:00,Books,5,2,10,,0\r\n').encode())
    (tmp_path / "b.csv").write_text(header + "\n\n" + "8,Bo,,Male,01/02/2022 09:30,Toys,n/a,1,3,0,0\n")
    lines = uploads.read_upload_files(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2), ("b.csv", 3)]
    parsed = uploads.parse_upload_lines(lines)
    rows = {(r.file_name, r.line_no): r for r in parsed["rows"].collect()}
    assert list(rows) == [("a.csv", 2)] and rows[("a.csv", 2)].name == "Doe, Jane"
    assert [(r.file_name, r.reason) for r in parsed["quarantine"].collect()] == [("b.csv", "bad_price")]
    meta = {r.file_name: (r.num_rows, r.num_columns) for r in uploads.upload_metadata(lines).collect()}
    assert meta == {"a.csv": (1, 11), "b.csv": (1, 11)}
