"""Work and memory of single tasks stay bounded as the tables grow."""

import io
import tracemalloc
import zipfile
from types import SimpleNamespace
from xml.parsers import expat

from tillroll.operators.baskets import products_bought_together
from tillroll.operators.customers import single_purchase_flag
from tillroll.sources import csv_files, workbooks


def test_csv_files_hold_a_limited_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_FILE_ROWS", 10, raising=False)
    rows = spark.range(0, 25, 1, 1)
    csv_files.write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert sorted(r.id for r in csv_files.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == list(range(25))


def test_rows_of_a_busy_customer_are_spread_for_the_single_purchase_join(spark):
    clean = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (3, 8), (None, 9)], "purchase_id long, cust_id long")
    flagged = single_purchase_flag(clean)
    joined = [line for line in flagged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert len(joined) == 1 and "purchase_id" in joined[0]
    found = [(r.cust_id, r.single_purchase) for r in flagged.collect()]
    assert sorted(found) == [(7, 0), (7, 0), (7, 0), (8, 1), (9, 1)]


def test_pairs_of_products_are_counted_where_they_are_made(spark):
    clean = spark.range(60).selectExpr("id AS purchase_id", "id % 6 AS cust_id")
    sold = spark.range(60).selectExpr("id AS purchase_id", "id DIV 6 % 3 AS product_id")
    found = products_bought_together(clean, sold)
    assert sorted((r.product_id, r.companion_id, r.shared) for r in found.collect()) == [
        (a, b, 6) for a in range(3) for b in range(3) if a != b]
    # No join of the products of a customer with each other.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Join" in line and "cust_id" in line]


def _workbook(sheet, strings=None):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as made:
        made.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        made.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="a.xml"/></Relationships>')
        made.writestr("xl/a.xml", sheet.replace("<worksheet>", f"<worksheet {main}>"))
        if strings:
            made.writestr("xl/sharedStrings.xml", f"<sst {main}>{''.join(f'<si><t>{t}</t></si>' for t in strings)}</sst>")
    return zipfile.ZipFile(content)


def test_plain_sheet_rows_are_read_without_parsing_their_tags(monkeypatch):
    parsed = []

    def parser(**options):
        made = expat.ParserCreate(**options)

        class Counted:
            def __getattr__(self, name):
                return getattr(made, name)

            def __setattr__(self, name, value):
                setattr(made, name, value)

            def Parse(self, data, final):
                parsed.append(len(data))
                return made.Parse(data, final)

        return Counted()

    monkeypatch.setattr(workbooks, "expat", SimpleNamespace(ParserCreate=parser))
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}" t="s"><v>0</v></c></row>' for i in range(1, 20_001))
    with _workbook(f"<worksheet><sheetData>{rows}</sheetData></worksheet>", ["x"]) as book:
        assert list(workbooks._sheet_rows(book)) == [(i, {0: str(i), 1: "x"}) for i in range(1, 20_001)]
    assert sum(parsed) < 1_000


def test_sheet_rows_of_other_forms_are_parsed_between_plain_ones():
    # Made-up rows: an entity, a comment and a CDATA section that hold row tags, a row without a number,
    # cells out of order, a formula, an empty cell, a cell beyond the header and a self-closed row.
    rows = ['<row r="1"><c r="A1"><v>1</v></c><c r="B1"><v>2</v></c></row>',
            '<row r="2"><c r="A2" t="inlineStr"><is><t>a b</t></is></c></row>',
            '<row r="3"><c r="A3" t="inlineStr"><is><t>a &amp; b</t></is></c></row>',
            '<!-- <row r="4"><c r="A4"><v>9</v></c></row><row r="5"><c r="A5"><v>9</v></c></row> -->',
            '<row r="6"><c r="A6" t="str"><v><![CDATA[</row><row r="7"></row>]]></v></c></row>',
            '<row r="8"><c r="B8" s="1"><v>é東</v></c></row>',
            '<row><c><v>9</v></c></row>',
            '<row r="10"><c r="B10"><v>2</v></c><c r="A10"><v>1</v></c></row>',
            '<row r="11"><c r="A11"><f>1+1</f><v>2</v></c><c r="D11"><v>4</v></c></row>',
            '<row r="12" spans="1:2"><c r="A12" s="3"/><c r="B12"><v>5</v></c></row>',
            '<row r="13"/>']
    with _workbook(f"<worksheet><sheetData>{''.join(rows)}</sheetData></worksheet>") as book:
        found = [(number, {i: v for i, v in cells.items() if v is not None}) for number, cells in workbooks._sheet_rows(book)]
    assert found == [(1, {0: "1", 1: "2"}), (2, {0: "a b"}), (3, {0: "a & b"}), (6, {0: '</row><row r="7"></row>'}), (8, {1: "é東"}),
                     (9, {0: "9"}), (10, {0: "1", 1: "2"}), (11, {0: "2", 3: "4"}), (12, {1: "5"}), (13, {})]


def test_sheet_rows_are_not_kept_while_a_workbook_is_read():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as made:
        made.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        made.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="a.xml"/></Relationships>')
        made.writestr("xl/a.xml", f"<worksheet {main}><sheetData>{'<row><c><v>1</v></c></row>' * 100_000}</sheetData></worksheet>")
    with zipfile.ZipFile(content) as book:
        tracemalloc.start()
        try:
            last = max(number for number, cells in workbooks._sheet_rows(book) if cells == {0: "1"})
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
    assert last == 100_000 and peak < 4_000_000
