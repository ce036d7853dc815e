"""Purchase workbooks (.xlsx): first sheet, header in row 1.

Workbooks are zip archives that cannot be split, so scale comes from many
files: ``binaryFile`` lists them and ``mapInArrow`` decodes each one inside
a task, yielding raw cell text in batches. Typing, date conversion and
quarantine then run as Spark expressions shared with the CSV upload path.
The decoder is deliberately small: shared and inline strings, numbers and
booleans, sparse rows and cells. Rows in the plain form that spreadsheet
programs write are matched by one pattern, all others are parsed as XML.
"""

from __future__ import annotations

import decimal
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ship_by_value
from tillroll.sources.uploads import UPLOAD_HEADER, UPLOAD_TARGETS, _parse_timestamp, type_purchase_fields

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_BATCH_ROWS = 10_000
_CHUNK_BYTES = 65_536
_ROW_END = b"</row>"
_PLAIN_COLUMNS = 100
_RAW_ARROW = pa.schema([("source_file", pa.string()), ("row_no", pa.int64())] + [(f"f_{c}", pa.string()) for c in UPLOAD_TARGETS]
                       + [("header_ok", pa.bool_()), ("header", pa.list_(pa.string()))])
RAW_SCHEMA = "source_file string, row_no bigint, " + ", ".join(
    f"f_{c} string" for c in UPLOAD_TARGETS) + ", header_ok boolean, header array<string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_letters(index: int) -> str:
    letters = ""
    while index >= 0:
        letters, index = chr(65 + index % 26) + letters, index // 26 - 1
    return letters


def _plain_row(width: int) -> re.Pattern:
    """Pattern of a row in plain form: a number, then cells of the first
    ``width`` columns in order, whose text XML leaves as it is.

    Its groups are the row's number and, for each column, the number of a shared
    string, a value and an inline text, of which at most one is found.
    """
    char = r"[^<>&\x00-\x08\x0B-\x1F\uD800-\uDFFF\uFFFE\uFFFF]"
    cells = "".join(
        rf'(?:<c r="{_column_letters(i)}[0-9]++"(?: s="[0-9]++")?+(?: t="s"><v>([0-9]++)</v></c>|(?: t="(?:n|str|b|e|d)")?+><v>({char}++)</v></c>'
        rf'| t="inlineStr"><is><t(?: xml:space="preserve")?+>({char}*+)</t></is></c>|/>))?+' for i in range(width))
    return re.compile(rf'<row r="([0-9]++)"(?: spans="[0-9: ]++")?+(?: ht="[0-9.]++")?+(?: customHeight="1")?+(?: x14ac:dyDescent="[0-9.]++")?+>{cells}</row>')


def _text(node) -> str:
    """Text of a string item: its own and that of its runs, no reading guides."""
    return "".join(t.text or "" for t in node.findall(f"{_MAIN}t") + node.findall(f"{_MAIN}r/{_MAIN}t"))


def _day_shift(z: zipfile.ZipFile) -> int:
    """Days between 1900-based serials and those of the workbook (1904 or 1900)."""
    properties = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    return 1462 if properties is not None and properties.get("date1904") in ("1", "true") else 0


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = first.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def _sheet_rows(z: zipfile.ZipFile):
    """(row number, {column index: cell text or None}) for every sheet row. A
    row without a number follows the one before it.

    Only the current row is kept: the sheet's tags are handled as they are read.
    A plain row is matched as a whole where the parser stands right behind another
    row, so it is no part of a comment or the like. The parser gets all the rest.
    """
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    row_tag, cell_tag, value_tag, text_tag, inline_tag, guide_tag = (f"{_MAIN[1:]}{t}" for t in ("row", "c", "v", "t", "is", "rPh"))
    columns = {}
    rows, text = [], []
    cells, pos, row_no, ref, kind, value, inline, in_guide = {}, -1, 0, None, None, None, None, False
    plain, utf8, parsed, row_end = None, True, 0, None

    def start(tag, attributes):
        nonlocal cells, pos, row_no, ref, kind, value, inline, in_guide
        if tag == cell_tag:
            pos += 1
            ref, kind, value, inline = attributes.get("r"), attributes.get("t"), None, None
        elif tag == value_tag or tag == text_tag:
            text.clear()
        elif tag == inline_tag:
            inline = ""
        elif tag == row_tag:
            cells, pos, row_no = {}, -1, int(attributes.get("r") or row_no + 1)
        elif tag == guide_tag:
            in_guide = True

    def declaration(version, encoding, standalone):
        nonlocal utf8
        utf8 = encoding is None or encoding.lower() == "utf-8"

    def end(tag):
        nonlocal value, inline, in_guide, plain, row_end
        if tag == value_tag:
            value = "".join(text) or None
        elif tag == cell_tag:
            letters = ref.rstrip("0123456789") if ref else None
            if letters and letters not in columns:
                columns[letters] = _column_index(letters)
            if kind == "inlineStr":
                if inline is None:
                    raise ValueError("text cell without text")
                cells[columns[letters] if letters else pos] = inline
            else:
                cells[columns[letters] if letters else pos] = shared[int(value)] if kind == "s" and value is not None else value
        elif tag == text_tag:
            if inline is not None and not in_guide:
                inline += "".join(text)
        elif tag == row_tag:
            rows.append((row_no, cells))
            row_end = parser.CurrentByteIndex + len(_ROW_END)
            if plain is None:
                plain = _plain_row(min(max(cells, default=-1) + 1, _PLAIN_COLUMNS))
        elif tag == guide_tag:
            in_guide = False

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
    parser.XmlDeclHandler = declaration
    with z.open(_first_sheet_path(z)) as sheet:
        rest = b""
        while chunk := sheet.read(_CHUNK_BYTES):
            rest, at = rest + chunk, 0
            while at < len(rest):
                stop = rest.find(_ROW_END, at) + len(_ROW_END)
                between_rows = utf8 and row_end == parsed
                if stop < len(_ROW_END):
                    if between_rows and len(rest) - at < _CHUNK_BYTES:
                        break
                    stop = len(rest)
                part, at = rest[at:stop], stop
                found = plain.fullmatch(part.decode(errors="surrogateescape")) if between_rows else None
                if found:
                    number, *texts = found.groups()
                    row_no = int(number)
                    yield row_no, {i // 3: shared[int(t)] if i % 3 == 0 else t for i, t in enumerate(texts) if t is not None}
                else:
                    parser.Parse(part, False)
                    parsed += len(part)
                    yield from rows
                    rows.clear()
            rest = rest[at:]
    parser.Parse(rest, True)
    yield from rows


def _raw_batch(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*rows), _RAW_ARROW)], schema=_RAW_ARROW)


def _decode(batches):
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            name = path.as_py().rsplit("/", 1)[-1]
            try:
                yield from _decode_file(name, content.as_py())
            except Exception:
                # Damage shows in many ways (archive, compression, XML, missing parts), and none may stop
                # the other files. One row without a header verdict stands for the damaged file.
                yield _raw_batch([[name] + [None] * (len(_RAW_ARROW) - 1)])


def _decode_file(name: str, content: bytes):
    z = zipfile.ZipFile(io.BytesIO(content))
    shift, date = _day_shift(z), UPLOAD_HEADER.index("Date")
    out = []
    header_pos = None
    for row_no, cells in _sheet_rows(z):
        if header_pos is None:
            names = {(v or "").strip(): i for i, v in cells.items()}
            header_pos = [names.get(h) for h in UPLOAD_HEADER]
            header_ok = all(p is not None for p in header_pos)
            header = [(cells.get(i) or "").strip() for i in range(max(cells, default=-1) + 1)]
            out.append([name, row_no] + [None] * len(UPLOAD_TARGETS) + [header_ok, header])
            continue
        values = [cells.get(p) or None for p in header_pos]
        if shift and values[date] and re.fullmatch(r"[0-9]+([.][0-9]+)?", values[date]):
            values[date] = str(decimal.Decimal(values[date]) + shift)
        out.append([name, row_no] + values + [header_ok, None])
        if len(out) >= _BATCH_ROWS:
            yield _raw_batch(out)
            out = []
    if out:
        yield _raw_batch(out)


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.{xlsx,xltx}") -> DataFrame:
    """Raw cell text of every row of every workbook under ``path``; header rows
    have the column names in ``header`` and no cells."""
    ship_by_value(__name__)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", "content").mapInArrow(_decode, RAW_SCHEMA)


def _serial_or_text(raw: Column) -> Column:
    """Date-time cell: a day serial (days since 1899-12-30, read as an exact
    decimal so microseconds survive) or, for text cells, an upload format."""
    micros = F.round(raw.try_cast("decimal(38,18)") * F.lit(86_400_000_000)).cast("bigint")
    serial = F.timestamp_add("MICROSECOND", micros, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))
    return F.when(raw.rlike(r"^[0-9]+([.][0-9]+)?$"), serial).otherwise(_parse_timestamp(raw))


def load_purchase_workbooks(spark: SparkSession, path: str, glob: str = "*.{xlsx,xltx}") -> dict:
    """Typed purchase rows and quarantined rows from a folder of workbooks.

    Returns ``{"parsed": every row with its reason, "rows": source_file +
    purchase columns, "quarantine": source_file, row_no, reason}``. Empty cells are NULL in any column.
    A file that cannot be decoded is quarantined without a row number; rows
    that were read before the damage stay in the result. Spark's reader leaves
    out files of 0 bytes.
    Numbers with a non-zero fractional part where an integer is expected,
    text in number columns and unreadable dates are quarantined.
    """
    raw = read_workbook_cells(spark, path, glob)
    integral = {c: F.when(F.contains(f"f_{c}", F.lit(".")), F.regexp_replace(f"f_{c}", r"\.0+$", "")).otherwise(F.col(f"f_{c}"))
                for c in ("cust_id", "age", "price", "quantity", "amount", "churn")}
    raw = raw.withColumns({f"f_{c}": e for c, e in integral.items()})
    typed = type_purchase_fields(raw, ts_parser=_serial_or_text, required=()).withColumn(
        "reason", F.when(F.col("header_ok").isNull(), F.lit("damaged_file"))
        .when(~F.col("header_ok") & F.col("header").isNull(), F.lit("bad_header")).otherwise(F.col("reason"))
    )
    parsed = typed.select("source_file", "row_no", *UPLOAD_TARGETS, "reason", "header")
    return {"parsed": parsed, "rows": workbook_rows(parsed), "quarantine": workbook_quarantine(parsed)}


def workbook_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull() & F.col("header").isNull()).select("source_file", *UPLOAD_TARGETS)


def workbook_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "row_no", "reason")


def workbook_metadata(parsed: DataFrame) -> DataFrame:
    """Per workbook with a readable header: its data rows, and the number and
    names of the columns in its file."""
    return parsed.where(F.col("row_no").isNotNull()).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_if(F.col("header").isNull()).alias("num_rows"), F.max("header").alias("column_names"),
    ).select("file_name", "num_rows", F.size("column_names").alias("num_columns"), "column_names")
