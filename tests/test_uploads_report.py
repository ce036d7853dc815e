import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, data_dir
from tillroll.plans import report, uploads
from tillroll.sources import uploads as up

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _parse_ts(s):
    for fmt, pat in (("%Y-%m-%d %H:%M:%S", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                     ("%d/%m/%Y %H:%M", r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$")):
        if re.match(pat, s):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


def _brute_force(lines):
    """Parse upload lines one by one with Python's csv module."""
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    good, bad = {}, set()
    for name, rows in files.items():
        rows.sort()
        header = rows[0][1].rstrip("\r").lstrip("﻿") if rows[0][0] == 1 else None
        for no, line in rows:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1 or text.strip() == "" or text == header:
                continue
            fields = [f.strip() for f in next(csv.reader([text]))]
            if len(fields) != 11:
                bad.add((name, no))
                continue
            v = [f if f != "" else None for f in fields]
            ok = True

            def integer(x, required):
                nonlocal ok
                if x is None:
                    ok = ok and not required
                    return None
                if not INT.match(x) or not -2**63 <= int(x) < 2**63:
                    ok = False
                    return None
                return int(x)

            cust = integer(v[0], True)
            age = integer(v[2], False)
            ts = _parse_ts(v[4]) if v[4] is not None else None
            ok = ok and ts is not None
            price = integer(v[6], False)
            qty = integer(v[7], True)
            amt = integer(v[8], True)
            ret = None
            if v[9] is not None:
                if NUM.match(v[9]):
                    ret = float(v[9])
                else:
                    ok = False
            churn = integer(v[10], True)
            if ok:
                good[(name, no)] = (cust, v[1], age, v[3], ts, v[5], price, qty, amt, ret, churn)
            else:
                bad.add((name, no))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/purchase_uploads.parquet")
    parsed = up.parse_upload_lines(lines)
    good, bad = _brute_force(lines.collect())
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in parsed["rows"].collect()}
    assert got.keys() == good.keys()
    for k, row in got.items():
        assert row == good[k], (k, row, good[k])
    got_bad = {(r.file_name, r.line_no) for r in parsed["quarantine"].collect()}
    assert got_bad == bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metadata_matches_sql(spark, folder):
    base = data_dir(folder)
    assert_same_rows(uploads.upload_dataset_metadata(spark, base), base,
                     uploads.UPLOAD_DATASET_METADATA_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_round_trip(spark, folder):
    base = data_dir(folder)
    back = uploads.export_purchases_csv(spark, base)
    original = spark.read.parquet(f"{base}/purchases.parquet")
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_sales_report_and_replay(spark):
    base = data_dir("sf0.01")
    purchases = spark.read.parquet(f"{base}/purchases.parquet")
    run = report.run_sales_report(spark, purchases)
    cards = {r.kpi: r for r in run["cards"].collect()}
    for kpi in ("transactions", "income", "price", "returns", "churns", "total_clients",
                "recurring_clients", "new_clients", "loyal_clients", "satisfaction",
                "male_ratio", "female_ratio"):
        assert kpi in cards
    assert cards["total_clients"].rate == 100.0
    assert sum(1 for k in cards if k.startswith("category:")) == 5
    assert cards["income"].display_value.count(",") >= 1
    replayed = report.replay_kpi_cards(spark, run["results_root"]).collect()
    assert sorted(map(tuple, replayed)) == sorted(map(tuple, run["cards"].collect()))
    written = {r.result: r.rows_written for r in run["written"].collect()}
    assert set(written) == set(report.REPORT_RESULTS)
    assert written["gender_ratio"] == 1


def test_replay_fails_on_missing_result(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        report.replay_kpi_cards(spark, str(tmp_path / "nothing"))


def test_saved_results_read_back(spark):
    base = data_dir("odd")
    out = report.save_report_results(spark, base)
    assert out.count() == len(report.REPORT_RESULTS)


def test_upload_and_report(spark):
    cards = uploads.upload_and_report(spark, data_dir("sf0.01"))
    kpis = {r.kpi for r in cards.collect()}
    assert "transactions" in kpis and "female_ratio" in kpis


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_report_matches_sql(spark, folder):
    from rowcompare import assert_same_rows

    base = data_dir(folder)
    assert_same_rows(report.sales_report(spark, base), base, report.SALES_REPORT_SQL)


def test_saved_results_round_trip(spark, tmp_path):
    from tillroll.operators.cleaning import clean_purchases
    from tillroll.sources import results as saved

    clean = clean_purchases(spark.read.parquet(f"{data_dir('odd')}/purchases.parquet"))
    computed = report.report_results(report.report_inputs(clean))
    root = str(tmp_path / "results")
    written = {r.result: r.rows_written for r in saved.save_results(spark, computed, root).collect()}
    for name, schema in report.RESULT_SCHEMAS.items():
        back = saved.load_result(spark, root, name, schema)
        assert back.columns == computed[name].columns, name
        assert back.exceptAll(computed[name]).count() == 0, name
        assert computed[name].exceptAll(back).count() == 0, name
        assert written[name] == back.count()
