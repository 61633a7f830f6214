"""Import steps on small manifests and lines built here (made-up exports)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellgauge.functions import clean
from cellgauge.session import staged
from cellgauge.sources import exports
from cellgauge.sources.tables import SCHEMAS

HEADER = ["timestamp", "call_type", "phone_number", "duration", "cell_id", "lac", "mcc", "mnc", "radio_type", "signal_strength"]


def manifest(spark, files):
    rows = []
    for f in files:
        rows.append(
            (f["file_id"], f.get("batch_id", 1), f.get("batch_pos", 0), f.get("profile_name", "dev"),
             f["path"], f.get("size", 100), f.get("header", HEADER), dt.datetime(2026, 1, 1))
        )
    return spark.createDataFrame(rows, SCHEMAS["export_files"])


def lines(spark, items):
    return spark.createDataFrame([(fid, n, fields) for fid, n, fields in items], SCHEMAS["export_rows"])


def one(spark, expr, value):
    return spark.range(1).select(expr(F.lit(value).cast("string")).alias("v")).collect()[0].v


def test_clean_duration(spark):
    got = [one(spark, clean.clean_duration, v) for v in ["12.9", "-12.9", "abc", "5d", "inf", None, " 125.0 ", "1e3"]]
    assert got == [12, -12, 0, 0, 0, 0, 125, 1000]


def test_clean_rsrp(spark):
    got = [one(spark, clean.clean_rsrp, v) for v in ["-85", "-85 dBm", "NaN", "", " -90.5\t", "-1e2", None]]
    assert got == [-85.0, None, None, None, -90.5, -100.0, None]


def test_clean_call_type_and_number(spark):
    assert [one(spark, clean.clean_call_type, v) for v in [" missed\t", "", "nan", "None", "1", None]] == [
        "MISSED", None, None, None, "1", None
    ]
    assert [one(spark, clean.clean_phone_number, v) for v in [" +4477 ", None, "None", "nan", "NaN", "(212) 000"]] == [
        "+4477", "", "", "", "NaN", "(212) 000"
    ]


def test_clean_timestamp_formats(spark):
    def parse(v, epoch=False):
        return spark.range(1).select(clean.clean_timestamp(F.lit(v), epoch).alias("v")).collect()[0].v

    assert parse("2026-01-01T08:00:00.9+02:00") == dt.datetime(2026, 1, 1, 8, 0, 0)
    assert parse("01/02/2026 08:00") == dt.datetime(2026, 1, 2, 8, 0, 0)
    assert parse("1/2/2026") == dt.datetime(2026, 1, 2)
    assert parse(" 2026-01-01 08:00 ") == dt.datetime(2026, 1, 1, 8, 0)
    assert parse("2026-02-30 00:00:00") is None and parse("junk") is None
    assert parse("1735707415", True) == dt.datetime(2025, 1, 1, 4, 56, 55)
    assert parse("1735707415000", True) == dt.datetime(2025, 1, 1, 4, 56, 55)
    assert parse("1735707415000", False) is None


def test_header_matching_and_aliases(spark):
    files = manifest(spark, [dict(file_id=1, path="a.CSV", header=[" Number ", "phone", "Type", "Phone Number", "Date"])])
    got = {r.position: r.canonical for r in exports.normalize_columns(files).collect()}
    assert got == {0: "phone_number", 1: "phone_number", 2: "call_type", 3: None, 4: None}


def test_rejects_in_order(spark):
    files = manifest(
        spark,
        [
            dict(file_id=1, path="missing.csv", size=None),
            dict(file_id=2, path="notes.txt"),
            dict(file_id=3, path="bad.csv", header=None),
            dict(file_id=4, path="header_only.csv"),
            dict(file_id=5, path="no_number.csv", header=["duration", "cell_id"]),
            dict(file_id=6, path="blank_numbers.json"),
            dict(file_id=7, path="good.csv"),
            dict(file_id=8, path="long_line.csv"),
        ],
    )
    good = ["2026-01-01 08:00:00", "MISSED", "+1", "0", "101", "20", "310", "260", "LTE", "-80"]
    rows = lines(
        spark,
        [
            (5, 1, ["10", "101"]),
            (6, 1, ["junk", "MISSED", "NA", "0", None, None, None, None, None, None]),
            (7, 1, ["junk"] + good[1:]),
            (8, 1, good + ["extra"]),
        ],
    )
    reasons = {r.file_id: r.reason for r in exports.import_rejects(files, rows).collect()}
    assert reasons == {
        1: "not_found", 2: "unsupported_format", 3: "unreadable", 4: "empty",
        5: "missing_required", 6: "missing_required", 8: "unreadable",
    }


def test_leftmost_present_alias_wins(spark):
    files = manifest(spark, [dict(file_id=1, path="a.csv", header=["timestamp", "Number", "phone"])])
    rows = lines(spark, [(1, 1, ["2026-01-01", "+111", "+222"]), (1, 2, ["2026-01-01", "NA", "+333"]), (1, 3, ["2026-01-01", ""])])
    got = {(r.line_no, r.value, r.source_position) for r in exports.coalesce_aliases(files, rows).collect()}
    assert got == {(1, "+111", 1), (2, "+333", 2), (3, None, None)}


def test_arrival_order_with_gaps_in_line_numbers(spark, monkeypatch):
    monkeypatch.setattr(exports, "LINE_BUCKET", 4)
    good = ["2026-01-01 08:00:00", "MISSED", "+1", "0", "101", "20", "310", "260", "LTE", "-80"]
    files = manifest(spark, [dict(file_id=7, path="b.csv", batch_pos=1), dict(file_id=3, path="a.csv", batch_pos=0)])
    items = [(3, 1, good), (3, 2, good), (3, 3, good), (3, 4, good), (3, 5, good),
             (7, 2, good), (7, 5, good), (7, 9, good), (7, 10, good), (7, 11, good)]
    got = sorted((r.file_id, r.line_no, r.seq) for r in exports.union_exports(files, lines(spark, items)).collect())
    assert got == [(3, n, n) for n in range(1, 6)] + [(7, 2, 6), (7, 5, 7), (7, 9, 8), (7, 10, 9), (7, 11, 10)]
