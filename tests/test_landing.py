"""Export files written here (made-up calls) read, matched and imported end to end."""

from __future__ import annotations

import datetime as dt
import csv
import io
import json
import math
import tempfile

import pytest
from cellgauge.plans.coverage import read_location_files
from cellgauge.sources.tables import SCHEMAS, read_table

HEADER = "timestamp,call_type,phone_number,duration,cell_id,lac,mcc,mnc,radio_type,signal_strength"
ROWS = [
    ["2025-03-04 07:15:10", "INCOMING", "0301 555 21", "95", "7701", "9", "262", "02", "NR", "-70"],
    ["2025-03-04 12:40:00", "MISSED", "0301 555 77", "0", "7702", "9", "262", "2", "NR", "-122"],
    ["2025-03-05 06:30:00", "OUTGOING", "0301 555 30", "1900", "7703", "12", "262", "02", "WCDMA", "-100"],
    ["2025-03-05 21:45:00", "VOICEMAIL", "0301 555 21", "475", "7701", "9", "262", "02", "NR", "-77"],
]
KEYS = HEADER.split(",")


def _write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _files(folder):
    csv_text = HEADER + "\n" + "\n".join(",".join(r) for r in ROWS) + "\n"
    records = [dict(zip(KEYS, r)) for r in ROWS]
    columns = {k: {str(i): r[j] for i, r in enumerate(ROWS)} for j, k in enumerate(KEYS)}
    return {
        "csv": _write(folder, "sample.CSV", csv_text),
        "copy": _write(folder, "copy.csv", csv_text),
        "array": _write(folder, "array.json", json.dumps(records)),
        "lines": _write(folder, "lines.json", "\n".join(json.dumps(r) for r in records)),
        "columns": _write(folder, "columns.json", json.dumps(columns)),
        "txt": _write(folder, "notes.txt", "hello"),
        "header_only": _write(folder, "header_only.csv", HEADER + "\n"),
        "no_number": _write(folder, "no_number.csv", "duration,cell_id\n10,101\n"),
        "quoted": _write(folder, "quoted.csv", 'timestamp,phone_number,notes\n2026-01-01 08:00:00,"+1, ext ""2""",\n'),
        "missing": f"{folder}/absent.csv",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_files_equal_a_plain_reader(spark, data_root, folder):
    files = read_table(spark, f"{data_root}/{folder}", "location_files")
    wanted, refused = {}, {}
    for f in files.filter("content IS NOT NULL").collect():
        reader = csv.DictReader(io.StringIO(f.content.removeprefix("\ufeff"), newline=""))
        if absent := {"cell_key", "lat", "lon"} - set(reader.fieldnames or []):
            refused[f.file_id] = absent
            continue
        wanted |= {(f.file_id, r["cell_key"]): tuple(map(number, (r["lat"], r["lon"]))) for r in reader if r["cell_key"]}
    paths = read_location_files(spark, files)
    assert {(r.file_id, r.cell_key): (r.lat, r.lon) for r in spark.read.parquet(paths["locations"]).collect()} == wanted
    assert {r.file_id: set(r.absent) for r in spark.read.parquet(paths["refused"]).collect()} == refused


def number(text: str | None) -> float | None:
    try:
        found = float((text or "").strip())
    except ValueError:
        return None
    return found if math.isfinite(found) else None


def test_odd_location_files(spark):
    texts = ['lon,x,lat,cell_key\n1,,2,k\n,"a\nb", 3.5 ,k\n4,,5,\n', "cell_key,lat\nk,1", "cell_key,lat,lon\n", 'cell_key,lat,lon\n"k', None, ""]
    files = spark.createDataFrame([(i, f"{i}.csv", t) for i, t in enumerate(texts)], SCHEMAS["location_files"])
    paths = read_location_files(spark, files)
    assert [tuple(r) for r in spark.read.parquet(paths["locations"]).collect()] == [(0, "k", 3.5, None)]
    assert {r.file_id: r.absent for r in spark.read.parquet(paths["refused"]).collect()} == {1: ["lon"], 3: ["cell_key", "lat", "lon"], 5: ["cell_key", "lat", "lon"]}
