"""Imports into a store: stops at every step, other imports in between, and repeated files.

All calls are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import tempfile

import duckdb
import pytest

from cellgauge.operators.ingest_sql import APPEND_NEW_RECORDS_SQL
from cellgauge.plans import ingest as plans
from cellgauge.sources.tables import SCHEMAS
from tests.helpers import records

RUN_TIME = "2026-01-02 00:00:00"
CALL = "2025-03-04 07:{:02d}:00,MISSED,0301,0,7701,-70"


def calls(*minutes: int) -> str:
    return "\n".join(["timestamp,call_type,phone_number,duration,cell_id,rsrp", *map(CALL.format, minutes)])


@pytest.fixture
def store(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], SCHEMAS["call_records"]).write.parquet(f"{folder}/in/call_records.parquet")
    profiles = [(1, "old", dt.datetime(2025, 1, 1))]
    spark.createDataFrame(profiles, SCHEMAS["profiles"]).write.parquet(f"{folder}/in/profiles.parquet")
    plans.seed_store(spark, f"{folder}/in", f"{folder}/store")
    return f"{folder}/store"


def contents(spark, store) -> list[tuple]:
    """Profile and minute of each stored record; ids must be unique."""
    rows = plans.stored_records(spark, store).collect()
    assert len({r.id for r in rows}) == len(rows)
    names = {r.id: r.name for r in plans._current_profiles(spark, f"{store}/profiles").collect()}
    return sorted((names[r.profile_id], r.timestamp.minute) for r in rows)


def test_a_new_store_has_one_file_for_each_small_profile(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls_of_20 = records(spark, [dict(profile_id=i % 20) for i in range(200)])
    for _ in range(4):
        calls_of_20.coalesce(1).write.mode("append").parquet(f"{folder}/in/call_records.parquet")
    spark.createDataFrame([], SCHEMAS["profiles"]).write.parquet(f"{folder}/in/profiles.parquet")
    plans.seed_store(spark, f"{folder}/in", f"{folder}/store")
    stored = plans.stored_records(spark, f"{folder}/store")
    assert stored.count() == 800
    assert len(stored.inputFiles()) == 20


def from_csv(text: str) -> list[dict]:
    first, *rest = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
    return [dict(zip(first, x)) for x in rest]


def from_json(text: str) -> list[dict]:
    try:
        found = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return [json.loads(line, parse_int=str, parse_float=str) for line in text.splitlines() if line.strip()]
    if isinstance(found, dict):
        columns = {k: v if isinstance(v, dict) else dict(enumerate(v)) for k, v in found.items()}
        return [{k: c[i] for k, c in columns.items() if i in c} for i in next(iter(columns.values()))]
    return found
