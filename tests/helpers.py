"""Small record tables built by the tests."""

from __future__ import annotations

import datetime as dt

from cellgauge.sources.tables import RECORDS_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def records(spark, rows: list[dict]):
    """A call_records DataFrame; missing fields are NULL, ids default to row order."""
    names = [f.name for f in RECORDS_SCHEMA.fields]
    data = []
    for i, r in enumerate(rows, start=1):
        r = {"id": i, "profile_id": 1, **r}
        if isinstance(r.get("timestamp"), str):
            r["timestamp"] = ts(r["timestamp"])
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, RECORDS_SCHEMA)


def sample(spark, profile_id: int = 1, first_id: int = 1):
    """Eight calls of one device over two days (made up for the tests)."""
    base = [
        ("2025-03-04 07:15:10", "INCOMING", "0301 555 21", 95, "7701", "9", "NR", -70.0),
        ("2025-03-04 12:40:00", "MISSED", "0301 555 77", 0, "7702", "9", "NR", -122.0),
        ("2025-03-04 13:05:30", "MISSED", "0301 555 77", 0, "7702", "9", "NR", -124.0),
        ("2025-03-04 18:20:00", "MISSED", "0301 555 77", 0, "7702", "9", "WCDMA", -126.0),
        ("2025-03-05 06:00:00", "OUTGOING", "0301 555 30", 950, "7703", "12", "WCDMA", -89.0),
        ("2025-03-05 06:30:00", "OUTGOING", "0301 555 30", 1900, "7703", "12", "WCDMA", -100.0),
        ("2025-03-05 21:45:00", "VOICEMAIL", "0301 555 21", 475, "7701", "9", "NR", -77.0),
        ("2025-03-05 22:10:00", "INCOMING", "0301 555 21", 190, "7701", "9", "NR", -84.0),
    ]
    rows = [
        dict(
            id=first_id + i, profile_id=profile_id, timestamp=t, call_type=c, phone_number=p, duration=d,
            cell_id=cell, lac=lac, mcc="262", mnc="02", radio_type=radio, rsrp=rsrp,
        )
        for i, (t, c, p, d, cell, lac, radio, rsrp) in enumerate(base)
    ]
    return records(spark, rows)
