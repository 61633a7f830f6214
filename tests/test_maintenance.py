"""Keyed-table edits and coverage resolution on small tables built here."""

from __future__ import annotations

import datetime as dt

from cellgauge.operators import coverage as C
from cellgauge.operators import tables as TB
from cellgauge.plans import reports
from cellgauge.sources.tables import SCHEMAS
from tests.helpers import records

D = dt.datetime(2025, 1, 1)


def test_contact_edits_last_write_wins_and_repeat_is_stable(spark):
    contacts = spark.createDataFrame(
        [("+1", "Old", "n", D), ("+2", "Keep", "k", D)], SCHEMAS["contacts"]
    )
    # Made-up edit requests: padded and blank numbers included.
    changes = spark.createDataFrame(
        [(1, " +1 ", "A", "x", D), (2, "+1", "B", "", D), (3, "   ", "Z", "z", D), (4, "+3", "", None, D)],
        SCHEMAS["contact_changes"],
    )
    once = TB.upsert_contacts(contacts, changes)
    got = {r.phone_number: (r.label, r.notes) for r in once.collect()}
    assert got == {"+1": ("B", ""), "+2": ("Keep", "k"), "+3": ("", None)}
    twice = TB.upsert_contacts(once, changes)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_delete_profiles_reports_and_repeats_as_nothing(spark):
    profiles = spark.createDataFrame([(1, "a", D), (2, "b ", D)], SCHEMAS["profiles"])
    recs = records(spark, [dict(profile_id=1), dict(profile_id=1), dict(profile_id=2)])
    req = TB.deletion_requests(spark, ["a", "b", "a"])
    report, kept_p, kept_r = TB.delete_profiles(profiles, recs, req)
    assert {(r.name, r.existed, r.records_removed) for r in report.collect()} == {("a", True, 2), ("b", False, 0)}
    assert [r.name for r in kept_p.collect()] == ["b "] and kept_r.count() == 1
    again, _, kept_again = TB.delete_profiles(kept_p, kept_r, req)
    assert {(r.name, r.existed, r.records_removed) for r in again.collect()} == {("a", False, 0), ("b", False, 0)}
    assert kept_again.count() == 1


def test_tiers_and_tower_codes(spark):
    recs = records(
        spark,
        [
            dict(mcc="310", mnc="026", lac="20", cell_id="101", rsrp=-80.0),
            dict(mcc="310", mnc="260", lac="20", cell_id="102", rsrp=-90.0),
            dict(mcc="310", mnc="260", lac="20", cell_id="103", rsrp=-95.0),
            dict(mcc="310", mnc="260", lac=None, cell_id="104", rsrp=-95.0),
        ],
    )
    wanted = C.wanted_cells(recs)
    saved = spark.createDataFrame(
        [("310-026-20-101", 1.0, 2.0, "user_csv", D), ("310-260-20-102", None, 5.0, "user_csv", D)],
        SCHEMAS["cell_locations"],
    )
    uploads = spark.createDataFrame(
        [(1, "310-026-20-101", "9", "9"), (2, "310-260-20-102", " 3.5 ", "n/a"), (3, "310-260-20-102", "3", "4")],
        SCHEMAS["location_uploads"],
    )
    towers = spark.createDataFrame(
        [
            ("LTE", 310, 26, 20, 101, 7.0, 7.0, 100, 1, D),
            ("LTE", 310, 260, 20, 103, 0.0, -74.0, 100, 1, D),
            ("LTE", 310, 260, 20, 103, 5.0, -74.0, 100, 9, dt.datetime(2024, 1, 1)),
        ],
        SCHEMAS["towers"],
    )
    found = C.tower_lookup(wanted, towers)
    assert {(r.cell_key, r.lat) for r in found.collect()} == {("310-026-20-101", 7.0), ("310-260-20-103", 0.0)}
    resolved = C.resolve_cell_locations(wanted, saved, C.scan_cell_locations(uploads), found)
    got = {r.cell_key: (r.lat, r.lon, r.tier) for r in resolved.collect()}
    assert got == {"310-026-20-101": (1.0, 2.0, 1), "310-260-20-102": (3.0, 4.0, 2), "310-260-20-103": (0.0, -74.0, 3)}
    merged = C.upsert_cell_locations(saved, resolved, "2026-01-02 00:00:00")
    again = C.resolve_cell_locations(wanted, merged, C.scan_cell_locations(uploads), found)
    assert {r.tier for r in again.collect()} == {1}
    assert C.upsert_cell_locations(merged, again, "2026-01-03 00:00:00").count() == merged.count()


def test_merged_profiles_store_no_call_twice(spark):
    call = dict(timestamp="2025-05-01 10:00:00", phone_number="+1", call_type="MISSED", duration=0)
    recs = records(
        spark,
        [
            dict(call, profile_id=3, rsrp=-90.0),
            dict(call, profile_id=2, rsrp=-80.0),
            dict(call, profile_id=2, duration=5),
            dict(call, profile_id=1, duration=5),
            dict(call, profile_id=4),
            dict(call, profile_id=4),
        ],
    )
    merged = TB.merged_records(recs, [1, 3], 2)
    assert {(r.id, r.former_profile_id, r.kept_id) for r in merged.collect()} == {(1, 3, 1), (2, 2, 1), (3, 2, 3), (4, 1, 3)}
    after = TB.records_after_merge(recs, merged, [1, 3], 2)
    assert sorted((r.id, r.profile_id, r.rsrp) for r in after.filter("profile_id != 4").collect()) == [(1, 2, -90.0), (3, 2, None)]
    assert after.filter("profile_id = 4").count() == 2
    again = TB.merged_records(after, [1, 3], 2)
    assert again.filter("id != kept_id or former_profile_id != 2").isEmpty()


def test_tiles_hold_their_quarters(spark):
    places = [("a", 0.0, 0.0), ("b", 52.5, 13.4), ("c", -85.0511, 179.99), ("pole", 89.0, 0.0), ("edge", 0.0, 180.0)]
    cells = spark.createDataFrame([(k, 2, 1, -190.5) for k, _, _ in places], "cell_key string, readings long, weak long, rsrp_sum double")
    tiles = C.coverage_tiles(cells, spark.createDataFrame(places, "cell_key string, lat double, lon double")).collect()
    found = {(t.zoom, t.x, t.y): t.cells for t in tiles}
    assert {k for k in found if k[0] == 12} == {(12, 2048, 2048), (12, 2200, 1343), (12, 4095, 4095)}
    for zoom in range(12):
        for x, y in {(x, y) for z, x, y in found if z == zoom}:
            assert found[zoom, x, y] == sum(n for (z, a, b), n in found.items() if z == zoom + 1 and (a // 2, b // 2) == (x, y))
    assert found[0, 0, 0] == 3 and {t.avg_rsrp for t in tiles} == {-95.25}


def test_csv_export_is_read_back_in_small_files(spark, small_dir, monkeypatch):
    whole = reports.export_csv(spark, small_dir)
    monkeypatch.setattr(reports, "CSV_ROWS_PER_FILE", 500)
    cut = reports.export_csv(spark, small_dir)
    assert len(cut.inputFiles()) >= whole.count() / 500 > 1
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))
