"""Property checks against brute force on generated rows, including a hot group."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cellgauge.operators import signal as S
from cellgauge.operators.ranking import rank_within
from tests.helpers import records

T0 = dt.datetime(2026, 1, 1)


def brute_bursts(rows, count=3, hours=24):
    out = {}
    keyed = {}
    for r in rows:
        if r["call_type"] == "MISSED" and r["timestamp"] is not None:
            keyed.setdefault((r["profile_id"], r["phone_number"]), []).append(r["timestamp"])
    for key, times in keyed.items():
        for t0 in sorted(times):
            n = sum(1 for t in times if t0 <= t <= t0 + dt.timedelta(hours=hours))
            if n >= count:
                out[key] = (t0, n)
                break
    return out


def test_ranking_spreads_a_hot_group_and_numbers_it_exactly(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        profile = 1 if i % 3 else rng.randint(2, 40)  # profile 1 holds two thirds of the rows
        rows.append((i, profile, rng.randint(0, 50)))
    df = spark.createDataFrame(rows, "id long, profile_id long, score long").repartition(5)
    ranked = rank_within(df, ["profile_id"], [("score", "desc"), "id"]).collect()
    expected = {}
    for p in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == p), key=lambda r: (-r[2], r[0]))
        expected.update({r[0]: k + 1 for k, r in enumerate(members)})
    assert {r.id: r.rank for r in ranked} == expected


def brute_histogram(durations, bins=20):
    lo, hi = min(durations), max(durations)
    counts = [0] * bins
    for d in durations:
        b = bins // 2 if lo == hi else min((d - lo) * bins // (hi - lo), bins - 1)
        counts[b] += 1
    return counts


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.one_of(st.integers(-5, 40), st.integers(10**15, 10**15 + 3))),
        min_size=1,
        max_size=30,
    )
)
def test_histogram_equals_brute_force(spark, items):
    df = records(spark, [dict(profile_id=p, duration=d) for p, d in items])
    got = {}
    for r in S.duration_histogram(df).collect():
        got.setdefault(r.profile_id, [0] * 20)[r.bin] = r.calls
    want = {p: brute_histogram([d for q, d in items if q == p]) for p in {p for p, _ in items}}
    assert got == want
