"""Plan properties: pruning and pushdown reach the scan, scratch tables can be removed."""

from __future__ import annotations

import tempfile
from cellgauge.operators import records as R
from cellgauge.operators import signal as S
from cellgauge.operators.ranking import rank_within
from cellgauge.session import remove_scratch
from cellgauge.sources.tables import RECORDS_SCHEMA, read_table
from tests.helpers import records


def test_one_profile_prunes_partitions(spark, small_dir):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, small_dir, "call_records").write.partitionBy("profile_id").parquet(f"{store}/records")
    recs = spark.read.schema(RECORDS_SCHEMA).parquet(f"{store}/records")
    df = R.records_for_profile(recs, read_table(spark, small_dir, "profiles"), 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(profile_id" in plan and "= 1)" in plan
    assert df.count() == recs.filter("profile_id = 1").count()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    recs = read_table(spark, small_dir, "call_records")
    one = R.records_for_profile(recs, read_table(spark, small_dir, "profiles"), 1)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(profile_id), EqualTo(profile_id,1)]" in plan
    summary = S.signal_summary(recs)
    read_schema = summary._jdf.queryExecution().executedPlan().toString().split("ReadSchema:")[1].split("\n")[0]
    assert "phone_number" not in read_schema and "rsrp" in read_schema


def test_scratch_tables_are_removed_after_use(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 1, 3)], "id long, g long, v long")
    ranked = rank_within(df, ["g"], ["v", "id"])
    assert sorted((r.id, r.rank) for r in ranked.collect()) == [(1, 2), (2, 1)]
    assert remove_scratch(spark) >= 1
    assert remove_scratch(spark) == 0


def test_scratch_scope_removes_only_its_own_folders(spark):
    import os

    from cellgauge.session import scratch_scope

    df = spark.createDataFrame([(1, 1, 5), (2, 1, 3)], "id long, g long, v long")
    outside = rank_within(df, ["g"], ["v", "id"])
    with scratch_scope(spark):
        inside = rank_within(df, ["g"], ["v", "id"])
        assert inside.count() == 2
    assert outside.count() == 2
    assert remove_scratch(spark) == 1
    assert os.path.isdir(spark.sparkContext.getCheckpointDir().replace("file:", ""))


def _scans(df, table: str) -> int:
    """How often the plan reads ``table``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and f"{table}.parquet" in line for line in plan.splitlines())
