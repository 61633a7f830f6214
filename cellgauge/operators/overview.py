"""One dashboard row per profile: size, signal summary, best cell and alert counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.config import DEFAULTS, Thresholds
from cellgauge.functions.signal import quality, round2
from cellgauge.operators.alerts import _outlier_rows, baseline_columns, missed_call_bursts
from cellgauge.operators.signal import top_cells


def profile_overview(profiles: DataFrame, records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Every profile (empty ones included) with record count, readings, rounded
    mean and its band, best cell, signal-alert severity, long calls, duration
    outliers and numbers with a missed-call burst.

    The counting parts share one aggregation over the records; the best cell,
    outliers and bursts each need their own grouping. All parts are one row per
    profile and are left-joined to the profiles table.
    """
    base = records.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count("rsrp").alias("analyzed_records"),
        F.avg("rsrp").alias("_avg"),
        F.count_if(F.col("rsrp") <= F.lit(t.very_poor_signal)).alias("_vp"),
        F.count_if(F.col("rsrp") <= F.lit(t.poor_signal)).alias("_p"),
        F.count_if(F.coalesce(F.col("duration"), F.lit(0)) >= F.lit(t.long_call)).alias("long_calls"),
        *baseline_columns(),
    )
    best = top_cells(records, n=1).select("profile_id", F.col("cell_id").alias("top_cell"))
    outliers = _outlier_rows(records, t.outlier_multiplier, ["profile_id"], base).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("outliers")
    )
    bursts = missed_call_bursts(records, t.missed_count, t.missed_window_hours).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("missed_call_numbers")
    )
    p = profiles.select(F.col("id").alias("profile_id"), "name")
    joined = (
        p.join(base, "profile_id", "left")
        .join(best, "profile_id", "left")
        .join(outliers, "profile_id", "left")
        .join(bursts, "profile_id", "left")
    )
    avg = round2("_avg")
    zero = F.lit(0).cast("long")
    severity = F.when(F.col("_vp") > 0, "critical").when(F.col("_p") > 0, "warning")
    return joined.select(
        "profile_id",
        "name",
        F.coalesce("record_count", zero).alias("record_count"),
        F.coalesce("analyzed_records", zero).alias("analyzed_records"),
        avg.alias("average_rsrp"),
        F.when(F.col("_avg").isNotNull(), quality(avg)).alias("quality"),
        "top_cell",
        severity.alias("signal_severity"),
        F.coalesce("long_calls", zero).cast("long").alias("long_calls"),
        F.coalesce("outliers", zero).alias("outliers"),
        F.coalesce("missed_call_numbers", zero).alias("missed_call_numbers"),
    )


PROFILE_OVERVIEW_SQL = """
WITH b AS (SELECT profile_id, count(*) AS record_count, count(rsrp) AS analyzed_records, avg(rsrp) AS a,
                  count_if(rsrp <= -120) AS vp, count_if(rsrp <= -100) AS p,
                  count_if(coalesce(duration, 0) >= 1800) AS long_calls FROM call_records GROUP BY 1),
c AS (SELECT profile_id, cell_id, avg(rsrp) AS a FROM call_records
      WHERE rsrp IS NOT NULL AND cell_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT profile_id, cell_id AS top_cell FROM
         (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY a DESC, cell_id) AS rn FROM c) WHERE rn = 1),
conn AS (SELECT * FROM call_records WHERE duration > 0),
s AS (SELECT profile_id, count(*) AS n, avg(duration) AS m FROM conn GROUP BY 1),
o AS (SELECT conn.profile_id, count(*) AS outliers FROM conn JOIN s USING (profile_id)
      WHERE s.n >= 2 AND conn.duration > 3.0 * s.m GROUP BY 1),
m AS (SELECT profile_id, phone_number, timestamp FROM call_records WHERE call_type = 'MISSED' AND timestamp IS NOT NULL),
w AS (SELECT profile_id, phone_number, count(*) OVER (PARTITION BY profile_id, phone_number ORDER BY timestamp
             RANGE BETWEEN CURRENT ROW AND INTERVAL 24 HOUR FOLLOWING) AS n FROM m),
bu AS (SELECT profile_id, count(DISTINCT phone_number) AS k FROM w WHERE n >= 3 GROUP BY 1)
SELECT pr.id AS profile_id, pr.name, coalesce(b.record_count, 0)::BIGINT AS record_count,
       coalesce(b.analyzed_records, 0)::BIGINT AS analyzed_records,
       round_even(b.a * 100, 0) / 100 AS average_rsrp,
       CASE WHEN b.a IS NULL THEN NULL
            WHEN round_even(b.a * 100, 0) / 100 >= -70 THEN 'Excellent' WHEN round_even(b.a * 100, 0) / 100 >= -90 THEN 'Good'
            WHEN round_even(b.a * 100, 0) / 100 >= -110 THEN 'Fair' WHEN round_even(b.a * 100, 0) / 100 >= -120 THEN 'Poor'
            ELSE 'Very Poor' END AS quality,
       best.top_cell,
       CASE WHEN b.vp > 0 THEN 'critical' WHEN b.p > 0 THEN 'warning' END AS signal_severity,
       coalesce(b.long_calls, 0)::BIGINT AS long_calls, coalesce(o.outliers, 0)::BIGINT AS outliers,
       coalesce(bu.k, 0)::BIGINT AS missed_call_numbers
FROM profiles pr LEFT JOIN b ON b.profile_id = pr.id LEFT JOIN best ON best.profile_id = pr.id
LEFT JOIN o ON o.profile_id = pr.id LEFT JOIN bu ON bu.profile_id = pr.id"""
