"""Report tables: the summary in metric/value form and the tables behind charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.operators.signal import signal_summary

BY_PROFILE = ("profile_id",)
# Summary metrics in report order; cell metrics are text.
SUMMARY_METRICS = (
    "total_records",
    "analyzed_records",
    "average_rsrp",
    "strongest_rsrp",
    "strongest_cell",
    "weakest_rsrp",
    "weakest_cell",
)
TEXT_METRICS = ("strongest_cell", "weakest_cell")


def summary_metrics(records: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """The signal summary as one row per scope and metric: position, metric,
    value_num (numbers) or value_text (cells). Scopes without records get none."""
    summary = signal_summary(records, by).filter(F.col("total_records") > 0)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(m).alias("metric"),
                (F.lit(None).cast("double") if m in TEXT_METRICS else F.col(m).cast("double")).alias("value_num"),
                (F.col(m) if m in TEXT_METRICS else F.lit(None).cast("string")).alias("value_text"),
            )
            for i, m in enumerate(SUMMARY_METRICS)
        ]
    )
    return summary.select(*by, F.explode(entries).alias("_m")).select(
        *by,
        F.col("_m.position").cast("int").alias("position"),
        "_m.metric",
        "_m.value_num",
        "_m.value_text",
    )


def _metrics_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    return f"""
WITH s AS (
  SELECT {sel}count(*)::DOUBLE AS total_records, count(rsrp)::DOUBLE AS analyzed_records,
         round_even(avg(rsrp) * 100, 0) / 100 AS average_rsrp, max(rsrp) AS strongest_rsrp, min(rsrp) AS weakest_rsrp,
         first(cell_id ORDER BY rsrp DESC, id) FILTER (WHERE rsrp IS NOT NULL) AS strongest_cell,
         first(cell_id ORDER BY rsrp, id) FILTER (WHERE rsrp IS NOT NULL) AS weakest_cell
  FROM call_records WHERE profile_id IN (SELECT id FROM profiles) {grp} HAVING count(*) > 0)
SELECT {sel}1 AS position, 'total_records' AS metric, total_records AS value_num, NULL::VARCHAR AS value_text FROM s
UNION ALL SELECT {sel}2, 'analyzed_records', analyzed_records, NULL FROM s
UNION ALL SELECT {sel}3, 'average_rsrp', average_rsrp, NULL FROM s
UNION ALL SELECT {sel}4, 'strongest_rsrp', strongest_rsrp, NULL FROM s
UNION ALL SELECT {sel}5, 'strongest_cell', NULL, strongest_cell FROM s
UNION ALL SELECT {sel}6, 'weakest_rsrp', weakest_rsrp, NULL FROM s
UNION ALL SELECT {sel}7, 'weakest_cell', NULL, weakest_cell FROM s"""


REPORT_TABLES_SQL = _metrics_sql("profile_id")
REPORT_TABLES_POOLED_SQL = _metrics_sql("")
