"""Signal analyses: summaries, distributions, bands, best cells, trends and histograms.

All are aggregations that Spark runs as partial (map-side) plus final
aggregates, so a profile holding a large share of the records is reduced in
every task before anything is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.signal import cell_key, epoch_seconds, quality, round2
from cellgauge.operators.ranking import top_n_within

BY_PROFILE = ("profile_id",)
_SCOPE = "_scope"


def _scoped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Pooled analyses (``by=()``) group on a constant column so joins stay equi-joins."""
    if by:
        return df, list(by)
    return df.withColumn(_SCOPE, F.lit(0)), [_SCOPE]

# Reference SQL (DuckDB) for the band of a reading `x`.
QUALITY_SQL_EXPR = (
    "CASE WHEN {x} IS NULL OR isnan({x}) OR {x} = 'infinity'::DOUBLE THEN 'Unknown' "
    "WHEN {x} >= -70 THEN 'Excellent' WHEN {x} >= -90 THEN 'Good' "
    "WHEN {x} >= -110 THEN 'Fair' WHEN {x} >= -120 THEN 'Poor' ELSE 'Very Poor' END"
)
ROUND2_SQL_EXPR = "(round_even(({x}) * 100, 0) / 100)"


def _sql_quality(x: str) -> str:
    return QUALITY_SQL_EXPR.format(x=x)


def _sql_round2(x: str) -> str:
    return ROUND2_SQL_EXPR.format(x=x)


# ---------------------------------------------------------------- per record


def signal_quality(records: DataFrame) -> DataFrame:
    """Band of every record's reading: id, profile_id, rsrp, quality."""
    return records.select("id", "profile_id", "rsrp", quality("rsrp").alias("quality"))


SIGNAL_QUALITY_SQL = f"SELECT id, profile_id, rsrp, {_sql_quality('rsrp')} AS quality FROM call_records"


def with_cell_key(records: DataFrame, name: str = "cell_key") -> DataFrame:
    return records.withColumn(name, cell_key())


def cell_keys(records: DataFrame) -> DataFrame:
    """Every record's full cell identity: id, cell_key."""
    return records.select("id", cell_key().alias("cell_key"))


CELL_KEY_SQL_EXPR = (
    "concat_ws('-', coalesce(mcc, 'None'), coalesce(mnc, 'None'), "
    "coalesce(lac, 'None'), coalesce(cell_id, 'None'))"
)
CELL_KEY_SQL = f"SELECT id, {CELL_KEY_SQL_EXPR} AS cell_key FROM call_records"


# ---------------------------------------------------------------- summaries


def signal_summary(records: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Counts, mean, extremes with their cells, and the band of the mean, per scope.

    Ties for the strongest or weakest reading go to the smallest id. A scope
    without readings has NULL in all but the two counts.
    """
    reading = F.col("rsrp").isNotNull()
    strongest_order = F.when(reading, F.struct(F.col("rsrp"), -F.col("id")))
    weakest_order = F.when(reading, F.struct(F.col("rsrp"), F.col("id")))
    agg = records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("rsrp").alias("analyzed_records"),
        F.avg("rsrp").alias("_avg"),
        F.max("rsrp").alias("strongest_rsrp"),
        F.max_by("cell_id", strongest_order).alias("strongest_cell"),
        F.min("rsrp").alias("weakest_rsrp"),
        F.min_by("cell_id", weakest_order).alias("weakest_cell"),
    )
    avg = round2("_avg")
    return agg.select(
        *by,
        "total_records",
        "analyzed_records",
        avg.alias("average_rsrp"),
        "strongest_rsrp",
        "strongest_cell",
        "weakest_rsrp",
        "weakest_cell",
        F.when(F.col("_avg").isNotNull(), quality(avg)).alias("quality"),
    )


def _summary_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    return f"""
WITH s AS (
  SELECT {sel}count(*)::BIGINT AS total_records, count(rsrp)::BIGINT AS analyzed_records,
         avg(rsrp) AS a, max(rsrp) AS strongest_rsrp, min(rsrp) AS weakest_rsrp,
         first(cell_id ORDER BY rsrp DESC, id) FILTER (WHERE rsrp IS NOT NULL) AS strongest_cell,
         first(cell_id ORDER BY rsrp, id) FILTER (WHERE rsrp IS NOT NULL) AS weakest_cell
  FROM call_records {grp})
SELECT {sel}total_records, analyzed_records, {_sql_round2('a')} AS average_rsrp,
       strongest_rsrp, strongest_cell, weakest_rsrp, weakest_cell,
       CASE WHEN a IS NULL THEN NULL ELSE {_sql_quality(_sql_round2('a'))} END AS quality
FROM s"""


SIGNAL_SUMMARY_SQL = _summary_sql("profile_id")
SIGNAL_SUMMARY_POOLED_SQL = _summary_sql("")


def network_type_distribution(records: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Rows per radio type label (NULL counted as Unknown), largest first."""
    label = F.coalesce(F.col("radio_type"), F.lit("Unknown")).alias("radio_type")
    out = records.groupBy(*by, label).agg(F.count(F.lit(1)).alias("records"))
    return out.orderBy(*by, F.desc("records"), "radio_type")


NETWORK_TYPE_DISTRIBUTION_SQL = """
SELECT profile_id, coalesce(radio_type, 'Unknown') AS radio_type, count(*)::BIGINT AS records
FROM call_records GROUP BY ALL"""


def call_type_distribution(records: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Rows per call type label (NULL counted as UNKNOWN) with the percentage share."""
    label = F.coalesce(F.col("call_type"), F.lit("UNKNOWN")).alias("call_type")
    scoped, keys = _scoped(records, by)
    counts = scoped.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("records"))
    # Totals come from the (small) label counts, not from a second pass over the records.
    totals = counts.groupBy(*keys).agg(F.sum("records").alias("_total"))
    joined = counts.join(totals, on=keys, how="inner")
    out = joined.select(
        *by,
        "call_type",
        "records",
        (F.lit(100.0) * F.col("records") / F.col("_total")).alias("share_pct"),
    )
    return out.orderBy(*by, F.desc("records"), "call_type")


CALL_TYPE_DISTRIBUTION_SQL = """
SELECT profile_id, coalesce(call_type, 'UNKNOWN') AS call_type, count(*)::BIGINT AS records,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY profile_id) AS share_pct
FROM call_records GROUP BY profile_id, 2"""

CALL_TYPE_DISTRIBUTION_POOLED_SQL = """
SELECT coalesce(call_type, 'UNKNOWN') AS call_type, count(*)::BIGINT AS records,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM call_records GROUP BY 1"""


def signal_quality_bands(records: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Rows per signal band, Unknown included; bands without rows are left out."""
    return records.groupBy(*by, quality("rsrp").alias("quality")).agg(
        F.count(F.lit(1)).alias("records")
    )


SIGNAL_QUALITY_BANDS_SQL = f"""
SELECT profile_id, {_sql_quality('rsrp')} AS quality, count(*)::BIGINT AS records
FROM call_records GROUP BY ALL"""


# ---------------------------------------------------------------- cells


def top_cells(records: DataFrame, n: int = 5, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """The n cells (by bare cell_id) with the best unrounded mean reading per scope."""
    cells = (
        records.filter(F.col("rsrp").isNotNull() & F.col("cell_id").isNotNull())
        .groupBy(*by, "cell_id")
        .agg(F.avg("rsrp").alias("_avg"), F.count(F.lit(1)).alias("samples"))
    )
    ranked = top_n_within(cells, by, [("_avg", "desc"), "cell_id"], n)
    return ranked.select(*by, "rank", "cell_id", round2("_avg").alias("avg_rsrp"), "samples")


def _top_cells_sql(by: str, n: int = 5) -> str:
    sel = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH c AS (
  SELECT {sel}cell_id, avg(rsrp) AS a, count(*)::BIGINT AS samples
  FROM call_records WHERE rsrp IS NOT NULL AND cell_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER ({part}ORDER BY a DESC, cell_id) AS rank FROM c)
SELECT {sel}rank::BIGINT AS rank, cell_id, {_sql_round2('a')} AS avg_rsrp, samples
FROM r WHERE rank <= {n}"""


TOP_CELLS_SQL = _top_cells_sql("profile_id")
TOP_CELLS_POOLED_SQL = _top_cells_sql("")


def cell_signal_table(records: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Mean reading and samples per full cell identity, best first."""
    out = (
        records.filter(F.col("rsrp").isNotNull() & F.col("cell_id").isNotNull())
        .groupBy(*by, cell_key().alias("cell_key"))
        .agg(
            F.min("cell_id").alias("cell_id"),
            F.avg("rsrp").alias("_avg"),
            F.count(F.lit(1)).alias("samples"),
        )
        .select(*by, "cell_key", "cell_id", round2("_avg").alias("avg_rsrp"), "samples")
    )
    return out.orderBy(*by, F.desc("avg_rsrp"), "cell_key")


CELL_SIGNAL_TABLE_SQL = f"""
SELECT profile_id, {CELL_KEY_SQL_EXPR} AS cell_key, min(cell_id) AS cell_id,
       {_sql_round2('avg(rsrp)')} AS avg_rsrp, count(*)::BIGINT AS samples
FROM call_records WHERE rsrp IS NOT NULL AND cell_id IS NOT NULL GROUP BY profile_id, 2"""


# ---------------------------------------------------------------- trends


def _period(kind: str, ts: Column) -> Column:
    day = F.to_date(ts)
    if kind == "D":
        return day
    if kind == "W":
        # Monday-to-Sunday weeks labelled with the closing Sunday (weekday: Monday = 0).
        return F.date_add(day, 6 - F.weekday(day))
    if kind == "M":
        return F.last_day(day)
    raise ValueError(f"unknown period kind {kind!r}")


_WIDTH = re.compile(r"^\s*(\d+)\s*(second|minute|hour)s?\s*$")


def interval_seconds(width: str | int) -> int:
    """Seconds of a bin width given as seconds or text such as '6 hours'.

    Only widths that divide a day are accepted, so bins align to midnight.
    """
    if isinstance(width, int):
        seconds = width
    else:
        m = _WIDTH.match(width.lower())
        if not m:
            raise ValueError(f"bin width {width!r} is not 'N seconds|minutes|hours'")
        seconds = int(m.group(1)) * {"second": 1, "minute": 60, "hour": 3600}[m.group(2)]
    if seconds <= 0 or 86400 % seconds != 0:
        raise ValueError(f"bin width of {seconds} s does not divide 24 hours")
    return seconds


def signal_trend(
    records: DataFrame, freq: str = "D", by: Sequence[str] = BY_PROFILE
) -> DataFrame:
    """Mean reading and samples per period, oldest first; empty periods are left out.

    ``freq`` is ``D`` (calendar day), ``W`` (week labelled with its Sunday), ``M``
    (month labelled with its last day) or a width dividing a day such as
    ``'6 hours'`` (bins labelled with their start time).
    """
    rows = records.filter(F.col("timestamp").isNotNull() & F.col("rsrp").isNotNull())
    if freq in ("D", "W", "M"):
        period = _period(freq, F.col("timestamp"))
    else:
        width = interval_seconds(freq)
        secs = epoch_seconds("timestamp")
        start = secs - F.pmod(secs, F.lit(width))
        period = F.timestamp_add("SECOND", start, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    out = (
        rows.groupBy(*by, period.alias("period"))
        .agg(F.avg("rsrp").alias("_avg"), F.count(F.lit(1)).alias("samples"))
        .select(*by, "period", round2("_avg").alias("avg_rsrp"), "samples")
    )
    return out.orderBy(*by, "period")


def _trend_sql(period: str) -> str:
    return f"""
SELECT profile_id, {period} AS period, {_sql_round2('avg(rsrp)')} AS avg_rsrp,
       count(*)::BIGINT AS samples
FROM call_records WHERE timestamp IS NOT NULL AND rsrp IS NOT NULL GROUP BY profile_id, 2"""


SIGNAL_TREND_DAILY_SQL = _trend_sql("CAST(timestamp AS DATE)")
SIGNAL_TREND_WEEKLY_SQL = _trend_sql(
    "CAST(CAST(timestamp AS DATE) + (6 - (isodow(timestamp) - 1)) * INTERVAL 1 DAY AS DATE)"
)
SIGNAL_TREND_MONTHLY_SQL = _trend_sql("last_day(CAST(timestamp AS DATE))")
SIGNAL_TREND_INTERVAL_6H_SQL = _trend_sql("time_bucket(INTERVAL 6 HOUR, timestamp)")


# ---------------------------------------------------------------- histogram


def duration_histogram(
    records: DataFrame, bins: int = 20, by: Sequence[str] = BY_PROFILE
) -> DataFrame:
    """Calls in ``bins`` equal duration bins from the least to the greatest duration.

    Bin of d is min(floor((d - lo) * bins / (hi - lo)), bins - 1) in exact decimal
    arithmetic; bins are half-open except the last. When lo = hi the range is
    lo - 0.5 to lo + 0.5 and every call falls in the middle bin. Every scope gets
    all bins, empty ones included. Calls without a duration are left out.
    """
    out_by = list(by)
    records = records.filter(F.col("duration").isNotNull())
    records, by = _scoped(records, by)
    ranges = records.groupBy(*by).agg(
        F.min("duration").alias("_lo"), F.max("duration").alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 0)
    d = F.col("duration").cast("decimal(20,0)")
    lo = F.col("_lo").cast("decimal(20,0)")
    hi = F.col("_hi").cast("decimal(20,0)")
    # Exact integer division: floor((d - lo) * bins / (hi - lo)) for d >= lo.
    exact = F.expr("_bin_num div _bin_den")
    bin_expr = F.when(
        F.col("_lo") < F.col("_hi"), F.least(exact, F.lit(bins - 1))
    ).otherwise(F.lit(bins // 2))
    # The ranges table has one row per scope; AQE broadcasts it when its measured size
    # is under the broadcast threshold and falls back to a shuffle join otherwise.
    with_range = (
        records.select(*by, "duration")
        .join(ranges, on=by, how="inner")
        .withColumn("_bin_num", ((d - lo) * bins).cast("decimal(38,0)"))
        .withColumn("_bin_den", F.when(F.col("_lo") < F.col("_hi"), (hi - lo).cast("decimal(38,0)")))
    )
    counts = with_range.groupBy(*by, bin_expr.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    grid = ranges.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo_d = F.col("_lo").cast("double")
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    equal = F.col("_lo") == F.col("_hi")
    lower = F.when(equal, lo_d - 0.5 + F.col("bin") * (1.0 / bins)).otherwise(
        lo_d + F.col("bin") * span / bins
    )
    upper = F.when(equal, lo_d - 0.5 + (F.col("bin") + 1) * (1.0 / bins)).otherwise(
        lo_d + (F.col("bin") + 1) * span / bins
    )
    out = grid.join(counts, on=[*by, "bin"], how="left").select(
        *out_by,
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
    )
    return out.orderBy(*out_by, "bin")


def _histogram_sql(by: str, bins: int = 20) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    join = f"USING ({by})" if by else "ON TRUE"
    return f"""
WITH r AS (SELECT {sel}min(duration) AS lo, max(duration) AS hi FROM call_records {grp} HAVING count(duration) > 0),
b AS (SELECT {sel}CASE WHEN lo < hi
          THEN least(((duration::HUGEINT - lo) * {bins}) // (hi::HUGEINT - lo), {bins - 1})
          ELSE {bins // 2} END::INTEGER AS bin
      FROM call_records JOIN r {join} WHERE duration IS NOT NULL),
c AS (SELECT {sel}bin, count(*)::BIGINT AS calls FROM b GROUP BY ALL),
g AS (SELECT r.*, s.bin::INTEGER AS bin FROM r, range({bins}) s(bin))
SELECT {'g.' + by + ', ' if by else ''}g.bin,
  CASE WHEN lo = hi THEN lo - 0.5 + g.bin * (1.0 / {bins}) ELSE lo + g.bin * (hi - lo)::DOUBLE / {bins} END AS lower,
  CASE WHEN lo = hi THEN lo - 0.5 + (g.bin + 1) * (1.0 / {bins}) ELSE lo + (g.bin + 1) * (hi - lo)::DOUBLE / {bins} END AS upper,
  coalesce(c.calls, 0)::BIGINT AS calls
FROM g LEFT JOIN c ON {'g.' + by + ' = c.' + by + ' AND ' if by else ''}g.bin = c.bin"""


DURATION_HISTOGRAM_SQL = _histogram_sql("profile_id")
DURATION_HISTOGRAM_POOLED_SQL = _histogram_sql("")
