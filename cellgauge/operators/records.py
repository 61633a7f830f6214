"""Record views: scope joins, listings, searches and the readable listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.config import LISTING_COLUMNS, OUTLIER_COLUMNS, WEAK_SIGNAL_COLUMNS
from cellgauge.functions.signal import quality
from cellgauge.operators.ranking import rank_within, top_n_within

BY_PROFILE = ("profile_id",)
DASH = "—"
PRESETS = {"weak_signal": WEAK_SIGNAL_COLUMNS, "outliers": OUTLIER_COLUMNS, "listing": LISTING_COLUMNS}
LOG_TYPES = ("INCOMING", "OUTGOING", "MISSED")


def _newest_first() -> list:
    return [("timestamp", "desc_nulls_last"), "id"]

_VIEW = ("id", "timestamp", "call_type", "phone_number", "duration")


def records_with_names(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every record whose profile exists, with ``profile_name``.

    profiles is a dimension table (one row per profile): AQE broadcasts it while its
    measured size is under the threshold and uses a shuffle join beyond that.
    """
    names = profiles.select(F.col("id").alias("profile_id"), F.col("name").alias("profile_name"))
    return records.join(names, on="profile_id", how="inner").select(*records.columns, "profile_name")


RECORDS_ALL_PROFILES_SQL = """
SELECT r.*, p.name AS profile_name FROM call_records r JOIN profiles p ON r.profile_id = p.id"""


def records_for_profile(records: DataFrame, profiles: DataFrame, profile_id: int) -> DataFrame:
    """One profile's records with its name. The filter reaches the Parquet scan
    (and prunes partitions where the table is partitioned by profile_id)."""
    pid = F.lit(profile_id).cast("long")
    return records_with_names(
        records.filter(F.col("profile_id") == pid), profiles.filter(F.col("id") == pid)
    )


RECORDS_FOR_PROFILE_SQL = RECORDS_ALL_PROFILES_SQL + " WHERE r.profile_id = 1"


def profile_record_counts(profiles: DataFrame, records: DataFrame) -> DataFrame:
    """Every profile with its number of records (0 when none), by name then id."""
    counts = records.groupBy("profile_id").agg(F.count(F.lit(1)).alias("record_count"))
    out = profiles.join(counts, profiles["id"] == counts["profile_id"], "left").select(
        profiles["id"], "name", "created_at", F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count")
    )
    return out.orderBy("name", "id")


PROFILE_RECORD_COUNTS_SQL = """
SELECT p.id, p.name, p.created_at, count(r.id)::BIGINT AS record_count
FROM profiles p LEFT JOIN call_records r ON r.profile_id = p.id GROUP BY ALL"""


def _ranked_view(rows: DataFrame, by: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    ranked = rank_within(rows.select(*by, *_VIEW, *extra), by, _newest_first())
    return ranked.select(*by, "rank", *_VIEW, *extra)


def call_log(records: DataFrame, types: Sequence[str] = LOG_TYPES, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Calls of the given types (exact match), newest first with NULL times last."""
    return _ranked_view(records.filter(F.col("call_type").isin(*types)), by)


_RANK_NEWEST_SQL = "(row_number() OVER (PARTITION BY profile_id ORDER BY timestamp DESC NULLS LAST, id))::BIGINT AS rank"
CALL_LOG_SQL = f"""
SELECT profile_id, {_RANK_NEWEST_SQL}, id, timestamp, call_type, phone_number, duration
FROM call_records WHERE call_type IN ('INCOMING', 'OUTGOING', 'MISSED')"""


def search_number(records: DataFrame, term: str, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Records whose number contains ``term`` literally (case-sensitive), newest first.
    An empty term matches every record."""
    return _ranked_view(records.filter(F.coalesce("phone_number", F.lit("")).contains(F.lit(term))), by)


SEARCH_NUMBER_SQL = f"""
SELECT profile_id, {_RANK_NEWEST_SQL}, id, timestamp, call_type, phone_number, duration
FROM call_records WHERE contains(phone_number, '+44')"""


def search_number_regex(records: DataFrame, pattern: str, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Records whose number matches the Java regular expression anywhere.
    An invalid pattern raises when the query runs."""
    return _ranked_view(records.filter(F.col("phone_number").rlike(pattern)), by)


SEARCH_NUMBER_REGEX_SQL = f"""
SELECT profile_id, {_RANK_NEWEST_SQL}, id, timestamp, call_type, phone_number, duration
FROM call_records WHERE regexp_matches(phone_number, '\\(\\d{{3}}\\) 000-')"""


def recent_records(records: DataFrame, n: int = 50, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """The newest ``n`` records per scope with how many more remain."""
    by = list(by)
    keys = by or ["_scope"]
    if not by:
        records = records.withColumn("_scope", F.lit(0))
    keep = top_n_within(records, keys, _newest_first(), n)
    counts = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    shown = F.least(F.col("_total"), F.lit(n))
    joined = keep.join(counts, on=keys, how="inner")
    return joined.select(
        *by, "rank", "id", "timestamp", "call_type", "phone_number", "duration",
        "radio_type", "rsrp", "cell_id", (F.col("_total") - shown).cast("long").alias("remaining"),
    )


RECENT_RECORDS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY timestamp DESC NULLS LAST, id) AS rank,
                  count(*) OVER (PARTITION BY profile_id) AS total FROM call_records)
SELECT profile_id, rank::BIGINT AS rank, id, timestamp, call_type, phone_number, duration, radio_type, rsrp, cell_id,
       (total - least(total, 50))::BIGINT AS remaining
FROM r WHERE rank <= 50"""


def display_columns(df: DataFrame, columns: Sequence[str] | str) -> DataFrame:
    """Narrow to the requested columns that exist, in the requested order; keep all
    columns when none exists. ``columns`` may name a preset."""
    wanted = PRESETS[columns] if isinstance(columns, str) else tuple(columns)
    present = [c for c in wanted if c in df.columns]
    return df.select(*present) if present else df


DISPLAY_COLUMNS_SQL = "SELECT timestamp, phone_number, cell_id, radio_type, rsrp FROM call_records"


def _dash_if(cond: Column, value: Column) -> Column:
    return F.when(cond, F.lit(DASH)).otherwise(value)


def readable_records(records: DataFrame) -> DataFrame:
    """The listing for people: times as text, type in title case, durations as
    ``2m 05s`` or ``45s``, signal as ``-85 dBm (Good)``, and a dash for gaps."""
    ts, ct, d, r, cell = (F.col(c) for c in ("timestamp", "call_type", "duration", "rsrp", "cell_id"))
    minutes = F.floor(d / 60).cast("long")
    seconds = (d - minutes * 60).cast("long")
    duration_text = F.when(d.isNull() | (d <= 0), F.lit(DASH)).when(
        d >= 60, F.format_string("%dm %02ds", minutes, seconds)
    ).otherwise(F.format_string("%ds", d))
    return records.select(
        "id",
        "profile_id",
        _dash_if(ts.isNull(), F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).alias("when_text"),
        _dash_if(ct.isNull() | (ct == ""), F.initcap(ct)).alias("type_text"),
        "phone_number",
        duration_text.alias("duration_text"),
        _dash_if(r.isNull(), F.format_string("%.0f dBm (%s)", F.rint(r), quality(r))).alias("signal_text"),
        _dash_if(cell.isNull() | cell.isin("", "None"), cell).alias("cell_text"),
    )


READABLE_RECORDS_SQL = """
SELECT id, profile_id,
  CASE WHEN timestamp IS NULL THEN '—' ELSE strftime(timestamp, '%Y-%m-%d %H:%M:%S') END AS when_text,
  CASE WHEN call_type IS NULL OR call_type = '' THEN '—'
       ELSE array_to_string(list_transform(string_split(call_type, ' '),
              lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS type_text,
  phone_number,
  CASE WHEN duration IS NULL OR duration <= 0 THEN '—'
       WHEN duration >= 60 THEN printf('%dm %02ds', duration // 60, duration % 60)
       ELSE printf('%ds', duration) END AS duration_text,
  CASE WHEN rsrp IS NULL THEN '—'
       ELSE printf('%.0f dBm (%s)', round_even(rsrp, 0),
            CASE WHEN isnan(rsrp) OR rsrp = 'infinity'::DOUBLE THEN 'Unknown' WHEN rsrp >= -70 THEN 'Excellent'
                 WHEN rsrp >= -90 THEN 'Good' WHEN rsrp >= -110 THEN 'Fair' WHEN rsrp >= -120 THEN 'Poor'
                 ELSE 'Very Poor' END) END AS signal_text,
  CASE WHEN cell_id IS NULL OR cell_id IN ('', 'None') THEN '—' ELSE cell_id END AS cell_text
FROM call_records"""


def list_contacts(contacts: DataFrame) -> DataFrame:
    """All contacts ranked by label (byte order, NULL first), then number."""
    ranked = rank_within(contacts, [], [("label", "asc_nulls_first"), "phone_number"])
    return ranked.select("rank", "phone_number", "label", "notes", "updated_at")


LIST_CONTACTS_SQL = """
SELECT (row_number() OVER (ORDER BY label ASC NULLS FIRST, phone_number))::BIGINT AS rank,
       phone_number, label, notes, updated_at FROM contacts"""


def number_activity(records: DataFrame, contacts: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Every number a scope dealt with: its contact label, calls by kind, talk time and
    latest call. Calls are counted before the join, so a number that many rows share, such
    as the empty one of unknown callers, meets the contacts once per scope."""
    talked = F.when(F.col("duration") > 0, F.col("duration")).otherwise(0)
    numbers = records.filter(F.col("phone_number").isNotNull()).groupBy(*by, "phone_number").agg(
        F.count(F.lit(1)).alias("calls"),
        *[F.count_if(F.col("call_type") == kind).alias(kind.lower()) for kind in ("OUTGOING", "INCOMING", "MISSED")],
        F.sum(talked).alias("talk_seconds"),
        F.max("timestamp").alias("last_call"),
    )
    labelled = numbers.join(contacts.select("phone_number", "label"), "phone_number", "left")
    return labelled.select(*by, "phone_number", "label", *[c for c in numbers.columns if c not in (*by, "phone_number")])


NUMBER_ACTIVITY_SQL = """
SELECT r.profile_id, r.phone_number, c.label, count(*) AS calls, count(*) FILTER (WHERE call_type = 'OUTGOING') AS outgoing,
       count(*) FILTER (WHERE call_type = 'INCOMING') AS incoming, count(*) FILTER (WHERE call_type = 'MISSED') AS missed,
       sum(greatest(coalesce(duration, 0), 0))::BIGINT AS talk_seconds, max(timestamp) AS last_call
FROM call_records r LEFT JOIN contacts c ON r.phone_number = c.phone_number WHERE r.phone_number IS NOT NULL GROUP BY ALL"""
