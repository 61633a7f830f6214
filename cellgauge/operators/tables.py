"""Keyed-table maintenance: contact edits, deleted and merged profiles, stored duplicates.

Parquet files are immutable, so each change produces the whole new table as a
DataFrame; jobs write it to a new folder, never over the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgauge.functions.clean import strip
from cellgauge.functions.signal import fingerprint


def upsert_contacts(contacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply contact edits: per stripped number the greatest change_id wins and
    replaces label and notes (even with blanks); blank numbers are refused."""
    accepted = changes.withColumn("phone_number", strip("phone_number")).filter(F.col("phone_number") != "")
    latest = accepted.groupBy("phone_number").agg(
        F.max(F.struct("change_id", "label", "notes", "changed_at")).alias("_c")
    )
    updated = latest.select(
        "phone_number",
        F.col("_c.label").alias("label"),
        F.col("_c.notes").alias("notes"),
        F.col("_c.changed_at").alias("updated_at"),
    )
    untouched = contacts.join(updated.select("phone_number"), "phone_number", "left_anti")
    return untouched.select("phone_number", "label", "notes", "updated_at").unionByName(updated)


UPSERT_CONTACTS_SQL = """
WITH c AS (SELECT regexp_replace(phone_number, '^\\s+|\\s+$', '', 'g') AS phone_number, change_id, label, notes,
                  changed_at FROM contact_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone_number ORDER BY change_id DESC) AS rn
                     FROM c WHERE phone_number <> '') WHERE rn = 1)
SELECT phone_number, label, notes, updated_at FROM contacts WHERE phone_number NOT IN (SELECT phone_number FROM w)
UNION ALL SELECT phone_number, label, notes, changed_at FROM w"""


def deletion_requests(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("name", T.StringType(), False)])
    return spark.createDataFrame([(n,) for n in dict.fromkeys(names)], schema)


def delete_profiles(
    profiles: DataFrame, records: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the named profiles (exact names) with their records.

    Returns (report, remaining profiles, remaining records); the report has one
    row per requested name: name, existed, records_removed.
    """
    doomed = profiles.join(requests, "name", "inner").select("id", "name")
    removed = (
        records.join(doomed.select(F.col("id").alias("profile_id")), "profile_id", "inner")
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_name = doomed.join(removed, doomed["id"] == removed["profile_id"], "left").select(
        "name", F.coalesce("_n", F.lit(0)).alias("_n")
    )
    report = requests.join(per_name, "name", "left").select(
        "name",
        F.col("_n").isNotNull().alias("existed"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("records_removed"),
    )
    kept_profiles = profiles.join(requests, "name", "left_anti")
    kept_records = records.join(doomed.select(F.col("id").alias("profile_id")), "profile_id", "left_anti")
    return report, kept_profiles, kept_records


DELETE_PROFILES_SQL = """
WITH req AS (SELECT * FROM (VALUES ('fleet test SIM'), ('no such profile')) t(name))
SELECT req.name, p.id IS NOT NULL AS existed, count(r.id)::BIGINT AS records_removed
FROM req LEFT JOIN profiles p ON p.name = req.name LEFT JOIN call_records r ON r.profile_id = p.id
GROUP BY req.name, p.id"""



def stored_duplicates(records: DataFrame) -> DataFrame:
    """Records whose content is stored under a smaller id too: id, kept_id (the smallest)
    and import_hash, their common fingerprint."""
    hashed = records.select("id", fingerprint().alias("import_hash"))
    repeated = hashed.groupBy("import_hash").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
    found = hashed.join(repeated.filter("_n > 1"), "import_hash")
    return found.filter(F.col("id") != F.col("kept_id")).select("id", "kept_id", "import_hash")


_CONTENT_SQL = """coalesce(strftime(timestamp, '%Y-%m-%d %H:%M:%S'), ''), coalesce(phone_number, ''),
       coalesce(call_type, ''), coalesce(cell_id, ''), coalesce(duration::VARCHAR, '')"""
REMOVE_STORED_DUPLICATES_SQL = f"""
WITH h AS (SELECT id, sha256(concat_ws('|', coalesce(profile_id::VARCHAR, ''), {_CONTENT_SQL})) AS import_hash FROM call_records),
k AS (SELECT *, min(id) OVER (PARTITION BY import_hash) AS kept_id FROM h)
SELECT id, kept_id, import_hash FROM k WHERE id <> kept_id"""


def merged_records(records: DataFrame, folded: Sequence[int], into: int) -> DataFrame:
    """What becomes of the records when profiles ``folded`` are merged into profile ``into``:
    id, former_profile_id, import_hash under the new owner, and kept_id.

    Calls that several of these profiles stored, or one of them repeatedly, get the same
    fingerprint; the smallest id stays (kept_id), whichever profile it came from."""
    covered = records.filter(F.col("profile_id").isin(*folded, into))
    hashed = covered.select("id", F.col("profile_id").alias("former_profile_id"), fingerprint(F.lit(into)).alias("import_hash"))
    kept = hashed.groupBy("import_hash").agg(F.min("id").alias("kept_id"))
    return hashed.join(kept, "import_hash").select("id", "former_profile_id", "import_hash", "kept_id")


def records_after_merge(records: DataFrame, merged: DataFrame, folded: Sequence[int], into: int) -> DataFrame:
    """All records once ``merged`` (a stored ``merged_records`` result) takes effect. Records of
    other profiles pass through without a shuffle."""
    concerned = F.col("profile_id").isin(*folded, into)
    staying = records.filter(concerned).join(merged.filter("id != kept_id"), "id", "left_anti")
    return records.filter(~concerned).unionByName(staying.withColumn("profile_id", F.lit(into).cast("long")))


MERGE_PROFILES_SQL = f"""
WITH h AS (SELECT id, profile_id AS former_profile_id, sha256(concat_ws('|', '2', {_CONTENT_SQL})) AS import_hash
           FROM call_records WHERE profile_id IN (1, 2, 3))
SELECT *, min(id) OVER (PARTITION BY import_hash) AS kept_id FROM h"""
