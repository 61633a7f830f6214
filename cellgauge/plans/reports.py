"""Report, export, alert and maintenance jobs: they write tables and return a result.

Each job writes under a fresh folder in the shared ``spark.checkpoint.dir``.
Every table is computed for all profiles in one pass and written partitioned
by profile_id, rather than one pass per profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgauge.config import DEFAULTS, OUTLIER_COLUMNS
from cellgauge.operators import alerts, records, reports, signal, tables
from cellgauge.session import new_run_dir, scratch_scope
from cellgauge.sources.tables import SCHEMAS, read_table

RECORD_EXPORT_SCHEMA = T.StructType(
    list(SCHEMAS["call_records"].fields) + [T.StructField("profile_name", T.StringType(), True)]
)
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# NULL is an empty field and '' is a quoted empty field, so both survive a round trip.
CSV_WRITE_OPTIONS = {**_CSV_COMMON, "emptyValue": '""', "quoteAll": "false"}
# On read, an unquoted empty field becomes the parser's null sentinel (then NULL) while
# a quoted empty field stays ''.
CSV_READ_OPTIONS = {**_CSV_COMMON, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}

# A CSV file whose values may hold line breaks is read whole by one task, so files stay small.
CSV_ROWS_PER_FILE = 500_000


def _write(df: DataFrame, path: str, by: tuple[str, ...]) -> None:
    """Write one result table. Report tables are small per profile, so they are one
    dataset sorted by profile rather than a folder per profile (which would mean
    millions of tiny files with millions of profiles); Parquet row-group statistics
    still let a reader skip to one profile."""
    if by:
        df = df.sortWithinPartitions(*by)
    df.write.mode("errorifexists").parquet(path)


def write_report_tables(recs: DataFrame, profiles: DataFrame, out: str, by: tuple[str, ...]) -> DataFrame:
    """Write the report tables for every scope and return the summary metrics.

    Each table reads only the columns it needs from the records (Parquet column
    pruning); without records nothing is written. Only the records copy joins the profile names. Nothing is cached:
    re-reading a few columns is cheaper than holding the whole fact table.
    """
    metrics_path = f"{out}/summary"
    if recs.isEmpty():
        return reports.summary_metrics(recs, by).limit(0)
    # Reports cover records of known profiles (a semi-join on the profile ids).
    recs = recs.join(profiles.select(F.col("id").alias("profile_id")), "profile_id", "left_semi")
    _write(records.records_with_names(recs, profiles), f"{out}/records", by)
    _write(reports.summary_metrics(recs, by), metrics_path, by)
    _write(signal.top_cells(recs, DEFAULTS.top_cells, by), f"{out}/top_cells", by)
    _write(signal.signal_trend(recs, "D", by), f"{out}/signal_trend_daily", by)
    _write(signal.call_type_distribution(recs, by), f"{out}/call_types", by)
    _write(signal.network_type_distribution(recs, by), f"{out}/network_types", by)
    _write(signal.duration_histogram(recs, DEFAULTS.histogram_bins, by), f"{out}/duration_histogram", by)
    return recs.sparkSession.read.parquet(metrics_path)


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "report")
    metrics = write_report_tables(
        read_table(spark, data_dir, "call_records"), read_table(spark, data_dir, "profiles"), out, ("profile_id",)
    )
    return metrics.select("profile_id", "position", "metric", "value_num", "value_text")


def report_tables_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "report_pooled")
    metrics = write_report_tables(
        read_table(spark, data_dir, "call_records"), read_table(spark, data_dir, "profiles"), out, ()
    )
    return metrics.select("position", "metric", "value_num", "value_text")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every record with its profile name as a CSV folder with a header and
    return the files read back with fixed types. Without records no file is written."""
    rows = records.records_with_names(read_table(spark, data_dir, "call_records"), read_table(spark, data_dir, "profiles"))
    if rows.isEmpty():
        return spark.createDataFrame([], RECORD_EXPORT_SCHEMA)
    out = f"{new_run_dir(spark, 'export')}/records_csv"
    rows.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(out)
    return spark.read.schema(RECORD_EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(out)


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts job: writes the alert table and the rows behind the weak-signal
    and duration-outlier alerts, and returns the alerts."""
    recs = read_table(spark, data_dir, "call_records")
    out = new_run_dir(spark, "alerts")
    with scratch_scope(spark):
        _write(alerts.alert_feed(recs), f"{out}/alerts", ())
        feed = spark.read.parquet(f"{out}/alerts")
        # The signal alerts already carry each profile's cut: no second aggregation.
        cuts = feed.filter(F.col("kind") == "signal").select("profile_id", "severity", "threshold")
        _write(alerts.readings_behind(recs, cuts), f"{out}/weak_signal_rows", ("profile_id",))
        outliers = alerts.duration_outliers(recs, DEFAULTS.outlier_multiplier).select(
            "profile_id", "rank", "id", *OUTLIER_COLUMNS
        )
        _write(outliers, f"{out}/duration_outlier_rows", ("profile_id",))
    return spark.read.parquet(f"{out}/alerts")


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{new_run_dir(spark, 'contacts')}/contacts"
    tables.upsert_contacts(read_table(spark, data_dir, "contacts"), read_table(spark, data_dir, "contact_changes")).write.parquet(out)
    return spark.read.schema(SCHEMAS["contacts"]).parquet(out)


DELETE_NAMES = ("fleet test SIM", "no such profile")


def delete_profiles(spark: SparkSession, data_dir: str, names: tuple[str, ...] = DELETE_NAMES) -> DataFrame:
    """Write profiles and records without the named profiles; report per name."""
    out = new_run_dir(spark, "delete_profiles")
    report, kept_profiles, kept_records = tables.delete_profiles(
        read_table(spark, data_dir, "profiles"),
        read_table(spark, data_dir, "call_records"),
        tables.deletion_requests(spark, names),
    )
    report.write.parquet(f"{out}/report")
    kept_profiles.write.parquet(f"{out}/profiles")
    kept_records.hint("rebalance", "profile_id").sortWithinPartitions("profile_id").write.partitionBy("profile_id").parquet(f"{out}/call_records")
    return spark.read.parquet(f"{out}/report").select("name", "existed", F.col("records_removed").cast("long"))


def remove_stored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with each content stored once; return the removed ones."""
    out = new_run_dir(spark, "stored_duplicates")
    recs = read_table(spark, data_dir, "call_records")
    tables.stored_duplicates(recs).write.parquet(f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    recs.join(removed, "id", "left_anti").write.parquet(f"{out}/call_records.parquet")
    return removed


def merge_profiles(spark: SparkSession, data_dir: str, folded: tuple[int, ...] = (1, 3), into: int = 2) -> DataFrame:
    """Write records and profiles with profiles ``folded`` merged into ``into``, no call stored
    twice; return what became of each record concerned. ``into`` must be a stored profile."""
    if into in folded:
        raise ValueError(f"profile {into} can't be merged into itself")
    recs, profiles = read_table(spark, data_dir, "call_records"), read_table(spark, data_dir, "profiles")
    if profiles.filter(F.col("id") == into).isEmpty():
        raise ValueError(f"no profile {into} to merge into")
    out = new_run_dir(spark, "merge_profiles")
    tables.merged_records(recs, folded, into).write.parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    tables.records_after_merge(recs, merged, folded, into).write.parquet(f"{out}/call_records.parquet")
    profiles.filter(~F.col("id").isin(*folded)).write.parquet(f"{out}/profiles.parquet")
    return merged
