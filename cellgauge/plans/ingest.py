"""Import queries and the import job over a folder of stored tables.

The import reads the export manifest and raw lines, refuses whole files,
matches headers, coalesces aliases, cleans values, drops in-batch repeats,
registers new profile names and appends only rows whose content fingerprint
their profile has not stored yet. Re-running it inserts nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.signal import fingerprint
from cellgauge.operators import ingest as ops
from cellgauge.session import new_run_dir, scratch_scope, staged
from cellgauge.sources import exports
from cellgauge.sources.landing import export_tables, read_export_files
from cellgauge.sources.tables import RECORDS_SCHEMA, SCHEMAS, STORE_SCHEMA, read_table

# Run time stamped on profiles an import creates, as a parameter so results repeat.
DEFAULT_RUN_TIME = "2026-01-02 00:00:00"
RECORD_COLUMNS = [f.name for f in RECORDS_SCHEMA.fields]


@dataclass
class ImportInputs:
    files: DataFrame
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ImportInputs":
        return cls(read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "export_rows"))


def _union(spark: SparkSession, data_dir: str) -> DataFrame:
    i = ImportInputs.read(spark, data_dir)
    return exports.union_exports(i.files, i.rows)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.normalize_columns(read_table(spark, data_dir, "export_files"))


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    i = ImportInputs.read(spark, data_dir)
    return exports.import_rejects(i.files, i.rows)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    i = ImportInputs.read(spark, data_dir)
    return exports.scan_exports(i.files, i.rows, "csv")


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    i = ImportInputs.read(spark, data_dir)
    return exports.scan_exports(i.files, i.rows, "json")


def coalesce_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    i = ImportInputs.read(spark, data_dir)
    return exports.coalesce_aliases(i.files, i.rows)


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(spark, data_dir).drop("fmt")


def clean_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_timestamp_values(_union(spark, data_dir))


def clean_rsrp(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_rsrp_values(_union(spark, data_dir))


def clean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_duration_values(_union(spark, data_dir))


def clean_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_call_type_values(_union(spark, data_dir))


def clean_phone_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_phone_number_values(_union(spark, data_dir))


def clean_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_export_values(_union(spark, data_dir))


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedup_batch(ops.clean_export_values(_union(spark, data_dir)))


def record_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.record_fingerprints(read_table(spark, data_dir, "call_records"))


def register_profiles(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    return ops.register_profiles(
        read_table(spark, data_dir, "profiles"), read_table(spark, data_dir, "export_files"), run_time
    )


def _staged_import(spark: SparkSession, data_dir: str, run_time: str, counts: bool) -> dict[str, DataFrame]:
    return stage_import(
        spark,
        ImportInputs.read(spark, data_dir),
        read_table(spark, data_dir, "call_records"),
        read_table(spark, data_dir, "profiles"),
        new_run_dir(spark, "import"),
        run_time,
        counts,
    )


def append_new_records(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The rows an import of the landed exports appends (steps written to a run folder)."""
    return _staged_import(spark, data_dir, run_time, counts=False)["appended"].drop("batch_id")


def import_counts(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Per-batch counts of an import of the landed exports (steps written to a run folder)."""
    return _staged_import(spark, data_dir, run_time, counts=True)["import_counts"]


def _line_digest() -> Column:
    """A sum over lines in any order, equal for equal lines."""
    return F.sum(F.xxhash64("file_id", "line_no", "fields").cast("decimal(38,0)")).alias("_digest")


def _input_token(files: DataFrame, stats: DataFrame) -> str:
    """An order-independent digest of every column of the manifest and its files' lines: the
    same input gives the same token, so a restarted import finds its own stage. ``stats`` is
    ``line_stats`` with ``_line_digest``, so the lines are not read again for it."""
    f = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h"),
    ).first()
    r = stats.agg(F.sum("_lines").alias("n"), F.sum("_digest").alias("h")).first()
    parts = [f["n"], f["h"] or 0, r["n"] or 0, r["h"] or 0]
    return "_".join(str(p) for p in parts).replace("-", "m")


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _stage(spark: SparkSession, df_fn, path: str) -> DataFrame:
    """Write a step's result once (skipped when a finished copy exists) and read it back."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        df_fn().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_import(
    spark: SparkSession,
    inputs: ImportInputs,
    records: DataFrame,
    profiles: DataFrame,
    stage: str,
    run_time: str = DEFAULT_RUN_TIME,
    counts: bool = True,
    stats: DataFrame | None = None,
    last_id: int | None = None,
) -> dict[str, DataFrame]:
    """Run the import's steps, writing each result once under ``stage`` and reading
    it back: rejects, typed batch, registered profiles, new rows and (unless
    ``counts`` is False) per-batch counts. A step whose finished result exists is
    not run again. ``stats`` may pass a written ``line_stats`` result, and ``last_id`` the
    greatest stored id. Intermediate tables made on the way are removed at the end."""
    with scratch_scope(spark):
        return _stage_steps(spark, inputs, records, profiles, stage, run_time, counts, stats, last_id)


def _stage_steps(spark, inputs, records, profiles, stage, run_time, counts, stats, last_id) -> dict[str, DataFrame]:
    if stats is None:
        stats = _stage(spark, lambda: exports.line_stats(inputs.files, inputs.rows), f"{stage}/line_stats")
    rejects = _stage(spark, lambda: exports.import_rejects(inputs.files, inputs.rows, stats), f"{stage}/rejects")
    typed = _stage(
        spark,
        lambda: ops.clean_export_values(exports.union_exports(inputs.files, inputs.rows, stats)),
        f"{stage}/typed",
    )
    registered = _stage(spark, lambda: ops.register_profiles(profiles, inputs.files, run_time), f"{stage}/profiles")
    kept = _stage(spark, lambda: ops.kept_rows(typed), f"{stage}/kept")
    appended = _stage(
        spark, lambda: ops.append_new_records(records, registered, typed, kept, last_id), f"{stage}/appended"
    )
    out = {"rejects": rejects, "typed": typed, "profiles": registered, "appended": appended}
    if counts:
        out["import_counts"] = _stage(
            spark,
            lambda: ops.import_counts(inputs.files, rejects, typed, ops.dedup_batch(typed, kept), appended),
            f"{stage}/import_counts",
        )
    return out


def run_import(
    spark: SparkSession,
    inputs: ImportInputs,
    store_dir: str,
    run_time: str = DEFAULT_RUN_TIME,
) -> dict[str, str]:
    """Import the exports into the store at ``store_dir`` and return the paths written.

    The store holds ``call_records`` (Parquet, partitioned by profile_id, each record with
    its fingerprint ``import_hash``) and ``profiles`` (versions). Each step writes its result under
    ``_imports/<input token>``: rejected files, the typed batch, registered
    profiles, the new rows with their ids, and per-batch counts. Later steps read
    those tables, so the raw lines are read twice (for the token and what refusals and
    ranks need, then for their values) and a
    stopped run resumes at the first unfinished step. The new rows are appended
    last. After a stop during that, or another import in between, the next run compares
    fingerprints with what is stored by then; a repeated run finds all of them and appends
    nothing.
    """
    records_path = f"{store_dir}/call_records"
    profiles_root = f"{store_dir}/profiles"
    records = stored_records(spark, store_dir)
    profiles = _current_profiles(spark, profiles_root)
    # A stage fits only the store it was computed for: once rows or profiles were added,
    # by this run or another, the import is staged anew and compares fingerprints again.
    stored = records.agg(F.count(F.lit(1)), F.max("id")).first()
    known = profiles.agg(F.count(F.lit(1)), F.max("id")).first()
    with scratch_scope(spark):
        stats = staged(exports.line_stats(inputs.files, inputs.rows, _line_digest()), "line_stats")
        token = "_".join([_input_token(inputs.files, stats), *(str(v or 0) for v in (*stored, *known))])
        stage = f"{store_dir}/_imports/{token}"
        steps = stage_import(spark, inputs, records, profiles, stage, run_time, stats=stats, last_id=stored[1] or 0)
    registered, appended = steps["profiles"], steps["appended"]
    # Profiles first, so every appended row has its profile.
    version = f"{profiles_root}/v_{token}"
    if not _exists(spark, f"{version}/_SUCCESS"):
        registered.select("id", "name", "created_at").write.mode("overwrite").parquet(version)
    # Rebalancing gathers small profiles into few files and splits a large one over tasks.
    (
        appended.select(*RECORD_COLUMNS, "import_hash")
        .hint("rebalance", "profile_id")
        .sortWithinPartitions("profile_id")
        .write.mode("append")
        .partitionBy("profile_id")
        .parquet(records_path)
    )
    return {
        "records": records_path,
        "profiles": version,
        "rejects": f"{stage}/rejects",
        "import_counts": f"{stage}/import_counts",
        "appended": f"{stage}/appended",
    }


def stored_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store's records with their fingerprints, computed only for rows stored without."""
    records = spark.read.schema(STORE_SCHEMA).parquet(f"{store_dir}/call_records")
    if records.filter(F.col("import_hash").isNull()).isEmpty():
        return records
    return records.withColumn("import_hash", F.coalesce("import_hash", fingerprint()))


def _current_profiles(spark: SparkSession, profiles_root: str) -> DataFrame:
    """The newest profiles version under ``profiles_root`` (versions only grow)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(profiles_root)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = [s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory()]
    done = [v for v in versions if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{v}/_SUCCESS"))]
    if not done:
        return spark.createDataFrame([], SCHEMAS["profiles"])
    frames = [spark.read.schema(SCHEMAS["profiles"]).parquet(v) for v in done]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(["id"])


def seed_store(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Create a store from a folder of tables: records partitioned by profile_id."""
    # A profile's rows are brought together first: else every task writes a file for every profile.
    records = read_table(spark, data_dir, "call_records").hint("rebalance", "profile_id")
    # Fingerprints, longer than the rest of a row, are computed where they are written.
    records = records.withColumn("import_hash", fingerprint())
    records.sortWithinPartitions("profile_id").write.mode("errorifexists").partitionBy("profile_id").parquet(
        f"{store_dir}/call_records"
    )
    read_table(spark, data_dir, "profiles").write.mode("errorifexists").parquet(f"{store_dir}/profiles/v_seed")


def ingest_exports(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The import job on a fresh store seeded from ``data_dir``; returns the stored
    records afterwards (old rows unchanged plus the appended rows)."""
    store = new_run_dir(spark, "ingest")
    seed_store(spark, data_dir, store)
    paths = run_import(spark, ImportInputs.read(spark, data_dir), store, run_time)
    return spark.read.schema(RECORDS_SCHEMA).parquet(paths["records"]).select(*RECORD_COLUMNS)


def import_export_files(
    spark: SparkSession, manifest: DataFrame, store_dir: str, run_time: str = DEFAULT_RUN_TIME
) -> dict[str, str]:
    """Import landed CSV/JSON export files named by ``manifest`` (file_id, batch_id,
    batch_pos, profile_name, file_path, received_at) into the store."""
    with scratch_scope(spark):
        return run_import(spark, ImportInputs(*read_export_files(spark, manifest)), store_dir, run_time)


def import_from_files(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Import the export files held as text in ``landed_files`` into a fresh store seeded from
    ``data_dir``; returns the rows it appended."""
    store = new_run_dir(spark, "file_import")
    seed_store(spark, data_dir, store)
    with scratch_scope(spark):
        inputs = ImportInputs(*export_tables(read_table(spark, data_dir, "landed_files")))
        paths = run_import(spark, inputs, store, run_time)
    return spark.read.parquet(paths["appended"]).drop("batch_id")


def import_check(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Dry run of an import: one row per export file with what would become of it. Writes every
    value that can't be read beside it; stored records and profiles stay as they are."""
    i = ImportInputs.read(spark, data_dir)
    run = new_run_dir(spark, "import_check")
    with scratch_scope(spark):
        stats = staged(exports.line_stats(i.files, i.rows), "line_stats")
        text = staged(exports.union_exports(i.files, i.rows, stats), "export_text")
        ops.unreadable_values(text).write.parquet(f"{run}/unreadable")
        typed = staged(ops.clean_export_values(text), "typed")
        kept = staged(ops.kept_rows(typed), "kept_rows")
        registered = ops.register_profiles(read_table(spark, data_dir, "profiles"), i.files, run_time)
        appended = ops.append_new_records(read_table(spark, data_dir, "call_records"), registered, typed, kept)
        rejects = exports.import_rejects(i.files, i.rows, stats)
        unreadable = spark.read.parquet(f"{run}/unreadable")
        dedup = ops.dedup_batch(typed, kept)
        ops.import_check(i.files, rejects, typed, dedup, appended, unreadable).write.parquet(f"{run}/files")
    return spark.read.parquet(f"{run}/files")
