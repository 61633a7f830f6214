"""Coverage queries and the coverage job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators import coverage as ops
from cellgauge.operators.signal import cell_signal_table
from cellgauge.session import new_run_dir, scratch_scope, staged
from cellgauge.sources.landing import location_lines
from cellgauge.sources.tables import SCHEMAS, read_table

DEFAULT_RUN_TIME = "2026-01-02 00:00:00"


def _resolve(spark: SparkSession, data_dir: str, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saved locations and the resolution of every cell key in ``cells`` (the
    per-profile cell table, so the records are aggregated once)."""
    wanted = cells.select("cell_key").distinct()
    found = ops.tower_lookup(wanted, read_table(spark, data_dir, "towers"))
    uploaded = ops.scan_cell_locations(read_table(spark, data_dir, "location_uploads"))
    saved = read_table(spark, data_dir, "cell_locations")
    return saved, ops.resolve_cell_locations(wanted, saved, uploaded, found)


def _resolved(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    cells = cell_signal_table(read_table(spark, data_dir, "call_records"))
    saved, resolved = _resolve(spark, data_dir, cells)
    return cells, saved, resolved


def scan_cell_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scan_cell_locations(read_table(spark, data_dir, "location_uploads"))


def read_location_files(spark: SparkSession, files: DataFrame) -> dict[str, str]:
    """Read users' coordinates files (file_id, file_path, content) and return the paths of
    ``locations`` (one per file and cell key) and ``refused`` (files with the columns they lack)."""
    run = new_run_dir(spark, "location_files")
    with scratch_scope(spark):
        lines, refused = location_lines(files)
        ops.file_locations(lines).write.parquet(f"{run}/locations")
        refused.write.parquet(f"{run}/refused")
    return {name: f"{run}/{name}" for name in ("locations", "refused")}


def location_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(read_location_files(spark, read_table(spark, data_dir, "location_files"))["locations"])


def tower_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    wanted = ops.wanted_cells(read_table(spark, data_dir, "call_records"))
    return ops.tower_lookup(wanted, read_table(spark, data_dir, "towers"))


def resolve_cell_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolved(spark, data_dir)[2]


def upsert_cell_locations(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Writes the merged saved-locations table to a new folder and returns it read back."""
    _, saved, resolved = _resolved(spark, data_dir)
    out = f"{new_run_dir(spark, 'cell_locations')}/cell_locations"
    ops.upsert_cell_locations(saved, resolved, run_time).write.parquet(out)
    return spark.read.schema(SCHEMAS["cell_locations"]).parquet(out)


def coverage_points(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, _, resolved = _resolved(spark, data_dir)
    return ops.coverage_points(cells, resolved)


def coverage_center(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, _, resolved = _resolved(spark, data_dir)
    return ops.coverage_center(ops.coverage_points(cells, resolved))


def coverage_report(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """The coverage job: saves newly resolved coordinates (as a new saved-locations
    table), writes the map points, and returns per-profile cell counts and centres."""
    run = new_run_dir(spark, "coverage")
    cell_signal_table(read_table(spark, data_dir, "call_records")).write.parquet(f"{run}/cells")
    cells = spark.read.parquet(f"{run}/cells")
    saved, resolved = _resolve(spark, data_dir, cells)
    resolved.write.parquet(f"{run}/resolved")
    resolved = spark.read.parquet(f"{run}/resolved")
    ops.upsert_cell_locations(saved, resolved, run_time).write.parquet(f"{run}/cell_locations")
    points = ops.coverage_points(cells, resolved)
    points.sortWithinPartitions("profile_id").write.parquet(f"{run}/coverage_points")
    points = spark.read.parquet(f"{run}/coverage_points")
    return ops.coverage_summary(cells, points)


def coverage_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage map of all profiles as web-map tiles; the records are aggregated once."""
    cells = staged(ops.cell_readings(read_table(spark, data_dir, "call_records")), "cell_readings")
    return ops.coverage_tiles(cells, _resolve(spark, data_dir, cells)[1])
