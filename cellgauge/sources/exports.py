"""Export files: header matching, whole-file rejection and the canonical text scan.

An import hands over a manifest (``export_files``: one row per file with its
header) and the raw lines (``export_rows``: values in header order, as text).
Each file is matched by its own header: the header is turned into, per
canonical column, the array of positions feeding it (higher-order functions on
the manifest row, no explode), and every line takes the leftmost non-missing
value among those positions. The plan therefore grows with the number of
canonical columns, not with the number of files or layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.config import RECORD_VALUE_COLUMNS
from cellgauge.functions.clean import is_missing, strip
from cellgauge.session import staged

# Header aliases: lower-cased, stripped name -> canonical column.
ALIASES = {
    "signal_strength": "rsrp",
    "rsrp_dbm": "rsrp",
    "number": "phone_number",
    "phone": "phone_number",
    "type": "call_type",
    "cellid": "cell_id",
}
SUPPORTED_FORMATS = ("csv", "json")
REQUIRED = ("timestamp", "phone_number")
# Rejection reasons, in the order they are tested.
REASONS = ("not_found", "unsupported_format", "unreadable", "empty", "missing_required")

_FILE_INFO = ("file_id", "batch_id", "batch_pos", "profile_name", "file_path")


def canonical_name(raw: Column) -> Column:
    """Canonical column for a header name, or NULL when the column is dropped."""
    name = F.lower(strip(raw))
    mapped = name
    for alias, target in ALIASES.items():
        mapped = F.when(name == alias, F.lit(target)).otherwise(mapped)
    return F.when(mapped.isin(*RECORD_VALUE_COLUMNS), mapped)


def file_format(path: Column) -> Column:
    """Lower-cased text after the last '.' of the path ('' when there is none)."""
    return F.lower(F.regexp_extract(path, r"\.([^.]*)$", 1))


def normalize_columns(files: DataFrame) -> DataFrame:
    """One row per header entry: file_id, position, raw_name, canonical (or NULL)."""
    exploded = files.select("file_id", F.posexplode("header").alias("position", "raw_name"))
    return exploded.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        canonical_name(F.col("raw_name")).alias("canonical"),
    )


def file_layouts(files: DataFrame) -> DataFrame:
    """The manifest with, per canonical column, the positions that feed it.

    Adds ``fmt`` and one array column ``_pos_<canonical>`` per canonical column.
    """
    tagged = F.transform(
        F.coalesce(F.col("header"), F.array().cast("array<string>")),
        lambda h, i: F.struct(i.alias("pos"), canonical_name(h).alias("canon")),
    )
    cols = [F.col(c) for c in files.columns]
    pos_cols = [
        F.transform(F.filter(tagged, _is_canon(c)), lambda s: s["pos"]).alias(f"_pos_{c}")
        for c in RECORD_VALUE_COLUMNS
    ]
    return files.select(*cols, file_format(F.col("file_path")).alias("fmt"), *pos_cols)


def _is_canon(name: str):
    def test(s: Column) -> Column:
        return s["canon"] == F.lit(name)

    return test


def first_present(fields: Column, positions: Column) -> Column:
    """Leftmost position whose value is present (not NULL, not past the end, not a
    missing-value token), or NULL.

    Most canonical columns are fed by one position; that case is a plain array
    lookup (code-generated), and the array lambda runs only for aliased columns.
    """
    single = F.get(positions, 0)
    scan = F.get(F.filter(positions, lambda p: ~is_missing(F.get(fields, p))), 0)
    return (
        F.when(F.size(positions) == 1, F.when(~is_missing(F.get(fields, single)), single))
        .when(F.size(positions) > 1, scan)
    )


def line_value(fields: Column, positions: Column) -> Column:
    return F.get(fields, first_present(fields, positions))


def _lines_with_layout(files: DataFrame, rows: DataFrame) -> DataFrame:
    layouts = file_layouts(files)
    # The manifest has one row per file; AQE broadcasts it while its measured size
    # is under the threshold and shuffles on file_id beyond that.
    return rows.join(layouts, on="file_id", how="inner")


# Lines per bucket of line numbers when ranking arrival; a window partition never
# holds more than this many lines.
LINE_BUCKET = 1 << 20


def _bucket() -> Column:
    return F.floor(F.col("line_no") / LINE_BUCKET).cast("long")


def line_stats(files: DataFrame, rows: DataFrame, *more: Column) -> DataFrame:
    """All that refusals and arrival order need to know of the lines, from one scan: per file
    and bucket of line numbers their count and range, the most fields a line has, and how many
    lines have each required value. ``more`` may ask for further aggregates of the lines."""
    f = F.col("fields")
    return _lines_with_layout(files, rows).groupBy("file_id", _bucket().alias("_b")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("line_no").alias("_lo"),
        F.max("line_no").alias("_hi"),
        F.max(F.size(f)).alias("_max_fields"),
        *[F.count_if(line_value(f, F.col(f"_pos_{c}")).isNotNull()).alias(f"_has_{c}") for c in REQUIRED],
        *more,
    )


def import_rejects(files: DataFrame, rows: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Files refused as a whole, with the first reason that applies. ``stats`` may pass a
    stored ``line_stats`` result, so that the lines are not read again."""
    stats = (line_stats(files, rows) if stats is None else stats).groupBy("file_id").agg(
        F.sum("_lines").alias("_lines"),
        F.max("_max_fields").alias("_max_fields"),
        *[F.sum(f"_has_{c}").alias(f"_has_{c}") for c in REQUIRED],
    )
    layouts = file_layouts(files).join(stats, on="file_id", how="left")
    required_absent = None
    for c in REQUIRED:
        absent = (F.size(F.col(f"_pos_{c}")) == 0) | (F.coalesce(F.col(f"_has_{c}"), F.lit(0)) == 0)
        required_absent = absent if required_absent is None else (required_absent | absent)
    reason = (
        F.when(F.col("size_bytes").isNull(), "not_found")
        .when(~F.col("fmt").isin(*SUPPORTED_FORMATS), "unsupported_format")
        .when(
            F.col("header").isNull() | (F.coalesce(F.col("_max_fields"), F.lit(0)) > F.size("header")),
            "unreadable",
        )
        .when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, "empty")
        .when(required_absent, "missing_required")
    )
    return layouts.select("file_id", "batch_id", "file_path", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def accepted_files(files: DataFrame, rows: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    return files.join(import_rejects(files, rows, stats).select("file_id"), on="file_id", how="left_anti")


def accepted_lines(files: DataFrame, rows: DataFrame, fmt: str | None = None) -> DataFrame:
    """Lines of accepted files with their layout columns (optionally one format)."""
    accepted = accepted_files(files, rows)
    if fmt is not None:
        accepted = accepted.filter(file_format(F.col("file_path")) == fmt)
    return _lines_with_layout(accepted, rows)


def _canonical_text(lines: DataFrame) -> list[Column]:
    f = F.col("fields")
    return [line_value(f, F.col(f"_pos_{c}")).alias(c) for c in RECORD_VALUE_COLUMNS]


def scan_exports(files: DataFrame, rows: DataFrame, fmt: str | None = None) -> DataFrame:
    """Lines of accepted files as the ten canonical text columns.

    A column fed by several positions takes the leftmost non-missing value;
    missing values become NULL; others are kept byte for byte.
    """
    lines = accepted_lines(files, rows, fmt)
    return lines.select("file_id", "line_no", *_canonical_text(lines))


def coalesce_aliases(files: DataFrame, rows: DataFrame) -> DataFrame:
    """For canonical columns fed by two or more positions of a file: per line, the
    chosen value and its position (both NULL when every candidate is missing)."""
    lines = accepted_lines(files, rows)
    multi = F.filter(
        F.array(
            *[
                F.struct(F.lit(c).alias("canonical"), F.col(f"_pos_{c}").alias("positions"))
                for c in RECORD_VALUE_COLUMNS
            ]
        ),
        lambda s: F.size(s["positions"]) >= 2,
    )
    exploded = lines.select("file_id", "line_no", "fields", F.explode(multi).alias("_m"))
    src = first_present(F.col("fields"), F.col("_m.positions"))
    return exploded.select(
        "file_id",
        "line_no",
        F.col("_m.canonical").alias("canonical"),
        F.get(F.col("fields"), src).alias("value"),
        src.cast("int").alias("source_position"),
    )


def _with_seq(lines: DataFrame, files: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``seq``: the 1-based rank of each line within its batch in arrival order
    (batch_pos, file_id, line_no).

    A window over a batch's (file, bucket) rows (never over its lines) gives the lines before
    each bucket. Inside a bucket without gaps a line's rank is plain arithmetic. Only where some
    bucket has gaps are the lines read once more, to number those buckets by a window that
    holds at most ``LINE_BUCKET`` lines.
    """
    earlier = Window.partitionBy("batch_id").orderBy("batch_pos", "file_id", "_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_gaps = F.col("_hi") - F.col("_lo") + 1 != F.col("_lines")
    offsets = stats.join(files.select("file_id", "batch_id", "batch_pos"), "file_id").select(
        "file_id", "_b", "_lo", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"), has_gaps.alias("_gaps")
    )
    # One row per (file, bucket): AQE broadcasts it while it is small.
    joined = lines.withColumn("_b", _bucket()).join(offsets, ["file_id", "_b"], "inner")
    ranked = joined.filter(~F.col("_gaps")).withColumn("seq", F.col("_before") + F.col("line_no") - F.col("_lo") + 1)
    if not stats.filter(has_gaps).isEmpty():
        in_bucket = Window.partitionBy("file_id", "_b").orderBy("line_no")
        counted = joined.filter("_gaps").withColumn("seq", F.col("_before") + F.row_number().over(in_bucket))
        ranked = ranked.unionByName(counted)
    return ranked.withColumn("seq", F.col("seq").cast("long"))


def union_exports(files: DataFrame, rows: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """All accepted lines, CSV and JSON together, tagged with batch, file and
    ``seq``: the 1-based arrival rank within the batch (batch_pos, then line_no).

    The lines are read twice: for ``line_stats``, which is written and tells both refusals and
    ranks (``stats`` may pass a stored one), and for their values."""
    stats = staged(line_stats(files, rows), "line_stats") if stats is None else stats
    accepted = accepted_files(files, rows, stats)
    ranked = _with_seq(_lines_with_layout(accepted, rows), accepted, stats)
    return ranked.select(
        "batch_id", "batch_pos", "file_id", "line_no", "seq", "file_path", "profile_name", "fmt",
        *_canonical_text(ranked),
    )
