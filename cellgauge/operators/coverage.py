"""Coverage: cell locations from three sources, map points and centres.

A cell's coordinates come from the first source that has them: saved
locations, then the user's uploaded file, then the bulk tower table. All
lookups are equi-joins; the tower table is reduced to one row per cell before
it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.config import DEFAULTS
from cellgauge.functions.clean import NUMBER_PATTERN, strip
from cellgauge.functions.signal import band_color, cell_key, quality, round2
from cellgauge.operators.signal import cell_signal_table

BY_PROFILE = ("profile_id",)
CELL_KEY_PATTERN = r"^[0-9]+-[0-9]+-[0-9]+-[0-9]+$"
# Source labels written with newly saved locations.
SOURCE_UPLOAD = "user_csv"
SOURCE_TOWERS = "tower_table"
# The zoom level a coverage map opens at, and the greatest latitude that web-map tiles show.
MAP_ZOOM, MAP_LATITUDE = 12, 85.0511


def _coordinate(c: str) -> F.Column:
    s = strip(F.col(c))
    x = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def scan_cell_locations(uploads: DataFrame) -> DataFrame:
    """One location per cell key from the uploaded lines; the greatest line_no wins
    whole, even with unusable coordinates. Text that is not a number is NULL."""
    lines = uploads.filter(F.col("cell_key").isNotNull() & (F.col("cell_key") != "")).select(
        "cell_key", "line_no", _coordinate("lat").alias("lat"), _coordinate("lon").alias("lon")
    )
    last = lines.groupBy("cell_key").agg(F.max(F.struct("line_no", "lat", "lon")).alias("_l"))
    return last.select("cell_key", "_l.line_no", "_l.lat", "_l.lon")


def file_locations(lines: DataFrame) -> DataFrame:
    """One location per file and cell key from the lines of coordinates files; a file's
    last line with a key wins whole, even with unusable coordinates."""
    usable = lines.filter(F.col("cell_key") != "").select(
        "file_id", "cell_key", "line_no", _coordinate("lat").alias("lat"), _coordinate("lon").alias("lon")
    )
    return usable.groupBy("file_id", "cell_key").agg(
        F.max_by("lat", "line_no").alias("lat"), F.max_by("lon", "line_no").alias("lon")
    )


def wanted_cells(records: DataFrame) -> DataFrame:
    """Distinct full cell keys measured by any profile (rows with a reading and a cell)."""
    return cell_signal_table(records, by=()).select("cell_key").distinct()


def tower_lookup(wanted: DataFrame, towers: DataFrame) -> DataFrame:
    """Coordinates for wanted keys of four decimal parts, matched to the tower table
    by integer codes. Among several tower rows: latest updated_at, most samples,
    then smaller lat, then smaller lon."""
    parts = F.split(F.col("cell_key"), "-")
    keys = wanted.filter(F.col("cell_key").rlike(CELL_KEY_PATTERN)).select(
        "cell_key",
        *[F.get(parts, i).try_cast("long").alias(name) for i, name in enumerate(("_mcc", "_mnc", "_lac", "_cell"))],
    )
    best = towers.groupBy("mcc", "mnc", "lac", "cell_id").agg(
        F.max(
            F.struct(
                F.col("updated_at"), F.col("samples"), (-F.col("lat")).alias("nlat"),
                (-F.col("lon")).alias("nlon"), F.col("lat"), F.col("lon"),
            )
        ).alias("_t")
    )
    joined = keys.join(
        best,
        (keys["_mcc"] == best["mcc"].cast("long"))
        & (keys["_mnc"] == best["mnc"].cast("long"))
        & (keys["_lac"] == best["lac"].cast("long"))
        & (keys["_cell"] == best["cell_id"]),
        "inner",
    )
    return joined.select("cell_key", F.col("_t.lat").alias("lat"), F.col("_t.lon").alias("lon"))


def resolve_cell_locations(
    wanted: DataFrame, saved: DataFrame, uploaded: DataFrame, towers_found: DataFrame
) -> DataFrame:
    """Per wanted key, coordinates from the lowest tier that has both of them."""
    tiers = (
        saved.select("cell_key", "lat", "lon", "source", F.lit(1).alias("tier"))
        .unionByName(uploaded.select("cell_key", "lat", "lon", F.lit(SOURCE_UPLOAD).alias("source"), F.lit(2).alias("tier")))
        .unionByName(towers_found.select("cell_key", "lat", "lon", F.lit(SOURCE_TOWERS).alias("source"), F.lit(3).alias("tier")))
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
    wanted_tiers = tiers.join(wanted.select("cell_key"), "cell_key", "left_semi")
    best = wanted_tiers.groupBy("cell_key").agg(F.min(F.struct("tier", "lat", "lon", "source")).alias("_b"))
    return best.select(
        "cell_key", F.col("_b.lat").alias("lat"), F.col("_b.lon").alias("lon"),
        F.col("_b.source").alias("source"), F.col("_b.tier").cast("int").alias("tier"),
    )


def upsert_cell_locations(saved: DataFrame, resolved: DataFrame, run_time: str) -> DataFrame:
    """Saved locations with the newly found (tier 2 and 3) coordinates written at
    ``run_time``; a key found anew replaces its saved row, others stay."""
    changes = resolved.filter(F.col("tier") > 1).select(
        "cell_key", "lat", "lon", "source", F.lit(run_time).cast("timestamp_ntz").alias("updated_at")
    )
    kept = saved.join(changes.select("cell_key"), "cell_key", "left_anti")
    return kept.select("cell_key", "lat", "lon", "source", "updated_at").unionByName(changes)


def coverage_points(cells: DataFrame, resolved: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Each located cell of a scope with its band, marker radius and colour."""
    located = cells.join(resolved.select("cell_key", "lat", "lon"), "cell_key", "inner")
    band = quality(F.col("avg_rsrp"))
    return located.select(
        *by, "cell_key", "cell_id", "avg_rsrp", "samples", "lat", "lon",
        band.alias("quality"),
        (F.lit(6.0) + F.least(F.col("samples"), F.lit(20)) / 4.0).alias("radius"),
        band_color(band).alias("color"),
    )


def coverage_center(points: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Plain mean position of a scope's located cells, each cell counted once."""
    return points.groupBy(*by).agg(
        F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"), F.count(F.lit(1)).alias("cells")
    )


def coverage_summary(cells: DataFrame, points: DataFrame, by: Sequence[str] = BY_PROFILE) -> DataFrame:
    """Per scope with measured cells: cells, located, unresolved and the map centre."""
    measured = cells.groupBy(*by).agg(F.count(F.lit(1)).alias("cells"))
    center = coverage_center(points, by).withColumnRenamed("cells", "located")
    out = measured.join(center, list(by), "left")
    located = F.coalesce(F.col("located"), F.lit(0)).cast("long")
    return out.select(
        *by, F.col("cells").cast("long"), located.alias("located"),
        (F.col("cells") - located).cast("long").alias("unresolved"), "center_lat", "center_lon",
    )


def cell_readings(records: DataFrame, weak: float = DEFAULTS.poor_signal) -> DataFrame:
    """Per full cell identity, over all profiles: its readings, how many are at or below
    ``weak``, and their sum."""
    finite = F.col("rsrp").isNotNull() & ~F.isnan("rsrp") & (F.abs("rsrp") != float("inf"))
    return records.filter(finite & F.col("cell_id").isNotNull()).groupBy(cell_key().alias("cell_key")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("rsrp") <= weak).alias("weak"), F.sum("rsrp").alias("rsrp_sum")
    )


def coverage_tiles(cells: DataFrame, resolved: DataFrame, zoom: int = MAP_ZOOM) -> DataFrame:
    """Cells, readings and mean signal per web-map tile (Mercator projection, x from the west,
    y from the north) for every zoom level up to ``zoom``.

    ``cells`` are ``cell_readings``. Only the finest level looks at cells: a tile holds its four
    quarters one level deeper, so the other levels are sums over the finest tiles.
    """
    lat, across = F.radians("lat"), float(1 << zoom)
    x = F.floor(across * (F.col("lon") + 180) / 360)
    y = F.floor(across * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)
    shown = F.col("lat").between(-MAP_LATITUDE, MAP_LATITUDE) & (F.col("lon") >= -180) & (F.col("lon") < 180)
    located = cells.join(resolved.select("cell_key", "lat", "lon").filter(shown), "cell_key")
    sums = [F.sum(c).alias(c) for c in ("readings", "weak", "rsrp_sum")]
    finest = located.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(F.count(F.lit(1)).alias("cells"), *sums)
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zoom))))
    above = [F.call_function("shiftright", F.col(c), zoom - F.col("zoom")).alias(c) for c in ("x", "y")]
    tiles = levels.groupBy("zoom", *above).agg(F.sum("cells").alias("cells"), *sums)
    mean = round2(F.col("rsrp_sum") / F.col("readings"))
    return tiles.select("zoom", "x", "y", "cells", "readings", "weak", mean.alias("avg_rsrp"))
