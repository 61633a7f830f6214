"""Expressions over signal readings, cells and record content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signal bands by lower bound (dBm, bound included), best first; anything lower is Very Poor.
QUALITY_BANDS = (("Excellent", -70.0), ("Good", -90.0), ("Fair", -110.0), ("Poor", -120.0))
VERY_POOR = "Very Poor"
UNKNOWN = "Unknown"

# Map marker colour per band.
BAND_COLORS = {
    "Excellent": "green",
    "Good": "lightgreen",
    "Fair": "orange",
    "Poor": "red",
    "Very Poor": "darkred",
    "Unknown": "gray",
}



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a wall-clock time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round to 2 decimals, half to even on the binary value (x * 100, rint, / 100)."""
    return F.rint(_c(c) * 100) / 100


def quality(c: str | Column) -> Column:
    """Band of a reading. NULL, NaN and +infinity are Unknown."""
    x = _c(c)
    unknown = x.isNull() | F.isnan(x) | (x == F.lit(float("inf")))
    out = F.when(unknown, F.lit(UNKNOWN))
    for name, bound in QUALITY_BANDS:
        out = out.when(x >= F.lit(bound), F.lit(name))
    return out.otherwise(F.lit(VERY_POOR))


def band_color(band: str | Column) -> Column:
    b = _c(band)
    out = None
    for name, color in BAND_COLORS.items():
        out = (F.when(b == name, color) if out is None else out.when(b == name, color))
    return out.otherwise(F.lit(BAND_COLORS[UNKNOWN]))


def cell_key(mcc="mcc", mnc="mnc", lac="lac", cell_id="cell_id") -> Column:
    """Full cell identity ``mcc-mnc-lac-cell_id`` as stored; a NULL part reads ``None``."""
    parts = [F.coalesce(_c(p), F.lit("None")) for p in (mcc, mnc, lac, cell_id)]
    return F.concat_ws("-", *parts)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock (timestamp_ntz) time."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _c(ts))


def fingerprint(
    profile_id="profile_id",
    timestamp="timestamp",
    phone_number="phone_number",
    call_type="call_type",
    cell_id="cell_id",
    duration="duration",
) -> Column:
    """SHA-256 (hex) of the record content that makes imports repeatable.

    The six fields are joined by '|' with NULL written as ''; the time is written
    ``yyyy-MM-dd HH:mm:ss``. rsrp, radio type, lac, mcc, mnc and lineage don't count.
    """
    text = [
        F.coalesce(_c(profile_id).cast("string"), F.lit("")),
        F.coalesce(F.date_format(_c(timestamp), "yyyy-MM-dd HH:mm:ss"), F.lit("")),
        F.coalesce(_c(phone_number), F.lit("")),
        F.coalesce(_c(call_type), F.lit("")),
        F.coalesce(_c(cell_id), F.lit("")),
        F.coalesce(_c(duration).cast("string"), F.lit("")),
    ]
    return F.sha2(F.concat_ws("|", *text), 256)
