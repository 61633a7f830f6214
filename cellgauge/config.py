"""Analysis parameters: the thresholds that drive alerts and tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Alert and display parameters.

    poor_signal / very_poor_signal: a reading at or below raises the signal alert (dBm).
    long_call: a call at or above this many seconds counts as long.
    outlier_multiplier: a connected call longer than this times its profile's mean is an outlier.
    missed_count / missed_window_hours: this many missed calls from one number within the
    window (both ends included) make a burst.
    """

    poor_signal: float = -100.0
    very_poor_signal: float = -120.0
    long_call: int = 1800
    outlier_multiplier: float = 3.0
    missed_count: int = 3
    missed_window_hours: int = 24
    top_cells: int = 5
    preview_rows: int = 50
    histogram_bins: int = 20


DEFAULTS = Thresholds()

# The ten canonical record columns, in import order.
RECORD_VALUE_COLUMNS = (
    "timestamp",
    "call_type",
    "phone_number",
    "duration",
    "cell_id",
    "lac",
    "mcc",
    "mnc",
    "radio_type",
    "rsrp",
)

# Display presets: columns shown for weak readings, duration outliers and the listing.
WEAK_SIGNAL_COLUMNS = ("timestamp", "phone_number", "cell_id", "radio_type", "rsrp")
OUTLIER_COLUMNS = ("timestamp", "phone_number", "call_type", "cell_id", "duration")
LISTING_COLUMNS = ("timestamp", "call_type", "phone_number", "duration", "radio_type", "rsrp", "cell_id")
