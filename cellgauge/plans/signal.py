"""Signal analyses over the stored records of every profile, or all profiles pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.config import DEFAULTS
from cellgauge.operators import signal as ops
from cellgauge.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records")


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signal_summary(_records(spark, data_dir))


def signal_summary_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signal_summary(_records(spark, data_dir), by=())


def network_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.network_type_distribution(_records(spark, data_dir))


def call_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.call_type_distribution(_records(spark, data_dir))


def call_type_distribution_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.call_type_distribution(_records(spark, data_dir), by=())


def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signal_quality(_records(spark, data_dir))


def signal_quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signal_quality_bands(_records(spark, data_dir))


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_cells(_records(spark, data_dir), n=DEFAULTS.top_cells)


def top_cells_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_cells(_records(spark, data_dir), n=DEFAULTS.top_cells, by=())


def cell_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cell_keys(_records(spark, data_dir))


def cell_signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cell_signal_table(_records(spark, data_dir))


def signal_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signal_trend(_records(spark, data_dir), "D")


def signal_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signal_trend(_records(spark, data_dir), "W")


def signal_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.signal_trend(_records(spark, data_dir), "M")


def signal_trend_interval(spark: SparkSession, data_dir: str, width: str = "6 hours") -> DataFrame:
    return ops.signal_trend(_records(spark, data_dir), width)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duration_histogram(_records(spark, data_dir), bins=DEFAULTS.histogram_bins)


def duration_histogram_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duration_histogram(_records(spark, data_dir), bins=DEFAULTS.histogram_bins, by=())
