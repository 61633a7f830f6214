"""Record views over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators import overview
from cellgauge.operators import records as ops
from cellgauge.sources.tables import read_table


def records_all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.records_with_names(read_table(spark, data_dir, "call_records"), read_table(spark, data_dir, "profiles"))


def records_for_profile(spark: SparkSession, data_dir: str, profile_id: int = 1) -> DataFrame:
    return ops.records_for_profile(
        read_table(spark, data_dir, "call_records"), read_table(spark, data_dir, "profiles"), profile_id
    )


def profile_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.profile_record_counts(read_table(spark, data_dir, "profiles"), read_table(spark, data_dir, "call_records"))


def call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.call_log(read_table(spark, data_dir, "call_records"))


def search_number(spark: SparkSession, data_dir: str, term: str = "+44") -> DataFrame:
    return ops.search_number(read_table(spark, data_dir, "call_records"), term)


def search_number_regex(spark: SparkSession, data_dir: str, pattern: str = r"\(\d{3}\) 000-") -> DataFrame:
    return ops.search_number_regex(read_table(spark, data_dir, "call_records"), pattern)


def recent_records(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return ops.recent_records(read_table(spark, data_dir, "call_records"), n)


def display_columns(spark: SparkSession, data_dir: str, preset: str = "weak_signal") -> DataFrame:
    return ops.display_columns(read_table(spark, data_dir, "call_records"), preset)


def readable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.readable_records(read_table(spark, data_dir, "call_records"))


def list_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.list_contacts(read_table(spark, data_dir, "contacts"))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.profile_overview(read_table(spark, data_dir, "profiles"), read_table(spark, data_dir, "call_records"))


def number_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.number_activity(read_table(spark, data_dir, "call_records"), read_table(spark, data_dir, "contacts"))
