"""Stored tables, read with fixed schemas so a drifted file fails loudly.

Every table is one Parquet dataset named ``<table>.parquet`` inside a data folder.
Reading with an explicit schema skips schema inference and lets the Parquet scan
prune columns and push filters (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RECORDS_SCHEMA = _schema(
    ("id", _L),
    ("profile_id", _L),
    ("timestamp", _TS),
    ("call_type", _S),
    ("phone_number", _S),
    ("duration", _L),
    ("cell_id", _S),
    ("lac", _S),
    ("mcc", _S),
    ("mnc", _S),
    ("radio_type", _S),
    ("rsrp", _D),
    ("source_file", _S),
)

# Records in a store keep their fingerprint, so imports compare it without computing it anew.
STORE_SCHEMA = _schema(*[(f.name, f.dataType) for f in RECORDS_SCHEMA.fields], ("import_hash", _S))

SCHEMAS: dict[str, T.StructType] = {
    "call_records": RECORDS_SCHEMA,
    "profiles": _schema(("id", _L), ("name", _S), ("created_at", _TS)),
    "export_files": _schema(
        ("file_id", _L),
        ("batch_id", _L),
        ("batch_pos", _I),
        ("profile_name", _S),
        ("file_path", _S),
        ("size_bytes", _L),
        ("header", T.ArrayType(_S, True)),
        ("received_at", _TS),
    ),
    "export_rows": _schema(("file_id", _L), ("line_no", _L), ("fields", T.ArrayType(_S, True))),
    "contacts": _schema(("phone_number", _S), ("label", _S), ("notes", _S), ("updated_at", _TS)),
    "contact_changes": _schema(
        ("change_id", _L), ("phone_number", _S), ("label", _S), ("notes", _S), ("changed_at", _TS)
    ),
    "cell_locations": _schema(
        ("cell_key", _S), ("lat", _D), ("lon", _D), ("source", _S), ("updated_at", _TS)
    ),
    "location_uploads": _schema(("line_no", _L), ("cell_key", _S), ("lat", _S), ("lon", _S)),
    "towers": _schema(
        ("radio", _S),
        ("mcc", _I),
        ("mnc", _I),
        ("lac", _I),
        ("cell_id", _L),
        ("lat", _D),
        ("lon", _D),
        ("range_m", _I),
        ("samples", _I),
        ("updated_at", _TS),
    ),
    "landed_files": _schema(
        ("file_id", _L), ("batch_id", _L), ("batch_pos", _I), ("profile_name", _S), ("file_path", _S), ("content", _S)
    ),
    "location_files": _schema(("file_id", _L), ("file_path", _S), ("content", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).call_records``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
