"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. AQE re-plans joins at run time: a side whose
# measured size is under spark.sql.autoBroadcastJoinThreshold is broadcast, larger
# sides fall back to a sort-merge join, and skewed partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Jobs never fall back to a machine-local folder: on a cluster every
    executor must see the same path.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cellgauge/{job}/{uuid.uuid4().hex}"


# Intermediate folders this process wrote (e.g. the ranker's tagged rows).
_SCRATCH: list[str] = []
_SCOPE = threading.local()


def new_scratch_dir(spark: SparkSession, step: str) -> str:
    """A fresh folder for an intermediate table; removed by ``remove_scratch`` or at
    the end of the enclosing ``scratch_scope``."""
    path = new_run_dir(spark, step)
    scoped = getattr(_SCOPE, "dirs", None)
    (scoped if scoped is not None else _SCRATCH).append(path)
    return path


def staged(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: the rows are then fixed,
    survive lost executors, and later plans start from the files."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, step)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, paths: list[str]) -> int:
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    removed = 0
    while paths:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def remove_scratch(spark: SparkSession) -> int:
    """Delete the intermediate folders this process created outside any scope, once
    the results that read them have been written. Returns how many were removed."""
    return _delete(spark, _SCRATCH)


@contextmanager
def scratch_scope(spark: SparkSession):
    """Intermediate folders created in this thread inside the block are deleted when
    it ends; use it around a step that writes its results before returning."""
    outer = getattr(_SCOPE, "dirs", None)
    _SCOPE.dirs = []
    try:
        yield
    finally:
        dirs, _SCOPE.dirs = _SCOPE.dirs, outer
        _delete(spark, dirs)
