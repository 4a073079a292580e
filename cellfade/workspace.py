"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cellfade.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


@cache
def _local_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="cellfade-")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark is running locally."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


def _application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    if shared_dir not in _application_folders:
        _application_folders[shared_dir] = filesystem.make_temp_folder(
            spark, shared_dir
        )
    return _application_folders[shared_dir]


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the application or enclosing ``short_lived_work`` exits."""
    return f"{_scoped_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they don't accumulate in a long-running stream."""
    with filesystem.temporary_folder(spark, _application_folder(spark)) as temp_dir:
        token = _scoped_folder.set(temp_dir)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once, write it to Parquet and read it back.

    This truncates the lineage, freezes partition-dependent values, and gives the planner a measured size
    instead of an estimate when it decides whether a join side is small enough to broadcast.
    """
    spark = df.sparkSession
    location = work_folder(spark, "stage")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(location))
