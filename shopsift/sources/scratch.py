"""Intermediate results persisted to the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopsift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until the application or current scope ends."""
    return f"{_get_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running jobs."""
    folder = files.TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write the rows to scratch storage and read them back, using the session ``spark`` if given.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = spark or rows.sparkSession
    return write_and_read_back(rows, scratch_path(spark, "step"), spark)


def write_and_read_back(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write the rows as Parquet to a new folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each iteration of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._folder = spark, None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, files.TemporaryFolder(
            self._spark, _get_current_folder(self._spark)
        )
        checkpointed_df = write_and_read_back(rows, f"{self._folder.path}/step")
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


def _get_current_folder(spark: SparkSession) -> str:
    return (
        _scope_folder.get()
        or _get_application_folder(spark, _get_shared_folder(spark)).path
    )


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@lru_cache(maxsize=16)
def _get_application_folder(
    spark: SparkSession, shared_folder: str
) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, shared_folder)
