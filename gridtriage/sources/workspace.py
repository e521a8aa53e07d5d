"""Scratch storage in the shared checkpoint directory, so intermediate data survives executor loss.

Results are read lazily from this directory, so the library only deletes the copies it writes
inside `temporary_copies`. Use a retention policy on the directory to clean up the rest.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridtriage.sources.folders import remove_scratch_folder
from gridtriage.sources.tables import create_database

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridtriage-")
    if not current_dir or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once and return a reliable checkpoint of it in the shared directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that Spark has size statistics for join planning."""
    path = new_scratch_path(df.sparkSession, label)
    _temporary_folders.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all `materialize_as_parquet` output this thread wrote inside the block."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            remove_scratch_folder(spark, path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_unique_name(label)}"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database under the checkpoint directory and return its name."""
    database = _unique_name(label)
    create_database(spark, database, get_checkpoint_dir(spark))
    return database


def _unique_name(label: str) -> str:
    return f"gridtriage_{label}_{uuid4().hex[:12]}"
