"""Storage for intermediate results that tolerates executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadbeat.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[Location]] = ContextVar("folders_of_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_session_folder()


@functools.cache
def _local_session_folder() -> str:
    return tempfile.mkdtemp(prefix="roadbeat-")


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when its `work_scope` or the application ends."""
    folder = (
        Location(spark, shared_folder(spark)) / f"roadbeat-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    _scope_folders.get([]).append(folder)
    return folder.path


@contextmanager
def work_scope() -> Iterator[None]:
    """Delete the work folders created in this context on exit, so they do not accumulate in a long-running stream."""
    created_folders: list[Location] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to the shared folder and reading them back.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives Spark accurate
    size statistics, so later joins broadcast the result only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{create_work_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
