"""Materialize intermediate results on shared storage.

Results that are reused or that end an iteration are written under ``spark.checkpoint.dir``. This truncates query
plans and limits recomputation after an executor failure to the tasks it was running.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a new, empty folder on shared storage that is removed when the application ends."""
    folder = f"{_get_shared_root(spark).rstrip('/')}/twinsift-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, so they don't accumulate."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, enabling pruning and accurate size statistics."""
    spark = spark or rows.sparkSession
    return _store(rows, spark, create_scratch_folder(spark))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _store(compute(), spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, preserving partitions and their row order.

    Inside a ``scratch_scope``, the checkpoint is removed with the scratch folders.
    """
    _get_shared_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, on any file system accessible to Spark."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def read_file_prefix(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file. ``uri`` uses the format of ``DataFrame.inputFiles``."""
    file_system, path = _resolve_hadoop_path(spark, unquote(uri))
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readNBytes(size))


def _store(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Write a scratch table with eager shuffle cleanup enabled, since the shuffle files aren't needed afterwards."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(f"{folder}/rows")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        root = Path(tempfile.mkdtemp(prefix="twinsift-")).as_uri()
        file_system, path = _resolve_hadoop_path(spark, root)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path objects for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
