"""Intermediate results, written to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stallwatch.session import preferred_settings
from stallwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A materialized result no longer needs its shuffle files, which would otherwise remain until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.match(r"local(-cluster)?(\[|$)", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory.

    The path is deleted when the enclosing `scratch_scope` exits. Outside a scope, it is never cleaned up.
    """
    return _allocate_scratch_path(spark, prefix, _scoped_folders.get())


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a `new_scratch_path` and read it back, for reuse across consumers or iterations.

    Using Parquet enables column pruning and gives the join planner accurate size statistics.
    """
    return _materialize_parquet(df, _scoped_folders.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the scratch directories created inside the block.

    DataFrames built inside the block must be written or collected before it exits. Yields a variant
    of `materialize` whose results belong to the parent scope and therefore outlive the block.
    """
    parent_paths = _scoped_folders.get()
    scoped_paths = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield lambda df: _materialize_parquet(df, parent_paths)
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_preserving_layout(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use a checkpoint to preserve partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    checkpointed = df.checkpoint()
    scoped_paths = _scoped_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed


def _allocate_scratch_path(
    spark: SparkSession, prefix: str, scoped_paths: list[str] | None
) -> str:
    path = f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def _materialize_parquet(df: DataFrame, scoped_paths: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = _allocate_scratch_path(spark, "rows", scoped_paths)
    with preferred_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
