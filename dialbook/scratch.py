"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dialbook.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="dialbook-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/dialbook-{uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the enclosing :func:`scratch_scope` exits.

    Outside any scope, it is deleted when the application exits.
    """
    folder = new_scratch_path(spark)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in a folder from :func:`create_temp_folder` and read them back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics and allows column
    pruning.
    """
    table_path = f"{create_temp_folder(rows.sparkSession)}/rows"
    rows.write.parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a function that materializes a DataFrame in the outer scope, so it outlives the block.
    """
    outer_folders = _scoped_folders.get([])
    inner_folders = []

    def materialize_in_outer_scope(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        outer_folders.append(inner_folders.pop())
        return materialized_df

    token = _scoped_folders.set(inner_folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_folders.reset(token)
        for folder in inner_folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
