"""DataFrame size estimates, and the broadcast, materialization and partitioning based on them."""

import math
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dialbook.scratch import materialize

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10
_TARGET_TASK_BYTES = 16 << 20
_MUCH_LARGER_RATIO = 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_much_larger(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether ``df`` is so large that shuffling it outweighs any work on ``other_df``."""
    return not fits_broadcast(df) and _input_bytes(
        df
    ) > _MUCH_LARGER_RATIO * _input_bytes(other_df)


def materialize_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its estimated size exceeds the broadcast threshold.

    Estimates ignore filter selectivity, so a few rows filtered from a large table still look large.
    Materializing reveals the actual size, which can avoid shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df)


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if reading it twice would repeat a hash or range shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return (
        materialize(df) if re.search("Exchange (hash|range)partitioning", plan) else df
    )


def ensure_parquet_backed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is a direct scan of a fixed list of Parquet files."""
    return materialize(df) if _get_parquet_file_index(df) is None else df


def repartition_small_input(
    df: DataFrame, sized_like: DataFrame | None = None, *, keep_files: bool = False
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Each Parquet row group is read by one task, so inputs with enough row groups are not shuffled.
    A stream has no size estimate; pass a batch read of its source files as ``sized_like``.

    Shuffle data is several times larger than the same rows in Parquet, so larger inputs get more
    partitions per core rather than larger partitions.

    With ``keep_files``, skip the shuffle if the Parquet files are already as small as those
    partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df if sized_like is None else sized_like)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions <= 1 or size_bytes >= cores * _ROW_GROUP_BYTES:
        return df
    num_partitions *= math.ceil(size_bytes / (num_partitions * _TARGET_TASK_BYTES))
    max_file_bytes = _largest_file_bytes(df) if keep_files else None
    return (
        df
        if max_file_bytes and math.ceil(size_bytes / max_file_bytes) >= num_partitions
        else df.repartition(num_partitions)
    )


def _input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's leaves. Unlike the output estimate, joins do not inflate this."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _largest_file_bytes(df: DataFrame) -> int | None:
    file_index = _get_parquet_file_index(df)
    if file_index is None:
        return None
    files = file_index.allFiles().iterator()
    max_bytes = 0
    while files.hasNext():
        max_bytes = max(max_bytes, files.next().getLen())
    return max_bytes


def _get_parquet_file_index(df: DataFrame) -> Any | None:
    """Return Spark's file index if the plan is a single path-based Parquet scan, otherwise None.

    A path-based scan lists its files once, whereas a catalog table's files may change between jobs.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    is_path_scan = (
        plan.nodeName() == "LogicalRelation"
        and plan.catalogTable().isEmpty()
        and plan.relation().toString() == "parquet"
        and plan.relation().location().getClass().getSimpleName() == "InMemoryFileIndex"
    )
    return plan.relation().location() if is_path_scan else None
