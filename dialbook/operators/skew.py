"""Sampling-based detection of hot keys that cause data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.operators.sizing import get_shuffle_partitions

_SAMPLE_FRACTION = 0.02

# A key sampled fewer times than this has only a few hundred rows, which fit in any task.
_MIN_SAMPLE_COUNT = 8


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, including nulls. Equal values hash the same across integer widths."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def sample_key_hashes(df: DataFrame, keys: Sequence[str], fraction: float) -> DataFrame:
    """Return the key hashes of a sample. The sample only affects partitioning, never results."""
    return (
        df.select(*keys).sample(fraction, seed=0).select(key_hash(keys).alias("_key"))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each hot key to the estimated number of partitions its rows would fill.

    A key is hot if it has at least an average shuffle partition's worth of rows, so there are
    never more hot keys than shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rollup_df = sample_key_hashes(df, keys, _SAMPLE_FRACTION).rollup("_key").count()
    counts = dict(
        rollup_df.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
    )
    threshold = max(counts.pop(None, 0) / num_partitions, _MIN_SAMPLE_COUNT)
    return {
        key: count / threshold for key, count in counts.items() if count >= threshold
    }
