"""Deduplication by key.

These operators use aggregations rather than windows. Each task pre-aggregates its rows, so even a
heavily skewed key sends only one row per task through the shuffle. The aggregation sorts rows by
key, which is fastest with the highest-cardinality key first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import skew_safe_join
from dialbook.operators.reshape import quoted
from dialbook.operators.sizing import materialize_unless_broadcastable

Order = Sequence[str | Column]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key."""
    return _keep_one_per_key(F.min_by, df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key."""
    return _keep_one_per_key(F.max_by, df, keys, order_by)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``."""
    return df.select(*keys).distinct()


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return all rows except the one with the lowest id per key, adding that id as ``kept_id``."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(id_column).alias("kept_id"), F.count("*").alias("times"))
        .filter("times > 1")
        .drop("times")
    )
    duplicate_rows = skew_safe_join(
        df, materialize_unless_broadcastable(duplicate_keys), keys, "inner"
    )
    return duplicate_rows.filter(F.col(id_column) > F.col("kept_id"))


def _keep_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
) -> DataFrame:
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_kept")
    )
    return deduplicated.select(*keys, "_kept.*").select(*map(quoted, df.columns))
