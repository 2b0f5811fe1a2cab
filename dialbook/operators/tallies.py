"""Row counts for multiple DataFrames, computed in a single aggregation without joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows_by(keys: Sequence[str], /, **dfs: DataFrame) -> DataFrame:
    """Count rows per key, with one column per DataFrame; 0 where a DataFrame lacks the key."""
    tagged_dfs = (
        df.select(*keys, F.lit(i).alias("_frame")) for i, df in enumerate(dfs.values())
    )
    count_cols = (
        F.count_if(F.col("_frame") == i).alias(name) for i, name in enumerate(dfs)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*count_cols)


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return a single row with one count column per DataFrame."""
    return count_rows_by([], **dfs)
