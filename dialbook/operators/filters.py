"""Rule-based row filtering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.functions.cells import is_missing


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first rule whose condition is true, or ``default`` if none is."""
    branches = (F.when(condition, name) for name, condition in rules.items())
    return F.coalesce(*branches, F.lit(default))


def split_rejects(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, adding the first matching rule to rejects as ``reason``."""
    reason = first_match(rules)
    rejected_df = df.filter(reason.isNotNull()).withColumn("reason", reason)
    return df.filter(reason.isNull()), rejected_df


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``columns`` is null or a missing-value token."""
    for name in columns:
        df = df.filter(F.isnotnull(name) & ~is_missing(F.col(name).cast("string")))
    return df
