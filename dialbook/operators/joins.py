"""Joins that keep tasks balanced when the join keys are skewed."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from dialbook.operators.filters import drop_missing
from dialbook.operators.reshape import quoted
from dialbook.operators.sizing import (
    materialize_if_shuffled,
    is_much_larger,
    fits_broadcast,
    get_shuffle_partitions,
)
from dialbook.operators.skew import find_hot_keys, key_hash, sample_key_hashes
from dialbook.operators.tallies import count_rows_by
from dialbook.scratch import materialize

TILE_ROWS = 500

_SAMPLES_PER_TILE = 10

# Keep each salt bucket well below a task's share of the rows, since two may hash to the same task.
_SALTS_PER_SHARE = 16


def skew_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``other``, which has few rows per key.

    ``other`` is broadcast if it is small enough. Otherwise hot keys are salted to spread their rows
    across several tasks, and only the matching rows of ``other`` are replicated. The column order
    of ``df`` is preserved.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"attach cannot do a {how} join")
    other = prefilter_by_keys(other, df, keys)
    if fits_broadcast(other):
        joined = df.join(F.broadcast(other), list(keys), how)
    else:
        joined = _salted_join(df, other, keys, how)
    left_cols = df.columns
    return joined.selectExpr(
        *map(quoted, left_cols + [n for n in joined.columns if n not in left_cols])
    )


def prefilter_by_keys(
    table: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a much larger ``table`` to the keys in ``df`` with a broadcast semi join.

    Joining a single file or micro-batch then costs one scan of the table instead of a shuffle. The
    table is returned unchanged if it is not much larger or the keys are too large to broadcast.
    """
    if is_much_larger(table, df):
        keys_df = materialize(df.select(*keys).distinct())
        if fits_broadcast(keys_df):
            return materialize(table.join(F.broadcast(keys_df), list(keys), "semi"))
    return table


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    *,
    right_covers_left: bool = False,
) -> DataFrame:
    """Inner join on keys that may repeat on both sides.

    The output for such a key is the product of its row counts, which adaptive query execution
    cannot predict from input sizes. Large groups are therefore split into tiles of about
    ``tile_rows`` rows per side and spread across all tasks. No match is lost or duplicated.

    Set ``right_covers_left`` if no key has more rows on the left than on the right. Sampling only
    ``right`` is then enough to rule out skew.
    """
    sides = {"_left": left, "_right": right}
    if _find_skewed_keys(
        {"_right": right} if right_covers_left else sides, keys, tile_rows
    ).isEmpty():
        return left.join(right, list(keys))
    skewed_keys = materialize(_find_skewed_keys(sides, keys, tile_rows))
    tile_keys = [*keys, "_left", "_right"]

    def assign_tiles(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            skew_safe_join(
                side.withColumn("_group", key_hash(keys)), skewed_keys, ["_group"]
            )
            .withColumn(salt_col, _deterministic_salt(salt_col, side))
            .withColumn(replica_col, _explode_salts(replica_col))
            .drop("_group")
            .repartition(get_shuffle_partitions(side.sparkSession), *tile_keys)
        )

    # Size estimates ignore the replicated rows, so hint a sort-merge join to prevent a broadcast.
    tiled_right = assign_tiles(right, "_right", "_left").hint("merge")
    return (
        assign_tiles(left, "_left", "_right")
        .join(tiled_right, tile_keys)
        .drop("_left", "_right")
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    id_column: str,
    output_column: str | None = None,
    *,
    all_matches: bool = False,
) -> DataFrame:
    """Resolve names to the ``id_column`` of a lookup table, and add the id as ``output_column``.

    ``on`` maps columns of ``df`` to columns of ``table``; use several for a composite key, such as
    a centre within a country. Matching is exact, missing values never match, and unmatched rows
    are kept with a null id. An ambiguous name resolves to its lowest id, or to one row per id with
    ``all_matches``.
    """
    output_column = output_column or id_column
    renamed = table.select(
        *(F.col(on[name]).alias(name) for name in on),
        F.col(id_column).alias(output_column),
    )
    ids = drop_missing(renamed, list(on))
    if not all_matches:
        ids = ids.groupBy(*on).agg(F.min(output_column).alias(output_column))
    return skew_safe_join(df, ids, list(on))


def _salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    df = materialize_if_shuffled(df)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(other, list(keys), how)
    salt_counts = [
        math.ceil(task_shares * _SALTS_PER_SHARE) for task_shares in hot_keys.values()
    ]
    salt_counts_df = df.sparkSession.createDataFrame(
        pa.table({"_key": list(hot_keys), "_ways": salt_counts})
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_counts = side.withColumn("_key", key_hash(keys)).join(
            F.broadcast(salt_counts_df), "_key", "left"
        )
        return with_counts.withColumn("_salt", salt).drop("_key", "_ways")

    salted = add_salt(df, _deterministic_salt("_ways", df))
    replicated = add_salt(other, _explode_salts("_ways"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _deterministic_salt(salt_count_col: str, df: DataFrame) -> Column:
    """Return a hash-based salt for each row. Unlike a random salt, it is stable on task retry."""
    hash_cols = [
        f.name for f in df.schema if isinstance(f.dataType, IntegralType | StringType)
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *map(quoted, hash_cols))
    return F.when(
        F.isnotnull(salt_count_col), F.pmod(row_hash, salt_count_col)
    ).otherwise(0)


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1))


def _find_skewed_keys(
    sides: Mapping[str, DataFrame], keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Estimate from a sample which keys need more than one tile, with the tile count per side."""
    fraction = min(_SAMPLES_PER_TILE / tile_rows, 1.0)
    samples = {
        side: sample_key_hashes(df, keys, fraction) for side, df in sides.items()
    }
    tile_counts = {
        side: F.greatest(F.ceil(F.col(side) / fraction / tile_rows), F.lit(1))
        for side in sides
    }
    tiles_per_key = count_rows_by(["_key"], **samples).withColumns(tile_counts)
    skewed_keys = tiles_per_key.filter(" OR ".join(f"{side} > 1" for side in sides))
    return skewed_keys.withColumnRenamed("_key", "_group")
