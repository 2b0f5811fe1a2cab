"""Table mutations as pure functions: each takes the stored rows and returns the rows to write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.dedup import distinct_keys, keep_first
from dialbook.operators.joins import skew_safe_join, prefilter_by_keys
from dialbook.operators.ordering import add_row_numbers
from dialbook.operators.reshape import column, require_columns
from dialbook.operators.sizing import is_much_larger, fits_broadcast
from dialbook.scratch import materialize


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with new keys inserted and existing keys updated from ``changes``.

    ``changes`` must have one row per key. Every column it supplies is overwritten, even with null;
    the other columns of ``target`` are preserved.
    """
    if is_much_larger(target, changes):
        changes = materialize(changes)
        if fits_broadcast(changes):
            # Avoid a full outer join, which cannot broadcast and would shuffle the entire target.
            inserted = skew_safe_join(changes, target.select(*keys), keys, "anti")
            updated = update_by_key(target, F.broadcast(changes), keys)
            return updated.unionByName(inserted, allowMissingColumns=True)
    return _apply_changes(target, changes, keys, "full")


def update_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update existing keys as :func:`upsert` does, ignoring keys that are not in ``target``."""
    return _apply_changes(target, changes, keys, "left")


def update_all(target: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set the given columns to constants on every row, preserving their data types."""
    require_columns(target, values)
    return target.withColumns(
        {
            name: F.lit(value).cast(target.schema[name].dataType)
            for name, value in values.items()
        }
    )


def remap_foreign_key(
    target: DataFrame, key: str, mapping: DataFrame, new_key: str
) -> DataFrame:
    """Replace the foreign ``key`` with ``new_key`` from ``mapping``, leaving unmapped keys as is."""
    mapping_structs = mapping.select(key, F.struct(new_key).alias("_move"))
    remapped_key = F.when(F.isnotnull("_move"), F.col("_move")[new_key]).otherwise(
        column(key)
    )
    return (
        skew_safe_join(target, mapping_structs, [key])
        .withColumn(key, remapped_key)
        .drop("_move")
    )


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows to append: the first ``source`` row for each key not yet in ``target``."""
    existing_keys = distinct_keys(prefilter_by_keys(target, source, keys), keys)
    return keep_first(source, keys, order_by).join(existing_keys, list(keys), "anti")


def assign_surrogate_keys(
    target: DataFrame, source: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive surrogate keys to ``source``, continuing from the highest in ``target``."""
    max_id = target.agg(F.max(id_column)).first()[0] or 0
    return add_row_numbers(source, order_by, id_column, start=max_id + 1)


def _apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    update_cols = [name for name in changes.columns if name not in keys]
    change_structs = changes.select(
        *keys, F.struct(*map(column, update_cols)).alias("_change")
    )
    change = F.col("_change")
    has_change = F.isnotnull("_change")
    output_cols = {name: column(name) for name in target.columns}
    for name in update_cols:
        output_cols[name] = (
            F.when(has_change, change[name])
            .otherwise(output_cols.get(name))
            .alias(name)
        )
    return target.join(change_structs, list(keys), how).select(*output_cols.values())
