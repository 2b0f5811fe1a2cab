"""Helpers for selecting document text and joining operator findings back to the source rows.

Findings use the composite join key (``doc_id``, ``text_hash``), so they match the correct rows even
when ids are null or duplicated. Rows with the same key share the same findings.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.llm.tasks import limit_arrow_batch_size
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.sizing import estimate_size_bytes

KEY = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id bigint, text_hash bigint"

# With a few fixed-width columns, a broadcast hash table of this many rows stays under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

_MIN_TASK_BYTES = 512 << 10


def clean_text(column: str | Column = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, the cleaned ``text`` and any ``extra_columns``.

    A table that fits in one input split is repartitioned across cores; larger ones are not shuffled.
    """
    spark = docs.sparkSession
    size_bytes = estimate_size_bytes(docs)
    limit_arrow_batch_size(spark)
    texts = docs.select(*_key_expressions(), clean_text().alias("text"), *extra_columns)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if n_partitions > 1 and size_bytes <= spark._jconf.filesMaxPartitionBytes():
        return texts.repartition(n_partitions)
    return texts


def get_key_arrays(
    batch: pa.RecordBatch, indices: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return the batch's key columns, optionally restricted to the given row indices."""
    return {
        name: batch[name] if indices is None else batch[name].take(indices)
        for name in KEY
    }


def join_narrow_table(
    df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a materialized table with a few fixed-width columns.

    Broadcasts ``narrow_df`` if it has few enough rows; otherwise salts the hot keys of ``df``.
    """
    if _is_broadcastable(narrow_df):
        return df.join(F.broadcast(narrow_df), list(keys), how)
    return skew_safe_join(df, narrow_df, keys, how)


def drop_flagged_docs(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``findings``, keeping all document columns."""
    flagged_keys = findings.select(F.struct(*KEY).alias("key"))
    flagged_keys = (
        F.broadcast(flagged_keys)
        if _is_broadcastable(findings)
        else flagged_keys.distinct()
    )
    return _wrap_in_struct(docs).join(flagged_keys, "key", "anti").select("doc.*")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join findings to documents, returning ``key``, a ``doc`` struct and the finding columns.

    ``findings`` must be materialized with one row per key; unmatched documents get nulls. If its
    keys are small enough to broadcast, only the matching documents are shuffled.
    """
    wrapped_docs = _wrap_in_struct(docs)
    keyed_findings = findings.withColumn("key", F.struct(*KEY)).drop(*KEY)
    if not _is_broadcastable(findings):
        return wrapped_docs.join(keyed_findings, "key", "left")
    flagged_keys = F.broadcast(keyed_findings.select("key"))
    matched = wrapped_docs.join(flagged_keys, "key", "semi").join(keyed_findings, "key")
    return matched.unionByName(
        wrapped_docs.join(flagged_keys, "key", "anti"), allowMissingColumns=True
    )


def _key_expressions() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the document columns in a struct to avoid column name collisions in joins."""
    return docs.select(
        F.struct(*_key_expressions()).alias("key"), F.struct("*").alias("doc")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    broadcast_enabled = df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    return broadcast_enabled and df.count() <= MAX_BROADCAST_ROWS
