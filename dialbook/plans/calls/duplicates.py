"""Deduplication of the call log, where duplicate records inflate call counts."""

from pyspark.sql import DataFrame, SparkSession

from dialbook import tables
from dialbook.operators.dedup import find_duplicate_rows
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse

# A user cannot start two calls to the same member at the same timestamp.
_CALL_DEDUP_KEYS = ["id_campania_eo", "id_usuario", "inicio"]


def find_duplicate_calls(calls: DataFrame) -> DataFrame:
    """Return duplicate call records, with the ID of each call's first record as ``kept_id``.

    Records with a null in any deduplication key are never treated as duplicates.
    """
    non_null_calls = calls.select("id_registro", *_CALL_DEDUP_KEYS).dropna()
    return find_duplicate_rows(non_null_calls, _CALL_DEDUP_KEYS, "id_registro")


def dedupe_call_records(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate the call log and return the removed records."""
    warehouse = Warehouse(spark, source, destination)
    calls = warehouse.read(tables.CALLS)
    duplicates = materialize(find_duplicate_calls(calls))
    warehouse.replace(tables.CALLS, calls.join(duplicates, "id_registro", "anti"))
    return duplicates
