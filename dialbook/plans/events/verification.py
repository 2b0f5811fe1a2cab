"""Verify and store signed webhook deliveries. Shared by the batch and streaming jobs."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import parse_timestamp
from dialbook.functions.csv_text import decode_utf8
from dialbook.functions.payloads import json_type, parse_payload, get_string_field
from dialbook.functions.signatures import Key, hmac_sha256
from dialbook.operators.filters import first_match, split_rejects
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.reshape import add_column_with_pushdown_barrier, conform_columns
from dialbook.operators.sizing import repartition_small_input
from dialbook.scratch import cached, materialize
from dialbook.sources.warehouse import Warehouse

ACCEPTED_EVENTS = "accepted_events"
RESIGNED_DELIVERIES = "resigned_deliveries"

ACCEPTED = "accepted"
EVENT_TIME_FORMAT = "yyyy-MM-ddTHH:mm:ssZ"

_DELIVERY_COLUMNS = ["delivery_id", "received_at", "body", "signature"]


def split_by_signature(deliveries: DataFrame, key: Key) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those with a valid signature and rejects with a ``reason``."""
    return split_rejects(deliveries, _signature_rules(deliveries.sparkSession, key))


def validate_deliveries(deliveries: DataFrame, key: Key) -> DataFrame:
    """Add each delivery's ``verdict`` and, if it is accepted, its parsed ``document``.

    The signature is verified against the raw bytes, and only verified bodies are parsed.
    """
    signature_error = first_match(_signature_rules(deliveries.sparkSession, key))
    checked = add_column_with_pushdown_barrier(
        conform_columns(deliveries, _DELIVERY_COLUMNS), "verdict", signature_error
    )
    document = F.when(F.isnull("verdict"), parse_payload(decode_utf8(F.col("body"))))
    parse_verdict = F.when(F.isnull("document"), "bad_json").otherwise(ACCEPTED)
    return add_column_with_pushdown_barrier(checked, "document", document).withColumn(
        "verdict", F.coalesce("verdict", parse_verdict)
    )


def get_accepted_events(deliveries: DataFrame, key: Key) -> DataFrame:
    """Return accepted deliveries with the body as text (``payload``) and parsed (``document``)."""
    return (
        validate_deliveries(deliveries, key)
        .filter(F.col("verdict") == ACCEPTED)
        .select("delivery_id", "received_at", _payload(), "document")
    )


def event_field(name: str) -> Column:
    """Extract a top-level field of ``document`` as column ``name``; null unless it is a string."""
    return get_string_field(F.col("document"), name).alias(name)


def event_time() -> Column:
    """Parse the sender's ``fecha`` as the event time; null unless it is a valid UTC timestamp."""
    return parse_timestamp(event_field("fecha"), [EVENT_TIME_FORMAT]).alias(
        "event_time"
    )


def body_bytes() -> Column:
    """Return the size of a delivery's body in bytes, or 0 if the body is null."""
    return F.zeroifnull(F.octet_length("body")).cast("bigint").alias("body_bytes")


def to_event_rows(validated: DataFrame) -> DataFrame:
    """Filter to accepted deliveries and project them to the accepted events table schema."""
    return validated.filter(F.col("verdict") == ACCEPTED).select(
        "delivery_id",
        "received_at",
        _payload(),
        json_type(_payload()).alias("json_type"),
    )


def write_events(
    warehouse: Warehouse, validated: DataFrame, label: str, writer: str
) -> None:
    """Append accepted events to their table and quarantine the rest.

    Backfills and the stream may receive the same deliveries, so each output is deduplicated
    against the rows that any other ``writer`` has stored in that table.
    """
    rejected = validated.filter(F.col("verdict") != ACCEPTED).selectExpr(
        *_DELIVERY_COLUMNS, "verdict reason"
    )
    outputs = {
        ACCEPTED_EVENTS: to_event_rows(validated),
        tables.REJECTED_DELIVERIES: rejected,
    }
    for table, rows in outputs.items():
        existing = warehouse.written_by_others(table, writer)
        if existing is not None:
            rows = skew_safe_join(
                rows, existing.select("delivery_id"), ["delivery_id"], "anti"
            )
        warehouse.append(table, rows, label)


def _payload() -> Column:
    return F.col("body").cast("string").alias("payload")


def _signature_rules(spark: SparkSession, key: Key) -> dict[str, Column]:
    """Return the signature rejection predicates, keyed by reason.

    A constant-time comparison is unnecessary: senders cannot time the check of a single row.
    """
    signature = F.col("signature")
    return {
        "missing_signature": signature.isNull() | (signature == ""),
        "bad_signature": signature != hmac_sha256(spark, F.col("body"), key),
    }


def backfill_signed_events(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    key: Key,
    load_id: str = "backfill",
) -> DataFrame:
    """Verify and store archived deliveries in one batch, and return each delivery's verdict.

    The verdict is ``missing_signature``, ``bad_signature``, ``bad_json`` or ``accepted``.
    Deliveries already stored by a backfill or by the stream are validated but not written again.
    ``load_id`` is included in the output directory names.
    """
    warehouse = Warehouse(spark, source, destination)
    label = f"{load_id}_{uuid4().hex}"
    validated = validate_deliveries(
        repartition_small_input(warehouse.read(tables.DELIVERIES)), key
    )
    with cached(
        validated.select(*_DELIVERY_COLUMNS, "verdict", event_field("evento"))
    ) as validated:
        write_events(warehouse, validated, label, writer=label)
        return materialize(
            validated.select("delivery_id", "verdict", body_bytes(), "evento")
        )


def resign_archived_events(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    key: Key,
    new_key: Key,
) -> DataFrame:
    """Rotate the signing key by re-signing archived deliveries that verify under the old key."""
    warehouse = Warehouse(spark, source, destination)
    verified, _ = split_by_signature(
        repartition_small_input(warehouse.read(tables.DELIVERIES)), key
    )
    resigned = verified.withColumn(
        "signature", hmac_sha256(spark, F.col("body"), new_key)
    )
    written = warehouse.replace(RESIGNED_DELIVERIES, resigned)
    return written.select("delivery_id", F.col("signature").alias("new_signature"))
