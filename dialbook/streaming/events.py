"""Streaming jobs over signed event deliveries.

None uses a watermark, because senders retry days later and every delivery must be counted. State
grows with the number of hours, waybills or distinct payloads, and does not store request bodies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.signatures import Key
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.reshape import add_column_with_pushdown_barrier
from dialbook.plans.events.verification import (
    ACCEPTED_EVENTS,
    get_accepted_events,
    body_bytes,
    to_event_rows,
    event_time,
    event_field,
    validate_deliveries,
    write_events,
)
from dialbook.plans.reports.exports import with_country_name
from dialbook.scratch import cached
from dialbook.sources.warehouse import Warehouse
from dialbook.streaming.feed import AVAILABLE_NOW, StreamSource, Pace, Sink

DISTINCT_PAYLOADS = "distinct_payloads"
EVENTS_WITH_CONTACTS = "events_with_contacts"

_DEDUP_SALT_BUCKETS = 1024


def deduplicate_payloads(events: DataFrame) -> DataFrame:
    """Return one row per distinct payload, with the ID of one of its deliveries.

    Streaming deduplication shuffles every row, so a heavily repeated payload would overload one
    task. To avoid that skew, rows are deduplicated within salt buckets first, then globally.
    """
    hashed = events.select(
        F.sha2("payload", 256).alias("body_sha256"), "payload", "delivery_id"
    )
    return (
        hashed.withColumn("lane", F.pmod(F.hash("delivery_id"), _DEDUP_SALT_BUCKETS))
        .dropDuplicates(["body_sha256", "lane"])
        .drop("lane")
        .dropDuplicates(["body_sha256"])
    )


def aggregate_hourly_verdicts(validated: DataFrame) -> DataFrame:
    """Count deliveries and sum their body sizes by arrival hour and verdict."""
    return (
        validated.groupBy(F.window("received_at", "1 hour"), "verdict")
        .agg(F.count("*").alias("deliveries"), F.sum(body_bytes()).alias("body_bytes"))
        .selectExpr(
            "window.start AS window_start", "verdict", "deliveries", "body_bytes"
        )
    )


def get_latest_tracking_status(events: DataFrame) -> DataFrame:
    """Return each waybill's latest status by event time, breaking ties by highest delivery ID."""
    tracking_fields = F.struct(
        event_field("guia"), event_field("estatus"), event_time()
    )
    latest = F.max(F.struct("event_time", "delivery_id", "estatus"))
    return (
        add_column_with_pushdown_barrier(events, "report", tracking_fields)
        .select("delivery_id", "report.*")
        .dropna()
        .groupBy("guia")
        .agg(
            *(
                latest[name].alias(name)
                for name in ("estatus", "event_time", "delivery_id")
            ),
            F.min("event_time").alias("first_event_time"),
            F.count("*").alias("deliveries"),
        )
    )


def enrich_with_contacts(
    events: DataFrame, contacts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Join contacts on ``id_empresario``, adding a match flag, name, mobile number and country."""
    lookup = contacts.select(
        "id_empresario", "nombre", "celular", "id_pais", F.lit(1).alias("hit")
    )
    return with_country_name(
        skew_safe_join(events, lookup, ["id_empresario"]), countries
    ).select(
        *events.columns,
        F.isnotnull("hit").alias("known_contact"),
        "nombre",
        "celular",
        "pais",
    )


def ingest_signed_events(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    key: Key,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Authenticate, parse and store deliveries as they arrive, and return the accepted events.

    Invalid deliveries are quarantined as ``missing_signature``, ``bad_signature`` or ``bad_json``.
    Redelivered payloads are not deduplicated.
    """
    stream = StreamSource(Warehouse(spark, source, destination), pace)
    validated = validate_deliveries(stream.read_spread(tables.DELIVERIES), key).drop(
        "document"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            write_events(stream.warehouse, batch, label, writer="ingest")

    stream.run(Sink("ingest", validated, write_batch))
    return stream.output(ACCEPTED_EVENTS, to_event_rows(validated).schema)


def stream_drop_replays(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    key: Key,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write each verified payload exactly once, dropping retries and replays."""
    stream = StreamSource(Warehouse(spark, source, destination), pace)
    deduplicated = deduplicate_payloads(
        get_accepted_events(stream.read_spread(tables.DELIVERIES), key)
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        if stream.warehouse.has_written(DISTINCT_PAYLOADS, label):
            batch.write.save(format="noop", mode="append")
        else:
            stream.warehouse.append(DISTINCT_PAYLOADS, batch, label)

    stream.run(Sink("replays", deduplicated, write_batch))
    return stream.output(DISTINCT_PAYLOADS, deduplicated.schema)


def stream_hourly_verdicts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    key: Key,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count deliveries by hour and verdict, to detect a wrong signing key or a spike in forgeries."""
    stream = StreamSource(Warehouse(spark, source, destination), pace)
    counts = aggregate_hourly_verdicts(
        validate_deliveries(stream.read_spread(tables.DELIVERIES), key)
    )
    stream.run(stream.amending(tables.HOURLY_VERDICTS, counts))
    return stream.output(tables.HOURLY_VERDICTS, counts.schema)


def stream_latest_tracking_status(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    key: Key,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each shipment's latest status, handling duplicate and out-of-order events."""
    stream = StreamSource(Warehouse(spark, source, destination), pace)
    statuses = get_latest_tracking_status(
        get_accepted_events(stream.read_spread(tables.DELIVERIES), key)
    )
    stream.run(stream.amending(tables.TRACKING_STATUS, statuses))
    return stream.output(tables.TRACKING_STATUS, statuses.schema)


def stream_events_with_contacts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    key: Key,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich each verified event with the contact's name, mobile and country, for follow-up."""
    warehouse = Warehouse(spark, source, destination)
    stream = StreamSource(warehouse, pace)
    events = get_accepted_events(stream.read_spread(tables.DELIVERIES), key).select(
        "delivery_id",
        event_field("guia"),
        event_field("estatus"),
        event_field("id_empresario"),
    )

    def enrich_batch(batch: DataFrame) -> DataFrame:
        # Join per micro-batch to pick up new contacts and to allow skew handling for hot keys.
        read_table = warehouse.read
        return enrich_with_contacts(
            batch, read_table(tables.CONTACTS), read_table(tables.COUNTRIES)
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            warehouse.append(EVENTS_WITH_CONTACTS, enrich_batch(batch), label)

    stream.run(Sink("follow-up", events, write_batch))
    if warehouse.exists(EVENTS_WITH_CONTACTS):
        return warehouse.read(EVENTS_WITH_CONTACTS)
    return enrich_batch(spark.createDataFrame([], events.schema))
