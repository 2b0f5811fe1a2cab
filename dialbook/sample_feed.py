"""Dry runs of the signed-feed jobs over a sample feed signed with a non-secret test key.

The underlying jobs have no default key. These runs write only to scratch folders.
"""

from pyspark.sql import DataFrame, SparkSession

from dialbook.plans.events import contents, rejections, verification
from dialbook.streaming import events

# Dummy keys: the signing key for the sample deliveries, and the new key for key rotation.
SAMPLE_KEY = "test-key-not-secret"
ROTATED_SAMPLE_KEY = "rotated-test-key-" * 5


def backfill_signed_events(spark: SparkSession, source: str) -> DataFrame:
    """Verify all sample deliveries in one batch and return a verdict for each."""
    return verification.backfill_signed_events(spark, source, key=SAMPLE_KEY)


def resign_archived_events(spark: SparkSession, source: str) -> DataFrame:
    """Re-sign the verified sample deliveries with the rotated key."""
    return verification.resign_archived_events(
        spark, source, key=SAMPLE_KEY, new_key=ROTATED_SAMPLE_KEY
    )


def extract_typed_events(spark: SparkSession, source: str) -> DataFrame:
    """Parse the sample shipments into one typed row per package."""
    return contents.extract_typed_events(spark, source, key=SAMPLE_KEY)


def flatten_event_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the sample payloads into (path, value) rows."""
    return contents.flatten_event_payloads(spark, source, key=SAMPLE_KEY)


def payload_schema_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the fields and data types in the sample payloads."""
    return contents.payload_schema_profile(spark, source, key=SAMPLE_KEY)


def delivery_lag_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily delivery lag quantiles for the sample events."""
    return contents.delivery_lag_quantiles(spark, source, key=SAMPLE_KEY)


def ingest_signed_events(spark: SparkSession, source: str) -> DataFrame:
    """Stream the sample feed into a table of accepted events."""
    return events.ingest_signed_events(spark, source, key=SAMPLE_KEY)


def stream_drop_replays(spark: SparkSession, source: str) -> DataFrame:
    """Stream the sample feed, deduplicating by payload."""
    return events.stream_drop_replays(spark, source, key=SAMPLE_KEY)


def stream_hourly_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Stream the sample feed, counting deliveries by hour and verdict."""
    return events.stream_hourly_verdicts(spark, source, key=SAMPLE_KEY)


def stream_latest_tracking_status(spark: SparkSession, source: str) -> DataFrame:
    """Stream the sample feed, maintaining the latest status of each shipment."""
    return events.stream_latest_tracking_status(spark, source, key=SAMPLE_KEY)


def stream_events_with_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Stream the sample feed, enriching each event with its contact."""
    return events.stream_events_with_contacts(spark, source, key=SAMPLE_KEY)


def diagnose_signature_failures(spark: SparkSession, source: str) -> DataFrame:
    """Count the sample feed's signature failures by day and cause."""
    return rejections.diagnose_signature_failures(spark, source, key=SAMPLE_KEY)
