"""Parse and profile verified events: typed tables, flattened payloads and delivery lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialbook import tables
from dialbook.functions.cells import seconds_between
from dialbook.functions.payloads import json_leaves, json_shape, json_type, cast_variant
from dialbook.functions.signatures import Key
from dialbook.operators.reshape import add_column_with_pushdown_barrier
from dialbook.operators.sizing import repartition_small_input
from dialbook.plans.events.verification import get_accepted_events, event_time
from dialbook.sources.warehouse import Warehouse

SHIPMENT_PACKAGES = "shipment_packages"

SHIPMENT_SCHEMA = """
    evento string, guia string, estatus string, paqueteria struct<nombre string>,
    paquetes array<struct<sku string, piezas bigint, peso double>>"""

LAG_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def explode_shipment_packages(events: DataFrame) -> DataFrame:
    """Explode events with a JSON object payload into one typed row per package.

    An event without packages yields a single row with ``package_no`` 0.
    """
    shipment = cast_variant(F.col("document"), StructType.fromDDL(SHIPMENT_SCHEMA))
    object_events = events.filter(json_type(F.col("payload")) == "object")
    shipments = object_events.select(
        "delivery_id", event_time(), shipment.alias("shipment")
    )
    return shipments.select("*", F.posexplode_outer("shipment.paquetes")).select(
        "delivery_id",
        F.zeroifnull(F.col("pos") + 1).cast("bigint").alias("package_no"),
        "shipment.evento",
        "shipment.guia",
        "shipment.estatus",
        "event_time",
        F.col("shipment.paqueteria.nombre").alias("carrier"),
        "col.*",
    )


def flatten_payloads(events: DataFrame) -> DataFrame:
    """Flatten each event's payload into one row per JSON leaf, at any depth."""
    return events.select("delivery_id", F.inline(json_leaves(F.col("payload"))))


def profile_payload_schema(events: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last seen times for each JSON path and type."""
    return (
        events.select("received_at", F.inline(json_shape(F.col("payload"))))
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("occurrences"),
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def compute_daily_lag_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of delivery lag, in seconds, per day received."""
    lag_seconds = F.floor(seconds_between(event_time(), F.col("received_at"))).cast(
        "bigint"
    )
    quantiles = F.percentile_approx(
        "lag", list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        add_column_with_pushdown_barrier(events, "lag", lag_seconds)
        .filter(F.isnotnull("lag"))
        .groupBy(F.col("received_at").cast("date").alias("received_day"))
        .agg(
            F.count("*").alias("deliveries"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_lag"),
        )
    )


def _read_accepted_events(warehouse: Warehouse, key: Key) -> DataFrame:
    return get_accepted_events(
        repartition_small_input(warehouse.read(tables.DELIVERIES)), key
    )


def extract_typed_events(
    spark: SparkSession, source: str, destination: str | None = None, *, key: Key
) -> DataFrame:
    """Parse verified payloads with the shipment schema and write one row per package.

    A missing or mistyped field becomes null without affecting the rest of the row.
    """
    warehouse = Warehouse(spark, source, destination)
    return warehouse.replace(
        SHIPMENT_PACKAGES,
        explode_shipment_packages(_read_accepted_events(warehouse, key)),
    )


def flatten_event_payloads(
    spark: SparkSession, source: str, destination: str | None = None, *, key: Key
) -> DataFrame:
    """Flatten verified payloads of any schema into path/value rows.

    Returns one row per scalar, empty object or empty array, with its JSON Pointer as ``path``.
    """
    return flatten_payloads(
        _read_accepted_events(Warehouse(spark, source, destination), key)
    )


def payload_schema_profile(
    spark: SparkSession, source: str, destination: str | None = None, *, key: Key
) -> DataFrame:
    """Profile the fields and types in the feed, including when each was first and last seen."""
    return profile_payload_schema(
        _read_accepted_events(Warehouse(spark, source, destination), key)
    )


def delivery_lag_quantiles(
    spark: SparkSession, source: str, destination: str | None = None, *, key: Key
) -> DataFrame:
    """Estimate daily delivery lag quantiles to help choose streaming watermark delays."""
    return compute_daily_lag_quantiles(
        _read_accepted_events(Warehouse(spark, source, destination), key)
    )
