"""Profiling and reporting for the free-form attributes loaded by campaigns."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import (
    is_decimal_number,
    is_integer,
    null_if_token,
    parse_timestamp,
)
from dialbook.operators.filters import drop_missing, first_match
from dialbook.operators.joins import skew_safe_join
from dialbook.sources.warehouse import Warehouse

MIN_FREQUENT_SHARE = 0.015

# With this many counters per potentially frequent value, the sketch's count error stays below
# a tenth of the requested share.
_COUNTERS_PER_VALUE = 40


def get_current_attributes(memberships: DataFrame, details: DataFrame) -> DataFrame:
    """Return the latest non-missing value and distinct value count per contact and attribute."""
    keyed_memberships = drop_missing(memberships, ["id_empresario"])
    non_missing_details = drop_missing(details, ["valor_detalle"])
    attribute_keys = ["id_empresario", "nombre_detalle"]
    latest = F.max(F.struct("id_campania_eo", "valor_detalle", "id_campania"))
    return (
        skew_safe_join(
            non_missing_details, keyed_memberships, ["id_campania_eo"], "inner"
        )
        .groupBy(*attribute_keys, "valor_detalle")
        .agg(
            F.max("id_campania_eo").alias("id_campania_eo"),
            F.max_by("id_campania", "id_campania_eo").alias("id_campania"),
        )
        .groupBy(*attribute_keys)
        .agg(
            *(
                latest[n].alias(n)
                for n in ("valor_detalle", "id_campania_eo", "id_campania")
            ),
            F.count("*").alias("distinct_values"),
        )
    )


def profile_attributes(memberships: DataFrame, details: DataFrame) -> DataFrame:
    """Compute completeness, cardinality and inferred type for each campaign and attribute."""
    value = F.col("valor_detalle")
    type_conditions = {
        "empty": F.count(value) == 0,
        "integer": F.bool_and(is_integer(value)),
        "decimal": F.bool_and(is_decimal_number(value)),
        "date": F.count(parse_timestamp(value)) == F.count(value),
    }
    campaigns = memberships.select("id_campania_eo", "id_campania")
    return (
        skew_safe_join(details, campaigns, ["id_campania_eo"], "inner")
        .withColumn("valor_detalle", null_if_token(value))
        .groupBy("id_campania", "nombre_detalle")
        .agg(
            F.count("*").alias("details"),
            F.count_distinct("id_campania_eo").alias("memberships"),
            F.count(value).alias("filled"),
            F.count_distinct(value).alias("distinct_values"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
            first_match(type_conditions, "text").alias("value_type"),
        )
    )


def find_frequent_values(
    details: DataFrame, share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the values that make up at least ``share`` of their attribute's non-missing rows.

    A fixed-size frequent-items sketch per attribute finds them in one pass, so the long tail
    of rare values is never shuffled.
    """
    k = math.ceil(1 / share)
    sketch_args = F.lit(k), F.lit(k * _COUNTERS_PER_VALUE)
    top_k = F.call_function("approx_top_k", F.col("valor_detalle"), *sketch_args)
    return (
        drop_missing(details, ["valor_detalle"])
        .groupBy("nombre_detalle")
        .agg(F.count("*").alias("filled"), top_k.alias("commonest"))
        .select("*", F.inline("commonest").alias("valor_detalle", "approx_count"))
        .filter(F.col("approx_count") >= F.col("filled") * share)
        .select("nombre_detalle", "valor_detalle", "filled", "approx_count")
    )


def latest_contact_attributes(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the latest value of every attribute for each contact.

    The latest value is the one with the highest membership ID. Missing values are ignored.
    """
    read = Warehouse(spark, source, destination).read
    return get_current_attributes(read(tables.MEMBERSHIPS), read(tables.DETAILS))


def attribute_catalog(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Infer the schema of each campaign's attributes: name, completeness, cardinality and type.

    The ``value_type`` is the narrowest of ``empty``, ``integer``, ``decimal``, ``date`` and
    ``text`` that fits all values.
    """
    read = Warehouse(spark, source, destination).read
    return profile_attributes(read(tables.MEMBERSHIPS), read(tables.DETAILS))


def frequent_attribute_values(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    share: float = MIN_FREQUENT_SHARE,
) -> DataFrame:
    """Find the frequent values of every attribute, with approximate counts."""
    return find_frequent_values(
        Warehouse(spark, source, destination).read(tables.DETAILS), share
    )
