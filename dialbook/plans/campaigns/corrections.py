"""Data quality checks for campaign file values that would silently load incorrectly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import (
    DAY_FIRST_FORMAT,
    MONTH_FIRST_FORMAT,
    normalize_text,
    parse_timestamp,
)
from dialbook.operators.filters import drop_missing
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.sources.warehouse import Warehouse


def find_misparsed_dates(df: DataFrame) -> DataFrame:
    """Return sign-up dates in day-first files that would be misparsed, with their corrected values.

    A misparsed date loads as null or with its day and month swapped. A file is day-first if more of
    its dates parse as day-first than as month-first. The inferred format also applies to the file's
    ambiguous dates, such as ``03/07/2024``.
    """
    raw_date = F.col("fecha_alta")
    dates = df.filter(raw_date.contains("/")).select(
        "file_id",
        "row_id",
        "id_empresario",
        "fecha_alta",
        parse_timestamp(raw_date, [MONTH_FIRST_FORMAT]).alias("loaded_as"),
        parse_timestamp(raw_date, [DAY_FIRST_FORMAT]).alias("corrected"),
    )
    day_first_margin = (F.count("corrected") - F.count("loaded_as")).alias("lead")
    day_first_files = materialize_unless_broadcastable(
        dates.groupBy("file_id").agg(day_first_margin).filter("lead > 0")
    )
    day_first_dates = skew_safe_join(dates, day_first_files, ["file_id"], "semi")
    return day_first_dates.filter(
        "corrected IS NOT NULL AND NOT corrected <=> loaded_as"
    )


def find_mangled_keys(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return incoming keys that match an existing contact key only after both are normalized."""
    existing_keys = drop_missing(contacts, ["id_empresario"]).select("id_empresario")
    unmatched_keys = (
        drop_missing(df, ["id_empresario"])
        .groupBy("id_empresario")
        .agg(F.count("*").alias("file_rows"), F.min("file_id").alias("first_file_id"))
        .join(existing_keys, "id_empresario", "anti")
        .withColumn("tidy", _normalize_key())
    )
    normalized_keys = existing_keys.groupBy(_normalize_key().alias("tidy")).agg(
        F.min("id_empresario").alias("stored_id"), F.count("*").alias("stored_matches")
    )
    return unmatched_keys.join(normalized_keys, "tidy").drop("tidy")


def _normalize_key() -> Column:
    """Normalize what spreadsheets alter in a key: outer spaces, case, leading zeros and ``.0``."""
    return F.regexp_replace(
        normalize_text(F.col("id_empresario")), r"\A0*([0-9]+)(\.0)?\z", "$1"
    )


def find_day_first_dates(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Detect day-first files and return corrections for the dates that a load would misparse."""
    return find_misparsed_dates(
        Warehouse(spark, source, destination).read(tables.CAMPAIGN_ROWS)
    )


def find_mangled_contact_keys(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Find incoming keys that would create duplicate contacts due to whitespace, case or zeros."""
    read = Warehouse(spark, source, destination).read
    return find_mangled_keys(read(tables.CAMPAIGN_ROWS), read(tables.CONTACTS))
