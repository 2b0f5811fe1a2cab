"""Data quality reports on what a load would reject, discard or silently blank per campaign file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import (
    is_invalid_integer,
    is_missing,
    null_if_token,
    parse_timestamp,
)
from dialbook.operators.filters import drop_missing
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.reshape import conform_columns, unpivot_differences
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.plans.campaigns.lookups import with_centre_id, with_country_id
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS, SEXES


def defect_rules() -> dict[str, Column]:
    """Return named predicates that flag invalid values. Lookup ids must already be resolved."""

    def is_present(name: str) -> Column:
        return ~is_missing(F.col(name))

    return {
        "bad_discounts": is_invalid_integer(F.col("descuento")),
        "unknown_countries": is_present("pais") & F.isnull("id_pais"),
        "unknown_centres": (
            is_present("centro_alta")
            & F.isnotnull("id_pais")
            & F.isnull("id_centro_alta")
        ),
        "bad_dates": is_present("fecha_alta")
        & parse_timestamp(F.col("fecha_alta")).isNull(),
        "bad_sexes": is_present("sexo") & ~F.col("sexo").isin(*SEXES),
    }


def compute_file_quality(
    rows: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Count the rows, missing keys, duplicate keys and defects of each type per file."""
    contact_key = null_if_token(F.col("id_empresario"))
    return (
        with_centre_id(with_country_id(rows, countries), centres)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("file_rows"),
            F.count_if(contact_key.isNull()).alias("missing_keys"),
            (F.count(contact_key) - F.count_distinct(contact_key)).alias(
                "repeated_rows"
            ),
            *(
                F.count_if(condition).alias(name)
                for name, condition in defect_rules().items()
            ),
        )
    )


def find_discarded_values(rows: DataFrame) -> DataFrame:
    """Return the values in duplicate rows that differ from the contact's first row in the file."""
    key_columns = ["id_empresario", "file_id"]
    value_columns = PERSONAL_COLUMNS[1:]
    values = F.struct(
        *(null_if_token(F.col(name)).alias(name) for name in value_columns)
    )
    keyed_rows = drop_missing(rows, ["id_empresario"]).select(
        *key_columns, "row_id", values.alias("cells")
    )
    duplicate_keys = materialize_unless_broadcastable(
        keyed_rows.groupBy(*key_columns)
        .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("listed"))
        .filter("listed > 1")
    )
    duplicate_rows = materialize(
        skew_safe_join(keyed_rows, duplicate_keys, key_columns, "inner")
    )
    first_rows = duplicate_rows.filter("row_id = kept_row_id").select(
        *key_columns, F.col("cells").alias("kept")
    )
    discarded_rows = skew_safe_join(
        duplicate_rows.filter("row_id > kept_row_id"), first_rows, key_columns, "inner"
    )
    id_columns = ["file_id", "id_empresario", "kept_row_id"]
    return conform_columns(
        unpivot_differences(
            discarded_rows, ["row_id", *id_columns], value_columns, "kept", "cells"
        ),
        ["row_id", "column_name", *id_columns, "kept_value", "discarded_value"],
        {"old": "kept_value", "new": "discarded_value"},
    )


def campaign_file_quality(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Report for each campaign file how much the load would reject, discard or blank.

    All rows are counted, whether or not they would be loaded. Missing values are not defects,
    except in the contact key.
    """
    read = Warehouse(spark, source, destination).read
    return compute_file_quality(
        read(tables.CAMPAIGN_ROWS), read(tables.COUNTRIES), read(tables.CENTRES)
    )


def duplicate_contact_conflicts(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Report the values lost when deduplication keeps only a contact's first row in a file.

    Returns one row per discarded row and conflicting personal column, compared as raw text.
    """
    return find_discarded_values(
        Warehouse(spark, source, destination).read(tables.CAMPAIGN_ROWS)
    )
