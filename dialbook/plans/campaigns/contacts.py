"""Cleaning, deduplication, versioning and merging of contacts from campaign files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import (
    clamp_enum,
    format_timestamp,
    parse_timestamp,
    remove_chars,
    text_or_default,
    to_nullable_int,
)
from dialbook.operators.dedup import keep_first, keep_last
from dialbook.operators.ordering import SplitWindow
from dialbook.operators.reshape import conform_columns, unpivot_differences
from dialbook.plans.campaigns.lookups import with_centre_id, with_country_id
from dialbook.plans.campaigns.screening import Screening
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import (
    CONTACT_TEXT_COLUMNS,
    CONTACT_VALUE_COLUMNS,
    PERSONAL_COLUMNS,
    SEXES,
    UNKNOWN_SEX,
)

CONTACT_HISTORY = "contact_history"


def clean_contacts(
    df: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Conform validated rows to the contact table schema, with ``file_id`` as the first column.

    Strings are never trimmed or case-folded, so formatting such as leading zeros is preserved.
    """
    text_cols = {name: text_or_default(F.col(name)) for name in CONTACT_TEXT_COLUMNS}
    cleaned_df = with_centre_id(with_country_id(df, countries), centres).withColumns(
        {
            **text_cols,
            "nombre": remove_chars(text_cols["nombre"], ","),
            "descuento": to_nullable_int(F.col("descuento")),
            "fecha_alta": parse_timestamp(F.col("fecha_alta")),
            "sexo": clamp_enum(F.col("sexo"), SEXES, UNKNOWN_SEX),
        }
    )
    return conform_columns(
        cleaned_df, ["file_id", "id_empresario", *CONTACT_VALUE_COLUMNS]
    )


def deduplicate_contact_rows(valid_df: DataFrame) -> DataFrame:
    """Keep each key's first row from the latest file that contains it. Also supports streams."""
    order_by = ["file_id", F.bitwise_not("row_id").alias("earliness")]
    return keep_last(_select_personal_columns(valid_df), ["id_empresario"], order_by)


def get_contacts_per_file(
    valid_df: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return one cleaned contact per file and key, using only the key's first row in that file."""
    deduped_df = keep_first(
        _select_personal_columns(valid_df), ["id_empresario", "file_id"], ["row_id"]
    )
    return clean_contacts(deduped_df, countries, centres)


def get_latest_contacts(
    valid_df: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return the latest cleaned contact per key, as if the files were loaded sequentially."""
    return clean_contacts(deduplicate_contact_rows(valid_df), countries, centres)


def find_changed_values(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the values that ``incoming`` would update, classified as changed, filled or blanked."""

    def format_value(name: str, value: Column) -> Column:
        return format_timestamp(value) if name == "fecha_alta" else value.cast("string")

    joined_df = existing.alias("stored").join(
        incoming.alias("incoming"), "id_empresario"
    )
    diff_df = unpivot_differences(
        joined_df,
        ["id_empresario"],
        CONTACT_VALUE_COLUMNS,
        "stored",
        "incoming",
        format_value,
    )
    name = F.col("column_name")
    was_blank = _is_blank(name, F.col("old"))
    is_blank = _is_blank(name, F.col("new"))
    change_type = (
        F.when(was_blank == is_blank, "changed")
        .when(is_blank, "blanked")
        .otherwise("filled")
    )
    return diff_df.withColumn("change", change_type).withColumnsRenamed(
        {"old": "old_value", "new": "new_value"}
    )


def build_contact_versions(contacts: DataFrame) -> DataFrame:
    """Collapse each contact's consecutive identical records into SCD Type 2 versions, from 1."""
    values = F.struct(*CONTACT_VALUE_COLUMNS)
    is_new_version = ~values.eqNullSafe(F.col("previous"))
    return (
        SplitWindow.over(contacts, ["id_empresario"], "file_id")
        .lag(values, "previous")
        .running_sum(is_new_version.cast("bigint"), "version")
        .lead(F.col("file_id"), "next_file_id")
        .result()
        .groupBy("id_empresario", "version", *CONTACT_VALUE_COLUMNS)
        .agg(
            F.min("file_id").alias("from_file_id"),
            F.max_by("next_file_id", "file_id").alias("to_file_id"),
            F.count("*").alias("files"),
        )
        .select(
            "id_empresario",
            "version",
            "from_file_id",
            "to_file_id",
            "files",
            *CONTACT_VALUE_COLUMNS
        )
    )


def merge_latest_non_blank(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming contacts into the contact table, keeping each column's latest non-blank value.

    A centre is only valid for its own country, so versions are first merged per country and the
    centre is then taken from the selected country.
    """
    versions = existing.unionByName(incoming, allowMissingColumns=True)
    value_columns = [name for name in existing.columns if name != "id_empresario"]

    def build_ranking_struct(name: str) -> Column:
        # The existing record has a null file_id, which sorts before every incoming file.
        is_non_blank = ~_is_blank(F.lit(name), F.col(name).cast("string"))
        return F.struct(
            is_non_blank.alias("filled"), "file_id", F.col(name).alias("value")
        )

    per_country_df = versions.groupBy(
        "id_empresario", F.col("id_pais").alias("_country")
    ).agg(*(F.max(build_ranking_struct(name)).alias(name) for name in value_columns))
    agg_exprs = {name: F.max(name) for name in value_columns}
    agg_exprs["id_centro_alta"] = F.max_by("id_centro_alta", "id_pais")
    return (
        per_country_df.groupBy("id_empresario")
        .agg(*(expr["value"].alias(name) for name, expr in agg_exprs.items()))
        .select(*existing.columns)
    )


def _select_personal_columns(df: DataFrame) -> DataFrame:
    return df.select("file_id", "row_id", *PERSONAL_COLUMNS)


def _is_blank(column_name: Column, text: Column) -> Column:
    return (
        text.isNull() | (text == "") | ((column_name == "sexo") & (text == UNKNOWN_SEX))
    )


def _read_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    valid_df = Screening(warehouse.read(tables.CAMPAIGN_ROWS)).loaded
    return valid_df, warehouse.read(tables.COUNTRIES), warehouse.read(tables.CENTRES)


def prepare_contacts(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return one cleaned, typed row per campaign file and contact, with lookup IDs resolved.

    Uses each contact's first row in a file. Rows with a missing key and files with an invalid
    discount are excluded.
    """
    return get_contacts_per_file(*_read_inputs(Warehouse(spark, source, destination)))


def preview_contact_changes(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """List every existing value that loading the campaign files would change, fill or blank.

    Returns one row per existing contact and differing column, with both values as strings. A value
    is blank if it is null, empty, or ``Default`` in ``sexo``. This is a dry run and writes nothing.
    """
    warehouse = Warehouse(spark, source, destination)
    return find_changed_values(
        warehouse.read(tables.CONTACTS), get_latest_contacts(*_read_inputs(warehouse))
    )


def contact_history(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of the contact values that later files would overwrite.

    A version is valid from ``from_file_id`` until ``to_file_id`` (exclusive), which is null for the
    current version. Reverting to earlier values starts a new version.
    """
    warehouse = Warehouse(spark, source, destination)
    versions = build_contact_versions(get_contacts_per_file(*_read_inputs(warehouse)))
    return warehouse.replace(CONTACT_HISTORY, versions)


def merge_contacts_keep_filled(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Upsert contacts from the campaign files without overwriting existing values with blanks."""
    warehouse = Warehouse(spark, source, destination)
    incoming = get_contacts_per_file(*_read_inputs(warehouse))
    merged = merge_latest_non_blank(warehouse.read(tables.CONTACTS), incoming)
    return warehouse.replace(tables.CONTACTS, merged)
