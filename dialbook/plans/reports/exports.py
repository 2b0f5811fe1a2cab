"""CSV exports of the stored tables, for agents and for other campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import format_timestamp, null_if_token
from dialbook.operators.filters import drop_missing
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.sizing import get_shuffle_partitions
from dialbook.scratch import materialize
from dialbook.sources.csv_files import read_export, write_csv
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS

CONTACTS_EXPORT = "contacts_export"
CALL_SHEETS = "call_sheets"

SHEET_ATTRIBUTES = ("segmento", "saldo", "ultima_compra", "nota")

_MEMBERSHIP_COLUMNS = ("id_campania_eo", "id_campania", "id_empresario")
_SHEET_CONTACT_COLUMNS = ("nombre", "telefono", "celular", "pais")


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up the country name by ``id_pais`` and add it as ``pais``."""
    return skew_safe_join(
        df, countries.selectExpr("id_pais", "nombre AS pais"), ["id_pais"]
    )


def to_campaign_file(
    contacts: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Format contacts as the ten string columns of a campaign file, with lookup IDs as names."""
    centre_names = centres.selectExpr(
        "id_centro AS id_centro_alta", "nombre_centro AS centro_alta"
    )
    keyed_contacts = drop_missing(contacts, ["id_empresario"])
    return (
        skew_safe_join(
            with_country_name(keyed_contacts, countries),
            centre_names,
            ["id_centro_alta"],
        )
        .withColumn("fecha_alta", format_timestamp(F.col("fecha_alta")))
        .select(
            *(null_if_token(F.col(n).cast("string")).alias(n) for n in PERSONAL_COLUMNS)
        )
    )


def build_call_sheets(
    memberships: DataFrame,
    contacts: DataFrame,
    countries: DataFrame,
    details: DataFrame,
    attributes: Sequence[str] = SHEET_ATTRIBUTES,
) -> DataFrame:
    """Return one row per membership: contact info, pivoted ``attributes`` and a count of the rest."""
    output_cols = [
        *_MEMBERSHIP_COLUMNS,
        *_SHEET_CONTACT_COLUMNS,
        *attributes,
        "other_attributes",
    ]
    if len({column.lower() for column in output_cols}) < len(output_cols):
        raise ValueError(
            f"the columns of a sheet must differ in more than case: {output_cols}"
        )
    name = F.col("nombre_detalle")
    pivot_conditions = {
        f"attribute_{i}": name == attribute for i, attribute in enumerate(attributes)
    }
    pivoted = (
        drop_missing(details, ["valor_detalle"])
        .groupBy("id_campania_eo")
        .agg(
            *(
                F.max(F.when(cond, F.col("valor_detalle"))).alias(alias)
                for alias, cond in pivot_conditions.items()
            ),
            F.count_distinct(F.when(~name.isin(list(attributes)), name)).alias(
                "others"
            ),
        )
    )
    contact_info = with_country_name(contacts, countries).select(
        "id_empresario", *_SHEET_CONTACT_COLUMNS
    )
    return (
        skew_safe_join(
            memberships.select(*_MEMBERSHIP_COLUMNS), contact_info, ["id_empresario"]
        )
        .join(pivoted, "id_campania_eo", "left")
        .select(
            *_MEMBERSHIP_COLUMNS,
            *_SHEET_CONTACT_COLUMNS,
            *pivot_conditions,
            F.zeroifnull("others"),
        )
        .toDF(*output_cols)
    )


def export_contacts_csv(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export contacts in the campaign file format and return the written rows as strings."""
    warehouse = Warehouse(spark, source, destination)
    read = warehouse.read
    folder = warehouse.folder(CONTACTS_EXPORT)
    rows = to_campaign_file(
        read(tables.CONTACTS), read(tables.COUNTRIES), read(tables.CENTRES)
    )
    write_csv(rows, folder)
    return read_export(spark, folder, rows.schema)


def export_call_sheets(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    attributes: Sequence[str] = SHEET_ATTRIBUTES,
) -> DataFrame:
    """Write call sheets as CSV, partitioned by campaign, and return their rows."""
    warehouse = Warehouse(spark, source, destination)
    input_tables = (
        tables.MEMBERSHIPS,
        tables.CONTACTS,
        tables.COUNTRIES,
        tables.DETAILS,
    )
    sheets = materialize(
        build_call_sheets(*map(warehouse.read, input_tables), attributes)
    )
    # Range partitioning writes few files for a small campaign and spreads a large one across tasks.
    sort_keys = ["id_campania", "id_campania_eo"]
    partitioned = sheets.repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
    write_csv(
        partitioned.sortWithinPartitions(*sort_keys),
        warehouse.folder(CALL_SHEETS),
        ["id_campania"],
    )
    return sheets
