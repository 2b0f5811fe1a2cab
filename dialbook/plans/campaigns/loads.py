"""Jobs that load campaign file rows into all target tables, or into one table at a time."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.operators.dedup import distinct_keys
from dialbook.operators.tallies import count_rows, count_rows_by
from dialbook.plans.campaigns.dates import COMMON_DATE_LAYOUTS
from dialbook.plans.campaigns.loader import CampaignLoad, Stage
from dialbook.plans.campaigns.members import (
    COUNTRY_PAIR,
    first_time_members,
    new_memberships,
)
from dialbook.plans.campaigns.screening import Screening
from dialbook.sources.warehouse import Warehouse

_APPEND_TABLES = (tables.MEMBERSHIPS, tables.DETAILS, tables.CAMPAIGN_COUNTRIES)
_TARGET_TABLES = (tables.CONTACTS, *_APPEND_TABLES)


def compute_load_row_counts(load: CampaignLoad) -> DataFrame:
    """Count each target table's rows in storage before and after a completed load.

    Appends do not modify existing rows, so those rows are counted only once.
    """
    warehouse, load_id = load.warehouse, load.load_id
    counts = count_rows(
        **{
            f"{table}_before": warehouse.read(table, before=load_id)
            for table in _TARGET_TABLES
        },
        **{
            f"{table}_added": warehouse.written(table, load_id)
            for table in _APPEND_TABLES
        },
        contacts_after=warehouse.read(tables.CONTACTS, after=load_id),
        keys=distinct_keys(load.written(Stage.MEMBERSHIPS), ["id_empresario"]),
    )

    def build_table_metrics(table: str) -> Column:
        rows_before = F.col(f"{table}_before")
        if table == tables.CONTACTS:
            rows_added = F.col("contacts_after") - rows_before
            # Each loaded key either inserted or updated a contact, so no join is needed.
            rows_overwritten = F.col("keys") - rows_added
        else:
            rows_added = F.col(f"{table}_added")
            rows_overwritten = F.lit(0).cast("bigint")
        return F.struct(
            F.lit(table).alias("table_name"),
            rows_before.alias("rows_before"),
            rows_added.alias("rows_added"),
            rows_overwritten.alias("rows_overwritten"),
            (rows_before + rows_added).alias("rows_after"),
        )

    return counts.select(F.inline(F.array(*map(build_table_metrics, _TARGET_TABLES))))


def compute_campaign_totals(
    memberships: DataFrame, details: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count memberships, details and countries for each campaign that has members."""
    campaign_totals = (
        memberships.join(
            count_rows_by(["id_campania_eo"], n=details), "id_campania_eo", "left"
        )
        .groupBy("id_campania")
        .agg(
            F.count("*").alias("memberships"),
            F.max("id_campania_eo").alias("last_membership"),
            F.sum("n").alias("details"),
        )
    )
    country_counts = count_rows_by(["id_campania"], countries=countries)
    return campaign_totals.join(country_counts, "id_campania", "left").fillna(
        0, ["details", "countries"]
    )


def _load(warehouse: Warehouse, load_id: str | None, **options: object) -> CampaignLoad:
    return CampaignLoad(
        warehouse, warehouse.read(tables.CAMPAIGN_ROWS), load_id, **options
    )


def load_campaign(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
    link_by_row: bool = False,
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Load all campaign files into the four target tables, and return per-table row counts.

    Pass the ``load_id`` of an interrupted load to resume it.
    """
    warehouse = Warehouse(spark, source, destination)
    load = _load(warehouse, load_id, link_by_row=link_by_row, date_layouts=date_layouts)
    return compute_load_row_counts(load.run())


def load_campaign_with_date_layouts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    inputs: Sequence[str] = (tables.CAMPAIGN_ROWS, tables.PARTNER_ROWS),
    date_layouts: Sequence[str] = COMMON_DATE_LAYOUTS,
    load_id: str | None = None,
) -> DataFrame:
    """Load internal and partner files, inferring each file's date layout; return the contact table.

    Each file uses the layout that parses the most rows, including duplicates and rows with a
    missing key. Ties go to the first layout listed. If ``date_layouts`` is empty, the default date
    parsing applies.
    """
    warehouse = Warehouse(spark, source, destination)
    input_df = reduce(DataFrame.unionByName, map(warehouse.read, inputs))
    CampaignLoad(warehouse, input_df, load_id, date_layouts=date_layouts).run()
    return warehouse.read(tables.CONTACTS)


def resume_campaign_load(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Stop a load after the memberships stage, resume it twice, and return per-campaign totals.

    Each restart relies only on the inputs and persisted state. The first completes the load, and
    the second is a no-op.
    """
    partial_load = _load(Warehouse(spark, source, destination), load_id)
    partial_load.run([Stage.QUARANTINE, Stage.CONTACTS, Stage.MEMBERSHIPS])
    for _ in range(2):
        warehouse = Warehouse(spark, source, partial_load.warehouse.destination)
        _load(warehouse, partial_load.load_id).run()
    return compute_campaign_totals(
        *map(
            warehouse.read,
            (tables.MEMBERSHIPS, tables.DETAILS, tables.CAMPAIGN_COUNTRIES),
        )
    )


def load_campaign_contacts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert contacts from the campaign files, and return the contact table."""
    warehouse = Warehouse(spark, source, destination)
    _load(warehouse, load_id).run([Stage.CONTACTS])
    return warehouse.read(tables.CONTACTS)


def load_campaign_memberships(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Append one membership per valid row with a new surrogate key; return the membership table."""
    warehouse = Warehouse(spark, source, destination)
    _load(warehouse, load_id).run([Stage.MEMBERSHIPS])
    return warehouse.read(tables.MEMBERSHIPS)


def load_campaign_details(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Append the memberships and then their attributes, and return the detail table."""
    warehouse = Warehouse(spark, source, destination)
    _load(warehouse, load_id).run([Stage.MEMBERSHIPS, Stage.DETAILS])
    return warehouse.read(tables.DETAILS)


def load_campaign_countries(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Append new campaign-country pairs, and return all distinct pairs in the table."""
    warehouse = Warehouse(spark, source, destination)
    _load(warehouse, load_id).run([Stage.COUNTRIES])
    return distinct_keys(warehouse.read(tables.CAMPAIGN_COUNTRIES), COUNTRY_PAIR)


def load_campaign_rejects(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Quarantine rejected rows, and return them so that senders can fix them.

    The ``reason`` is ``bad_discount``, ``missing_key``, or ``file_refused`` if another row in the
    same file has an invalid discount.
    """
    load = _load(Warehouse(spark, source, destination), load_id).run([Stage.QUARANTINE])
    return load.screening.numbered_rejects()


def link_details_by_row(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Append memberships, each linked only to its source row's attributes; return those details."""
    load = _load(Warehouse(spark, source, destination), load_id, link_by_row=True)
    details = load.run([Stage.MEMBERSHIPS, Stage.DETAILS]).written(Stage.DETAILS)
    return details.select("id_campania_eo", "nombre_detalle", "valor_detalle")


def enrol_new_members_only(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Append memberships only for contacts not yet in their campaign, and return the new rows.

    Unlike a full load, this is idempotent: rerunning it on the same files adds nothing.
    """
    warehouse = Warehouse(spark, source, destination)
    existing = warehouse.read(tables.MEMBERSHIPS)
    new_members = first_time_members(
        existing, Screening(warehouse.read(tables.CAMPAIGN_ROWS)).loaded
    )
    appended_df = warehouse.append(
        tables.MEMBERSHIPS, new_memberships(existing, new_members)
    )
    return appended_df.select(
        "id_campania_eo", "id_empresario", "id_campania", "row_id"
    )
