"""Load raw CSV files into campaigns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.ordering import add_row_numbers
from dialbook.operators.reshape import (
    pack_attributes,
    require_columns,
    prepend_constant_columns,
)
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.operators.tallies import count_rows_by
from dialbook.plans.campaigns.loader import CampaignLoad, Stage
from dialbook.plans.campaigns.loads import compute_load_row_counts
from dialbook.plans.uploads.parsing import (
    attribute_entries,
    is_valid_header,
    split_uploads,
    compute_upload_statuses,
)
from dialbook.scratch import materialize, scratch_scope
from dialbook.sources.csv_files import read_csv, read_header
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS


class RecordLoad(CampaignLoad):
    """Campaign load for records already parsed from raw files into a scratch table."""

    def __init__(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        load_id: str | None,
        date_layouts: Sequence[str] = (),
    ):
        options = {"date_layouts": date_layouts, "quarantine": tables.REJECTED_RECORDS}
        super().__init__(warehouse, rows, load_id, snapshot=False, **options)


class ValidatedUploads:
    """Uploads parsed once and split into valid records and rejected files.

    ``rows`` holds the records of the valid files in the campaign load's input schema, with the
    upload id as ``file_id`` and the record number as ``row_id``. ``refused`` holds the rejected
    uploads in full, with their status as ``reason``. ``statuses`` has one row per upload and is
    materialized by ``materialize_fn``.
    """

    def __init__(
        self,
        uploads: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ):
        lines = materialize(split_uploads(uploads))
        self.statuses = materialize_fn(compute_upload_statuses(lines))
        rejections = self.statuses.filter("status <> 'ok'").selectExpr(
            "upload_id", "status AS reason"
        )
        rejections = materialize_unless_broadcastable(rejections)
        self.refused = uploads.join(rejections, "upload_id")
        self.rows = skew_safe_join(
            lines.filter("record_no > 0"), rejections, ["upload_id"], "anti"
        ).select(
            F.col("upload_id").alias("file_id"),
            F.col("record_no").alias("row_id"),
            "id_campania",
            *PERSONAL_COLUMNS,
            F.map_from_entries(attribute_entries()).alias("attributes"),
        )


def load_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    load_id: str | None = None,
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Load the valid uploads by ascending id, quarantine the rest, and report on each."""
    with scratch_scope(warehouse.spark) as materialize_result:
        validated = ValidatedUploads(uploads, materialize_result)
        load = RecordLoad(warehouse, validated.rows, load_id, date_layouts).run()
        warehouse.append(tables.REJECTED_UPLOADS, validated.refused, load.load_id)
    return _build_upload_report(validated.statuses, load)


def _build_upload_report(statuses: DataFrame, load: CampaignLoad) -> DataFrame:
    """Compute per-upload counts from the rows that the load wrote."""
    memberships = load.written(Stage.MEMBERSHIPS)
    existing_contacts = load.warehouse.read(tables.CONTACTS, before=load.load_id)
    new_contacts = (
        memberships.groupBy("id_empresario")
        .agg(F.min("file_id").alias("file_id"))
        .join(existing_contacts, "id_empresario", "anti")
    )
    membership_stats = memberships.groupBy("file_id").agg(
        F.count("*").alias("memberships"),
        F.count_distinct("id_empresario").alias("contacts"),
        F.min("id_campania_eo").alias("first_membership"),
    )
    row_counts = count_rows_by(
        ["file_id"],
        rejected_rows=load.written(Stage.QUARANTINE),
        new_contacts=new_contacts,
        details=load.written(Stage.DETAILS),
        new_countries=load.written(Stage.COUNTRIES),
    )
    count_cols = (
        "rejected_rows memberships contacts new_contacts details new_countries".split()
    )
    return (
        statuses.selectExpr(
            "upload_id", "upload_id AS file_id", "status = 'ok' AS loaded"
        )
        .join(membership_stats, "file_id", "left")
        .join(row_counts, "file_id", "left")
        .fillna(0, count_cols)
        .select("upload_id", "loaded", *count_cols, "first_membership")
    )


def read_uploads_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files ``<folder>/id_campania=<id>/*.csv`` as uploads, numbered by age and then name."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.csv")
    require_columns(files, ["id_campania"])
    order_cols = ["modificationTime", "path"]
    upload_ids = add_row_numbers(files.select(*order_cols), order_cols, "upload_id")
    return files.join(upload_ids, order_cols).select(
        "upload_id",
        F.col("id_campania").cast("bigint"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("received_at"),
        "content",
    )


def read_campaign_file(
    spark: SparkSession, path: str, campaign: int
) -> tuple[DataFrame, DataFrame]:
    """Return a campaign file's records in the load's input schema, and its malformed records."""
    header = read_header(spark, path)
    if (
        not spark.range(1)
        .select(is_valid_header(F.lit(header).cast("array<string>")))
        .first()[0]
    ):
        raise ValueError(
            f"{path} does not have the header of a campaign file: {header}"
        )
    parsed_csv = read_csv(spark, path, header)
    cols_by_name = {name: parsed_csv.cell(name) for name in header}
    personal_cols = [cols_by_name.pop(name) for name in PERSONAL_COLUMNS]
    rows = parsed_csv.records.select(
        "row_id", *personal_cols, pack_attributes(cols_by_name).alias("attributes")
    )
    return (
        prepend_constant_columns(rows, file_id=1, id_campania=campaign),
        parsed_csv.malformed,
    )


def load_uploaded_files(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    table: str = tables.UPLOADS,
    csv_folder: str | None = None,
    load_id: str | None = None,
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Run the campaign load from raw CSV files, and report row counts per file.

    Reads ``<csv_folder>/id_campania=<id>/*.csv`` if ``csv_folder`` is set, and the upload ``table``
    otherwise.
    """
    warehouse = Warehouse(spark, source, destination)
    uploads = (
        read_uploads_from_folder(spark, csv_folder)
        if csv_folder
        else warehouse.read(table)
    )
    return load_uploads(warehouse, uploads, load_id, date_layouts)


def load_campaign_file(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    csv_file: str,
    campaign: int,
    load_id: str | None = None,
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Load one CSV file into a campaign, even if it is too large to store as an upload.

    Records with malformed quoting or too many fields are quarantined, and the rest are loaded.
    """
    warehouse = Warehouse(spark, source, destination)
    with scratch_scope(spark):
        rows, malformed = read_campaign_file(spark, csv_file, campaign)
        load = RecordLoad(warehouse, rows, load_id, date_layouts).run()
        warehouse.append(tables.REJECTED_CSV_RECORDS, malformed, load.load_id)
    return compute_load_row_counts(load)
