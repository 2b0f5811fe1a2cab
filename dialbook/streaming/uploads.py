"""Streaming ingestion of uploaded campaign files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.operators.tallies import count_rows_by
from dialbook.plans.campaigns.loader import Stage
from dialbook.plans.campaigns.screening import Screening
from dialbook.plans.uploads.loads import RecordLoad, ValidatedUploads
from dialbook.sources.warehouse import Warehouse
from dialbook.streaming.feed import AVAILABLE_NOW, StreamSource, Pace, Sink

# Lineage table that maps each streamed membership to its source upload and record.
UPLOAD_LEDGER = "upload_ledger"
_LEDGER_SCHEMA = """
    upload_id bigint, record_no bigint, id_campania_eo bigint, id_empresario string,
    id_campania bigint, details bigint"""


class _MicroBatchLoad(RecordLoad):
    """Loads one micro-batch, whose uploads may be older than those already processed."""

    def write_contacts(self, table: str, screening: Screening) -> None:
        """Upsert only the incoming contacts, skipping those already set by a newer upload."""
        incoming = self.incoming_contacts(screening)
        if self.warehouse.exists(UPLOAD_LEDGER):
            # A literal bound lets Parquet statistics skip the ledger when uploads arrive in order.
            min_upload_id = screening.loaded.agg(F.min("file_id")).first()[0]
            newer_uploads = (
                self.warehouse.read(UPLOAD_LEDGER)
                .filter(F.col("upload_id") > min_upload_id)
                .groupBy("id_empresario")
                .agg(F.max("upload_id").alias("set_by"))
            )
            incoming = incoming.join(newer_uploads, "id_empresario", "left").filter(
                "set_by IS NULL OR set_by < file_id"
            )
        self.warehouse.amend(table, incoming.drop("file_id", "set_by"), self.load_id)


def load_arrivals(warehouse: Warehouse, uploads: DataFrame, label: str) -> None:
    """Load one micro-batch of uploads. A retry with the same label runs only unfinished steps."""
    validated = ValidatedUploads(uploads)
    load = _MicroBatchLoad(warehouse, validated.rows, label)
    warehouse.append(tables.REJECTED_UPLOADS, validated.refused, label)
    load.run()
    detail_counts = count_rows_by(
        ["id_campania_eo"], details=load.written(Stage.DETAILS)
    )
    ledger_entries = (
        load.written(Stage.MEMBERSHIPS)
        .join(detail_counts, "id_campania_eo", "left")
        .select(
            F.col("file_id").alias("upload_id"),
            F.col("row_id").alias("record_no"),
            "id_campania_eo",
            "id_empresario",
            "id_campania",
            F.zeroifnull("details").alias("details"),
        )
    )
    warehouse.append(UPLOAD_LEDGER, ledger_entries, label)


def stream_campaign_uploads(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Load each uploaded campaign file exactly once, and return the memberships added so far.

    Membership keys are assigned in arrival order. The final contacts are the same as if the files
    had been loaded in ascending ``upload_id`` order, even when some arrive late.
    """
    stream = StreamSource(Warehouse(spark, source, destination), pace)
    stream.run(
        Sink(
            "uploads",
            stream.read(tables.UPLOADS),
            partial(load_arrivals, stream.warehouse),
        )
    )
    return stream.output(UPLOAD_LEDGER, _LEDGER_SCHEMA)
