"""Streaming upserts into the contact and user tables from late and out-of-order rows.

The state store holds the highest-precedence row seen for each key, so a late, superseded row has
no effect. Each micro-batch upserts only the keys it contains instead of rewriting the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.operators.dedup import keep_last
from dialbook.operators.filters import split_rejects
from dialbook.plans.campaigns.contacts import clean_contacts, deduplicate_contact_rows
from dialbook.plans.campaigns.screening import row_rejection_rules
from dialbook.plans.users.emails import screen_corrections
from dialbook.sources.warehouse import Warehouse
from dialbook.streaming.feed import AVAILABLE_NOW, StreamSource, Pace


def stream_contact_upserts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert contacts from campaign file rows as they arrive, and return the contact table.

    The stream cannot tell when a file is complete, so an invalid discount rejects only its own row.
    """
    warehouse = Warehouse(spark, source, destination)
    stream = StreamSource(warehouse, pace)
    accepted, rejected = split_rejects(
        stream.read(tables.CAMPAIGN_ROWS), row_rejection_rules()
    )

    def clean_batch(deduplicated: DataFrame) -> DataFrame:
        lookups = warehouse.read(tables.COUNTRIES), warehouse.read(tables.CENTRES)
        return clean_contacts(deduplicated, *lookups).drop("file_id")

    stream.run(
        stream.amending(
            tables.CONTACTS, deduplicate_contact_rows(accepted), clean_batch
        ),
        stream.appending(tables.REJECTED_ROWS, rejected),
    )
    return warehouse.read(tables.CONTACTS)


def stream_email_updates(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Apply email corrections as they arrive, and return the user table.

    Adds a ``last_row_id`` column with the ID of the input row that set each user's address.
    """
    warehouse = Warehouse(spark, source, destination)
    stream = StreamSource(warehouse, pace)
    accepted, rejected = screen_corrections(stream.read(tables.EMAIL_UPDATES))

    def filter_to_existing_users(latest_updates: DataFrame) -> DataFrame:
        matched = latest_updates.join(
            warehouse.read(tables.USERS).select("id_usuario"), "id_usuario"
        )
        return matched.withColumnRenamed("row_id", "last_row_id")

    stream.run(
        stream.amending(
            tables.USERS,
            keep_last(accepted, ["id_usuario"], ["row_id"]),
            filter_to_existing_users,
        ),
        stream.appending(tables.REJECTED_EMAIL_UPDATES, rejected),
    )
    users = warehouse.read(tables.USERS)
    if "last_row_id" in users.columns:
        return users
    return users.withColumn("last_row_id", F.lit(None).cast("bigint"))
