"""Detect header drift and duplicate files in a campaign's upload history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.csv_text import strip_bom
from dialbook.operators.ordering import SplitWindow
from dialbook.operators.reshape import add_column_with_pushdown_barrier
from dialbook.plans.uploads.parsing import split_uploads
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse


def find_header_changes(uploads: DataFrame) -> DataFrame:
    """Find the attributes added or dropped between consecutive valid uploads of each campaign."""
    headers = materialize(
        split_uploads(uploads)
        .groupBy("id_campania", "upload_id", "attribute_names")
        .agg(F.bool_and(F.col("status") == "ok").alias("valid"))
        .filter("valid")
    )
    headers_with_previous = (
        SplitWindow.over(headers, ["id_campania"], "upload_id")
        .lag(F.struct("upload_id", "attribute_names"), "previous")
        .result()
    )

    def diff_attributes(left_col: str, right_col: str, change_type: str) -> Column:
        return F.transform(
            F.array_except(left_col, right_col),
            lambda name: F.struct(
                name.alias("nombre_detalle"), F.lit(change_type).alias("change")
            ),
        )

    added = diff_attributes("attribute_names", "previous.attribute_names", "added")
    dropped = diff_attributes("previous.attribute_names", "attribute_names", "dropped")
    return headers_with_previous.select(
        "upload_id",
        "id_campania",
        F.col("previous.upload_id").alias("previous_upload_id"),
        F.inline(F.concat(added, dropped)),
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads whose content, ignoring any BOM, matches an earlier one in the same campaign.

    Files are compared by length and SHA-256 digest to avoid shuffling their content.
    """
    dedup_keys = ["id_campania", "content_bytes", "digest"]
    digests = materialize(
        add_column_with_pushdown_barrier(
            uploads, "content", strip_bom(F.col("content"))
        )
        .select(
            "upload_id",
            "id_campania",
            F.length("content").cast("bigint").alias("content_bytes"),
            F.sha2("content", 256).alias("digest"),
        )
        .filter("content_bytes > 0")
    )
    return (
        SplitWindow.over(digests, dedup_keys, "upload_id")
        .row_number("copy_no")
        .running_min(F.col("upload_id"), "first_upload_id")
        .result()
        .filter("copy_no > 1")
        .select(
            "upload_id", "id_campania", "first_upload_id", "copy_no", "content_bytes"
        )
    )


def upload_header_drift(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Report the attribute columns added or dropped between consecutive uploads of a campaign."""
    return find_header_changes(
        Warehouse(spark, source, destination).read(tables.UPLOADS)
    )


def repeated_uploads(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Find files re-uploaded to a campaign, since loading them would duplicate its memberships.

    Returns one row per copy after the first, regardless of file name or validity.
    """
    return find_duplicate_uploads(
        Warehouse(spark, source, destination).read(tables.UPLOADS)
    )
