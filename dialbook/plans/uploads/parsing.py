"""Validate uploaded CSV files and parse each one using its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import is_invalid_integer, null_if_token
from dialbook.functions.csv_text import (
    decode_utf8,
    has_broken_quotes,
    split_cells,
    split_records,
    strip_bom,
)
from dialbook.operators.filters import first_match
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.reshape import add_column_with_pushdown_barrier, require_columns
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS

# In order of precedence: a file's status is the first that applies to any of its lines.
STATUSES = ("bad_encoding", "empty", "bad_header", "bad_csv", "bad_discount", "ok")
READABLE_STATUSES = ("bad_discount", "ok")

_NUM_PERSONAL_COLUMNS = len(PERSONAL_COLUMNS)


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Split uploads into one row per line, each with a line-level validation ``status``.

    ``record_no`` 0 is the header, and is the only row for a file that fails the encoding, empty or
    header checks. Each row has the personal columns and the arrays ``attribute_names`` and
    ``attribute_values``.
    """
    require_columns(uploads, ["upload_id", "id_campania", "content"])
    files = uploads.select("upload_id", "id_campania", "content")
    # A single task must split each file into lines, so rebalance to parse the lines in parallel.
    lines = _explode_lines(files).hint("rebalance", "upload_id", "record_no")
    records = lines.withColumn("cells", split_cells(F.col("line")))
    personal_cols = {name: F.get("cells", f"{name}_at") for name in PERSONAL_COLUMNS}
    num_attributes = F.array_size("attribute_names")
    error_conditions = {
        "bad_csv": has_broken_quotes(F.col("line"))
        | (F.size("cells") > _NUM_PERSONAL_COLUMNS + num_attributes),
        "bad_discount": (F.col("record_no") > 0)
        & is_invalid_integer(personal_cols["descuento"]),
    }
    return records.select(
        "upload_id",
        "id_campania",
        F.col("record_no").cast("bigint"),
        F.coalesce("refusal", first_match(error_conditions, "ok")).alias("status"),
        *(null_if_token(col).alias(name) for name, col in personal_cols.items()),
        "attribute_names",
        F.slice("cells", _NUM_PERSONAL_COLUMNS + 1, num_attributes).alias(
            "attribute_values"
        ),
    )


def compute_upload_statuses(lines: DataFrame) -> DataFrame:
    """Return each upload's status and, if it is readable, its record and attribute counts."""
    statuses = F.lit(list(STATUSES))
    status_rank = F.array_position(statuses, F.col("status")).cast("int")
    upload_stats = lines.groupBy("upload_id").agg(
        F.element_at(statuses, F.min(status_rank)).alias("status"),
        F.max("record_no").alias("records"),
        F.max(F.size("attribute_names")).cast("bigint").alias("attributes"),
    )
    is_readable = F.col("status").isin(*READABLE_STATUSES)
    return upload_stats.withColumns(
        {n: F.when(is_readable, F.col(n)) for n in ("records", "attributes")}
    )


def filter_lines_by_upload_status(
    lines: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Keep only the lines of uploads in which every line has one of ``statuses``."""
    rejected_ids = (
        lines.filter(~F.col("status").isin(*statuses)).select("upload_id").distinct()
    )
    return skew_safe_join(
        lines, materialize_unless_broadcastable(rejected_ids), ["upload_id"], "anti"
    )


def attribute_entries() -> Column:
    """Zip a record's attributes into ``name``/``value`` structs, with null for missing fields."""
    entries = F.arrays_zip("attribute_names", "attribute_values")
    return entries.cast("array<struct<name string, value string>>")


def is_valid_header(header: Column) -> Column:
    """Check for the key first, then the other personal columns, and no empty or duplicate names."""
    return (
        (F.get(header, 0) == PERSONAL_COLUMNS[0])
        & (
            F.sort_array(F.slice(header, 1, _NUM_PERSONAL_COLUMNS))
            == F.lit(sorted(PERSONAL_COLUMNS))
        )
        & ~F.array_contains(header, "")
        & (F.size(F.array_distinct(header)) == F.size(header))
    )


def with_header(uploads: DataFrame) -> DataFrame:
    """Add each file's ``lines`` and ``header``, and any file-level error as ``refusal``."""
    text = decode_utf8(strip_bom(F.coalesce("content", F.lit(b""))))
    files = add_column_with_pushdown_barrier(uploads, "lines", split_records(text))
    files = add_column_with_pushdown_barrier(
        files, "header", split_cells(F.get("lines", 0))
    )
    error_conditions = {
        "bad_encoding": F.isnull("lines"),
        "empty": F.isnull("header"),
        "bad_header": ~is_valid_header(F.col("header")),
    }
    return files.withColumn("refusal", first_match(error_conditions))


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into raw lines, with attribute names and column positions from the header."""
    has_valid_header = F.isnull("refusal")
    lines = F.when(has_valid_header, F.col("lines")).otherwise(F.array(F.lit("")))
    header_metadata = [
        F.when(
            has_valid_header,
            F.slice("header", _NUM_PERSONAL_COLUMNS + 1, F.size("header")),
        ).alias("attribute_names"),
        *(
            F.expr(f"int(array_position(header, '{n}')) - 1 AS {n}_at")
            for n in PERSONAL_COLUMNS
        ),
    ]
    return (
        with_header(files)
        .select("upload_id", "id_campania", "refusal", *header_metadata, "lines")
        .select("*", F.posexplode(lines).alias("record_no", "line"))
        .drop("lines")
    )


def _load_readable_records(warehouse: Warehouse) -> DataFrame:
    lines = materialize(split_uploads(warehouse.read(tables.UPLOADS)))
    return filter_lines_by_upload_status(lines, READABLE_STATUSES).filter(
        "record_no > 0"
    )


def validate_uploads(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Validate the encoding, header, CSV syntax and discounts of every upload without loading it.

    The ``status`` is the first match among ``bad_encoding`` (not UTF-8), ``empty``, ``bad_header``,
    ``bad_csv`` (malformed quoting, or more fields than the header), ``bad_discount`` and ``ok``.
    Only uploads with the last two statuses are readable and get record and attribute counts.
    """
    uploads = Warehouse(spark, source, destination).read(tables.UPLOADS)
    return compute_upload_statuses(split_uploads(uploads))


def read_uploaded_csv(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Read the personal columns of every readable upload as strings, one row per record."""
    records = _load_readable_records(Warehouse(spark, source, destination))
    return records.select("upload_id", "record_no", *PERSONAL_COLUMNS)


def unpivot_uploaded_attributes(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Unpivot every readable upload into one row per record and attribute column."""
    attribute_rows = _load_readable_records(
        Warehouse(spark, source, destination)
    ).select(
        "upload_id", "record_no", "id_empresario", F.posexplode(attribute_entries())
    )
    return attribute_rows.select(
        "upload_id",
        "record_no",
        (F.col("pos") + _NUM_PERSONAL_COLUMNS + 1).cast("bigint").alias("column_no"),
        "id_empresario",
        F.col("col.name").alias("nombre_detalle"),
        null_if_token(F.col("col.value")).alias("valor_detalle"),
    )
