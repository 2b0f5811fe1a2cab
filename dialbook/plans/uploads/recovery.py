"""Recover uploads that were rejected only because of spreadsheet export formatting."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.csv_text import (
    DELIMITERS,
    dispatch_by_delimiter,
    decode_utf8,
    guess_delimiter,
    has_broken_quotes,
    join_cells,
    split_cells,
    split_records,
    strip_bom,
)
from dialbook.functions.identifiers import lower_and_strip_accents
from dialbook.operators.reshape import add_column_with_pushdown_barrier
from dialbook.plans.uploads.parsing import (
    split_uploads,
    compute_upload_statuses,
    with_header,
)
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS

RECOVERED_UPLOADS = "recovered_uploads"

# Control characters and UTF-8 sequences indicate UTF-16, another code page or truncated UTF-8.
_NON_LATIN1_PATTERN = r"[\x00\x80-\x9f]|[\xc2\xc3][\xa0-\xbf]"

# Placeholder for a line with malformed quotes, so that its file still fails validation.
_MALFORMED_LINE = '""?'


def repair_uploads(rejected_df: DataFrame) -> DataFrame:
    """Return the uploads with ``content`` normalized to standard CSV and the ``repairs`` applied.

    Converts Latin-1 to UTF-8 and other delimiters to commas, normalizes case, accents and spaces
    in personal column headers, and moves the personal columns to the front. Cell values are never
    modified or used to infer the format.
    """
    raw_bytes = strip_bom(F.col("content"))
    latin1_text = F.decode(raw_bytes, "ISO-8859-1")
    text = F.coalesce(
        decode_utf8(raw_bytes),
        F.when(~latin1_text.rlike(_NON_LATIN1_PATTERN), latin1_text),
    )
    files_df = add_column_with_pushdown_barrier(
        rejected_df, "lines", split_records(text, DELIMITERS)
    )
    files_df = add_column_with_pushdown_barrier(
        files_df, "delimiter", guess_delimiter(F.get("lines", 0))
    )
    files_df = add_column_with_pushdown_barrier(
        files_df, "headings", _split_line(F.get("lines", 0))
    )
    files_df = add_column_with_pushdown_barrier(
        files_df, "names", F.transform("headings", _normalize_column_name)
    )
    files_df = add_column_with_pushdown_barrier(
        files_df, "order", _standard_column_order(F.col("names"))
    )
    repair_conditions = {
        "encoding": decode_utf8(raw_bytes).isNull() & F.isnotnull("lines"),
        "delimiter": F.col("delimiter") != ",",
        "headings": F.col("names") != F.col("headings"),
        "order": F.col("order") != F.sort_array("order"),
    }
    applied_repairs = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in repair_conditions.items())
    )
    # Lines are rewritten in parallel across partitions. Only the first carries file-level fields.
    is_first_line = F.zeroifnull("number") == 0
    passthrough_content = F.when(
        F.zeroifnull(F.array_size("lines")) == 0, F.col("content")
    )
    upload = F.struct(*rejected_df.columns, applied_repairs.alias("repairs")).withField(
        "content", passthrough_content
    )
    lines_df = (
        files_df.select(
            "upload_id", "delimiter", "order", "names", upload.alias("upload"), "lines"
        )
        .select("*", F.posexplode_outer("lines").alias("number", "line"))
        .withColumns(
            {name: F.when(is_first_line, F.col(name)) for name in ("names", "upload")}
        )
        .drop("lines")
        .hint("rebalance", "upload_id", "number")
        .withColumn("line", _rewrite_line(F.col("line"), F.col("number")))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))["line"]
    reassembled_df = lines_df.groupBy("upload_id").agg(
        F.first("upload", ignorenulls=True).alias("upload"),
        F.array_join(sorted_lines, "\n").cast("binary").alias("rewritten"),
    )
    content = F.coalesce("upload.content", "rewritten")
    return reassembled_df.select(
        F.col("upload").withField("content", content).alias("u")
    ).select("u.*")


def _split_line(line: Column) -> Column:
    return dispatch_by_delimiter(F.col("delimiter"), partial(split_cells, line))


def _rewrite_line(line: Column, line_number: Column) -> Column:
    cells = F.when(line_number == 0, F.col("names")).otherwise(_split_line(line))
    # Wrap the cells in an array so that the line is split once, rather than once per column.
    reordered_cells = F.transform(F.array(cells), _reorder_cells)[0]
    is_malformed = dispatch_by_delimiter(
        F.col("delimiter"), partial(has_broken_quotes, line)
    )
    return F.when(is_malformed, _MALFORMED_LINE).otherwise(join_cells(reordered_cells))


def _normalize_column_name(heading: Column) -> Column:
    normalized = lower_and_strip_accents(F.trim(heading))
    return F.when(normalized.isin(*PERSONAL_COLUMNS), normalized).otherwise(heading)


def _standard_column_order(column_names: Column) -> Column:
    """Return column positions in standard order: key, other personal columns, then attributes."""

    def build_sort_key(name: Column, position: Column) -> Column:
        rank = F.when(name == PERSONAL_COLUMNS[0], 0).when(
            name.isin(*PERSONAL_COLUMNS), 1
        )
        return F.struct(rank.otherwise(2), position.alias("position"))

    return F.sort_array(F.transform(column_names, build_sort_key))["position"]


def _reorder_cells(cells: Column) -> Column:
    extra_cells = F.slice(cells, F.array_size("order") + 1, F.array_size(cells))
    return F.concat(
        F.transform("order", lambda position: F.get(cells, position)), extra_cells
    )


def recover_refused_uploads(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Repair uploads rejected for their encoding or header, and store those that become valid.

    Recovered files have the uploads schema and can be loaded like any other upload. Returns one
    row per attempted file, with its status before and after and the repairs applied.
    """
    warehouse = Warehouse(spark, source, destination)
    uploads_df = warehouse.read(tables.UPLOADS)
    rejected_df = with_header(uploads_df).filter(
        F.col("refusal").isin("bad_encoding", "bad_header")
    )
    repaired_df = materialize(
        repair_uploads(rejected_df.select(*uploads_df.columns, "refusal"))
    )
    revalidated_df = repaired_df.join(
        materialize(compute_upload_statuses(split_uploads(repaired_df))), "upload_id"
    )
    warehouse.replace(
        RECOVERED_UPLOADS,
        revalidated_df.filter("status = 'ok'").select(*uploads_df.columns),
    )
    return revalidated_df.selectExpr(
        "upload_id",
        "refusal AS status_before",
        "repairs",
        "status AS status_after",
        "records",
    )
