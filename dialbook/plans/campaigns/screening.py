"""Validate campaign file rows and split them into accepted and rejected rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from dialbook.functions.cells import is_invalid_integer, is_missing
from dialbook.operators.dedup import distinct_keys
from dialbook.operators.filters import first_match, split_rejects
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.ordering import SplitWindow
from dialbook.operators.reshape import (
    column,
    pack_attributes,
    require_columns,
    split_columns,
)
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.scratch import materialize
from dialbook.tables import PERSONAL_COLUMNS

# Row metadata columns. ``row_id`` only needs to be unique within its file.
ROW_ID_COLUMNS = ("file_id", "row_id", "id_campania")
_METADATA_COLUMNS = (*ROW_ID_COLUMNS, "received_at")


def row_rejection_rules() -> dict[str, Column]:
    """Return the row-level rejection predicates, keyed by reason in order of precedence."""
    return {
        "bad_discount": is_invalid_integer(F.col("descuento")),
        "missing_key": is_missing(F.col("id_empresario")),
    }


class Screening:
    """Split campaign rows into accepted and rejected. One invalid discount rejects its whole file.

    ``rows`` must have :data:`ROW_ID_COLUMNS`, the ten personal columns, and then either any number
    of attribute columns or a single attribute map. ``files`` holds the per-file aggregates
    computed by :meth:`summarized`.
    """

    def __init__(self, rows: DataFrame, files: DataFrame | None = None):
        require_columns(rows, (*ROW_ID_COLUMNS, *PERSONAL_COLUMNS))
        self.rows, self.files = rows, files
        self._may_refuse = True
        self._attributes = _attributes(rows)
        self._rules = {**row_rejection_rules(), "file_refused": F.col("_refused")}

    @cached_property
    def loaded(self) -> DataFrame:
        """The accepted rows: id and personal columns, ``attributes`` and ``attribute_count``."""
        keyed_rows = self.rows.filter(~self._rules["missing_key"])
        accepted = skew_safe_join(keyed_rows, self._refused_files, ["file_id"], "anti")
        return accepted.select(*ROW_ID_COLUMNS, *PERSONAL_COLUMNS, *self._attributes)

    @cached_property
    def rejected(self) -> DataFrame:
        """The rejected rows, with all input columns and a ``reason``."""
        _, rejected = split_rejects(self._marked(), self._rules)
        return rejected.drop("_refused")

    def summarized(self, *extra_aggregates: Column) -> "Screening":
        """Return a copy with ``files`` set to a scratch table of per-file aggregates.

        A single scan of the rows covers the fingerprint, the discount check and any
        ``extra_aggregates``.
        """
        file_stats = (
            self._checked_rows()
            .groupBy("file_id")
            .agg(*_total_aggregates(), *extra_aggregates)
        )
        return Screening(self.rows, materialize(file_stats))

    def fingerprint(self) -> str:
        """Return a checksum of all values and their row and column, independent of row order.

        The same scan detects invalid discounts. If there are none, the search for rejected files
        can be skipped.
        """
        partial_totals = self._checked_rows() if self.files is None else self.files
        row_count, checksum, self._may_refuse = partial_totals.agg(
            *_total_aggregates()
        ).first()
        return f"{row_count or 0}_{checksum or 0}"

    def numbered_rejects(self) -> DataFrame:
        """Return the rejected rows with ``record_no``, so senders can locate them in their file."""
        reason = first_match(self._rules)
        rejection_details = F.struct(
            "id_empresario", "descuento", reason.alias("reason")
        )
        flagged_rows = self._marked().select(
            "file_id",
            "row_id",
            F.when(reason.isNotNull(), rejection_details).alias("finding"),
        )
        return (
            SplitWindow.over(flagged_rows, ["file_id"], "row_id")
            .row_number("record_no")
            .result()
            .filter(F.isnotnull("finding"))
            .select("row_id", "file_id", "record_no", "finding.*")
        )

    @cached_property
    def _refused_files(self) -> DataFrame:
        """The ids of files with an invalid discount, computed once before any rows are returned."""
        if not self._may_refuse:
            return self.rows.select("file_id").limit(0)
        if self.files is not None:
            return materialize_unless_broadcastable(
                self.files.filter("_bad_discount").select("file_id")
            )
        invalid_rows = self.rows.filter(self._rules["bad_discount"])
        return materialize(distinct_keys(invalid_rows, ["file_id"]))

    def _marked(self) -> DataFrame:
        file_flags = self._refused_files.withColumn("_refused", F.lit(True))
        return skew_safe_join(self.rows, file_flags, ["file_id"])

    def _checked_rows(self) -> DataFrame:
        """Add the per-row input columns for :func:`_total_aggregates`."""
        # xxhash64 skips nulls, so prefix each value with its column name.
        hash_inputs = (
            F.expr(f"concat('{name}', {name})")
            for name in (*ROW_ID_COLUMNS, *PERSONAL_COLUMNS)
        )
        row_hash = F.xxhash64(*hash_inputs, F.map_entries(self._attributes[0])).cast(
            "decimal(20)"
        )
        return self.rows.withColumns(
            {
                "_rows": F.lit(1),
                "_digest": row_hash,
                "_bad_discount": self._rules["bad_discount"],
            }
        )


def _total_aggregates() -> list[Column]:
    """Return aggregates that give the same result over individual rows or per-file subtotals."""
    return [
        F.sum("_rows").alias("_rows"),
        F.sum("_digest").alias("_digest"),
        F.bool_or("_bad_discount").alias("_bad_discount"),
    ]


def _attributes(rows: DataFrame) -> tuple[Column, Column]:
    personal, attribute_columns = split_columns(
        rows, len(PERSONAL_COLUMNS), ignore=_METADATA_COLUMNS
    )
    if set(personal) != set(PERSONAL_COLUMNS):
        raise ValueError(
            f"the personal columns must come before the attributes, not {personal}"
        )
    if len(attribute_columns) == 1 and isinstance(
        rows.schema[attribute_columns[0]].dataType, MapType
    ):
        attribute_map = column(attribute_columns[0])
        count = F.size(column(attribute_columns[0]))
    else:
        attribute_map = pack_attributes(
            {name: column(name) for name in attribute_columns}
        )
        count = F.lit(len(attribute_columns))
    return attribute_map.alias("attributes"), count.alias("attribute_count")
