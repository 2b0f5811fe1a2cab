"""Versioned Parquet tables that jobs read and write."""

import re
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialbook import tables
from dialbook.operators.dedup import keep_last
from dialbook.operators.mutations import upsert
from dialbook.operators.sizing import is_much_larger
from dialbook.scratch import create_temp_folder
from dialbook.sources.folders import (
    Part,
    validate_or_generate_label,
    list_committed_parts,
    is_committed,
    resolve_hadoop_path,
    glob_paths,
    list_parts,
    write_part,
)

_STATE = "state"
_ADDED = "added"
_CHANGED = "changed"

_MAX_CACHED_SCHEMAS = 1000


class Warehouse:
    """Parquet tables with base data at ``<source>/<table>.parquet`` and writes in ``destination``.

    The source is never modified. Each write adds a plain Parquet folder to
    ``<destination>/<table>/`` containing a full snapshot, appended rows or changed rows, so its
    cost is proportional to the size of the change. A write with a ``label`` is idempotent per
    table, which makes loads and streams safe to restart. Only one job may write to a table at a
    time.

    Without a destination, writes go to a temporary folder as a dry run.
    """

    def __init__(
        self, spark: SparkSession, source: str, destination: str | None = None
    ):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.destination = str(destination or create_temp_folder(spark)).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def source_path(self, table: str) -> str:
        """Return the path of the table's base data in the source."""
        return f"{self.source}/{table}.parquet"

    def folder(self, name: str) -> str:
        """Return the destination folder for a table or other named output."""
        return f"{self.destination}/{name}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the source or has a committed write."""
        return bool(self._parts(table)) or self._in_source(table)

    def read(
        self, table: str, before: str | None = None, after: str | None = None
    ) -> DataFrame:
        """Read the current table, or its version just ``before`` or ``after`` a labelled write."""
        parts = self._parts(table, before, after)
        table_df = None
        if not parts or (parts[0].kind != _STATE and self._in_source(table)):
            table_df = self._scan(self.source_path(table))
        for kind, consecutive_parts in groupby(parts, key=lambda part: part.kind):
            paths = [part.path for part in consecutive_parts]
            if kind == _CHANGED:
                table_df = self._with_changes(
                    table_df, paths, tables.PRIMARY_KEYS[table]
                )
            elif table_df is None:
                table_df = self._scan(*paths)
            else:
                table_df = table_df.unionByName(
                    self.spark.read.schema(table_df.schema).parquet(*paths)
                )
        return table_df

    def has_written(self, table: str, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(
            list_committed_parts(
                self.spark, self.folder(table), validate_or_generate_label(label)
            )
        )

    def written(self, table: str, label: str) -> DataFrame:
        """Read the rows of one committed write, including all columns it was written with."""
        parts = list_committed_parts(
            self.spark, self.folder(table), validate_or_generate_label(label)
        )
        if not parts:
            raise LookupError(f"{table} has no finished write labelled {label}")
        return self._scan(parts[0].path)

    def replace(
        self, table: str, snapshot_df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``snapshot_df`` and return the written rows."""
        return self._write(table, snapshot_df, _STATE, label)

    def append(
        self, table: str, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append rows to the table and return the written rows.

        Columns outside the table's schema, such as a row's source file, are also stored. They are
        returned by :meth:`written` but not by :meth:`read`.
        """
        return self._write(table, rows, _ADDED, label)

    def amend(
        self, table: str, changes_df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Write changed rows, one per primary key, as a delta without rewriting the table.

        The latest change for each key is merged on read until :meth:`compact` writes a snapshot.
        """
        return self._write(table, changes_df, _CHANGED, label)

    def upsert(
        self, table: str, changes_df: DataFrame, label: str | None = None
    ) -> None:
        """Upsert by primary key, rewriting the table unless it is much larger than the changes."""
        existing_df = self.read(table)
        if is_much_larger(existing_df, changes_df):
            self.amend(table, changes_df, label)
        else:
            self.replace(
                table,
                upsert(existing_df, changes_df, tables.PRIMARY_KEYS[table]),
                label,
            )

    def claim(self, label: str, owner: str) -> bool:
        """Claim ``label`` for ``owner`` if unclaimed, and return whether ``owner`` holds it."""
        folder = self.folder(f"_claims/{validate_or_generate_label(label)}")
        claims = glob_paths(self.spark, f"{folder}/*")
        if not claims:
            file_system, path = resolve_hadoop_path(
                self.spark, f"{folder}/{validate_or_generate_label(owner)}"
            )
            file_system.create(path).close()
        return all(claim.endswith(f"/{owner}") for claim in claims)

    def written_by_others(self, table: str, writer: str) -> DataFrame | None:
        """Read writes not labelled ``writer`` or ``<writer>-<batch>``; return None if none exist."""
        own_label_pattern = re.compile(
            f"{validate_or_generate_label(writer)}(-[0-9]+)?"
        )
        all_parts = list_parts(self.spark, self.folder(table))
        other_parts = [
            part for part in all_parts if not own_label_pattern.fullmatch(part.label)
        ]
        paths = [part.path for part in self._since_latest_state(other_parts)]
        return self._scan(*paths) if paths else None

    def compact(self, table: str) -> DataFrame:
        """Compact the table into a single snapshot folder that any Parquet reader can use."""
        return self.replace(table, self.read(table))

    def _write(
        self, table: str, rows: DataFrame, kind: str, label: str | None
    ) -> DataFrame:
        if label is not None and self.has_written(table, label):
            return self.written(table, label)
        path = write_part(
            self.spark, rows.write.format("parquet"), self.folder(table), kind, label
        )
        self._remember(path, rows.schema)
        return self._scan(path)

    def _scan(self, *paths: str) -> DataFrame:
        """Read folders that share a schema, caching it because inference triggers a Spark job."""
        if paths[0] in self._schemas:
            return self.spark.read.schema(self._schemas[paths[0]]).parquet(*paths)
        df = self.spark.read.parquet(*paths)
        self._remember(paths[0], df.schema)
        return df

    def _remember(self, path: str, schema: StructType) -> None:
        if len(self._schemas) < _MAX_CACHED_SCHEMAS:
            self._schemas[path] = schema

    def _in_source(self, table: str) -> bool:
        return bool(glob_paths(self.spark, self.source_path(table)))

    def _parts(
        self, table: str, before: str | None = None, after: str | None = None
    ) -> list[Part]:
        parts = list_parts(self.spark, self.folder(table))
        label_indices = [
            i for i, part in enumerate(parts) if part.label == (before or after)
        ]
        if label_indices and is_committed(self.spark, parts[label_indices[-1]]):
            parts = parts[: label_indices[-1] + bool(after)]
        return self._since_latest_state(parts)

    def _since_latest_state(self, parts: list[Part]) -> list[Part]:
        """Return committed parts from the latest snapshot onward, without checking older ones."""
        active_parts = []
        for part in reversed(parts):
            if is_committed(self.spark, part):
                active_parts.append(part)
                if part.kind == _STATE:
                    break
        return active_parts[::-1]

    def _with_changes(
        self, base_df: DataFrame | None, paths: list[str], keys: tuple[str, ...]
    ) -> DataFrame:
        changes_df = self._scan(*paths).withColumn(
            "_path", F.col("_metadata.file_path")
        )
        latest_df = (
            keep_last(changes_df, keys, ["_path"]) if len(paths) > 1 else changes_df
        )
        latest_df = latest_df.drop("_path")
        return latest_df if base_df is None else upsert(base_df, latest_df, keys)
