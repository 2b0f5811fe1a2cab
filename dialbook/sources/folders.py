"""Versioned output folders on any Hadoop-compatible file system.

Nothing is overwritten in place. Each write goes to a new subfolder such as
``00000003.added.july``, which is committed only once Spark has written its ``_SUCCESS`` marker.
Failed writes are therefore invisible to readers, and a restarted job can tell which writes
completed.
"""

import re
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

_NUMBER_GLOB = "[0-9]" * 8


@dataclass(frozen=True)
class Part:
    """Metadata for a single write: its path, the kind of rows it contains and its label."""

    path: str
    kind: str
    label: str


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in sorted order."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def validate_or_generate_label(label: str | None) -> str:
    """Validate that ``label`` is safe to use in a folder name, or generate one if it is None."""
    if label is None:
        return uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(f"use only letters, digits, '_' and '-' in {label!r}")
    return label


def list_parts(spark: SparkSession, folder: str, label: str = "*") -> list[Part]:
    """List the parts under ``folder``, committed or not, oldest first, in one listing call."""
    paths = glob_paths(spark, f"{folder}/{_NUMBER_GLOB}.*.{label}")
    return [Part(path, *path.rsplit(".", 2)[1:]) for path in paths]


def is_committed(spark: SparkSession, part: Part) -> bool:
    """Return whether the part has a ``_SUCCESS`` marker."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{part.path}/_SUCCESS")
    return file_system.exists(marker_path)


def list_committed_parts(
    spark: SparkSession, folder: str, label: str = "*"
) -> list[Part]:
    """List the committed parts under ``folder``, oldest first, optionally filtered by label."""
    return [
        part for part in list_parts(spark, folder, label) if is_committed(spark, part)
    ]


def write_part(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    kind: str,
    label: str | None = None,
) -> str:
    """Write to the next numbered subfolder of ``folder`` and return its path."""
    existing_parts = list_parts(spark, folder)
    next_version = (
        int(existing_parts[-1].path.rpartition("/")[2].partition(".")[0]) + 1
        if existing_parts
        else 1
    )
    path = f"{folder}/{next_version:08d}.{kind}.{validate_or_generate_label(label)}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return path
