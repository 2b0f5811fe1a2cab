"""Read and write token ids as binary shards, with Elias-Fano encoded document boundaries.

A folder contains two files per shard, and a Parquet ``manifest`` that lists the shards in order:

``<shard>.bin``
    The concatenated token ids of the shard's documents, little-endian, in 2 or 4 bytes depending
    on the vocabulary size. There is no header, so a training job can memory-map the file.
``<shard>.idx``
    A header followed by two Elias-Fano sequences: the document boundaries within the token ids,
    and the ``doc_id`` values. There is no table of 64-bit offsets.

The manifest is committed last. Task retries are idempotent: they rewrite the same files under the
same names.
"""

import io
import struct
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import KEY, select_texts
from dialbook.llm.elias_fano import EliasFano
from dialbook.llm.encoding import Encoder, Tokens
from dialbook.llm.ragged import lengths_to_offsets, to_binary
from dialbook.llm.tasks import WorkerCachedBroadcast, arrow_schema, slices
from dialbook.operators.sizing import get_shuffle_partitions
from dialbook.sources.folders import resolve_hadoop_path

_MAGIC = b"EFTOKEN1"

# Magic number, bytes per token id, count of leading null doc_ids, and the first non-null doc_id.
_HEADER_FORMAT = "<8sBIq"

_MANIFEST_SCHEMA = (
    "shard string, n_documents bigint, n_tokens bigint, index_bytes bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_DOCUMENTS_PER_READ = 1024


class Shard:
    """Random-access reader for the documents of one shard. ``folder`` is a URI or absolute path."""

    def __init__(self, folder: str, name: str):
        self._files, self._path = fs.FileSystem.from_uri(f"{folder}/{name}")
        with self._files.open_input_stream(f"{self._path}.idx") as stream:
            index = io.BytesIO(stream.read())
        header = struct.unpack(
            _HEADER_FORMAT, index.read(struct.calcsize(_HEADER_FORMAT))
        )
        magic, self._width, self._unnamed, self._first_id = header
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.idx is not the index of a token shard")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._doc_ids.count

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of each document at positions ``[start, stop)``."""
        ids = self._doc_ids.values(start, stop).view(np.int64) + self._first_id
        return pa.array(ids, mask=np.arange(start, stop) < self._unnamed)

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of documents ``[start, stop)`` and their offsets in the shard."""
        offsets = self._boundaries.values(start, stop + 1).astype(np.int64)
        n_bytes = int(offsets[-1] - offsets[0]) * self._width
        with self._files.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at(n_bytes, int(offsets[0]) * self._width)
        if len(data) != n_bytes:
            raise ValueError(f"{self._path}.bin is shorter than its index says")
        return np.frombuffer(data, f"<u{self._width}"), offsets


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = 1 << 25,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Documents are range-partitioned once, and each task writes shards of about ``tokens_per_shard``
    tokens. A document is never split across shards. A null or empty text produces only ``end_id``.
    Null ``doc_id`` values sort first, and rows with the same ``doc_id`` are all written, in an
    order determined by their text. Empty input produces an empty manifest, and other columns are
    ignored. The write fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    encoder = WorkerCachedBroadcast(spark, Encoder(tokenizer_path))
    uri = _resolve_uri(spark, folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                batch.drop_columns("text"),
                encoder.get().encode(batch["text"]).ended_with(end_id),
            )
            for batch in slices(batches)
        )
        for shard_idx, (rows, token_batches) in enumerate(
            _group_into_shards(encoded, tokens_per_shard)
        ):
            name = f"shard-{rows['task'][0].as_py():08d}-{shard_idx:06d}"
            yield pa.RecordBatch.from_pylist(
                [_write_shard(uri, name, rows, token_batches)], schema
            )

    sorted_df = select_texts(docs).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    with_partition_id = sorted_df.select(
        "doc_id", "text", F.spark_partition_id().alias("task")
    )
    with_partition_id.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset across all shards. ``ids`` holds little-endian
    unsigned 32-bit integers, regardless of the width used in the files.
    """
    uri = _resolve_uri(spark, folder)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard(uri, entry["shard"])
            for start in range(0, len(shard), _DOCUMENTS_PER_READ):
                stop = min(start + _DOCUMENTS_PER_READ, len(shard))
                ids, offsets = shard.read(start, stop)
                columns = {
                    "doc_id": shard.doc_ids(start, stop),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(ids.astype("<u4"), offsets - offsets[0]),
                }
                yield pa.RecordBatch.from_pydict(columns, schema)

    # The unpartitioned window is cheap: it runs over one small row per shard, not per document.
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = manifest.select("shard", shard_offset.alias("start"))
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _group_into_shards(
    encoded: Iterable[tuple[pa.RecordBatch, Tokens]], tokens_per_shard: int
) -> Iterator[tuple[pa.Table, list[Tokens]]]:
    """Group consecutive slices into shards of about ``tokens_per_shard`` tokens."""
    row_batches, token_batches = [], []
    for batch, batch_tokens in encoded:
        # Copy the rows, since a slice would keep the texts of its whole parent batch in memory.
        row_batches.append(batch.take(np.arange(len(batch))))
        token_batches.append(batch_tokens)
        if sum(len(tokens.ids) for tokens in token_batches) >= tokens_per_shard:
            yield pa.Table.from_batches(row_batches), token_batches
            row_batches, token_batches = [], []
    if row_batches:
        yield pa.Table.from_batches(row_batches), token_batches


def _write_shard(
    folder: str, name: str, rows: pa.Table, token_batches: list[Tokens]
) -> dict:
    """Write a shard's ``.bin`` and ``.idx`` files, and return its manifest row."""
    boundaries = lengths_to_offsets(
        np.concatenate([np.diff(tokens.offsets) for tokens in token_batches])
    )
    null_count = rows["doc_id"].null_count
    first_id = rows["doc_id"][null_count].as_py() if null_count < len(rows) else 0
    relative_ids = (rows["doc_id"].fill_null(first_id).to_numpy() - first_id).view(
        np.uint64
    )
    index = [
        struct.pack(
            _HEADER_FORMAT, _MAGIC, token_batches[0].ids.itemsize, null_count, first_id
        ),
        EliasFano.of(boundaries).to_bytes(),
        EliasFano.of(relative_ids).to_bytes(),
    ]
    _write_file_atomically(
        f"{folder}/{name}.bin", (tokens.ids for tokens in token_batches)
    )
    _write_file_atomically(f"{folder}/{name}.idx", index)
    return {
        "shard": name,
        "n_documents": len(rows),
        "n_tokens": int(boundaries[-1]),
        "index_bytes": sum(map(len, index)),
    }


def _write_file_atomically(uri: str, chunks: Iterable[bytes | np.ndarray]) -> None:
    """Write to a temporary file and rename it, so task attempts cannot interleave their writes."""
    file_system, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as resolved by Spark, with ``s3a://`` mapped to Arrow's ``s3://``."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
