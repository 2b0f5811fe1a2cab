"""Pack documents into fixed-length token sequences with minimal padding.

Spark counts the pieces of each length, and :func:`plan_packing` turns that bounded histogram into
layouts for the whole corpus. Each piece is assigned a slot by its rank among same-length pieces.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import KEY, KEY_SCHEMA, get_key_arrays, select_texts
from dialbook.llm.encoding import Encoder
from dialbook.llm.packing_plan import Layout, plan_packing
from dialbook.llm.ragged import from_binary, row_indices, concat_ranges, to_binary
from dialbook.llm.tasks import WorkerCachedBroadcast, arrow_schema, map_slices
from dialbook.operators.sizing import get_shuffle_partitions
from dialbook.scratch import materialize

_PIECES_SCHEMA = f"{KEY_SCHEMA}, piece int, start bigint, length bigint, ids binary"
_PACKED_SCHEMA = """
    doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint,
    ids binary"""
_SLOTS_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint,
    first_offset bigint"""

# Frequent lengths are salted into buckets of about 1 / _BUCKETS_PER_TASK of a task's tokens.
_BUCKETS_PER_TASK = 8


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. ``piece`` is zero-based, ``start`` is
    the piece's token offset in the document, and ``ids`` holds its ``length`` token ids as
    little-endian uint32. Sequences are numbered from 0 and filled contiguously from offset 0.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are all packed,
    and pieces of equal length are assigned slots in a deterministic order. Empty input yields no
    rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path)
    pieces = materialize(
        _split_into_pieces(
            docs, WorkerCachedBroadcast(spark, encoder), end_id, capacity
        )
    )
    # Safe to collect and broadcast: at most ``capacity`` lengths, with a few slots each.
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = F.broadcast(_build_slots(spark, plan_packing(length_counts, capacity)))
    packed = (
        _rank_within_length(pieces, length_counts)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withColumn(
            "offset", F.expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return _widen_token_ids(
        packed.select(arrow_schema(_PACKED_SCHEMA).names), encoder.dtype
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence, with ``ids`` and ``pieces``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )


def _split_into_pieces(
    docs: DataFrame, encoder: WorkerCachedBroadcast, end_id: int, capacity: int
) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> dict:
        tokens = encoder.get().encode(batch["text"]).ended_with(end_id)
        piece_counts = -(-np.diff(tokens.offsets) // capacity)
        doc_idx = row_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            tokens.offsets[doc_idx] + piece_idx * capacity, len(tokens.ids)
        )
        return {
            **get_key_arrays(batch, doc_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary(tokens.ids, piece_offsets),
        }

    return map_slices(select_texts(docs), split_batch, _PIECES_SCHEMA)


def _rank_within_length(pieces: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew.

    Each length is hashed into buckets, which are ranked independently and offset by the sizes of
    the preceding buckets. There is one bucket per length, plus a fixed number per task.
    """
    spark = pieces.sparkSession
    target_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    total_rows = sum(length_counts.values())
    total_tokens = sum(length * n for length, n in length_counts.items())
    bucket_counts = [
        math.ceil(target_buckets * max(n / total_rows, length * n / total_tokens))
        for length, n in length_counts.items()
    ]
    bucket_table = pa.table(
        [list(length_counts), bucket_counts],
        schema=arrow_schema("length bigint, ways bigint"),
    )
    salted = pieces.join(
        F.broadcast(spark.createDataFrame(bucket_table)), "length"
    ).withColumn("lot", F.pmod(F.xxhash64(*KEY, "piece"), "ways"))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_rows.alias("shift"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy(*KEY, "piece")
    )
    return salted.join(F.broadcast(bucket_offsets), ["length", "lot"]).withColumn(
        "rank", F.col("shift") + rank_in_bucket - 1
    )


def _build_slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table of the piece ranks assigned to each length in each layout."""
    schema = arrow_schema(_SLOTS_SCHEMA)
    slots = []
    next_rank = Counter()
    sequence_id = 0
    for pieces, repeats in layouts:
        offset = 0
        for length, copies in pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            slot = (length, first_rank, next_rank[length], copies, sequence_id, offset)
            slots.append(dict(zip(schema.names, slot)))
            offset += length * copies
        sequence_id += repeats
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))


def _widen_token_ids(packed: DataFrame, stored_dtype: np.dtype) -> DataFrame:
    """Cast token ids to uint32; they are stored and shuffled in the narrowest dtype that fits."""

    def widen_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = from_binary(batch["ids"], stored_dtype)
        columns = dict(zip(batch.schema.names, batch.columns))
        return {**columns, "ids": to_binary(ids.astype("<u4"), offsets)}

    return map_slices(packed, widen_batch, _PACKED_SCHEMA, sized_by="ids")
