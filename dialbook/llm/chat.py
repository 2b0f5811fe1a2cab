"""Formatting of multimodal conversations as training text with loss masks and attachments.

Spark sorts the turns and tasks stream through them, so a conversation never has to fit in memory.
Very long conversations are split at turn boundaries into segments formatted by different tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.llm.chat_template import (
    PLACEHOLDERS,
    PartVisitor,
    Piece,
    get_role_markers,
    parse_turns,
    unescape,
)
from dialbook.llm.documents import join_narrow_table, clean_text
from dialbook.llm.encoding import Encoder
from dialbook.llm.ragged import lengths_to_offsets
from dialbook.llm.tasks import SLICE_BYTES, WorkerCachedBroadcast, arrow_schema
from dialbook.scratch import materialize

PARTS_TYPE = """array<struct<
    type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int
>>"""

_SEGMENTS_SCHEMA = """
    conv_id bigint, stretch bigint, segment int, n_turns bigint, text string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<type: string, uri: string, offset: bigint, n_tokens: bigint>>,
    n_tokens bigint"""
_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_tokens bigint, n_attachments bigint"""
_ROWS_PER_STEP = 256


def to_text_turns(conversations_df: DataFrame) -> DataFrame:
    """Wrap each turn's plain ``text`` in a single-element ``parts`` array."""
    part = F.struct(F.lit("text").alias("type"), clean_text().alias("text"))
    return conversations_df.select(
        "conv_id", "turn", "role", F.array(part).alias("parts")
    )


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    visitor: PartVisitor = PartVisitor(),
    turns_per_bucket: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (see :data:`PARTS_TYPE`).

    Each output row is a segment: its ``text``, the ``loss_spans`` covering only the assistant's
    text, the ``attachments`` with the ``offset`` of their placeholders, and ``n_tokens`` with all
    placeholders expanded. Offsets are in code points. A conversation is a single segment unless its
    turn numbers cross a multiple of ``turns_per_bucket`` or its text exceeds ``segment_chars``. Its
    segments are then ordered by ``stretch`` (the turn bucket) and ``segment``. Turns are never
    split, regardless of length.

    Null turn numbers sort last, and ties are broken by role and parts. Duplicate rows are kept. A
    null role or text is treated as empty, null parts are skipped, and rows with a null ``conv_id``
    form one conversation. Empty input gives empty output, and other columns are ignored.
    """
    encoder = WorkerCachedBroadcast(turns_df.sparkSession, Encoder(tokenizer_path))
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for segment in _build_segments(_iter_rows(batches), visitor, segment_chars):
            buffer.append(segment)
            if (buffered_chars := buffered_chars + segment.chars) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(
                    _rows_with_token_counts(buffer, encoder.get()), schema
                )
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(
                _rows_with_token_counts(buffer, encoder.get()), schema
            )

    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(np.iinfo(np.int64).max))
    return (
        turns_df.select(
            F.col("conv_id").cast("bigint"),
            F.floor(turn / turns_per_bucket).alias("stretch"),
            turn.alias("turn"),
            clean_text("role").alias("role"),
            "parts",
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "turn", "role", "parts")
        .mapInArrow(format_partition, _SEGMENTS_SCHEMA)
    )


def digest_conversations(segments_df: DataFrame) -> DataFrame:
    """Aggregate written segments into one row of counts and digests per conversation.

    ``turns_sha256`` hashes the newline-terminated role and content of every turn, as parsed from
    the text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.
    Comparing them with the source's digests verifies lossless formatting and correct masking.

    Single-segment conversations are processed in place; only multi-segment ones are repartitioned.
    """
    schema = arrow_schema(_DIGESTS_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            _digest_conversation(*group)
            for group in groupby(_iter_rows(batches), itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _ROWS_PER_STEP)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    # Use the id's hash as a null-safe join key.
    keyed_df = segments_df.withColumn("key", F.xxhash64("conv_id"))
    multi_segment_keys_df = materialize(
        keyed_df.groupBy("key").count().filter("count > 1").select("key")
    )
    single_segment_digests_df = join_narrow_table(
        keyed_df, multi_segment_keys_df, ["key"], "anti"
    ).mapInArrow(digest_partition, _DIGESTS_SCHEMA)
    if multi_segment_keys_df.isEmpty():
        return single_segment_digests_df
    multi_segment_df = join_narrow_table(
        keyed_df, multi_segment_keys_df, ["key"], "semi"
    )
    sorted_df = multi_segment_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "segment"
    )
    return single_segment_digests_df.union(
        sorted_df.mapInArrow(digest_partition, _DIGESTS_SCHEMA)
    )


class _Segment:
    """Accumulates consecutive formatted turns of a conversation."""

    def __init__(self, conv_id: int | None, stretch: int, segment_index: int):
        self._place = {"conv_id": conv_id, "stretch": stretch, "segment": segment_index}
        self.pieces: list[Piece] = []
        self.chars = self._turns = 0
        self._loss_spans, self._attachments = [], []

    def add_turn(self, role: str, content: Iterable[Piece]) -> None:
        """Append a turn wrapped in its role markers."""
        opening, closing = get_role_markers(role)
        for piece in opening:
            self._write(piece)
        for piece in content:
            if piece.kind in PLACEHOLDERS:
                self._attachments.append(
                    (piece.kind, piece.uri, self.chars, piece.n_tokens)
                )
            elif role == "assistant" and piece.text:
                self._loss_spans.append((self.chars, self.chars + len(piece.text)))
            self._write(piece)
        self._write(closing)
        self._turns += 1

    def row(self, n_text_tokens: int) -> dict:
        """Return the segment's output row, given the token count of its text pieces."""
        return self._place | {
            "n_turns": self._turns,
            "text": "".join(piece.text for piece in self.pieces),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "n_tokens": n_text_tokens
            + sum(piece.n_tokens or 0 for piece in self.pieces),
        }

    def _write(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.chars += len(piece.text)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_STEP):
            yield from batch.slice(offset, _ROWS_PER_STEP).to_pylist()


def _build_segments(
    rows: Iterable[dict], visitor: PartVisitor, max_chars: int
) -> Iterator[_Segment]:
    for group_key, turns in groupby(rows, itemgetter("conv_id", "stretch")):
        segment_index = 0
        segment = _Segment(*group_key, 0)
        for turn in turns:
            if segment.chars >= max_chars:
                yield segment
                segment_index += 1
                segment = _Segment(*group_key, segment_index)
            segment.add_turn(turn["role"], visitor.flatten(turn["parts"]))
        yield segment


def _rows_with_token_counts(segments: list[_Segment], encoder: Encoder) -> list[dict]:
    """Convert segments to rows, tokenizing all their text in a single batch."""
    texts_by_segment = [
        [p.text for p in segment.pieces if p.n_tokens is None] for segment in segments
    ]
    tokens = encoder.encode(
        pa.array(
            [text for texts in texts_by_segment for text in texts], pa.large_string()
        )
    )
    token_counts = np.diff(
        tokens.offsets[lengths_to_offsets([len(texts) for texts in texts_by_segment])]
    )
    return [
        segment.row(count) for segment, count in zip(segments, token_counts.tolist())
    ]


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(segment["text"])
        n_tokens += segment["n_tokens"]
        n_attachments += len(segment["attachments"])
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_tokens": n_tokens,
        "n_attachments": n_attachments,
    }
