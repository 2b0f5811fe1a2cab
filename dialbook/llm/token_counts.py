"""Token counts per field or section, computed by encoding each document once.

Encoding sections separately produces different tokens at their boundaries than a model would see.
Instead, each document is encoded whole and its token spans are interval-joined to its sections.
Both sides of the join are in the same row, so no shuffle is needed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.llm.documents import clean_text, select_texts
from dialbook.llm.encoding import Encoder, Tokens
from dialbook.llm.ragged import lengths_to_offsets, row_indices, concat_ranges, row_sums
from dialbook.llm.tasks import WorkerCachedBroadcast, map_slices

SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"

# How to attribute a token that crosses a boundary: to the section containing its first, middle
# (rounded down) or last character, or to each section in proportion to the overlap in characters.
ATTRIBUTION_RULES = ("first", "middle", "last", "proportional")

_COUNTS_SCHEMA = """
    doc_id bigint, section int, name string, start bigint, end bigint, tokens double,
    inner_tokens bigint, crossing_tokens bigint, document_tokens bigint"""


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate text columns into documents with ``doc_id``, ``text`` and a section per field.

    Null fields are treated as empty, and each separator belongs to the preceding field.
    """
    texts = [F.concat(clean_text(name), F.lit(separator)) for name in fields[:-1]]
    texts.append(clean_text(fields[-1]))
    sections, start = [], F.lit(0)
    for name, text in zip(fields, texts):
        end = start + F.length(text)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    text = F.concat(*texts).alias("text")
    sections = F.array(*sections).alias("sections")
    return df.select("doc_id", text, sections)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sections_col: str | None = None,
    rule: str = "first",
) -> DataFrame:
    """Count the ``tokens`` in each section using ``rule``, one of :data:`ATTRIBUTION_RULES`.

    Returns one row per section. ``sections_col`` names a column of :data:`SECTIONS_TYPE`, with
    bounds in code points and an exclusive end. By default each line, including its line feed, is a
    section. ``inner_tokens`` counts tokens fully inside a section and ``crossing_tokens`` those
    partly inside. Sections may overlap or leave gaps; if they cover the text exactly once, their
    ``tokens`` sum to ``document_tokens`` under every rule.

    A null text is treated as one empty line. Bounds are clipped to the text, and a null bound
    defaults to the start or end of the text. A document with a null or empty sections array is one
    section with a null name. Texts are encoded whole regardless of length. Duplicate rows are each
    counted, empty input returns no rows, and other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    encoder = WorkerCachedBroadcast(
        docs.sparkSession, Encoder(tokenizer_path, spans=True)
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = encoder.get().encode(batch["text"])
        lengths = pc.utf8_length(batch["text"])
        sections = (
            _explicit_sections(batch["sections"], lengths.to_numpy())
            if sections_col
            else _line_sections(batch["text"])
        )
        counts, names, starts, ends = sections
        doc_idx = row_indices(counts)
        text_offsets = lengths_to_offsets(lengths.to_numpy())
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": concat_ranges(0, counts),
            "name": names,
            "start": starts,
            "end": ends,
            **_attribute_tokens(
                tokens,
                text_offsets,
                starts + text_offsets[doc_idx],
                ends + text_offsets[doc_idx],
                rule,
            ),
            "document_tokens": np.diff(tokens.offsets)[doc_idx],
        }

    extra_cols = []
    if sections_col:
        default_sections = F.array(
            F.struct(F.lit(None), F.lit(None), F.lit(None))
        ).cast(SECTIONS_TYPE)
        explicit_sections = F.when(
            F.size(sections_col) > 0, F.col(sections_col).cast(SECTIONS_TYPE)
        )
        extra_cols = [F.coalesce(explicit_sections, default_sections).alias("sections")]
    return map_slices(select_texts(docs, *extra_cols), count_batch, _COUNTS_SCHEMA)


_Sections = tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]


def _line_sections(texts: pa.Array) -> _Sections:
    """Return the line count of each text, and the name, start and end of each line."""
    lines = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lines).to_numpy()
    line_offsets = lengths_to_offsets(counts)
    lengths = pc.utf8_length(lines.flatten()).to_numpy() + 1
    lengths[line_offsets[1:] - 1] -= 1
    char_offsets = lengths_to_offsets(lengths)
    starts = char_offsets[:-1] - np.repeat(char_offsets[line_offsets[:-1]], counts)
    return counts, pa.repeat("line", len(starts)), starts, starts + lengths


def _explicit_sections(sections: pa.Array, text_lengths: np.ndarray) -> _Sections:
    """Return the counts, names, starts and ends of caller-supplied sections, clipped to the text."""
    counts = pc.list_value_length(sections).to_numpy()
    names, starts, ends = sections.flatten().flatten()
    limits = np.repeat(text_lengths, counts)
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, limits)
    ends = np.clip(ends.fill_null(int(limits.max())).to_numpy(), starts, limits)
    return counts, names, starts, ends


def _attribute_tokens(
    tokens: Tokens,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> dict[str, np.ndarray]:
    """Interval-join tokens to sections, using offsets into the slice's concatenated texts."""
    shift = np.repeat(text_offsets[:-1], np.diff(tokens.offsets))
    token_starts = tokens.spans[:, 0] + shift
    token_ends = tokens.spans[:, 1] + shift
    first_token_idx = np.searchsorted(token_ends, starts, "right")
    overlap_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token_idx, 0
    )
    token_idx = concat_ranges(first_token_idx, overlap_counts)
    section_idx = row_indices(overlap_counts)
    low = token_starts[token_idx]
    high = token_ends[token_idx]
    start = starts[section_idx]
    end = ends[section_idx]
    is_inner = (low >= start) & (high <= end)
    crossing = np.flatnonzero(~is_inner)
    low = low[crossing]
    high = high[crossing]
    start = start[crossing]
    end = end[crossing]
    if rule == "proportional":
        weights = (np.minimum(high, end) - np.maximum(low, start)) / (high - low)
    else:
        anchor = {"first": low, "middle": (low + high - 1) // 2, "last": high - 1}[rule]
        weights = (anchor >= start) & (anchor < end)
    inner_tokens = row_sums(is_inner, lengths_to_offsets(overlap_counts))
    return {
        "tokens": inner_tokens
        + np.bincount(section_idx[crossing], weights, len(starts)),
        "inner_tokens": inner_tokens,
        "crossing_tokens": overlap_counts - inner_tokens,
    }
