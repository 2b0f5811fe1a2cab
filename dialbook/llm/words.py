"""Vectorised word splitting and n-gram hashing, computed directly on Arrow buffers."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialbook.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
)

# Sets of ASCII word separators.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = NOT_ALPHANUMERIC + string.digits.encode()

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as flat UTF-8 ``values`` with per-text ``offsets``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        data, byte_offsets = from_binary(self.values)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        chunk_counts = (np.diff(byte_offsets) + 7) // 8
        starts = np.repeat(byte_offsets[:-1], chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = (np.repeat(byte_offsets[1:], chunk_counts) - starts).astype(
            np.uint64
        )
        chunks = uint64_windows[starts] << (8 * (8 - np.minimum(remaining, 8)))
        return row_sums(
            mix64(chunks + remaining * _GOLDEN_RATIO),
            lengths_to_offsets(chunk_counts),
            np.uint64,
        )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split on the ASCII ``separators``, which must include space."""
    data, byte_offsets = from_binary(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    values = to_binary(word_bytes, lengths_to_offsets(ends - starts + 1))
    return Words(values, np.searchsorted(starts, byte_offsets))


def split_unicode_words(texts: pa.Array, digits: bool = True) -> Words:
    """Split texts into lowercase words of Unicode letters and, optionally, digits."""
    separator_pattern = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    return split_words(normalized, NOT_ALPHANUMERIC if digits else NOT_LETTERS)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def ngram_hashes(
    values: np.ndarray, counts: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hashes of the n-grams in each row, and the row offsets.

    With ``keep_short``, a non-empty row with fewer than ``n`` values yields one hash of them all.
    """
    starts = lengths_to_offsets(counts + n - 1)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = values
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _GOLDEN_RATIO
    ngram_counts = np.maximum(counts - n + 1, np.minimum(counts, int(keep_short)))
    return mix64(hashes[concat_ranges(starts[:-1], ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )


def lcs_length(
    reference: np.ndarray, candidate: np.ndarray, weights: np.ndarray | None = None
) -> float:
    """Return the length of the longest common subsequence.

    With ``weights``, one per element of ``reference``, return the maximum total weight of a common
    subsequence instead.
    """
    scores = np.zeros(len(candidate) + 1)
    for value, weight in zip(
        reference, np.ones(len(reference)) if weights is None else weights
    ):
        extended = np.maximum(scores[1:], scores[:-1] + weight * (candidate == value))
        np.maximum.accumulate(extended, out=scores[1:])
    return float(scores[-1])
