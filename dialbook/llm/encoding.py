"""Batch tokenization from a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dialbook.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1000

# If word-level and full-text encoding agree on this text, they are assumed to agree on all input.
_PROBE_TEXT = "It's 3.14, isn't it?  New York,\n\n\tÉté e\u0301. a.b,c \u00a0 x <|endoftext|> of the. "

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokens:
    """The concatenated token ``ids`` of a batch of texts, with ``offsets`` delimiting each text.

    If requested, ``spans`` holds each token's start and end within its text, in code points.
    """

    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray | None = None

    def ended_with(self, end_id: int) -> "Tokens":
        """Return the token ids with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)))

    def followed_by(self, other: "Tokens") -> "Tokens":
        """Return the concatenation of this batch and ``other``."""
        return Tokens(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.offsets[:-1], other.offsets + len(self.ids)]),
            None if self.spans is None else np.concatenate([self.spans, other.spans]),
        )


class Encoder:
    """A much faster equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most tokenizers never merge across word boundaries. For those, texts are split into words and
    only words missing from a bounded cache are encoded. Others fall back to full-text encoding.
    """

    def __init__(self, path: str, spans: bool = False):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the post-processor, which would trim whitespace from the spans.
        self._tokenizer.post_processor = None
        self._with_spans = spans
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._known, self._known_tokens = pa.array(
            [], pa.large_string()
        ), self._encode_each([])
        by_words = self._encode_by_words(pa.array([_PROBE_TEXT]))
        by_text = self._encode_each([_PROBE_TEXT])
        self.caches_words = np.array_equal(by_words.ids, by_text.ids)

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize each text. Nulls produce no tokens."""
        if self.caches_words:
            return self._encode_by_words(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_by_words(self, texts: pa.Array) -> Tokens:
        data, text_offsets = from_binary(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        first_words = np.searchsorted(word_offsets, text_offsets)
        words = (
            to_binary(data, word_offsets).view(pa.large_string()).dictionary_encode()
        )
        tokens, cache_indices = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        starts = tokens.offsets[cache_indices]
        lengths = (tokens.offsets[cache_indices + 1] - starts)[codes]
        token_indices = concat_ranges(starts[codes], lengths)
        spans = None
        if self._with_spans:
            char_offsets = lengths_to_offsets(
                pc.utf8_length(words.dictionary).to_numpy()[codes]
            )
            word_starts = char_offsets[:-1] - np.repeat(
                char_offsets[first_words[:-1]], np.diff(first_words)
            )
            spans = tokens.spans.take(token_indices, axis=0)
            spans += np.repeat(word_starts.astype(np.int32), lengths)[:, None]
        return Tokens(
            tokens.ids[token_indices], lengths_to_offsets(lengths)[first_words], spans
        )

    def _look_up(self, words: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Encode uncached ``words`` (all distinct); return the cached tokens and each word's index."""
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_words = words.take(misses)
        tokens = self._known_tokens.followed_by(
            self._encode_each(new_words.to_pylist())
        )
        self._known, self._known_tokens = (
            pa.concat_arrays([self._known, new_words]),
            tokens,
        )
        if self._known.nbytes + tokens.ids.nbytes > _MAX_CACHE_BYTES:
            self._known, self._known_tokens = pa.array(
                [], words.type
            ), self._encode_each([])
        return tokens, cache_indices

    def _encode_each(self, texts: list[str]) -> Tokens:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer
        encode = (
            tokenizer.encode_batch if self._with_spans else tokenizer.encode_batch_fast
        )
        ids, offsets, spans = [], [0], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            for encoding in encode(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
                if self._with_spans:
                    spans += chain.from_iterable(encoding.offsets)
        spans = np.array(spans, np.int32).reshape(-1, 2) if self._with_spans else None
        return Tokens(np.array(ids, self.dtype), np.array(offsets, np.int64), spans)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace runs, and "." or "," following a-z."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    multibyte_positions = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
    is_boundary[multibyte_positions + 2] = ~_IS_UNICODE_SPACE_BYTE[
        data[multibyte_positions]
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
