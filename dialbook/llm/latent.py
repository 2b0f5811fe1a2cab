"""A latent semantic space for passages, from a distributed randomised SVD of their TF-IDF matrix.

Texts are sequences of term ids, with 0 for out-of-vocabulary words. A passage is a row of term ids
with duplicates set to 0, so term frequency is binary. The matrix has a row for every corpus and
benchmark passage, and the two sets have the same total weight. The matrix is never materialized:
each multiplication by it takes one scan (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialbook.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from dialbook.llm.tasks import sum_slices

TERM_TYPE = np.dtype("<u4")
PASSAGE_WORDS = 32

_OVERSAMPLING = 8
_PASSAGES_PER_STEP = 512


@dataclass(frozen=True)
class Passages:
    """Rows of ``terms``, each with the index of its source ``text`` and its ``start`` offset."""

    terms: np.ndarray
    text: np.ndarray
    start: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """Each term's inverse document frequency and its contribution to a passage's latent vector."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def fold_in(self, passages: np.ndarray) -> np.ndarray:
        """Project passages into the latent space."""
        return _sum_term_vectors(passages, self.term_vectors)


def split_passages(
    terms: np.ndarray, offsets: np.ndarray, width: int, stride: int
) -> Passages:
    """Cover each text with sliding windows, shifting the last one back to keep it full width."""
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - width, 0)
    window_counts = np.where(lengths > 0, -(-max_starts // stride) + 1, 0)
    text_ids = row_indices(window_counts)
    starts = np.minimum(concat_ranges(0, window_counts) * stride, max_starts[text_ids])
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1] + width, TERM_TYPE)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = terms
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[
        padded_offsets[text_ids] + starts
    ]
    windows.sort(axis=1)
    windows[:, 1:] *= windows[:, 1:] != windows[:, :-1]
    return Passages(windows, text_ids, starts)


def fit_latent_space(
    corpus: DataFrame,
    benchmark: np.ndarray,
    n_terms: int,
    rank: int,
    iterations: int = 1,
) -> LatentSpace:
    """Fit on every passage of the binary column ``terms`` and on the ``benchmark`` passages.

    Takes one scan for the document frequencies, ``iterations`` scans for the range finder, and one
    for the singular values. Only ``n_terms`` by ``rank`` arrays are sent to workers and collected.
    """

    def sum_over_corpus(
        func: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        def process_batch(batch: pa.RecordBatch) -> np.ndarray:
            terms, offsets = from_binary(batch["terms"], TERM_TYPE)
            return func(
                split_passages(terms, offsets, PASSAGE_WORDS, PASSAGE_WORDS).terms
            )

        return sum_slices(
            corpus.select("terms"), process_batch, shape, sized_by="terms"
        )

    def count_doc_freqs(passages: np.ndarray) -> np.ndarray:
        """Return the passage count at index 0, followed by each term's document frequency."""
        return np.append(
            len(passages), np.bincount(passages.ravel(), minlength=n_terms)[1:]
        )

    corpus_freqs = sum_over_corpus(count_doc_freqs, (n_terms,))
    doc_freqs = corpus_freqs + count_doc_freqs(benchmark)
    idf = np.log((1 + doc_freqs[0]) / (1 + doc_freqs)).astype(np.float32) + 1
    idf[0] = 0

    def sum_weighted(func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        benchmark_mean = func(benchmark) / len(benchmark)
        return benchmark_mean + sum_over_corpus(func, benchmark_mean.shape) / max(
            corpus_freqs[0], 1
        )

    basis = np.random.default_rng(0).standard_normal(
        (n_terms, min(rank + _OVERSAMPLING, n_terms))
    )
    for _ in range(iterations):
        basis, _ = np.linalg.qr(
            sum_weighted(lambda passages: _gram_matmul(passages, idf, basis))
        )
    _, eigenvectors = np.linalg.eigh(
        sum_weighted(lambda passages: _projected_gram(passages, idf, basis))
    )
    components = basis @ eigenvectors[:, ::-1][:, :rank]
    return LatentSpace(idf, (idf[:, None] * components).astype(np.float32))


def _sum_term_vectors(passages: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum each passage's term vectors, in small chunks so that the sums stay in the CPU cache."""
    sums = np.zeros((len(passages), term_vectors.shape[1]), np.float32)
    for start in range(0, len(passages), _PASSAGES_PER_STEP):
        chunk = slice(start, start + _PASSAGES_PER_STEP)
        chunk_sums = sums[chunk]
        for terms in passages[chunk].T.astype(np.intp, order="C"):
            chunk_sums += term_vectors.take(terms, axis=0)
    return sums


def _inverse_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the factor that L2-normalises each passage's TF-IDF vector."""
    return 1 / np.sqrt(np.maximum((idf**2)[passages].sum(axis=1, keepdims=True), 1))


def _project(passages: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A @ basis`` for the passages' normalised TF-IDF matrix ``A``."""
    weighted = (idf[:, None] * basis).astype(np.float32, order="C")
    return _sum_term_vectors(passages, weighted) * _inverse_norms(passages, idf)


def _projected_gram(
    passages: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    projected = _project(passages, idf, basis).astype(np.float64)
    return projected.T @ projected


def _gram_matmul(
    passages: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``."""
    scaled = _project(passages, idf, basis) * _inverse_norms(passages, idf)
    packed_indices = (passages.astype(np.int64) << 32) | np.arange(len(passages))[
        :, None
    ]
    packed_indices = np.sort(packed_indices[passages > 0])
    rows = packed_indices & 0xFFFFFFFF
    term_starts = np.flatnonzero(np.diff(packed_indices >> 32, prepend=0))
    sums = [
        np.add.reduceat(column.take(rows), term_starts)
        for column in np.ascontiguousarray(scaled.T)
    ]
    product = np.zeros(basis.shape)
    product[packed_indices[term_starts] >> 32] = np.transpose(sums)
    return idf[:, None] * product
