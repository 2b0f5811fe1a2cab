"""Benchmark decontamination: detect copied or paraphrased items using latent semantic retrieval.

Every corpus passage is compared with every passage in a bounded block of the benchmark by cosine
similarity in a latent space. The few resulting candidates are verified at the word level, using
the longest common subsequence (LCS) with the full item and the presence of the item's answer. A
short quotation may not raise its passage's similarity enough, so exact n-gram lookup is also used.

The vocabulary is limited to benchmark words, since no other word can contribute to a match. The
corpus is encoded once as term ids and all later scans read that encoding; no text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.llm.documents import (
    KEY_SCHEMA,
    get_key_arrays,
    clean_text,
    select_texts,
    drop_flagged_docs,
)
from dialbook.llm.latent import (
    PASSAGE_WORDS,
    TERM_TYPE,
    LatentSpace,
    split_passages,
    fit_latent_space,
)
from dialbook.llm.ragged import from_binary, lengths_to_offsets, to_binary
from dialbook.llm.tasks import WorkerCachedBroadcast, map_slices
from dialbook.llm.words import Words, lcs_length, ngram_hashes, split_unicode_words
from dialbook.scratch import materialize, scratch_scope

# Match kinds, ordered from weakest to strongest.
MATCH_KINDS = ("excerpt", "answer", "paraphrase", "verbatim")

_EVIDENCE_COLUMNS = (
    "kind",
    "lcs_share",
    "cosine",
    "has_answer",
    "start_word",
    "end_word",
)
_MATCHES_SCHEMA = f"""
    {KEY_SCHEMA}, item_id bigint, kind string, lcs_share double, cosine double,
    has_answer boolean, start_word bigint, end_word bigint"""

_STRIDE = PASSAGE_WORDS // 2
_ITEM_PASSAGE_WORDS = 24
_SCORES_PER_STEP = 1 << 19


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for candidate retrieval and match verification.

    A share is the fraction of the item's words in the longest common subsequence. Share thresholds
    must be met both by word count and by IDF weight, so common words alone never match. A passage
    is a candidate if its cosine similarity, relative to that of a verbatim copy surrounded by the
    same amount of other text, is at least ``least_share - retrieval_margin``.

    A match is ``verbatim`` if it is exact apart from case and punctuation, a ``paraphrase`` if it
    reaches ``min_share``, an ``answer`` if it contains the item's answer and reaches
    ``min_share_with_answer``, or an ``excerpt`` if it shares ``excerpt_words`` consecutive words.
    Items shorter than ``min_words`` only match verbatim. An item without an answer is treated as a
    completion task whose answer is its last ``answer_words`` words.

    An excerpt shorter than ``long_excerpt_words`` could be a stock phrase, so its mean IDF weight
    must be at least ``min_excerpt_weight`` times the item's mean IDF weight.
    """

    min_share: float = 0.6
    min_share_with_answer: float = 0.45
    excerpt_words: int = 13
    min_words: int = 8
    answer_words: int = 5
    retrieval_margin: float = 0.1
    long_excerpt_words: int = 20
    min_excerpt_weight: float = 0.5

    @property
    def least_share(self) -> float:
        """The minimum share required for any match other than an excerpt."""
        return min(self.min_share, self.min_share_with_answer)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    rank: int = 120,
    block_chars: int = 1 << 19,
) -> DataFrame:
    """Return one row per matching document and benchmark item, with the strongest evidence.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. It is processed in blocks of
    about ``block_chars`` characters, each with its own ``rank``-dimensional latent space fitted on
    all documents. The evidence columns are ``kind`` (see :class:`MatchCriteria`), ``lcs_share``,
    ``cosine``, ``has_answer`` and the verified word range, ``start_word`` to ``end_word``.

    Documents and items with no words never match, and empty inputs produce no rows. Documents are
    searched in full regardless of length. Rows with null or duplicate ids are each reported,
    duplicate items are reported once, and ties go to the first location. Other columns are ignored.
    """
    spark = docs.sparkSession
    match_dfs = [spark.createDataFrame([], _MATCHES_SCHEMA)]
    for block in _iter_benchmark_blocks(benchmark, block_chars):
        if len(block.passages.terms):
            with scratch_scope(spark) as retain:
                corpus = materialize(_encode_terms(docs, block.vocabulary))
                n_terms = len(block.vocabulary) + 1
                space = fit_latent_space(corpus, block.passages.terms, n_terms, rank)
                match_dfs.append(
                    retain(_search(corpus, _Matcher(block, space, criteria)))
                )
    return reduce(DataFrame.union, match_dfs[1:] or match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving the rest unchanged."""
    return drop_flagged_docs(docs, find_contamination(docs, benchmark, criteria))


class _BenchmarkBlock:
    """A block of benchmark items, encoded as term ids in a block-local ``vocabulary``."""

    def __init__(self, table: pa.Table):
        texts, answers = (
            split_unicode_words(table[name].combine_chunks())
            for name in ("text", "answer")
        )
        self.ids = table["item_id"].to_pylist()
        self.vocabulary = pa.concat_arrays([texts.values, answers.values]).unique()
        terms = _lookup_term_ids(texts, self.vocabulary)
        self.texts = np.split(terms, texts.offsets[1:-1])
        self.answers = np.split(
            _lookup_term_ids(answers, self.vocabulary), answers.offsets[1:-1]
        )
        self.passages = split_passages(
            terms, texts.offsets, _ITEM_PASSAGE_WORDS, _STRIDE
        )


class _Matcher:
    """Retrieves and verifies candidates for one benchmark block in batches of the corpus."""

    def __init__(
        self, block: _BenchmarkBlock, space: LatentSpace, criteria: MatchCriteria
    ):
        self._items = block
        self._space = space
        self._criteria = criteria
        self._queries = space.fold_in(block.passages.terms)
        self._lengths = np.maximum(np.linalg.norm(self._queries, axis=1), 1e-9)
        self._runs = _build_ngram_index(block, criteria.excerpt_words)
        self._run_hashes = pa.array(list(self._runs), pa.uint64())

    def __call__(self, batch: pa.RecordBatch) -> dict:
        terms, offsets = from_binary(batch["terms"], TERM_TYPE)
        texts = np.split(terms, offsets[1:-1])
        matches = self._matches(texts, self._candidates(terms, offsets))
        matches |= self._matches(texts, self._quotations(terms, offsets, set(matches)))
        return {
            **get_key_arrays(batch, np.array([doc for doc, _ in matches], np.int64)),
            "item_id": [self._items.ids[item] for _, item in matches],
            **{
                name: [row[i] for _, row in matches.values()]
                for i, name in enumerate(_EVIDENCE_COLUMNS)
            },
        }

    def _matches(
        self, texts: list[np.ndarray], candidates: Iterator[tuple]
    ) -> dict[tuple, tuple]:
        """Return the score and evidence of the best match for each (document, item) pair."""
        best_matches = {}
        for (doc, item, _), (start, end, cosine) in self._regions(candidates).items():
            start = max(start, 0)
            end = min(end, len(texts[doc]))
            if match := self._check(item, texts[doc][start:end]):
                kind, share, has_answer = match
                score = MATCH_KINDS.index(kind), share, cosine
                if (doc, item) not in best_matches or score > best_matches[doc, item][
                    0
                ]:
                    best_matches[doc, item] = score, (
                        kind,
                        share,
                        cosine,
                        has_answer,
                        start,
                        end,
                    )
        return best_matches

    def _regions(self, candidates: Iterator[tuple]) -> dict[tuple, tuple]:
        """Return the word range and maximum cosine per (document, item, approximate item start)."""
        queries, regions = self._items.passages, {}
        for doc, passage_start, query, cosine in candidates:
            item = int(queries.text[query])
            query_start = int(queries.start[query])
            item_length = max(len(self._items.texts[item]), _ITEM_PASSAGE_WORDS)
            # Pad the range to cover the whole item, even if a paraphrase is 50% longer.
            start = passage_start - _ITEM_PASSAGE_WORDS - query_start * 3 // 2
            end = (
                start + PASSAGE_WORDS + _ITEM_PASSAGE_WORDS // 2 + item_length * 3 // 2
            )
            key = doc, item, (passage_start - query_start) // (item_length // 2)
            prev_start, prev_end, prev_cosine = regions.get(key, (start, end, cosine))
            regions[key] = (
                min(prev_start, start),
                max(prev_end, end),
                max(prev_cosine, cosine),
            )
        return regions

    def _candidates(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (document, start, query passage, cosine) for pairs meeting the retrieval threshold."""
        passages = split_passages(terms, offsets, PASSAGE_WORDS, _STRIDE)
        unit_queries = (self._queries / self._lengths[:, None]).T
        thresholds = (
            self._criteria.least_share - self._criteria.retrieval_margin
        ) * self._lengths
        chunk_size = max(_SCORES_PER_STEP // len(self._queries), 1)
        for chunk_start in range(0, len(passages.terms), chunk_size):
            vectors = self._space.fold_in(
                passages.terms[chunk_start : chunk_start + chunk_size]
            )
            # A copy of q within x has cosine |q| / |x|, so |x| cancels out of the comparison.
            projections = vectors @ unit_queries
            rows, queries = np.divmod(
                np.flatnonzero(projections >= thresholds), len(self._queries)
            )
            cosines = np.minimum(
                projections[rows, queries] / np.linalg.norm(vectors[rows], axis=1), 1
            )
            columns = (
                passages.text[chunk_start + rows],
                passages.start[chunk_start + rows],
                queries,
                cosines,
            )
            yield from zip(*(column.tolist() for column in columns))

    def _quotations(
        self, terms: np.ndarray, offsets: np.ndarray, matched: set
    ) -> Iterator[tuple]:
        """Yield candidates from exact n-gram hits, skipping (document, item) pairs already matched."""
        hashes, hash_offsets = ngram_hashes(
            terms, np.diff(offsets), self._criteria.excerpt_words
        )
        hits = np.flatnonzero(pc.is_in(pa.array(hashes), self._run_hashes))
        docs = np.searchsorted(hash_offsets, hits, "right") - 1
        seen = set()
        columns = docs, hits - hash_offsets[docs], hashes[hits]
        for doc, pos, ngram_hash in zip(*(column.tolist() for column in columns)):
            for item, query, query_offset in self._runs[ngram_hash]:
                start = max(pos - query_offset, 0)
                if (doc, item) not in matched and (doc, start, query) not in seen:
                    seen.add((doc, start, query))
                    passage = terms[offsets[doc] + start : offsets[doc + 1]][
                        :PASSAGE_WORDS
                    ]
                    vector = self._space.term_vectors[np.unique(passage)].sum(axis=0)
                    norm_product = (
                        max(np.linalg.norm(vector), 1e-9) * self._lengths[query]
                    )
                    yield doc, start, query, min(
                        float(vector @ self._queries[query] / norm_product), 1.0
                    )

    def _check(self, item: int, region: np.ndarray) -> tuple[str, float, bool] | None:
        """Return (match kind, LCS share, has_answer), or None if the region does not match."""
        criteria = self._criteria
        text = self._items.texts[item]
        answer = self._items.answers[item]
        weights = self._space.idf[text] / self._space.idf[text].sum()
        in_region = np.zeros(len(self._space.idf), bool)
        in_region[region] = True
        is_present = in_region[text]
        may_have_excerpt = b"\1" * criteria.excerpt_words in is_present.tobytes()
        if weights @ is_present < criteria.least_share and not may_have_excerpt:
            return None
        answer = answer if len(answer) else text[-criteria.answer_words :]
        has_answer = _contains_sequence(region, answer)
        if _contains_sequence(region, text):
            return "verbatim", 1.0, has_answer
        if len(text) < criteria.min_words:
            return None
        share = lcs_length(text, region) / len(text)
        effective_share = min(share, lcs_length(text, region, weights))
        if effective_share >= criteria.min_share:
            return "paraphrase", share, has_answer
        if has_answer and effective_share >= criteria.min_share_with_answer:
            return "answer", share, has_answer
        if may_have_excerpt and self._quotes(text, region, weights):
            return "excerpt", share, has_answer
        return None

    def _quotes(
        self, text: np.ndarray, region: np.ndarray, weights: np.ndarray
    ) -> bool:
        """Check for a shared n-gram whose IDF weight or length rules out a chance overlap."""
        criteria = self._criteria
        n = self._criteria.excerpt_words
        threshold = criteria.min_excerpt_weight * weights.mean()
        if any(
            weights[pos : pos + n].mean() >= threshold
            for pos in _find_shared_ngrams(text, region, n)
        ):
            return True
        return bool(
            _find_shared_ngrams(text, region, max(n, criteria.long_excerpt_words))
        )


def _build_ngram_index(
    block: _BenchmarkBlock, n: int
) -> dict[int, list[tuple[int, int, int]]]:
    """Build an inverted index from n-gram hash to (item, passage, offset within the passage)."""
    passage_offsets = lengths_to_offsets(
        np.bincount(block.passages.text, minlength=len(block.texts))
    ).tolist()
    starts = block.passages.start.tolist()
    index = defaultdict(list)
    for item, text in enumerate(block.texts):
        for pos, ngram_hash in enumerate(
            ngram_hashes(text, np.array([len(text)]), n)[0].tolist()
        ):
            query = min(
                passage_offsets[item] + pos // _STRIDE, passage_offsets[item + 1] - 1
            )
            index[ngram_hash].append((item, query, pos - starts[query]))
    return dict(index)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[_BenchmarkBlock]:
    answer = clean_text("answer") if "answer" in benchmark.columns else F.lit("")
    item_id = F.col("item_id").cast("bigint")
    items = benchmark.select(
        item_id, clean_text().alias("text"), answer.alias("answer")
    ).distinct()
    total_chars = (
        items.agg(F.sum(F.length("text") + F.length("answer") + 1)).first()[0] or 0
    )
    n_blocks = math.ceil(total_chars / block_chars)
    for block_id in range(n_blocks):
        table = items.filter(
            F.pmod(F.xxhash64(*items.columns), n_blocks) == block_id
        ).toArrow()
        if len(table):
            yield _BenchmarkBlock(
                table.sort_by([(name, "ascending") for name in items.columns])
            )


def _encode_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        words = split_unicode_words(batch["text"])
        terms = to_binary(_lookup_term_ids(words, vocabulary), words.offsets)
        return {**get_key_arrays(batch), "terms": terms}

    return map_slices(select_texts(docs), encode_batch, f"{KEY_SCHEMA}, terms binary")


def _search(corpus: DataFrame, matcher: _Matcher) -> DataFrame:
    broadcast_matcher = WorkerCachedBroadcast(corpus.sparkSession, matcher)
    return map_slices(
        corpus,
        lambda batch: broadcast_matcher.get()(batch),
        _MATCHES_SCHEMA,
        sized_by="terms",
    )


def _lookup_term_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return (pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1).astype(
        TERM_TYPE
    )


def _contains_sequence(terms: np.ndarray, pattern: np.ndarray) -> bool:
    data = terms.tobytes()
    pattern_bytes = pattern.tobytes()
    pos = data.find(pattern_bytes)
    while pos > 0 and pos % terms.itemsize:
        pos = data.find(pattern_bytes, pos + 1)
    return pos >= 0


def _find_shared_ngrams(
    item_terms: np.ndarray, region: np.ndarray, n: int
) -> list[int]:
    """Return the start positions of the n-grams in ``item_terms`` that also occur in ``region``."""

    def iter_ngrams(terms: np.ndarray) -> Iterator[bytes]:
        data, size = terms.tobytes(), n * terms.itemsize
        return (
            data[pos : pos + size]
            for pos in range(0, len(data) - size + 1, terms.itemsize)
        )

    region_ngrams = set(iter_ngrams(region))
    return [
        pos
        for pos, ngram in enumerate(iter_ngrams(item_terms))
        if ngram in region_ngrams
    ]
