"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same size and hash functions
and are stored transposed, one bit per language in each slot, so a few probes return a bitmask of
all languages that contain an n-gram. A text's hits are counted per language and corrected for each
filter's false positive rate, and the highest-scoring language is predicted. Filters too large to
broadcast are stored in a table and joined to the texts' n-grams, which gives the same results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import (
    KEY,
    KEY_SCHEMA,
    get_key_arrays,
    select_texts,
    join_findings,
    drop_flagged_docs,
)
from dialbook.llm.ragged import from_binary, lengths_to_offsets, concat_ranges, row_sums
from dialbook.llm.tasks import WorkerCachedBroadcast, map_slices
from dialbook.llm.words import ngram_hashes, split_unicode_words
from dialbook.operators.joins import skew_safe_join
from dialbook.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_SIZES = (3, 4)

# In scripts with hundreds or thousands of characters, most longer n-grams of a new text are unseen,
# so short ones identify the language. In a small alphabet they would match any random letters.
_SHORT_NGRAM_SIZES = (1, 2)
_LARGE_SCRIPTS = r"[^\x{0}-\x{10FF}\p{Latin}\p{Greek}\p{Cyrillic}\p{Arabic}\p{Hebrew}]"

_NUM_HASHES = 3
_BITS_PER_NGRAM = 8
_LOW_32_BITS = 0xFFFFFFFF


@dataclass(frozen=True)
class LanguageFilters:
    """In-memory filters. ``masks[byte, slot]`` packs eight ``languages``, most common first."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate, per language and text, the fraction of the text's n-grams in that language."""
        words = split_unicode_words(texts, digits=False)
        encoded = words.values.dictionary_encode()
        ngram_counts = np.zeros(len(encoded.dictionary), np.int64)
        word_hits = np.zeros((len(self.languages), len(ngram_counts)), np.int32)
        for hashes, offsets in _hash_char_ngrams(encoded.dictionary):
            ngram_counts += np.diff(offsets)
            for language_idx, is_member in enumerate(self._memberships(hashes)):
                word_hits[language_idx] += row_sums(is_member, offsets, np.int32)
        word_ids = encoded.indices.to_numpy()
        text_hits = np.array(
            [row_sums(hits[word_ids], words.offsets) for hits in word_hits]
        )
        hit_rates = text_hits / np.maximum(
            row_sums(ngram_counts[word_ids], words.offsets), 1
        )
        # Correct for false positives: a true hit rate s is observed as s + (1 - s) * fp_rate.
        fp_rates = self.false_positive_rates[:, None]
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)

    def _memberships(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a 0/1 array per language that marks the n-grams found in its filter."""
        base = (hashes & _LOW_32_BITS).view(np.int64)
        step = (hashes >> 32).view(np.int64)
        slots = [
            (base + probe * step) & (self.masks.shape[1] - 1)
            for probe in range(_NUM_HASHES)
        ]
        for byte, table in enumerate(self.masks):
            masks = np.bitwise_and.reduce([table[slot] for slot in slots])
            for bit in range(min(8, len(self.languages) - 8 * byte)):
                yield (masks >> bit) & 1


@dataclass(frozen=True)
class StoredFilters:
    """Table-backed filters. ``slices`` has a row per used ``slot`` and a mask per 64 languages."""

    languages: tuple[str, ...]
    slices: DataFrame
    size: int
    false_positive_rates: np.ndarray


Filters = LanguageFilters | StoredFilters


def fit_language_filters(
    docs: DataFrame, *, dominance: float = 8.0, broadcast_bytes: int = 32 << 20
) -> Filters:
    """Build the filters from the ``text`` of all documents whose ``lang`` is not null.

    A language's filter includes all its n-grams, however rare, except those over ``dominance``
    times as frequent in another language, as happens with quotations and mislabelled documents.
    The filters are sized from the number of distinct n-grams, and are stored in a scratch table if
    they exceed ``broadcast_bytes``. Raises ``ValueError`` for over :data:`MAX_LANGUAGES` labels.
    """
    labelled = select_texts(
        docs.filter(F.isnotnull("lang")), F.col("lang").cast("string")
    )
    partial_counts = map_slices(
        labelled, _count_ngrams, "lang string, gram bigint, uses bigint"
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        counts = materialize(
            partial_counts.groupBy("gram", "lang").agg(F.sum("uses").alias("uses"))
        )
        totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        totals = dict(
            totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has over {MAX_LANGUAGES} distinct values")
        if not totals:
            return LanguageFilters((), np.zeros((0, 0), np.uint8), np.zeros(0))
        language_idx = F.array_position(F.lit(list(totals)), F.col("lang")) - 1
        frequency = (
            F.col("uses") / F.lit(list(totals.values()))[F.col("language").cast("int")]
        )
        language_ngrams = (
            counts.withColumn("language", language_idx)
            .withColumn("share", frequency)
            .withColumn("top", F.max("share").over(Window.partitionBy("gram")))
            .filter(F.col("share") * dominance >= F.col("top"))
        )
        language_ngrams = materialize(language_ngrams.select("language", "gram"))
        max_ngrams = (
            language_ngrams.groupBy("language").count().agg(F.max("count")).first()[0]
            or 1
        )
        num_slots = 1 << max((max_ngrams * _BITS_PER_NGRAM - 1).bit_length(), 16)
        if num_slots * -(-len(totals) // 8) > broadcast_bytes:
            return _build_stored_filters(
                tuple(totals), language_ngrams, num_slots, materialize_result
            )
        return _build_filters(tuple(totals), language_ngrams, num_slots)


def identify_languages(docs: DataFrame, filters: Filters) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang_pred`` and ``score`` per row, using only its text.

    The score, from 0 to 1, is the fraction of the whole text's n-grams found in the language. Ties
    go to the language with more training text. A text that is null or has no letters is ``und``
    with score 0, as is every text if the filters have no languages. Rows with null or duplicate ids
    each get a result, empty input returns no rows, and other columns are ignored.
    """
    if isinstance(filters, StoredFilters):
        return _identify_by_join(docs, filters)
    broadcast_filters = WorkerCachedBroadcast(docs.sparkSession, filters)

    def identify_batch(batch: pa.RecordBatch) -> dict:
        model = broadcast_filters.get()
        scores = (
            model.shares(batch["text"])
            if model.languages
            else np.zeros((1, len(batch)))
        )
        best_language = pa.array(model.languages or [UNDETERMINED]).take(
            scores.argmax(axis=0)
        )
        has_letter = pc.match_substring_regex(batch["text"], r"\pL")
        return {
            **get_key_arrays(batch),
            "lang_pred": pc.if_else(has_letter, best_language, UNDETERMINED),
            "score": pc.if_else(has_letter, scores.max(axis=0), 0.0),
        }

    return map_slices(
        select_texts(docs),
        identify_batch,
        f"{KEY_SCHEMA}, lang_pred string, score double",
    )


def drop_unknown_languages(
    docs: DataFrame, filters: Filters, min_score: float = 0.2
) -> DataFrame:
    """Return, unchanged, the documents that have a letter and reach ``min_score`` in any language.

    If the filters have no languages, only texts without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_unknown = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    predictions = identify_languages(docs, filters)
    return drop_flagged_docs(
        docs, materialize(predictions.filter(is_unknown).select(*KEY))
    )


def _hash_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and offsets per n-gram size. Words are space-padded for the longer sizes."""
    code_points = np.frombuffer(
        from_binary(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
    padded_offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(padded_offsets[-1], ord(" "), np.uint32)
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = code_points
    yield from (ngram_hashes(padded, lengths + 2, size) for size in _NGRAM_SIZES)
    is_large_script = np.asarray(
        pc.match_substring_regex(words.view(pa.large_string()), _LARGE_SCRIPTS)
    )
    if is_large_script.any():
        large_script_chars = code_points[np.repeat(is_large_script, lengths)]
        yield from (
            ngram_hashes(large_script_chars, lengths * is_large_script, size)
            for size in _SHORT_NGRAM_SIZES
        )


def _count_ngrams(batch: pa.RecordBatch) -> dict:
    """Count n-grams per language in a batch, tokenizing each distinct word once per language."""
    languages, ngrams, counts = [], [], []
    for language in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        words, word_counts = (
            split_unicode_words(texts, digits=False).values.value_counts().flatten()
        )
        for hashes, offsets in _hash_char_ngrams(words):
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            weights = np.repeat(word_counts.to_numpy(), np.diff(offsets))
            languages.append(pa.repeat(language, len(encoded.dictionary)))
            ngrams.append(encoded.dictionary)
            counts.append(
                np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
            )
    return {
        "lang": pa.concat_arrays(languages),
        "gram": pa.concat_arrays(ngrams),
        "uses": np.concatenate(counts),
    }


def _explode_slots(num_slots: int) -> Column:
    """Explode ``gram`` into a row per probed ``slot``. Above 2**32 slots, the full hash is used."""
    rotated = F.shiftrightunsigned("gram", 32).bitwiseOR(F.shiftleft("gram", 32))
    base = F.col("gram").bitwiseAND(num_slots - 1)
    step = rotated.bitwiseAND(num_slots - 1)
    slots = F.array(
        *((base + probe * step) % num_slots for probe in range(_NUM_HASHES))
    )
    return F.explode(slots).alias("slot")


def _build_filters(
    languages: tuple[str, ...], language_ngrams: DataFrame, num_slots: int
) -> LanguageFilters:
    """Set the filter bits in Spark, 64 slots per row, then collect and transpose the filters."""
    rows = (
        language_ngrams.select("language", _explode_slots(num_slots))
        .groupBy("language", F.expr("slot DIV 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    bitsets = np.zeros((len(languages), num_slots // 64), "<i8")
    bitsets[rows["language"].to_numpy(), rows["word"].to_numpy()] = rows[
        "bits"
    ].to_numpy()
    masks = np.zeros((-(-len(languages) // 8), num_slots), np.uint8)
    fill_ratios = []
    for language_idx, bitset in enumerate(bitsets):
        bits = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[language_idx // 8] |= bits << (language_idx % 8)
        fill_ratios.append(bits.mean())
    return LanguageFilters(languages, masks, np.array(fill_ratios) ** _NUM_HASHES)


def _build_stored_filters(
    languages: tuple[str, ...],
    language_ngrams: DataFrame,
    num_slots: int,
    materialize_result: Callable[[DataFrame], DataFrame],
) -> StoredFilters:
    """Set the same bits as :func:`_build_filters`, but collect only each language's bit count."""
    bit = F.expr("shiftleft(1L, int(language % 64))")
    masks = [
        F.bit_or(F.when(F.expr("language DIV 64") == mask_idx, bit).otherwise(0)).alias(
            f"mask_{mask_idx}"
        )
        for mask_idx in range(-(-len(languages) // 64))
    ]
    slices = materialize_result(
        language_ngrams.select("language", _explode_slots(num_slots))
        .groupBy("slot")
        .agg(*masks)
    )
    bit_counts = slices.agg(
        *(F.sum(_language_bit(idx)) for idx in range(len(languages)))
    ).first()
    return StoredFilters(
        languages, slices, num_slots, (np.array(bit_counts) / num_slots) ** _NUM_HASHES
    )


def _language_bit(language_idx: int) -> Column:
    return F.getbit(f"mask_{language_idx // 64}", F.lit(language_idx % 64))


def _extract_text_ngrams(batch: pa.RecordBatch) -> dict:
    """Return the n-gram hashes of each text that contains a letter, as one list per n-gram size."""
    batch = batch.filter(pc.match_substring_regex(batch["text"], r"\pL"))
    words = split_unicode_words(batch["text"], digits=False)
    ngram_lists = [
        pa.ListArray.from_arrays(offsets[words.offsets], hashes.view(np.int64))
        for hashes, offsets in _hash_char_ngrams(words.values)
    ]
    row_ids = np.tile(np.arange(len(batch)), len(ngram_lists))
    return {**get_key_arrays(batch, row_ids), "grams": pa.concat_arrays(ngram_lists)}


def _identify_by_join(docs: DataFrame, filters: StoredFilters) -> DataFrame:
    """Probe the filter table once per distinct n-gram and count hits per text, using shuffles."""
    masks = [
        F.bit_and(F.zeroifnull(name)).alias(name) for name in filters.slices.columns[1:]
    ]
    language_scores = []
    for language_idx, fp_rate in enumerate(filters.false_positive_rates.tolist()):
        hit_rate = F.sum(
            F.col("uses") * F.zeroifnull(_language_bit(language_idx))
        ) / F.sum("uses")
        language_scores.append(
            F.greatest((hit_rate - fp_rate) / (1 - fp_rate), F.lit(0.0))
        )
    best_score = F.array_max("shares")
    best_position = F.array_position("shares", best_score).cast("int")
    best_language = F.element_at(F.lit(list(filters.languages)), best_position)
    ngram_lists = map_slices(
        select_texts(docs), _extract_text_ngrams, f"{KEY_SCHEMA}, grams array<bigint>"
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        ngrams = ngram_lists.select(*KEY, F.explode("grams").alias("gram"))
        ngrams = materialize(
            ngrams.groupBy(*KEY, "gram").agg(F.count("*").alias("uses"))
        )
        probes = (
            ngrams.select("gram")
            .distinct()
            .select("gram", _explode_slots(filters.size))
        )
        ngram_masks = materialize(
            probes.join(filters.slices, "slot", "left").groupBy("gram").agg(*masks)
        )
        predictions = materialize_result(
            skew_safe_join(ngrams, ngram_masks, ["gram"], "inner")
            .groupBy(*KEY)
            .agg(F.array(*language_scores).alias("shares"))
            .select(*KEY, best_language.alias("lang_pred"), best_score.alias("score"))
        )
    joined = join_findings(docs, predictions).select("key.*", "lang_pred", "score")
    return joined.fillna({"lang_pred": UNDETERMINED, "score": 0.0})
