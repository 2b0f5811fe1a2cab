"""License detection by matching texts against templates with diagonal voting.

Each word trigram of each text is hashed and joined to its positions in the templates. A hit votes
for a diagonal: its position in the text minus its position in the template, which is the offset at
which the template would start. An exact copy puts all votes on one diagonal, and each inserted or
deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged,
and candidate spans with enough votes are verified against the actual words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_narrow_table,
    get_key_arrays,
    clean_text,
    select_texts,
    join_findings,
)
from dialbook.llm.license_templates import TEMPLATES, Template
from dialbook.llm.ragged import row_indices, concat_ranges
from dialbook.llm.tasks import map_slices
from dialbook.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    lcs_length,
    ngram_hashes,
    split_words,
)
from dialbook.scratch import materialize

NGRAM_WORDS = 3

_SCAN_SCHEMA = """
    doc_id bigint, n_words bigint,
    matches array<struct<start: bigint, end: bigint, template: int, label: string, score: double>>
"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``matches``, sorted by position.

    Texts are split on non-alphanumeric ASCII characters, and A to Z are lowercased. A match has a
    ``start`` and an exclusive ``end`` as zero-based word offsets, its ``template`` index, its
    ``label``, and a ``score``: the fraction of the template's words found in order in that span.
    Every occurrence is reported, including overlapping and tied matches.

    A null or empty text has no words and no matches. Texts are never truncated. Rows with null or
    duplicate ids each get a result, empty input returns no rows, and other columns are ignored.
    """
    template_words = _words(
        pa.array([template.text for template in templates], pa.string())
    )
    if not templates or template_words.counts.min() < NGRAM_WORDS:
        raise ValueError(f"give templates of {NGRAM_WORDS} words or more")
    words_by_template = np.split(
        template_words.values.to_numpy(zero_copy_only=False),
        template_words.offsets[1:-1],
    )

    def verify_spans(batch: pa.RecordBatch) -> dict:
        words, matches = _words(batch["text"]), []
        for offset, n_words, spans in zip(
            words.offsets, words.counts, batch["spans"].to_pylist()
        ):
            matches.append([])
            for span in spans or ():
                template = templates[span["template"]]
                expected = words_by_template[span["template"]]
                end = min(span["end"], n_words)
                span_words = words.values[offset + span["start"] : offset + end]
                n_matched = lcs_length(
                    expected, span_words.to_numpy(zero_copy_only=False)
                )
                if (score := n_matched / len(expected)) >= template.min_share:
                    matches[-1].append(
                        span | {"end": end, "label": template.label, "score": score}
                    )
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}

    ngram_index = docs.sparkSession.createDataFrame(
        _template_ngrams(template_words, templates)
    )
    candidates = materialize(
        _find_candidate_spans(
            join_narrow_table(_text_ngrams(docs), ngram_index, ["gram"], "inner")
        )
    )
    texts = join_findings(docs.select("doc_id", "text"), candidates).select(
        "key.doc_id", clean_text("doc.text").alias("text"), "spans"
    )
    return map_slices(texts, verify_spans, _SCAN_SCHEMA)


def _words(texts: pa.Array) -> Words:
    return split_words(texts, NOT_ALPHANUMERIC)


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = ngram_hashes(words.hashes(), words.counts, NGRAM_WORDS)
    return hashes.view(np.int64), offsets


def _text_ngrams(docs: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = _hash_ngrams(_words(batch["text"]))
        return {
            **get_key_arrays(batch),
            "grams": pa.ListArray.from_arrays(offsets, hashes),
        }

    ngram_lists = map_slices(
        select_texts(docs), hash_batch, f"{KEY_SCHEMA}, grams array<bigint>"
    )
    return ngram_lists.select(*KEY, F.posexplode("grams").alias("place", "gram"))


def _template_ngrams(template_words: Words, templates: Sequence[Template]) -> pa.Table:
    """Return a row per template n-gram, with the template's word count and allowed mismatches."""
    hashes, offsets = _hash_ngrams(template_words)
    template_ids = row_indices(np.diff(offsets))
    thresholds = np.array([template.min_share for template in templates])
    max_mismatches = template_words.counts - np.ceil(
        thresholds * template_words.counts - 1e-9
    ).astype(np.int64)
    return pa.table(
        {
            "gram": hashes,
            "template": template_ids.astype(np.int32),
            "template_place": concat_ranges(0, np.diff(offsets)),
            "size": template_words.counts[template_ids],
            "slack": max_mismatches[template_ids],
        }
    )


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return each document's ``spans`` that have enough hits on nearby diagonals."""
    group_cols = [*KEY, "template", "size", "slack"]
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    has_gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "slack"
    )
    # A missing or changed word breaks every n-gram that contains it.
    min_votes = F.col("size") - (NGRAM_WORDS - 1) - NGRAM_WORDS * F.col("slack")
    span = F.struct(
        F.greatest("first", F.lit(0)).alias("start"),
        (F.col("last") + F.col("size")).alias("end"),
        "template",
    )
    return (
        hits.groupBy(
            *group_cols, (F.col("place") - F.col("template_place")).alias("diagonal")
        )
        .agg(F.size(F.collect_set("template_place")).alias("votes"))
        .withColumn("stripe", F.count_if(has_gap).over(diagonal_window))
        .groupBy(*group_cols, "stripe")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("first"),
            F.max("diagonal").alias("last"),
        )
        .filter(F.col("votes") >= min_votes)
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
