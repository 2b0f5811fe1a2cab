import zlib

import numpy as np
import pyarrow as pa
import pytest

from dialbook.llm import jobs
from dialbook.llm.language import (
    drop_unknown_languages,
    identify_languages,
    fit_language_filters,
)
from tests.helpers import to_multiset, records, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    write_source_table,
)

_ALPHABETS = [
    "abcd",
    "cdef",
    "efgh",
    "ghij",
    "ijkl",
    "klmn",
    "mnop",
    "opqr",
    "αβγδ",
    "日本語文",
]
_LANGUAGES = {
    f"l{n}": TextGenerator(n, letters, 500) for n, letters in enumerate(_ALPHABETS)
}


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_accuracy_on_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    predictions = records(jobs.predicted_languages(spark, sample))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        r["held_out"] == _is_held_out(r["doc_id"]) and 0 <= r["score"] <= 1
        for r in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, "zzz zzz", "secret") if _is_held_out(n) else (n, "abc abc", "open")
        for n in range(20)
    ]
    predictions = records(
        jobs.predicted_languages(
            spark, write_source_table(create_documents_df(spark, rows), tmp_path)
        )
    )
    assert {row["lang_pred"] for row in predictions} == {"open"}


def test_handles_more_than_eight_languages_and_edge_cases(spark):
    train_rows = [
        (0, text_gen.text(400), lang) for lang, text_gen in _LANGUAGES.items()
    ]
    train_rows += [
        (1, _LANGUAGES["l3"].text(900), "l3"),
        (2, None, "l1"),
        (3, "unlabelled", None),
    ]
    filters = fit_language_filters(
        create_documents_df(spark, [*train_rows, (4, "123", "digits")])
    )
    assert set(filters.languages) == set(_LANGUAGES)

    known_rows = [
        (n, text_gen.text(30).upper(), lang)
        for n, (lang, text_gen) in enumerate(_LANGUAGES.items())
    ]
    known_rows += [(None, _LANGUAGES["l8"].text(200_000), "l8"), known_rows[0]]
    non_alpha_rows = [
        (20, None, "und"),
        (21, "", "und"),
        (22, "12 ½ ́ \U0001f600!", "und"),
    ]
    unknown_rows = [(30, "совсем другой язык", "l3")]
    docs_df = create_documents_df(spark, known_rows + non_alpha_rows + unknown_rows)
    predictions_df = identify_languages(docs_df, filters)
    expected = [
        (doc_id, lang) for doc_id, _, lang in known_rows + non_alpha_rows + unknown_rows
    ]
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        expected
    )
    assert to_multiset(
        predictions_df.filter("doc_id >= 20").select("score")
    ) == to_multiset([(0.0,)] * 4)
    assert to_multiset(drop_unknown_languages(docs_df, filters)) == to_multiset(
        create_documents_df(spark, known_rows)
    )


def test_scores_are_corrected_for_false_positives(spark):
    filters = fit_language_filters(
        create_documents_df(
            spark, [(0, TextGenerator(vocabulary=7000).text(20_000), "x")]
        )
    )
    unknown_text = " ".join(
        set(TextGenerator(1, "абвгдежзийклмнопрстуф", 20_000).words(100_000))
    )
    assert filters.false_positive_rates[0] > 0.005
    assert (
        filters.shares(pa.array([unknown_text]))[0, 0]
        < filters.false_positive_rates[0] / 2
    )


@pytest.mark.parametrize("count", [100, 2500])
def test_large_alphabet_documents_are_retained_at_any_corpus_size(spark, count):
    # Synthetic text over a 3,500-character alphabet. The larger corpus has millions of n-grams.
    weights = 1 / np.arange(1, 3501)
    char_indices = np.random.default_rng(0).choice(
        3500, (count + 50, 500), p=weights / weights.sum()
    )
    texts = ["".join(map(chr, 0x4E00 + row)) for row in char_indices]
    docs_df = create_documents_df(
        spark, [(n, text, "zh" if n < count else None) for n, text in enumerate(texts)]
    )
    filters = fit_language_filters(docs_df)
    assert drop_unknown_languages(docs_df, filters).count() == len(texts)
    assert filters.shares(pa.array(texts[:count])).min() == 1


def test_drops_gibberish_in_known_alphabet(spark):
    filters = fit_language_filters(
        create_documents_df(spark, [(0, TextGenerator(vocabulary=300).text(5000), "x")])
    )
    docs_df = create_documents_df(
        spark,
        [(1, TextGenerator(vocabulary=300).text(50)), (2, TextGenerator(1).text(200))],
    )
    assert to_multiset(
        drop_unknown_languages(docs_df, filters).select("doc_id")
    ) == to_multiset([(1,)])


def test_join_fallback_matches_broadcast_filters(spark, without_broadcasts):
    text_gens = [TextGenerator(n, _ALPHABETS[n % 10], 50) for n in range(66)]
    train_df = create_documents_df(
        spark, [(n, text_gen.text(60), f"l{n}") for n, text_gen in enumerate(text_gens)]
    )
    rows = [(n or None, text_gen.text(20)) for n, text_gen in enumerate(text_gens)]
    docs_df = create_documents_df(
        spark,
        [*rows, *rows[:2], *enumerate(EDGE_CASE_TEXTS), (1, "совсем другой язык")],
    )
    join_filters = fit_language_filters(train_df, broadcast_bytes=0)
    broadcast_filters = fit_language_filters(train_df)
    assert not join_filters.slices.isEmpty()
    assert to_multiset(identify_languages(docs_df, join_filters)) == to_multiset(
        identify_languages(docs_df, broadcast_filters)
    )


def test_empty_training_set(spark):
    filters = fit_language_filters(create_documents_df(spark, []))
    docs_df = create_documents_df(spark, [(1, "words"), (2, "123"), (3, None)])
    assert identify_languages(create_documents_df(spark, []), filters).isEmpty()
    assert {
        row["lang_pred"] for row in records(identify_languages(docs_df, filters))
    } == {"und"}
    assert to_multiset(
        drop_unknown_languages(docs_df, filters).select("doc_id")
    ) == to_multiset([(1,)])
