import numpy as np
import pyarrow as pa

from dialbook.llm import jobs
from dialbook.llm.decontamination import drop_contaminated, find_contamination
from dialbook.llm.latent import fit_latent_space
from tests.helpers import to_multiset, create_df, records, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_documents_df

_ITEMS_SCHEMA = "item_id bigint, text string, answer string, kind string"

# Number of padding words before an excerpt, covering every offset within one passage stride.
_PREFIX_LENGTHS = range(16, 32)


def test_sample_leaks_match_substring_search(spark, sample):
    items = read_table_rows(sample, "benchmark")
    expected = [
        (doc["doc_id"], item["item_id"])
        for doc in read_table_rows(sample, "documents")
        for item in items
        if item["text"].upper() in doc["text"].upper()
    ]
    assert expected
    assert to_multiset(
        jobs.benchmark_leaks(spark, sample).select("doc_id", "item_id")
    ) == to_multiset(expected)


def test_detects_paraphrases_at_any_offset(spark):
    text_gen = TextGenerator()
    items = [(n, text_gen.text(16 + n % 45)) for n in range(200)]
    rows = [
        (
            n,
            f"{text_gen.text(n)} {text_gen.reworded(text, len(text.split()) // 6)} {text_gen.text(n % 50)}",
        )
        for n, text in items
    ]
    clean_rows = [(1000 + n, text_gen.text(300)) for n in range(300)]
    matches_df = find_contamination(
        create_documents_df(spark, rows + clean_rows),
        create_df(spark, _ITEMS_SCHEMA, items),
    )
    pairs = [(row["doc_id"], row["item_id"]) for row in records(matches_df)]
    assert all(doc_id == item_id for doc_id, item_id in pairs)
    assert len(pairs) >= 198


def test_classifies_match_kinds_across_blocks_and_edge_cases(spark):
    text_gen = TextGenerator()
    rare_texts = [
        " ".join(f"w{item}x{word}" for word in range(40)) for item in range(5)
    ]
    words = [text.split() for text in rare_texts]
    half_replaced = [
        " ".join(w if n % 2 else "other" for n, w in enumerate(item_words))
        for item_words in words
    ]
    items = [
        (0, rare_texts[0]),
        (0, rare_texts[0]),
        (1, rare_texts[1]),
        (2, rare_texts[2], "Forty-two!"),
        (4, rare_texts[4]),
    ]
    items += [
        (3, f"{rare_texts[3]} {text_gen.text(200)}"),
        (None, "tiny odd item"),
        (8, None),
        (9, "?!"),
    ]
    leaks = {
        (0, f"{text_gen.text(100_000)} “{rare_texts[0].upper().replace(' ', ', ')}”"): (
            0,
            "verbatim",
        ),
        (1, text_gen.reworded(rare_texts[1], 10)): (1, "paraphrase"),
        (2, f"{half_replaced[2]} so it is forty two"): (2, "answer"),
        (3, f"{text_gen.text(50)} {rare_texts[3]} {text_gen.text(50)}"): (3, "excerpt"),
        (None, f"{text_gen.text(50)} Tiny odd item {text_gen.text(50)}"): (
            None,
            "verbatim",
        ),
    }
    clean_rows = [
        (10, half_replaced[2]),
        (11, " ".join(reversed(words[4]))),
        (12, "tiny and odd item"),
    ]
    clean_rows += [(1, "shares its id with a leak"), *enumerate(EDGE_CASE_TEXTS, 20)]
    docs_df = create_documents_df(spark, [*leaks, *leaks, *clean_rows])
    benchmark_df = create_df(spark, _ITEMS_SCHEMA, items)
    matches_df = find_contamination(docs_df, benchmark_df, block_chars=1500)
    expected = [(row[0], *match) for row, match in leaks.items()] * 2
    assert to_multiset(matches_df.select("doc_id", "item_id", "kind")) == to_multiset(
        expected
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        create_documents_df(spark, clean_rows)
    )


def test_detects_leak_repeated_in_one_third_of_corpus(spark):
    text_gen = TextGenerator()
    items = [(n, text_gen.text(20)) for n in range(200)]
    leak = f"{text_gen.text(5)} {text_gen.reworded(items[0][1], 2)} {text_gen.text(5)}"
    docs_df = create_documents_df(
        spark, [(n, text_gen.text(30) if n % 3 else leak) for n in range(900)]
    )
    matches_df = find_contamination(docs_df, create_df(spark, _ITEMS_SCHEMA, items))
    assert to_multiset(matches_df.select("doc_id", "item_id")) == to_multiset(
        (n, 0) for n in range(0, 900, 3)
    )


def test_detects_excerpts_and_half_items_at_every_alignment(spark):
    text_gen = TextGenerator()
    items = [text_gen.words(45) for _ in range(200)]
    cases = [
        (size, start, prefix_len)
        for size in (13, 19, 22)
        for start in range(46 - size)
        for prefix_len in _PREFIX_LENGTHS
    ]
    rows = [
        (
            n,
            f"{'pad0 ' * prefix_len} {' '.join(items[n % 200][start : start + size])} pad0 {text_gen.text(40)}",
        )
        for n, (size, start, prefix_len) in enumerate(cases)
    ]
    clean_rows = [(-n, text_gen.text(100)) for n in range(1, 300)]
    benchmark_df = create_df(
        spark, _ITEMS_SCHEMA, [(n, " ".join(words)) for n, words in enumerate(items)]
    )
    matches_df = find_contamination(
        create_documents_df(spark, rows + clean_rows), benchmark_df
    )
    assert matches_df.count() == len(rows)
    assert to_multiset(matches_df.select("doc_id", "item_id")) == to_multiset(
        (n, n % 200) for n, _ in rows
    )


def test_boilerplate_is_not_flagged_as_excerpt(spark):
    boilerplate = " ".join(f"stock{n}" for n in range(14))
    rare_words = [f"rare{n}" for n in range(40)]
    rows = [
        (0, " ".join(rare_words[5:18])),
        *((n, f"{boilerplate} other") for n in range(1, 200)),
    ]
    benchmark_df = create_df(
        spark, _ITEMS_SCHEMA, [(1, f"{boilerplate} {' '.join(rare_words)}")]
    )
    matches_df = find_contamination(create_documents_df(spark, rows), benchmark_df)
    assert to_multiset(matches_df.select("doc_id", "kind")) == to_multiset(
        [(0, "excerpt")]
    )


def test_long_item_is_compared_without_truncation(spark):
    text_gen = TextGenerator()
    item = text_gen.text(5000)
    docs_df = create_documents_df(
        spark, [(1, f"{text_gen.text(500)} {text_gen.reworded(item, 500)}")]
    )
    (match,) = records(
        find_contamination(docs_df, create_df(spark, _ITEMS_SCHEMA, [(7, item)]))
    )
    assert match["kind"] == "paraphrase" and 0.9 <= match["lcs_share"] < 0.91


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "some text")])
    benchmark_df = create_df(spark, _ITEMS_SCHEMA, [(1, "some text")])
    assert find_contamination(create_documents_df(spark, []), benchmark_df).isEmpty()
    assert to_multiset(
        drop_contaminated(docs_df, create_df(spark, _ITEMS_SCHEMA, []))
    ) == to_multiset(docs_df)


def test_randomised_svd_recovers_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    topics = np.arange(1, 61).reshape(3, 20)
    rows = np.array(
        [rng.choice(topics[n % 3], 16, replace=False) for n in range(300)], "<u4"
    )
    corpus_df = spark.createDataFrame(
        pa.table({"terms": [row.tobytes() for row in rows[:150]]})
    )
    space = fit_latent_space(
        corpus_df.repartition(3), rows[150:], n_terms=61, rank=3, iterations=2
    )
    matrix = np.zeros((300, 61))
    np.put_along_axis(matrix, rows.astype(int), space.idf[rows], axis=1)
    _, _, vt = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    basis = space.term_vectors[1:] / space.idf[1:, None]
    assert np.allclose(
        np.linalg.svd(vt[:3, 1:] @ basis, compute_uv=False), 1, atol=1e-3
    )
