import random
import re
from itertools import combinations
from unittest.mock import Mock

import duckdb
import pytest

from dialbook.llm import jobs, near_duplicates, sql
from dialbook.llm.crowds import split_crowds, thin_out
from dialbook.llm.minhash import MinHash
from dialbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from dialbook.llm.stars import star_components
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_documents_df


def _find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        positions = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[pos : pos + shingle_size]) for pos in positions}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = _find_connected_components(shingles, edges)
    return to_multiset(
        (n, len(shingles[n]), component_ids[n], n == component_ids[n]) for n in shingles
    )


def test_star_components_on_chains_hubs_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = [
        pair
        for pair in _find_connected_components(range(300), edges).items()
        if pair[0] != pair[1]
    ]
    assert to_multiset(
        star_components(create_df(spark, "x bigint, y bigint", edges))
    ) == to_multiset(expected)


def test_sample_groups_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    groups = jobs.near_duplicate_groups(spark, sample).toArrow()
    assert groups.schema.types == expected.schema.types
    assert to_multiset(groups) == to_multiset(expected)


@pytest.mark.parametrize(
    "settings",
    ["spark", pytest.param("without_broadcasts", marks=pytest.mark.thorough)],
)
def test_skewed_buckets_match_brute_force(spark, request, settings):
    request.getfixturevalue(settings)
    text_gen = TextGenerator()
    base_text = text_gen.text(100)
    long_text = text_gen.text(30_000)
    # Every bucket that contains a true duplicate pair has a near miss as its leader.
    near_misses = [text_gen.reworded(base_text, 9) for _ in range(60)]
    texts = [
        *near_misses,
        *(text_gen.reworded(text, 4) for text in near_misses[30:]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        long_text,
        text_gen.reworded(long_text, 50),
        "ONE",
        "É",
        "é",
        *[near_misses[50]] * 50,
    ]
    texts += ["a b c d e", "A b c d e\tf", "p q r s", "p q r s t"]
    rows = list(enumerate(texts))
    minhash = MinHash(shingle_words=2, bands=12, rows=1)
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), minhash, tile_bytes=150_000
    )
    assert to_multiset(groups_df.drop("text_hash")) == _brute_force(rows, 2)


def _make_numbered_words(prefix, count):
    return " ".join(f"{prefix}_{n}" for n in range(count))


def test_pruning_keeps_only_candidates_that_can_reach_threshold(spark):
    passage = _make_numbered_words("passage", 40)
    common_text = _make_numbered_words("core", 87)
    # Bucket 0 shares a passage. Documents 0 and 1 are exactly at the Jaccard threshold (40/50).
    rows = [
        (0, 0, 0, f"{passage} {_make_numbered_words(0, 3)}"),
        (0, 1, 1, f"{passage} {_make_numbered_words(1, 7)}"),
    ]
    rows += [(0, n, n, f"{passage} {_make_numbered_words(n, n)}") for n in range(8, 40)]
    # Bucket 1 holds two components whose similarity is just below the threshold.
    rows += [
        (1, n, n // 50 * 50, f"{common_text} {_make_numbered_words(n // 50, 10)} {n}")
        for n in range(100, 200)
    ]
    # Bucket 2 repeats the words of bucket 1, but shares no member with it.
    rows += [(2, 200, 200, " ".join(text for *_, text in rows[-100:]))]
    texts_df = create_df(
        spark, "bucket bigint, doc_id bigint, component bigint, text string", rows
    )
    members_df = texts_df.selectExpr(
        "bucket", "-bucket - 1 AS leader", "doc_id", "component"
    )
    candidates_df = thin_out(members_df, texts_df, MinHash(shingle_words=1))
    assert to_multiset(candidates_df.select("bucket", "doc_id")) == to_multiset(
        [(0, 0), (0, 1)]
    )


def test_pruned_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "thin_out", Mock(wraps=thin_out))
    text_gen = TextGenerator()
    passage = text_gen.text(100)
    # The bucket leaders have too much unique text to match the later, shorter documents.
    texts = [
        f"{passage} {text_gen.text(suffix_len)}"
        for suffix_len in [*range(70, 30, -1), *range(30, 4, -2)]
    ]
    texts += [text_gen.reworded(text, 2) for text in texts[20:30]]
    rows = list(enumerate(texts))
    minhash = MinHash(shingle_words=2, bands=12, rows=1)
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), minhash, tile_bytes=50_000
    )
    assert near_duplicates.thin_out.called
    assert to_multiset(groups_df.drop("text_hash")) == _brute_force(rows, 2)


def _split_bucket(spark, texts, tile_bytes):
    """Split a single bucket and return the doc ID sets of sub-buckets with multiple members."""
    docs_df = create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))
    bucket_exprs = "0L AS bucket", "-1L AS leader", "3 AS band"
    members_df = docs_df.selectExpr(
        *bucket_exprs, "doc_id", "doc_id AS component", "1L AS weight"
    )
    split_df = split_crowds(members_df, docs_df, MinHash(shingle_words=1), tile_bytes)
    buckets = split_df.groupBy("bucket").agg({"doc_id": "collect_set"}).collect()
    return {frozenset(ids) for _, ids in buckets if len(ids) > 1}


def test_bucket_with_common_passage_is_split_by_rare_shingles(spark):
    passage = _make_numbered_words("passage", 40)
    # Documents 0 and 1 are exactly at the threshold from the passage alone. The others have no
    # unique words: they form a ring in which each shares half of its suffix with each neighbour.
    texts = [
        f"{passage} {_make_numbered_words('a', 3)}",
        f"{passage} {_make_numbered_words('b', 7)}",
    ]
    texts += [
        f"{passage} {_make_numbered_words(n, 9)} {_make_numbered_words((n + 1) % 60, 9)}"
        for n in range(60)
    ]
    neighbour_pairs = {frozenset({n + 2, (n + 1) % 60 + 2}) for n in range(60)}
    assert _split_bucket(spark, texts, tile_bytes=2) - neighbour_pairs == {
        frozenset({0, 1})
    }


def test_bucket_is_not_split_when_splitting_costs_more(spark):
    texts = [f"{_make_numbered_words(n // 2, 100)} {n}" for n in range(10)]
    assert _split_bucket(spark, texts, tile_bytes=100) == {frozenset(range(10))}


@pytest.mark.parametrize(
    "settings",
    ["spark", pytest.param("without_broadcasts", marks=pytest.mark.thorough)],
)
def test_split_buckets_match_brute_force(spark, monkeypatch, request, settings):
    request.getfixturevalue(settings)
    monkeypatch.setattr(near_duplicates, "split_crowds", Mock(wraps=split_crowds))
    passage = _make_numbered_words("passage", 60)
    suffix_vocab = _make_numbered_words("tail", 1500).split()
    # Nearly every suffix word recurs by chance, so the buckets are still oversized after pruning.
    rng = random.Random(0)
    suffixes = [rng.sample(suffix_vocab, rng.randint(28, 32)) for _ in range(300)]
    # These variants fall above, below and exactly on the similarity threshold.
    suffixes += [
        words[n % 4 + 8 :] + rng.sample(suffix_vocab, 10)
        for n, words in enumerate(suffixes[100:200])
    ]
    rows = [(n, " ".join([passage, *words])) for n, words in enumerate(suffixes)]
    minhash = MinHash(shingle_words=1, bands=12, rows=1)
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), minhash, tile_bytes=100_000
    )
    assert near_duplicates.split_crowds.called
    assert to_multiset(groups_df.drop("text_hash")) == _brute_force(rows, 1)


def test_deduplication_keeps_one_document_per_group(spark):
    text_gen = TextGenerator()
    text = text_gen.text(300)
    expected_rows = [
        (1, text),
        (3, "twice"),
        (4, "first of two"),
        (5, None),
        (6, None),
        (None, text),
    ]
    duplicate_rows = [
        (2, text_gen.reworded(text, 2)),
        (3, "twice"),
        (4, "second of two"),
        (7, "TWICE"),
    ]
    result_df = drop_near_duplicates(
        create_documents_df(spark, expected_rows + duplicate_rows)
    )
    assert to_multiset(result_df) == to_multiset(
        create_documents_df(spark, expected_rows)
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
