import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from dialbook.llm import jobs
from dialbook.llm.encoding import resolve_tokenizer_path
from dialbook.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from dialbook.llm.packing import assemble_sequences, pack_documents
from dialbook.llm.packing_plan import plan_packing
from dialbook.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS_TYPE,
    count_tokens,
    concat_fields,
)
from dialbook.llm.token_files import Shard, read_token_files, write_token_files
from tests.helpers import to_multiset, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    encode_texts,
    write_source_table,
)

_TEXT_GENERATOR = TextGenerator()
_TEXTS = [
    *EDGE_CASE_TEXTS,
    _TEXT_GENERATOR.text(5000),
    *(_TEXT_GENERATOR.text(3 * n) for n in range(60)),
]
_ROWS = [(7 * index - 90, text) for index, text in enumerate(_TEXTS)]
_EDGE_CASE_ROWS = [
    (None, "no id"),
    (2**63 - 1, "last"),
    (-(2**63), "first"),
    (5, "twice"),
    (5, "twice"),
]


def _ids(rows, end_id):
    return [
        e.ids + [end_id]
        for e in encode_texts(WORD_TOKENIZER, [text for _, text in rows])
    ]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_token_files_round_trip_in_order(spark, tmp_path, without_broadcasts):
    rows = sorted(_ROWS + _EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    ids = _ids(rows, 2)
    output_dir = tmp_path / "token shards"
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    source = write_source_table(create_documents_df(spark, rows[::-1]), tmp_path)
    expected = [
        (row[0], offset, len(tokens), _crc(tokens))
        for row, offset, tokens in zip(rows, offsets, ids)
    ]
    assert to_multiset(
        jobs.stored_token_ids(spark, source, str(output_dir))
    ) == to_multiset(expected)

    files = sorted(output_dir.glob("*.bin"))
    assert len(files) > 1
    assert np.concatenate([np.fromfile(f, "<u2") for f in files]).tolist() == sum(
        ids, []
    )
    shard = Shard(str(output_dir), files[0].stem)
    assert shard.read(2, 3)[0].tolist() == ids[2]
    assert shard.doc_ids(0, 3).to_pylist() == [row[0] for row in rows[:3]]
    with pytest.raises(AnalysisException):
        jobs.stored_token_ids(spark, source, str(output_dir))


def test_empty_input_produces_no_tokens(spark, tmp_path):
    docs_df = create_documents_df(spark, [])
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(docs_df, str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack_documents(docs_df, tokenizer_path, end_id=1).isEmpty()
    assert count_tokens(docs_df, tokenizer_path).isEmpty()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)))
def test_packing_plan_places_each_piece_once_with_bounded_padding(counts):
    layouts = plan_packing(counts, 60)
    placed_counts = Counter()
    underfilled_count = 0
    for pieces, repeats in layouts:
        total_length = sum(length * copies for length, copies in pieces.items())
        assert 0 < total_length <= 60 and repeats > 0
        underfilled_count += repeats * (total_length <= 30)
        placed_counts.update(
            {length: copies * repeats for length, copies in pieces.items()}
        )
    assert placed_counts == Counter(counts)
    assert underfilled_count <= 1


def test_exact_fit_packing_outperforms_best_fit():
    # Best-fit packing would pair the two 45s and need three sequences.
    layouts = plan_packing({45: 2, 30: 2, 25: 2}, 100)
    assert [(dict(pieces), repeats) for pieces, repeats in layouts] == [
        ({45: 1, 30: 1, 25: 1}, 2)
    ]
    assert len(plan_packing({52: 1, 23: 1, 14: 1, 11: 1}, 100)) == 1


def test_packing_plan_is_close_to_lower_bound():
    sample_lognormal = random.Random(0).lognormvariate
    lengths = [int(sample_lognormal(6.5, 1.1)) % 4096 + 1 for _ in range(20_000)]
    num_sequences = sum(
        layout.repeats for layout in plan_packing(Counter(lengths), 4096)
    )
    assert num_sequences <= 1.001 * sum(lengths) / 4096 + 1


def test_packed_sequences_contain_all_tokens_without_gaps(spark, tmp_path):
    rows = (
        _ROWS + _EDGE_CASE_ROWS + [(1000 + n, "a third of all rows") for n in range(40)]
    )
    pieces = records(
        jobs.packing_layout(
            spark, write_source_table(create_documents_df(spark, rows), tmp_path)
        )
    )
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            _crc(ids[start:][:4096]),
        )
        for (doc_id, _), ids in zip(rows, _ids(rows, 1))
        for start in range(0, len(ids), 4096)
    ]
    assert to_multiset(list(piece.values())[:5] for piece in pieces) == to_multiset(
        expected
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 4096
    assert len(sequence_lengths) == -(-sum(sequence_lengths.values()) // 4096)


def test_sequences_are_assembled_in_order(spark):
    rows = [(1, "a b c"), (2, "d"), (3, "e f g h i"), (4, "j k l m n o p")]
    pieces_df = pack_documents(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        capacity=6,
    )
    ids_by_doc = dict(zip(range(1, 5), _ids(rows, 1)))
    sequences = records(assemble_sequences(pieces_df))
    assert sorted(sequence["n_tokens"] for sequence in sequences) == [2, 6, 6, 6]
    for sequence in sequences:
        expected = [
            ids_by_doc[p["doc_id"]][6 * p["piece"] :][:6] for p in sequence["pieces"]
        ]
        assert np.frombuffer(sequence["ids"], "<u4").tolist() == sum(expected, [])


def _compute_expected_attribution(spans, start, end, rule):
    overlapping = [(a, b) for a, b in spans if max(a, start) < min(b, end)]
    anchors = {"first": lambda a, b: a, "middle": lambda a, b: (a + b - 1) // 2}
    anchor = anchors.get(rule, lambda a, b: b - 1)
    token_count = sum(
        (
            (min(b, end) - max(a, start)) / (b - a)
            if rule == "proportional"
            else float(start <= anchor(a, b) < end)
        )
        for a, b in overlapping
    )
    contained_count = sum(start <= a and b <= end for a, b in overlapping)
    return (
        float(token_count),
        contained_count,
        len(overlapping) - contained_count,
        len(spans),
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_are_attributed_to_arbitrary_sections(spark, rule):
    texts = [*EDGE_CASE_TEXTS, "internationalization of extraordinary words"]
    rng = random.Random(0)
    rows, expected = [], []
    for doc_id, (text, encoded) in enumerate(
        zip(texts, encode_texts(WORD_TOKENIZER, texts))
    ):
        bounds = [(rng.randint(-2, 50), rng.randint(0, 60)) for _ in range(12)]
        rows.append((doc_id, text, [("s", *span) for span in bounds]))
        for section_index, (start, end) in enumerate(bounds):
            start = min(max(start, 0), len(text or ""))
            end = min(max(end, start), len(text or ""))
            counts = _compute_expected_attribution(encoded.offsets, start, end, rule)
            expected.append((doc_id, section_index, "s", start, end, *counts))
    rows += [
        (None, "two words", None),
        (None, "two words", []),
        (None, "two words", [None]),
    ]
    expected += [(None, 0, None, 0, 9, 2.0, 2, 0, 2)] * 3
    docs_df = spark.createDataFrame(
        rows, f"doc_id bigint, text string, parts {SECTIONS_TYPE}"
    )
    assert to_multiset(
        count_tokens(docs_df, resolve_tokenizer_path(WORD_TOKENIZER), "parts", rule)
    ) == to_multiset(expected)


def test_line_token_counts_sum_to_document_total(spark, tmp_path):
    lines = records(
        jobs.line_token_counts(
            spark, write_source_table(create_documents_df(spark, _ROWS), tmp_path)
        )
    )
    for (doc_id, text), encoded in zip(_ROWS, encode_texts(BYTE_TOKENIZER, _TEXTS)):
        doc_lines = sorted(
            (r for r in lines if r["doc_id"] == doc_id), key=lambda r: r["section"]
        )
        assert sum(line["tokens"] for line in doc_lines) == len(encoded.ids)
        line_texts = [
            (text or "")[line["start"] : line["end"]].removesuffix("\n")
            for line in doc_lines
        ]
        assert line_texts == (text or "").split("\n")
    assert any(line["crossing_tokens"] for line in lines)


def test_token_spanning_two_fields_is_counted_once(spark):
    rows = [(1, "Hello", "world"), (2, None, None)]
    fields_df = spark.createDataFrame(rows, "doc_id bigint, title string, text string")
    docs_df = concat_fields(fields_df, ["title", "text"], separator=" ")
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), "sections", rule="middle"
    )
    assert to_multiset(
        counts_df.select("doc_id", "name", "tokens", "crossing_tokens")
    ) == to_multiset(
        [
            (1, "title", 1.0, 1),
            (1, "text", 1.0, 1),
            (2, "title", 1.0, 0),
            (2, "text", 0.0, 0),
        ]
    )
