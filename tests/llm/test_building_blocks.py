import io
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialbook.llm.elias_fano import EliasFano
from dialbook.llm.encoding import Encoder, resolve_tokenizer_path
from dialbook.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from dialbook.llm.tasks import slices
from dialbook.llm.words import NOT_ALPHANUMERIC, lcs_length, ngram_hashes, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS

_FRAGMENTS = [*"ab.,'sT1 \n\t\r\x0b\x1c\u0085    　é́Σİ日\U0001f600"]
_TEXT = st.lists(st.sampled_from([*_FRAGMENTS, "  ", "the", "<|endoftext|>"])).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return Encoder(path, spans=True), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(st.one_of(_TEXT, st.sampled_from(EDGE_CASE_TEXTS[:-1])), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.caches_words
    tokens = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    for text, start, stop in zip(texts, tokens.offsets, tokens.offsets[1:]):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert tokens.ids[start:stop].tolist() == expected.ids
        assert [end for _, end in tokens.spans[start:stop]] == [
            end for _, end in expected.offsets
        ]


def test_context_dependent_tokenizer_disables_word_cache(tmp_path):
    definition = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    definition["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (path := tmp_path / "prefixing.json").write_text(json.dumps(definition))
    encoder = Encoder(str(path))
    assert not encoder.caches_words
    expected = (
        Tokenizer.from_file(str(path)).encode("two words", add_special_tokens=False).ids
    )
    assert encoder.encode(pa.array(["two words", None])).ids.tolist() == expected


def test_encoding_is_correct_after_word_cache_reset(monkeypatch, encoders):
    monkeypatch.setattr("dialbook.llm.encoding._MAX_CACHE_BYTES", 64)
    encoder, tokenizer = encoders
    for text in ("one two three four five six seven", "two more", "more of one"):
        assert (
            encoder.encode(pa.array([text])).ids.tolist() == tokenizer.encode(text).ids
        )


@given(
    st.lists(st.one_of(st.none(), _TEXT, st.text("ab \x00", max_size=40)), max_size=6)
)
def test_split_words_and_ngram_hashes(texts):
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (t or "").encode().lower()) for t in texts
    ]
    assert words.values.to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    bigrams = [
        bigram for doc_words in expected for bigram in zip(doc_words, doc_words[1:])
    ]
    hashes = ngram_hashes(words.hashes(), words.counts, 2)[0].tolist()
    assert len(hashes) == len(bigrams)
    assert len(set(hashes)) == len(set(bigrams)) == len(set(zip(hashes, bigrams)))


def test_unweighted_and_weighted_lcs_length():
    reference = np.array([1, 2, 3, 4])
    candidate = np.array([4, 1, 9, 2, 2, 3])
    assert lcs_length(reference, candidate) == 3
    assert lcs_length(reference, candidate, np.array([1, 1, 1, 5])) == 5
    assert lcs_length(reference, candidate[:0]) == 0


def test_slices_are_size_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "bb", "c" * 50, "d", "e"]})
    chunks = [chunk["text"].to_pylist() for chunk in slices([batch], max_bytes=6)]
    assert chunks == [["aaaa", None, "bb"], ["c" * 50], ["d", "e"]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), min_size=1), st.data())
def test_elias_fano_round_trips_any_range(values, data):
    values = sorted(values * data.draw(st.sampled_from([1, 300])))
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert encoded.values(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert 8 * len(EliasFano.of(values).to_bytes()) / len(values) < 2.2 + np.log2(1000)
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.of(values[::-1])
