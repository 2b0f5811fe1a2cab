"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from dialbook.llm import jobs
from dialbook.llm.chat import (
    PARTS_TYPE,
    digest_conversations,
    format_conversations,
    to_text_turns,
)
from dialbook.llm.chat_template import (
    PartVisitor,
    escape,
    get_role_markers,
    parse_turns,
)
from dialbook.llm.encoding import resolve_tokenizer_path
from dialbook.llm.jobs import BYTE_TOKENIZER
from tests.helpers import to_multiset, create_df, records
from tests.llm.corpus import EDGE_CASE_TEXTS

_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, parts string, stretch string"
_ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["</s>", "<s>", "[INST]", "[/ROLE]", "<|image|>", "\\", "<", "[", "/s>", "\n"]
    )
).map("".join)


def _compute_expected_digest(conv_id, turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    ]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


def _collect_digests(digests_df):
    return to_multiset(
        digests_df.select(
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
        )
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | _ADVERSARIAL_TEXT,
            _ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    formatted = ""
    for role, text in turns:
        opening, closing = get_role_markers(role)
        formatted += (
            "".join(piece.text for piece in opening) + escape(text) + closing.text
        )
    assert list(parse_turns(formatted)) == turns


def test_adjacent_parts_cannot_form_a_marker():
    pieces = PartVisitor().flatten(
        [{"text": "</"}, None, {"type": "text", "text": "s>"}]
    )
    assert [piece.text for piece in pieces] == ["<\\/s>"]


def test_attachments_become_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Hello world"},
        {"type": "image", "uri": "a.png", "width": 1792, "height": 56},
        {"type": "audio", "uri": "b.wav", "seconds": 2.0},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "video", "uri": "d.mp4"},
    ]
    assistant_parts = [{"text": "See"}, {"type": "image"}, {"text": "here"}]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    turns_df = spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, parts {PARTS_TYPE}"
    )
    (segment,) = records(
        format_conversations(turns_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    text = segment["text"]
    assert text == (
        "[INST]Hello world<|image|><|audio|><|document|><|attachment|>[/INST]"
        "<s>See<|image|>here</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [text[span["start"] : span["end"]] for span in segment["loss_spans"]] == [
        "See",
        "here",
    ]
    expected_attachments = [
        ("a.png", 32),
        ("b.wav", 50),
        ("c.pdf", 2400),
        ("d.mp4", 1),
        (None, 1024),
    ]
    assert [
        (a["uri"], a["n_tokens"]) for a in segment["attachments"]
    ] == expected_attachments
    assert all(
        text.startswith(f"<|{a['type']}|>", a["offset"]) for a in segment["attachments"]
    )
    assert segment["n_tokens"] == 5 + 7 + sum(
        n_tokens for _, n_tokens in expected_attachments
    )


def test_edge_case_turns_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]\\", "long " * 300_000]
    rows = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    rows += [(2, None, "user", "last"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    rows += [(2, -1, None, "c")] + [(None, 0, "assistant", "twice")] * 2
    expected = [
        _compute_expected_digest(
            1, [(role, text or "") for _, _, role, text in rows[: len(texts)]]
        ),
        _compute_expected_digest(
            2, [("", "c"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        _compute_expected_digest(None, [("assistant", "twice")] * 2),
    ]
    assert _collect_digests(
        jobs.formatted_chat_digests(create_df(spark, _TURNS_SCHEMA, rows[::-1]))
    ) == to_multiset(expected)
    assert jobs.formatted_chat_digests(create_df(spark, _TURNS_SCHEMA, [])).isEmpty()


def test_short_conversations_are_digested_without_shuffle(spark):
    rows = [(n, 0, "assistant", f"answer {n}") for n in (None, *range(20))]
    digests_df = jobs.formatted_chat_digests(create_df(spark, _TURNS_SCHEMA, rows))
    assert _collect_digests(digests_df) == to_multiset(
        _compute_expected_digest(row[0], [row[2:]]) for row in rows
    )
    assert (
        "hashpartitioning"
        not in digests_df._jdf.queryExecution().executedPlan().toString()
    )


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns = [("assistant", f"turn {n}") for n in range(3000)]
    rows = [
        (conv_id, n, *turn) for conv_id in (1, None) for n, turn in enumerate(turns)
    ]
    turns_df = to_text_turns(create_df(spark, _TURNS_SCHEMA, rows))
    segments_df = format_conversations(
        turns_df, resolve_tokenizer_path(BYTE_TOKENIZER), segment_chars=5000
    )
    assert max(len(segment["text"]) for segment in records(segments_df)) < 5020
    assert _collect_digests(digest_conversations(segments_df)) == to_multiset(
        [_compute_expected_digest(1, turns), _compute_expected_digest(None, turns)]
    )
