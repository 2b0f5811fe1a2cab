"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from dialbook.llm import jobs
from dialbook.llm.documents import select_texts
from dialbook.llm.pii import find_personal_data, redact_personal_data
from dialbook.llm.pii_mentions import find_mentions
from tests.helpers import to_multiset, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    write_source_table,
)


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_seed_spans(text):
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, is_valid)) in enumerate(_PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_seed_spans_are_leftmost_valid_matches(spark, tmp_path):
    fragments = [*"a1.@+-_ (\né\U0001f600", "x@y.zz", "1.2.3.4", "256", "0000000000007"]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "000000000000",
        "+1 (555) 010",
        "-0199",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "a@b.cc_d@e.ff"]))
    rows += [(None, "1.2.3.4"), rows[-1]]
    results = records(
        jobs.personal_data_spans(
            spark, write_source_table(create_documents_df(spark, rows), tmp_path)
        )
    )
    assert len(results) == len(rows)
    texts = dict(rows)
    for row in results:
        seeds = _find_seed_spans(texts[row["doc_id"]])
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(seeds).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span and "_like" not in span
        ] == seeds
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in seeds)
            for kind in _PII_PATTERNS
        )


def test_context_patterns_bootstrap_identifiers_iteratively(spark, without_broadcasts):
    text_gen = TextGenerator()
    local_numbers = [f"555-01{n}0" for n in range(4)]
    phrases = [f"Please ring: +1 202 555 01{n:02}" for n in range(12)]
    phrases += [f"please ring {number}" for number in local_numbers]
    # This pattern never occurs with a seed, so it must be learned from the first pattern's matches.
    phrases += [f"pager no {number}" for number in [*local_numbers, "77/12345"]]
    # Common words and words that mostly precede non-PII values must not be learned as patterns.
    phrases += [f"the user{n}@example.org" for n in range(12)] + [
        "the 1234567",
        "the " * 9000,
    ]
    phrases += [f"invoice 2024-{n:04}" for n in range(9)] + ["invoice a@example.org"]
    texts = [
        f"{text_gen.text(20)}\n{phrase}\n{text_gen.text(20)}" for phrase in phrases
    ]
    results = records(find_personal_data(create_documents_df(spark, enumerate(texts))))
    discovered = [
        (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in results
        for span in row["spans"]
        if not span["seed"]
    ]
    assert to_multiset(discovered) == to_multiset(
        ("phone_like", n) for n in [*local_numbers, *local_numbers, "77/12345"]
    )


def _collect_detected_pii(spark, rows):
    texts = dict(rows)
    return to_multiset(
        (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in records(find_personal_data(create_documents_df(spark, rows)))
        for span in row["spans"]
        if not span["seed"]
    )


@pytest.mark.parametrize("whole_rows", [False, True])
def test_heavily_repeated_seed_line_does_not_suppress_detection(spark, whole_rows):
    text_gen = TextGenerator()
    local_numbers = [f"555-01{n}0" for n in range(4)]
    lines = [f"Please ring: +1 202 555 01{n:02}" for n in range(12)]
    lines += [f"please ring {number}" for number in local_numbers] + [""] * 184
    rows = [(n, f"{text_gen.text(20)}\n{line}") for n, line in enumerate(lines)]
    footer_rows = [(n, f"{text_gen.text(20)}\n{lines[0]}") for n in range(200, 300)]
    rows += [rows[0]] * 100 if whole_rows else footer_rows
    assert _collect_detected_pii(spark, rows) == to_multiset(
        ("phone_like", number) for number in local_numbers
    )


def test_trusted_patterns_detect_handles_and_short_numbers(spark):
    text_gen = TextGenerator()
    numbers = ["54321", "42", "555-0100"]
    handles = [
        "jane@intranet",
        "@jane_doe",
        "jane(at)example.org",
        "jane99 [at] intranet",
        "josé.p",
    ]
    lines = [f"mail me user{n}@example.org" for n in range(12)]
    lines += [f"ring +1 202 555 01{n:02}" for n in range(12)]
    lines += [f"mail me {handle}." for handle in handles] + [
        f"ring {number}" for number in numbers
    ]
    lines += ["mail me tomorrow.", "ring follow-up", "page 42", "a-" * 100_000 + " _"]
    rows = [
        (n, f"{text_gen.text(20)}\n{line}\n{text_gen.text(20)}")
        for n, line in enumerate(lines)
    ]
    expected = [("email_like", handle) for handle in handles] + [
        ("phone_like", n) for n in numbers
    ]
    assert _collect_detected_pii(spark, rows) == to_multiset(expected)


def test_redaction_handles_edge_cases_and_backtracking_prone_input(spark):
    long_runs = " ".join(
        ["a" * 300_000, "1" * 300_000, "x", "1-" * 100_000, "q@" + "b" * 100_000]
    )
    redactions = {
        "﻿\U0001f600 a@example.org﻿é 10.0.0.1": "﻿\U0001f600 [EMAIL]﻿é [IP]",
        "call +4222222222222 now": "call [PHONE] now",
        f"{long_runs} a@example.org": f"{long_runs} [EMAIL]",
        "1.2.3.4, " * 5000: "[IP], " * 5000,
    }
    texts = [*redactions, *EDGE_CASE_TEXTS, "version 999.1.1.1"]
    rows = [(n % 3 or None, text) for n, text in enumerate(texts)] * 2
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert to_multiset(
        redact_personal_data(create_documents_df(spark, rows))
    ) == to_multiset(create_documents_df(spark, expected))


def test_empty_table_returns_no_rows(spark):
    assert redact_personal_data(create_documents_df(spark, [])).isEmpty()


def test_find_mentions_uses_no_python_udfs(spark):
    plan = (
        find_mentions(select_texts(create_documents_df(spark, [(1, "a")])))
        ._jdf.queryExecution()
        .toString()
    )
    assert not re.search("EvalPython|InPandas|InArrow", plan)
