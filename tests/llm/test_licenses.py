import random
import re

import pytest

from dialbook.llm import jobs
from dialbook.llm.license_templates import NOTICES, Template
from dialbook.llm.licenses import scan_licenses
from tests.helpers import to_multiset, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    write_source_table,
)

_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2"}
_PHRASES["cc by nc"] = "cc-by-nc"


def _brute_force(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (pos, label)
        for phrase, label in _PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_pos = min(positions, default=None)
    last_pos = max(positions, default=None)
    return doc_id, len(words), len(matches), first_pos, last_pos, labels


@pytest.mark.parametrize("settings", ["spark", "without_broadcasts"])
def test_core_phrase_positions_match_brute_force(spark, tmp_path, request, settings):
    request.getfixturevalue(settings)
    fragments = [
        "CC",
        "BY-NC",
        "cc_by_nc",
        "under the",
        "MIT",
        "MIT\nLicense.",
        "license",
        "é",
        "ccé",
    ]
    fragments += ["Apache License,", "Version 2.0", "version 20", "under the MIT"]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                TextGenerator().text(100_000) + " cc by nc" * 500,
            ]
        )
    )
    rows += [(None, "cc by nc"), (1, "under the MIT license"), *rows[:20]]
    result_df = jobs.license_labels(
        spark, write_source_table(create_documents_df(spark, rows), tmp_path)
    )
    assert to_multiset(result_df.drop("labels", "score")) == to_multiset(
        _brute_force(*row) for row in rows
    )


def test_reworded_notices_match_across_adjacent_alignment_diagonals(spark):
    text_gen = TextGenerator()
    notice = next(template.text for template in NOTICES if template.label == "mit")
    reworded = notice.replace("hereby ", "").replace(
        "any person", "any natural or legal person"
    )
    texts = [
        notice,
        reworded,
        " ".join(notice.split()[:15]),
        " ".join(notice.split()[::-1]),
    ]
    rows = [
        (n, f"{text_gen.text(40)} {text} {text_gen.text(40)}")
        for n, text in enumerate(texts)
    ]
    rows.append((4, f"{notice.split(maxsplit=2)[2]} {notice}"))
    matches_by_doc = {
        r["doc_id"]: r["matches"]
        for r in records(scan_licenses(create_documents_df(spark, rows)))
    }
    assert [(m["start"], m["end"], m["score"]) for m in matches_by_doc[0]] == [
        (40, 69, 1)
    ]
    assert matches_by_doc[0][0]["label"] == "mit"
    assert [(m["label"], m["score"]) for m in matches_by_doc[1]] == [("mit", 28 / 29)]
    assert matches_by_doc[2] == matches_by_doc[3] == []
    assert [(m["start"], m["end"]) for m in matches_by_doc[4]] == [(0, 27), (27, 56)]


def test_handles_empty_table_and_rejects_short_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(create_documents_df(spark, []), [Template("x", "two words")])
