import numpy as np

import corpus_pipeline
from dialbook.llm.jobs import WORD_TOKENIZER
from dialbook.scratch import materialize
from tests.helpers import to_multiset, create_df, records
from tests.llm.corpus import TextGenerator, encode_texts, write_source_table

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, key string"
)
_ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    text_gen = TextGenerator()
    texts, item = {n: text_gen.text(200) for n in range(30)}, text_gen.text(30)
    texts |= {30: None, 31: "12 + 34", 32: "совсем другой язык"}
    texts |= {
        33: texts[0],
        34: text_gen.reworded(texts[1], 1),
        35: f"{text_gen.text(99)} {item}",
    }
    # The email address is synthetic.
    texts[36] = f"{text_gen.text(50)} someone@example.org"
    rows = [
        (n, text, "xx" if n < 30 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = create_df(spark, _DOCUMENTS_SCHEMA, [*rows, rows[5]])
    source = write_source_table(
        create_df(spark, _ITEMS_SCHEMA, [(0, item)]), tmp_path, "benchmark"
    )
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    remaining_ids, schema = set(texts), docs_df.dtypes
    for (_, stage), removed_ids in zip(
        cleaning_stages, [{30, 31, 32}, {33, 34}, {35}, set()], strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, source)),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == schema
        assert {row["doc_id"] for row in records(docs_df)} == remaining_ids

    texts[36] = texts[36].replace("someone@example.org", "[EMAIL]")
    expected = [(n, texts[n], len(texts[n])) for n in remaining_ids]
    assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )
    packed_rows = sorted(
        records(pack_stage(spark, docs_df, source)), key=lambda row: row["doc_id"]
    )
    encodings = encode_texts(WORD_TOKENIZER, [texts[n] for n in sorted(remaining_ids)])
    token_ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in packed_rows]
    assert token_ids == [encoding.ids + [1] for encoding in encodings]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_source_table(create_df(spark, _ITEMS_SCHEMA, []), tmp_path, "benchmark")
    assert corpus_pipeline.run(
        spark, write_source_table(create_df(spark, _DOCUMENTS_SCHEMA, []), tmp_path)
    ).isEmpty()
