import csv
import io
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialbook.functions import cells, csv_text, identifiers, payloads
from dialbook.functions.signatures import hmac_sha256


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        pa.table({"x": pa.array(list(values), data_type)})
    ).coalesce(1)
    return df.select(function(F.col("x"))).toArrow().column(0).to_pylist()


def assert_maps(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_missing_value_markers_match_exactly(spark):
    cases = {None: True, "": True, "N/A": True, "NA ": False, "none": False, " ": False}
    assert_maps(spark, cells.is_missing, cases)
    assert_maps(spark, cells.text_or_default, {None: "", "nan": "", "007": "007"})


def test_removing_commas_preserves_whitespace(spark):
    assert_maps(spark, cells.remove_chars, {" Ruiz, Ana,": " Ruiz Ana", None: None})


def test_to_nullable_int_parses_integers(spark):
    cases = {
        "": None,
        "15": 15,
        "15.0": 15,
        "+05": 5,
        "-1.00": -1,
        "9" * 18: 10**18 - 1,
    }
    assert_maps(spark, cells.to_nullable_int, cases)


@pytest.mark.parametrize("cell", ["15.7", "abc", "1 ", "1\n", "1e2", "٣"])
def test_invalid_integers_are_rejected_not_truncated(spark, cell):
    assert_maps(spark, cells.try_to_int, {cell: None})
    with pytest.raises(Exception, match="not a whole number"):
        evaluate(spark, cells.to_nullable_int, [cell])


def test_parse_timestamp_requires_valid_date_and_exact_format(spark):
    cases = {
        "2024-07-03": datetime(2024, 7, 3),
        "07/03/2024": datetime(2024, 7, 3),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid_dates = [
        "2024-02-30",
        "13/01/2024",
        "0000-01-01",
        "2024-07-03T00:00:00",
        "2024",
        None,
    ]
    assert_maps(spark, cells.parse_timestamp, cases | dict.fromkeys(invalid_dates))


def test_enums_are_case_sensitive(spark):
    cases = {"a": "a", "A": "other", None: "other"}
    assert_maps(spark, lambda cell: cells.clamp_enum(cell, ["a", "b"], "other"), cases)


_CELLS = st.text('a,;"\r\n \\é', max_size=4)
_TABLES = st.lists(st.lists(_CELLS, min_size=1, max_size=4), max_size=4)


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(_TABLES, min_size=10, max_size=20),
    st.sampled_from(csv_text.DELIMITERS),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_csv_writer_output(spark, files, delimiter, quoting):
    def serialize_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(table)
        return buffer.getvalue()

    def parse_csv(text):
        lines = csv_text.split_records(text, delimiter)
        return F.transform(lines, lambda line: csv_text.split_cells(line, delimiter))

    assert evaluate(spark, parse_csv, map(serialize_csv, files)) == files


# Test vectors 1, 2 and 6 from RFC 4231.
@pytest.mark.parametrize(
    ("key", "body", "digest"),
    [
        (
            b"\x0b" * 20,
            b"Hi There",
            "b0344c61d8db38535ca8afceaf0bf12b881dc200c9833da726e9376c2e32cff7",
        ),
        (
            "Jefe",
            b"what do ya want for nothing?",
            "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843",
        ),
        (
            b"\xaa" * 131,
            b"Test Using Larger Than Block-Size Key - Hash Key First",
            "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54",
        ),
    ],
)
def test_hmac_matches_rfc_4231_vectors(spark, key, body, digest):
    assert evaluate(spark, lambda x: hmac_sha256(spark, x, key), [body], "binary") == [
        digest
    ]


def test_hmac_rejects_empty_signing_key(spark):
    with pytest.raises(ValueError, match="empty"):
        hmac_sha256(spark, F.col("x"), "")


def test_cast_variant_nulls_only_values_with_mismatched_types(spark):
    schema = StructType.fromDDL("a string, b array<bigint>, c boolean")
    cases = {
        '{"a": 7, "b": [1, "2", 3.0, 1e2], "c": true}': {
            "a": None,
            "b": [1, None, None, None],
            "c": True,
        },
        '{"a": "7", "b": "[1]", "c": 1}': {"a": "7", "b": None, "c": None},
    }
    assert_maps(
        spark, lambda x: payloads.cast_variant(payloads.parse_payload(x), schema), cases
    )


def test_json_leaves_handles_deep_nesting_and_encoding_edge_cases(spark):
    texts = [
        "[" * 900 + "]" * 900,
        '{"~/": "\\ud800"}',
        "1" + "0" * 400,
        '{"a": 1} and more',
    ]
    leaves = [
        tuple(result[0].values())
        for result in evaluate(spark, payloads.json_leaves, texts)
    ]
    assert leaves == [
        ("/0" * 899, "array", None, None),
        ("/~0~1", "string", "\ufffd", None),
        ("", "number", None, float("inf")),
        ("/a", "number", None, 1.0),
    ]


def test_identifiers_are_normalized(spark):
    phones = {
        "(012) 345-6789": "123456789",
        "123456789.0": "123456789",
        "0000123456": None,
    }
    assert_maps(spark, identifiers.phone_identifier, phones)
    assert_maps(spark, identifiers.mail_identifier, {" A@B ": "a@b", "ab": None})
    names = {
        "PÉREZ, Ana": "ana perez",
        "ana pérez": "ana perez",
        "NaN": None,
        ",": None,
    }
    assert_maps(spark, identifiers.name_identifier, names)


def test_trigrams_count_code_points_within_words(spark):
    cases = {"Anna an": ["ann", "nna"], "a😀😀b": ["a😀😀", "😀😀b"], "😀a": []}
    assert_maps(spark, identifiers.word_trigrams, cases)
