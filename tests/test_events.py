import shutil
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dialbook import jobs, sample_feed, tables
from dialbook.functions.signatures import padded_keys
from dialbook.plans.events.verification import (
    ACCEPTED_EVENTS,
    RESIGNED_DELIVERIES,
    validate_deliveries,
)
from dialbook.sample_feed import SAMPLE_KEY
from dialbook.sources.warehouse import Warehouse
from tests.brute_force import read_accepted_deliveries, parse_time
from tests.helpers import (
    NOON,
    to_multiset,
    records,
    sign,
    make_signed_deliveries,
    read_table_rows,
    write_tables,
)


def test_accepts_only_strict_json_with_valid_signature(spark, tmp_path):
    invalid_json = [
        b"NaN",
        b"[1,]",
        b"{'a': 1}",
        b"\xef\xbb\xbf{}",
        b'"a\tb"',
        b"/**/1",
        b"+1",
        b"\n",
    ]
    tampered = (99, NOON, b"{} ", sign(b"{}"))
    deliveries = [*make_signed_deliveries(b"{}", b"{}", *invalid_json), tampered]
    source = write_tables(tmp_path, deliveries=deliveries)
    verdicts = to_multiset(
        sample_feed.backfill_signed_events(spark, source).select("verdict")
    )
    assert verdicts == {
        ("accepted",): 2,
        ("bad_json",): len(invalid_json),
        ("bad_signature",): 1,
    }


def test_backfill_writes_each_delivery_exactly_once(spark, awkward, destination):
    for _ in range(2):
        jobs.backfill_signed_events(
            spark, awkward, destination, key=SAMPLE_KEY, load_id="archive"
        )
    read_table = Warehouse(spark, awkward, destination).read
    accepted_df = read_table(ACCEPTED_EVENTS).selectExpr(
        "delivery_id", "binary(payload)"
    )
    rejected_df = read_table(tables.REJECTED_DELIVERIES).select("delivery_id", "body")
    assert to_multiset(accepted_df) + to_multiset(rejected_df) == to_multiset(
        read_table(tables.DELIVERIES).select(*rejected_df.columns)
    )


def test_handles_valid_json_exceeding_spark_parser_limits(spark, tmp_path):
    cases = {
        "deep": ("[" * 1001 + "]" * 1001, "/x" + "/0" * 1000),
        "deeper": ('{"a":["]",' * 20_000 + "1" + "]}" * 20_000, None),
        "digits": ("1" * 1001, "/x"),
        "key": (f'{{"{"k" * 50_001}": 1}}', "/x/" + "k" * 50_001),
        "string": (f'"{"s" * 20_000_001}"', "/x"),
    }
    bodies = [
        f'{{"evento": "{name}", "x": {x}}}'.encode() for name, (x, _) in cases.items()
    ]
    malformed = [
        b"[" * 1500 + fragment + b"]" * 1500
        for fragment in (b"NaN", b"1,", b"[", b'"', b"\\")
    ]
    source = write_tables(
        tmp_path, deliveries=make_signed_deliveries(*bodies, *malformed)
    )
    verdicts_df = sample_feed.backfill_signed_events(spark, source).select(
        "verdict", "evento"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        [*(("accepted", n) for n in cases), *[("bad_json", None)] * 5]
    )

    flatten_cases = [
        (body, path) for body, (_, path) in zip(bodies, cases.values()) if path
    ]
    flatten_cases.append((b"[" * 30_000 + b"]" * 30_000, "/0" * 29_999))
    deliveries = make_signed_deliveries(*(body for body, _ in flatten_cases))
    source = write_tables(tmp_path / "flattened", deliveries=deliveries)
    leaves_df = sample_feed.flatten_event_payloads(spark, source).filter(
        "path <> '/evento'"
    )
    assert to_multiset(leaves_df.select("path")) == to_multiset(
        (path,) for _, path in flatten_cases
    )


@pytest.mark.parametrize("order", [1, -1], ids=["backfill first", "stream first"])
def test_backfill_and_stream_write_each_delivery_exactly_once(
    spark, awkward, destination, order
):
    for job in [jobs.backfill_signed_events, jobs.ingest_signed_events][::order]:
        job(spark, awkward, destination, key=SAMPLE_KEY)
    read_table = Warehouse(spark, awkward, destination).read
    table_names = ACCEPTED_EVENTS, tables.REJECTED_DELIVERIES, tables.DELIVERIES
    accepted, rejected, delivered = (
        to_multiset(read_table(name).select("delivery_id")) for name in table_names
    )
    assert accepted + rejected == delivered


def test_stream_rejects_destination_written_with_different_checkpoint(
    spark, awkward, tmp_path
):
    jobs.ingest_signed_events(spark, awkward, str(tmp_path / "first"), key=SAMPLE_KEY)
    ignore_checkpoints = shutil.ignore_patterns("_checkpoints")
    shutil.copytree(tmp_path / "first", tmp_path / "copy", ignore=ignore_checkpoints)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.ingest_signed_events(
            spark, awkward, str(tmp_path / "copy"), key=SAMPLE_KEY
        )


def test_signing_key_does_not_leak_into_query_plans(spark, awkward, capsys):
    validated_df = validate_deliveries(
        Warehouse(spark, awkward).read(tables.DELIVERIES), SAMPLE_KEY
    )
    validated_df.collect()
    validated_df.explain(extended=True)
    validated_df.explain("formatted")
    plans = capsys.readouterr().out.lower()
    assert "sha2" in plans
    key_encodings = [
        SAMPLE_KEY,
        SAMPLE_KEY.encode().hex(),
        *(k[:8].hex() for k in padded_keys(SAMPLE_KEY)),
    ]
    assert not any(encoded_key in plans for encoded_key in key_encodings)


def test_resigning_archive_preserves_bodies_and_uses_new_key(
    spark, awkward, destination
):
    jobs.resign_archived_events(
        spark, awkward, destination, key=SAMPLE_KEY, new_key="made-up"
    )
    assert to_multiset(
        Warehouse(spark, awkward, destination).read(RESIGNED_DELIVERIES)
    ) == to_multiset(
        delivery | {"signature": sign(delivery["body"], "made-up")}
        for delivery in read_table_rows(awkward, tables.DELIVERIES)
        if delivery["signature"] == sign(delivery["body"])
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    lags_by_day = defaultdict(list)
    for delivery, event in read_accepted_deliveries(source):
        sent_at = isinstance(event, dict) and parse_time(
            event.get("fecha"), "%Y-%m-%dT%H:%M:%SZ"
        )
        if sent_at:
            received_at = delivery["received_at"]
            lags_by_day[received_at.date()].append(
                (received_at - sent_at) // timedelta(seconds=1)
            )
    daily_stats = records(sample_feed.delivery_lag_quantiles(spark, source))
    assert sorted(row["received_day"] for row in daily_stats) == sorted(lags_by_day)
    for row in daily_stats:
        sorted_lags = sorted(lags_by_day[row["received_day"]])
        n = len(sorted_lags)
        assert (row["deliveries"], row["max_lag"]) == (n, sorted_lags[-1])
        for column, q in {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}.items():
            acceptable_lags = [
                lag
                for rank, lag in enumerate(sorted_lags, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert row[column] in acceptable_lags
