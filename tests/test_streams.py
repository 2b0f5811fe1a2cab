"""Each stream receives shuffled input files with decreasing modification times, crashes once just
after a write, and is restarted. Its final output must match a batch run over the full input.
"""

import hashlib
import os
import random
import shutil
import time
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dialbook import jobs, tables
from dialbook.plans.events import sql as event_sql
from dialbook.plans.sql import is_invalid_integer_sql, is_missing_sql
from dialbook.sample_feed import SAMPLE_KEY
from dialbook.sources import warehouse as warehouse_module
from dialbook.sources.warehouse import Warehouse
from dialbook.streaming import events, sql
from dialbook.streaming.feed import Pace
from tests import brute_force
from tests.helpers import (
    SCHEMAS,
    build_arrow_table,
    to_multiset,
    records,
    run_sql,
    read_table_rows,
)


@pytest.fixture
def run_roughly(spark, awkward, tmp_path, destination, monkeypatch):
    def run(job, table, crash_after_table, **options):
        source = tmp_path / "source"
        table_dir = f"{table}.parquet"
        shutil.copytree(awkward, source, ignore=shutil.ignore_patterns(table_dir))
        (source / table_dir).mkdir()
        rows = read_table_rows(awkward, table)
        random.Random(0).shuffle(rows)
        run_stream = partial(
            job, spark, str(source), destination, pace=Pace(1), **options
        )

        def write_batch(batch_index):
            path = source / table_dir / f"{batch_index}.parquet"
            pq.write_table(
                build_arrow_table(SCHEMAS[table], rows[batch_index::3]), path
            )
            mtime = time.time() - batch_index * timedelta(days=30).total_seconds()
            os.utime(path, (mtime, mtime))

        def write_then_crash(
            session, writer, folder, *args, original_write=warehouse_module.write_part
        ):
            path = original_write(session, writer, folder, *args)
            if folder.endswith(f"/{crash_after_table}"):
                raise OSError("power cut")
            return path

        initial_df = run_stream()
        write_batch(0)
        run_stream()
        write_batch(1)
        write_batch(2)
        with monkeypatch.context() as patch:
            patch.setattr(warehouse_module, "write_part", write_then_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_stream()
        assert not spark.streams.active
        result_df = run_stream()
        assert result_df.dtypes == initial_df.dtypes
        return result_df

    return run


@pytest.fixture
def read(spark, awkward, destination):
    return Warehouse(spark, awkward, destination).read


def test_ingestion_splits_accepted_and_rejected_deliveries(run_roughly, read, awkward):
    job = jobs.ingest_signed_events
    accepted_df = run_roughly(
        job, tables.DELIVERIES, events.ACCEPTED_EVENTS, key=SAMPLE_KEY
    )
    assert to_multiset(accepted_df) == to_multiset(
        run_sql(awkward, event_sql.ACCEPTED_EVENTS)
    )
    rejected_sql = f"SELECT #1, #2 FROM ({event_sql.DELIVERY_VERDICTS}) WHERE verdict <> 'accepted'"
    rejected_df = read(tables.REJECTED_DELIVERIES).select("delivery_id", "reason")
    assert to_multiset(rejected_df) == to_multiset(run_sql(awkward, rejected_sql))


@pytest.mark.parametrize(
    ("job", "output", "statement"),
    [
        (jobs.stream_hourly_verdicts, tables.HOURLY_VERDICTS, sql.HOURLY_VERDICTS),
        (
            jobs.stream_latest_tracking_status,
            tables.TRACKING_STATUS,
            sql.TRACKING_STATUS,
        ),
        (
            jobs.stream_events_with_contacts,
            events.EVENTS_WITH_CONTACTS,
            sql.EVENTS_WITH_CONTACTS,
        ),
    ],
    ids=["verdicts", "tracking", "contacts"],
)
def test_event_streams_match_reference_sql(
    run_roughly, awkward, job, output, statement
):
    result_df = run_roughly(job, tables.DELIVERIES, output, key=SAMPLE_KEY)
    assert to_multiset(result_df) == to_multiset(run_sql(awkward, statement))


def test_deduplicates_replays_across_restarts(run_roughly, awkward):
    ids_by_body = defaultdict(set)
    for delivery, _ in brute_force.read_accepted_deliveries(awkward):
        ids_by_body[delivery["body"]].add(delivery["delivery_id"])
    job = jobs.stream_drop_replays
    result_df = run_roughly(
        job, tables.DELIVERIES, events.DISTINCT_PAYLOADS, key=SAMPLE_KEY
    )
    expected = [
        (hashlib.sha256(body).hexdigest(), body.decode()) for body in ids_by_body
    ]
    assert to_multiset(result_df.drop("delivery_id")) == to_multiset(expected)
    assert all(
        row["delivery_id"] in ids_by_body[row["payload"].encode()]
        for row in records(result_df)
    )


def test_late_rows_do_not_overwrite_newer_contacts(run_roughly, read, awkward):
    contacts_df = run_roughly(
        jobs.stream_contact_upserts, tables.CAMPAIGN_ROWS, tables.CONTACTS
    )
    assert to_multiset(contacts_df) == to_multiset(
        run_sql(awkward, sql.STREAMED_CONTACTS)
    )
    rejected_sql = f"FROM campaign_rows WHERE {is_missing_sql('id_empresario')} OR {is_invalid_integer_sql('descuento')}"
    assert to_multiset(read(tables.REJECTED_ROWS).drop("reason")) == to_multiset(
        run_sql(awkward, rejected_sql)
    )


def test_late_updates_do_not_overwrite_newer_emails(run_roughly, read, awkward):
    quarantine_table = tables.REJECTED_EMAIL_UPDATES
    users_df = run_roughly(
        jobs.stream_email_updates, tables.EMAIL_UPDATES, quarantine_table
    )
    assert to_multiset(users_df) == to_multiset(run_sql(awkward, sql.STREAMED_USERS))
    rejected_sql = f"SELECT row_id FROM email_updates WHERE id_usuario IS NULL OR {is_missing_sql('correo')}"
    assert to_multiset(read(quarantine_table).select("row_id")) == to_multiset(
        run_sql(awkward, rejected_sql)
    )


def test_uploads_load_exactly_once_in_any_order(run_roughly, read, awkward):
    ledger_df = run_roughly(
        jobs.stream_campaign_uploads, tables.UPLOADS, tables.MEMBERSHIPS
    )
    serial_load = brute_force.SerialLoad(awkward)
    assert to_multiset(read(tables.CONTACTS)) == to_multiset(
        serial_load.contacts.values()
    )
    assert to_multiset(read(tables.CAMPAIGN_COUNTRIES)) == to_multiset(
        serial_load.pairs
    )
    assert to_multiset(read(tables.DETAILS).drop("id_campania_eo")) == to_multiset(
        d[:2] for d in serial_load.details
    )
    membership_ids_df = read(tables.MEMBERSHIPS).select("id_campania_eo")
    assert to_multiset(membership_ids_df) == to_multiset(
        row[:1] for row in serial_load.memberships
    )

    expected = []
    for upload in brute_force.read_uploads(awkward):
        contact_keys = [record["id_empresario"] for record in upload.records]
        detail_counts = Counter(contact_keys * len(upload.attributes))
        expected += [
            (upload.upload_id, record_no, key, upload.campaign, detail_counts[key])
            for record_no, key in enumerate(contact_keys, 1)
            if key and upload.status == "ok"
        ]
    assert to_multiset(ledger_df.drop("id_campania_eo")) == to_multiset(expected)
    by_record_df, by_key_df = (
        ledger_df.orderBy("upload_id", c) for c in ("record_no", "id_campania_eo")
    )
    assert records(by_record_df) == records(by_key_df)
