"""Tests for the table state persisted by maintenance jobs that rewrite tables."""

import pytest

from dialbook import jobs, tables
from dialbook.plans.identity.clusters import MERGED_KEYS
from dialbook.sources.warehouse import Warehouse
from tests.helpers import to_multiset, records, read_table_rows

MEMBERSHIP_ID_COLUMN = "id_campania_eo"


@pytest.fixture
def run(spark, awkward, destination):
    return lambda job, **options: records(job(spark, awkward, destination, **options))


@pytest.fixture
def before(awkward):
    return lambda table: read_table_rows(awkward, table)


@pytest.fixture
def after(spark, awkward, destination):
    return lambda table: to_multiset(Warehouse(spark, awkward, destination).read(table))


def remap_column(rows, column, mapping):
    return to_multiset(
        row | {column: mapping.get(row[column], row[column])} for row in rows
    )


def test_deduplicating_memberships_remaps_details_and_calls(run, before, after):
    id_mapping = {
        row[MEMBERSHIP_ID_COLUMN]: row["kept_id"]
        for row in run(jobs.collapse_repeated_memberships)
    }
    assert after(tables.MEMBERSHIPS) == to_multiset(
        row
        for row in before(tables.MEMBERSHIPS)
        if row[MEMBERSHIP_ID_COLUMN] not in id_mapping
    )
    for table in (tables.DETAILS, tables.CALLS):
        assert after(table) == remap_column(
            before(table), MEMBERSHIP_ID_COLUMN, id_mapping
        )
    assert id_mapping and not run(jobs.collapse_repeated_memberships)


def test_purge_affects_only_target_campaign(run, before, after):
    run(jobs.purge_campaign, campaign=2)
    purged_ids = {
        row[MEMBERSHIP_ID_COLUMN]: None
        for row in before(tables.MEMBERSHIPS)
        if row["id_campania"] == 2
    }
    for table in (tables.MEMBERSHIPS, tables.CAMPAIGN_COUNTRIES):
        assert after(table) == to_multiset(
            row for row in before(table) if row["id_campania"] != 2
        )
    assert after(tables.DETAILS) == to_multiset(
        row
        for row in before(tables.DETAILS)
        if row[MEMBERSHIP_ID_COLUMN] not in purged_ids
    )
    assert after(tables.CALLS) == remap_column(
        before(tables.CALLS), MEMBERSHIP_ID_COLUMN, purged_ids
    )


def test_merging_contacts_remaps_memberships(run, before, after):
    merged_rows = run(jobs.merge_duplicate_contacts)
    key_mapping = dict(after(MERGED_KEYS).elements())
    assert after(tables.CONTACTS) == to_multiset(
        list(row.values())[:10] for row in merged_rows
    )
    assert len(merged_rows) + len(key_mapping) == len(before(tables.CONTACTS))
    assert set(key_mapping.values()) <= {row["id_empresario"] for row in merged_rows}
    expected = remap_column(before(tables.MEMBERSHIPS), "id_empresario", key_mapping)
    assert after(tables.MEMBERSHIPS) == expected


def test_removes_duplicate_details(run, before, after):
    run(jobs.dedupe_details)
    assert after(tables.DETAILS) == to_multiset(
        set(to_multiset(before(tables.DETAILS)))
    )


def test_removes_duplicate_calls(run, before, after):
    removed_ids = {row["id_registro"] for row in run(jobs.dedupe_call_records)}
    assert after(tables.CALLS) == to_multiset(
        call for call in before(tables.CALLS) if call["id_registro"] not in removed_ids
    )
    assert removed_ids and not run(jobs.dedupe_call_records)


def test_contact_repair_is_idempotent(run):
    assert any(row["repaired"] for row in run(jobs.repair_stored_contacts))
    assert not any(row["repaired"] for row in run(jobs.repair_stored_contacts))
