"""Small test cases with expected results computed by hand, independently of the ``sql`` modules."""

import pytest

from dialbook import jobs, sample_feed, tables
from dialbook.plans.identity.clusters import MERGED_KEYS
from dialbook.sources.warehouse import Warehouse
from tests.helpers import NOON, to_multiset, make_campaign_rows, sign, write_tables

COUNTRIES = [(1, "Perú"), (2, "Twin"), (3, "Twin")]
CENTRES = [(10, 1, "Norte"), (20, 3, "Sur"), (21, 3, "Sur")]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **table_rows):
        return job(
            spark,
            write_tables(tmp_path, paises=COUNTRIES, centros=CENTRES, **table_rows),
        )

    return run_job


def test_reverted_value_starts_new_version(run):
    names_by_file = {1: "Ana", 2: "Ana", 4: "Eva", 7: "Ana"}
    rows = make_campaign_rows(
        *(
            (f, {"id_empresario": "A", "nombre": name})
            for f, name in names_by_file.items()
        )
    )
    history_df = run(jobs.contact_history, campaign_rows=rows)
    assert to_multiset(
        history_df.select("version", "from_file_id", "to_file_id", "files", "nombre")
    ) == to_multiset([(1, 1, 4, 2, "Ana"), (2, 4, 7, 1, "Eva"), (3, 7, None, 1, "Ana")])


def test_preview_distinguishes_changed_filled_and_blanked(run):
    contacts = [("A", "Ana", "a@x", "", None, 1, 5, None, "Default", None)]
    fields = {"id_empresario": "A", "nombre": "Eva", "pais": "Perú", "descuento": "5.0"}
    rows = make_campaign_rows(
        (1, fields | {"sexo": "Femenino"}), (1, {"id_empresario": "new"})
    )
    assert to_multiset(
        run(jobs.preview_contact_changes, campaign_rows=rows, empresarios=contacts)
    ) == to_multiset(
        [
            ("A", "nombre", "Ana", "Eva", "changed"),
            ("A", "mail", "a@x", "", "blanked"),
            ("A", "celular", None, "", "changed"),
            ("A", "sexo", "Default", "Femenino", "filled"),
        ]
    )


def test_file_quality_counts_each_defect(run):
    rows = make_campaign_rows(
        (
            1,
            {
                "id_empresario": "A",
                "pais": "Peru",
                "centro_alta": "Sur",
                "descuento": "12.5",
            },
        ),
        (1, {"id_empresario": "A", "pais": "Twin", "centro_alta": "Sur", "sexo": "F"}),
        (1, {"id_empresario": "A ", "fecha_alta": "2024-02-30", "sexo": "NaN"}),
        (1, {"id_empresario": "NA", "fecha_alta": "13/01/2024"}),
        (2, {"id_empresario": "A", "pais": "Perú", "centro_alta": "Norte"}),
    )
    assert to_multiset(
        run(jobs.campaign_file_quality, campaign_rows=rows)
    ) == to_multiset([(1, 4, 1, 1, 1, 1, 1, 2, 1), (2, 1, 0, 0, 0, 0, 0, 0, 0)])


def test_conflicts_compare_raw_text_with_first_row_in_file(run):
    first_row = {"id_empresario": "A", "descuento": "15", "mail": "NaN"}
    later_row = {"id_empresario": "A", "descuento": "15.0", "nombre": "Ana"}
    rows = make_campaign_rows(
        (1, first_row), (1, first_row), (1, later_row), (2, later_row)
    )
    assert to_multiset(
        run(jobs.duplicate_contact_conflicts, campaign_rows=rows)
    ) == to_multiset(
        [
            (3, "descuento", 1, "A", 1, "15", "15.0"),
            (3, "nombre", 1, "A", 1, None, "Ana"),
        ]
    )


def test_ambiguous_lookup_names_return_all_candidates(run):
    lookup_names = [("Twin", "Sur"), ("Perú", "Sur"), ("perú", "Norte")]
    rows = make_campaign_rows(
        *(
            (1, {"pais": country, "centro_alta": centre})
            for country, centre in lookup_names
        )
    )
    assert to_multiset(run(jobs.resolve_lookup_ids, campaign_rows=rows)) == to_multiset(
        [
            (1, 2, None, 3),
            (1, 3, 20, 3),
            (1, 3, 21, 3),
            (2, 1, None, 1),
            (3, None, None, 1),
        ]
    )


def test_incomplete_load_ranges_span_id_gaps_and_other_campaigns(run):
    memberships = [(1, "A", 7), (2, "A", 8), (5, "B", 7), (6, "C", 7), (9, "D", 7)]
    details = [("x", None, 6)]
    ranges_df = run(
        jobs.find_incomplete_loads, campania_eos=memberships, detalle_contactos=details
    )
    assert to_multiset(ranges_df) == to_multiset(
        [(7, 1, 5, 2, False), (7, 9, 9, 1, False), (8, 2, 2, 1, True)]
    )


def test_attribute_catalog_infers_narrowest_type_for_all_values(run):
    samples = {
        "i": ["15", "15.0", "15", "NaN"],
        "d": ["1", "2.5"],
        "t": ["2024-01-31"],
        "e": [""],
    }
    samples["s"] = ["1", "2024-01-31"]
    details = [
        (name, value, 1) for name, values in samples.items() for value in values
    ] + [("i", "x", 99)]
    catalog_df = run(
        jobs.attribute_catalog, campania_eos=[(1, "A", 7)], detalle_contactos=details
    )
    assert to_multiset(catalog_df.drop("id_campania")) == to_multiset(
        [
            ("i", 4, 1, 3, 2, 4, "integer"),
            ("d", 2, 1, 2, 2, 3, "decimal"),
            ("t", 1, 1, 1, 1, 10, "date"),
            ("e", 1, 1, 0, 0, None, "empty"),
            ("s", 2, 1, 2, 2, 10, "text"),
        ]
    )


def test_rollup_total_counts_distinct_contacts_across_campaigns(run):
    contacts = [
        ("A", "", "", "555", "", 1, None, None, "Default", 10),
        ("B", "", "", "nan", ""),
    ]
    memberships = [(1, "A", 7), (2, "A", 7), (3, "B", 7), (4, "A", 8), (5, "gone", 8)]
    rollup_df = run(
        jobs.campaign_reach_rollup, empresarios=contacts, campania_eos=memberships
    )
    assert to_multiset(
        rollup_df.filter("id_campania IS DISTINCT FROM 8")
    ) == to_multiset(
        [
            ("centre", 7, 1, 10, 2, 1, 1),
            ("centre", 7, None, None, 1, 1, 0),
            ("country", 7, 1, None, 2, 1, 1),
            ("country", 7, None, None, 1, 1, 0),
            ("campaign", 7, None, None, 3, 2, 1),
            ("total", None, None, None, 4, 2, 1),
        ]
    )


def test_overlap_ignores_duplicate_and_missing_keys(run):
    audiences = {7: ["A", "A", "B", "NaN"], 8: ["A", "C", "D"], 9: ["NaN", "a"]}
    memberships = [
        (key, campaign_id) for campaign_id, keys in audiences.items() for key in keys
    ]
    overlap_df = run(
        jobs.campaign_overlap, campania_eos=[(n, *m) for n, m in enumerate(memberships)]
    )
    assert to_multiset(overlap_df) == to_multiset([(7, 8, 2, 3, 1, 0.25)])


def test_payload_is_lost_only_if_no_retry_has_valid_signature(run):
    requests = [
        (b"1", sign(b"1").upper()),
        (b"1", sign(b"1")),
        (b"2", None),
        (b"2", ""),
    ]
    requests += [(b"3", f"sha256={sign(b'3')}"), (b"4", sign(b"4", "made-up key"))]
    deliveries = [
        (delivery_id, NOON, *request) for delivery_id, request in enumerate(requests)
    ]
    failures_df = run(sample_feed.diagnose_signature_failures, deliveries=deliveries)
    assert to_multiset(failures_df.drop("received_day")) == to_multiset(
        [
            ("upper_case", 1, 1, 0),
            ("absent", 2, 1, 1),
            ("prefixed", 1, 1, 1),
            ("mismatch", 1, 1, 1),
        ]
    )


def test_resumed_merge_records_each_key_once(spark, tmp_path, destination, monkeypatch):
    def fail_on_contacts(
        self, table, df, label=None, original_replace=Warehouse.replace
    ):
        if table == tables.CONTACTS:
            raise OSError("no space left")
        return original_replace(self, table, df, label)

    contacts = [("A", "Ana", "a@x"), ("B", "Ana", "a@x")]
    source = write_tables(tmp_path, empresarios=contacts, campania_eos=[(1, "B", 7)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace", fail_on_contacts)
        jobs.merge_duplicate_contacts(spark, source, destination)
    merged_df = jobs.merge_duplicate_contacts(spark, source, destination)
    counts_df = merged_df.select("id_empresario", "merged_contacts", "memberships")
    assert to_multiset(counts_df) == to_multiset([("A", 2, 1)])
    assert to_multiset(
        Warehouse(spark, source, destination).read(MERGED_KEYS)
    ) == to_multiset([("B", "A")])
