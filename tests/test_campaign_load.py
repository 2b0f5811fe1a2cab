from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialbook import jobs, tables
from dialbook.plans.campaigns import sql
from dialbook.sources.warehouse import Warehouse
from tests.brute_force import edit_distance, value
from tests.helpers import (
    HEADER,
    SCHEMAS,
    to_multiset,
    make_campaign_rows,
    create_df,
    read_table_rows,
    write_tables,
)

FINAL_TABLES = {
    tables.CONTACTS: sql.CONTACTS_AFTER_LOAD,
    tables.MEMBERSHIPS: sql.MEMBERSHIPS_AFTER_LOAD,
    tables.DETAILS: sql.DETAILS_AFTER_LOAD,
    tables.CAMPAIGN_COUNTRIES: sql.COUNTRIES_AFTER_LOAD,
}


def make_edge_case_rows():
    """Return synthetic rows with null keys and values, a rejected file, and one duplicate row."""
    rows = make_campaign_rows(
        (1, {"id_empresario": "A", "fecha_alta": "7/5/2024", "nota": "x"}),
        (1, {"fecha_alta": "13/5/2024"}),
        (2, {"id_empresario": "B"}),
        (2, {"descuento": "half"}),
        (None, {"id_empresario": "C", "fecha_alta": "5.7.2024"}),
    )
    return [*rows, rows[0]]


def test_load_summary_counts_each_existing_table_once(spark, tmp_path, destination):
    source = write_tables(
        tmp_path,
        campaign_rows=make_edge_case_rows(),
        empresarios=[("A",), ("Z",)],
        campania_eos=[(1, None, 1)],
        detalle_contactos=[("nota", None, 1)] * 2,
    )
    summary_df = jobs.load_campaign(spark, source, destination, load_id="july")
    expected = [
        (tables.CONTACTS, 2, 1, 1, 3),
        (tables.MEMBERSHIPS, 1, 3, 0, 4),
        (tables.DETAILS, 2, 16, 0, 18),
        (tables.CAMPAIGN_COUNTRIES, 0, 0, 0, 0),
    ]
    assert to_multiset(summary_df) == to_multiset(expected)
    new_details_df = create_df(spark, SCHEMAS[tables.DETAILS], [("nota", "later", 1)])
    Warehouse(spark, source, destination).append(tables.DETAILS, new_details_df)
    assert to_multiset(
        jobs.load_campaign(spark, source, destination, load_id="july")
    ) == to_multiset(expected)
    # The plan scans the four existing tables, the four write outputs, and the loaded keys.
    assert summary_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 9


def test_load_preserves_existing_campaign_country_pairs(spark, tmp_path, destination):
    source = write_tables(tmp_path, campanias_paises=[(1, 1), (1, 1)])
    assert to_multiset(
        jobs.load_campaign_countries(spark, source, destination)
    ) == to_multiset([(1, 1)])
    assert (
        Warehouse(spark, source, destination).read(tables.CAMPAIGN_COUNTRIES).count()
        == 2
    )


def test_date_format_is_inferred_per_file(spark, tmp_path):
    july = datetime(2024, 7, 5)
    may = datetime(2024, 5, 7)
    cases = [
        (1, "ambiguous", "7/5/2024", july),
        (2, "day first", "7/5/2024", may),
        (2, None, "13/5/2024", None),
        (2, "iso", "2024-07-05", july),
        (3, "points", "05.07.2024", july),
        (3, "short points", "5.7.2024", july),
        (3, "outvoted", "07/05/2024", None),
        (3, "padded", "5.7.2024 ", None),
        (3, "unreal", "30.2.2024", None),
    ]
    rows = make_campaign_rows(
        *((f, {"id_empresario": k, "fecha_alta": cell}) for f, k, cell, _ in cases)
    )
    source = write_tables(tmp_path, campaign_rows=rows[:4], partner_rows=rows[4:])
    loaded_df = jobs.load_campaign_with_date_layouts(spark, source)
    expected = [(key, date) for _, key, _, date in cases if key]
    assert to_multiset(loaded_df.select("id_empresario", "fecha_alta")) == to_multiset(
        expected
    )


def test_csv_load_handles_duplicate_contact(spark, tmp_path, destination):
    source = write_tables(tmp_path, paises=[(1, "Perú"), (2, "Chile")])
    path = tmp_path / "july.csv"
    lines = [f"{HEADER},saldo,Saldo,a.b", '07,"Ruiz, Ana",,,,Perú,,,,,1']
    lines += ['07,tv 55" negra,,,,Chile', ",x", '08,"cut']
    path.write_text("\n".join(lines), encoding="utf-8")
    jobs.load_campaign_file(spark, source, destination, csv_file=str(path), campaign=68)
    read_table = Warehouse(spark, source, destination).read
    assert to_multiset(read_table(tables.CONTACTS)) == to_multiset(
        [("07", "Ruiz Ana", "", "", "", 1, None, None, "Default", None)]
    )
    assert to_multiset(read_table(tables.MEMBERSHIPS)) == to_multiset(
        [(1, "07", 68), (2, "07", 68)]
    )
    details = to_multiset(read_table(tables.DETAILS).drop("id_campania_eo"))
    assert details == {
        ("saldo", "1"): 2,
        ("saldo", None): 2,
        ("Saldo", None): 4,
        ("a.b", None): 4,
    }
    assert to_multiset(read_table(tables.CAMPAIGN_COUNTRIES)) == to_multiset(
        [(1, 68), (2, 68)]
    )
    rejected_df = read_table(tables.REJECTED_RECORDS)
    assert to_multiset(rejected_df.select("row_id", "reason")) == to_multiset(
        [(4, "missing_key")]
    )
    malformed_df = read_table(tables.REJECTED_CSV_RECORDS).drop("file")
    assert to_multiset(malformed_df) == to_multiset([(5, '08,"cut', "broken_quotes")])


@pytest.mark.parametrize("text", ["", "nombre,id_empresario\n", f"{HEADER},a,a\n"])
def test_csv_load_rejects_invalid_header(spark, empty, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(ValueError, match="header of a campaign file"):
        jobs.load_campaign_file(
            spark, empty, csv_file=str(tmp_path / "a.csv"), campaign=1
        )


@pytest.mark.parametrize(
    "job", [jobs.load_campaign_contacts, jobs.merge_contacts_keep_filled]
)
def test_contact_upsert_preserves_extra_columns_and_is_idempotent(
    spark, awkward, destination, job
):
    warehouse = Warehouse(spark, awkward, destination)
    existing_df = warehouse.read(tables.CONTACTS).withColumn("agent", F.lit("Leo"))
    warehouse.replace(tables.CONTACTS, existing_df)
    first_run_df = job(spark, awkward, destination)
    assert (
        first_run_df.filter("agent = 'Leo'").count()
        == existing_df.count()
        < first_run_df.count()
    )
    assert to_multiset(job(spark, awkward, destination)) == to_multiset(first_run_df)


def test_reload_appends_memberships_but_enrolment_skips_existing(
    spark, awkward, destination
):
    initial_count = len(read_table_rows(awkward, tables.MEMBERSHIPS))
    first_df, second_df = (
        jobs.load_campaign_memberships(spark, awkward, destination) for _ in range(2)
    )
    assert second_df.select(
        "id_campania_eo"
    ).distinct().count() - initial_count == 2 * (first_df.count() - initial_count)
    assert jobs.enrol_new_members_only(spark, awkward, destination).isEmpty()


def test_unresolved_names_get_closest_match_by_edit_distance(spark, source):
    countries = [
        (c["id_pais"], c["nombre"]) for c in read_table_rows(source, tables.COUNTRIES)
    ]
    names_by_scope = {None: countries} | {id_: [] for id_, _ in countries}
    for centre in read_table_rows(source, tables.CENTRES):
        if centre["id_pais"] is not None and centre["id_pais"] in names_by_scope:
            names_by_scope[centre["id_pais"]].append(
                (centre["id_centro"], centre["nombre_centro"])
            )
    unresolved_counts = Counter()
    for row in read_table_rows(source, tables.CAMPAIGN_ROWS):
        country_ids = [
            id_ for id_, name in countries if name and name == value(row["pais"])
        ]
        scope = min(country_ids, default=None)
        name = value(row["pais" if scope is None else "centro_alta"])
        if name and all(name != candidate for _, candidate in names_by_scope[scope]):
            unresolved_counts[scope, name] += 1

    def build_expected_row(scope, name):
        distances = [
            (edit_distance(name.strip(" ").lower(), candidate.strip(" ").lower()), id_)
            for id_, candidate in names_by_scope[scope]
            if candidate is not None
        ]
        distance, id_ = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        lookup_type = "pais" if scope is None else "centro"
        return lookup_type, scope, name, unresolved_counts[scope, name], id_, distance

    assert to_multiset(jobs.unresolved_lookup_names(spark, source)) == to_multiset(
        build_expected_row(*key) for key in unresolved_counts
    )
