import csv
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dialbook import jobs, tables
from dialbook.plans.reports.attributes import find_frequent_values
from dialbook.plans.reports.reach import estimate_reach
from tests import brute_force
from tests.brute_force import value
from tests.helpers import to_multiset, records, read_table_rows


def test_call_sheet_export_is_partitioned_by_campaign(spark, awkward, destination):
    sheets_df = jobs.export_call_sheets(
        spark, awkward, destination, attributes=["Saldo", "no. 1"]
    )
    exported_rows = []
    for path in Path(destination).rglob("*.csv"):
        campaign_id = int(path.parent.name.removeprefix("id_campania="))
        with path.open(newline="", encoding="utf-8") as file:
            exported_rows += [
                (campaign_id, row["nombre"], row["Saldo"])
                for row in csv.DictReader(file)
            ]
    assert to_multiset(exported_rows) == to_multiset(
        sheets_df.select("id_campania", "nombre", "Saldo").fillna("")
    )


def test_exported_contacts_are_valid_uploads(spark, awkward, destination):
    exported_count = jobs.export_contacts_csv(spark, awkward, destination).count()
    paths = Path(destination).rglob("*.csv")
    uploads = [brute_force.parse_upload(path.read_bytes()) for path in paths]
    assert {upload[0] for upload in uploads} == {"ok"}
    assert sum(len(upload[2]) for upload in uploads) == exported_count


def test_reach_estimates_are_within_tolerance(spark, source):
    contacts_by_campaign = defaultdict(list)
    for row in read_table_rows(source, tables.CAMPAIGN_ROWS) + read_table_rows(
        source, tables.MEMBERSHIPS
    ):
        if value(row["id_empresario"]):
            contacts_by_campaign[row["id_campania"]].append(row["id_empresario"])
    total_contacts = len(set().union(*contacts_by_campaign.values()))
    estimates = records(jobs.approx_campaign_reach(spark, source))
    assert sorted(row["id_campania"] for row in estimates) == sorted(
        contacts_by_campaign
    )
    for row in estimates:
        contact_ids = contacts_by_campaign[row["id_campania"]]
        assert row["listed_rows"] == len(contact_ids)
        assert row["approx_contacts"] == pytest.approx(len(set(contact_ids)), rel=0.03)
        assert row["approx_all_contacts"] == pytest.approx(total_contacts, rel=0.03)


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, source
):
    details = [
        row
        for row in read_table_rows(source, tables.DETAILS)
        if value(row["valor_detalle"])
    ]
    value_counts = Counter(
        (row["nombre_detalle"], row["valor_detalle"]) for row in details
    )
    attribute_totals = Counter(row["nombre_detalle"] for row in details)
    actual = {
        row[:2]: row[2:]
        for row in to_multiset(jobs.frequent_attribute_values(spark, source))
    }
    assert {
        key for key, n in value_counts.items() if n >= 0.02 * attribute_totals[key[0]]
    } <= actual.keys()
    for key, (total, estimate) in actual.items():
        assert total == attribute_totals[key[0]]
        assert value_counts[key] >= 0.01 * total >= abs(estimate - value_counts[key])


def test_sketches_stay_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "'nota' AS nombre_detalle",
        "CASE WHEN id % 50 = 0 THEN 'día' WHEN id < 3900 THEN 'rare' ELSE string(id) END AS text",
        "id % 2 AS id_campania",
    )
    (heavy_hitter,) = records(
        find_frequent_values(df.withColumnRenamed("text", "valor_detalle"))
    )
    assert (heavy_hitter["valor_detalle"], heavy_hitter["approx_count"]) == (
        "día",
        pytest.approx(8000, abs=600),
    )

    listings_df = df.withColumnRenamed("text", "id_empresario")
    exact_counts = dict(
        listings_df.groupBy("id_campania")
        .agg(F.count_distinct("id_empresario"))
        .collect()
    )
    for row in records(estimate_reach(listings_df)):
        assert row["approx_contacts"] == pytest.approx(
            exact_counts[row["id_campania"]], rel=0.03
        )
        assert row["approx_all_contacts"] == pytest.approx(
            sum(exact_counts.values()), rel=0.03
        )


def test_similar_names_have_no_false_positives_and_high_recall(spark, source):
    contacts_by_country = defaultdict(list)
    for contact in read_table_rows(source, tables.CONTACTS):
        words = (value(contact["nombre"]) or "").lower().split(" ")
        trigrams = {word[i : i + 3] for word in words for i in range(len(word) - 2)}
        if trigrams and contact["id_pais"] is not None:
            contacts_by_country[contact["id_pais"]].append(
                (contact["id_empresario"], trigrams)
            )
    expected_pairs = to_multiset(
        (a, b, len(x & y) / len(x | y))
        for contacts in contacts_by_country.values()
        for (a, x), (b, y) in combinations(sorted(contacts), 2)
        if len(x & y) / len(x | y) >= 0.7
    )
    actual_pairs = to_multiset(jobs.similar_contact_names(spark, source))
    assert actual_pairs <= expected_pairs
    assert len(actual_pairs) >= 0.97 * len(expected_pairs)
