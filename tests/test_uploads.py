import os

from dialbook import jobs, tables
from dialbook.plans.uploads.parsing import split_uploads
from dialbook.plans.uploads.recovery import RECOVERED_UPLOADS
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS
from tests import brute_force
from tests.helpers import (
    HEADER,
    NOON,
    to_multiset,
    get_largest_partition_share,
    get_physical_plan,
    records,
    write_tables,
)


def test_statuses_match_csv_module(spark, source):
    expected = [
        (
            (u.upload_id, u.status, len(u.records), len(u.attributes))
            if u.status in ("ok", "bad_discount")
            else (u.upload_id, u.status, None, None)
        )
        for u in brute_force.read_uploads(source)
    ]
    assert to_multiset(jobs.validate_uploads(spark, source)) == to_multiset(expected)


def test_parsed_fields_match_csv_module(spark, source):
    numbered_records = [
        (upload, record_no, record)
        for upload in brute_force.read_uploads(source)
        for record_no, record in enumerate(upload.records, 1)
    ]
    assert to_multiset(jobs.read_uploaded_csv(spark, source)) == to_multiset(
        (upload.upload_id, record_no, *map(record.get, PERSONAL_COLUMNS))
        for upload, record_no, record in numbered_records
    )
    assert to_multiset(jobs.unpivot_uploaded_attributes(spark, source)) == to_multiset(
        (
            upload.upload_id,
            record_no,
            position,
            record["id_empresario"],
            name,
            record[name],
        )
        for upload, record_no, record in numbered_records
        for position, name in enumerate(upload.attributes, 11)
    )


def test_large_upload_is_distributed_across_partitions(
    spark, without_broadcasts, tmp_path
):
    content = "\n".join(
        [HEADER, *(f"{n},{'x' * 600}" for n in range(1, 2001))]
    ).encode()
    source = write_tables(tmp_path, campaign_uploads=[(1, 1, "a.csv", NOON, content)])
    lines_df = split_uploads(Warehouse(spark, source).read(tables.UPLOADS)).filter(
        "record_no > 0"
    )
    keys_df = lines_df.select("record_no", "id_empresario")
    assert to_multiset(keys_df) == to_multiset((n, f"{n}") for n in range(1, 2001))
    assert get_largest_partition_share(lines_df) < 0.2


def test_validation_scans_content_once(spark, awkward):
    assert (
        get_physical_plan(jobs.validate_uploads(spark, awkward)).count("FileScan") == 1
    )


def test_header_drift_compares_consecutive_valid_uploads(spark, source):
    latest_uploads, expected = {}, []
    for upload in brute_force.read_uploads(source):
        if upload.status == "ok":
            previous, latest_uploads[upload.campaign] = (
                latest_uploads.get(upload.campaign, upload),
                upload,
            )
            for name in set(upload.attributes) ^ set(previous.attributes):
                ids = upload.upload_id, upload.campaign, previous.upload_id
                expected.append(
                    (*ids, name, "added" if name in upload.attributes else "dropped")
                )
    assert to_multiset(jobs.upload_header_drift(spark, source)) == to_multiset(expected)


def test_bulk_load_matches_serial_load(spark, source, destination):
    expected = brute_force.SerialLoad(source)
    assert to_multiset(
        jobs.load_uploaded_files(spark, source, destination)
    ) == to_multiset(expected.report)
    read = Warehouse(spark, source, destination).read
    assert to_multiset(read(tables.CONTACTS)) == to_multiset(expected.contacts.values())
    assert to_multiset(read(tables.MEMBERSHIPS)) == to_multiset(expected.memberships)
    assert to_multiset(read(tables.DETAILS)) == to_multiset(expected.details)
    assert to_multiset(read(tables.CAMPAIGN_COUNTRIES)) == to_multiset(expected.pairs)
    assert to_multiset(
        read(tables.REJECTED_UPLOADS).select("upload_id", "reason")
    ) == to_multiset(
        (u.upload_id, u.status)
        for u in brute_force.read_uploads(source)
        if u.status != "ok"
    )


def test_csv_folder_loads_oldest_file_first(spark, empty, tmp_path, destination):
    for mtime_offset, (campaign_id, name) in enumerate([(9, "Older"), (4, "Newer")]):
        path = tmp_path / "inbox" / f"id_campania={campaign_id}" / "list.csv"
        path.parent.mkdir(parents=True)
        path.write_text(f"{HEADER}\n1,{name}\n")
        os.utime(path, (1000 + mtime_offset, 1000 + mtime_offset))
    jobs.load_uploaded_files(
        spark, empty, destination, csv_folder=str(tmp_path / "inbox")
    )
    read = Warehouse(spark, empty, destination).read
    assert to_multiset(read(tables.CONTACTS).select("nombre")) == to_multiset(
        [("Newer",)]
    )
    assert to_multiset(read(tables.MEMBERSHIPS)) == to_multiset(
        [(1, "1", 9), (2, "1", 4)]
    )


def test_recovery_restores_fields_of_malformed_files(spark, tmp_path, destination):
    # A synthetic CSV file, plus variants with defects typical of spreadsheet exports.
    valid_csv = f'{HEADER},Región\n07,"José ""P""\nRuiz",,,,Perú,5,,,,sur\n08,Eva\n'
    reordered_csv = valid_csv.replace(
        "id_empresario,nombre", "nombre,id_empresario"
    ).replace("08,Eva", "Eva,08")
    contents = [
        valid_csv.encode("latin-1"),
        valid_csv.replace(",", ";").replace("pais", " PAÍS").encode("utf-8-sig"),
        reordered_csv.replace(
            '07,"José ""P""\nRuiz"', '"José ""P""\nRuiz",07'
        ).encode(),
        valid_csv.replace(",mail", "").encode(),
        f'{valid_csv}09,"cut'.replace(",", "\t").encode(),
        f"{valid_csv}09{',x' * 11}".replace(",", "|").encode(),
        f"{valid_csv}09,José".encode()[:-1],
        valid_csv.encode("utf-16"),
        valid_csv.encode(),
    ]
    uploads = [
        (upload_id, 1, "a.csv", NOON, content)
        for upload_id, content in enumerate(contents)
    ]
    source = write_tables(tmp_path, campaign_uploads=uploads)
    assert to_multiset(
        jobs.recover_refused_uploads(spark, source, destination)
    ) == to_multiset(
        [
            (0, "bad_encoding", "encoding", "ok", 2),
            (1, "bad_header", "delimiter,headings", "ok", 2),
            (2, "bad_header", "order", "ok", 2),
            (3, "bad_header", "", "bad_header", None),
            (4, "bad_header", "delimiter", "bad_csv", None),
            (5, "bad_header", "delimiter", "bad_csv", None),
            (6, "bad_encoding", "", "bad_encoding", None),
            (7, "bad_encoding", "", "bad_encoding", None),
        ]
    )
    recovered = records(Warehouse(spark, source, destination).read(RECOVERED_UPLOADS))
    parsed = [brute_force.parse_upload(upload["content"]) for upload in recovered]
    assert parsed == [brute_force.parse_upload(valid_csv.encode())] * 3
