"""Naive pure-Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import json
import re
from dataclasses import dataclass, field
from datetime import datetime

from dialbook.functions.cells import MISSING_TOKENS
from dialbook.tables import PERSONAL_COLUMNS
from tests.helpers import sign, read_table_rows

csv.field_size_limit(1 << 30)


def value(cell):
    return None if cell in MISSING_TOKENS else cell


def parse_time(text, *formats):
    for fmt in formats:
        try:
            parsed = datetime.strptime(text, fmt)
        except (TypeError, ValueError):
            continue
        if parsed.strftime(fmt.replace("%Y", f"{parsed.year:04d}")) == text:
            return parsed
    return None


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@dataclass
class Upload:
    upload_id: int
    campaign: int
    status: str
    attributes: list = field(default_factory=list)
    records: list = field(default_factory=list)


def parse_upload(content):
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        return ("bad_encoding",)
    header = next(filter(None, csv.reader(io.StringIO(text, newline=""))), None)
    if header is None:
        return ("empty",)
    names_valid = len(set(header) - {""}) == len(header)
    if (
        header[0] != "id_empresario"
        or set(header[:10]) != set(PERSONAL_COLUMNS)
        or not names_valid
    ):
        return ("bad_header",)
    try:
        rows = list(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        )[1:]
    except csv.Error:
        return ("bad_csv",)
    if any(len(cells) > len(header) for cells in rows):
        return ("bad_csv",)
    records = [
        dict.fromkeys(header) | dict(zip(header, map(value, cells))) for cells in rows
    ]
    discounts_valid = all(
        re.fullmatch(r"[+-]?[0-9]{1,18}(\.0+)?", r["descuento"] or "0") for r in records
    )
    return "ok" if discounts_valid else "bad_discount", header[10:], records


def read_uploads(source):
    rows = sorted(
        read_table_rows(source, "campaign_uploads"), key=lambda row: row["upload_id"]
    )
    return [
        Upload(r["upload_id"], r["id_campania"], *parse_upload(r["content"]))
        for r in rows
    ]


class SerialLoad:
    """Loads the valid uploads sequentially, one record at a time."""

    def __init__(self, source):
        def read_tuples(table):
            return [tuple(row.values()) for row in read_table_rows(source, table)]

        self.countries = read_tuples("paises")
        self.centres = read_tuples("centros")
        self.contacts = {row[0]: row for row in read_tuples("empresarios")}
        self.memberships = read_tuples("campania_eos")
        self.details = read_tuples("detalle_contactos")
        self.pairs = set(read_tuples("campanias_paises"))
        self.report = [self._load(upload) for upload in read_uploads(source)]

    def _load(self, upload):
        if upload.status != "ok":
            return upload.upload_id, False, 0, 0, 0, 0, 0, 0, None
        counts_before = len(self.contacts), len(self.details), len(self.pairs)
        valid_records = [
            record for record in upload.records if record["id_empresario"] is not None
        ]
        first_id = max((row[0] for row in self.memberships), default=0) + 1
        for record in reversed(valid_records):
            self.contacts[record["id_empresario"]] = self._contact(record)
        for membership_id, record in enumerate(valid_records, first_id):
            self.memberships.append(
                (membership_id, record["id_empresario"], upload.campaign)
            )
            self.pairs |= {
                (country_id, upload.campaign) for country_id in self._countries(record)
            }
            for other in valid_records:
                if other["id_empresario"] == record["id_empresario"]:
                    self.details += [
                        (name, other[name], membership_id) for name in upload.attributes
                    ]
        counts_after = len(self.contacts), len(self.details), len(self.pairs)
        return (
            *(
                upload.upload_id,
                True,
                len(upload.records) - len(valid_records),
                len(valid_records),
            ),
            len({record["id_empresario"] for record in valid_records}),
            *(after - before for after, before in zip(counts_after, counts_before)),
            first_id if valid_records else None,
        )

    def _countries(self, record):
        return [id_ for id_, name in self.countries if name and name == record["pais"]]

    def _contact(self, record):
        country_id = min(self._countries(record), default=None)
        lookup_key = [country_id, record["centro_alta"]]
        centre_ids = [
            id_
            for id_, *centre_key in self.centres
            if centre_key == lookup_key and None not in lookup_key
        ]
        return (
            record["id_empresario"],
            (record["nombre"] or "").replace(",", ""),
            *(record[name] or "" for name in ("mail", "telefono", "celular")),
            country_id,
            record["descuento"] and int(record["descuento"].partition(".")[0]),
            parse_time(
                record["fecha_alta"], "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"
            ),
            (
                record["sexo"]
                if record["sexo"] in ("Masculino", "Femenino")
                else "Default"
            ),
            min(centre_ids, default=None),
        )


def read_accepted_deliveries(source):
    """Yield each delivery that has a valid signature and valid JSON, with its parsed body."""
    for delivery in read_table_rows(source, "deliveries"):
        if delivery["signature"] == sign(delivery["body"]):
            try:
                yield delivery, json.loads((delivery["body"] or b"").decode())
            except ValueError:
                continue
