"""Small test tables sampled from edge-case values, skewed so one key has a third of the rows.

All data is synthetic, including the hashes and the malformed text.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from dialbook.tables import PERSONAL_COLUMNS
from tests.helpers import HEADER, NOON, sign

MISSING_VALUES = [None, "", "NaN", "nan", "N/A", "#N/A N/A"]
CONTACT_KEYS = [
    "007",
    "7",
    "7.0",
    "007 ",
    "e1",
    "E1",
    "\U0001f600",
    "\uff5e",
    *map(str, range(100, 400)),
]
CELL_VALUES = {
    "nombre": [
        "Ruiz, Ana,",
        "N,A",
        ",",
        ' "Pepe" ',
        "a\r\nb",
        "a\rb",
        "back\\",
        "#1",
        "ÉVA LÓPEZ",
    ],
    "mail": ["a@x.example", " A@X.example ", "no-at", "o'neil@x.example"],
    "telefono": [
        "0123456789",
        "123456789.0",
        "(012) 345-6789",
        "12.0",
        "1.0\n",
        ".0",
        "1.0.0",
    ],
    "celular": ["+99 5550001", "995550001.0", "000", "٣٣٣٣٣٣٣.0"],
    "pais": [
        "Perú",
        "Perú",
        "Peru\u0301",
        "peru ",
        "Twin",
        "Twin",
        "Chile",
        "Atlantis",
        " ",
    ],
    "descuento": ["15", "15.0", "05", "+20", "-5.000", "999999999999999999"],
    "fecha_alta": [
        *(
            "2024-07-03",
            "07/03/2024",
            "2024-03-10 02:30:00",
            "0001-01-01",
            "1582-10-10",
        ),
        *("9999-12-31 23:59:59", "0000-01-01", "2024-02-30", "2024-7-3", "2024-07-03 "),
        *(
            "2024-07-03 24:00:00",
            "2024-07-03 10:00:60",
            "25/12/2024",
            "31/01/2024",
            "2024-07-03\n",
        ),
    ],
    "sexo": ["Femenino", "Masculino", "Default", "femenino", "Femenino "],
    "centro_alta": ["Norte", "Norte", "Sur", "norte", "Nort", "Lejos"],
}
BAD_DISCOUNTS = ["12.5", "20%", " 5", "5\n", "1.", "1" * 19]
ATTRIBUTE_VALUES = [
    "1",
    "15.0",
    "-2.5",
    "2024-07-03",
    "x",
    "\U0001f600",
    "\uff5e",
    'a,"b"\n',
    " ",
]
TIMESTAMPS = [
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(1, 1, 1),
    datetime(2024, 7, 3, 0, 0, 0, 5),
]


def build(seed=1):
    rng = random.Random(seed)
    tables = {
        "paises": [
            (1, "Perú"),
            (2, "Chile"),
            (9, "Twin"),
            (4, "Twin"),
            (5, None),
            (6, "NaN"),
        ],
        "centros": [
            *(
                (10, 1, "Norte"),
                (11, 2, "Norte"),
                (13, 4, "Sur"),
                (12, 4, "Sur"),
                (14, 9, "Sur"),
            ),
            *((15, 9, "Norte"), (16, None, "Norte"), (17, 1, None), (18, 1, "N/A")),
            (19, 77, "Sur"),
        ],
        "campanias_paises": [(1, 1), (2, 1), (77, 2), (1, 50)],
        "campaign_rows": _generate_campaign_rows(rng),
        "campaign_uploads": _generate_uploads(rng),
        "deliveries": _generate_deliveries(rng),
        "empresarios": _generate_contacts(rng),
        **_generate_memberships_and_calls(rng),
        **_generate_users(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_choice(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _random_cell(rng, pool):
    return rng.choice(MISSING_VALUES if rng.random() < 0.2 else pool)


def _generate_person(rng):
    key = _random_cell(rng, CONTACT_KEYS[: rng.choice([8, len(CONTACT_KEYS)])])
    # Most rows of a contact repeat the same values, as they do in real files.
    cell_rng = random.Random(str(key)) if rng.random() < 0.6 else rng
    return {
        "id_empresario": key,
        **{name: _random_cell(cell_rng, pool) for name, pool in CELL_VALUES.items()},
    }


def _generate_campaign_rows(rng):
    rows = []
    for row_id in rng.sample(range(-500, 10**6), 1800) + [-(2**63), 2**63 - 1]:
        file_id = _skewed_choice(rng, 3, range(-2, 20))
        metadata = {"row_id": row_id, "file_id": file_id, "received_at": NOON}
        attributes = {
            name: _random_cell(rng, ATTRIBUTE_VALUES)
            for name in ("segmento", "saldo", "nota")
        }
        campaign_id = rng.randrange(3) if file_id == 7 else file_id % 5
        rows.append(
            {
                **metadata,
                "id_campania": campaign_id,
                **_generate_person(rng),
                **attributes,
            }
        )
    for row, file_id, discount in zip(rows, range(14, 20), BAD_DISCOUNTS):
        row.update(file_id=file_id, descuento=discount)
    rows[0]["id_empresario"] = None
    return rows


def _generate_upload_content(rng):
    personal_columns = [PERSONAL_COLUMNS[0], *rng.sample(PERSONAL_COLUMNS[1:], 9)]
    attribute_columns = rng.sample(
        ["saldo", "Saldo", "no. de `pedido`", "a,b", "NA"], rng.randrange(4)
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
    writer.writerow(personal_columns + attribute_columns)
    for _ in range(rng.randrange(25)):
        person = _generate_person(rng)
        cells = [person[name] for name in personal_columns] + [
            _random_cell(rng, ATTRIBUTE_VALUES) for _ in attribute_columns
        ]
        writer.writerow(cells[: rng.choice([0, 1, 7, 11, 99, 99, 99, 99])])
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))


def _generate_uploads(rng):
    long_cell = '""\n' * 50_000
    edge_cases = ["", "\ufeff", "\r\n\n", f"\n\n{HEADER}\nk", f"\ufeff\ufeff{HEADER}"]
    edge_cases += [HEADER.replace(",", ";"), HEADER.replace(",mail", "")]
    suffixes = [
        "",
        ",",
        ",a,a",
        ",mail",
        ',"cut',
        '\nk,"open',
        "\nk" + "," * 10,
        '\nk,5" tall',
    ]
    suffixes += [",x\nk,,,,,,12.5,,,,y", '\n""\n \n', f'\nk,"{long_cell}"']
    edge_cases += [HEADER + suffix for suffix in suffixes]
    valid_contents = [_generate_upload_content(rng) for _ in range(14)]
    contents = [
        *valid_contents,
        *valid_contents[:2] * 3,
        None,
        f"{HEADER}\nk,José".encode("latin-1"),
    ]
    contents += [text.encode() for text in edge_cases]
    upload_ids = rng.sample(range(1000), len(contents))
    return [
        (i, rng.randrange(2), "a.csv", NOON, content)
        for i, content in zip(upload_ids, contents)
    ]


def _generate_deliveries(rng):
    event_times = [
        "2024-09-05T11:59:58Z",
        "2024-09-05T12:00:07Z",
        "2024-03-10T02:30:00Z",
    ]
    field_values = {
        "evento": ["ev-1", "", 5],
        "guia": ["G1", "G1", "G2", "g1", "", 7, None],
        "estatus": ["creado", "en_tránsito", True],
        "fecha": [
            *event_times,
            *event_times,
            "2024-02-30T00:00:00Z",
            "2024-09-05T11:59:58",
            0,
        ],
        "id_empresario": ["007", "007", "E1", "nobody", "", 7],
        "paqueteria": [{"nombre": "Ruta"}, {"nombre": 1}, "Ruta", [{"nombre": "Ruta"}]],
        "paquetes": [
            [
                {"sku": "K1", "piezas": 2, "peso": 0.1},
                {"sku": 1, "piezas": 2.0, "peso": "1"},
            ],
            [{"piezas": 2**63, "peso": 3}, {"piezas": -1, "peso": 1e30}, None, 4, []],
            *([], {"sku": "K1"}, "[1]"),
        ],
        "a/b~c": [{"": {}}, [[1, [False]], None]],
    }
    bodies = [
        None,
        b"",
        b" ",
        b"null",
        b" 1.5e3 ",
        b'"x"',
        b"true",
        b"[]",
        b"{}",
        b'"\xff"',
        b"{",
    ]
    bodies += [b"[" * 30 + b"]" * 30, b'{"\\u0067uia":"\\ud83d\\ude00"}']
    bodies += [b'[{"evento":"x"}]', b"01"]
    for _ in range(120):
        event = {
            name: rng.choice(pool)
            for name, pool in field_values.items()
            if rng.random() < 0.9
        }
        json_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, 1]),
        }
        bodies.append(json.dumps(event, **json_options).encode())
    requests = [(body, sign(body)) for body in bodies[:-10]]
    for body in rng.choices(bodies, k=120):
        signature = sign(body)
        invalid_signatures = [
            None,
            "",
            signature.upper(),
            f"sha256={signature}",
            f"{signature} ",
            signature[:32],
        ]
        requests.append(
            (body, rng.choice([signature] * 5 + invalid_signatures + [sign(body, "x")]))
        )
    base_times = [NOON, NOON, datetime(2024, 3, 10, 2)]
    return [
        (
            delivery_id,
            rng.choice(base_times) + timedelta(seconds=rng.uniform(0, 5000)),
            *request,
        )
        for delivery_id, request in enumerate(requests)
    ]


def _generate_contacts(rng):
    contacts = [
        {
            **_generate_person(rng),
            "id_empresario": key,
            "id_pais": rng.choice([None, 1, 2, 4, 5, 77]),
            "descuento": rng.choice([None, 15, -(10**17)]),
            "fecha_alta": rng.choice(TIMESTAMPS),
            "id_centro_alta": rng.choice([None, 10, 11, 12, 16, 18, 99]),
        }
        for key in ["", "NaN", "007", "E1", *CONTACT_KEYS[6:200]]
    ]
    # Chain contacts so that each mobile is the next contact's landline, and add shared emails
    # at and just above the limit on contacts per address.
    for i, contact in enumerate(rng.sample(contacts, 45)):
        contact.update(telefono=f"0555{i:04d}", celular=f"555{i + 1:04d}.0")
    for i, contact in enumerate(contacts[-41:]):
        contact["mail"] = "twenty@x.example" if i < 20 else "twenty-one@x.example"
    return contacts


def _generate_memberships_and_calls(rng):
    ids = rng.sample(range(1, 9000), 1500)
    memberships = [
        (
            i,
            _skewed_choice(rng, "007", CONTACT_KEYS + MISSING_VALUES),
            _skewed_choice(rng, 1, range(6)),
        )
        for i in ids
    ]
    memberships += [(9001, "E1", 40), (9005, None, 40), (9002, "E1", 41)]
    values_by_attribute = {
        **dict.fromkeys(["saldo", "Saldo", "nota", "segmento"], ATTRIBUTE_VALUES),
        **{
            "whole": ATTRIBUTE_VALUES[:2],
            "decimal": ATTRIBUTE_VALUES[:3],
            "date": ATTRIBUTE_VALUES[3:4],
            "": MISSING_VALUES,
        },
    }
    details = [
        (
            name,
            _random_cell(rng, values_by_attribute[name]),
            _skewed_choice(rng, ids[0], [*ids, -1]),
        )
        for name in rng.choices(list(values_by_attribute), k=2000)
    ]
    start_times = [
        None,
        NOON,
        *(NOON - timedelta(hours=2, microseconds=m) for m in (0, 1)),
        *TIMESTAMPS,
    ]
    calls = [
        (
            *(
                call_id,
                _skewed_choice(rng, ids[0], [*ids[:200], None, -1]),
                rng.choice([None, 1, 2, 99]),
            ),
            *(rng.choice(start_times), rng.choice([None, 30])),
            *(
                rng.choice([None, "contestada", "Contestada"]),
                rng.choice([None, True, False]),
            ),
        )
        for call_id in range(1500)
    ]
    return {
        "campania_eos": memberships,
        "detalle_contactos": details,
        "registro_llamadas": calls,
    }


def _generate_users(rng):
    hash_body = "a" * 22 + "./" * 15 + "Z"
    hashes = [
        f"${version}${cost:02d}${hash_body}"
        for version in ("2a", "2x")
        for cost in (3, 4, 12, 32)
    ]
    hashes += [
        None,
        "",
        "nan",
        f"$2b$12${hash_body}\n",
        f"$2b$12${hash_body[1:]}",
        f"$2y$31${hash_body[::-1]}",
    ]
    emails = [*CELL_VALUES["mail"], "É@x.example", "é@x.example", "b@x.example"]
    users = [
        (i, f"User {i}", _random_cell(rng, emails), password_hash)
        for i, password_hash in enumerate(hashes * 2)
    ]
    updates = [
        (
            row_id,
            _skewed_choice(rng, 1, [None, 99, -1, *range(15)]),
            _random_cell(rng, emails),
        )
        for row_id in rng.sample(range(10**6), 1500)
    ]
    return {"usuarios": users, "email_updates": updates}
