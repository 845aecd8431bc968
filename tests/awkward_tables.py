"""Small edge-case input tables. All data, including the malformed JSON, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq

from tests.support import create_arrow_table, listing, make_response, make_run

DAYS = [date(2024, 2, 24) + timedelta(offset) for offset in (0, 1, 2, 5, 6, 7, 15, 16)]
CUSTOMER_SCHEMA = "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"

IDS = [None, "", " ", " a", "a", "A", "é", "\uffee", "🍺", *"bcdefgh"]
FIELD_VALUES = {
    "name": [None, "", "Ale", " ale ", "Alé", "Ale🍺", 'Say "ale"\n', "Pale ale"],
    "brewery_type": [None, "", " ", "micro", " MICRO", "closed", "Closed ", "🍺" * 21],
    "street": [None, "", "1 Road", " 1 ROAD"],
    "city": [None, "", "Öst", " ÖST", "Port\t"],
    "state_province": [None, "", "01"],
    "country": [
        None,
        "",
        " ",
        "Velmora",
        "velmora ",
        "Quel/Amar",
        "007",
        "7",
        "%41='${x}'\\[*]\n",
    ],
    "phone": [None, "n/a", "(12) 345-67", "1234567", "123456"],
}
COORDINATES = [
    (None, None),
    (0.0, 0.0),
    (-0.0, 5.0),
    (0.0, 5.0),
    (math.nan, 5.0),
    (math.inf, 5.0),
    (None, 5.0),
    (180.0, 90.0),
    (-180.0, 10.0),
    (179.9999, 10.0),
    (-1e-20, -1e-20),
    (10.0, 91.0),
]

VALID_BODIES = [
    '[{"id":"a","country":"X","note":null},{"id":"a","country":""},{"id":null},{}]',
    ' [ {"id":7, "name":"\\ud83c\\udf7a \\"q\\"\\n", "brewery_type":true, "Country":"x"} ]\n',
    '[{"id":"","country":"007","a.b":{"c":[1]},"load_version":1,"record":2}]',
    "[]",
]
MALFORMED_BODIES = [
    "",
    " ",
    "null",
    '{"id":"a"}',
    '[{"id":"a"},{"id":',
    '[{"id":"a"}] trailing',
    '[{"id":"a"}][{"id":"b"}]',
    '[{"id":"a"}],[{"id":"b"}]',
    '[{"id":"a"}]]',
    '[{"id":"a"},null]',
    '[{"id":"a"},1]',
    '["{}"]',
    '[[{"id":"a"}]]',
    "[{'id':'a'}]",
    "<html></html>",
]
BAD_METADATA = [
    None,
    "<html></html>",
    '[{"total":1,"per_page":1}]',
    '{"total":1,"per_page":1} trailing',
    '{"total":1}',
    '{"total":"0","per_page":1}',
    '{"total":-1,"per_page":1}',
    '{"total":1.5,"per_page":1}',
    '{"total":"1\\n","per_page":1}',
    '{"total":" 1","per_page":1}',
    '{"total":true,"per_page":1}',
]


def build_tables():
    rng = random.Random(7)
    runs, responses = _build_fetch_logs(rng)
    return {
        "listings": _build_listings(rng),
        "extract_runs": runs,
        "page_responses": responses,
        "raw_files": _build_raw_files(),
        "country_aliases": [
            ("velmora", "Velmora"),
            ("007", "Ostrevia"),
            ("7", "Velmora"),
        ],
        "duplicate_reviews": [
            (
                n,
                *rng.choices([*IDS[1:], "unlisted"], k=2),
                datetime(2024, 3, 1 + n % 2),
                verdict,
            )
            for n, verdict in enumerate([True, False, None] * 8)
        ],
        "customer": [
            (1, "a", 7, 1.0, ""),
            (2, "", 7, math.nan, None),
            (3, None, None, None, None),
            (4, "a", 7, 2.5, ""),
        ],
    }


def write(output_dir, tables):
    for name, records in tables.items():
        table = create_arrow_table(
            records, CUSTOMER_SCHEMA if name == "customer" else name
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _build_listings(rng):
    def make_record():
        longitude, latitude = rng.choice(COORDINATES)
        fields = {name: rng.choice(choices) for name, choices in FIELD_VALUES.items()}
        return fields | {"longitude": longitude, "latitude": latitude}

    records_by_id = {key: make_record() for key in IDS}
    extracts = []
    for _ in DAYS[1:]:
        records_by_id |= {key: make_record() for key in rng.sample(IDS, 4)}
        sampled_records = [
            records_by_id[key] | {"id": key} for key in IDS if rng.random() < 0.75
        ]
        extracts.append(
            [make_record() | {"id": "a"} for _ in range(6)] + sampled_records
        )
    # Repeat an extract to simulate a source that is unchanged between two dates.
    extracts.insert(4, extracts[3])

    record_numbers, records = count(), []
    for day, extract in zip(DAYS, extracts):
        for fields in extract:
            row = listing(next(record_numbers), day, **fields)
            row["received_at"] += timedelta(rng.choice([0] * 8 + [1]))
            records += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(records)
    return records


def _build_fetch_logs(rng):
    run_ids = count(1)
    response_ids = count(1)
    runs = []
    responses = []

    def add_response(run_id, page, body, status=200):
        # These hours span a daylight saving time transition in some time zones.
        base_time = datetime(2024, 3, 10, rng.choice([1, 2]), 59, 59)
        row = make_response(
            next(response_ids),
            run_id,
            page,
            body,
            status,
            requested_at=base_time
            + timedelta(milliseconds=rng.choice([0, 0, 400, 1500, 90_001])),
            elapsed_ms=rng.choice([None, 0, 100, 2**31 - 1]),
            from_cache=rng.random() < 0.3,
        )
        responses.extend([row] * rng.choice([1, 1, 2]))

    def add_run(bodies, source_id, day, total=None):
        runs.append(
            make_run(
                next(run_ids), total or f"0{3 * len(bodies) - 1}", 3, source_id, day
            )
        )
        for page, body in enumerate(bodies, start=1):
            add_response(runs[-1]["run_id"], page, body)
        return runs[-1]["run_id"]

    add_run(["[]"], 1, DAYS[0])
    for day in DAYS[1:4]:
        add_run(VALID_BODIES, 1, day)
    for body in [*MALFORMED_BODIES, None]:
        add_run([VALID_BODIES[0], body], 1, DAYS[1])
    add_run(VALID_BODIES, 2, DAYS[1])
    add_run(["[]"], 2, DAYS[1])
    retried_run_id = add_run(["<html></html>"], 3, DAYS[1])
    for page in (1, 0, -1, 2):
        add_response(retried_run_id, page, VALID_BODIES[0])
    for status in (None, 399, 400, 429):
        add_response(add_run(VALID_BODIES[:2], 4, DAYS[3]), 1, VALID_BODIES[2], status)
    add_response(add_run(VALID_BODIES, 5, DAYS[4], total=7000), 1001, VALID_BODIES[0])
    add_response(999, 1, VALID_BODIES[0])
    for meta_body in BAD_METADATA:
        add_run(VALID_BODIES[:1], 6, DAYS[2])
        runs[-1]["meta_body"] = meta_body
    return runs, responses


def _build_raw_files():
    base_record = {
        "id": "a",
        "country": "X",
        "postal_code": "007",
        "longitude": 1.5,
        "note": None,
    }
    contents = {
        "2024-02-25/only broken.json": "[",
        "2024-02-26/a.json": [
            base_record | {"hours": {"opens": "9"}, "taps": 1},
            {"longitude": 2},
        ],
        "2024-02-26/none.json": [],
        "2024-02-27/other keys.json": [
            base_record | {"hours": {"days": [1], "opens": 9}}
        ],
        "2024-02-28/whole fraction.json": [base_record | {"taps": 2.0}],
        "2024-02-29/no fields.json": [{}, {}],
        "2024-03-01/mixed.json": [
            {
                "longitude": "12.5",
                "latitude": "n/a",
                "postal_code": 7,
                "tags": ["x", None],
            },
            {
                "longitude": "",
                "latitude": 1e21,
                "tags": "[1]",
                "taps": "5",
                "verified": "true",
            },
            {
                "longitude": "1e3",
                "latitude": "-3",
                "tags": [],
                "hours": "9",
                "verified": True,
            },
            {
                "longitude": "NaN",
                "latitude": True,
                "tags": {},
                "Name": "n",
                "name": "m",
                "x": None,
            },
            {"a`b c": 1, "extracted_at": "then"},
        ],
        "2024-03-02/empty text.json": [base_record, base_record | {"longitude": ""}],
        "2024-03-05/only empty.json": [],
    }
    for name in ("_under", ".dot", "a:b %41+[1]é", ""):
        contents[f"2024-03-01/{name}.json"] = [base_record]
    for invalid_path in (
        "2024-02-30/a.json",
        "None/a.json",
        "2024-3-1/a.json",
        "2024-03-01/old/a.json",
    ):
        contents[invalid_path] = [base_record]
    contents["2024-03-01/a.json.tmp"] = [base_record]
    for n, body in enumerate(VALID_BODIES + MALFORMED_BODIES):
        contents[f"2024-03-01/body-{n}.json"] = body
    return [
        (
            f"raw/extracted_at={path}",
            datetime(2024, 2, 29, 23, 59),
            content if isinstance(content, str) else json.dumps(content, indent=2),
        )
        for path, content in contents.items()
    ]
