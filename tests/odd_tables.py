"""Generate small edge-case input tables with nulls, ties, duplicates and malformed text.

All values, including the corrupted JSON, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 1, tzinfo=UTC)

STATES = [
    *["Velmarrow"] * 12,
    *(
        None,
        "",
        " ",
        "\t\n",
        "Unknown",
        "ALL",
        "01",
        "1",
        "null",
        "..",
        "zone=7%b",
        "a}b{c",
    ),
    *("velmarrow", "Velmarow", " Velmarrow\xa0", "Vel/marrow", "Vel:_marrow", "VEL"),
    *("Käarnt", "KÄARNT", "🍺 land", "L'Orv", "__HIVE_DEFAULT_PARTITION__", "x" * 249),
]
TYPES = [
    "micro",
    "micro",
    "nano",
    "closed",
    None,
    "",
    "unknown",
    "Unknown",
    "micro ",
    "ALL",
]
NAMES = [
    None,
    "",
    "\u2003",
    "Oar",
    "oar",
    'The "Oar" }, {',
    "a\\",
    "Two\nlines",
    "é🍺",
    "n" * 300,
]
CITIES = [
    None,
    "",
    " ",
    "Unknown",
    "Elb",
    " Elb",
    "elb",
    "Orv",
    "Zeb",
    "Ulv",
    "é" * 130,
    "%" * 90,
]

_HOUR = timedelta(hours=1)
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_LISTING_FIELDS = {"name": _TEXT, "brewery_type": _TEXT, "city": _TEXT, "state": _TEXT}
_INVALID_ARRAY_PAYLOADS = [
    "",
    "<html>busy</html>",
    '{"message":"no"}',
    "null",
    "[1]",
    '[{"id":1},null]',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables to ``output_dir`` as Parquet files."""
    random = Random(seed)
    for builder in _BUILDERS:
        schema, rows = builder(random)
        random.shuffle(rows)
        table = pa.Table.from_pylist(rows, pa.schema(schema))
        pq.write_table(table, output_dir / f"{builder.__name__}.parquet")


def breweries(random: Random) -> tuple[dict, list[dict]]:
    coordinates = [
        None,
        (None, None),
        (1.5, None),
        (90.0, -180.0),
        (91.0, 0.0),
        (-0.5, 1e-9),
    ]
    update_times = [
        None,
        START,
        START + timedelta(microseconds=1),
        datetime(2025, 1, 1, tzinfo=UTC),
    ]
    rows = [
        _random_listing(random)
        | {
            "id": random.choice([0, -(2**63), 2**63 - 1, *range(-5, 150)]),
            "street": random.choice([None, " ", "1 Quay"]),
            "postal_code": random.choice([None, "", "00123", "7"]),
            "country": random.choice([None, "", "Unknown", "Ulvoora", "a/b"]),
            "phone": random.choice(
                [None, "n/a", "123456", f"+9 {random.randrange(400):07}"]
            ),
            "website_url": random.choice(
                [
                    None,
                    "http://",
                    "none",
                    f" HTTPS://www.{random.randrange(300)}.example// ",
                ]
            ),
            "geo": random.choice(coordinates),
            "tags": random.choice([None, [], [None], ["sour", "sour", ""]]),
            "updated_at": random.choice([*update_times, START + timedelta(days=10)]),
        }
        for _ in range(400)
    ]
    address_columns = ("street", "address_2", "city", "state", "postal_code", "country")
    schema = {
        "id": _LONG,
        **dict.fromkeys(
            ("name", "brewery_type", *address_columns, "phone", "website_url"), _TEXT
        ),
        "geo": pa.struct({"lat": pa.float64(), "lon": pa.float64()}),
        "tags": pa.list_(_TEXT),
        "updated_at": _TIME,
    }
    return schema, rows + rows[:30]


def api_responses(random: Random) -> tuple[dict, list[dict]]:
    rows = []

    def add_response(
        scan_id: int, page: int, attempt: int, status: int | None, body: str | None
    ) -> None:
        rows.append(
            {
                "response_id": len(rows),
                "scan_id": scan_id,
                "page": page,
                "attempt": attempt,
                "requested_at": START + timedelta(minutes=20 * scan_id),
                "status": status,
                "retry_after": random.choice([None, None, 0, -1, 2]),
                "latency_ms": random.choice([None, 0, 5, 5, random.randrange(900)]),
                "body": body,
            }
        )

    for scan_id in range(90):
        last_page = random.randrange(1, 5)
        for page in range(random.choice([0, 1, 1, 1, 1, 2]), last_page + 2):
            num_failures = random.choice([0, 0, 0, 0, 0, 1, 1, 2, 3, 4])
            for attempt in range(num_failures):
                status = random.choice([None, 500, 502, 504, 504, 413, 429, 503, 404])
                add_response(
                    scan_id,
                    page,
                    max(attempt, 1),
                    status,
                    random.choice([None, "[]", "[{}]"]),
                )
            valid_body = (
                random.choice(["[]", " { } ", "[\n]"])
                if page == last_page
                else _random_json_array(random)
            )
            for _ in range(random.choice([1] * 10 + [0, 2])):
                body = random.choice(
                    [valid_body] * 60
                    + [
                        None,
                        valid_body[:-1],
                        valid_body + "]",
                        *_INVALID_ARRAY_PAYLOADS,
                    ]
                )
                add_response(
                    scan_id,
                    page,
                    num_failures + 1,
                    random.choice([200, 200, 304]),
                    body,
                )
    add_response(90, 0, 1, 200, "[]")
    schema = {"response_id": _LONG, "scan_id": _LONG, "page": _INT, "attempt": _INT}
    schema |= {
        "requested_at": _TIME,
        "status": _INT,
        "retry_after": _INT,
        "latency_ms": _INT,
    }
    return schema | {"body": _TEXT}, rows


def bronze_files(random: Random) -> tuple[dict, list[dict]]:
    valid = [_random_json_array(random) for _ in range(40)]
    malformed = [
        valid[0][:-3],
        valid[1] + valid[1],
        json.dumps([json.dumps({"id": 1})]),
        *_INVALID_ARRAY_PAYLOADS,
    ]
    contents = [*valid, *malformed, "[]", "[{}]", '[{"State":"x","brewery_type":null}]']
    rows = [
        {"file_id": file_id, "landed_at": START, "content": text}
        for file_id, text in enumerate(contents)
    ]
    return {"file_id": _LONG, "landed_at": _TIME, "content": _TEXT}, rows


def bronze_lines(random: Random) -> tuple[dict, list[dict]]:
    valid = [
        json.dumps(_record(random), ensure_ascii=random.random() < 0.5)
        for _ in range(150)
    ]
    long_states = ("x" * 250, "é" * 125, "%" * 84, "%" * 83)
    long_state_payloads = [json.dumps({"state": state}) for state in long_states]
    malformed = [
        "",
        " ",
        "null",
        "[]",
        '"{}"',
        "[{}]",
        "{'id':1}",
        valid[0][:-1],
        valid[1] + valid[1],
    ]
    payloads = [
        *valid,
        *valid[:5],
        *long_state_payloads,
        *malformed,
        "{}",
        '{"id":1},"name":"torn"',
    ]
    rows = [
        {
            "line_id": line_id,
            "landed_at": START + random.randrange(0, 96, 7) * _HOUR,
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads)
    ]
    return {"line_id": _LONG, "landed_at": _TIME, "payload": _TEXT}, rows


def brewery_changes(random: Random) -> tuple[dict, list[dict]]:
    day = timedelta(days=1)
    delays = [
        timedelta(0),
        timedelta(seconds=-5),
        day,
        day + timedelta(microseconds=1),
        6 * day,
    ]
    rows = []
    for change_id in range(300):
        updated_at = START + random.randrange(56) * day / 2
        rows.append(
            random.choice(
                [_random_listing(random), {"name": "Same"}, {"name": "Same"}, {}]
            )
            | {
                "change_id": change_id,
                "id": random.choice(
                    [0, random.randrange(120, 180), random.randrange(120, 180)]
                ),
                "op": random.choice(
                    ["insert", "update", "update", "delete", "delete", "DELETE"]
                ),
                "updated_at": updated_at,
                "published_at": updated_at + random.choice(delays),
                "merged_into": random.choice([None, *range(120, 185)]),
            }
        )
    schema = {"change_id": _LONG, "id": _LONG, "op": _TEXT, "updated_at": _TIME}
    return (
        schema | {"published_at": _TIME, **_LISTING_FIELDS, "merged_into": _LONG},
        rows + rows[:40],
    )


def brewery_snapshots(random: Random) -> tuple[dict, list[dict]]:
    listings = [_random_listing(random) | {"id": i % 50} for i in range(60)]
    rows = []
    for day in (1, 2, 4, 5, 14, 15, 16):
        listings[random.randrange(60)] |= _random_listing(random)
        for listing in listings:
            num_copies = random.choice([1] * 12 + [0, 0, 2])
            rows += [listing | {"snapshot_date": date(2025, 3, day)}] * num_copies
    return {"id": _LONG, "snapshot_date": pa.date32(), **_LISTING_FIELDS}, rows


def task_runs(random: Random) -> tuple[dict, list[dict]]:
    rows = []
    for task_run_id in range(400):
        stages = ["ingest_bronze", "transform_silver", "aggregate_gold"]
        task = random.choice(stages * 5 + ["other"])
        duration_seconds = random.choice(
            [None, -1, 0, 2.5, 2.5, 400, random.random() * 9]
        )
        rows.append(
            {
                "task_run_id": task_run_id,
                "feed_id": random.choice([*range(8), *range(8), 100 + task_run_id]),
                "run_date": date(2025, 3, random.choice([1, 2, 3, 7, 9])),
                "task": task,
                "try_number": random.choice([1, 1, 2, 3]),
                "started_at": START,
                "ended_at": (
                    None
                    if duration_seconds is None
                    else START + timedelta(seconds=duration_seconds)
                ),
                "status": random.choice(["success"] * 6 + ["failed", "Success", None]),
                "record_count": (
                    4 if task == "other" else random.choice([None, 0, 9, 9, 9])
                ),
            }
        )
    schema = {
        "task_run_id": _LONG,
        "feed_id": _LONG,
        "run_date": pa.date32(),
        "task": _TEXT,
    }
    schema |= {
        "try_number": _INT,
        "started_at": _TIME,
        "ended_at": _TIME,
        "status": _TEXT,
    }
    return schema | {"record_count": _LONG}, rows


def state_codes(random: Random) -> tuple[dict, list[dict]]:
    schema = {"state_code": _TEXT, "state_name": _TEXT, "country": _TEXT}
    entries = [
        ("01", "Käarnt", "Ulvoora"),
        ("VEL", "Velmarrow", "Ulvoora"),
        ("AAA", "Velmarrow", "Zebausk"),
        ("VM", "Vel|marrow", "Unknown"),
        ("ZZ", "vel", "Zebausk"),
    ]
    return schema, [dict(zip(schema, entry)) for entry in entries]


def brewery_types(random: Random) -> tuple[dict, list[dict]]:
    rows = [
        {"brewery_type": t, "operating": t != "closed"}
        for t in ("micro", "nano", "closed")
    ]
    return {"brewery_type": _TEXT, "operating": pa.bool_()}, rows


def _random_listing(random: Random) -> dict:
    return dict(
        zip(_LISTING_FIELDS, map(random.choice, (NAMES, TYPES, CITIES, STATES)))
    )


def _record(random: Random) -> dict:
    coordinate_values = [None, 1.5, -7, "1.5", "-3", "1e2", " 4", "", "north", True]
    record = _random_listing(random) | {
        "id": random.choice([*range(8), None, "5", 5.0, 2**63 - 1, 2**63, True]),
        "postal_code": random.choice([None, "00123", 123, 10**25, 12.5, 12.0, False]),
        "latitude": random.choice(coordinate_values),
        "longitude": random.choice(coordinate_values),
        "geo": random.choice(
            [None, {}, '{"lat":1}', {"lat": random.choice(coordinate_values), "lon": 2}]
        ),
        "tags": random.choice([None, [], [None, "a"], "[1]"]),
        "updated_at": random.choice(
            [
                None,
                7,
                "2025-02-28T23:59:59Z",
                "2025-02-30T00:00:00Z",
                "2025-02-28 10:00:00",
            ]
        ),
        "rating": random.choice([3, 4.0]),
        "permit_no": random.choice([1, 10**21]),
        "verified": random.choice([True, None]),
        'odd.name, quoted"': None,
    }
    if random.random() < 0.15:
        record["state"] = random.choice([1, 1.5, True])
    return dict(
        random.sample(sorted(record.items()), len(record) - random.choice([0, 0, 1, 3]))
    )


def _random_json_array(random: Random) -> str:
    records = [_record(random) for _ in range(random.randrange(1, 5))]
    return json.dumps(
        records, indent=random.choice([None, 4]), ensure_ascii=random.random() < 0.5
    )


_BUILDERS = (
    breweries,
    api_responses,
    bronze_files,
    bronze_lines,
    brewery_changes,
    brewery_snapshots,
    task_runs,
    state_codes,
    brewery_types,
)
