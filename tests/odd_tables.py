"""Generate small tables of edge-case rows. All values are synthetic.

Duplicate keys occur even among stored rows, one hot key accounts for a third of the feed, loads
interleave in seq, and numbers, timestamps and coordinates include boundary values.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import START, build_export_json, export_files, run
from voltledger.schema import BEV, KEY, PHEV, POINT, RAW_FIELDS

NBSP = "\N{NO-BREAK SPACE}"
COMPOSED = "\N{LATIN CAPITAL LETTER E WITH ACUTE}lm"
DECOMPOSED = "E\N{COMBINING ACUTE ACCENT}lm"
CAR = "\N{AUTOMOBILE}"
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"

# Daylight saving time starts in Los Angeles two hours after this timestamp, skipping an hour.
MIDNIGHT = datetime(2025, 3, 9)

LABELS = {
    "vin_1_10": ["V1"] * 4 + ["V2", "v1", "", None],
    "county": ["Ash"] * 5
    + ["ash", "Unknown", "", " ", None, COMPOSED, DECOMPOSED, "a/b=%20", "007"],
    "city": ["Birch"] * 14
    + [
        "BIRCH",
        "Birh",
        f"Birch{CAR}",
        f" New{NBSP} Oak",
        "new oak",
        "",
        None,
        CAR,
        WIDE_A,
    ]
    + [COMPOSED, DECOMPOSED],
    "state": ["WA"] * 8 + ["wa", "OR", None],
    "zip_code": ["98001"] * 3
    + ["98002", "98003", "98004", "00000", "", "981", "98001\n", None],
    "legislative_district": ["7", "07", "Unknown", None],
    "make": ["Acme"] * 9 + ["acme", "", CAR, WIDE_A, None],
    "model": ["One"] * 9 + ["Two", "x" * 500, None],
    "cafv_type": ["Yes", "No", "", None],
    "electric_utility": [
        "A",
        "B||A",
        "B|C| C",
        f"D|{NBSP}E",
        "F",
        "|",
        "",
        "Unknown",
        None,
    ],
}
STORED_VALUES = {
    "model_year": [2020] * 20 + [2021, 2024, 2**31 - 1, -(2**31), None],
    "ev_type": [BEV, BEV, PHEV, "Other", None],
    "electric_range": [0, -1, 30, 31, 200, 215, 9999, None],
}
PRICES = ["0", "-0.13", "1.00", "1.01", "9999999999.99"] + [
    f"400{n}0.0{n}" for n in range(10)
] * 2
ZIP_COORDINATES = {
    "98001": (47.0, -122.0),
    "98002": (47.1, -122.1),
    "98003": (89.9, 10.0),
    "98004": (-33.0, 179.95),
}
EDGE_CASE_COORDINATES = [
    (0, 0),
    (95, -122),
    (-122, 47),
    (-33, -179.99),
    (48, -121.5),
    (90, -180),
    (0, 5),
]
RAW_VALUES = {
    "model_year": [
        "2020",
        "2020",
        f"{NBSP}2021\t",
        "+7",
        "12.0",
        "2,021",
        "",
        " ",
        None,
    ],
    "electric_range": ["0", "215", "-1", "n/a", "1e2", "2147483647", None],
    "base_msrp": [
        "40000",
        " 69,900.50 ",
        "1.005",
        "-0.125",
        ".5",
        "1E3",
        "NaN",
        "$1",
        ",",
        None,
    ],
    "ev_type": [BEV, PHEV, " Battery Electric car", "Plug-in Hybrid", "", None],
    POINT: [
        '{"type":"Point","coordinates":[-122.3,47.6000005]}',
        '{"coordinates": ["1", " 2 "]}',
        '{"coordinates":[1,2,3]}',
        '{"coordinates":[1,null]}',
        '{"coordinates":[1,2]} x',
        "POINT (1 2)",
        "",
        None,
    ],
}
INVALID_VALUES = [
    {"ev_type": "  "},
    {"ev_type": "battery electric", "model_year": "2147483648"},
    {"base_msrp": "9,999,999,999.995", "electric_range": "-" + "9" * 50},
    {POINT: '{"coordinates":[999.9999995,-1000]}'},
]


def _random_fields(rng, choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_key(rng, keys):
    return rng.choice(["hot", "hot", rng.choice([None, None, "", " 1", "01"]), *keys])


def _random_timestamp(rng):
    hours = rng.choice(
        [0, 1, 2, 3, 24, 25, 48, -24 * 60, -24 * 58, rng.randrange(-2400, 48)]
    )
    timestamp = MIDNIGHT + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 0, -1])
    )
    return rng.choice([timestamp] * 9 + [None])


def _generate_registration(rng, index):
    row = {**_random_fields(rng, LABELS), **_random_fields(rng, STORED_VALUES)}
    zip_center = ZIP_COORDINATES.get(
        row["zip_code"], rng.choice(list(ZIP_COORDINATES.values()))
    )
    jittered_point = [
        coord + rng.choice([0, 0, 0.01, -0.05, -0.11]) for coord in zip_center
    ]
    point = rng.choice([jittered_point] * 5 + [rng.choice(EDGE_CASE_COORDINATES)])
    latitude, longitude = (
        rng.choice([Decimal(f"{coord:.6f}")] * 19 + [None]) for coord in point
    )
    return {
        **row,
        "id": 3 * index - 20,
        KEY: _random_key(rng, [str(rng.randrange(300))] * 3),
        "latitude": latitude,
        "longitude": longitude,
        "base_msrp": rng.choice([Decimal(rng.choice(PRICES))] * 9 + [None]),
        "created_at": _random_timestamp(rng),
    }


def _generate_registrations(rng):
    rows = [_generate_registration(rng, index) for index in rng.sample(range(900), 700)]
    for row_id, row in enumerate(
        rng.choices(rows[:6], [12, 3, 2, 1, 1, 1], k=40), start=9000
    ):
        rows.append(
            {**row, "id": row_id, KEY: None, "vin_1_10": rng.choice(["V3", "V4"])}
        )
    return rows


def _generate_raw_record(rng):
    key = _random_key(rng, [str(rng.randrange(200, 360))] * 3)
    return {KEY: key, **_random_fields(rng, LABELS), **_random_fields(rng, RAW_VALUES)}


def _generate_feed_records(rng):
    records = []
    for seq in rng.sample(range(-(10**12), 10**12), 500):
        load_id = rng.choice([-1, 1, 2, 3, 5, 6, 7, 99])
        invalid_fields = (
            rng.choice(INVALID_VALUES + [{}] * 9) if load_id in (2, 6) else {}
        )
        record = {"seq": seq, "load_id": load_id, "updated_at": _random_timestamp(rng)}
        records.append({**record, **_generate_raw_record(rng), **invalid_fields})
    return records + rng.choices(records, k=60) + records[:1] * 40


def _generate_export(rng):
    fields = rng.sample([*RAW_FIELDS, "extra", "County", "county"], 17)
    records = []
    for _ in range(rng.randrange(12)):
        values = {
            **_generate_raw_record(rng),
            **rng.choice(INVALID_VALUES + [{}] * 100),
        }
        values[POINT] = rng.choice(
            [values[POINT], {"coordinates": [-122.25, 47.5]}, [1, 2]]
        )
        values["model_year"] = rng.choice([values["model_year"], 2022, 12.0])
        cells = [values.get(field) for field in fields]
        records.append(
            rng.choice([cells] * 9 + [cells[:5], [*cells, 1], None, json.dumps(cells)])
        )
    flags = [None] * 12 + [["hidden"], ["hidden", "other"], []]
    descriptors = [{"fieldName": name, "flags": rng.choice(flags)} for name in fields]
    return build_export_json(descriptors, records)


def _generate_chunks(rng, bodies):
    chunks = [
        {"download_id": 2 * index, "content": body[start : start + 97]}
        for index, body in enumerate(filter(None, bodies))
        for start in range(0, len(body), 97)
    ]
    for chunk_id, chunk in enumerate(chunks, start=5):
        chunk.update(
            chunk_id=chunk_id, fetched_at=START + timedelta(minutes=rng.randrange(999))
        )
    return rng.sample(chunks, len(chunks))


def generate_edge_case_tables(seed):
    """Return generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    bodies = [_generate_export(rng) for _ in range(25)]
    malformed = [
        None,
        "",
        "<html>busy</html>",
        bodies[0][:-9],
        bodies[1] + "{}",
        "[]",
        '{"data":[]}',
    ]
    bodies += [
        *malformed,
        *bodies[:3],
        build_export_json([KEY], None),
        build_export_json([], [[1], 2]),
    ]
    rng.shuffle(bodies)
    return {
        "registrations": _generate_registrations(rng),
        "feed_records": _generate_feed_records(rng),
        "export_files": export_files(*bodies),
        "load_runs": [
            run(7),
            run(1),
            run(2),
            run(3, skip_load=True, skip_reports=True),
            run(4, skip_reports=True),
            run(6, do_reset=True),
        ],
        "download_chunks": _generate_chunks(rng, bodies),
        "pending_records": _generate_feed_records(rng),
    }
