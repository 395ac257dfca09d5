"""A small synthetic dataset of edge-case rows for the tests.

It covers tied and fractional timestamps, values exactly on thresholds, a skewed key with a third of the rows,
zones at the pole and the date line, NaN, and deliberately corrupted messages.
"""

import json
import math
import random
from pathlib import Path

from fleetzones.sources.inputs import INPUT_SCHEMAS
from tests import builders
from tests.builders import START_EPOCH_SECONDS, timestamp_at

_CIRCLES = [
    ("inner", "Twin", 44.30, -33.60, 150.0),
    ("Outer", "Twin", 44.30, -33.60, 900.0),
    ("beside", 'The "Side", east', 44.30, -33.59, 500.0),
    ("žluť", "Žluť", 44.33, -33.60, 300.0),
    ("pole", "Pole", 89.5, 10.0, 90_000.0),
    ("date_line", "Date line", -12.0, 179.999, 700.0),
    ("unvisited", "Unvisited", 10.0, 10.0, 250.0),
    ("point", "No radius", 44.36, -33.60, 0.0),
]
_INVALID_CIRCLES = [
    ("inner", None, 44.30, -33.601, 60.0),
    ("no_centre", "x", None, -33.6, 50.0),
    ("nan_centre", "x", math.nan, -33.6, 50.0),
    ("off_globe", "x", 91.0, 181.0, 50.0),
    ("beside", "x", 44.3, -33.6, -1.0),
    ("endless", "x", 44.3, -33.6, math.inf),
    ("no_radius", "x" * 400, 44.3, -33.6, None),
]
_COORDINATES = [
    (44.30, -33.60),
    (44.30, -33.594),
    (44.30, -33.585),
    (44.33, -33.60),
    (44.4, -33.7),
    (-12.0, -179.999),
]
_EDGE_CASE_COORDINATES = [
    (None, -33.6),
    (44.3, None),
    (0.0, 0.0),
    (91.0, 181.0),
    (90.0, -180.0),
    (44.36, -33.60),
    (0.0, 5.0),
]
_VEHICLES = ["shared"] * 4 + [
    "BUS_1002",
    "bus_1002",
    "BUS_1002 ",
    "ßus",
    None,
    "",
    "unknown",
    "parked",
]
_ROUTES = ["R1", "R1", "R1", "R10", "r1", "", None]
_STORED_ZONES = ["inner", "inner", "Outer", "žluť", "gone"]
_SECONDS_PER_DAY = 86_400
_RETENTION_CUTOFF = -6 * _SECONDS_PER_DAY + 13 * 3_600


def write_all_tables(folder: Path) -> str:
    rng = random.Random(7)
    positions = _generate_positions(rng)
    columns = INPUT_SCHEMAS["zones"].names
    stops = [
        (
            f"stop{n}",
            f"Stop {n % 5}",
            *_jitter_coordinates(rng, rng.choice(_COORDINATES)),
            rng.choice([20.0, 60.0, 3e3]),
        )
        for n in range(40)
    ]
    tables = {
        "zones": [
            dict(zip(columns, (*circle, -index)))
            for index, circle in enumerate(_CIRCLES)
        ],
        "stop_zones": [
            dict(zip(columns, circle)) for circle in stops + _INVALID_CIRCLES
        ],
        "vehicle_positions": [
            *positions,
            {**positions[0], "seq": -1, "latitude": math.nan, "longitude": 1.0},
        ],
        "position_messages": _generate_messages(rng, positions),
        "feed_snapshots": [
            builders.make_snapshot(
                n, builders.encode_feed(positions[n * 20 : n * 20 + 25])
            )
            for n in range(30)
        ],
        "event_history": _generate_events(rng),
        "transition_history": _generate_transitions(rng),
        "density_history": _generate_density(rng),
        "result_messages": _generate_result_messages(),
    }
    for name, rows in tables.items():
        builders.write(
            folder / f"{name}.parquet", rng.sample(rows, len(rows)), INPUT_SCHEMAS[name]
        )
    return str(folder)


def _jitter_coordinates(
    rng: random.Random, coordinates: tuple[float, float]
) -> tuple[float, float]:
    return coordinates[0] + rng.uniform(-4e-4, 4e-4), coordinates[1] + rng.uniform(
        -4e-4, 4e-4
    )


def _generate_positions(rng: random.Random) -> list[dict]:
    records, vehicle_locations, now = [], {}, -3_000
    for seq in range(900):
        now += 320 if seq % 170 == 169 else rng.choice([0, 0, 5, 10, 15])
        vehicle = rng.choice(_VEHICLES)
        if vehicle not in vehicle_locations or (
            vehicle != "parked" and rng.random() < 0.25
        ):
            vehicle_locations[vehicle] = (
                _COORDINATES[0] if vehicle == "parked" else rng.choice(_COORDINATES)
            )
        coordinates = (
            rng.choice(_EDGE_CASE_COORDINATES)
            if rng.random() < 0.05
            else _jitter_coordinates(rng, vehicle_locations[vehicle])
        )
        if seq % 19 == 4 and vehicle != "parked":
            coordinates = 45 + seq / 1_000, -34.0
        timestamp_s = (
            START_EPOCH_SECONDS + now - rng.choice([0] * 8 + [5, 30, 310, 2_000])
        )
        records.append(
            {
                "seq": seq * 3,
                "vehicle_id": vehicle,
                "route_id": rng.choice(_ROUTES),
                "trip_id": rng.choice([f"{vehicle}/{seq // 450}"] * 8 + ["", None]),
                "stop_id": rng.choice([f"stop{rng.randrange(40)}", None]),
                "latitude": coordinates[0],
                "longitude": coordinates[1],
                "timestamp_s": rng.choice(
                    [timestamp_s] * 12 + [None, 0, -5, timestamp_s * 1_000]
                ),
                "broker_time": timestamp_at(now + 2 + seq / 1_000),
            }
        )
    return records


def _generate_messages(rng: random.Random, positions: list[dict]) -> list[dict]:
    messages = [
        builders.message(record, len(record["trip_id"] or "") % 3)
        for record in positions
    ]
    corrupted = [
        None,
        b"",
        b"not json",
        b"[]",
        b"null",
        b'{"latitude": 44.3, "longi',
        b"\xff",
        b'{"latitude": "44.3"}',
    ]
    messages += [
        builders.make_raw_message(value, offset * 3 + 1)
        for offset, value in enumerate(corrupted)
    ]
    return messages + rng.sample(messages, 60) + messages[-3:]


def _random_event_seconds(rng: random.Random) -> float:
    """Return a time offset in seconds near the retention cutoff or midnight, on a coarse grid so ties are common."""
    start = rng.choice([_RETENTION_CUTOFF, -8 * _SECONDS_PER_DAY, 0])
    return start + 60 * rng.randrange(-10, 10) + rng.choice([0, 0, 0, 0.25, 0.75, -0.5])


def _generate_events(rng: random.Random) -> list[dict]:
    rows = [
        builders.make_event(
            _random_event_seconds(rng),
            rng.choice(
                ["ENTER", "ENTER", "EXIT", "EXIT", "DWELL", "ALERT", "ALERT", "enter"]
            ),
            vehicle_id=rng.choice(["shared", "shared", "BUS_1002", "unknown"]),
            route_id=rng.choice(["R1", ""]),
            zone_id=rng.choice(_STORED_ZONES),
            dwell_seconds=rng.choice([None, 0, 60, 120, 179, 180, 180, 240, -60]),
        )
        for _ in range(900)
    ]
    retries = [
        {**row, "processing_time": timestamp_at(rng.uniform(0, 9) // 0.001 / 1_000)}
        for row in rows[:60]
    ]
    return rows + retries + rows[40:90]


def _generate_transitions(rng: random.Random) -> list[dict]:
    rows = [
        builders.make_transition(
            _random_event_seconds(rng),
            rng.choice(_STORED_ZONES),
            rng.choice(_STORED_ZONES),
            rng.choice([0, 60, 60, 60, 120, 120, -60, 300_000, 2**32]),
            vehicle_id=rng.choice(["shared", "shared", "BUS_1002", "unknown"]),
            route_id=rng.choice(["R1", ""]),
        )
        for _ in range(400)
    ]
    return rows + rows[:40]


def _generate_density(rng: random.Random) -> list[dict]:
    rows = [
        builders.density(
            rng.choice(
                [0, -_SECONDS_PER_DAY, _RETENTION_CUTOFF, -20 * _SECONDS_PER_DAY]
            )
            + rng.choice([*range(-1_800, 1_800, 300), 7]),
            rng.choice([0, 1, 1, 2, 2, 3, 5, 12]),
            zone_id=rng.choice([*_STORED_ZONES, f"stop{rng.randrange(12)}"]),
            zone_name=rng.choice(["Old name", 'It\'s "new", ž']),
            route_ids=rng.sample(
                ["R1", "R10", "a,b", "", 'q"', None], rng.randrange(4)
            ),
        )
        for _ in range(400)
    ]
    return rows + rows[:30]


def _generate_result_messages() -> list[dict]:
    """Return one valid message per kind, variants with each field replaced or dropped, and JSON parsing edge cases."""
    vehicle_fields = {"event_time_ms": 1_250, "vehicle_id": "", "route_id": "R1"}
    zone_fields = {"zone_id": "A", "zone_name": 'ž"\n'}
    event_fields = {
        "event_type": "EXIT",
        "latitude": 44.34461975097656,
        "longitude": -33,
        "dwell_seconds": 5,
    }
    transition_fields = {
        "from_zone_id": "A",
        "from_zone_name": "a",
        "to_zone_id": "B",
        "to_zone_name": "b",
    }
    valid_payloads = [
        {
            "_kind": "zone_event",
            **vehicle_fields,
            **zone_fields,
            **event_fields,
            "route_ids": 7,
        },
        {
            "_kind": "zone_transition",
            **vehicle_fields,
            **transition_fields,
            "travel_time_seconds": 0,
        },
        {
            "window_end_ms": 0,
            **zone_fields,
            "vehicle_count": 2,
            "route_ids": ["b", "", "a"],
            "_kind": None,
        },
    ]
    values = [
        None,
        True,
        "enter",
        "zone_density",
        -1,
        2**32 - 1,
        2**32,
        2**32 * 1_000,
        10**30,
        1.5,
    ]
    values += [[], [None], [1], {}]
    payloads = valid_payloads + [
        {**payload, name: value}
        for payload in valid_payloads
        for name in payload
        for value in values
    ]
    payloads += [
        {name: payload[name] for name in payload if name != dropped}
        for payload in valid_payloads
        for dropped in payload
    ]
    text = json.dumps(valid_payloads[0], indent=1)
    edge_case_texts = [
        None,
        "",
        "null",
        "7",
        f"[{text}]",
        text[:-1],
        text + text,
        f"{text},{text}",
        f"{text}]",
        f"\r\n{text}\t",
    ]
    return [
        {"message_id": n, "message": text}
        for n, text in enumerate([*map(json.dumps, payloads), *edge_case_texts])
    ]
