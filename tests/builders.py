"""Test data builders. Times are given in seconds after `START_EPOCH_SECONDS`."""

import json
import struct
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetzones import schemas
from tests.comparing import to_tuples

START_EPOCH_SECONDS = 1_741_564_800

# Three well-separated zones. The named places are their centres, "O" (outside all zones) and "N" (null coordinates).
ZONES = [
    {
        "zone_id": "A",
        "zone_name": "Alder's Cross",
        "lat": 44.30,
        "lon": -33.60,
        "radius_m": 400.0,
        "catalog_index": 0,
    },
    {
        "zone_id": "B",
        "zone_name": "Birch, North",
        "lat": 44.32,
        "lon": -33.60,
        "radius_m": 400.0,
        "catalog_index": 1,
    },
    {
        "zone_id": "C",
        "zone_name": "Čedar",
        "lat": 44.34,
        "lon": -33.60,
        "radius_m": 500.0,
        "catalog_index": 2,
    },
]
PLACE_COORDINATES = {zone["zone_id"]: (zone["lat"], zone["lon"]) for zone in ZONES} | {
    "O": (44.5, -33.5),
    "N": (None, None),
}


def timestamp_at(seconds: float) -> datetime:
    return datetime.fromtimestamp(START_EPOCH_SECONDS, UTC) + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to seconds after `START_EPOCH_SECONDS`."""
    table = (df.select(*columns) if columns else df).toArrow()
    timestamp_mask = [
        pa.types.is_timestamp(data_type) for data_type in table.schema.types
    ]
    return [
        tuple(
            _to_relative_seconds(value) if is_timestamp and value is not None else value
            for value, is_timestamp in zip(row, timestamp_mask)
        )
        for row in to_tuples(table)
    ]


def make_track(
    vehicle_id: str | None, track_spec: str, first_seq: int = 0, **fields
) -> list[dict]:
    """Build position records from `place@seconds` tokens in arrival order, such as `A@0 O@30`."""
    records = []
    for seq, token in enumerate(track_spec.split(), first_seq):
        place, seconds = token.split("@")
        latitude, longitude = PLACE_COORDINATES[place]
        position = {
            "latitude": latitude,
            "longitude": longitude,
            "timestamp_s": START_EPOCH_SECONDS + int(seconds),
        }
        records.append(
            {
                "seq": seq,
                "vehicle_id": vehicle_id,
                "broker_time": timestamp_at(seq),
                **position,
                **fields,
            }
        )
    return records


def message(record: dict, partition_no: int = 0) -> dict:
    """Serialize a position record as a topic message, using its `seq` as the offset."""
    fields = {
        name.removesuffix("_s"): record.get(name)
        for name in schemas.POSITION_FIELDS.names
    }
    return make_raw_message(
        json.dumps(fields).encode(), record["seq"], partition_no
    ) | {
        "msg_key": (record.get("vehicle_id") or "unknown").encode(),
        "broker_time": record["broker_time"],
    }


def make_raw_message(value: bytes | None, offset: int, partition_no: int = 0) -> dict:
    metadata = {
        "topic": "vehicle-positions",
        "partition_no": partition_no,
        "msg_offset": offset,
    }
    return {**metadata, "msg_value": value, "broker_time": timestamp_at(offset)}


def make_event(seconds: float, event_type: str = "ENTER", **fields) -> dict:
    location = {
        "zone_id": "A",
        "zone_name": "Alder's Cross",
        "latitude": 44.3,
        "longitude": -33.6,
    }
    timestamps = {
        "event_time": timestamp_at(seconds),
        "processing_time": timestamp_at(seconds + 1),
    }
    return {
        **timestamps,
        "vehicle_id": "bus",
        "route_id": "R1",
        "event_type": event_type,
        **location,
        **fields,
    }


def make_transition(
    seconds: float,
    origin: str = "A",
    destination: str = "B",
    travel: int = 60,
    **fields,
) -> dict:
    zones = {
        "from_zone_id": origin,
        "from_zone_name": origin,
        "to_zone_id": destination,
        "to_zone_name": destination,
    }
    transition = {
        "transition_time": timestamp_at(seconds),
        "vehicle_id": "bus",
        "route_id": "R1",
        "travel_time_seconds": travel,
    }
    return {**transition, **zones, **fields}


def density(seconds: float, count: int = 1, **fields) -> dict:
    zone = {"zone_id": "A", "zone_name": "A"}
    return {
        "window_end": timestamp_at(seconds),
        **zone,
        "vehicle_count": count,
        "route_ids": [],
        **fields,
    }


def encode_protobuf(*fields: tuple[int, int | float | str | bytes]) -> bytes:
    """Encode (field number, value) pairs in protobuf wire format."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def encode_feed(records: Iterable[dict]) -> bytes:
    """Encode a feed message with one vehicle report per position record."""

    def encode_fields(record: dict, **field_numbers: int) -> bytes:
        return encode_protobuf(
            *[
                (number, record[name])
                for name, number in field_numbers.items()
                if record.get(name) is not None
            ]
        )

    def encode_entity(record: dict) -> bytes:
        submessages = {
            1: encode_fields(record, trip_id=1, route_id=5),
            2: encode_fields(record, latitude=1, longitude=2, bearing=3),
        }
        submessages[8] = encode_fields(record, vehicle_id=1)
        report = encode_protobuf(
            *[pair for pair in submessages.items() if pair[1]]
        ) + encode_fields(record, timestamp_s=5, stop_id=7)
        return encode_fields(record, entity_id=1) + encode_protobuf((4, report))

    return encode_protobuf(
        (1, encode_protobuf((1, "2.0"), (3, START_EPOCH_SECONDS))),
        *[(2, encode_entity(record)) for record in records],
    )


def make_snapshot(snapshot_id: int, content: bytes | None, **fields) -> dict:
    metadata = {
        "snapshot_id": snapshot_id,
        "feed_id": "depot",
        "fetched_at": timestamp_at(15 * snapshot_id),
        "http_status": 200,
    }
    return {**metadata, "content": content, **fields}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _to_relative_seconds(micros: int) -> int | float:
    seconds, fraction = divmod(micros - START_EPOCH_SECONDS * 1_000_000, 1_000_000)
    return seconds + fraction / 1e6 if fraction else seconds
