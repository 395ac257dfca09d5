import json
import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetzones import schemas
from fleetzones.jobs.archives import republish_positions
from fleetzones.operators.messages import parse_messages
from fleetzones.plans import messages as plans
from fleetzones.session import configured
from fleetzones.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.builders import collect, frame, message, make_raw_message, make_track, write
from tests.comparing import assert_same_rows, run_sql

# Synthetic payloads, many deliberately corrupted, mapped to the expected rejection reason.
REJECTED_PAYLOADS = {
    None: "empty",
    b"": "empty",
    b"  ": "malformed",
    b"test message": "malformed",
    b"null": "malformed",
    b"17": "malformed",
    b'"heartbeat"': "malformed",
    b'""': "malformed",
    b"[]": "malformed",
    b'[{"latitude": 1}]': "malformed",
    b'{"latitude": 1': "malformed",
    b'{"latitude": 1, "stop_id": "S': "malformed",
    b'{"latitude": 1, "extra": [': "malformed",
    b'{"latitude": 1} x': "malformed",
    b'{"latitude": 1}]}': "malformed",
    b'{"latitude": 1},{"latitude": 2}': "malformed",
    b'{"latitude": 1}{"latitude": 2}': "malformed",
    b'{"latitude": 1,}': "malformed",
    b'{"latitude":1,"longitude":2}],"x":[1': "malformed",
    b'],"items":[{"latitude":1,"longitude":2}': "malformed",
    b'{"latitude":1,"longitude":2}],"whole":true} junk': "malformed",
    b'{"latitude":1},{}]} junk': "malformed",
    b'{"latitude": {"a": 1, "a": 2}}': "bad_coordinate",
    b"{'latitude': 1}": "malformed",
    b'{"stop_id": "\xff"}': "malformed",
    b'{"stop_id": "\\x"}': "malformed",
    b'{"stop_id": "line\nbreak"}': "malformed",
    b'{"latitude": "1.5", "stop_id": ': "malformed",
    b'{"latitude": "44.3"}': "bad_coordinate",
    b'{"latitude": "NaN"}': "bad_coordinate",
    b'{"latitude": ""}': "bad_coordinate",
    b'{"longitude": true}': "bad_coordinate",
    b'{"latitude": 1, "longitude": [1]}': "bad_coordinate",
    b'{"latitude": {"degrees": 1}}': "bad_coordinate",
}
# Payloads mapped to the expected (latitude, timestamp_s, vehicle_id).
ACCEPTED_PAYLOADS = {
    b"{}": (None, None, None),
    b' {\n"vehicle_id": " B\\u00fcs\\n", "lat\\u0069tude": 44}\n': (
        44.0,
        None,
        " Büs\n",
    ),
    b'{"latitude": null, "vehicle_id": "", "unit": {"latitude": "x"}}': (
        None,
        None,
        "",
    ),
    b'{"latitude": 1, "latitude": 2}': (2.0, None, None),
    b'{"latitude": 4.43e1, "bearing": "north", "current_status": [], "timestamp": 5}': (
        44.3,
        5,
        None,
    ),
    b'{"latitude": 44.34461975097656, "timestamp": 1741905644.75}': (
        44.34461975097656,
        1741905644,
        None,
    ),
    b'{"latitude": -Infinity, "bearing": NaN, "timestamp": NaN}': (
        -math.inf,
        None,
        None,
    ),
    b'{"timestamp": -1.9}': (None, -1, None),
    b'{"timestamp": 1e3}': (None, 1000, None),
    b'{"timestamp": "0017"}': (None, 17, None),
    b'{"timestamp": 9223372036854775807}': (None, 2**63 - 1, None),
    b'{"timestamp": 9223372036854775808}': (None, None, None),
    b'{"timestamp": "99999999999999999999"}': (None, None, None),
    b'{"timestamp": 1e30}': (None, None, None),
    b'{"timestamp": "-5"}': (None, None, None),
    b'{"timestamp": "17.5"}': (None, None, None),
    b'{"timestamp": "17\\n"}': (None, None, None),
    b'{"timestamp": ""}': (None, None, None),
    b'{"timestamp": true}': (None, None, None),
    b'{"timestamp": {"a": 1, "a": 2}, "latitude": 1}': (1.0, None, None),
    b'{"timestamp": 9.223372036854775808e18}': (None, None, None),
}


@pytest.fixture(scope="module")
def parsed(spark):
    payloads = [*REJECTED_PAYLOADS, *ACCEPTED_PAYLOADS]
    messages_df = frame(
        spark,
        [make_raw_message(payload, offset) for offset, payload in enumerate(payloads)],
        schemas.MESSAGES,
    )
    columns = (
        "msg_offset",
        "reason",
        "msg_value",
        "latitude",
        "timestamp_s",
        "vehicle_id",
    )
    return {
        payloads[offset]: tuple(fields)
        for offset, *fields in collect(parse_messages(messages_df), *columns)
    }


@pytest.mark.parametrize("value", REJECTED_PAYLOADS)
def test_rejected_message_has_reason_and_raw_payload(parsed, value):
    assert parsed[value][:2] == (REJECTED_PAYLOADS[value], value)


@pytest.mark.parametrize("value", ACCEPTED_PAYLOADS)
def test_accepted_message_parses_to_expected_fields(parsed, value):
    assert parsed[value] == (None, None, *ACCEPTED_PAYLOADS[value])


def test_fuzzed_messages_match_python_json_parser(spark):
    # Fuzz a valid synthetic payload with random byte mutations.
    valid_payload = b'{"vehicle_id": "a\\"b", "latitude": 44.5, "unit": {"a": [1, "x"]}, "longitude": -3e1, "timestamp": "17"}'
    rng, payloads = random.Random(5), []
    for _ in range(5_000):
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(payload))
            payload = (
                payload[:index]
                + bytes(rng.choices(b'{}[]",:\\ 0e.-', k=rng.randrange(3)))
                + payload[index + 1 :]
            )
        payloads.append(payload)

    def parse_with_stdlib(payload: bytes) -> tuple:
        try:
            decoded = json.loads(payload)
            coordinates = [decoded.get("latitude"), decoded.get("longitude")]
        except (ValueError, AttributeError):
            return "malformed", None
        return (
            (None, coordinates[0])
            if {*map(type, coordinates)} <= {int, float, type(None)}
            else ("bad_coordinate", None)
        )

    messages_df = frame(
        spark,
        [make_raw_message(payload, offset) for offset, payload in enumerate(payloads)],
        schemas.MESSAGES,
    )
    for offset, reason, latitude in collect(
        parse_messages(messages_df), "msg_offset", "reason", "latitude"
    ):
        assert (reason, None if reason else latitude) == parse_with_stdlib(
            payloads[offset]
        ), payloads[offset]


def test_published_positions_round_trip(spark, tmp_path):
    records = [
        *make_track(
            'say "ž"\\\n',
            "A@1 N@2 O@3",
            bearing=268.8999938964844,
            current_status=0,
            route_id="",
        ),
        *make_track("", "B@4", first_seq=10, trip_id="trip"),
        *make_track(
            None, "B@5", first_seq=20, longitude=math.inf, stop_id='"bearing":"x"'
        ),
    ]
    write(tmp_path / "vehicle_positions.parquet", records, schemas.VEHICLE_POSITIONS)
    published = {
        seq: fields
        for seq, *fields in collect(plans.position_publish(spark, str(tmp_path)))
    }

    keys = {seq: key for seq, (_, _, key, _) in published.items()}
    assert keys == {0: 'say "ž"\\\n', 2: 'say "ž"\\\n', 10: "trip", 20: "unknown"}
    assert (
        published[0][:2] == published[2][:2] and published[0][0] == "vehicle-positions"
    )
    for record in (record for record in records if record["seq"] in published):
        expected = json.loads(message(record)["msg_value"])
        assert list(json.loads(published[record["seq"]][3]).items()) == list(
            expected.items()
        )


@pytest.mark.parametrize("size", [400, 1200])
def test_republish_scales_tasks_with_archive_size_and_preserves_order(
    spark, tmp_path, size
):
    positions_df = frame(
        spark,
        make_track("bus", " ".join(["A@0"] * size))[::-1],
        schemas.VEHICLE_POSITIONS,
    ).coalesce(1)
    with configured(spark, {"spark.fleetzones.taskRows": "50"}):
        republish_positions(positions_df, FolderTopic(str(tmp_path)), "archive")
    offsets_per_file = [
        pq.read_table(path)["msg_offset"].to_pylist()
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert max(map(len, offsets_per_file)) <= 100
    assert [offset for offsets in offsets_per_file for offset in offsets] == list(
        range(size)
    )


def test_folder_topic_publish_is_idempotent_per_load_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = frame(
        spark, map(message, make_track("bus", "A@0 A@1")), schemas.MESSAGES
    )
    for load_id in ("first", "first", "second"):
        topic.publish(messages_df, load_id)
    assert topic.read(spark).count() == 4


def test_kafka_records_preserve_per_key_order_and_convert_to_messages(spark):
    records = make_track("a", " ".join(["A@0"] * 20)) + make_track(
        "b", " ".join(["A@0"] * 20), first_seq=20
    )
    messages_df = frame(spark, map(message, records[::-1]), schemas.MESSAGES)
    produced = collect(to_kafka_records(messages_df, ("msg_offset",)), "key", "headers")
    assert [
        int(headers[0]["value"]) for key, headers in produced if key == b"a"
    ] == list(range(20))

    consumed_df = messages_df.toDF(
        "offset", "partition", "topic", "key", "value", "timestamp"
    )
    assert_same_rows(
        collect(from_kafka_records(consumed_df.select(sorted(consumed_df.columns)))),
        collect(messages_df),
    )
    assert KafkaTopic("broker:9092").source_options()["startingOffsets"] == "latest"


def test_result_messages_round_trip(spark, odd_dir):
    query_template = "SELECT '{}' AS _kind, epoch_ms({time}) AS event_time_ms, * EXCLUDE ({drop}) FROM {table}"
    queries = {
        "zone_event": query_template.format(
            "zone_event",
            time="event_time",
            drop="event_time, processing_time",
            table="event_history",
        ),
        "zone_transition": query_template.format(
            "zone_transition",
            time="transition_time",
            drop="transition_time",
            table="transition_history",
        ),
        "zone_density": "SELECT epoch_ms(window_end) AS window_end_ms, * EXCLUDE (window_end) FROM density_history",
    }
    expected = Counter(
        (
            kind,
            row.get("event_time_ms", row.get("window_end_ms")),
            row.get("to_zone_id", row.get("zone_id")),
            repr(row),
        )
        for kind, query in queries.items()
        for row in run_sql(query, odd_dir).to_pylist()
    )
    actual = collect(plans.encode_results(spark, odd_dir))
    assert (
        Counter(
            (kind, time, zone, repr(json.loads(payload)))
            for kind, time, zone, payload in actual
        )
        == expected
    )
