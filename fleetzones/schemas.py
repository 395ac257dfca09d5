"""Schema definitions for the input and result tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def schema(**columns: DataType) -> StructType:
    """Build a StructType of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with `columns` appended to `base`."""
    return StructType(base.fields + schema(**columns).fields)


CIRCLES = schema(
    zone_id=STRING, zone_name=STRING, lat=DOUBLE, lon=DOUBLE, radius_m=DOUBLE
)

ZONES = extend_schema(CIRCLES, catalog_index=LONG)

POSITION_FIELDS = schema(
    entity_id=STRING,
    trip_id=STRING,
    route_id=STRING,
    vehicle_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    bearing=DOUBLE,
    current_status=INT,
    timestamp_s=LONG,
    stop_id=STRING,
    ingested_at=STRING,
)

VEHICLE_POSITIONS = extend_schema(POSITION_FIELDS, seq=LONG, broker_time=TIMESTAMP)

MESSAGES = schema(
    msg_offset=LONG,
    partition_no=INT,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    broker_time=TIMESTAMP,
)

FEED_SNAPSHOTS = schema(
    snapshot_id=LONG,
    feed_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    content=BINARY,
)

ZONE_EVENTS = schema(
    event_time=TIMESTAMP,
    processing_time=TIMESTAMP,
    vehicle_id=STRING,
    route_id=STRING,
    zone_id=STRING,
    zone_name=STRING,
    event_type=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    dwell_seconds=LONG,
)

ZONE_TRANSITIONS = schema(
    transition_time=TIMESTAMP,
    vehicle_id=STRING,
    route_id=STRING,
    from_zone_id=STRING,
    from_zone_name=STRING,
    to_zone_id=STRING,
    to_zone_name=STRING,
    travel_time_seconds=LONG,
)

ZONE_DENSITY = schema(
    window_end=TIMESTAMP,
    zone_id=STRING,
    zone_name=STRING,
    vehicle_count=LONG,
    route_ids=STRING_ARRAY,
)

RESULT_MESSAGES = schema(message_id=LONG, message=STRING)

GEOFENCE_STATE = schema(
    vehicle_id=STRING,
    kind=STRING,
    zone_id=STRING,
    since=TIMESTAMP,
    last_dwell_time=TIMESTAMP,
    alerted=BOOLEAN,
)
