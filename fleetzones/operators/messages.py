"""Serialize positions to JSON messages and parse messages back into positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, struct, to_json, when

from fleetzones import schemas
from fleetzones.functions.geo import is_finite
from fleetzones.functions.ids import message_key
from fleetzones.functions.json_objects import (
    get_field_sql,
    is_number_sql,
    is_valid_object_sql,
    parse_json_fields_sql,
)
from fleetzones.operators.pings import to_pings

MESSAGE_ID_COLUMNS = ("partition_no", "msg_offset")
# The minimum set of fields to parse: enough to build a ping and to decide whether a message is rejected.
PING_FIELDS = ("vehicle_id", "route_id", "latitude", "longitude", "timestamp_s")

_JSON_FIELD_NAMES = {"timestamp_s": "timestamp"}
_FIELD_TYPES = {
    field.name: field.dataType.simpleString() for field in schemas.POSITION_FIELDS
}
_COORDINATE_FIELDS = ("latitude", "longitude")


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(_FIELD_TYPES)
) -> DataFrame:
    """Parse the position `fields` from each message and add a rejection `reason`, which is null for valid messages.

    The reasons are `empty`, `malformed` (not exactly one JSON object in UTF-8) and `bad_coordinate` (a latitude or
    longitude that is neither a number nor null). Missing fields are null and extra fields are ignored.
    Only rejected messages keep their `msg_value`.

    Nearly all messages match the schema and are parsed once. The rest go through a slower fallback parse,
    which also accepts as numbers the unquoted NaN and Infinity that many JSON writers produce.
    """
    field_types = {name: _FIELD_TYPES[name] for name in fields}
    # Any JSON value can be parsed as a string. Fields whose JSON type matters are also parsed as variants,
    # separately, because variant parsing fails on some objects.
    fallback_schemas = {
        "_texts": dict.fromkeys(fields, "string"),
        "_place": dict.fromkeys(_COORDINATE_FIELDS, "variant"),
        "_clock": {"timestamp_s": "variant"},
    }
    fallback_sql = ", ".join(
        f"{_parse_json_sql(types, allow_nan=True)} AS {name}"
        for name, types in fallback_schemas.items()
    )
    # A generator expression is evaluated once, whereas a plain column would be re-parsed by every filter on it.
    json_df = messages.selectExpr(
        "*",
        f"explode(array({_parse_json_sql(field_types, allow_nan=False)})) AS _typed",
    ).selectExpr(
        "*",
        f"inline(array(if({is_valid_object_sql('_typed')}, NULL, struct({fallback_sql}))))",
    )
    fallback_exprs = {
        name: _extract_field_sql(
            "_place" if name in _COORDINATE_FIELDS else "_texts", name
        )
        for name in fields
    }
    mistyped_sql = " OR ".join(
        _is_mistyped_sql(fallback_exprs[axis]) for axis in _COORDINATE_FIELDS
    )
    reason_sql = f"""
        CASE WHEN {is_valid_object_sql("_typed")} THEN NULL
             WHEN coalesce(length(msg_value), 0) = 0 THEN 'empty'
             WHEN NOT {is_valid_object_sql("_texts")} THEN 'malformed'
             WHEN NOT {is_valid_object_sql("_place")} OR {mistyped_sql} THEN 'bad_coordinate'
        END AS reason"""
    fallback_exprs["timestamp_s"] = _parse_timestamp_sql(
        _extract_field_sql("_clock", "timestamp_s")
    )
    field_exprs = [
        f"if(_texts IS NULL, {_extract_field_sql('_typed', name)}, try_cast({fallback_exprs[name]} AS {data_type})) AS {name}"
        for name, data_type in field_types.items()
    ]
    parsed_df = json_df.selectExpr("*", *field_exprs, reason_sql).drop(
        "_typed", *fallback_schemas
    )
    return parsed_df.withColumn(
        "msg_value", expr("if(reason IS NULL, NULL, msg_value)")
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NULL").drop("reason", "msg_value")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their original bytes."""
    return parsed_df.where("reason IS NOT NULL").select(
        *schemas.MESSAGES.names, "reason"
    )


def parse_pings(messages: DataFrame) -> DataFrame:
    """Parse pings from a batch or streaming DataFrame of messages."""
    return to_pings(filter_accepted(parse_messages(messages, PING_FIELDS)))


def with_encoded_message(positions: DataFrame) -> DataFrame:
    """Add `msg_key` (the topic key) and `msg_value` (the position fields as JSON), both as UTF-8 bytes."""
    fields = [
        col(name).alias(_JSON_FIELD_NAMES.get(name, name))
        for name in schemas.POSITION_FIELDS.names
    ]
    # Spark quotes NaN and Infinity, which consumers would parse as strings.
    unquoted = regexp_replace(
        "msg_value", '("(?:latitude|longitude|bearing)":)"([^"]*)"', "$1$2"
    )
    value = when(~is_finite("latitude", "longitude", "bearing"), unquoted).otherwise(
        col("msg_value")
    )
    encoded_df = positions.withColumn("msg_value", to_json_object(*fields))
    return encoded_df.withColumns(
        {"msg_key": message_key().cast("binary"), "msg_value": value.cast("binary")}
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the columns to a JSON object, preserving their order and including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _parse_json_sql(field_types: dict[str, str], allow_nan: bool) -> str:
    json_schema = {
        _JSON_FIELD_NAMES.get(name, name): data_type
        for name, data_type in field_types.items()
    }
    return parse_json_fields_sql(
        "try_validate_utf8(string(msg_value))", json_schema, allow_nan
    )


def _extract_field_sql(struct_column: str, name: str) -> str:
    return get_field_sql(struct_column, _JSON_FIELD_NAMES.get(name, name))


def _is_mistyped_sql(variant: str) -> str:
    return f"NOT (is_variant_null({variant}) OR {is_number_sql(variant)})"


def _parse_timestamp_sql(variant: str) -> str:
    """Return SQL that keeps a timestamp if it is a number or a string of digits, and yields null otherwise.

    The later cast rejects every 64-bit overflow except the double 2^63, which it would round, so that is checked here.
    """
    is_numeric = rf"{is_number_sql(variant)} OR string({variant}) RLIKE r'\A[0-9]+\z'"
    overflows = f"schema_of_variant({variant}) = 'DOUBLE' AND try_cast({variant} AS DOUBLE) >= pow(2, 63)"
    return f"if(({is_numeric}) AND NOT ({overflows}), {variant}, NULL)"
