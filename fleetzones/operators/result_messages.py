"""Serialize result table rows to JSON messages for downstream systems, and parse those messages back into rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_millis, unix_millis
from pyspark.sql.types import DataType

from fleetzones.functions.json_objects import is_number_sql, parse_object_variant_sql
from fleetzones.functions.times import processing_time
from fleetzones.operators.geofence import EVENT_TYPES
from fleetzones.operators.messages import to_json_object
from fleetzones.operators.pings import MAX_CLOCK_SECONDS
from fleetzones.schemas import DOUBLE, LONG, STRING, STRING_ARRAY
from fleetzones.sources.result_tables import (
    DENSITY,
    EVENTS,
    MAX_MEASURE,
    TRANSITIONS,
    ResultLayout,
)

_MAX_TIMESTAMP_MS = MAX_CLOCK_SECONDS * 1_000 + 999
_NULLABLE_FIELD = "dwell_seconds"


@dataclass(frozen=True)
class _MessageFormat:
    """Message format for one result table: its kind, its timestamp field and the zone column used as its key."""

    layout: ResultLayout
    kind: str
    time_field: str
    zone_column: str
    names_its_kind: bool = True

    @property
    def fields(self) -> list[str]:
        return [
            name
            for name in self.layout.record.names
            if name not in (self.layout.time_column, "processing_time")
        ]


_MESSAGE_FORMATS = (
    _MessageFormat(EVENTS, "zone_event", "event_time_ms", "zone_id"),
    _MessageFormat(TRANSITIONS, "zone_transition", "event_time_ms", "to_zone_id"),
    _MessageFormat(
        DENSITY, "zone_density", "window_end_ms", "zone_id", names_its_kind=False
    ),
)


def encode_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Encode DataFrames keyed by table name as rows of `kind`, `time_ms`, `zone_id` and a JSON `message`."""
    encoded_dfs = []
    for fmt in _MESSAGE_FORMATS:
        kind = lit(fmt.kind)
        time_ms = unix_millis(fmt.layout.time_column)
        kind_tag = [kind.alias("_kind")] if fmt.names_its_kind else []
        message = to_json_object(*kind_tag, time_ms.alias(fmt.time_field), *fmt.fields)
        encoded_dfs.append(
            results[fmt.layout.name].select(kind, time_ms, fmt.zone_column, message)
        )
    return reduce(DataFrame.union, encoded_dfs).toDF(
        "kind", "time_ms", "zone_id", "message"
    )


def parse_results(messages: DataFrame) -> DataFrame:
    """Parse the fields of each `message` and add either its `kind` or a rejection `reason`.

    The reasons are `malformed` (not exactly one JSON object), `unknown_kind` and `bad_field` (a field of its kind is
    missing, mistyped or out of range). Extra fields are ignored. Only rejected messages keep their `message` text.
    """
    field_types = {"_kind": STRING}
    for fmt in _MESSAGE_FORMATS:
        field_types |= {
            fmt.time_field: LONG,
            **{name: fmt.layout.record[name].dataType for name in fmt.fields},
        }
    fields_sql = ", ".join(
        f"{_validated_field_sql(name, data_type)} AS {name}"
        for name, data_type in field_types.items()
    )
    # A generator expression is evaluated once, whereas a plain column would be re-parsed by every reference to it.
    json_df = messages.selectExpr(
        "*", f"explode(array({parse_object_variant_sql('message')})) AS _object"
    )
    typed_df = json_df.selectExpr("*", f"inline(array(struct({fields_sql})))")

    kind_cases, reason_cases = [], []
    for fmt in _MESSAGE_FORMATS:
        is_untagged = f"{_is_null_sql('_kind')} AND NOT {_is_null_sql(fmt.time_field)}"
        matches_kind = f"_kind = '{fmt.kind}'" if fmt.names_its_kind else is_untagged
        field_checks = [
            f"({name} IS NOT NULL OR {_is_null_sql(name) if name == _NULLABLE_FIELD else 'false'})"
            for name in (fmt.time_field, *fmt.fields)
        ]
        kind_cases.append(f"WHEN {matches_kind} THEN '{fmt.kind}'")
        reason_cases.append(
            f"WHEN {matches_kind} THEN if({' AND '.join(field_checks)}, NULL, 'bad_field')"
        )
    reason_sql = f"CASE WHEN _object IS NULL THEN 'malformed' {' '.join(reason_cases)} ELSE 'unknown_kind' END AS reason"
    kind_sql = (
        f"CASE WHEN reason IS NOT NULL THEN NULL {' '.join(kind_cases)} END AS kind"
    )
    validated_df = (
        typed_df.selectExpr("*", reason_sql)
        .selectExpr("*", kind_sql)
        .drop("_object", "_kind")
    )
    return validated_df.withColumn("message", expr("if(reason IS NULL, NULL, message)"))


def split_results(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Split parsed messages into DataFrames keyed by table name, adding `processing_time` to events."""
    timestamped_df = parsed_df.withColumn("processing_time", processing_time())
    return {
        fmt.layout.name: timestamped_df.where(col("kind") == fmt.kind)
        .withColumn(fmt.layout.time_column, timestamp_millis(fmt.time_field))
        .select(*fmt.layout.record.names)
        for fmt in _MESSAGE_FORMATS
    }


def _is_null_sql(name: str) -> str:
    return f"coalesce(schema_of_variant({_variant_field_sql(name)}) = 'VOID', true)"


def _variant_field_sql(name: str) -> str:
    return f"variant_get(_object, '$.{name}')"


def _validated_field_sql(name: str, data_type: DataType) -> str:
    """Return SQL that yields a field's value, or null if it has the wrong JSON type or is out of range."""
    json_type = f"schema_of_variant({_variant_field_sql(name)})"
    value = f"try_cast({_variant_field_sql(name)} AS {data_type.simpleString()})"
    max_value = _MAX_TIMESTAMP_MS if name.endswith("_ms") else MAX_MEASURE
    checks_by_type = {
        STRING: f"{json_type} = 'STRING'"
        + (f" AND {value} IN {EVENT_TYPES}" if name == "event_type" else ""),
        DOUBLE: is_number_sql(_variant_field_sql(name)),
        LONG: f"{json_type} = 'BIGINT' AND {value} BETWEEN 0 AND {max_value}",
        STRING_ARRAY: f"{json_type} IN ('ARRAY<STRING>', 'ARRAY<VOID>') AND forall({value}, item -> item IS NOT NULL)",
    }
    return f"if({checks_by_type[data_type]}, {value}, NULL)"
