"""SQL builders for strict JSON parsing: a string is accepted only if it is exactly one JSON object.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input is wrapped in an array
followed by a sentinel, and is valid only if the sentinel is parsed as the second element. The array's field name and
the sentinel are random, so an input cannot close the array early and spoof them.
"""

import secrets
from collections.abc import Mapping

_SENTINEL_KEY = f"s{secrets.token_hex(8)}"


def parse_json_fields_sql(
    json_expr: str, field_types: Mapping[str, str], allow_nan: bool
) -> str:
    """Return SQL that parses the fields in `field_types`. Read the result with `is_valid_object_sql` and `get_field_sql`."""
    fields_ddl = "".join(
        f"`{name}` {data_type}, " for name, data_type in field_types.items()
    )
    return f"""from_json(
        '{{"{_SENTINEL_KEY}":[' || {json_expr} || ',{{"{_SENTINEL_KEY}":true}}]}}',
        '{_SENTINEL_KEY} ARRAY<STRUCT<{fields_ddl}{_SENTINEL_KEY} BOOLEAN>>, broken STRING',
        map('allowSingleQuotes', 'false',
            'allowNonNumericNumbers', '{allow_nan}',
            'columnNameOfCorruptRecord', 'broken'))"""


def is_valid_object_sql(parsed: str) -> str:
    """Return SQL that checks the input was a single JSON object whose fields match the requested types."""
    items = f"{parsed}.{_SENTINEL_KEY}"
    return f"coalesce({parsed}.broken IS NULL AND get({items}, 1).{_SENTINEL_KEY} AND get({items}, 0) IS NOT NULL, false)"


def get_field_sql(parsed: str, field_name: str) -> str:
    return f"get({parsed}.{_SENTINEL_KEY}, 0).{field_name}"


def parse_object_variant_sql(json_expr: str) -> str:
    """Return SQL that parses a single JSON object as a variant, preserving field types. Any other input yields null."""
    parsed = f"""try_parse_json('[' || {json_expr} || ',"{_SENTINEL_KEY}"]')"""
    has_sentinel = f"try_variant_get(items, '$[1]', 'string') = '{_SENTINEL_KEY}'"
    first_element = f"transform(array({parsed}), items -> if({has_sentinel}, variant_get(items, '$[0]'), NULL))[0]"
    return rf"if({json_expr} RLIKE r'\A[ \t\r\n]*\{{', {first_element}, NULL)"


def is_number_sql(variant: str) -> str:
    return f"substring_index(schema_of_variant({variant}), '(', 1) IN ('BIGINT', 'DOUBLE', 'DECIMAL')"
