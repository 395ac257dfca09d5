"""SQL builders for searching short arrays of structs.

Spark interprets `filter` and `transform` instead of using codegen, which is several times slower. These
functions unroll the first few elements, which usually covers the whole array, and fall back to the higher-order
function for the rest. `predicate` and `key` take an element's SQL expression and return a SQL expression over it.
"""

from collections.abc import Callable

_UNROLL_COUNT = 4


def filter_and_project_sql(
    array: str, predicate: Callable[[str], str], field: str
) -> str:
    """Return SQL that selects `field` from each element matching `predicate`, preserving order."""
    unrolled = [
        f"if({in_bounds} AND {predicate(item)}, array({item}.{field}), array())"
        for in_bounds, item in _unrolled_elements_sql(array)
    ]
    remainder = (
        f"filter({_remaining_elements_sql(array)}, item -> {predicate('item')}).{field}"
    )
    return f"concat({', '.join(unrolled)}, if(size({array}) > {_UNROLL_COUNT}, {remainder}, array()))"


def min_by_sql(array: str, key: Callable[[str], str]) -> str:
    """Return SQL for the element with the smallest `key`. Ties resolve to the first element."""
    unrolled = [
        f"if({in_bounds}, struct({key(item)} AS key, {index} AS place), NULL)"
        for index, (in_bounds, item) in enumerate(_unrolled_elements_sql(array))
    ]
    sort_key_lambda = (
        f"(item, i) -> struct({key('item')} AS key, i + {_UNROLL_COUNT} AS place)"
    )
    remainder = f"if(size({array}) > {_UNROLL_COUNT}, array_min(transform({_remaining_elements_sql(array)}, {sort_key_lambda})), NULL)"
    return f"get({array}, if(size({array}) = 1, 0, least({', '.join(unrolled)}, {remainder}).place))"


def _unrolled_elements_sql(array: str) -> list[tuple[str, str]]:
    return [
        (f"size({array}) > {index}", f"get({array}, {index})")
        for index in range(_UNROLL_COUNT)
    ]


def _remaining_elements_sql(array: str) -> str:
    return f"slice({array}, {_UNROLL_COUNT + 1}, size({array}))"
