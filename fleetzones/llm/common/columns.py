"""Column expressions over documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
DOCUMENT_KEY_TYPE = "struct<doc_id long, text_hash long>"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, WHITE_SPACE), "")


def document_key() -> Column:
    """Return a join key that works even when `doc_id` is null or duplicated. Keys sort by id, nulls first."""
    # Materialized keys have nullable fields. Any other type would be cast in a join, causing an extra shuffle.
    return struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. In a lambda, Spark would evaluate it once per element."""
    return transform(array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is zero or negative."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.slice(array(lit(0)), 1, 0)
    )
