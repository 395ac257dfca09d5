"""Deduplicate passages using sliding windows of consecutive lines, with built-in DataFrame functions only.

Only 64-bit window hashes and line numbers are shuffled to find duplicates. The first occurrence of each window is found
by an aggregation with a map-side combine, and very frequent windows are salted to avoid join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetzones.llm.common.columns import (
    WORD_CHARACTER,
    bind_once,
    document_key,
    positions,
)
from fleetzones.llm.common.skew import salted_join
from fleetzones.sources.storage import materialize, materialized

_TRIM_CHARS = " \t\r\v\f"


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines`, `n_removed_lines` and the `removed` spans for each row.

    A window is `window_lines` consecutive lines, compared after trimming whitespace and skipping blank lines. The first
    occurrence of a window, ordered by `doc_id` (nulls first) and then position, is not a duplicate. Every later one is,
    even within the same document. Duplicate windows are merged into spans of zero-based line numbers, `first` to `last`
    inclusive, and those lines are removed. Texts are never truncated; those with fewer lines than a window are
    unchanged, and null stays null. Rows with the same id and text get the same result; other rows that share an id are
    ordered by text hash.
    """
    marked_df = _with_removed_spans(docs.select("doc_id", "text"), window_lines)
    n_removed_lines = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return marked_df.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        n_removed_lines.cast("long").alias("n_removed_lines"),
        "removed",
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate the `text` of `docs` as in `dedup_lines`, dropping rows whose non-blank lines were all removed."""
    marked_df = _with_removed_spans(docs, window_lines)
    retained_text = F.filter(
        array(_remaining_text()),
        lambda text: (size("removed") == 0) | text.rlike(WORD_CHARACTER),
    )
    cleaned_df = marked_df.select("row", explode(retained_text).alias("text"))
    return cleaned_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_removed_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each input row as a `row` struct, along with its `lines` and `removed` spans."""
    keyed_df = docs.select(
        struct("*").alias("row"),
        document_key().alias("key"),
        split("text", "\n").alias("lines"),
    )
    with materialized(
        keyed_df.select("key", inline(_hash_line_windows(col("lines"), window_lines)))
    ) as windows_df:
        location = struct("key", "first")
        counts_df = windows_df.groupBy("hash").agg(
            count("*").alias("group_size"), F.min(location).alias("earliest")
        )
        with materialized(counts_df.where("group_size > 1")) as repeated_hashes_df:
            duplicates_df = salted_join(
                windows_df, repeated_hashes_df, "hash", "key"
            ).where(location != col("earliest"))
            intervals_df = duplicates_df.groupBy("key").agg(
                sort_array(collect_set(struct("first", "last"))).alias("marks")
            )
            spans_df = materialize(
                intervals_df.select("key", _merged(col("marks")).alias("removed"))
            )
    empty_spans = array().cast(spans_df.schema["removed"].dataType)
    # The spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return (
        keyed_df.drop("lines")
        .join(spans_df.hint("shuffle_hash"), "key", "left")
        .select(
            "row",
            split("row.text", "\n").alias("lines"),
            coalesce("removed", empty_spans).alias("removed"),
        )
    )


def _hash_line_windows(lines: Column, width: int) -> Column:
    """Return the `hash` and the `first` and `last` line numbers of each window."""
    indexed_lines = transform(
        lines,
        lambda line, i: struct(
            btrim(line, lit(_TRIM_CHARS)).alias("line"), i.alias("at")
        ),
    )

    def hash_window(non_blank: Column, start: Column) -> Column:
        return struct(
            xxhash64(
                *[non_blank[start + offset]["line"] for offset in range(width)]
            ).alias("hash"),
            non_blank[start]["at"].alias("first"),
            non_blank[start + width - 1]["at"].alias("last"),
        )

    return bind_once(
        F.filter(indexed_lines, lambda entry: entry["line"] != ""),
        lambda non_blank: transform(
            positions(size(non_blank) - width + 1),
            lambda start: hash_window(non_blank, start),
        ),
    )


def _merged(intervals: Column) -> Column:
    """Merge sorted intervals that overlap or are adjacent. Their ends are also sorted, so only neighbours are compared."""

    def merge_intervals(sorted_intervals: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(sorted_intervals, i)["first"]
                > get(sorted_intervals, i - 1)["last"] + 1,
                lit(True),
            )

        return zip_with(
            F.filter(sorted_intervals, lambda _, i: has_gap_before(i)),
            F.filter(sorted_intervals, lambda _, i: has_gap_before(i + 1)),
            lambda start, end: struct(
                start["first"].alias("first"), end["last"].alias("last")
            ),
        )

    return bind_once(intervals, merge_intervals)


def _remaining_text() -> Column:
    """Rebuild the text from the `lines` outside the `removed` spans."""
    starts = array_prepend(transform("removed", lambda span: span["last"] + 1), 0)

    def retain_lines(lines: Column) -> Column:
        ends = array_append(col("removed.first"), size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return when(
        size("removed") > 0, array_join(bind_once(col("lines"), retain_lines), "\n")
    ).otherwise(col("row.text"))
