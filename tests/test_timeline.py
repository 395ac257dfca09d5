import random
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, lit

from fleetzones.operators.anchors import AnchorRule, with_anchors
from fleetzones.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    last_non_null,
    last_non_null_before,
    max_before,
    running_sum,
)
from fleetzones.schemas import LONG, STRING, schema
from fleetzones.session import BROADCAST_BYTES, configured
from tests.builders import collect, frame
from tests.comparing import assert_same_rows

ROW_SCHEMA = schema(key=STRING, n=LONG, value=LONG)


@pytest.fixture
def records():
    rng = random.Random(1)
    keys = ["hot"] * 20 + [f"k{i}" for i in range(30)]
    sparse_values = [None] * 20 + [-4, 0, 3, 9]
    return [
        {"key": rng.choice(keys), "n": n, "value": rng.choice(sparse_values)}
        for n in range(600)
    ]


@pytest.mark.parametrize(
    ("keys", "broadcast_bytes"), [(["key"], 1 << 20), (["key"], 0), ([], 1 << 20)]
)
def test_sliced_windows_match_unsliced_windows(
    spark, tiny_slices, records, keys, broadcast_bytes
):
    df = frame(spark, records, ROW_SCHEMA)
    value_col = col("value")
    with configured(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        timeline = Timeline.plan(df, keys, ["n"])
        scanned_df = timeline.scan(
            timeline.with_previous(df, before="value"),
            known=last_non_null(value_col),
            known_before=last_non_null_before(value_col),
            top=max_before(value_col),
            total=running_sum(coalesce(value_col, lit(0))),
        )
    assert timeline.most_slices > 3

    expected, values_by_key = [], {}
    for record in records:
        values = values_by_key.setdefault(record["key"] if keys else None, [None])
        preceding = [value for value in values if value is not None]
        through_current = preceding + [record["value"]] * (record["value"] is not None)
        last = (through_current or [None])[-1]
        last_before = (preceding or [None])[-1]
        expected.append(
            (
                record["n"],
                values[-1],
                last,
                last_before,
                max(preceding, default=None),
                sum(through_current),
            )
        )
        values.append(record["value"])
    assert_same_rows(
        collect(scanned_df, "n", "before", "known", "known_before", "top", "total"),
        expected,
    )


def test_only_hot_key_is_sliced_even_with_identical_timestamps(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id"
    )
    timeline = Timeline.plan(df, ["key"], ["time", "id"])
    slice_sizes = collect(timeline.slice(df).groupBy("key", SLICE_COLUMN).count())
    assert {
        key
        for key, slice_count in Counter(key for key, *_ in slice_sizes).items()
        if slice_count > 1
    } == {-1}
    assert max(size for *_, size in slice_sizes) < 900_000 / 8


@pytest.mark.parametrize("size", [500_000, 20_000_000])
def test_sampled_slice_count_does_not_grow_with_table_size(spark, size):
    assert 12 <= Timeline.plan(spark.range(size), [], ["id"]).slice_count <= 21


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_hot_key_slices_respect_task_row_limit_at_any_table_size(
    spark, tiny_slices, size
):
    df = spark.range(size).withColumn("key", lit("hot"))
    with configured(spark, {"spark.fleetzones.taskRows": "1000"}):
        sliced_df = Timeline.plan(df, ["key"], ["id"]).slice(df)
    assert (
        max(count for _, count in sliced_df.groupBy(SLICE_COLUMN).count().collect())
        <= 1000
    )


def test_with_previous_handles_slices_planned_before_deduplication(spark, tiny_slices):
    df = spark.range(90).selectExpr("'key' AS key", "if(id < 60, id, 30) AS n")
    lagged_df = Timeline.plan(df, ["key"], ["n"]).with_previous(
        df.distinct(), before="n"
    )
    assert sorted(collect(lagged_df, "n", "before")) == [
        (0, None),
        *[(n, n - 1) for n in range(1, 60)],
    ]


def test_small_tables_are_not_sliced(spark, records):
    assert not Timeline.plan(frame(spark, records, ROW_SCHEMA), ["key"], ["n"]).is_cut


@pytest.mark.parametrize("reach", [25, 10_000])
def test_anchors_propagate_across_slices_and_arrow_batches(
    spark, tiny_slices, records, reach
):
    rule = AnchorRule(
        label="n",
        columns=("n",),
        within_reach=lambda anchor, row: row["n"] - anchor["n"] <= reach,
        breaks=lambda previous, row: row["n"] - previous["n"] > 12,
    )
    expected, state_by_key = [], {}
    for record in records:
        n = record["n"]
        anchor, previous = state_by_key.get(record["key"], (n, n))
        state_by_key[record["key"]] = (
            n if n - anchor > reach or n - previous > 12 else anchor
        ), n
        expected.append((n, state_by_key[record["key"]][0]))

    df = frame(spark, records, ROW_SCHEMA)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        anchored_df = with_anchors(df, Timeline.plan(df, ["key"], ["n"]), rule)
        assert_same_rows(collect(anchored_df, "n", "anchor"), expected)
