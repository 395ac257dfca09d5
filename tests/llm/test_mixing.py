import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from fleetzones.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    assign_round_robin_weights,
)
from fleetzones.llm.queries import read_table, source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def expected_targets(source_sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 3 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 3 * source_sizes[source]
            )
    return targets


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    doc_sizes = {row[0]: len(split_words(row[1])) for row in rows}
    doc_sources = {row[0]: row[3] for row in rows}
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(doc_sizes.items())
    source_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[doc_sources[doc_id]] += size
    for source, target in expected_targets(source_sizes).items():
        source_rows = [row for row in plan if doc_sources[row.doc_id] == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        epochs = target // max(source_sizes[source], 1)
        assert all(epochs <= row.copies <= min(epochs + 1, 3) for row in source_rows)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 600
        + ["B", "a", "é", "😀", "\uff5e", ""] * 60
        + [None] * 50
        + ["tiny"] * 2
    )
    entries = [(generate_text(rng, rng.randrange(1, 80)), source) for source in sources]
    entries += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        (generate_text(rng, 20_000), "hot"),
    ]
    return [
        (doc_id, text, None, source) for doc_id, (text, source) in enumerate(entries)
    ]


def test_plan_meets_capped_targets_when_sources_span_multiple_slices(
    spark, rows, tiny_slices
):
    docs_df = make_documents_df(spark, rows)
    assert_meets_targets(
        plan_mix(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3))).collect(),
        rows,
    )


def test_mix_matches_plan_regardless_of_partitioning(spark, rows):
    docs_df = make_documents_df(
        spark, rows + rows[:20] + [(None, "no id", None, "tiny")]
    )
    weights_df = assign_round_robin_weights(docs_df, (1, 2, 3))
    planned_copies = Counter(
        row.doc_id
        for row in plan_mix(docs_df, weights_df).collect()
        for _ in range(row.copies)
    )
    mixed_df = mix_documents(docs_df.repartition(7), weights_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert planned_copies[None] == 3


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "word", None, "s" if doc_id < 8_000 else "other")
            for doc_id in range(8_100)
        ],
    )
    quality = expr(
        "element_at(array(1.0D, 3.0D, NULL, double('NaN')), int(doc_id % 4) + 1)"
    )
    weights_df = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    sample_counts = Counter(
        row.doc_id % 4
        for row in mix_documents(
            docs_df, weights_df, quality, MixConfig(share=0.05)
        ).collect()
    )
    assert set(sample_counts) == {0, 1} and sample_counts.total() == 405
    assert 2.2 < sample_counts[1] / sample_counts[0] < 3.7


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        mix_documents(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3))).count()
        == 0
    )


def test_query_meets_targets_and_is_deterministic(spark, data_dir):
    plan = source_mix(spark, data_dir).collect()
    assert_meets_targets(plan, read_table(spark, data_dir, "documents").collect())
    assert all(row.taken == row.size * row.copies for row in plan)
    assert sorted(plan) == sorted(source_mix(spark, data_dir).collect())
