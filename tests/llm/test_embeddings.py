import itertools

import numpy as np
import pytest

from fleetzones.llm.embeddings import dedup
from fleetzones.llm.embeddings.dedup import find_near_duplicate_vectors
from fleetzones.llm.embeddings.filters import CapFilters, ProductCode, normalize_rows
from fleetzones.llm.queries import near_duplicate_embeddings, read_table
from tests.llm.corpora import connected_components, with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    unit_vectors = normalize_rows(np.array([row[1] for row in rows]))
    is_similar = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(rows), dtype=bool
    )
    group_ids = connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(is_similar))]
    )
    return sorted(
        (vec_id, degree, group_ids[vec_id], group_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, is_similar.sum(axis=1))
    )


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(1)
    code = ProductCode.random(66, 3, 10, rng)
    vectors = normalize_rows(rng.normal(size=(50, 66)))
    codewords = np.array(
        [
            np.concatenate(sub_words)
            for sub_words in itertools.product(*code.sub_words.swapaxes(1, 2))
        ]
    )
    directions = codewords[:, np.argsort(code.coordinates.ravel())]
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    assert sorted(zip(*code.decode(vectors, 0.25))) == sorted(
        zip(*np.nonzero(vectors @ directions.T >= 0.25))
    )


@pytest.mark.parametrize(
    "dimensions, count", [(3, 10), (64, 10**5), (64, 10**9), (384, 10**7)]
)
def test_filters_have_high_recall_and_few_false_positives_at_any_table_size(
    dimensions, count
):
    rng = np.random.default_rng(2)
    filters = CapFilters.design(dimensions, count, 0.95, 1e-4, seed=0)
    vectors = normalize_rows(rng.normal(size=(1_000, dimensions)))
    base_buckets, similar_buckets, orthogonal_buckets = (
        [set(bucket_ids.tolist()) for bucket_ids in filters.passed_by(batch)]
        for batch in (
            vectors,
            make_vectors_at_cosine(rng, vectors, 0.95),
            make_vectors_at_cosine(rng, vectors, 0),
        )
    )
    assert (
        np.mean([bool(a & b) for a, b in zip(base_buckets, similar_buckets)]) >= 0.998
    )
    assert (
        np.mean([bool(a & b) for a, b in zip(base_buckets, orthogonal_buckets)]) <= 0.01
    )
    assert np.mean([len(bucket_ids) for bucket_ids in base_buckets]) < 200


def test_link_counts_and_groups_match_brute_force_with_tiled_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(dedup, "TILE_SIDE", 32)
    rng = np.random.default_rng(3)
    base = list(normalize_rows(rng.normal(size=(300, 48))))
    cluster = [
        make_vectors_at_cosine(rng, base[0], rng.uniform(0.95, 1)) * rng.uniform(0.1, 9)
        for _ in range(300)
    ]
    chain = list(
        itertools.accumulate(
            range(30),
            lambda prev, _: make_vectors_at_cosine(rng, prev, 0.96),
            initial=base[1],
        )
    )
    edge_cases = [
        make_vectors_at_cosine(rng, base[2], 0.950001),
        make_vectors_at_cosine(rng, base[3], 0.949999),
        base[4] * 1e200,
        base[4] * 1e-200,
    ]
    vectors = base + cluster + chain + edge_cases + [cluster[0]] * 200
    rows = [
        (int(vec_id), vector.tolist())
        for vec_id, vector in zip(rng.permutation(len(vectors)) - 9, vectors)
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(table(spark, rows)).collect())
    ) == brute_force_duplicate_groups(rows)


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0]),
        (21, [1.0, 0.0]),
        (22, [2.0, 0.0]),
        (22, [2.0, 0.0]),
        (None, [1.0]),
    ]
    actual = sorted(
        find_near_duplicate_vectors(table(spark, rows)).collect(),
        key=lambda row: (row[0] is None, row),
    )
    assert actual[:12] == [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert actual[12:] == [
        (20, 0, 20, True),
        (21, 2, 21, True),
        *[(22, 2, 21, False)] * 2,
        (None, 0, None, True),
    ]


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_duplicate_groups(
        read_table(spark, data_dir, "embeddings").collect()
    )
    assert (
        sorted(map(tuple, near_duplicate_embeddings(spark, data_dir).collect()))
        == expected
    )
