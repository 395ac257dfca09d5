import random
from itertools import combinations

import numpy as np
import pytest

from fleetzones.llm.common.ragged import Ragged, splitmix64
from fleetzones.llm.minhash import dedup
from fleetzones.llm.minhash.dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fleetzones.llm.minhash.sketch import compute_sketches
from fleetzones.llm.minhash.tasks import SimilarityConfig
from fleetzones.llm.queries import near_duplicate_documents, read_table
from fleetzones.session import MAX_SINGLE_TASK_EDGES, configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    connected_components,
    lower_ascii,
    generate_text,
    split_words,
)


def brute_force_duplicate_groups(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingle_sets[doc_id] = {
            " ".join(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    edges = []
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets.items(), 2):
        if (
            shingles_a
            and 0.8 * len(shingles_a) - 1
            <= len(shingles_b)
            <= len(shingles_a) / 0.8 + 1
        ):
            overlap = len(shingles_a & shingles_b)
            edges += [(id_a, id_b)] * (
                100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap)
            )
    component_ids = connected_components(list(shingle_sets), edges)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def collect_groups(groups_df) -> list[tuple]:
    return sorted(map(tuple, groups_df.collect()))


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_jaccard_estimates_are_unbiased_with_low_variance(size):
    elements = splitmix64(np.arange(1, 300 * size + 1, dtype=np.uint64)).reshape(
        300, size
    )
    sketches_a, sketches_b = (
        compute_sketches(
            Ragged.of_sizes(subset.ravel(), np.full(300, subset.shape[1])), 240
        )
        for subset in (elements[:, : 2 * size // 3], elements[:, size // 3 :])
    )
    estimates = (sketches_a == sketches_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.15 * (2 / 9 / 240) ** 0.5


def test_sketch_does_not_depend_on_batching():
    sets = Ragged.of_sizes(
        splitmix64(np.arange(1, 50_012, dtype=np.uint64)), np.array([1, 0, 10, 50_000])
    )
    unbatched_sketches = [
        compute_sketches(sets.take(np.array([row])), 240)[0] for row in range(4)
    ]
    assert (compute_sketches(sets, 240) == unbatched_sketches).all()
    assert len(set(unbatched_sketches[0].tolist())) > 100


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force_on_loose_cluster_transitive_chain_and_edge_cases(
    spark, monkeypatch, width
):
    monkeypatch.setattr(dedup, "TILE_SIDE", 16)
    monkeypatch.setattr(dedup, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(dedup, "PROBES_PER_BLOCK", 8)
    rng = random.Random(width)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 100)
    long_text = generate_text(rng, 150_000)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 10 // width))
    texts = (
        [replace_random_words(rng, base_text, rng.randrange(14)) for _ in range(300)]
        + chain
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(5, 60))}"
        for _ in range(100)
    ]
    texts += [long_text, long_text + " more", long_text[: len(long_text) // 2]]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    assert collect_groups(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(width)
        )
    ) == brute_force_duplicate_groups(rows, width)


def test_groups_match_brute_force_when_edges_exceed_single_task_limit(spark):
    rng = random.Random(7)
    originals = [generate_text(rng, 200) for _ in range(3)]
    rows = [
        (doc_id, replace_random_words(rng, originals[doc_id % 3], rng.randrange(7)))
        for doc_id in range(150)
    ]
    with configured(spark, {MAX_SINGLE_TASK_EDGES.key: "10"}):
        assert collect_groups(
            find_near_duplicate_groups(make_documents_df(spark, rows))
        ) == brute_force_duplicate_groups(rows, 5)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e f"), (3, "p q r s"), (4, "p q r s t")]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert [row[2] for row in collect_groups(groups_df)] == [1, 1, 3, 4]


def test_keeps_null_ids_and_removes_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            (None, "same text"),
            (2, "same text"),
            (2, "same text"),
            (3, "Same text"),
            (4, None),
        ],
    )
    actual = sorted(map(tuple, find_near_duplicate_groups(docs_df).collect()), key=repr)
    assert actual == [
        (2, 1, 2, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
        (4, 0, 4, True),
        (None, 1, None, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=repr) == [
        2,
        4,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert collect_groups(
        near_duplicate_documents(spark, data_dir)
    ) == brute_force_duplicate_groups(rows, 2)
