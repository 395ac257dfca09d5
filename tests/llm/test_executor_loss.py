"""Test that operator results are unchanged when simulated executor loss drops all shuffle output between jobs."""

import pytest

from fleetzones.llm import queries
from fleetzones.sources import storage
from tests.test_executor_loss import simulate_executor_loss

MULTI_JOB_QUERIES = [
    queries.near_duplicate_documents,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.packed_pieces,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", MULTI_JOB_QUERIES)
def test_results_unchanged_by_executor_loss_after_every_step(
    spark, data_dir, monkeypatch, query
):
    expected = sorted(query(spark, data_dir).collect())
    original_store = storage._store

    def store_then_lose_executor(*args):
        stored = original_store(*args)
        simulate_executor_loss(spark)
        return stored

    monkeypatch.setattr(storage, "_store", store_then_lose_executor)
    result = query(spark, data_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert sorted(result.collect()) == expected
