import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import settings
from fleetzones.llm.packing.pack import PackingConfig, pack_documents
from fleetzones.llm.queries import packed_pieces, read_table
from fleetzones.session import configured
from tests.llm.corpora import make_documents_df, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " a",
    "\n",
    "'s",
    "<|endoftext|>",
    "\x1c",
    "\x85",
    "\u180e",
]


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_packs_windows_with_documents_on_same_topic_as_seed(spark):
    rng = random.Random(3)
    topic_words = [[f"s{topic}w{word}" for word in range(30)] for topic in range(10)]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 10)} {' '.join(rng.sample(topic_words[doc_id % 10], 8))}",
        )
        for doc_id in range(400)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in pack_documents(
        make_documents_df(spark, rows), PackingConfig(window=200)
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 10)
    assert np.mean([len(topics) == 1 for topics in topics_by_sequence.values()]) > 0.8


@pytest.mark.parametrize("neighbours_per_pass", [2**23, 5000])
def test_each_seed_gets_top_bm25_unused_documents_across_shards(
    spark, neighbours_per_pass
):
    rng = random.Random(4)
    vocabulary = [f"w{rank}" for rank in range(500)]
    zipf_weights = [1 / (rank + 1) for rank in range(500)]
    doc_term_counts = [
        Counter(rng.choices(vocabulary, zipf_weights, k=rng.randrange(30)))
        for _ in range(300)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, " ".join(counts.elements()))
            for doc_id, counts in enumerate(doc_term_counts)
        ],
    )
    with configured(
        spark, {"spark.fleetzones.neighboursPerPass": str(neighbours_per_pass)}
    ):
        pieces = pack_documents(
            docs_df, PackingConfig(window=64, shard_bytes=10_000)
        ).collect()
    doc_freqs = Counter(word for counts in doc_term_counts for word in counts)
    mean_length = np.mean([counts.total() for counts in doc_term_counts])
    idf = {
        word: math.log(1 + (len(doc_term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        for word, doc_freq in doc_freqs.items()
    }

    def bm25_score(query: Counter, counts: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        return sum(
            idf[word] * counts[word] * 2.2 / (counts[word] + length_norm)
            for word in query.keys() & counts.keys()
        )

    unused_docs = dict(enumerate(doc_term_counts))
    is_best = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            query = unused_docs[piece.doc_id]
        else:
            best_score = max(
                bm25_score(query, counts) for counts in unused_docs.values()
            )
            is_best.append(
                bm25_score(query, unused_docs[piece.doc_id])
                == pytest.approx(best_score, rel=1e-5)
            )
        if piece.start + piece.length == piece.doc_tokens:
            del unused_docs[piece.doc_id]
    assert not unused_docs and len(is_best) > 200 and np.mean(is_best) == 1


def test_driver_never_collects_all_documents_at_once(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(doc_id, "abcd"[doc_id % 4]) for doc_id in range(3000)]
    )
    collected_row_counts = []

    def track_row_counts(action):
        def wrapper(df):
            result = action(df)
            collected_row_counts.append(len(result))
            return result

        return wrapper

    for method_name in ("collect", "toArrow"):
        monkeypatch.setattr(
            type(docs_df),
            method_name,
            track_row_counts(getattr(type(docs_df), method_name)),
        )
    with configured(spark, {"spark.fleetzones.neighboursPerPass": "1024"}):
        pieces_df = pack_documents(docs_df, PackingConfig(window=500))
    assert max(collected_row_counts) < 1500
    assert sequence_lengths(pieces_df.collect()) == [500] * 12


def test_each_document_length_is_collected_once_across_passes(spark, monkeypatch):
    rng = random.Random(8)
    docs_df = make_documents_df(
        spark,
        [(doc_id, generate_text(rng, rng.randrange(40))) for doc_id in range(120)],
    )
    collected_doc_numbers = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if "doc_tokens" in df.columns:
            collected_doc_numbers.extend(table["number"].to_pylist())
        return table

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    with configured(spark, {"spark.fleetzones.neighboursPerPass": "3000"}):
        pack_documents(docs_df, PackingConfig(window=64))
    assert sorted(collected_doc_numbers) == list(range(120))


def test_workers_process_large_shard_in_small_arrow_batches(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"w{rank}" for rank in range(20_000)]
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join(rng.sample(vocabulary, 2000))) for doc_id in range(300)],
    ).coalesce(1)
    small_batch_count = spark.sparkContext.accumulator(0)
    large_batch_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs_df).mapInArrow

    def track_batch_sizes(batches):
        for batch in batches:
            (
                small_batch_count if batch.nbytes < 3 * 2**20 else large_batch_count
            ).add(1)
            yield batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(track_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**26)}):
        conf_before = spark.conf.getAll
        pack_documents(docs_df, PackingConfig(shard_bytes=2**30))
        assert spark.conf.getAll == conf_before
    assert small_batch_count.value > 0 and large_batch_count.value == 0


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0
