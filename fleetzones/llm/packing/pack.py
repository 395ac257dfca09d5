"""Lexical retrieval packing (after Zhao et al., 2024): fill each window with its first document's nearest neighbours.

The first document in a window is its seed. The unused documents with the highest BM25 scores for the seed, across the
whole corpus, are appended until the window is full. The last one is split at the window boundary and continues through
any windows it fills completely. Its remainder counts as unused and has priority as a seed.

Each pass over the shards ranks the corpus for thousands of seeds, which are then packed one at a time. If earlier seeds
have exhausted a seed's neighbour list, it is deferred to a later pass rather than packed with lower-scoring documents.
Scoring is quadratic in the number of documents. The driver holds one flag per document, plus the neighbour lists of the
current pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from fleetzones.llm.common.batches import Batches, make_int64_batch, chunk_batches
from fleetzones.llm.common.columns import document_key
from fleetzones.llm.common.fetch import look_up
from fleetzones.llm.common.ragged import Ragged
from fleetzones.llm.common.skew import with_running_sum
from fleetzones.llm.packing.bm25 import CorpusStatistics, Terms
from fleetzones.llm.packing.search import Neighbours, best_neighbours
from fleetzones.llm.packing.tokenizer import Encoder, read_definition
from fleetzones.session import StrategyThreshold, configured, get_shuffle_partitions
from fleetzones.sources.storage import materialize, materialized, create_work_folder

NEIGHBOURS_PER_PASS = StrategyThreshold("spark.fleetzones.neighboursPerPass", 2**21)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BYTES_PER_DOCUMENT = 512
_SEED_BYTES_PER_PASS = 2**25
_FIRST_DEPTH, _LEAST_PER_SHARD = 256, 16
# Each Arrow batch is copied several times off-heap and again in the Python worker, which retains the memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}
_INDEXED_SCHEMA = "number long, copy long, size long, doc_tokens long, terms binary, saturations binary"
_RUNS_SCHEMA = "number long, start long, length long, position long"
_PIECES_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """The sequence length, the end-of-document token id, and the target shard size in bytes.

    Shards only control parallelism, with at most one task per core. Every seed is searched against all shards.
    """

    window: int = 1024
    end_id: int = 0
    shard_bytes: int = 2**22


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per document piece, with its token `ids` encoded as little-endian unsigned 32-bit integers.

    A piece covers tokens `start` to `start + length` of the `doc_tokens` tokens in `doc_id`, and is placed at `offset`
    in sequence `sequence_id`. Every token belongs to exactly one piece. Sequences are numbered in the order they are
    filled, and only the last one can be shorter than the window.

    A null text is treated as empty and yields only the end-of-document token; a long text spans multiple sequences.
    Rows with the same id (including null) and text get a zero-based `copy` number. Retrieval only matches documents
    with the same copy number, which keeps the epochs of a mix separate. Score ties are broken in favour of the next
    document after the seed in id order.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("key"), "text")
    with configured(spark, _SMALL_BATCH_CONF):
        corpus_stats = CorpusStatistics.count(texts)
    tokenizer_definition = read_definition(tokenizer_path)
    mean_length = corpus_stats.mean_length

    def build_index(batches: Batches) -> Batches:
        for chunk, chunk_texts, tokens in _tokenize_batches(
            batches, tokenizer_definition
        ):
            yield _build_index_batch(chunk, chunk_texts, tokens, mean_length)

    def split_into_pieces(batches: Batches) -> Batches:
        for chunk, _, tokens in _tokenize_batches(batches, tokenizer_definition):
            yield _pieces(chunk, tokens, config)

    doc_numbers = _assign_document_numbers(texts)
    distinct_texts = texts.repartition(
        get_shuffle_partitions(spark), "key"
    ).dropDuplicates(["key"])
    numbered_texts = distinct_texts.join(doc_numbers, "key").select(
        "number", "copy", "text"
    )
    with configured(spark, _SMALL_BATCH_CONF), materialized(
        numbered_texts.mapInArrow(build_index, _INDEXED_SCHEMA)
    ) as indexed:
        runs = _plan_token_runs(indexed, corpus_stats, config)
    runs_by_doc = runs.groupBy("number").agg(
        collect_list(array("start", "length", "position")).alias("runs")
    )
    texts_with_runs = distinct_texts.join(
        doc_numbers.join(runs_by_doc, "number"), "key"
    )
    return texts_with_runs.select("key.doc_id", "copy", "runs", "text").mapInArrow(
        split_into_pieces, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return `n_tokens`, token `ids` and piece start `offsets` (for attention masks) for each `sequence_id`.

    The ids are padded to `window` unless the token count is a power of two, which fits a shorter batch without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded_ids = rpad(
        ids,
        (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _assign_document_numbers(texts: DataFrame) -> DataFrame:
    """Assign a zero-based sequential `number` to each `copy` of each `key`, ordered by copy and then key."""
    copies = (
        texts.groupBy("key")
        .count()
        .selectExpr("key", "explode(sequence(0, count - 1)) AS copy")
    )
    with materialized(copies) as stored_copies:
        ranked = with_running_sum(stored_copies, [], ["copy", "key"], lit(1))
        return materialize(ranked.selectExpr("key", "copy", "so_far - 1 AS number"))


def _tokenize_batches(
    batches: Batches, tokenizer_definition: str
) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[np.ndarray]]]:
    encoder = None
    for chunk, texts in chunk_batches(batches, "text"):
        encoder = encoder or Encoder(tokenizer_definition)
        yield chunk, texts, encoder.encode(texts)
    # The Python worker is reused and would otherwise retain the last batch's buffers.
    pa.default_memory_pool().release_unused()


def _build_index_batch(
    chunk: pa.RecordBatch,
    texts: list[bytes],
    tokens: list[np.ndarray],
    mean_length: float,
) -> pa.RecordBatch:
    terms = Terms.of(texts)
    return pa.record_batch(
        {
            "number": chunk["number"],
            "copy": chunk["copy"],
            "size": [len(text) + _BYTES_PER_DOCUMENT for text in texts],
            "doc_tokens": [len(ids) + 1 for ids in tokens],
            "terms": [ids.tobytes() for ids in terms.ids],
            "saturations": [
                values.tobytes()
                for values in Ragged(terms.saturations(mean_length), terms.ids.offsets)
            ],
        }
    )


def _plan_token_runs(
    indexed: DataFrame, corpus_stats: CorpusStatistics, config: PackingConfig
) -> DataFrame:
    """Return the packing plan as runs of `length` tokens from `start` in document `number`.

    A run's `position` is its offset in the concatenation of all sequences.
    """
    spark = indexed.sparkSession
    num_docs, total_bytes = indexed.agg(count("*"), F.sum("size")).first()
    num_shards = min(
        (total_bytes or 0) // config.shard_bytes + 1,
        spark.sparkContext.defaultParallelism,
    )
    shards = indexed.coalesce(num_shards)
    num_shards = shards.rdd.getNumPartitions()

    runs_folder = create_work_folder(spark, "runs")
    runs_folder.make_folder()
    runs_folder.remove_at_exit()
    search_depth = _FIRST_DEPTH
    neighbours_per_pass = NEIGHBOURS_PER_PASS.of(spark)
    state = _PackingState(shards, num_docs, config.window, neighbours_per_pass)
    while num_unused := np.count_nonzero(state.unused):
        top_k_per_shard = min(
            max(
                math.ceil(
                    max(search_depth, neighbours_per_pass / num_unused) / num_shards
                ),
                _LEAST_PER_SHARD,
            ),
            num_unused,
        )
        seeds = state.next_seeds(
            math.ceil(neighbours_per_pass / (top_k_per_shard * num_shards))
        )
        runs = list(
            state.fill(
                best_neighbours(
                    shards, corpus_stats, seeds, state.unused, top_k_per_shard
                )
            )
        )
        if runs:
            batch = make_int64_batch(
                **dict(zip(("number", "start", "length", "position"), zip(*runs)))
            )
            spark.createDataFrame(pa.table(batch)).coalesce(1).write.mode(
                "append"
            ).parquet(runs_folder.path)
        else:
            search_depth *= 2
    return spark.read.schema(_RUNS_SCHEMA).parquet(runs_folder.path)


class _PackingState:
    """Driver-side packing progress: the current position and which documents are fully or partly `unused`.

    Document lengths stay in the materialized table, and each pass looks them up for its seeds and their neighbours.
    Many documents recur across passes, so the lengths of up to `cache_size` unused documents are cached.
    """

    def __init__(self, indexed: DataFrame, num_docs: int, window: int, cache_size: int):
        self.unused = np.ones(num_docs, bool)
        self._sizes = indexed.select("number", "copy", "size")
        self._lengths = indexed.select("number", "doc_tokens")
        self._window, self._position = window, 0
        self._cut_at: dict[int, int] = {}
        self._known = np.empty((2, 0), np.int64)
        self._remembered = cache_size

    def next_seeds(self, max_seeds: int) -> np.ndarray:
        """Return up to `max_seeds` unused documents, ordered by copy number, then remainders first, then by number."""
        unsplit_docs = (
            number
            for number in self._unused_numbers(max_seeds)
            if number not in self._cut_at
        )
        doc_numbers = np.sort([*self._cut_at, *islice(unsplit_docs, max_seeds)])
        copies, sizes = look_up(self._sizes, doc_numbers)
        order = np.lexsort((~np.isin(doc_numbers, list(self._cut_at)), copies))[
            :max_seeds
        ]
        return doc_numbers[
            order[: np.searchsorted(np.cumsum(sizes[order]), _SEED_BYTES_PER_PASS) + 1]
        ]

    def fill(
        self, neighbours: dict[int, Neighbours]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the token runs that fill each seed's window, deferring seeds that need a longer neighbour list."""
        candidates = self._listed(neighbours)
        remaining_tokens = self._lengths_of(candidates)
        split_rows = np.flatnonzero(np.isin(candidates, list(self._cut_at)))
        remaining_tokens[split_rows] -= np.array(
            [self._cut_at[number] for number in candidates[split_rows].tolist()],
            np.int64,
        )
        for seed in neighbours:
            while seed in neighbours and self.unused[seed]:
                seed_neighbours = neighbours[seed]
                rows = np.searchsorted(
                    candidates,
                    np.append(
                        seed,
                        seed_neighbours.numbers[self.unused[seed_neighbours.numbers]],
                    ),
                )
                ends = self._position + np.cumsum(remaining_tokens[rows])
                last_index = np.searchsorted(ends, ends[0] + -ends[0] % self._window)
                if last_index < len(ends):
                    ends[last_index] -= ends[last_index] % self._window
                elif not seed_neighbours.is_complete:
                    break
                for row, end in zip(
                    rows[: last_index + 1].tolist(), ends[: last_index + 1].tolist()
                ):
                    seed = int(candidates[row])
                    length = end - self._position
                    remaining_tokens[row] -= length
                    yield self._place(seed, length, is_cut=remaining_tokens[row] > 0)

    def _unused_numbers(self, chunk_size: int) -> Iterator[int]:
        for start in range(self.unused.argmax(), len(self.unused), chunk_size):
            yield from (
                start + np.flatnonzero(self.unused[start : start + chunk_size])
            ).tolist()

    def _listed(self, neighbours: dict[int, Neighbours]) -> np.ndarray:
        is_candidate = np.zeros_like(self.unused)
        for seed, seed_neighbours in neighbours.items():
            is_candidate[seed] = is_candidate[seed_neighbours.numbers] = True
        return np.flatnonzero(is_candidate)

    def _lengths_of(self, doc_numbers: np.ndarray) -> np.ndarray:
        cache_misses = np.setdiff1d(doc_numbers, self._known[0], assume_unique=True)
        length_table = np.hstack(
            [self._known, [cache_misses, *look_up(self._lengths, cache_misses)]]
        )
        length_table = length_table[:, length_table[0].argsort()]
        self._known = length_table[
            :, np.flatnonzero(self.unused[length_table[0]])[-self._remembered :]
        ]
        return length_table[1, np.searchsorted(length_table[0], doc_numbers)]

    def _place(
        self, doc_number: int, length: int, is_cut: bool
    ) -> tuple[int, int, int, int]:
        start = self._cut_at.pop(doc_number, 0)
        position = self._position
        if is_cut:
            self._cut_at[doc_number] = start + length
        self.unused[doc_number], self._position = is_cut, position + length
        return doc_number, start, length, position


def _pieces(
    chunk: pa.RecordBatch, tokens: list[np.ndarray], config: PackingConfig
) -> pa.RecordBatch:
    """Split each document's `runs` into pieces at window boundaries."""
    window, pieces = config.window, []
    for row, (text_ids, runs) in enumerate(zip(tokens, chunk["runs"].to_pylist())):
        ids = np.append(text_ids, config.end_id).astype(_TOKEN_ID_DTYPE)
        for run_start, length, position in runs:
            boundaries = range(
                run_start + window - position % window, run_start + length, window
            )
            for start, end in pairwise([run_start, *boundaries, run_start + length]):
                sequence_and_offset = divmod(position + start - run_start, window)
                pieces.append(
                    (
                        row,
                        start,
                        end - start,
                        len(ids),
                        *sequence_and_offset,
                        ids[start:end].tobytes(),
                    )
                )
    rows, *columns = map(pa.array, zip(*pieces))
    column_names = [
        "doc_id",
        "copy",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    return pa.record_batch(
        [chunk["doc_id"].take(rows), chunk["copy"].take(rows), *columns], column_names
    )
