"""Executor-side steps of near-duplicate detection: sketching, candidate filtering and exact Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from fleetzones.llm.common.batches import (
    Batches,
    make_int64_batch,
    chunk_batches,
    rebatch_by_group,
)
from fleetzones.llm.common.words import build_shingle_sets
from fleetzones.llm.minhash.sketch import (
    compute_fingerprints,
    min_matching_bins,
    compute_sketches,
)

_SKETCH_MISS_CHANCE = 1e-6
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate for a pair with exactly 80% similarity is about 6 in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    bins_per_band: int = 6

    @property
    def sketch_size(self) -> int:
        return self.bands * self.bins_per_band

    def sketch(self, batches: Batches) -> Batches:
        for chunk, texts in chunk_batches(batches, "text"):
            shingle_sets = build_shingle_sets(texts, self.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "fingerprint": [
                        row.tobytes() for row in compute_fingerprints(shingle_sets)
                    ],
                    "sketch": [
                        row.tobytes()
                        for row in compute_sketches(shingle_sets, self.sketch_size)
                    ],
                }
            )

    def screen(self, batches: Batches) -> Batches:
        """For each probe in a tile, yield the blocks of other components that have a member with a similar sketch.

        To avoid comparing two probes twice, only the one with the higher component id checks the pair.
        """
        min_matches = min_matching_bins(
            self.sketch_size, self.min_percent / 100, _SKETCH_MISS_CHANCE
        )
        for batch, groups in rebatch_by_group(batches, "bucket", "tile"):
            node, block, component, is_minority, is_probe, is_member = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (
                    "node",
                    "block",
                    "component",
                    "is_stray",
                    "as_probe",
                    "as_member",
                )
            )
            sketches = np.frombuffer(
                b"".join(batch["sketch"].to_pylist()), np.uint8
            ).reshape(-1, self.sketch_size)
            candidates = set()
            for rows in groups:
                members = rows[is_member[rows]]
                for probe in rows[is_probe[rows]]:
                    eligible = members[
                        ~is_minority[members] | (component[members] < component[probe])
                    ]
                    similar = eligible[
                        (sketches[eligible] == sketches[probe]).sum(
                            axis=1, dtype=np.uint16
                        )
                        >= min_matches
                    ]
                    candidates.update(
                        (block_id, node[probe])
                        for block_id in set(block[similar].tolist())
                    )
            yield make_int64_batch(
                block=[block_id for block_id, _ in candidates],
                node=[probe for _, probe in candidates],
            )

    def confirm(self, batches: Batches) -> Batches:
        """Yield an edge from each probe to the first member of its block that meets the Jaccard threshold, if any.

        The input must be sorted so that each block's members precede its probes.
        """
        src_nodes, dst_nodes = [], []
        for (_, is_probe), rows in groupby(self._shingled(batches), itemgetter(0, 1)):
            if not is_probe:
                _, _, member_nodes, shingle_sets = zip(*rows)
                members = _ShingleBlock(shingle_sets)
                continue
            for _, _, probe, shingles in rows:
                intersection_sizes = members.shared_with(shingles)
                is_match = 100 * intersection_sizes >= self.min_percent * (
                    members.sizes + len(shingles) - intersection_sizes
                )
                if is_match.any():
                    src_nodes.append(probe)
                    dst_nodes.append(member_nodes[is_match.argmax()])
                if len(src_nodes) == _LINKS_PER_BATCH:
                    yield make_int64_batch(a=src_nodes, b=dst_nodes)
                    src_nodes, dst_nodes = [], []
        yield make_int64_batch(a=src_nodes, b=dst_nodes)

    def _shingled(
        self, batches: Batches
    ) -> Iterator[tuple[int, bool, int, np.ndarray]]:
        for chunk, texts in chunk_batches(batches, "text"):
            columns = (
                chunk[name].to_pylist() for name in ("block", "is_probe", "node")
            )
            yield from zip(*columns, build_shingle_sets(texts, self.shingle_words))


class _ShingleBlock:
    """Non-empty shingle sets, dictionary-encoded so that a probe can be intersected with all of them in one pass."""

    def __init__(self, shingle_sets: tuple[np.ndarray, ...]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._vocabulary, self._codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

    def shared_with(self, shingles: np.ndarray) -> np.ndarray:
        indices = np.minimum(
            np.searchsorted(self._vocabulary, shingles), len(self._vocabulary) - 1
        )
        in_probe = np.zeros(len(self._vocabulary), np.int64)
        in_probe[indices[self._vocabulary[indices] == shingles]] = 1
        return np.add.reduceat(in_probe[self._codes], self._starts)
