"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has `num_bins` bins. In each round, every element of the set is hashed to a bin and a value; a bin keeps the
minimum value from the first round that hits it. Rounds stop once all bins are filled, after
O(n + num_bins log num_bins) steps. Round `num_bins + i` assigns every element to bin `i`, so even a single-element set
fills every bin. Two sketches match in a bin with probability equal to the sets' Jaccard similarity, and the number of
matching bins obeys the same Chernoff bounds as if the bins were independent.
"""

import math

import numpy as np

from fleetzones.llm.common.ragged import Ragged, splitmix64

_EMPTY_BIN = np.uint64(2**64 - 1)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
_PLACEMENT_BATCH_SIZE = 2**15


def compute_sketches(sets: Ragged, num_bins: int) -> np.ndarray:
    """Return a sketch of `num_bins` bytes for each set.

    Each bin is reduced to eight bits, so unrelated bins collide with probability 1/256.
    """
    seeds = splitmix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    bins = np.full((len(sets), num_bins), _EMPTY_BIN)
    pending_rows = np.flatnonzero(sets.sizes)
    rounds_done = 0
    while len(pending_rows):
        pending_sets = sets.take(pending_rows)
        num_rounds = min(
            max(_PLACEMENT_BATCH_SIZE // len(pending_sets.values), 1),
            2 * num_bins - rounds_done,
        )
        rounds = np.arange(rounds_done, rounds_done + num_rounds, dtype=np.uint64)[
            :, None
        ]
        hashes = splitmix64(pending_sets.values + seeds[rounds])
        bin_indices = ((hashes >> _HALF_BITS) * np.uint64(num_bins)) >> _HALF_BITS
        is_fallback_round = rounds[:, 0] >= num_bins
        bin_indices[is_fallback_round] = rounds[is_fallback_round] - np.uint64(num_bins)
        flat_indices = bin_indices.view(np.int64) + np.repeat(
            pending_rows * num_bins, pending_sets.sizes
        )
        np.minimum.at(
            bins.reshape(-1),
            flat_indices.ravel(),
            ((rounds << _HALF_BITS) | (hashes & _LOW_HALF_MASK)).ravel(),
        )
        pending_rows = pending_rows[(bins[pending_rows] == _EMPTY_BIN).any(axis=1)]
        rounds_done = rounds_done + num_rounds
    return splitmix64(bins).astype(np.uint8)


def min_matching_bins(
    num_bins: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the matching-bin threshold for sets with at least the given Jaccard similarity.

    The sketches of such sets fall below the threshold with probability at most `false_negative_rate`.
    """
    cdf = 0.0
    for matches in range(num_bins):
        cdf += (
            math.comb(num_bins, matches)
            * similarity**matches
            * (1 - similarity) ** (num_bins - matches)
        )
        if cdf > false_negative_rate:
            return matches
    return num_bins


def compute_fingerprints(sets: Ragged) -> np.ndarray:
    """Return a 16-byte fingerprint for each set. Equal sets have equal fingerprints."""
    hash_halves = []
    for salt in (1, 2):
        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(splitmix64(sets.values + np.uint64(salt))),
            ]
        )
        hash_halves.append(np.diff(prefix_sums[sets.offsets]))
    return np.stack(hash_halves, axis=1).view(np.uint8)
