"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product reaches a threshold. There are too many
filters to test individually, so they form a product code: the space is randomly rotated and split into blocks, each
block has a small subcode of random subwords, and a filter selects one subword per block. List decoding then finds all
filters that a vector passes in time proportional to their number.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from fleetzones.llm.common.ragged import Ragged

# Shorter vectors are zero-padded, since narrow caps in a low-dimensional space would separate even similar vectors.
_MIN_DIMENSIONS = 64
_MAX_SUBCODE_WORDS = 3_000
# Filters in one code overlap, so many codes with few passed filters each give better recall than one code with many.
_FILTERS_PER_CODE = 1
_FALSE_POSITIVES_PER_FILTER = 0.05
_TRIAL_PAIRS = 8_000
_VECTOR_BATCH_SIZE = 128


@dataclass(frozen=True)
class ProductCode:
    """A product code, stored as each block's `coordinates` and its `sub_words` matrix (one column per subword)."""

    coordinates: np.ndarray
    sub_words: np.ndarray

    @classmethod
    def random(
        cls,
        dimensions: int,
        num_blocks: int,
        subcode_size: int,
        rng: np.random.Generator,
    ) -> "ProductCode":
        sub_words = rng.standard_normal(
            (num_blocks, dimensions // num_blocks, subcode_size), np.float32
        )
        sub_words /= np.linalg.norm(sub_words, axis=1, keepdims=True) * math.sqrt(
            num_blocks
        )
        return cls(rng.permutation(dimensions).reshape(num_blocks, -1), sub_words)

    def decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and codeword ids of all pairs whose inner product is at least `threshold`.

        A codeword prefix is pruned if it cannot reach the threshold even with the best subwords of the later blocks.
        """
        block_scores = [
            vectors[:, block] @ words
            for block, words in zip(self.coordinates, self.sub_words)
        ]
        max_scores = np.stack([scores.max(axis=1) for scores in block_scores], axis=1)
        rows = np.flatnonzero(max_scores.sum(axis=1) >= threshold)
        sums = np.zeros(len(rows), np.float32)
        codeword_ids = np.zeros(len(rows), np.int64)
        for block, scores in enumerate(block_scores):
            required_score = (
                threshold - sums - max_scores[rows, block + 1 :].sum(axis=1)
            )
            prefix, word = np.divmod(
                np.flatnonzero(scores[rows] >= required_score[:, None]), scores.shape[1]
            )
            rows = rows[prefix]
            sums = sums[prefix] + scores[rows, word]
            codeword_ids = codeword_ids[prefix] * scores.shape[1] + word
        return rows, codeword_ids


@dataclass(frozen=True)
class CapFilters:
    """Compact parameters from which every task deterministically generates the same independent product codes."""

    dimensions: int
    blocks: int
    sub_words: int
    threshold: float
    repetitions: int
    seed: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        num_vectors: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "CapFilters":
        """Tune filters for `num_vectors` so that a pair at exactly `min_cosine` is missed with probability `miss_rate`.

        Caps narrow as the table grows, which keeps false positives per vector constant. The recall of a single code
        is estimated on random pairs, which are representative of real ones because of the random rotation.
        """
        cap_fraction = _FALSE_POSITIVES_PER_FILTER / max(num_vectors, 1_000)
        code_size = _FILTERS_PER_CODE / cap_fraction
        num_blocks = math.ceil(math.log(code_size, _MAX_SUBCODE_WORDS))
        threshold = _spherical_cap_threshold(
            _padded_dimensions(dimensions, num_blocks), cap_fraction
        )
        single_code = cls(
            dimensions,
            num_blocks,
            math.ceil(code_size ** (1 / num_blocks)),
            threshold,
            1,
            seed,
        )
        recall = replace(
            single_code, dimensions=_padded_dimensions(dimensions, num_blocks)
        )._catch_rate(min_cosine)
        if not recall:
            raise ValueError(f"a cosine of {min_cosine} is too low for cap filters")
        return replace(
            single_code,
            repetitions=math.ceil(
                math.log(miss_rate) / math.log(1 - min(recall, 0.99))
            ),
        )

    def passed_by(self, vectors: np.ndarray) -> Ragged:
        """Return the 64-bit ids of the filters that each unit vector passes. Only one code is in memory at a time."""
        rng = np.random.default_rng([self.seed, self.dimensions])
        padded_dim = _padded_dimensions(self.dimensions, self.blocks)
        rotated = (
            vectors @ np.linalg.qr(rng.normal(size=(padded_dim, self.dimensions)))[0].T
        ).astype(np.float32)
        row_idx, ids = [], []
        for id_offset in rng.integers(-(2**62), 2**62, self.repetitions):
            code = ProductCode.random(padded_dim, self.blocks, self.sub_words, rng)
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
                rows, codeword_ids = code.decode(
                    rotated[start : start + _VECTOR_BATCH_SIZE], self.threshold
                )
                row_idx.append(start + rows)
                ids.append(id_offset + codeword_ids)
        row_idx = np.concatenate(row_idx)
        ids = np.concatenate(ids)
        return Ragged.of_sizes(
            ids[np.argsort(row_idx, kind="stable")],
            np.bincount(row_idx, minlength=len(vectors)),
        )

    def _catch_rate(self, cosine: float) -> float:
        anchors, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, _TRIAL_PAIRS, self.dimensions)
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        filter_ids = map(
            self.passed_by,
            (anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal),
        )
        return np.mean(
            [
                not set(left.tolist()).isdisjoint(right.tolist())
                for left, right in zip(*filter_ids)
            ]
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision. Scaling first keeps the squares from overflowing."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _padded_dimensions(dimensions: int, num_blocks: int) -> int:
    return num_blocks * math.ceil(max(dimensions, _MIN_DIMENSIONS) / num_blocks)


def _spherical_cap_threshold(dimensions: int, cap_fraction: float) -> float:
    """Return the inner product threshold of a spherical cap that covers `cap_fraction` of the unit sphere."""
    cosines = np.linspace(1, -1, 40_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(
        cosines[np.searchsorted(cumulative_area, cap_fraction * cumulative_area[-1])]
    )
