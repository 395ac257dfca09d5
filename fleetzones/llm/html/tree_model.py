"""A tree-structured conditional random field (CRF) with exact, batched sum-product inference.

Each node has a state. Its unary log potential is a sum of feature weights, and each parent-child edge has a pairwise
potential. Message passing runs an upward and a downward pass, vectorised over each depth level of the whole forest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from fleetzones.llm.common.ragged import Ragged

# WRAPPER nodes are ancestors of the article. CONTENT nodes are the article and its descendants that contain main text.
BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)

_LEARNING_RATE = 0.25
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class Forest:
    """A batch of trees with globally indexed nodes. `levels` groups the non-root nodes by depth."""

    parents: np.ndarray
    levels: list[np.ndarray]
    features: Ragged

    @classmethod
    def of(
        cls,
        trees: Sequence[tuple[list[int], list[list[str]]]],
        vocabulary: Mapping[str, int],
    ) -> "Forest":
        """Build a forest from each tree's parent indices and feature names, ignoring out-of-vocabulary features."""
        parents, depths, values, sizes = [], [], [], []
        for tree_parents, tree_features in trees:
            offset = len(parents)
            for parent, names in zip(tree_parents, tree_features):
                parents.append(parent + offset)
                depths.append(depths[parent + offset] + 1 if parent >= 0 else 0)
                feature_ids = [vocabulary[name] for name in names if name in vocabulary]
                values += feature_ids
                sizes.append(len(feature_ids))
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(
            np.array(parents),
            levels[1:],
            Ragged.of_sizes(np.array(values, np.int64), np.array(sizes)),
        )


@dataclass(frozen=True)
class TreeCRF:
    """CRF log potentials: `node_weights` indexed by (feature, state), `edge_weights` by (parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal distribution and the expected edge count for each pair of states."""
        edge_potentials = np.exp(self.edge_weights)
        inside = _sum_rows_by_group(
            self.node_weights,
            forest.features.values,
            forest.features.owners,
            len(forest.parents),
        )
        up_messages = np.ones_like(inside)
        for nodes in reversed(forest.levels):
            up_messages[nodes] = _softmax(inside[nodes]) @ edge_potentials.T
            np.add.at(inside, forest.parents[nodes], np.log(up_messages[nodes]))

        marginals = _softmax(inside)
        expected_pairs = np.zeros_like(edge_potentials)
        for nodes in forest.levels:
            down_messages = marginals[forest.parents[nodes]] / up_messages[nodes]
            expected_pairs += down_messages.T @ marginals[nodes] * edge_potentials
            marginals[nodes] *= down_messages @ edge_potentials
        return marginals, expected_pairs


def train_crf(
    forest: Forest, states: np.ndarray, feature_count: int, steps: int
) -> TreeCRF:
    """Maximise the L2-regularised log-likelihood of `states` with Adam, using observed minus expected counts."""
    crf = TreeCRF(
        np.zeros((feature_count, len(STATES))), np.zeros((len(STATES), len(STATES)))
    )
    observed = np.eye(len(STATES))[states]
    observed_pairs = sum(
        observed[forest.parents[nodes]].T @ observed[nodes] for nodes in forest.levels
    )
    node_indices = forest.features.owners
    params = [crf.node_weights, crf.edge_weights]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        marginals, expected_pairs = crf.infer(forest)
        node_grad = _sum_rows_by_group(
            observed - marginals, node_indices, forest.features.values, feature_count
        )
        for param, m, v, data_grad in zip(
            params,
            first_moments,
            second_moments,
            [node_grad, observed_pairs - expected_pairs],
        ):
            grad = data_grad - _L2_PENALTY * param
            m += 0.2 * (grad - m)
            v += 0.1 * (grad**2 - v)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            param += (
                learning_rate
                * (m / (1 - 0.8**step))
                / (np.sqrt(v / (1 - 0.9**step)) + 1e-8)
            )
    return crf


def _sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum `matrix[row_indices]` by `group_ids`, returning one row per group."""
    return np.stack(
        [
            np.bincount(group_ids, column[row_indices], num_groups)
            for column in matrix.T
        ],
        axis=1,
    ).astype(float)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
