"""Build and traverse isolation trees within a task (Liu, Ting and Zhou, "Isolation Forest", 2008).

Each tree is stored as a complete binary tree in level order, so node i has children 2i + 1 and
2i + 2. A node that cannot be split routes all rows to its left child. This lets all trees be
processed one level at a time with vectorized operations.
"""

from typing import NamedTuple

import numpy as np

ROWS_PER_TREE = 256


class Forest(NamedTuple):
    """Internal node splits and normalised leaf path lengths, with one array row per tree."""

    split_feature: np.ndarray
    split_value: np.ndarray
    leaf_path: np.ndarray


def build_forest(samples: np.ndarray, rng: np.random.Generator) -> Forest:
    """Build one tree per sample. `samples` has shape (trees, rows, features), with rows >= 2."""
    num_trees, sample_size, _ = samples.shape
    rows = samples.reshape(num_trees * sample_size, -1)
    node_ids = np.repeat(np.arange(num_trees), sample_size)
    path_lengths = np.zeros(num_trees)
    split_features, split_values = [], []
    for _ in range(int(np.ceil(np.log2(sample_size)))):
        mins, maxs = _node_feature_ranges(rows, node_ids, len(path_lengths))
        has_variance = maxs > mins
        can_split = has_variance.any(axis=0)
        feature = (rng.random(has_variance.shape) * has_variance).argmax(axis=0)
        split_indices = feature[can_split], np.flatnonzero(can_split)
        threshold = np.full(len(path_lengths), np.inf)
        threshold[can_split] = rng.uniform(mins[split_indices], maxs[split_indices])
        split_features.append(feature.reshape(num_trees, -1))
        split_values.append(threshold.reshape(num_trees, -1))
        node_ids = 2 * node_ids + (
            rows[np.arange(len(rows)), feature[node_ids]] > threshold[node_ids]
        )
        path_lengths = np.repeat(path_lengths + can_split, 2)
    path_lengths += _expected_path_length(
        np.bincount(node_ids, minlength=len(path_lengths))
    )
    leaf_path = path_lengths.reshape(num_trees, -1) / _expected_path_length(
        np.array(sample_size)
    )
    return Forest(np.hstack(split_features), np.hstack(split_values), leaf_path)


def anomaly_scores(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Return anomaly scores from -1 to 0. Rows isolated in fewer splits score lower."""
    flat_values = np.ascontiguousarray(rows).ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    path_lengths = np.zeros(len(rows))
    for feature, threshold, leaf_path in zip(*forest):
        node_ids = np.zeros(len(rows), np.intp)
        for _ in range(len(feature).bit_length()):
            node_ids = (
                2 * node_ids
                + 1
                + (flat_values[row_offsets + feature[node_ids]] > threshold[node_ids])
            )
        path_lengths += leaf_path[node_ids - len(feature)]
    return -np.exp2(-path_lengths / len(forest.leaf_path))


def _node_feature_ranges(
    rows: np.ndarray, node_ids: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each feature in each node."""
    mins = np.full((rows.shape[1], num_nodes), np.inf)
    maxs = -mins
    for feature, values in enumerate(rows.T):
        np.minimum.at(mins[feature], node_ids, values)
        np.maximum.at(maxs[feature], node_ids, values)
    return mins, maxs


def _expected_path_length(num_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `num_rows` rows."""
    n_minus_one = np.maximum(num_rows - 1, 1)
    estimate = 2 * (np.log(n_minus_one) + np.euler_gamma) - 2 * n_minus_one / (
        n_minus_one + 1
    )
    return np.where(num_rows > 2, estimate, num_rows == 2)
