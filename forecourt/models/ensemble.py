"""Fitted regression trees with vectorized scoring over Arrow batches."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import FeatureRoles
from forecourt.operators.one_hot import Layout

LEAF = -1


class Tree(NamedTuple):
    """A tree stored as per-node arrays, root first. A row goes left if its feature value is at most the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray | None = None
    row_count: np.ndarray | None = None

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each sample in a (features, samples) matrix."""
        if len(self.left) > 256:
            return self._descend(matrix)
        return np.broadcast_to(self._select(matrix), matrix.shape[1]).astype(np.intp)

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return gather(self.value, self.leaves(matrix))

    def given(self, feature: int, value: float) -> "Tree":
        """Return a copy with ``feature`` fixed at ``value``, so splits on it always take the same branch."""
        is_fixed = self.feature == feature
        child = np.where(value <= self.threshold, self.left, self.right)
        return self._replace(
            left=np.where(is_fixed, child, self.left),
            right=np.where(is_fixed, child, self.right),
        )

    def cut_to(self, depth: int) -> "Tree":
        """Prune the tree to ``depth``. The new leaves must have values, as all nodes of a freshly trained tree do."""
        levels = list(islice(self.levels(), depth + 1))
        if len(levels) <= depth:
            return self
        internal_nodes = np.concatenate(levels[:depth])
        retained = np.sort(
            np.concatenate([[0], self.left[internal_nodes], self.right[internal_nodes]])
        )
        is_internal = np.isin(retained, internal_nodes)
        splits = (np.where(is_internal, arr[retained], 0) for arr in self[:2])
        children = (
            np.where(is_internal, retained.searchsorted(arr[retained]), LEAF).astype(
                arr.dtype
            )
            for arr in self[2:4]
        )
        return Tree(*splits, *children, self.value[retained], self.row_count[retained])

    def _select(self, matrix: np.ndarray) -> np.ndarray:
        """Evaluate every split on every row. This is faster than traversal when node IDs fit in a byte."""
        feature, threshold, left, right = (arr.tolist() for arr in self[:4])
        node_ids = np.arange(len(left), dtype=np.uint8)[:, None]

        def find_leaves(node: int, samples: np.ndarray) -> np.ndarray:
            if left[node] == right[node]:
                return (
                    node_ids[node]
                    if left[node] == LEAF
                    else find_leaves(left[node], samples)
                )
            left_leaves = find_leaves(left[node], samples)
            right_leaves = find_leaves(right[node], samples)
            leaf_ids = (samples[feature[node]] > threshold[node]).view(np.uint8)
            leaf_ids *= right_leaves - left_leaves
            leaf_ids += left_leaves
            return leaf_ids

        return find_leaves(0, matrix)

    def _descend(self, matrix: np.ndarray) -> np.ndarray:
        """Traverse the tree one level at a time for all rows. Leaves point to themselves.

        Each node has two adjacent entries, so adding the split's boolean result selects the child.
        """
        n_rows = matrix.shape[1]
        node_ids = np.arange(len(self.left))
        children = (
            2 * np.where(self.left == LEAF, node_ids, [self.left, self.right]).T.ravel()
        )
        feature_offsets = np.repeat(self.feature.astype(np.intp) * n_rows, 2)
        threshold = np.repeat(self.threshold.astype(matrix.dtype), 2)
        flat_matrix = matrix.ravel()
        row_indices = np.arange(n_rows)
        entry = np.zeros(n_rows, np.intp)
        for _ in self.levels():
            entry += gather(
                flat_matrix, gather(feature_offsets, entry) + row_indices
            ) > gather(threshold, entry)
            entry = gather(children, entry)
        return entry // 2

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes at each depth, starting from the root."""
        level = np.zeros(1, np.intp)
        while (level := level[self.left[level] != LEAF]).size:
            yield level
            level = np.concatenate([self.left[level], self.right[level]])


@dataclass(frozen=True)
class TreeEnsemble:
    """A random forest or boosted model. Its score is ``base_score`` plus the weighted leaf values.

    For a loaded model, ``numbers`` holds the IDs its trees were stored under.
    """

    layout: Layout
    base_score: float
    trees: list[Tree]
    weights: list[float]
    numbers: list[int] | None = None

    @property
    def roles(self) -> FeatureRoles:
        return self.layout.roles

    def pinned(self) -> "TreeEnsemble":
        return self

    def with_one_hot(self, df: DataFrame) -> DataFrame:
        return self.layout.with_positions(df)

    def with_score(self, df: DataFrame, inputs: Column, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.score(inputs))

    def terms(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's weighted predictions for a (features, samples) matrix."""
        return (
            weight * tree.predict(matrix)
            for tree, weight in zip(self.trees, self.weights)
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return self.base_score + sum(self.terms(matrix), np.zeros(matrix.shape[1]))

    def given(self, field: str, value: float) -> "TreeEnsemble":
        """Return a model that scores every row with the numeric ``field`` fixed at ``value``."""
        return replace(
            self,
            trees=[
                tree.given(self.layout.span(field).start, value) for tree in self.trees
            ],
        )

    def score(self, inputs: Column) -> Column:
        """Predict ln(1 + price) from a column of encoded features. Null inputs skip scoring and return null."""

        @F.arrow_udf("double")
        def tree_score(batch: pa.Array) -> pa.Array:
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
            scores = np.zeros(len(batch))
            for chunk, matrix in self.layout.matrices(batch):
                scores[chunk][is_valid[chunk]] = self.predict(matrix)
            return pa.array(scores, mask=~is_valid)

        return tree_score(inputs)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` at half the cost of bounds-checked indexing. Indices must be in range."""
    return values.take(indices, axis=0, mode="wrap")
