"""Random forests, trained in two phases as in PLANET (Panda et al., 2009).

Large nodes are split using histograms aggregated across partitions, with one pass per level for all trees.
At deeper levels the histograms would be larger than the data, so each node's rows are shuffled to a task that
builds its subtree. Trees with the same split path to a node share that copy of the rows, since bootstrap
counts are derived from the row number.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, starmap

import numpy as np
from pyspark import RDD, StorageLevel

from forecourt.domain import SEED
from forecourt.functions.hashing import GOLDEN, mix
from forecourt.models.ensemble import LEAF, Tree, TreeEnsemble
from forecourt.models.histograms import (
    CACHE_ROWS,
    Sapling,
    Slots,
    best_splits,
    histograms,
    descend_one_level,
    select_rows_in_leaves,
    find_rows_in_nodes,
    take_rows,
)
from forecourt.models.matrices import (
    MAX_PARTITION_ROWS,
    Block,
    TrainingMatrix,
    bin_features,
    concat_blocks,
)
from forecourt.runtime import answer_promptly

# Maximum number of subtrees a task builds from one copy of their rows.
TREES_PER_BATCH = 25

# Number of histogram slots a task searches at a time, regardless of vocabulary size.
SEARCH_SLOTS = 2**16

# Number of slots cached for the next level. With a cached parent histogram, only the smaller child is scanned.
KEPT_SLOTS = 2**21

# Targets are quantized to multiples of this, so sums over small nodes, where splits tie, are exact in any order.
_TARGET_UNIT = 2.0**-16

# Poisson(1) CDF scaled to 32 bits. A row's bootstrap count is the number of thresholds its draw meets or exceeds.
_POISSON_THRESHOLDS = (
    2**32 * np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
).astype(np.uint32)


@dataclass(frozen=True)
class Forest:
    """A forest that averages ``trees`` trees, each fitted to a bootstrap sample of all rows using all features."""

    trees: int = 200
    min_leaf_rows: int = 3
    max_depth: int = 12
    max_bins: int = 127
    seed: int = SEED

    kind = "random_forest"

    def __post_init__(self):
        if min(self.trees, self.min_leaf_rows, self.max_depth, self.max_bins - 1) < 1:
            raise ValueError(f"counts must be positive, with two bins or more: {self}")

    @property
    def size(self) -> int:
        return self.trees

    def sized(self, size: int) -> "Forest":
        return replace(self, trees=size)

    def includes(self, other: object) -> bool:
        """Return whether the model for ``other`` can be derived from this one by truncating tree count or depth."""
        if not isinstance(other, Forest):
            return False
        within_limits = other.trees <= self.trees and other.max_depth <= self.max_depth
        return within_limits and other == replace(
            self, trees=other.trees, max_depth=other.max_depth
        )

    def grow(self, matrix: TrainingMatrix) -> list[Tree]:
        """Train all trees. Each depends only on its index, so a smaller forest is a prefix of a larger one."""
        slots, blocks = bin_features(matrix, self.max_bins)
        # Truncate toward the centre so that predictions stay within the observed price range.
        blocks = blocks.map(
            lambda block: (
                block[0],
                (block[1] / _TARGET_UNIT).astype(np.int32),
                block[2],
            )
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            max_subtree_rows = min(MAX_PARTITION_ROWS, matrix.n_rows // 2)
            builders = _grow_top_levels(self, slots, blocks, max_subtree_rows)
            for tree_id, node, subtree in _grow_subtrees(
                self, slots, blocks, max_subtree_rows, builders
            ):
                builders[tree_id].graft(node, subtree)
        finally:
            blocks.unpersist()
        return [builder.tree(slots, _TARGET_UNIT) for builder in builders]

    def ensemble(
        self, matrix: TrainingMatrix, fitted_trees: Sequence[Tree]
    ) -> TreeEnsemble:
        """Build the model for these parameters from the trees of a forest that includes it."""
        trees = [tree.cut_to(self.max_depth) for tree in fitted_trees[: self.trees]]
        return TreeEnsemble(
            matrix.layout, matrix.centre, trees, [1 / self.trees] * self.trees
        )


def _draw_bootstrap_sample(seed: int, tree_id: int, block: Block) -> Block:
    """Return the codes, targets and draw counts of the rows in a tree's bootstrap sample."""
    codes, target, row_ids = block
    [salt] = np.random.SeedSequence([seed % 2**64, tree_id]).generate_state(
        1, np.uint64
    )
    counts = np.zeros(len(row_ids), np.uint8)
    for start in range(0, len(row_ids), CACHE_ROWS):
        draw = mix(row_ids[start : start + CACHE_ROWS] * GOLDEN + salt).astype(
            np.uint32
        )
        counts[start : start + CACHE_ROWS] = sum(
            (draw >= cutoff).view(np.uint8) for cutoff in _POISSON_THRESHOLDS
        )
    return take_rows(np.flatnonzero(counts > 0), codes, target, counts)


def _grow_top_levels(
    params: Forest, slots: Slots, blocks: RDD[Block], max_subtree_rows: int
) -> list[Sapling]:
    """Grow every tree from distributed histograms, stopping at nodes with at most ``max_subtree_rows`` rows."""

    def compute_histograms(
        requests: dict[int, tuple], block: Block
    ) -> Iterator[tuple[int, np.ndarray]]:
        for tree_id, (split_rules, nodes) in requests.items():
            sample = _draw_bootstrap_sample(params.seed, tree_id, block)
            yield tree_id, histograms(
                slots.edges,
                len(nodes),
                *select_rows_in_leaves(nodes, split_rules, *sample),
            )

    builders = [Sapling() for _ in range(params.trees)]
    frontier = dict.fromkeys(range(params.trees), np.zeros(1, np.intp))
    for _ in range(params.max_depth):
        requests = {
            tree_id: (builders[tree_id].tests(slots), nodes)
            for tree_id, nodes in frontier.items()
            if nodes.size
        }
        if not requests:
            break
        hist_rdd = blocks.flatMap(partial(compute_histograms, requests)).reduceByKey(
            np.add, blocks.getNumPartitions(), int
        )
        for tree_id, splits in hist_rdd.mapValues(
            partial(best_splits, slots, params.min_leaf_rows)
        ).collect():
            children = builders[tree_id].split(frontier[tree_id], *splits)
            frontier[tree_id] = children[
                builders[tree_id].sums[0, children] > max_subtree_rows
            ]
    return builders


def _grow_subtrees(
    params: Forest,
    slots: Slots,
    blocks: RDD[Block],
    max_subtree_rows: int,
    builders: list[Sapling],
) -> list[tuple[int, int, Sapling]]:
    """Return (tree ID, leaf, subtree) for every splittable leaf of the partially built trees."""
    leaves_by_path = defaultdict(list)
    for tree_id, builder in enumerate(builders):
        paths = {0: ()}
        for node, (slot, left) in enumerate(
            zip(builder.slot.tolist(), builder.left.tolist())
        ):
            if left != LEAF:
                paths |= {
                    left + side: (*paths[node], (slot, side)) for side in (False, True)
                }
            elif (
                len(paths[node]) < params.max_depth
                and builder.sums[0, node] <= max_subtree_rows
            ):
                leaves_by_path[paths[node]].append((tree_id, node))
    tasks = [
        (path, leaves)
        for path, group in leaves_by_path.items()
        for leaves in batched(group, TREES_PER_BATCH)
    ]

    def route_rows(block: Block) -> Iterator[tuple[int, Block]]:
        for task_id, (path, _) in enumerate(tasks):
            mask = np.ones(len(block[1]), bool)
            for slot, side in path:
                code = block[0][slots.field[slot]]
                mask &= (
                    (int(slots.low[slot]) <= code) & (code <= int(slots.high[slot]))
                ) == side
            yield task_id, tuple(arr.compress(mask, axis=-1) for arr in block)

    def train_partition(
        task_id: int, records: Iterator[tuple[int, Block]]
    ) -> Iterator[tuple[int, int, Sapling]]:
        answer_promptly()
        block, (path, leaves) = (
            concat_blocks([chunk for _, chunk in records]),
            tasks[task_id],
        )
        for tree_id, node in leaves:
            yield tree_id, node, _grow_subtree(
                params,
                slots,
                _draw_bootstrap_sample(params.seed, tree_id, block),
                len(path),
            )

    if not tasks:
        return []
    return (
        blocks.flatMap(route_rows)
        .partitionBy(len(tasks), int)
        .mapPartitionsWithIndex(train_partition)
        .collect()
    )


def _grow_subtree(params: Forest, slots: Slots, sample: Block, depth: int) -> Sapling:
    """Build the subtree rooted at a node at ``depth``, given all of that node's rows."""

    def compute_histograms(nodes: np.ndarray) -> np.ndarray:
        rows, positions = find_rows_in_nodes(nodes, len(builder.left), row_nodes)
        return histograms(
            slots.edges,
            len(nodes),
            positions.astype(np.min_scalar_type(len(nodes))),
            *take_rows(rows, *sample),
        )

    def compute_child_histograms(
        left: np.ndarray, parent_hist: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.stack([left, left + 1], axis=1).ravel()
        if parent_hist is None:
            return nodes, compute_histograms(nodes)
        smaller = 2 * np.arange(len(left)) + (
            builder.sums[0, left + 1] < builder.sums[0, left]
        )
        hist = np.empty((2, len(nodes), slots.edges[-1]))
        smaller_hist = compute_histograms(nodes[smaller])
        hist[:, smaller], hist[:, smaller ^ 1] = (
            smaller_hist,
            parent_hist - smaller_hist,
        )
        return nodes, hist

    builder, root, row_nodes = (
        Sapling(),
        np.zeros(1, np.intp),
        np.zeros(len(sample[1]), np.intp),
    )
    level = [(root, compute_histograms(root))]
    batch_size = max(1, SEARCH_SLOTS // (2 * slots.edges[-1]))
    while True:
        next_level = []
        cache_budget = KEPT_SLOTS
        depth = depth + 1
        for nodes, hist in level:
            children = builder.split(
                nodes, *best_splits(slots, params.min_leaf_rows, hist)
            ).reshape(-1, 2)
            has_splittable_child = (
                builder.sums[0, children].max(axis=1) >= 2 * params.min_leaf_rows
            )
            parents = np.flatnonzero(builder.left[nodes] != LEAF)[
                has_splittable_child & (depth < params.max_depth)
            ]
            for batch in map(list, batched(parents.tolist(), batch_size)):
                cache_budget -= len(batch) * slots.edges[-1]
                next_level.append(
                    (
                        builder.left[nodes[batch]],
                        hist.take(batch, axis=1) if cache_budget >= 0 else None,
                    )
                )
        if not next_level:
            return builder
        level, row_nodes = starmap(
            compute_child_histograms, next_level
        ), descend_one_level(builder.tests(slots), sample[0], row_nodes)
