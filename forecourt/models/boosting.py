"""Gradient boosting with squared loss. Every split is chosen using the current residuals of all rows.

Each tree level takes one pass, in which Spark sums per-partition histograms. A pass costs about the same
for one small fit as for many, so all folds and settings share their passes. The root pass also builds
child histograms speculatively for the likeliest splits, which nearly always saves the next pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from forecourt.domain import SEED
from forecourt.models.ensemble import Tree, TreeEnsemble, gather
from forecourt.models.histograms import Sapling, best_splits, find_top_gain_slots
from forecourt.models.matrices import (
    Block,
    TrainingMatrix,
    bin_features,
    concat_blocks,
    get_partition_count,
    write_training_matrices,
)
from forecourt.models.residuals import Residuals
from forecourt.operators.design import Design, assemble_features
from forecourt.operators.one_hot import MATRIX_CELLS
from forecourt.runtime import concurrently

# Number of rounds between validation passes during early stopping.
VALIDATION_ROUNDS = 50

# Approximate maximum rows per task and per block. Blocks are sized to fit in the CPU cache.
TASK_ROWS = 2**22
BLOCK_ROWS = 2**17

# Number of root splits predicted from the previous tree, and the minimum tree depth for doing so. The prediction only
# partly reflects that tree's last level, so it misses more often in shallow trees. A miss never changes a split.
SPECULATIVE_ROOT_SPLITS = 4
SPECULATION_DEPTH = 4

# Residuals are quantized to the finest unit for which the sum over all rows fits in about this many bits.
_SUM_BITS = 50

# A block of inputs, targets and scores, with its sum of squared errors before and after each newly added tree.
_ScoredBlock = tuple[Block, list[float]]


@dataclass(frozen=True)
class Boosting:
    """Settings for ``rounds`` trees. The first sets the initial score; the rest add ``rate`` times the leaf's mean residual."""

    rounds: int = 600
    rate: float = 0.05
    max_depth: int = 6
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = SEED

    kind = "boosted_trees"

    def __post_init__(self):
        if (
            min(self.rounds, self.max_depth, self.min_leaf_rows, self.max_bins - 1) < 1
            or not 0 < self.rate <= 1
        ):
            raise ValueError(
                f"counts must be positive, with two bins or more, and the rate in (0, 1]: {self}"
            )

    @property
    def size(self) -> int:
        return self.rounds

    def sized(self, size: int) -> "Boosting":
        return replace(self, rounds=size)

    def includes(self, other: object) -> bool:
        """Return whether the ensemble for the ``other`` settings is a prefix of this one."""
        return isinstance(other, Boosting) and other == self.sized(
            min(self.rounds, other.rounds)
        )

    def ensemble(
        self, matrix: TrainingMatrix, fitted_trees: Sequence[Tree]
    ) -> TreeEnsemble:
        """Build the ensemble from trees fitted with the same settings, ignoring any beyond ``rounds``."""
        trees = list(fitted_trees[: self.rounds])
        return TreeEnsemble(
            matrix.layout,
            matrix.centre,
            trees,
            [1.0, *[self.rate] * len(trees)][: len(trees)],
        )


def boost(
    fit_specs: Sequence[tuple[Boosting, TrainingMatrix]],
) -> Iterator[dict[int, Tree]]:
    """Yield each active fit's next tree per round, keyed by index in ``fit_specs``. Leaves hold mean residuals."""
    spark = fit_specs[0][1].rows.sparkSession
    fits = dict(
        enumerate(
            concurrently(spark, *(partial(_FitState, *spec) for spec in fit_specs))
        )
    )
    with closing(Residuals(spark, _partition_fit_blocks(fits))) as residuals:
        for round_idx in range(max(settings.rounds for settings, _ in fit_specs)):
            for fit in fits.values():
                fit.begin_tree(fit.settings.rate if round_idx else 1)
            while requests := {
                key: fit.question() for key, fit in fits.items() if fit.open.size
            }:
                for key, histograms in residuals.histograms(requests).items():
                    fits[key].deepen(histograms)

            trees = {
                key: fit.sapling.tree(fit.slots, fit.unit) for key, fit in fits.items()
            }
            yield trees
            fits = {
                key: fit
                for key, fit in fits.items()
                if round_idx + 1 < fit.settings.rounds
            }
            updates = {
                key: (fit.sapling.tests(fit.slots), trees[key].value * fit.weight)
                for key, fit in fits.items()
            }
            residuals.subtract(updates)


class _FitState:
    """State of a fit's current tree. Only the smaller of two ``open`` siblings is scanned; the other uses histogram subtraction."""

    def __init__(self, settings: Boosting, matrix: TrainingMatrix):
        self.settings = settings
        self.n_rows = matrix.n_rows
        self.unit = 2.0 ** (matrix.n_rows.bit_length() - _SUM_BITS)
        self.slots, self.blocks = bin_features(matrix, settings.max_bins)
        self.next_root = None
        self.guesses = np.zeros(0, np.intp)

    def begin_tree(self, weight: float) -> None:
        self.sapling, self.weight, self.depth, self.parents = Sapling(), weight, 0, None
        self.open = self.counted = np.zeros(1, np.intp)
        if self.next_root is not None and self.settings.max_depth >= SPECULATION_DEPTH:
            self.guesses = find_top_gain_slots(
                self.slots,
                self.settings.min_leaf_rows,
                self.next_root,
                SPECULATIVE_ROOT_SPLITS,
            )

    def question(self) -> tuple:
        slots = self.slots
        speculative = (
            []
            if self.depth
            else np.stack([slots.field, slots.low, slots.high], axis=1)[
                self.guesses
            ].tolist()
        )
        return (
            self.sapling.tests(slots),
            self.counted,
            speculative,
            slots.edges,
            self.unit,
        )

    def deepen(self, histograms: np.ndarray) -> None:
        """Split the open nodes from the ``counted`` nodes' histograms, and the root's children on a speculation hit."""
        if self.depth:
            self._split(np.concatenate([histograms, self.parents - histograms], axis=1))
            return
        root, self.next_root = histograms[:, :1], histograms[:, :1].copy()
        self._split(root)
        right = histograms[:, 1:][:, self.guesses == self.sapling.slot[0]]
        if self.open.size and right.size:
            self.deepen(
                root - right if self.counted[0] == self.sapling.left[0] else right
            )

    def _split(self, histograms: np.ndarray) -> None:
        children = self.sapling.split(
            self.open, *best_splits(self.slots, self.settings.min_leaf_rows, histograms)
        )
        self.depth += 1
        left, n_rows = children[::2], self.sapling.sums[0]
        is_right_smaller = n_rows[left + 1] < n_rows[left]
        smaller = left + is_right_smaller
        larger = left + ~is_right_smaller
        can_split = (n_rows[larger] >= 2 * self.settings.min_leaf_rows) & (
            self.depth < self.settings.max_depth
        )
        is_parent = self.sapling.left[self.open] > 0
        is_parent[np.flatnonzero(is_parent)] = can_split
        if not is_parent.all():
            self.next_root[1] -= self.weight * self._fitted(
                self.open[~is_parent], histograms[0, ~is_parent]
            )
        self.parents = histograms[:, is_parent]
        self.counted, self.open = smaller[can_split], np.concatenate(
            [smaller[can_split], larger[can_split]]
        )

    def _fitted(self, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Estimate the per-slot sum of leaf values for the rows in ``nodes`` that reach a leaf at this level.

        A slot determines a row's leaf only for the node's split feature. Other features fall back to the node's mean.
        """
        slots, (n_rows, total) = self.slots, self.sapling.sums
        (field, low, high, left), mean = self.sapling.tests(slots)[
            :, nodes, None
        ], total / np.maximum(n_rows, 1)
        code = np.arange(slots.edges[-1]) - np.take(slots.edges, slots.field)
        leaf_values = gather(mean, left + ((low <= code) & (code <= high)))
        return (
            counts * np.where(slots.field == field, leaf_values, mean[nodes, None])
        ).sum(axis=0)


def _partition_fit_blocks(fits: dict[int, _FitState]) -> RDD[tuple[int, Block]]:
    """Return blocks of bin codes and residuals keyed by fit. Each fit is sharded evenly, with few fits per task."""
    sc = fits[0].blocks.context
    n_rows = sum(fit.n_rows for fit in fits.values())
    cores = max(2, min(sc.defaultParallelism, get_partition_count(n_rows)))
    n_tasks = cores * math.ceil(n_rows / (cores * TASK_ROWS))
    rounds = [fit.settings.rounds for fit in fits.values()]
    n_shards = min(n_tasks, max(2, 2 * n_tasks // rounds.count(max(rounds))))

    def shard_block(key: int, block: Block) -> Iterator[tuple[int, tuple[int, Block]]]:
        return (
            (key * n_shards + i, (key, shard))
            for i, shard in enumerate(_split_block(block[:2], n_shards))
        )

    def merge_shards(
        shards: Iterator[tuple[int, tuple[int, Block]]],
    ) -> Iterator[tuple[int, Block]]:
        by_fit = defaultdict(list)
        for _, (key, shard) in shards:
            by_fit[key].append(shard)
        for key in sorted(by_fit):
            merged = concat_blocks(by_fit.pop(key))
            yield from (
                (key, block)
                for block in _split_block(merged, len(merged[1]) // BLOCK_ROWS + 1)
            )

    shards = sc.union(
        [fit.blocks.flatMap(partial(shard_block, key)) for key, fit in fits.items()]
    )
    return shards.partitionBy(n_tasks, int).mapPartitions(merge_shards)


def _split_block(block: Block, n_chunks: int) -> Iterator[Block]:
    return zip(
        *(
            map(np.ascontiguousarray, np.array_split(array, n_chunks, axis=-1))
            for array in block
        )
    )


def fit_with_early_stopping(
    design: Design, settings: Boosting, patience: int, split: int = 0
) -> tuple[TreeEnsemble, list[tuple[float, float]]]:
    """Train until the error on the split's validation rows has not improved for ``patience`` rounds.

    Returns the model at its best round, and the training and validation RMSE of every round up to
    the stopping point. Round 0 predicts the training mean.
    """
    if design.held_out(split).isEmpty():
        raise ValueError("there are no rows to validate trees on")
    matrix = write_training_matrices(design, [split])[split]
    trees = []
    best_round = 0
    val_blocks = _init_scores(design.held_out(split), matrix)
    val_rmse = []
    with closing(boost([(settings, matrix)])) as rounds, ExitStack() as cleanup:
        while new_trees := [
            round_trees[0] for round_trees in islice(rounds, VALIDATION_ROUNDS)
        ]:
            prev_blocks, n_scored, trees = val_blocks, len(trees), trees + new_trees
            val_blocks = _update_scores(
                prev_blocks, settings.ensemble(matrix, trees), n_scored
            )
            cleanup.callback(val_blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            val_rmse[n_scored:] = _compute_rmse(val_blocks)
            prev_blocks.unpersist()
            for round_idx, error in enumerate(val_rmse):
                if round_idx <= best_round + patience and error < val_rmse[best_round]:
                    best_round = round_idx
            if best_round + patience <= len(trees):
                break
    stopped_model = settings.ensemble(matrix, trees[: best_round + patience])
    train_rmse = _compute_rmse(
        _update_scores(_init_scores(design.training(split), matrix), stopped_model, 0)
    )
    return settings.ensemble(matrix, trees[:best_round]), list(
        zip(train_rmse, val_rmse)
    )


def _init_scores(df: DataFrame, matrix: TrainingMatrix) -> RDD[_ScoredBlock]:
    """Convert a design's rows to blocks, with scores initialized to the training mean."""
    layout, base_score = matrix.layout, matrix.centre

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                "inputs": batch["inputs"].flatten(),
                "target": batch["log_price"],
            }
            yield pa.record_batch(
                {
                    name: [array.to_numpy(zero_copy_only=False).tobytes()]
                    for name, array in columns.items()
                }
            )

    def unpack_row(row: Row) -> Iterator[_ScoredBlock]:
        target = np.frombuffer(row.target)
        block = (
            np.frombuffer(row.inputs).reshape(len(target), -1).T,
            target,
            np.full(len(target), base_score),
        )
        return (
            (chunk, [])
            for chunk in _split_block(
                block, len(target) * len(layout.columns) // MATRIX_CELLS + 1
            )
        )

    encoded = layout.with_positions(df).select(
        "log_price", assemble_features(layout.roles).alias("inputs")
    )
    return encoded.mapInArrow(pack_batches, "inputs binary, target binary").rdd.flatMap(
        unpack_row
    )


def _update_scores(
    blocks: RDD[_ScoredBlock], model: TreeEnsemble, n_scored: int
) -> RDD[_ScoredBlock]:
    """Add the remaining trees' predictions to scores that already include the first ``n_scored`` trees."""
    remaining = replace(
        model, trees=model.trees[n_scored:], weights=model.weights[n_scored:]
    )

    def score_block(block: Block) -> _ScoredBlock:
        (inputs, target, initial_score), squared_errors = block, []
        for score in accumulate(
            remaining.terms(remaining.layout.expand(inputs)), initial=initial_score
        ):
            squared_errors.append(np.square(target - score).sum())
        return (inputs, target, score), squared_errors

    return blocks.keys().map(score_block)


def _compute_rmse(blocks: RDD[_ScoredBlock]) -> list[float]:
    """Compute each round's RMSE over all rows in one pass, aggregating only per-block sums."""
    sums = blocks.map(lambda scored: np.array([len(scored[0][1]), *scored[1]])).reduce(
        np.add
    )
    return np.sqrt(sums[1:] / sums[0]).tolist()
