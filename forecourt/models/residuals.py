"""Executor-local cache of the rows that boosting scans thousands of times.

Transferring a cached partition to a Python task costs more than computing its histograms. A task therefore copies
its blocks to the executor's scratch directory, and later tasks memory-map those files and update them in place. The
copies are only a cache: if one is missing (the task ran elsewhere or an executor was lost) or partially updated, all
are rebuilt from the last checkpoint and the trees fitted since.
"""

import base64
import mmap
import os
import shutil
import tempfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import filterfalse
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import SparkSession

from forecourt.models.ensemble import gather
from forecourt.models.histograms import (
    histograms,
    assign_leaves,
    update_leaf_assignments,
    root_histograms,
    find_rows_in_nodes,
    take_rows,
)
from forecourt.models.matrices import Block
from forecourt.runtime import answer_promptly, broadcast_function
from forecourt.sources.folders import get_file_system

# Minimum and maximum rounds between checkpoints. The interval doubles, since replaying the trees fitted after
# the last checkpoint takes a single pass however many there are.
CHECKPOINT_ROUNDS = 10, 160

# Maximum copies a worker keeps memory-mapped between passes, until it gets other work. Each holds two open files.
MAPPED_COPIES = 256

# Describes ``n_rows`` rows of fit ``key`` in a dedicated ``folder``, with a codes file (dtype ``code_type``) and a
# state file. A class defined in this package would be pickled with the rows and rebuilt in every task.
_LocalCopy = SimpleNamespace

# A state file holds a header, each row's residual and each row's leaf. The header records the residuals' round and
# the node count of the tree used to assign the leaves. Each is set to this sentinel while its data is being written.
_UNKNOWN = -1

# Node counts for which a pass resumes from the previous leaf assignments. Smaller trees are faster to traverse again.
_CACHED_LEAF_COUNTS = range(8, 257)

# Defining an RDD takes longer than aggregating a small block, so every pass collects the same RDD and its tasks
# read the histogram request from this local property of the job.
_REQUEST_PROPERTY = "forecourt.boosting.question"

# Sparse histograms: the shape, a bitmask of the non-empty cells, and those cells' counts and sums.
_SparseHistogram = tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]

# A tree's split conditions and each node's contribution to the score.
Step = tuple[np.ndarray, np.ndarray]


class Residuals:
    """Partitioned ``blocks`` of bin codes and residuals, keyed by fit."""

    def __init__(self, spark: SparkSession, blocks: RDD[tuple[int, Block]]):
        self.spark = spark
        self.blocks = blocks
        self.round_no = 0
        self.steps = {}
        self.saved = []
        self.unsaved = []
        self.copies = None
        self.answers = None
        self.count = broadcast_function(spark, partial(_handle_histogram_request, {}))

    def histograms(self, requests: dict[int, tuple]) -> dict[int, np.ndarray]:
        """Compute each fit's histograms in one pass.

        A request holds the split conditions, leaves to aggregate, root guesses, slot edges and quantisation step.
        """
        while True:
            if self.copies is None:
                self._make_copies()
            results = self._ask((requests, self.round_no, self.steps))
            if len(self.saved) > 1:
                fs, stale_checkpoint = get_file_system(
                    self.spark, self.saved.pop(0).unpersist().getCheckpointFile()
                )
                fs.delete(stale_checkpoint, True)
            self.steps = {}
            if None not in results:
                return {
                    key: _sum_histograms(
                        [result[key] for result in results if key in result]
                    )
                    for key in requests
                }
            self._drop_copies()

    def subtract(self, steps: dict[int, Step]) -> None:
        """End the round and queue its residual updates. Fits without a step are finished."""
        self.round_no, self.steps = self.round_no + 1, steps
        self.unsaved.append(steps)
        if len(self.unsaved) >= np.clip(
            self.round_no - len(self.unsaved), *CHECKPOINT_ROUNDS
        ):
            self._drop_copies()

    def close(self) -> None:
        try:
            self._drop_copies()
        finally:
            for resource in (*self.saved, self.count):
                resource.unpersist()

    def _ask(self, request: tuple) -> list[dict[int, _SparseHistogram] | None]:
        sc = self.spark.sparkContext
        payload = zlib.compress(CloudPickleSerializer().dumps(request), 1)
        sc.setLocalProperty(_REQUEST_PROPERTY, base64.b64encode(payload).decode())
        try:
            return self.answers.collect()
        finally:
            sc.setLocalProperty(_REQUEST_PROPERTY, None)

    def _make_copies(self) -> None:
        if self.unsaved:
            # Broadcast the pending rounds, or they would stay in the copies' lineage and be serialised on every pass.
            rounds = self.spark.sparkContext.broadcast(self.unsaved)
            self.blocks, self.unsaved = (
                self.blocks.mapPartitions(partial(_update_residuals, rounds)),
                [],
            )
        if self.blocks not in self.saved:
            self.blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            self.saved.append(self.blocks)
        copies = self.blocks.mapPartitionsWithIndex(
            partial(_create_local_copies, self.round_no)
        )
        self.copies, handler = copies.persist(StorageLevel.MEMORY_AND_DISK), self.count
        self.answers = self.copies.mapPartitionsWithIndex(
            lambda _, local_copies: handler.value(local_copies)
        )

    def _drop_copies(self) -> None:
        """Delete the local copies. Any that no task reaches are removed with the executor's scratch directory."""
        copies, self.copies = self.copies, None
        if copies is not None:
            copies.foreach(lambda copy: shutil.rmtree(copy.folder, ignore_errors=True))
            copies.unpersist()


@contextmanager
def _open_locked_copy(mapped: dict[str, Block], copy: _LocalCopy) -> Iterator[Block]:
    """Yield a copy's codes, header, residuals and leaves, locked against other attempts of the same task."""
    arrays = mapped.get(copy.folder)
    if arrays is None:
        codes = (
            _mapped(f"{copy.folder}/codes")
            .view(copy.code_type)
            .reshape(-1, copy.n_rows)
        )
        header, residual, leaf = np.split(
            _mapped(f"{copy.folder}/state"), [-9 * copy.n_rows, -copy.n_rows]
        )
        arrays = codes, header.view(np.int64), residual.view(np.float64), leaf
        if len(mapped) < MAPPED_COPIES:
            mapped[copy.folder] = arrays
    with open(f"{copy.folder}/codes", "r+b", buffering=0) as file:
        if hasattr(os, "lockf"):
            os.lockf(file.fileno(), os.F_LOCK, 0)
        yield arrays


def _mapped(path: str) -> np.ndarray:
    with open(path, "r+b", buffering=0) as file:
        return np.frombuffer(mmap.mmap(file.fileno(), 0), np.uint8)


def _read_block(arrays: Block, round_no: int, step: Step | None) -> Block:
    """Return the codes and residuals as of ``round_no``.

    A round's first pass applies the previous round's ``step``. The update is idempotent, as tasks may be retried.
    """
    codes, header, residual, _ = arrays
    if step is not None and header[0] == round_no - 1:
        conditions, node_values = step
        predictions = gather(node_values, _assign_leaves(arrays, conditions))
        header[:] = _UNKNOWN
        residual -= predictions
        header[0] = round_no
    if header[0] != round_no:
        raise FileNotFoundError(
            f"there is no copy of the residuals of round {round_no}"
        )
    return codes, residual


def _assign_leaves(arrays: Block, conditions: np.ndarray) -> np.ndarray:
    """Return each row's leaf. For mid-sized trees, cache the result in the state file for the round's next pass."""
    (codes, header, _, leaf), n_nodes = arrays, conditions.shape[1]
    if n_nodes not in _CACHED_LEAF_COUNTS:
        return assign_leaves(conditions, codes)
    prev_n_nodes, header[1] = int(header[1]), _UNKNOWN
    leaf[:] = (
        update_leaf_assignments(conditions, codes, leaf, prev_n_nodes)
        if _UNKNOWN < prev_n_nodes <= n_nodes
        else assign_leaves(conditions, codes)
    )
    header[1] = n_nodes
    return leaf


def _write_arrays(path: str, *arrays: np.ndarray) -> None:
    with open(path, "wb") as file:
        file.writelines(map(np.ascontiguousarray, arrays))


def _create_local_copies(
    round_no: int, partition: int, blocks: Iterator[tuple[int, Block]]
) -> Iterator[_LocalCopy]:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
    for key, (codes, residual) in blocks:
        if len(residual):
            folder = tempfile.mkdtemp(
                "-residuals", dir=local_dirs[partition % len(local_dirs)]
            )
            header = np.array([round_no, _UNKNOWN], np.int64)
            leaf = np.zeros(len(residual), np.uint8)
            _write_arrays(f"{folder}/codes", codes)
            _write_arrays(f"{folder}/state", header, residual, leaf)
            yield _LocalCopy(
                key=key, folder=folder, n_rows=len(residual), code_type=codes.dtype.str
            )


def _handle_histogram_request(
    mapped: dict[str, Block], copies: Iterator[_LocalCopy]
) -> list[dict[int, _SparseHistogram] | None]:
    """Return one result per task for the job's request. ``mapped`` lives as long as the worker keeps the broadcast."""
    answer_promptly()
    payload = base64.b64decode(TaskContext.get().getLocalProperty(_REQUEST_PROPERTY))
    return [
        _compute_histograms(
            mapped,
            list(copies),
            *CloudPickleSerializer().loads(zlib.decompress(payload)),
        )
    ]


def _compute_histograms(
    mapped: dict, copies: list[_LocalCopy], requests: dict, round_no: int, steps: dict
) -> dict[int, _SparseHistogram] | None:
    """Return the histograms of ``copies`` summed by fit, or ``None`` if a copy is missing or stale."""

    def aggregate_copy(copy: _LocalCopy) -> np.ndarray:
        conditions, nodes, root_guesses, edges, quant_step = requests[copy.key]
        with _open_locked_copy(mapped, copy) as arrays:
            codes, residual = _read_block(arrays, round_no, steps.get(copy.key))
            if conditions.shape[1] == 1:
                return root_histograms(
                    edges, root_guesses, codes, np.rint(residual * (1 / quant_step))
                )
            row_indices, node = find_rows_in_nodes(
                nodes, conditions.shape[1], _assign_leaves(arrays, conditions)
            )
            codes, residual = take_rows(row_indices, codes, residual)
        return histograms(
            edges, len(nodes), node, codes, np.rint(residual * (1 / quant_step))
        )

    copies = [copy for copy in copies if copy.key in requests]
    if any(copy.folder not in mapped for copy in copies):
        # Evict deleted copies, since an open memory map prevents their disk space from being freed.
        for folder in list(filterfalse(os.path.isdir, mapped)):
            del mapped[folder]
    try:
        totals = _sum_histograms_by_fit(
            (copy.key, aggregate_copy(copy)) for copy in copies
        )
    except FileNotFoundError:
        return None
    return {key: _to_sparse_histogram(histogram) for key, histogram in totals.items()}


def _to_sparse_histogram(dense: np.ndarray) -> _SparseHistogram:
    has_rows = dense[0] > 0
    counts, sums = take_rows(np.flatnonzero(has_rows), *dense.reshape(2, -1))
    return (
        dense.shape,
        np.packbits(has_rows),
        counts.astype(np.min_scalar_type(int(counts.max(initial=0)))),
        sums,
    )


def _sum_histograms(partials: list[_SparseHistogram]) -> np.ndarray:
    dense = np.zeros(partials[0][0])
    for _, bitmask, *stats in partials:
        cells = np.flatnonzero(np.unpackbits(bitmask).view(bool))
        for total, values in zip(dense.reshape(2, -1), stats):
            np.add.at(total, cells, values.astype(float))
    return dense


def _sum_histograms_by_fit(
    partials: Iterator[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    totals = {}
    for key, histogram in partials:
        totals[key] = (
            np.add(totals[key], histogram, out=totals[key])
            if key in totals
            else histogram
        )
    return totals


def _update_residuals(
    rounds: Broadcast, blocks: Iterator[tuple[int, Block]]
) -> Iterator[tuple[int, Block]]:
    for key, (codes, residual) in blocks:
        if key in rounds.value[-1]:
            for conditions, node_values in (steps[key] for steps in rounds.value):
                residual = residual - gather(
                    node_values, assign_leaves(conditions, codes)
                )
            yield key, (codes, residual)
