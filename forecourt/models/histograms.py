"""Histogram-based split finding. Histograms are additive across any partitioning of the rows.

Each row is encoded as one small integer code per field: a bin index or a category index. A histogram has one
slot per field and code, holding the row count and target sum of a node's rows with that code. Targets are
integers, so the sums are exact in any order.
"""

import operator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from forecourt.models.ensemble import LEAF, Tree, gather
from forecourt.operators.one_hot import Layout

# Rows per chunk, sized so that the working arrays fit in the CPU cache.
CACHE_ROWS = 2**15

# Minimum rows per cell for a joint histogram of two fields to be worthwhile.
ROWS_PER_CELL = 3

# Comparing this many bytes per row costs about as much as a table lookup.
COMPARED_BYTES = 8


class Slots(NamedTuple):
    """The candidate split for each slot: a row goes right if its code in ``field`` is in [``low``, ``high``].

    ``feature`` and ``threshold`` express the same split on the design matrix. ``edges`` delimits each field's slots.
    """

    field: np.ndarray
    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    edges: list[int]

    @classmethod
    def of(cls, layout: Layout, thresholds: dict[int, np.ndarray]) -> "Slots":
        """Build the slots for a layout. ``thresholds`` maps each non-one-hot field's index to its bin thresholds."""
        parts = []
        for field, span in enumerate(map(layout.span, layout.roles.fields)):
            if field in thresholds:
                codes = np.arange(len(thresholds[field]) + 1)
                parts.append(
                    np.broadcast_arrays(
                        field,
                        codes + 1,
                        codes[-1],
                        span.start,
                        [*thresholds[field], np.inf],
                    )
                )
            else:
                codes = np.arange(len(span))
                parts.append(
                    np.broadcast_arrays(field, codes, codes, span.start + codes, 0.5)
                )
        return cls(
            *map(np.concatenate, zip(*parts)),
            np.cumsum([0, *(len(part[0]) for part in parts)]).tolist(),
        )


class Sapling:
    """A mutable tree builder.

    Each node has a split ``slot``, a ``left`` child (the right is ``left + 1``) and ``sums`` (row count, target sum).
    """

    def __init__(self):
        self.slot, self.left = np.full((2, 1), LEAF, np.int32)
        self.sums = np.zeros((2, 1))

    def split(
        self,
        nodes: np.ndarray,
        slot: np.ndarray,
        node_sums: np.ndarray,
        right_sums: np.ndarray,
    ) -> np.ndarray:
        """Apply the result of :func:`best_splits` to the given leaves and return their children."""
        self.sums[:, nodes], is_split = node_sums, slot != LEAF
        children = len(self.left) + np.arange(2 * is_split.sum())
        self.slot[nodes], self.left[nodes[is_split]] = slot, children[::2]
        leaves = np.full(len(children), LEAF, np.int32)
        self._append(
            leaves,
            leaves,
            np.stack([node_sums - right_sums, right_sums], axis=2)[:, is_split].reshape(
                2, -1
            ),
        )
        return children

    def graft(self, node: int, subtree: "Sapling") -> None:
        """Replace a leaf with a subtree trained on that leaf's rows."""
        left = np.where(subtree.left == LEAF, LEAF, subtree.left + (len(self.left) - 1))
        self.slot[node], self.left[node] = subtree.slot[0], left[0]
        self._append(subtree.slot[1:], left[1:], subtree.sums[:, 1:])

    def _append(self, slot: np.ndarray, left: np.ndarray, sums: np.ndarray) -> None:
        self.slot, self.left, self.sums = map(
            np.hstack, zip((self.slot, self.left, self.sums), (slot, left, sums))
        )

    def tests(self, slots: Slots) -> np.ndarray:
        """Return each node's split rule as (field, low, high, left child).

        Codes in [low, high] go right. Leaves point to themselves.
        """
        split_rules = np.stack(
            [
                slots.field[self.slot],
                slots.low[self.slot],
                slots.high[self.slot],
                self.left,
            ]
        )
        leaves = np.flatnonzero(self.left == LEAF)
        split_rules[1, leaves], split_rules[2, leaves], split_rules[3, leaves] = (
            1,
            0,
            leaves,
        )
        return split_rules

    def tree(self, slots: Slots, target_unit: float) -> Tree:
        """Build the final tree. Each node's value is its mean quantized target, rescaled by ``target_unit``."""
        is_internal, (n_rows, target_sum) = self.left != LEAF, self.sums
        feature, threshold = (
            np.where(is_internal, arr[self.slot], 0)
            for arr in (slots.feature, slots.threshold)
        )
        value = target_unit * target_sum / np.maximum(n_rows, 1)
        row_count = n_rows.astype(np.int64)
        return Tree(
            feature.astype(np.int32),
            threshold,
            self.left,
            self.left + is_internal,
            value,
            row_count,
        )


def descend_one_level(
    split_rules: np.ndarray, codes: np.ndarray, row_nodes: np.ndarray
) -> np.ndarray:
    """Return the next node for each row of a (fields, rows) block, given its current node in ``row_nodes``."""
    field_offsets = split_rules[0] * len(row_nodes)
    left = split_rules[3]
    next_nodes = np.empty_like(row_nodes)
    (low, high), flat_codes = split_rules[1:3].astype(codes.dtype), codes.ravel()
    for start in range(0, len(row_nodes), CACHE_ROWS):
        chunk_nodes = row_nodes[start : start + CACHE_ROWS]
        code = gather(
            flat_codes,
            gather(field_offsets, chunk_nodes)
            + np.arange(start, start + len(chunk_nodes)),
        )
        goes_right = (gather(low, chunk_nodes) <= code) & (
            code <= gather(high, chunk_nodes)
        )
        np.add(
            gather(left, chunk_nodes),
            goes_right,
            out=next_nodes[start : start + CACHE_ROWS],
        )
    return next_nodes


def assign_leaves(
    split_rules: np.ndarray, codes: np.ndarray, labels: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's leaf, or that leaf's label if ``labels`` is given.

    When node IDs fit in a byte, evaluating every split on every row is faster than traversal.
    """
    if split_rules.shape[1] > 256:
        node = np.zeros(codes.shape[1], np.intp)
        while not np.array_equal(
            node, next_node := descend_one_level(split_rules, codes, node)
        ):
            node = next_node
        return node if labels is None else gather(labels, node)
    assignments = dict(
        enumerate(
            (np.arange(split_rules.shape[1]) if labels is None else labels).astype(
                np.uint8
            )[:, None]
        )
    )
    for node, (field, low, high, left) in reversed(
        list(enumerate(split_rules.T.tolist()))
    ):
        if left != node:
            left_leaves = assignments.pop(left)
            right_leaves = assignments.pop(left + 1)
            assignments[node] = _goes_right(codes[field], low, high)
            assignments[node] *= right_leaves - left_leaves
            assignments[node] += left_leaves
    return np.broadcast_to(assignments[0], codes.shape[1])


def update_leaf_assignments(
    split_rules: np.ndarray, codes: np.ndarray, leaf_ids: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return updated uint8 ``leaf_ids``, evaluating only the splits added since the tree had ``n_nodes`` nodes."""
    leaf_ids = leaf_ids.copy()
    for node, (field, low, high, left) in enumerate(split_rules.T.tolist()):
        if left >= n_nodes and left != node:
            offset = _goes_right(codes[field], low, high)
            offset += left - node
            offset *= (leaf_ids == node).view(np.uint8)
            leaf_ids += offset
    return leaf_ids


def _goes_right(code: np.ndarray, low: int, high: int) -> np.ndarray:
    return (code == low if low == high else code >= low).view(np.uint8)


def select_rows_in_leaves(
    nodes: np.ndarray, split_rules: np.ndarray, *block: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter a block to the rows whose leaf is in ``nodes``. The block's first array must be the codes.

    Return the position of each selected row's leaf in ``nodes``, followed by the filtered arrays.
    """
    labels = np.full(split_rules.shape[1], len(nodes))
    labels[nodes] = np.arange(len(nodes))
    positions = assign_leaves(split_rules, block[0], labels)
    return (
        (positions, *block)
        if split_rules.shape[1] == 1
        else take_rows(np.flatnonzero(positions < len(nodes)), positions, *block)
    )


def take_rows(indices: np.ndarray, *block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Select rows from a block by strictly increasing ``indices``, skipping the copy if all rows are selected."""
    return (
        block
        if len(indices) == block[0].shape[-1]
        else tuple(arr.take(indices, axis=-1, mode="wrap") for arr in block)
    )


def find_rows_in_nodes(
    nodes: np.ndarray, n_nodes: int, row_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows assigned to ``nodes``, and the position of each row's node in ``nodes``."""
    positions = np.full(n_nodes, len(nodes), np.min_scalar_type(len(nodes)))
    positions[nodes] = np.arange(len(nodes))
    if row_nodes.itemsize * len(nodes) <= COMPARED_BYTES:
        rows = np.flatnonzero(
            reduce(operator.ior, (row_nodes == node for node in nodes.tolist()))
        )
    else:
        rows = np.flatnonzero(gather(positions < len(nodes), row_nodes))
    return rows, gather(positions, gather(row_nodes, rows))


def histograms(
    edges: list[int],
    n_nodes: int,
    row_nodes: np.ndarray,
    codes: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute row counts and target sums as a (2, nodes, slots) array, with optional integer row ``weights``."""
    target = target.astype(np.int64)
    counts, n_rows = (
        (1, len(target)) if weights is None else (weights, int(weights.sum()))
    )
    target *= counts
    # If both fit in an int64, pack the count into the low bits of the sum to compute them in a single pass.
    count_bits = n_rows.bit_length()
    if int(np.abs(target).sum()).bit_length() + count_bits > 63:
        return np.array(
            [
                _summed(edges, n_nodes, row_nodes, codes, values)
                for values in (counts, target)
            ],
            float,
        )
    target <<= count_bits
    target += counts
    packed = _summed(edges, n_nodes, row_nodes, codes, target)
    return np.array([packed & (2**count_bits - 1), packed >> count_bits], float)


def root_histograms(
    edges: list[int], splits: list[list[int]], codes: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Compute the root histogram, then the right-child histogram for each of a few ``splits``, counting each row once.

    Each split is (field, low, high), where codes in [low, high] go right.
    """
    outcomes = np.zeros(len(target), np.uint8)
    for bit, (field, low, high) in enumerate(splits):
        outcomes += _goes_right(codes[field], low, high) * 2**bit
    hist = histograms(edges, 2 ** len(splits), outcomes, codes, target)
    right_hists = [
        hist.reshape(2, -1, 2, 2**bit, edges[-1])[:, :, 1].sum(axis=(1, 2))
        for bit in range(len(splits))
    ]
    return np.stack([hist.sum(axis=1), *right_hists], axis=1)


def _summed(
    edges: list[int],
    n_nodes: int,
    row_nodes: np.ndarray,
    codes: np.ndarray,
    values: np.ndarray | int,
) -> np.ndarray:
    """Sum integer ``values`` by (node, slot). Two fields share a pass if rows far outnumber their joint cells."""
    hist = np.empty((n_nodes, edges[-1]), np.int64)
    values = np.asarray(values, np.int64)
    pending = sorted(
        (end - start, field) for field, (start, end) in enumerate(pairwise(edges))
    )
    while pending:
        field_group = [pending.pop()]
        if pending and ROWS_PER_CELL * n_nodes * pending[0][0] * field_group[0][
            0
        ] <= len(row_nodes):
            field_group.insert(0, pending.pop(0))
        sums = np.zeros((n_nodes, *(width for width, _ in field_group)), np.int64)
        flat_index = row_nodes.astype(np.min_scalar_type(sums.size))
        for width, field in field_group:
            flat_index *= width
            flat_index += codes[field]
        np.add.at(sums.reshape(-1), flat_index.astype(np.intp), values)
        for axis, (_, field) in zip((2, 1), field_group):
            hist[:, edges[field] : edges[field + 1]] = (
                sums.sum(axis) if sums.ndim > 2 else sums
            )
    return hist


def best_splits(
    slots: Slots, min_leaf_rows: int, found: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best slot, total sums and right-child sums, given the histograms in ``found``.

    The best slot is the first with the largest reduction in squared error, or ``LEAF`` if no split reduces it.
    """
    gain, node_sums, candidates, right_sums = _compute_split_gains(
        slots, min_leaf_rows, found
    )
    nodes = np.arange(len(gain))
    slot = gain.argmax(axis=1)
    best_indices = candidates.searchsorted(nodes * slots.edges[-1] + slot)
    return (
        np.where(gain[nodes, slot] > 0, slot, LEAF),
        node_sums,
        right_sums[:, best_indices],
    )


def find_top_gain_slots(
    slots: Slots, min_leaf_rows: int, found: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return up to ``n_slots`` slots with the largest reduction in squared error for a single node."""
    [gain], *_ = _compute_split_gains(slots, min_leaf_rows, found)
    top_slots = np.argsort(-gain, kind="stable")[:n_slots]
    return top_slots[gain[top_slots] > 0]


def _compute_split_gains(
    slots: Slots, min_leaf_rows: int, found: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (nodes, slots) gains, the node sums, the flat candidate indices and their right-child sums.

    Most slots of a small node are empty and either duplicate an earlier split or do not split the rows at all.
    Empty slots are skipped, except for each node's first slot, so that every node has at least one candidate.
    """
    is_candidate = found[0] > 0
    is_candidate[:, 0] = True
    candidates = np.flatnonzero(is_candidate)
    node_sums = found[:, :, : slots.edges[1]].sum(axis=2)
    bounds = candidates.searchsorted(
        np.add.outer(np.arange(0, is_candidate.size, slots.edges[-1]), slots.edges)
    )
    sizes = bounds[:, 1:] - bounds[:, :-1]
    is_ordered = np.tile(slots.low[slots.edges[:-1]] > 0, len(sizes)).repeat(
        sizes.ravel()
    )

    slot_sums = found.reshape(2, -1).take(candidates, axis=1, mode="wrap")
    # Use integers, since a cumulative sum over all nodes and fields may exceed double precision.
    prefix_sums = slot_sums.astype(np.int64).cumsum(axis=1)
    suffix_sums = (
        prefix_sums[:, bounds[:, 1:].ravel() - 1].repeat(sizes.ravel(), axis=1)
        - prefix_sums
    )
    right_sums = np.where(is_ordered, suffix_sums, slot_sums)
    left_sums = node_sums.repeat(sizes.sum(axis=1), axis=1) - right_sums

    scores = np.square(right_sums[1] * left_sums[0] - left_sums[1] * right_sums[0])
    gain = np.zeros(is_candidate.size)
    scores /= np.maximum(left_sums[0] * right_sums[0], 1)
    gain[candidates] = scores * (
        np.minimum(left_sums[0], right_sums[0]) >= min_leaf_rows
    )
    return gain.reshape(is_candidate.shape), node_sums, candidates, right_sums
