"""Boosting uses a few lightweight passes and finds the same trees as an exhaustive search at each level."""

import pickle

import numpy as np
import pytest
from forecourt.models.boosting import Boosting
from forecourt.models.ensemble import LEAF
from forecourt.models.histograms import Slots, best_splits, histograms
from forecourt.plans import inputs


@pytest.mark.parametrize("n_rows", [0, 12, 60, 2_000])
def test_skipping_empty_bins_finds_first_best_split(n_rows):
    field, code = np.divmod(np.arange(60), 20)
    low = np.where(field == 1, code, code + 1)
    high = np.where(field == 1, code, 19)
    slots = Slots(field, low, high, field, code + 0.5, [0, 20, 40, 60])
    rng = np.random.default_rng(0)
    codes = rng.integers(20, size=(3, n_rows), dtype=np.uint8)
    node_ids = rng.choice([0, 1, 3, 4], n_rows)
    target = rng.integers(-3, 4, n_rows)
    goes_right = (low[:, None] <= codes[field]) & (codes[field] <= high[:, None])

    def compute_gain(left: np.ndarray, right: np.ndarray) -> float:
        squared_diff = (right.sum() * len(left) - left.sum() * len(right)) ** 2
        return (
            squared_diff / (len(left) * len(right))
            if min(len(left), len(right)) >= 2
            else 0
        )

    best_slots, node_stats, right_stats = best_splits(
        slots, 2, histograms(slots.edges, 5, node_ids, codes, target)
    )
    for node_id, slot in enumerate(best_slots):
        node_target, masks = (
            target[node_ids == node_id],
            goes_right[:, node_ids == node_id],
        )
        gains = [compute_gain(node_target[~mask], node_target[mask]) for mask in masks]
        assert slot == (np.argmax(gains) if max(gains) else LEAF)
        assert node_stats[:, node_id].tolist() == [len(node_target), node_target.sum()]
        assert slot == LEAF or right_stats[:, node_id].tolist() == [
            masks[slot].sum(),
            node_target[masks[slot]].sum(),
        ]
