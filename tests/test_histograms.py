"""Test that histograms are exact on every code path and that forest training scans no unnecessary rows."""

from itertools import pairwise

import numpy as np
import pytest

from forecourt.models import forest
from forecourt.models.forest import Forest
from forecourt.models.histograms import Slots, histograms


@pytest.mark.parametrize("widths", [(3, 7, 40), (1, 255, 256), (2, 700)])
@pytest.mark.parametrize("n_rows", [0, 50, 20_000])
@pytest.mark.parametrize("largest", [2**10, 2**37])
def test_histograms_match_per_bin_counts_and_sums(widths, n_rows, largest):
    rng = np.random.default_rng(0)
    edges = np.cumsum([0, *widths]).tolist()
    codes = np.array(
        [rng.integers(width, size=n_rows) for width in widths],
        np.min_scalar_type(max(widths) - 1),
    )
    node = rng.integers(3, size=n_rows)
    target = rng.integers(-largest, largest, n_rows)
    for weights in (None, rng.integers(1, 4, n_rows, np.uint8)):
        actual, counts = histograms(edges, 3, node, codes, target, weights), (
            np.ones(n_rows) if weights is None else weights
        )
        for code, (start, end) in zip(codes, pairwise(edges)):
            bin_index = node * (end - start) + code
            expected = [
                np.bincount(bin_index, terms, 3 * (end - start))
                for terms in (counts, counts * target)
            ]
            assert np.array_equal(actual[:, :, start:end].reshape(2, -1), expected)


def test_histogram_subtraction_scans_only_the_smaller_child(monkeypatch):
    def grow_subtree() -> list[list]:
        subtree = forest._grow_subtree(Forest(max_depth=7), slots, sample, 0)
        return [array.tolist() for array in (subtree.slot, subtree.left, subtree.sums)]

    (field, code), rows_scanned = np.divmod(np.arange(64), 32), []
    slots = Slots(field, code + 1, np.full(64, 31), field, code + 0.5, [0, 32, 64])
    codes = np.random.default_rng(0).integers(32, size=(2, 5_000), dtype=np.uint8)
    sample = forest._draw_bootstrap_sample(
        1,
        0,
        (codes, codes.prod(axis=0, dtype=np.int32), np.arange(5_000, dtype=np.uint64)),
    )
    monkeypatch.setattr(
        forest,
        "histograms",
        lambda *args: rows_scanned.append(len(args[2])) or histograms(*args),
    )
    subtraction_result = grow_subtree()
    assert sum(rows_scanned) <= (1 + 6 / 2) * len(sample[1])

    monkeypatch.setattr(forest, "SEARCH_SLOTS", 256)
    for max_cached_slots in (0, 512):
        monkeypatch.setattr(forest, "KEPT_SLOTS", max_cached_slots)
        assert grow_subtree() == subtraction_result
