"""Test that executor-local row copies stay memory-mapped and update in place, even when tasks fail or are retried."""

import os
import shutil

import numpy as np
import pytest

from forecourt.models import residuals
from forecourt.models.histograms import histograms

EDGES = [0, 4, 8]
CODES = np.random.default_rng(0).integers(4, size=(2, 101), dtype=np.uint8)
ROOT_REQUEST = {
    0: (np.array([[0], [1], [0], [0]]), np.zeros(1, np.intp), [], EDGES, 1.0)
}

# A decision stump that predicts 5 for rows whose first bin code is 2 or 3, and 1 otherwise.
STEP = {
    0: (
        np.array([[0, 0, 0], [2, 1, 1], [3, 0, 0], [1, 1, 2]]),
        np.array([0.0, 1.0, 5.0]),
    )
}


@pytest.fixture(autouse=True)
def scratch(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))


def make_local_copies() -> list:
    return list(residuals._create_local_copies(0, 0, [(0, (CODES, np.arange(101.0)))]))


def histograms_match_expected(mmap_cache: dict, copies: list, round_no: int) -> bool:
    result = residuals._compute_histograms(
        mmap_cache, copies, ROOT_REQUEST, round_no, STEP if round_no else {}
    )
    target = np.arange(101) - round_no * np.where(CODES[0] >= 2, 5, 1)
    return np.array_equal(
        residuals._sum_histograms([result[0]]),
        histograms(EDGES, 1, np.zeros(101, np.uint8), CODES, target),
    )


@pytest.mark.parametrize(("room", "n_mappings"), [(1, 2), (0, 8)])
def test_rounds_reuse_files_and_remap_only_when_cache_is_full(
    monkeypatch, room, n_mappings
):
    mapped_paths = []
    map_file = residuals._mapped
    mmap_cache = {}
    copies = make_local_copies()
    monkeypatch.setattr(
        residuals, "_mapped", lambda path: mapped_paths.append(path) or map_file(path)
    )
    monkeypatch.setattr(residuals, "MAPPED_COPIES", room)
    assert all(
        histograms_match_expected(mmap_cache, copies, round_no) for round_no in range(4)
    )
    assert len(mapped_paths) == n_mappings and sorted(os.listdir(copies[0].folder)) == [
        "codes",
        "state",
    ]


def test_task_retry_on_another_worker_is_idempotent():
    worker_caches = [{}, {}]
    copies = make_local_copies()
    assert all(
        histograms_match_expected(cache, copies, round_no)
        for round_no in range(3)
        for cache in worker_caches
    )


def test_stale_attempt_from_earlier_round_is_noop():
    copies = make_local_copies()
    assert all(histograms_match_expected({}, copies, round_no) for round_no in range(3))
    assert residuals._compute_histograms({}, copies, ROOT_REQUEST, 1, STEP) is None
    assert histograms_match_expected({}, copies, 2)


def test_copy_with_interrupted_update_is_treated_as_missing(monkeypatch):
    copies = make_local_copies()
    with monkeypatch.context() as patch, pytest.raises(ValueError, match="broadcast"):
        patch.setattr(residuals, "gather", lambda *_: np.zeros(2))
        residuals._compute_histograms({}, copies, ROOT_REQUEST, 1, STEP)
    assert residuals._compute_histograms({}, copies, ROOT_REQUEST, 1, STEP) is None


def test_worker_evicts_deleted_copies_from_cache():
    mmap_cache = {}
    deleted = make_local_copies()
    current = make_local_copies()
    assert histograms_match_expected(mmap_cache, deleted, 0)
    shutil.rmtree(deleted[0].folder)
    assert (
        residuals._compute_histograms(mmap_cache, deleted, ROOT_REQUEST, 0, {}) is None
    )
    assert histograms_match_expected(mmap_cache, current, 0) and list(mmap_cache) == [
        current[0].folder
    ]
