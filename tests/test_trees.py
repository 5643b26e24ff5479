"""Tests for the structure, reproducibility and holdout accuracy of the random forest and boosted tree models."""

import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.functions.folds import is_validation_row, inner_fold
from forecourt.models import matrices
from forecourt.models.boosting import Boosting
from forecourt.models.forest import Forest
from forecourt.models.ridge import Ridge
from forecourt.models.training import standard_models, train
from forecourt.operators.cleaning import training_rows
from forecourt.operators.design import assemble_features
from forecourt.plans import inputs
from tests import brute_force

SMALL_MODELS = {
    "random_forest": Forest(trees=8, max_depth=6),
    "boosted_trees": Boosting(rounds=30, rate=0.3),
}


def validation_split():
    return F.when(~is_validation_row("advert_id"), inner_fold("advert_id"))


def median_baseline_mae(
    training_prices: list[float], actual_prices: list[float]
) -> float:
    return np.abs(np.array(actual_prices) - np.median(training_prices)).mean()


def read_clean_prices(data_dir: str) -> list[float]:
    return [
        row["price"]
        for row in brute_force.clean(brute_force.read_rows(data_dir, "adverts"))
    ]


def test_standard_models_use_expected_hyperparameters():
    assert standard_models() == {
        "ridge": Ridge(penalty=1),
        "random_forest": Forest(trees=200, min_leaf_rows=3, seed=42),
        "boosted_trees": Boosting(rounds=600, rate=0.05, max_depth=6, min_leaf_rows=20),
    }


@pytest.mark.parametrize(
    "make",
    [lambda: Ridge(0), lambda: Forest(min_leaf_rows=0), lambda: Boosting(rate=1.5)],
)
def test_rejects_invalid_hyperparameters(make):
    with pytest.raises(ValueError, match="must be positive"):
        make()


def dense(design, df) -> tuple[np.ndarray, np.ndarray]:
    """Collect the rows as a dense (n_features, n_rows) design matrix and an array of log prices."""
    encoded = (
        design.layout.with_positions(df)
        .select(assemble_features(), "log_price")
        .collect()
    )
    return design.layout.expand(np.array([row[0] for row in encoded]).T), np.array(
        [row[1] for row in encoded]
    )


@pytest.mark.parametrize("n_rows", [2, 30_000, 300_000, 10**9, 10**12])
def test_partition_size_is_bounded_for_any_row_count(n_rows):
    assert n_rows / matrices.get_partition_count(n_rows) <= min(n_rows / 2, 2**20)


def train_and_fingerprint(df, settings) -> list[bytes]:
    return [
        array.tobytes()
        for tree in train(df, settings, inner_fold("advert_id")).ensemble.trees
        for array in tree
    ]
