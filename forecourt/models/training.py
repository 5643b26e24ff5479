"""Train regressors and compare them with cross-validation, avoiding target leakage."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import FOLDS, SEED, FeatureRoles
from forecourt.functions.folds import inner_fold, outer_fold
from forecourt.functions.metrics import error_metrics
from forecourt.models.boosting import Boosting, boost
from forecourt.models.bundle import Bundle
from forecourt.models.ensemble import TreeEnsemble
from forecourt.models.forest import Forest
from forecourt.models.least_squares import fit_linear
from forecourt.models.matrices import write_training_matrices
from forecourt.models.ridge import LinearModel, Ridge, with_model_scores
from forecourt.operators.design import (
    Design,
    build_design,
    cross_validation_splits,
    assemble_features,
)
from forecourt.operators.ranking import with_rank
from forecourt.runtime import concurrently

Settings = Ridge | Forest | Boosting
Regressor = LinearModel | TreeEnsemble
Name = str | int
Fits = dict[tuple[Name, int], Regressor | None]


def standard_models(seed: int = SEED) -> dict[str, Settings]:
    """Return the default model settings by name: a linear baseline and two tree ensembles."""
    return {
        settings.kind: settings
        for settings in (Ridge(), Forest(seed=seed), Boosting(seed=seed))
    }


def get_model_settings(models: Mapping[str, Settings], name: str) -> Settings:
    """Return the settings for ``name``, or raise a ``KeyError`` listing the available models."""
    if name not in models:
        raise KeyError(f"unknown model '{name}': choose from {', '.join(models)}")
    return models[name]


def shuffled_splits(
    key: Column | str, n_folds: int = FOLDS, seed: int = SEED
) -> list[Column]:
    """Build cross-validation splits by hashing ``key``. ``seed`` does not affect the encoder's inner folds."""
    return cross_validation_splits(
        outer_fold(key, n_folds, seed), inner_fold(key), n_folds
    )


def train(
    df: DataFrame,
    settings: Settings,
    inner_fold_col: Column,
    roles: FeatureRoles = FeatureRoles(),
) -> Bundle:
    """Fit the encoders and one regressor on all of ``df``, cross-fitting on ``inner_fold_col``."""
    return fit_bundle(build_design(df, [inner_fold_col], roles), settings)


def fit_bundle(design: Design, settings: Settings) -> Bundle:
    """Fit one regressor on a design that has a single split."""
    return build_bundle(
        design,
        0,
        settings,
        fit_all(design, {settings.kind: settings})[settings.kind, 0],
    )


def build_bundle(
    design: Design, split: int, settings: Settings, regressor: Regressor
) -> Bundle:
    """Bundle a split's regressor with the encodings fitted on all of its training rows."""
    design.require_training_rows(split)
    return Bundle(settings.kind, design.encoder.final(split), regressor)


def fit_all(
    design: Design,
    models: Mapping[Name, Settings],
    fit_keys: list[tuple[Name, int]] | None = None,
) -> Fits:
    """Fit every model on every split, or only the (name, split) pairs in ``fit_keys``.

    Linear models share a single pass, and tree models share one stored matrix per split. Splits with too
    few rows to encode map to ``None``.
    """
    fits = dict.fromkeys(
        fit_keys or [(name, split) for name in models for split in design.splits]
    )
    trainable_keys = [
        (name, split) for name, split in fits if design.encoder.can_train(split)
    ]
    if linear_keys := [
        (name, split)
        for name, split in trainable_keys
        if isinstance(models[name], Ridge)
    ]:
        fits |= zip(
            linear_keys,
            fit_linear(design, [(split, models[name]) for name, split in linear_keys]),
        )
    if tree_settings := {
        key: models[key[0]] for key in trainable_keys if key not in linear_keys
    }:
        fits |= _fit_ensembles(design, tree_settings)
    return fits


def _fit_ensembles(
    design: Design, models: dict[tuple[Name, int], Forest | Boosting]
) -> Fits:
    """Fit forests concurrently and boosted models in shared passes, reusing a superset model's trees if possible."""

    def find_largest_superset(
        settings: Forest | Boosting, split: int
    ) -> tuple[Forest | Boosting, int]:
        candidates = [
            other
            for (_, split_id), other in models.items()
            if split_id == split and other.includes(settings)
        ]
        return max(candidates, key=lambda other: (other.max_depth, other.size)), split

    matrices = write_training_matrices(design, sorted({split for _, split in models}))
    job_by_key = {
        key: find_largest_superset(settings, key[1]) for key, settings in models.items()
    }
    sorted_jobs = sorted(job_by_key.values(), key=lambda job: job[0].size)
    job_args = {
        (settings, split): (settings, matrices[split])
        for settings, split in sorted_jobs
    }
    forest_jobs = [job for job in job_args if isinstance(job[0], Forest)]
    fit_funcs = (partial(Forest.grow, *job_args[job]) for job in forest_jobs)
    job_trees = defaultdict(
        list, zip(forest_jobs, concurrently(design.rows.sparkSession, *fit_funcs))
    )
    if boosting_jobs := [job for job in job_args if job not in forest_jobs]:
        for trees in boost([job_args[job] for job in boosting_jobs]):
            for job_index, tree in trees.items():
                job_trees[boosting_jobs[job_index]].append(tree)
    return {
        key: settings.ensemble(matrices[key[1]], job_trees[job_by_key[key]])
        for key, settings in models.items()
    }


def predict_held_out(design: Design, fits: Fits, *keep_cols: str) -> DataFrame:
    """Return each model's out-of-fold ``predicted_price`` per held-out row, or null if the model was not fitted.

    The output also includes ``keep_cols``, ``split``, ``model_name`` and ``price``.
    """
    linear_names = list(
        dict.fromkeys(
            name for (name, _), fit in fits.items() if isinstance(fit, LinearModel)
        )
    )
    other_names = list(
        dict.fromkeys(name for name, _ in fits if name not in linear_names)
    )

    def to_prices(scored_df: DataFrame, names: list[Name]) -> DataFrame:
        model_name = F.lit(names)[F.col("model_no")].alias("model_name")
        return scored_df.select(
            *keep_cols,
            "split",
            "price",
            model_name,
            F.expm1("score").alias("predicted_price"),
        )

    scorers = (_score_linear_models, linear_names), (_score_tree_models, other_names)
    return reduce(
        DataFrame.unionByName,
        (to_prices(fn(design, fits, names), names) for fn, names in scorers if names),
    )


def _score_linear_models(design: Design, fits: Fits, names: list[Name]) -> DataFrame:
    """Score all linear models in one pass, looking up each row's coefficients by split and model."""
    models = [fits.get((name, split)) for split in design.splits for name in names]
    df = design.held_out().withColumn(
        "model_no", F.explode(F.lit(list(range(len(names)))))
    )
    return with_model_scores(
        df, models, F.col("split") * len(names) + F.col("model_no")
    )


def _score_tree_models(design: Design, fits: Fits, names: list[Name]) -> DataFrame:
    """Score tree models in one pass per split, so each task only loads the trees for one split."""

    def score_split(split: int) -> DataFrame:
        models = [fits[name, split] for name in names]
        df = design.held_out(split)
        features = assemble_features(design.roles)
        scores = [
            F.lit(None).cast("double") if model is None else model.score(features)
            for model in models
        ]
        scored_df = (
            design.layout.with_positions(df) if any(models) else df
        ).withColumn("scores", F.array(*scores))
        return scored_df.select(
            *df.columns, F.posexplode_outer("scores").alias("model_no", "score")
        )

    return reduce(
        DataFrame.unionByName, map(score_split, sorted({split for _, split in fits}))
    )


def cross_validate(
    df: DataFrame,
    models: Mapping[Name, Settings],
    splits: list[Column],
    *keep_cols: str,
) -> DataFrame:
    """Refit encoders and regressors per split and run :func:`predict_held_out`. Raise if no split is trainable."""
    design = build_design(df, splits)
    design.require_training_rows(max(design.splits, key=design.encoder.can_train))
    return predict_held_out(design, fit_all(design, models), *keep_cols)


def compare_and_refit(
    df: DataFrame,
    models: Mapping[str, Settings],
    refit_name: str,
    splits: list[Column],
    inner_fold_col: Column,
    *keep_cols: str,
    roles: FeatureRoles = FeatureRoles(),
) -> tuple[DataFrame, Bundle | None]:
    """Cross-validate ``models`` and, in the same passes, refit ``refit_name`` on all rows if there are enough."""
    design = build_design(df, [*splits, inner_fold_col], roles)
    full_split = len(splits)
    fits = fit_all(
        design,
        models,
        [
            (refit_name, full_split),
            *((name, i) for name in models for i in range(full_split)),
        ],
    )
    regressor = fits.pop((refit_name, full_split))
    return predict_held_out(design, fits, *keep_cols), regressor and build_bundle(
        design, full_split, models[refit_name], regressor
    )


def build_leaderboard(predictions_df: DataFrame) -> DataFrame:
    """Compute each model's error metrics over its pooled predictions, with its rank by MAE as ``place``."""
    metrics_df = predictions_df.groupBy("model_name").agg(
        *error_metrics("price", "predicted_price")
    )
    ranked_df = with_rank(metrics_df, F.asc_nulls_last("mae"), "model_name")
    return ranked_df.select("model_name", "place", *metrics_df.columns[1:])
