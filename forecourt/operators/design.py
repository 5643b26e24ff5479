"""Build the design matrix for any number of train/hold-out splits in shared passes over the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import FEATURES, FOLDS, ONE_HOT, FeatureRoles
from forecourt.operators.one_hot import Layout, fit_layout, fit_vocabulary
from forecourt.operators.target_encoding import CrossFit, cross_fit
from forecourt.runtime import concurrently

TOO_FEW_ROWS = "too few training rows: they must fill at least two inner folds"


@dataclass(frozen=True)
class Design:
    """The rows of ``source`` replicated per ``split``, with their ``inner_fold`` and target encodings.

    Training rows use out-of-fold encodings. Held-out rows use encodings fitted on all training rows.
    """

    source: DataFrame
    rows: DataFrame
    roles: FeatureRoles
    encoder: CrossFit

    @cached_property
    def layout(self) -> Layout:
        """The feature layout for tree models, shared by all splits. Linear models do not use it.

        Sharing causes no leakage: a category with no training rows is an all-zero column, so no tree splits on it.
        """
        return fit_layout(self.source, self.roles)

    @property
    def splits(self) -> range:
        return range(len(self.encoder.overall))

    def training(self, split: int | None = None) -> DataFrame:
        """Return the training rows for ``split``, or for all splits if ``None``."""
        return self.of_split(split).filter(F.col("inner_fold").isNotNull())

    def held_out(self, split: int | None = None) -> DataFrame:
        """Return the held-out rows for ``split``, or for all splits if ``None``."""
        return self.of_split(split).filter(F.col("inner_fold").isNull())

    def require_training_rows(self, split: int) -> None:
        """Raise a ``ValueError`` if the split has too few training rows to encode."""
        if not self.encoder.can_train(split):
            raise ValueError(TOO_FEW_ROWS)

    def of_split(self, split: int | None) -> DataFrame:
        """Return both training and held-out rows for ``split``, or for all splits if ``None``."""
        return self.rows if split is None else self.rows.filter(F.col("split") == split)


def build_sparse_matrix(
    df: DataFrame, inner_fold_col: Column, *keep_cols: str
) -> DataFrame:
    """Return the non-zero entries of a design matrix of any width as ``feature_no`` and ``feature_value`` rows."""
    df = explode_splits(df, [inner_fold_col])
    vocabulary, encoder = concurrently(
        df.sparkSession, lambda: fit_vocabulary(df), lambda: cross_fit(df)
    )
    entries = []
    for field in FEATURES:
        start = vocabulary.span(field).start
        encoded = F.col(FeatureRoles().encoded(field))
        index, value = (
            (start + F.col(f"{field}_position"), F.lit(1))
            if field in ONE_HOT
            else (F.lit(start), encoded)
        )
        entries += [index, value.cast("double")]
    stacked = F.stack(F.lit(len(FEATURES)), *entries).alias(
        "feature_no", "feature_value"
    )
    return (
        vocabulary.with_positions(encoder.apply(df))
        .select(*keep_cols, stacked)
        .filter(F.col("feature_value") != 0)
    )


def build_design(
    df: DataFrame, splits: Sequence[Column], roles: FeatureRoles = FeatureRoles()
) -> Design:
    """Target-encode ``df`` per split. Each split expression gives a row's inner fold, or null if it is held out."""
    encoder = cross_fit(df, splits, roles.target_encoded)
    return Design(df, encoder.apply(explode_splits(df, splits)), roles, encoder)


def explode_splits(df: DataFrame, splits: Sequence[Column]) -> DataFrame:
    """Replicate each row once per split, adding ``split`` and ``inner_fold``."""
    folds_df = df.withColumn("_folds", F.array(*splits))
    return folds_df.select(
        *df.columns, F.posexplode_outer("_folds").alias("split", "inner_fold")
    )


def cross_validation_splits(
    outer_fold_col: Column, inner_fold_col: Column, n_folds: int = FOLDS
) -> list[Column]:
    """Build one split expression per outer fold, holding that fold out."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    # Keep ``inner_fold_col`` outside the condition so it is evaluated once per row rather than once per split.
    return [
        inner_fold_col + F.when(outer_fold_col != fold, 0) for fold in range(n_folds)
    ]


def assemble_features(roles: FeatureRoles = FeatureRoles()) -> Column:
    """Assemble the encoded fields into the feature array used by all models, with one double per field."""
    return F.array(
        *(F.col(roles.encoded(field)).cast("double") for field in roles.fields)
    )
