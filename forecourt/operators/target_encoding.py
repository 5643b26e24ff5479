"""Target encoding for make and model: each category's mean log price, shrunk toward the global mean.

Uses empirical Bayes shrinkage (Micci-Barreca, 2001), which needs only a count, a sum and a sum of
squares per category. These moments are additive, so one aggregation covers all folds of all fits,
and stored moments can be updated incrementally without rescanning the old rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import FOLDS, TARGET_ENCODED
from forecourt.functions.literals import typed_literal
from forecourt.operators.lookup import Lookup, join_lookups, estimate_table_bytes
from forecourt.runtime import checkpointed

MOMENTS = ("n", "total", "squares")
_MOMENTS_TYPE = "struct<n bigint, total double, squares double>"

# Centre the moments on a typical log price to avoid losing precision when variances are small.
_CENTRE = 10.0


def category_moments(
    df: DataFrame, *group_cols: str, fields: Sequence[str] = TARGET_ENCODED
) -> DataFrame:
    """Aggregate the moments of ``log_price`` by ``group_cols``, ``feature`` and ``category``."""
    centred_target = F.col("log_price") - _CENTRE
    return (
        df.unpivot(["log_price", *group_cols], list(fields), "feature", "category")
        .groupBy(*group_cols, "feature", "category")
        .agg(
            F.count("*").alias("n"),
            F.sum(centred_target).alias("total"),
            F.sum(centred_target * centred_target).alias("squares"),
        )
    )


def _summed(moments: Column) -> Column:
    return F.struct(*(F.sum(moments[name]).alias(name) for name in MOMENTS))


def _mean(moments: dict) -> float | None:
    return _CENTRE + moments["total"] / moments["n"] if moments["n"] else None


def _mean_and_variance(moments: Column) -> tuple[Column, Column]:
    mean = moments["total"] / moments["n"]
    return mean, F.greatest(moments["squares"] / moments["n"] - mean * mean, F.lit(0.0))


def _smoothed_mean(own: Column, overall: Column) -> Column:
    """Shrink the category mean toward the global mean. Larger, lower-variance categories shrink less."""
    (mean, variance), (overall_mean, overall_variance) = _mean_and_variance(
        own
    ), _mean_and_variance(overall)
    scaled_variance = own["n"] * overall_variance
    return (
        _CENTRE
        + overall_mean
        + F.zeroifnull(
            F.try_divide(scaled_variance, scaled_variance + variance)
            * (mean - overall_mean)
        )
    )


@dataclass(frozen=True)
class Encodings:
    """Fitted target encodings for scoring new cars.

    ``table`` holds ``feature``, ``category`` and ``encoding``; it grows with the number of model
    names and stays distributed. ``sizes`` holds its estimated size in bytes per feature.
    """

    table: DataFrame
    unseen: float | None
    sizes: dict[str, int]
    fields: tuple[str, ...] = TARGET_ENCODED

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``mark_enc`` and ``model_enc``, plus ``*_seen`` flags for categories seen during fitting."""
        lookups = [
            Lookup(
                _select_feature_encodings(self.table, field, F.col("encoding")),
                (field,),
                self.sizes.get(field, 0),
            )
            for field in self.fields
        ]
        lookup_cols = {field: F.col(f"_{field}_found") for field in self.fields}
        return (
            join_lookups(df, *lookups)
            .withColumns(
                {
                    f"{field}_enc": F.coalesce(value, F.lit(self.unseen))
                    for field, value in lookup_cols.items()
                }
            )
            .withColumns(
                {
                    f"{field}_seen": value.isNotNull()
                    for field, value in lookup_cols.items()
                }
            )
            .drop(*lookup_cols.values())
        )


@dataclass(frozen=True)
class CrossFit:
    """Out-of-fold target encodings for training, fitted on several splits of the same data at once.

    For each ``split``, ``feature`` and ``category``, ``table`` holds ``n`` and the arrays
    ``moments`` and ``encodings``. Element ``i`` excludes inner fold ``i``; the last covers all the
    split's training rows. ``overall`` holds each split's global moments in the same order.
    """

    table: DataFrame
    overall: list[list[dict]]
    sizes: dict[str, int]
    fields: tuple[str, ...] = TARGET_ENCODED

    def training_rows(self, split: int = 0) -> int:
        return self.overall[split][FOLDS]["n"] or 0

    def can_train(self, split: int = 0) -> bool:
        """Return whether at least two inner folds are non-empty, as out-of-fold encoding requires."""
        return all(moments["n"] for moments in self.overall[split])

    def means(self, split: int = 0) -> list[float | None]:
        """Return the global mean log price for each element of ``encodings``."""
        return [_mean(moments) for moments in self.overall[split]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``mark_enc`` and ``model_enc``, computed out of fold to prevent target leakage."""
        fold_index = F.coalesce("inner_fold", F.lit(FOLDS))
        lookups = [
            Lookup(
                _select_feature_encodings(
                    self.table, field, F.col("encodings"), "split"
                ),
                ("split", field),
                self.sizes.get(field, 0),
            )
            for field in self.fields
        ]
        lookup_cols = {field: F.col(f"_{field}_found") for field in self.fields}
        fallback = self._unseen()[fold_index]
        return (
            join_lookups(df, *lookups, reread=True)
            .withColumns(
                {
                    f"{field}_enc": F.coalesce(value[fold_index], fallback)
                    for field, value in lookup_cols.items()
                }
            )
            .drop(*lookup_cols.values())
        )

    def squared_errors(self) -> DataFrame:
        """Sum (log price - encoding)^2 per category for the ``full`` and ``out_of_fold`` fits.

        The errors are derived from the moments, so the input rows are not rescanned.
        """
        full_moments = F.col("moments")[FOLDS]

        def sum_squared_errors(train_moments: Column, fold_index: Column) -> Column:
            n, total, squares = (
                full_moments[name]
                - F.zeroifnull(F.when(fold_index < FOLDS, train_moments[name]))
                for name in MOMENTS
            )
            offset = (
                F.coalesce(F.col("encodings")[fold_index], self._unseen()[fold_index])
                - _CENTRE
            )
            return F.when(
                n > 0, F.abs(squares - 2 * offset * total + n * offset * offset)
            ).otherwise(0.0)

        errors = F.col("errors")
        return self.table.withColumn(
            "errors", F.transform("moments", sum_squared_errors)
        ).select(
            "split",
            "feature",
            "category",
            "n",
            errors[FOLDS].alias("full"),
            sum(errors[fold] for fold in range(FOLDS)).alias("out_of_fold"),
        )

    def _unseen(self) -> Column:
        """Return the fallback values for missing elements of ``encodings``, based on the row's split."""
        return typed_literal(
            list(map(self.means, range(len(self.overall)))), "array<array<double>>"
        )[F.col("split")]

    def final(self, split: int = 0) -> Encodings:
        """Return the encodings fitted on all of a split's training rows, for use in scoring."""
        encodings_df = self.table.filter(F.col("split") == split)
        encodings_df = encodings_df.select(
            "feature", "category", "n", F.col("encodings")[FOLDS].alias("encoding")
        )
        return Encodings(
            encodings_df, self.means(split)[FOLDS], self.sizes, self.fields
        )


def _select_feature_encodings(
    encodings_df: DataFrame, field: str, value: Column, *join_keys: str
) -> DataFrame:
    """Select one feature's encodings, renaming ``category`` to the feature name for use as a join key."""
    feature_df = encodings_df.filter(F.col("feature") == field)
    return feature_df.select(
        *join_keys, F.col("category").alias(field), value.alias(f"_{field}_found")
    )


def cross_fit(
    df: DataFrame,
    splits: Sequence[Column | str] = ("inner_fold",),
    fields: tuple[str, ...] = TARGET_ENCODED,
) -> CrossFit:
    """Fit out-of-fold encodings on ``log_price``. Each split column holds the inner fold, or null for holdout rows.

    Rows are pre-aggregated by their fold assignments within one cross-validation, and only the aggregates are exploded
    per split. Grouping by more splits at once would barely reduce the data, as few rows would share all their folds.
    """
    fold = F.col("inner_fold")
    fold_indices = range(FOLDS + 1)
    batches = F.posexplode(
        F.array(*(F.array(*batch) for batch in batched(splits, FOLDS)))
    ).alias("batch", "folds")
    moments_df = checkpointed(
        category_moments(
            df.select("log_price", *fields, batches), "batch", "folds", fields=fields
        )
        .select("*", F.posexplode("folds").alias("split", "inner_fold"))
        .withColumn("split", F.col("batch") * FOLDS + F.col("split"))
        .filter(fold.isNotNull())
        .groupBy("split", "feature", "category")
        .agg(
            F.array(
                *(
                    _summed(F.when(fold != index, F.struct(*MOMENTS)))
                    for index in fold_indices
                )
            ).alias("moments")
        )
    )
    totals_df = moments_df.groupBy("split", "feature").agg(
        F.array(*(_summed(F.col("moments")[index]) for index in fold_indices)).alias(
            "moments"
        ),
        estimate_table_bytes(len(fold_indices) + 4, "category").alias("size"),
    )
    overall = [[dict.fromkeys(MOMENTS)] * len(fold_indices)] * len(splits)
    sizes = dict.fromkeys(fields, 0)
    for row in sorted(totals_df.collect()):
        overall[row.split] = [moments.asDict() for moments in row.moments]
        sizes[row.feature] += row.size

    split_moments = typed_literal(overall, f"array<array<{_MOMENTS_TYPE}>>")[
        F.col("split")
    ]
    encodings_df = moments_df.select(
        "split",
        "feature",
        "category",
        "moments",
        F.col("moments")[FOLDS]["n"].alias("n"),
        F.zip_with("moments", split_moments, _smoothed_mean).alias("encodings"),
    )
    return CrossFit(encodings_df, overall, sizes, fields)


def fit_encodings(df: DataFrame) -> Encodings:
    """Fit target encodings on all rows of ``df``, which must have a ``log_price`` column."""
    return encodings_from_moments(checkpointed(category_moments(df)))


def encodings_from_moments(moments_df: DataFrame) -> Encodings:
    """Build encodings from stored :func:`category_moments`, keeping the moment columns in the table."""
    totals = (
        moments_df.groupBy("feature")
        .agg(_summed(F.struct(*MOMENTS)), estimate_table_bytes(1, "category"))
        .collect()
    )
    overall = min(totals)[1].asDict() if totals else dict.fromkeys(MOMENTS)
    encodings_df = moments_df.withColumn(
        "encoding",
        _smoothed_mean(F.struct(*MOMENTS), typed_literal(overall, _MOMENTS_TYPE)),
    )
    return Encodings(
        encodings_df, _mean(overall), {feature: size for feature, _, size in totals}
    )
