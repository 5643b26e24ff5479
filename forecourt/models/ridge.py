"""Ridge regression baseline: hyperparameters, and scoring with any number of one-hot indicators."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import FeatureRoles
from forecourt.functions.literals import typed_literal
from forecourt.operators.design import assemble_features
from forecourt.operators.lookup import Lookup, join_lookups
from forecourt.operators.target_encoding import Encodings
from forecourt.runtime import checkpointed


@dataclass(frozen=True)
class Ridge:
    """Settings for least squares with an L2 ``penalty`` on the coefficients. The intercept is not penalised."""

    penalty: float = 1.0
    left_out: tuple[str, ...] = ()

    kind = "ridge"

    def __post_init__(self):
        if self.penalty <= 0:
            raise ValueError(
                "the penalty must be positive: without one, the indicators have no unique fit"
            )


@dataclass(frozen=True)
class LinearModel:
    """A fitted model whose score is ``base_score`` plus the dot product of the feature values and ``weights``.

    A one-hot field's value is the coefficient of the row's category, with weight 1. These coefficients grow with
    the vocabulary, so they stay distributed: ``table`` stores them as ``encoding``, keyed by ``feature`` and
    ``category``, and ``sizes`` gives its bytes per feature. Models fitted together share the table, keyed by ``fit``.
    """

    roles: FeatureRoles
    base_score: float
    weights: list[float]
    table: DataFrame
    sizes: dict[str, int]
    fit: int = 0

    @property
    def indicators(self) -> DataFrame:
        """This model's rows of ``table``, one per category seen in training."""
        return self.table.filter(F.col("fit") == self.fit).select(
            "feature", "category", "encoding"
        )

    def pinned(self) -> "LinearModel":
        return replace(self, table=checkpointed(self.table))

    def with_one_hot(self, df: DataFrame) -> DataFrame:
        """Add each one-hot field's coefficient as ``*_enc``, or zero where ``*_seen`` is false."""
        return Encodings(self.indicators, 0.0, self.sizes, self.roles.one_hot).apply(df)

    def with_score(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add the predicted ln(1 + price) for the encoded ``features`` as ``output_col``."""
        return df.withColumn(
            output_col, _linear_score(self.roles, _weights_literal([self])[0], features)
        )


def with_model_scores(
    df: DataFrame, models: Sequence[LinearModel | None], model_index: Column
) -> DataFrame:
    """Add the ``score`` of ``models[model_index]`` to target-encoded rows, in one pass for models fitted together."""
    first_model = next(filter(None, models))

    def build_lookup(field: str) -> Lookup:
        coef_df = first_model.table.filter(F.col("feature") == field).select(
            "fit", "category", "encoding"
        )
        return Lookup(
            coef_df.toDF("_fit", field, first_model.roles.encoded(field)),
            ("_fit", field),
            first_model.sizes.get(field, 0),
        )

    keyed_df = df.withColumn(
        "_fit",
        typed_literal([model and model.fit for model in models], "array<int>")[
            model_index
        ],
    )
    joined_df = join_lookups(
        keyed_df, *map(build_lookup, first_model.roles.one_hot), reread=True
    )
    return (
        joined_df.withColumns(
            {
                name: F.zeroifnull(name)
                for name in map(first_model.roles.encoded, first_model.roles.one_hot)
            }
        )
        .withColumn(
            "score",
            _linear_score(
                first_model.roles,
                _weights_literal(models)[model_index],
                assemble_features(first_model.roles),
            ),
        )
        .drop("_fit")
    )


def _weights_literal(models: Sequence[LinearModel | None]) -> Column:
    return typed_literal(
        [model and [*model.weights, model.base_score] for model in models],
        "array<array<double>>",
    )


def _linear_score(roles: FeatureRoles, weights: Column, features: Column) -> Column:
    return sum(
        (weights[i] * features[i] for i in range(len(roles.fields))),
        weights[len(roles.fields)],
    )
