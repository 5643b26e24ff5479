"""Model bundles hold everything needed to value a car: encoders, a regressor and training metadata."""

import operator
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import SERVED
from forecourt.models.ensemble import TreeEnsemble
from forecourt.models.ridge import LinearModel
from forecourt.models.stored_trees import StoredEnsemble
from forecourt.operators.design import assemble_features
from forecourt.operators.target_encoding import Encodings
from forecourt.runtime import checkpointed


@dataclass(frozen=True)
class Bundle:
    kind: str
    encodings: Encodings
    regressor: LinearModel | TreeEnsemble | StoredEnsemble
    name: str = SERVED
    metadata: dict = field(default_factory=dict)

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        """The full in-memory ensemble, used for explanation and inspection. Not required for scoring."""
        if isinstance(self.regressor, LinearModel):
            raise TypeError(
                f"bundle '{self.name}' holds a {self.kind} model, not trees"
            )
        return (
            self.regressor.whole()
            if isinstance(self.regressor, StoredEnsemble)
            else self.regressor
        )

    def pinned(self) -> "Bundle":
        """Return a snapshot isolated from later changes to the model folder, for long-running jobs."""
        encodings = replace(self.encodings, table=checkpointed(self.encodings.table))
        return replace(self, encodings=encodings, regressor=self.regressor.pinned())

    def with_categories(self, cars: DataFrame) -> DataFrame:
        """Add ``*_enc`` (the encoded value) and ``*_seen`` (whether it was seen in training) per categorical field."""
        return self.encodings.apply(self.regressor.with_one_hot(cars))

    def encode(self, cars: DataFrame, output_col: str = "inputs") -> DataFrame:
        """Add the feature column and ``known_car``, which is true if both make and model were seen in training."""
        roles = self.regressor.roles
        is_known = reduce(
            operator.and_, (F.col(f"{name}_seen") for name in roles.target_encoded)
        )
        new_columns = assemble_features(roles).alias(output_col), is_known.alias(
            "known_car"
        )
        return self.with_categories(cars).select(
            *cars.drop("known_car").columns, *new_columns
        )

    def value(self, cars: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``known_car``, the ``score`` on the log scale and the unrounded ``valuation`` in PLN.

        Rows that fail the ``only`` condition are kept with a null score and valuation.
        """
        inputs = F.col("inputs") if only is None else F.when(only, F.col("inputs"))
        scored = self.regressor.with_score(self.encode(cars), inputs, "score")
        return scored.drop("inputs").withColumn("valuation", F.expm1("score"))


def predict_with_bundles(cars: DataFrame, bundles: list[Bundle]) -> DataFrame:
    """Add ``valuations``, a map from each bundle's name to its valuation, in one pass over the cars."""
    columns, entries = cars.columns, []
    for i, bundle in enumerate(bundles):
        cars = bundle.encode(cars, f"inputs_{i}")
    for i, bundle in enumerate(bundles):
        cars = bundle.regressor.with_score(cars, F.col(f"inputs_{i}"), f"score_{i}")
        entries += [F.lit(bundle.name), F.expm1(f"score_{i}")]
    return cars.select(*columns, F.create_map(*entries).alias("valuations"))
