"""The full valuation model as a single stage for ``pyspark.ml`` pipelines and tuners.

A pipeline fits a stage and then applies it to the same training rows, so a separate target encoder would leak
each row's price into its features. The encoders, log target and regressor are therefore one estimator. It
trains on out-of-fold encodings, and the fitted model predicts with encodings from all training rows.
"""

import operator
from dataclasses import replace
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import (
    BOUNDS,
    FEATURES,
    NUMERIC,
    ONE_HOT,
    SEED,
    TARGET_ENCODED,
    FeatureRoles,
)
from forecourt.functions.folds import fold_from_id, inner_fold
from forecourt.models.bundle import Bundle
from forecourt.models.forest import Forest
from forecourt.models.training import fit_bundle, get_model_settings, standard_models
from forecourt.operators.cleaning import check_columns, with_log_price
from forecourt.operators.design import build_design
from forecourt.sources.bundles import load_bundle, save_bundle


def _make_param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PriceParams(
    HasLabelCol, HasPredictionCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    targetEncodedCols = _make_param(
        "targetEncodedCols",
        "categories that become a mean",
        TypeConverters.toListString,
    )
    oneHotCols = _make_param(
        "oneHotCols",
        "categories that get an indicator each",
        TypeConverters.toListString,
    )
    numericCols = _make_param(
        "numericCols", "numbers that are taken as they are", TypeConverters.toListString
    )
    idCol = _make_param(
        "idCol",
        "a row's whole number, whose remainder by 5 is its fold",
        TypeConverters.toString,
    )
    bounds = _make_param(
        "bounds", "the lowest and highest usable value, by numeric column"
    )
    regressor = _make_param(
        "regressor", "ridge, random_forest or boosted_trees", TypeConverters.toString
    )
    regressorSettings = _make_param(
        "regressorSettings", "changes to the regressor's standard settings, by name"
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            targetEncodedCols=list(TARGET_ENCODED),
            oneHotCols=list(ONE_HOT),
            numericCols=list(NUMERIC),
            idCol="advert_id",
            labelCol="price",
            predictionCol="predicted_price",
            bounds={name: list(BOUNDS[name]) for name in NUMERIC},
            regressor=Forest.kind,
            regressorSettings={},
            seed=SEED,
        )
        self.setParams(**params)

    def setParams(self, **params):
        """Set parameters by name and return the stage."""
        return self._set(**params)

    def _inputs(
        self, dataset: DataFrame, *extra_required_cols: str
    ) -> tuple[FeatureRoles, list[Column], Column]:
        """Return the feature roles, their columns aliased to avoid name collisions, and a numeric validity predicate.

        Standard features keep their names so that the batch and streaming jobs can serve the model.
        """
        groups = [
            self.getOrDefault(role)
            for role in (self.targetEncodedCols, self.oneHotCols, self.numericCols)
        ]
        names = sum(groups, [])
        numeric_cols = groups[-1]
        bounds = self.getOrDefault(self.bounds)
        check_columns(dataset, [*names, *extra_required_cols])
        aliases = {
            name: name if name in FEATURES else f"feature_{i}"
            for i, name in enumerate(names)
        }
        roles = FeatureRoles(*(tuple(map(aliases.get, group)) for group in groups))
        columns = [
            _quoted_col(name)
            .try_cast("double" if name in numeric_cols else "string")
            .alias(aliases[name])
            for name in names
        ]
        conditions = [_is_finite(F.col(aliases[name])) for name in numeric_cols]
        conditions += [
            F.col(aliases[name]).between(*bounds[name])
            for name in numeric_cols
            if name in bounds
        ]
        return roles, columns, reduce(operator.and_, conditions, F.lit(True))


class PriceEstimator(_PriceParams, Estimator):
    """Fits a price model on target-encoded, one-hot and numeric columns.

    Pass parameters by keyword; see ``explainParams``.

    Rows are dropped if the label is not a finite, non-negative number, or a numeric feature is null, non-finite or
    outside ``bounds``. If ``idCol`` is empty, folds come from a seeded hash of the features. With fewer than two
    non-empty folds, the model predicts only nulls. A missing column raises a ``KeyError`` that names it.
    """

    def _fit(self, dataset: DataFrame) -> "PriceModel":
        defaults = get_model_settings(
            standard_models(self.getSeed()), self.getOrDefault(self.regressor)
        )
        settings = replace(defaults, **self.getOrDefault(self.regressorSettings))
        id_column = self.getOrDefault(self.idCol)
        roles, features, is_valid = self._inputs(
            dataset, self.getLabelCol(), *filter(None, [id_column])
        )

        key = (
            _quoted_col(id_column).cast("long") if id_column else F.xxhash64(*features)
        )
        price = _quoted_col(self.getLabelCol()).try_cast("double").alias("price")
        valid_df = dataset.select(key.alias("key"), *features, price).filter(
            is_valid & _is_finite(F.col("price"))
        )
        fold = fold_from_id("key") if id_column else inner_fold("key", self.getSeed())
        design = build_design(
            with_log_price(valid_df.filter("price >= 0")), [fold], roles
        )
        bundle = fit_bundle(design, settings) if design.encoder.can_train() else None
        return self._copyValues(PriceModel(bundle)._resetUid(self.uid))


class PriceModel(_PriceParams, Model):
    """Adds ``predictionCol`` to a batch or streaming DataFrame, preserving all rows and columns.

    No label or id column is required. The prediction is null where a numeric feature is null, non-finite or outside
    ``bounds``. Rows with unseen categories are still scored. ``bundle`` is the fitted model in the form the jobs
    use, or ``None`` if there was too little training data.
    """

    def __init__(self, bundle: Bundle | None = None, **params):
        super().__init__(**params)
        self.bundle = bundle

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getPredictionCol() in dataset.columns:
            raise ValueError(f"the column {self.getPredictionCol()} already exists")
        _, features, is_valid = self._inputs(dataset)
        if self.bundle is None:
            return dataset.withColumn(
                self.getPredictionCol(), F.lit(None).cast("double")
            )
        scored_df = self.bundle.value(
            dataset.select(F.struct("*").alias("given"), *features), only=is_valid
        )
        return scored_df.select(
            "given.*", F.col("valuation").alias(self.getPredictionCol())
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    """Saves the parameters in Spark's standard format, alongside a bundle directory that any job can load."""

    def saveImpl(self, path: str) -> None:
        bundle = self.instance.bundle
        if bundle is not None:
            save_bundle(bundle, f"{path}/bundle")
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"hasBundle": bundle is not None}
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> PriceModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        model = self.cls(
            load_bundle(self.sparkSession, f"{path}/bundle")
            if metadata["hasBundle"]
            else None
        )
        self.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference so that dots in the name are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def _is_finite(column: Column) -> Column:
    return F.abs(column) < float("inf")
