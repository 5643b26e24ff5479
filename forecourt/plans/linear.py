"""Ridge regression baseline and related experiments.

The outer fold is the last base-5 digit of ``advert_id`` and the inner fold is the preceding digit,
so all results are exactly reproducible.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.domain import BASE_YEAR, FEATURES, FOLDS, NUMERIC, SEED, FeatureRoles
from forecourt.functions.folds import fold_from_id, inner_fold
from forecourt.functions.literals import create_small_dataframe
from forecourt.functions.metrics import error_metrics
from forecourt.jobs.chain import load_pipeline, publish_pipeline
from forecourt.jobs.train import compare_and_publish, folds_by_id
from forecourt.models.backtest import backtest
from forecourt.models.bundle import Bundle
from forecourt.models.ridge import Ridge
from forecourt.models.stage import PriceEstimator
from forecourt.models.training import cross_validate, train
from forecourt.operators.cleaning import is_plausible, training_rows
from forecourt.operators.design import cross_validation_splits
from forecourt.operators.ranking import with_rank, with_position
from forecourt.plans import inputs
from forecourt.runtime import scratch_folder
from forecourt.sources.bundles import load_bundle, save_bundle

PENALTY_EXPONENTS = range(-2, 5)
ENCODER_SEEDS = range(SEED, SEED + 5)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on all clean adverts and return its coefficients, with the intercept as feature -1."""
    model = _fit(spark, data_dir).regressor
    fields = ["intercept", *model.roles.fields]
    weights = zip(fields, [model.base_score, *model.weights])
    dense_terms = [
        {"feature": field, "encoding": weight}
        for field, weight in weights
        if field not in model.roles.one_hot
    ]
    terms = create_small_dataframe(
        spark, dense_terms, "feature string, category string, encoding double"
    ).union(model.indicators)
    ordered_terms = with_position(
        terms,
        F.array_position(F.lit(fields), F.col("feature")),
        F.asc_nulls_last("category"),
    )
    suffix = F.when(
        F.col("feature").isin(*model.roles.one_hot),
        F.coalesce("category", F.lit("nan")),
    )
    return ordered_terms.select(
        (F.col("position") - 1).cast("int").alias("feature_no"),
        F.concat_ws("_", "feature", suffix).alias("feature"),
        F.col("encoding").alias("coefficient"),
    )


def train_ridge_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model, then score all valid requests using only the reloaded bundle."""
    model_folder = scratch_folder(spark, "ridge-model")
    save_bundle(_fit(spark, data_dir), model_folder)
    scored = load_bundle(spark, model_folder).value(
        inputs.read_valid_requests(spark, data_dir)
    )
    return scored.select(
        "request_id", F.round("valuation", 2).alias("predicted_price_pln")
    )


def ridge_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each clean advert's price using encoders and a ridge model fitted out of fold."""
    predictions = _predict_out_of_fold(spark, data_dir, {Ridge.kind: Ridge()})
    return predictions.select(
        "advert_id", F.col("split").alias("fold"), "price", "predicted_price"
    )


def train_open_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge model that one-hot encodes city instead of province, with no cardinality or frequency limit.

    Return each clean advert's out-of-fold prediction and its prediction from the model fitted on all adverts,
    after saving and reloading it. ``n_places`` is the number of cities in the saved model.
    """
    model_folder = scratch_folder(spark, "city-model")
    roles = FeatureRoles(one_hot=("fuel", "city"))
    train_df = training_rows(
        inputs.read_clean_adverts(spark, data_dir), "advert_id", "city"
    )
    predictions, fitted = compare_and_publish(
        train_df, model_folder, {Ridge.kind: Ridge()}, Ridge.kind, folds_by_id(), roles
    )
    scored = train_df.withColumn("valuation", F.lit(None).cast("double"))
    n_cities = 0
    if fitted is not None:
        bundle = load_bundle(spark, model_folder)
        scored = bundle.value(train_df)
        n_cities = bundle.regressor.indicators.filter("feature = 'city'").count()
    return predictions.join(
        scored.select("advert_id", "valuation").hint("merge"), "advert_id"
    ).select(
        "advert_id",
        F.col("split").alias("fold"),
        F.col("predicted_price").alias("held_out_price"),
        F.col("valuation").alias("fitted_price"),
        F.lit(n_cities).cast("long").alias("n_places"),
    )


def train_model_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each update with a saved and reloaded ``pyspark.ml`` pipeline; outliers get a null prediction.

    A feature stage adds squared age and log mileage so that the downstream linear model
    can capture nonlinear depreciation.
    """
    feature_stage = SQLTransformer(
        statement=f"SELECT *, try_subtract({BASE_YEAR}, year) AS age, pow(age, 2) AS age_squared, "
        "log1p(mileage) AS log_mileage FROM __THIS__"
    )
    estimator = PriceEstimator(
        regressor=Ridge.kind, numericCols=[*NUMERIC, "age_squared", "log_mileage"]
    )
    model_folder = scratch_folder(spark, "chain")
    adverts = inputs.read_adverts(spark, data_dir).filter(is_plausible())
    publish_pipeline(Pipeline(stages=[feature_stage, estimator]), adverts, model_folder)
    scored = load_pipeline(spark, model_folder).transform(
        inputs.read_distinct_updates(spark, data_dir)
    )
    return scored.select("update_id", "advert_id", "city", "predicted_price")


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation metrics for penalties from 0.01 to 10000. The larger penalty wins ties."""
    predictions = _predict_out_of_fold(
        spark,
        data_dir,
        {exponent: Ridge(10.0**exponent) for exponent in PENALTY_EXPONENTS},
    )
    ranked = with_rank(
        _aggregate_error_metrics(predictions, "penalty_exponent"),
        F.asc_nulls_last("mae"),
        F.desc("penalty_exponent"),
    )
    return ranked.withColumn("is_best", F.col("place") == 1).drop("place")


def ridge_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by cross-validating the ridge model with each feature left out in turn."""
    variants = {"none": Ridge()} | {
        field: Ridge(left_out=(field,)) for field in FEATURES
    }
    return _aggregate_error_metrics(
        _predict_out_of_fold(spark, data_dir, variants), "left_out"
    )


def encoder_seed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the range of MAE across encoder seeds. Gains smaller than this range are noise."""
    inner_folds = [inner_fold("advert_id", seed) for seed in ENCODER_SEEDS]
    predictions = _predict_out_of_fold(
        spark, data_dir, {Ridge.kind: Ridge()}, inner_folds
    )
    seed = (ENCODER_SEEDS.start + F.floor(F.col("split") / FOLDS)).cast("int")
    abs_error = F.abs(F.col("price") - F.col("predicted_price"))
    errors = predictions.groupBy(seed.alias("encoder_seed")).agg(
        F.count("*").alias("n"), F.avg(abs_error).alias("mae")
    )
    all_seeds = Window.partitionBy()
    return errors.withColumn(
        "spread", F.max("mae").over(all_seeds) - F.min("mae").over(all_seeds)
    )


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly errors on new adverts for a model frozen on the initial snapshot and one retrained on prior data."""
    return backtest(
        inputs.read_adverts(spark, data_dir), inputs.read_updates(spark, data_dir)
    )


def _fit(spark: SparkSession, data_dir: str) -> Bundle:
    return train(
        inputs.read_training_adverts(spark, data_dir),
        Ridge(),
        fold_from_id("advert_id"),
    )


def _predict_out_of_fold(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str | int, Ridge],
    inner_folds: list[Column] | None = None,
) -> DataFrame:
    """Return out-of-fold predictions from five splits per inner fold assignment."""
    inner_folds = inner_folds or [fold_from_id("advert_id", digit=1)]
    splits = [
        split
        for inner in inner_folds
        for split in cross_validation_splits(fold_from_id("advert_id"), inner)
    ]
    return cross_validate(
        inputs.read_training_adverts(spark, data_dir, busy=True),
        models,
        splits,
        "advert_id",
    )


def _aggregate_error_metrics(predictions: DataFrame, label: str) -> DataFrame:
    return predictions.groupBy(F.col("model_name").alias(label)).agg(
        *error_metrics("price", "predicted_price")
    )
