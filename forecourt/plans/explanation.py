"""Explain tree model predictions with Shapley values and partial dependence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.domain import CANDIDATE, FEATURES, MAX_AGE, SERVED
from forecourt.functions.buckets import band_label
from forecourt.functions.reshape import unpivot_columns
from forecourt.jobs.explain import LEADING_FEATURES, explain_prices, explanation_sample
from forecourt.models.shapley import (
    explain_features,
    explain_fields,
    importance,
    rank_features,
)
from forecourt.operators.evaluation import compute_partial_dependence
from forecourt.plans import inputs
from forecourt.runtime import scratch_folder
from forecourt.sources.bundles import load_bundle

DEPENDENCE_GRID = {
    "age": range(0, MAX_AGE + 1, 5),
    "mileage": range(0, 400_001, 100_000),
}


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for the served model's score of each clean update."""
    bundle = load_bundle(spark, data_dir, SERVED)
    return explain_features(
        inputs.read_clean_updates(spark, data_dir), bundle, "update_id"
    ).drop("feature_no")


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate model's top 20 features by mean absolute Shapley value over all clean adverts."""
    bundle = load_bundle(spark, data_dir, CANDIDATE)
    ranked_df = importance(
        inputs.read_clean_adverts(spark, data_dir, busy=True), bundle
    )
    return ranked_df.filter(F.col("place") <= LEADING_FEATURES)


def sampled_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the served model's feature importance from a sample of 1000 adverts, with standard errors."""
    sample_df = explanation_sample(inputs.read_clean_adverts(spark, data_dir))
    ranked_df = rank_features(
        explain_features(sample_df, load_bundle(spark, data_dir, SERVED))
    )
    return ranked_df.select("feature", "n", "importance", "standard_error")


def shapley_by_field_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the candidate model's Shapley values by field and by category or numeric band."""
    bundle = load_bundle(spark, data_dir, CANDIDATE)
    effects = {
        field: F.struct(
            band_label(field).alias("field_value"),
            F.col("contributions")[index].alias("contribution"),
        )
        for index, field in enumerate(FEATURES)
    }
    return (
        explain_fields(inputs.read_clean_adverts(spark, data_dir, busy=True), bundle)
        .select(unpivot_columns(effects, "field", "effect"))
        .select("field", "effect.*")
        .groupBy("field", "field_value")
        .agg(
            F.count("*").alias("n"),
            F.avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )


def valuation_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Shapley waterfall from the base value to each valid request's valuation, largest effect first.

    Each request's seven contributions are sorted and summed within its row to avoid a shuffle.
    """
    bundle = load_bundle(spark, data_dir, SERVED)
    contributions_df = explain_fields(
        inputs.read_valid_requests(spark, data_dir, busy=True), bundle
    )
    steps = F.sort_array(
        F.transform(
            "contributions",
            lambda value, index: F.struct(
                (-F.abs(value)).alias("order"),
                index.alias("place"),
                value.alias("value"),
            ),
        )
    )
    step_no = F.col("steps_before") + 1
    running_total = sum(
        F.when(step_no > index, F.col("steps")[index]["value"]).otherwise(0.0)
        for index in range(len(FEATURES))
    )
    return (
        contributions_df.select("request_id", "base_value", steps.alias("steps"))
        .select("*", F.posexplode_outer("steps").alias("steps_before", "step"))
        .select(
            "request_id",
            F.lit(list(FEATURES))[F.col("step.place")].alias("field"),
            step_no.alias("step_no"),
            F.col("step.value").alias("contribution"),
            F.expm1(F.col("base_value") + running_total).alias("price_after"),
        )
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's partial dependence on age and mileage by rescoring clean adverts over a grid."""
    bundle = load_bundle(spark, data_dir, SERVED)
    curves_df = compute_partial_dependence(
        inputs.read_clean_adverts(spark, data_dir, busy=True), bundle, DEPENDENCE_GRID
    )
    baseline_valuation = F.first("mean_valuation").over(
        Window.partitionBy("field").orderBy("set_to")
    )
    return curves_df.withColumn(
        "share_of_new", F.try_divide("mean_valuation", baseline_valuation)
    )


def explain_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the adverts, explain a sample of 1000 and rank all features by importance."""
    ranked_df = explain_prices(
        inputs.read_adverts(spark, data_dir), scratch_folder(spark, "explanations")
    )
    return ranked_df.select(
        "feature_no", "feature", "importance", "place", F.col("n").alias("n_explained")
    )
