"""Evaluate saved models against asking prices: accuracy, error analysis and drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.domain import CANDIDATE, CATEGORICAL, SERVED
from forecourt.functions.buckets import band_label, round_down, utc_period
from forecourt.functions.heuristic import offline_estimate
from forecourt.functions.metrics import error_metrics, standard_error
from forecourt.functions.reshape import unpivot_columns
from forecourt.models.bundle import predict_with_bundles
from forecourt.models.training import build_leaderboard
from forecourt.operators import forms
from forecourt.operators.cleaning import with_age
from forecourt.operators.evaluation import bootstrap_means, compute_error_curves
from forecourt.operators.ranges import compute_error_margins, with_prediction_intervals
from forecourt.operators.ranking import quantile, rank_values, with_position
from forecourt.operators.requests import is_valid
from forecourt.plans import inputs
from forecourt.runtime import checkpointed
from forecourt.sources.bundles import load_bundle, load_bundles

UNDERPRICED_PER_MODEL = 10
AGE_GROUP_YEARS = 5
Z_95 = 1.96


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error metrics in PLN over all clean adverts."""
    return _score_clean_adverts(spark, data_dir).agg(
        *error_metrics("price", "valuation")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models and the offline estimate by their errors in PLN over all clean adverts."""
    scored_df = predict_with_bundles(
        inputs.read_clean_adverts(spark, data_dir, busy=True),
        load_bundles(spark, data_dir),
    )
    predictions = F.array_append(
        F.map_entries("valuations"),
        F.struct(F.lit("heuristic").alias("key"), offline_estimate().alias("value")),
    )
    return build_leaderboard(
        scored_df.select(
            "price", F.inline(predictions).alias("model_name", "predicted_price")
        )
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error metrics and bias by make, model, fuel, province and age."""
    segments = unpivot_columns(
        {field: band_label(field) for field in (*CATEGORICAL, "age")},
        "field",
        "segment",
    )
    bias = F.round(F.avg(F.col("price") - F.col("valuation")), 1)
    return (
        _score_clean_adverts(spark, data_dir)
        .select("price", "valuation", segments)
        .groupBy("field", "segment")
        .agg(*error_metrics("price", "valuation"), bias.alias("mean_error"))
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean valuation with the mean asking price in each valuation decile."""
    scored_df = _score_clean_adverts(spark, data_dir).select(
        "advert_id", "price", F.round("valuation", 2).alias("valuation")
    )
    ranked_df = with_position(checkpointed(scored_df), "valuation", "advert_id")
    return ranked_df.groupBy(
        F.expr("int(10 * position div n_rows) + 1").alias("decile")
    ).agg(
        F.count("*").alias("n"),
        F.min("valuation").alias("min_valuation"),
        F.max("valuation").alias("max_valuation"),
        F.avg("valuation").alias("mean_valuation"),
        F.avg("price").alias("mean_price"),
        F.count_if(F.col("price") > F.col("valuation")).alias("n_above"),
    )


def compare_bundles_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired comparison of the candidate and served models' absolute errors, by make and overall."""
    bundles = load_bundles(spark, data_dir, [SERVED, CANDIDATE])
    scored_df = predict_with_bundles(
        inputs.read_clean_adverts(spark, data_dir, busy=True), bundles
    )
    served_error, candidate_error = (
        F.abs(F.col("price") - F.col("valuations")[name])
        for name in (SERVED, CANDIDATE)
    )
    summary_df = (
        scored_df.select("mark", (served_error - candidate_error).alias("gain"))
        .rollup("mark")
        .agg(
            (F.grouping("mark") == 1).alias("is_total"),
            F.count("*").alias("n"),
            F.count_if(F.col("gain") > 0).alias("n_better"),
            F.avg("gain").alias("mean_gain"),
            standard_error("gain").alias("standard_error"),
        )
    )
    is_significant = (F.col("mean_gain") > Z_95 * F.col("standard_error")).eqNullSafe(
        True
    )
    return summary_df.select(
        "is_total",
        "mark",
        *summary_df.columns[2:],
        is_significant.alias("clearly_better")
    )


def ensemble_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's error over all clean adverts as a function of the number of trees."""
    return compute_error_curves(
        inputs.read_clean_adverts(spark, data_dir, busy=True),
        load_bundles(spark, data_dir),
    )


def bootstrap_mae_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's mean absolute error with a 95% bootstrap confidence interval."""
    bundles = load_bundles(spark, data_dir)
    scored_df = predict_with_bundles(
        inputs.read_clean_adverts(spark, data_dir, busy=True), bundles
    )
    absolute_errors = {
        bundle.name: F.abs(F.col("price") - F.col("valuations")[bundle.name])
        for bundle in bundles
    }
    return bootstrap_means(scored_df, absolute_errors, key="advert_id").toDF(
        "bundle", "n", "mae", "mae_low", "mae_high"
    )


def valuation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with a 90% prediction interval, based on the served model's errors by car age."""
    bundle = load_bundle(spark, data_dir, SERVED)
    margins = compute_error_margins(
        bundle.value(inputs.read_clean_adverts(spark, data_dir, busy=True))
    )
    intervals_df = with_prediction_intervals(
        bundle.value(inputs.read_valid_requests(spark, data_dir)), margins
    )
    price_cols = [
        F.round(name, 2).alias(name)
        for name in ("valuation", "low_price", "high_price")
    ]
    return intervals_df.select("request_id", "n_peers", *price_cols)


def heuristic_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the offline estimate with the served model on valid form submissions, by fuel and age group."""
    cars_df = with_age(
        forms.validate(inputs.read_submissions(spark, data_dir)).filter(is_valid())
    )
    scored_df = (
        load_bundle(spark, data_dir, SERVED)
        .value(cars_df)
        .withColumn("estimate", offline_estimate())
    )
    gap = F.col("estimate") - F.col("valuation")
    return scored_df.groupBy(
        "fuel", round_down(F.col("age"), AGE_GROUP_YEARS).cast("int").alias("age_from")
    ).agg(
        F.count("*").alias("n"),
        F.avg("valuation").alias("mean_valuation"),
        F.avg("estimate").alias("mean_estimate"),
        (100 * F.avg(F.try_divide(F.abs(gap), "valuation"))).alias("mean_gap_pct"),
        F.count_if(gap < 0).alias("n_under"),
    )


def underpriced_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most underpriced adverts per make and model, relative to the served model's valuation.

    Spark applies the limit within each partition before the shuffle, so even a popular car model
    shuffles at most ten rows per partition.
    """
    price_ratio_window = Window.partitionBy("mark", "model").orderBy(
        "price_ratio", "advert_id"
    )
    return (
        _score_clean_adverts(spark, data_dir)
        .withColumn("valuation", F.round("valuation", 2))
        .filter(F.col("price") < F.col("valuation"))
        .withColumn("price_ratio", F.col("price") / F.col("valuation"))
        .withColumn("place", F.row_number().over(price_ratio_window))
        .filter(F.col("place") <= UNDERPRICED_PER_MODEL)
        .select(
            "advert_id", "mark", "model", "place", "price", "valuation", "price_ratio"
        )
    )


def price_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each make's asking prices from the served model's valuations."""
    scored_df = load_bundle(spark, data_dir, SERVED).value(
        inputs.read_clean_updates(spark, data_dir)
    )
    scored_df = scored_df.withColumns(
        {
            "month_start": utc_period("updated_at", "month"),
            "ratio": F.try_divide("price", "valuation"),
        }
    )
    log_residual_sum = F.sum(F.log1p("price") - F.col("score")).alias("log_gap")
    monthly_df = (
        rank_values(scored_df, ["mark", "month_start"], "ratio", log_residual_sum)
        .groupBy("mark", "month_start")
        .agg(
            F.sum("copies").alias("n"),
            F.exp(F.sum("log_gap") / F.sum("copies")).alias("price_index"),
            quantile("ratio", 0.5).alias("median_ratio"),
        )
    )
    month_window = Window.partitionBy("mark").orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(month_window), 1
    ) == F.col("month_start")
    index_ratio = F.col("price_index") / F.lag("price_index").over(month_window)
    return monthly_df.withColumn(
        "index_ratio", F.when(is_consecutive_month, index_ratio)
    )


def _score_clean_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bundle(spark, data_dir, SERVED).value(
        inputs.read_clean_adverts(spark, data_dir, busy=True)
    )
