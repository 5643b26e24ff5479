"""Validation and scoring of valuation requests and form submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import CAR_FIELDS, FEATURES, SERVED
from forecourt.functions.heuristic import offline_estimate
from forecourt.jobs import serve
from forecourt.jobs.report import publish_report
from forecourt.operators import forms
from forecourt.operators.answers import answer_submissions
from forecourt.operators.comparables import with_comparables
from forecourt.plans import inputs
from forecourt.runtime import checkpointed, scratch_folder
from forecourt.sources.bundles import load_bundle


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON request against the service's schema and report all errors."""
    return inputs.read_checked_requests(spark, data_dir).selectExpr(
        "request_id", "errors = '' as valid", "errors"
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven training features from each valid request."""
    return inputs.read_valid_requests(spark, data_dir).select("request_id", *FEATURES)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score requests with the served model, returning a price or validation errors for each."""
    output = scratch_folder(spark, "answers")
    return serve.answer_all_requests(
        inputs.read_requests(spark, data_dir), data_dir, output, SERVED
    )


def valuation_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request and list the five adverts closest in mileage with the same make, model, fuel and year.

    A request with no matching adverts still produces one row.
    """
    scored = load_bundle(spark, data_dir, SERVED).value(
        inputs.read_valid_requests(spark, data_dir, busy=True)
    )
    cars = checkpointed(scored.select("request_id", *FEATURES, "valuation"))
    comparables = with_comparables(cars, inputs.read_clean_adverts(spark, data_dir))
    return comparables.select(
        "*", F.posexplode_outer("comparables").alias("before", "advert")
    ).select(
        "request_id",
        (F.zeroifnull("before") + 1).alias("place"),
        "valuation",
        "n_matches",
        *(f"advert.{name}" for name in ("advert_id", "price", "mileage_gap")),
    )


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim text fields and parse numeric fields in each form submission; blank numeric fields become null."""
    return forms.normalize(inputs.read_submissions(spark, data_dir)).select(
        "submission_id", *CAR_FIELDS
    )


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's validation messages in form field order."""
    return forms.validate(inputs.read_submissions(spark, data_dir)).select(
        "submission_id", "n_errors", "errors"
    )


def value_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each submission end to end, returning a prediction, a labelled offline estimate or validation errors."""
    output = scratch_folder(spark, "form-valuations")
    return serve.value_all_submissions(
        inputs.read_submissions(spark, data_dir), data_dir, output, SERVED
    )


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submissions as if no model were available, returning the offline estimate or validation errors."""
    return answer_submissions(inputs.read_submissions(spark, data_dir), bundle=None)


def heuristic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heuristic price for every advert from engine size, fuel, age and mileage."""
    return inputs.read_adverts(spark, data_dir).select(
        "advert_id", offline_estimate().alias("estimate")
    )


def revalue_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clean adverts with the served model and return the stored table of asking prices and valuations."""
    adverts = inputs.read_adverts(spark, data_dir, busy=True)
    return serve.revalue_stock(
        adverts, data_dir, scratch_folder(spark, "valuations"), SERVED
    )


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each saved bundle's stored model comparison, best first, and its valuation of an example car."""
    return publish_report(spark, data_dir, scratch_folder(spark, "report"))
