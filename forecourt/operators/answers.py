"""Build responses to valuation requests and form submissions, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.heuristic import offline_estimate
from forecourt.models.bundle import Bundle
from forecourt.operators import forms
from forecourt.operators.cleaning import with_age
from forecourt.operators.requests import is_valid

PRICED, REFUSED = 200, 422


def answer_requests(validated_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``status`` to validated requests, and ``predicted_price_pln`` to those that passed validation."""
    return bundle.value(validated_df, only=is_valid()).withColumns(
        {
            "status": F.when(is_valid(), PRICED).otherwise(REFUSED),
            "predicted_price_pln": F.round("valuation", 2),
        }
    )


def answer_submissions(submissions_df: DataFrame, bundle: Bundle | None) -> DataFrame:
    """Return the ``source``, ``errors`` and ``price`` (null if rejected) for each form submission.

    Without a bundle, the service is treated as unavailable and valid submissions fall back to the offline estimate.
    """
    routed_df = forms.route(submissions_df, model_loaded=bundle is not None)
    price = F.when(F.col("source") == forms.OFFLINE, offline_estimate())
    if bundle is not None:
        routed_df = bundle.value(
            with_age(routed_df), only=F.col("source") == forms.MODEL
        )
        price = price.otherwise(F.round("valuation", 2))
    return routed_df.select("submission_id", "source", price.alias("price"), "errors")
