"""Model deployment and batch scoring of requests, form submissions and adverts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.answers import answer_requests, answer_submissions
from forecourt.operators.cleaning import clean
from forecourt.operators.requests import check_requests
from forecourt.sources.bundles import ModelNotLoaded, load_bundle, save_bundle
from forecourt.sources.tables import write_table


def deploy_bundle(
    spark: SparkSession, model_folder: str, output: str, bundle: str | None = None
) -> str:
    """Publish a saved bundle to the folder that a service loads its model from."""
    return save_bundle(load_bundle(spark, model_folder, bundle), output)


def answer_all_requests(
    requests: DataFrame, model_folder: str, output: str, bundle: str | None = None
) -> DataFrame:
    """Write ``answers`` with one row per request id: status 200 and a price, or 422 and all validation errors."""
    model = load_bundle(requests.sparkSession, model_folder, bundle)
    responses = answer_requests(
        check_requests(requests).dropDuplicates(["request_id"]), model
    )
    return write_table(
        responses.select("request_id", "status", "predicted_price_pln", "errors"),
        output,
        "answers",
    )


def value_all_submissions(
    submissions: DataFrame, model_folder: str, output: str, bundle: str | None = None
) -> DataFrame:
    """Score submissions and write ``form_valuations``, falling back to the offline estimate if the model is missing."""
    try:
        model = load_bundle(submissions.sparkSession, model_folder, bundle)
    except ModelNotLoaded:
        model = None
    return write_table(
        answer_submissions(submissions, model), output, "form_valuations"
    )


def revalue_stock(
    adverts: DataFrame, model_folder: str, output: str, bundle: str | None = None
) -> DataFrame:
    """Write ``valuations`` with the asking price and predicted price of each clean advert."""
    predictions = load_bundle(adverts.sparkSession, model_folder, bundle).value(
        clean(adverts)
    )
    valuations = predictions.select(
        "advert_id",
        "price",
        F.round("valuation", 2).alias("valuation"),
        F.try_divide("price", "valuation").alias("price_ratio"),
        "known_car",
    )
    return write_table(valuations, output, "valuations")
