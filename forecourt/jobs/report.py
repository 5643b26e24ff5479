"""Report on saved models using their stored metrics, without retraining or re-evaluating them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.literals import create_small_dataframe
from forecourt.models.bundle import Bundle, predict_with_bundles
from forecourt.operators.cleaning import with_age
from forecourt.sources.bundles import find_bundles
from forecourt.sources.tables import write_table

EXAMPLE_CAR = {
    "mark": "velmora",
    "model": "tovrina",
    "fuel": "Diesel",
    "province": "Wierzbomorskie",
    "year": 2015,
    "mileage": 140_000,
    "vol_engine": 1_600,
}

_CAR_SCHEMA = "mark string, model string, fuel string, province string, year bigint, mileage bigint, vol_engine bigint"
_SCORES_SCHEMA = "mae double, mape double, r2 double"
_REPORT_SCHEMA = f"bundle string, place int, model_name string, {_SCORES_SCHEMA}, example_price double"


def publish_report(
    spark: SparkSession,
    model_folder: str,
    output: str,
    bundles: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``report`` with each bundle's stored model scores, ranked by MAE, and its price for an example car.

    Missing bundles are skipped. If none are found, the report is empty.
    """
    loaded = find_bundles(spark, model_folder, bundles)
    return write_table(
        (
            _build_report(spark, loaded)
            if loaded
            else create_small_dataframe(spark, [], _REPORT_SCHEMA)
        ),
        output,
        "report",
    )


def _build_report(spark: SparkSession, bundles: list[Bundle]) -> DataFrame:
    predictions = predict_with_bundles(
        with_age(create_small_dataframe(spark, [EXAMPLE_CAR], _CAR_SCHEMA)), bundles
    )
    predictions = predictions.select(
        F.explode("valuations").alias("bundle", "valuation")
    )
    cv_scores = [
        {"bundle": bundle.name, "scores": bundle.metadata.get("cv_all")}
        for bundle in bundles
    ]
    comparisons = (
        create_small_dataframe(
            spark,
            cv_scores,
            f"bundle string, scores map<string, struct<{_SCORES_SCHEMA}>>",
        )
        .select("bundle", F.explode_outer("scores").alias("model_name", "score"))
        .select("bundle", "model_name", "score.*")
    )
    has_model = F.col("model_name").isNotNull()
    metrics = {
        name: F.when(has_model, F.zeroifnull(name)) for name in ("mae", "mape", "r2")
    }
    rank = F.row_number().over(
        Window.partitionBy("bundle").orderBy("mae", "model_name")
    )
    return (
        comparisons.withColumns(metrics)
        .join(predictions, "bundle")
        .select(
            "bundle",
            rank.alias("place"),
            "model_name",
            *metrics,
            F.round("valuation").alias("example_price"),
        )
    )
