"""Streaming metrics for the service and its models. Rows are aggregated by event time, however late they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.domain import CANDIDATE, FEATURES, SERVED
from forecourt.functions.buckets import utc_period
from forecourt.functions.metrics import error_metrics
from forecourt.models.bundle import predict_with_bundles
from forecourt.operators import forms
from forecourt.operators.cleaning import clean
from forecourt.operators.requests import check_requests, is_valid
from forecourt.sources.bundles import load_bundle, load_bundles
from forecourt.streaming.feed import Feed, deduplicate_stream
from forecourt.streaming.live_table import LiveTable


def hourly_traffic_table(output: str) -> LiveTable:
    """Return the output table of :func:`monitor_requests`."""
    return LiveTable(f"{output}/hourly_traffic", ("hour_start",))


def monitor_requests(
    feed: Feed, model_folder: str, output: str, bundle: str | None = None
) -> StreamingQuery:
    """Track requests, rejections, cars unknown to the model and the mean valuation per UTC hour."""
    model = load_bundle(feed.spark, model_folder, bundle).pinned()
    hourly_df = (
        model.value(
            check_requests(
                deduplicate_stream(feed.rows("valuation_requests"), "request_id")
            )
        )
        .groupBy(F.window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~is_valid()).alias("n_rejected"),
            F.count_if(is_valid() & ~F.col("known_car")).alias("n_unseen"),
            F.avg(F.when(is_valid(), F.col("valuation"))).alias("mean_valuation"),
        )
    )
    return _start_upsert_stream(feed, hourly_df, hourly_traffic_table(output), output)


def fallback_windows_table(output: str) -> LiveTable:
    """Return the output table of :func:`monitor_fallbacks`."""
    return LiveTable(f"{output}/fallback_windows", ("window_start",))


def monitor_fallbacks(feed: Feed, output: str) -> StreamingQuery:
    """Track how often form submissions fall back to the offline estimate, in 24-hour windows sliding by 6 hours."""
    routes = (forms.MODEL, forms.OFFLINE, forms.REJECTED)
    windowed_df = (
        forms.route(feed.rows("form_submissions"))
        .groupBy(
            F.window("submitted_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            )
        )
        .agg(
            *(
                F.count_if(F.col("source") == route).alias(f"n_{route}")
                for route in routes
            )
        )
        .withColumn(
            "offline_share",
            F.try_divide("n_offline", F.col("n_model") + F.col("n_offline")),
        )
    )
    return _start_upsert_stream(
        feed, windowed_df, fallback_windows_table(output), output
    )


def weekly_errors_table(output: str) -> LiveTable:
    """Return the output table of :func:`monitor_errors`."""
    return LiveTable(f"{output}/weekly_errors", ("bundle", "week_start"))


def monitor_errors(
    feed: Feed,
    model_folder: str,
    output: str,
    bundles: Sequence[str] = (SERVED, CANDIDATE),
) -> StreamingQuery:
    """Track each bundle's prediction errors on incoming adverts, aggregated over each full UTC week."""
    models = [
        bundle.pinned() for bundle in load_bundles(feed.spark, model_folder, bundles)
    ]
    adverts_df = clean(feed.rows("advert_updates")).select(
        "update_id", "updated_at", *FEATURES, "price"
    )
    weekly_df = (
        predict_with_bundles(deduplicate_stream(adverts_df, "update_id"), models)
        .select(
            "updated_at", "price", F.explode("valuations").alias("bundle", "valuation")
        )
        .groupBy("bundle", utc_period("updated_at", "week").alias("week_start"))
        .agg(*error_metrics("price", "valuation"))
    )
    return _start_upsert_stream(feed, weekly_df, weekly_errors_table(output), output)


def _start_upsert_stream(
    feed: Feed, metrics_df: DataFrame, table: LiveTable, output: str
) -> StreamingQuery:
    return feed.start(
        metrics_df.writeStream.outputMode("update").foreachBatch(table.upsert), output
    )
