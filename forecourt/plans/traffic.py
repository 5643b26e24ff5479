"""Valuation request monitoring: rejections, unseen categories, feature drift and most requested cars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.domain import FEATURES, SERVED
from forecourt.functions.buckets import band_label, utc_day, utc_period
from forecourt.functions.folds import random_bucket
from forecourt.functions.literals import typed_literal
from forecourt.functions.reshape import unpivot_columns
from forecourt.operators.requests import is_valid
from forecourt.plans import inputs
from forecourt.runtime import checkpointed, concurrently
from forecourt.sources.bundles import load_bundle

# The threshold lies between 0.5% of traffic (make/model pairs must be reported) and 0.4% (below which they must not).
# A sketch of this size has an error under 0.04% of traffic, regardless of arrival order.
FREQUENT_SHARE = 0.0045
SKETCH_ITEMS = 10_000
MAX_HEAVY_HITTERS = 250

# Shard cars across this many sketches so that no single task merges all partial sketches.
NUM_SKETCHES = 32


def request_rejections_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by UTC day, field and reason."""
    # Append a null entry to every request to count the daily total in the same pass.
    failures = F.when(is_valid(), F.array()).otherwise(F.split("errors", "; "))
    entries = F.array_append(failures, F.lit(None).cast("string"))
    counts = (
        inputs.read_checked_requests(spark, data_dir)
        .select(
            utc_day("received_at").alias("request_day"),
            F.explode(entries).alias("entry"),
        )
        .groupBy("request_day", "entry")
        .agg(F.count("*").alias("n_failing"))
        .withColumn(
            "n_requests", F.max("n_failing").over(Window.partitionBy("request_day"))
        )
    )
    return counts.filter(F.col("entry").isNotNull()).select(
        "request_day",
        F.substring_index("entry", ":", 1).alias("field"),
        F.substring_index("entry", ":", -1).alias("reason"),
        "n_failing",
        "n_requests",
        (F.col("n_failing") / F.col("n_requests")).alias("failing_share"),
    )


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested makes, models and provinces that the served model did not see in training."""
    bundle = load_bundle(spark, data_dir, SERVED)
    unseen_values = {
        field: F.when(~F.col(f"{field}_seen"), F.col(field))
        for field in ("mark", "model", "province")
    }
    categories = unpivot_columns(unseen_values, "field", "category")
    return (
        bundle.with_categories(inputs.read_valid_requests(spark, data_dir))
        .select("received_at", categories)
        .filter(F.col("category").isNotNull())
        .groupBy("field", "category")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance between requested and advertised cars per month and feature.

    The distance is one minus the overlap of the two distributions, so only buckets with requests are joined.
    """
    requests = inputs.read_valid_requests(spark, data_dir).withColumn(
        "month_start", utc_period("received_at", "month")
    )
    advert_counts, request_counts = concurrently(
        spark,
        lambda: _bucket_counts(inputs.read_clean_adverts(spark, data_dir)),
        lambda: _bucket_counts(requests, "month_start"),
    )
    # Every car is in exactly one bucket of each feature, so any feature gives the totals.
    is_age_feature = F.col("feature") == "age"
    n_adverts = advert_counts.filter(is_age_feature).agg(F.sum("count")).first()[0]
    monthly_totals = (
        request_counts.filter(is_age_feature)
        .groupBy(F.col("month_start").cast("string"))
        .agg(F.sum("count"))
        .collect()
    )
    n_requests = typed_literal(dict(monthly_totals), "map<string, bigint>")[
        F.col("month_start").cast("string")
    ]

    advert_share = F.zeroifnull("n_adverts") / F.lit(n_adverts)
    overlap = F.when(
        advert_share.isNotNull(),
        F.least(F.col("count") / F.col("n_requests"), advert_share),
    )
    return (
        request_counts.withColumn("n_requests", n_requests)
        .join(
            advert_counts.withColumnRenamed("count", "n_adverts"),
            ["feature", "bucket"],
            "left",
        )
        .groupBy("month_start", "feature", "n_requests")
        .agg(F.abs(1 - F.sum(overlap)).alias("distance"))
    )


def _bucket_counts(cars: DataFrame, *group_cols: str) -> DataFrame:
    buckets = unpivot_columns(
        {field: band_label(field) for field in FEATURES}, "feature", "bucket"
    )
    return checkpointed(
        cars.select(*group_cols, buckets)
        .groupBy(*group_cols, "feature", "bucket")
        .count()
    )


def approx_top_requested_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find make/model pairs with about 0.5% of valid requests or more, using fixed-size top-k sketches."""
    sketches = (
        inputs.read_valid_requests(spark, data_dir)
        .select(F.to_json(F.array("mark", "model")).alias("car"))
        .groupBy(random_bucket("car", "sketch", NUM_SKETCHES))
        .agg(
            F.expr(f"approx_top_k(car, {MAX_HEAVY_HITTERS}, {SKETCH_ITEMS})").alias(
                "leaders"
            ),
            F.count("*").alias("n"),
        )
    )
    car = F.from_json("item", "array<string>")
    return (
        sketches.agg(
            F.flatten(F.collect_list("leaders")).alias("leaders"),
            F.sum("n").alias("n_total"),
        )
        .select(F.inline("leaders"), "n_total")
        .filter(F.col("count") >= FREQUENT_SHARE * F.col("n_total"))
        .select(
            car[0].alias("mark"),
            car[1].alias("model"),
            F.col("count").alias("n_requests"),
            "n_total",
        )
    )
