"""Exploratory market analysis of the adverts, before any model is fitted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import NUMERIC
from forecourt.functions.literals import typed_literal
from forecourt.functions.metrics import correlation, has_multiple_values
from forecourt.functions.reshape import unpivot_columns
from forecourt.jobs.explore import depreciation_points, explore
from forecourt.operators.profiling import histograms, preview, price_measures, profile
from forecourt.operators.ranking import quantile, rank_values, with_mean_ranks
from forecourt.plans import inputs
from forecourt.runtime import scratch_folder

# HLL sketches with 2^14 registers have a 0.8% standard error; quantiles have a 0.1% rank error.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all adverts, clean adverts, and the distinct makes and models among the clean ones."""
    return profile(inputs.read_adverts(spark, data_dir))


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five clean adverts."""
    return preview(inputs.read_clean_adverts(spark, data_dir))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 4000 clean adverts for plotting price against age and mileage."""
    return depreciation_points(inputs.read_clean_adverts(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean adverts in 60 equal-width bins of price."""
    return histograms(
        inputs.read_clean_adverts(spark, data_dir), {"price": F.col("price")}
    ).drop("measure")


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean adverts in 60 equal-width bins of ln(1 + price)."""
    return histograms(
        inputs.read_clean_adverts(spark, data_dir), {"log_price": F.log1p("price")}
    ).drop("measure")


def explore_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the price and log-price histograms it writes."""
    return explore(
        inputs.read_adverts(spark, data_dir), scratch_folder(spark, "exploration")
    )


def price_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution statistics for price and log price, which motivate training on log price."""
    prices = rank_values(inputs.read_clean_adverts(spark, data_dir), [], "price")
    values = prices.select("*", unpivot_columns(price_measures(), "measure", "x"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("copies")) / F.sum("copies")

    means = dict(values.groupBy("measure").agg(weighted_mean(F.col("x"))).collect())
    deviation = (
        F.col("x") - typed_literal(means, "map<string, double>")[F.col("measure")]
    )
    m2, m3, m4 = (
        F.when(has_multiple_values("x"), weighted_mean(deviation**power))
        for power in (2, 3, 4)
    )
    return values.groupBy("measure").agg(
        F.sum("copies").alias("n"),
        weighted_mean(F.col("x")).alias("mean_value"),
        quantile("x", 0.5).alias("median_value"),
        F.sqrt(F.zeroifnull(m2)).alias("std_dev"),
        (m3 / m2**1.5).alias("skew"),
        (m4 / m2**2 - 3).alias("excess_kurtosis"),
    )


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with each numeric feature. A gap between Pearson and Spearman indicates nonlinearity."""
    ranked = with_mean_ranks(
        inputs.read_training_adverts(spark, data_dir, busy=True), [*NUMERIC, "price"]
    )
    coefficients = [
        F.struct(
            correlation(field, "price").alias("pearson_price"),
            correlation(field, "log_price").alias("pearson_log_price"),
            correlation(f"{field}_rank", "price_rank").alias("spearman"),
        ).alias(field)
        for field in NUMERIC
    ]
    summary = ranked.agg(F.count("*").alias("n"), *coefficients)
    return summary.unpivot("n", list(NUMERIC), "feature", "of_feature").select(
        "feature", "n", "of_feature.*"
    )


def approx_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of makes, models and cities, per province and overall, in a single pass."""
    distinct_cols = {"n_marks": "mark", "n_models": "model", "n_cities": "city"}
    # Hash the inputs because HLL sketches ignore empty strings, which are valid values here.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(field).isNotNull(), F.xxhash64(field)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, field in distinct_cols.items()
    ]
    provinces = (
        inputs.read_clean_adverts(spark, data_dir)
        .groupBy("province")
        .agg(F.count("*").alias("n"), *sketches)
    )
    estimates = provinces.rollup("province").agg(
        (F.grouping("province") == 1).alias("is_total"),
        F.sum("n").alias("n"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    )
    return estimates.select("is_total", "province", "n", *distinct_cols)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of asking price for each make and model."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    prices = F.percentile_approx("price", list(quantiles.values()), QUANTILE_ACCURACY)
    grouped = inputs.read_clean_adverts(spark, data_dir).groupBy("mark", "model")
    return grouped.agg(
        F.count("*").alias("n"),
        *(prices[index].alias(name) for index, name in enumerate(quantiles)),
    )
