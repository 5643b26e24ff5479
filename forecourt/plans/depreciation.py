"""Analyses of depreciation by age and mileage, and of make and model price premiums."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.buckets import band
from forecourt.functions.reshape import unpivot_columns
from forecourt.models.premiums import fit_premiums
from forecourt.operators.ranking import quantile, rank_values
from forecourt.plans import inputs

MILEAGE_UNIT = 10_000


def depreciation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's exact price quartiles and share of value retained, by age band and by mileage band."""
    axes = unpivot_columns(
        {axis: band(axis) for axis in ("age", "mileage")}, "axis", "band"
    )
    group_cols = ["mark", "axis", "band"]
    ranked_df = rank_values(
        inputs.read_clean_adverts(spark, data_dir).select("mark", "price", axes),
        group_cols,
        "price",
    )
    curves_df = ranked_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("n"),
        *(
            quantile("price", percent / 100).alias(f"p{percent}")
            for percent in (25, 50, 75)
        ),
    )
    baseline_median = F.first("p50").over(
        Window.partitionBy("mark", "axis").orderBy("band")
    )
    return curves_df.withColumn("retained", F.col("p50") / baseline_median)


def per_model_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each make and model's price when new and the share retained per year and per 10000 km.

    Fits a separate ridge regression per make and model. With two predictors it has a closed-form solution
    in the group's variances and covariances, so one aggregation fits every group, however large.
    """
    age = F.col("age")
    mileage = F.col("mileage") / MILEAGE_UNIT
    target = F.col("log_price")
    n = F.count("*")
    gram_age = n * F.var_pop(age) + 1
    gram_mileage = n * F.var_pop(mileage) + 1
    gram_cross = n * F.covar_pop(age, mileage)
    age_target = n * F.covar_pop(age, target)
    mileage_target = n * F.covar_pop(mileage, target)
    determinant = gram_age * gram_mileage - gram_cross * gram_cross
    age_coef = (age_target * gram_mileage - mileage_target * gram_cross) / determinant
    mileage_coef = (mileage_target * gram_age - age_target * gram_cross) / determinant
    return (
        inputs.read_training_adverts(spark, data_dir)
        .groupBy("mark", "model")
        .agg(
            n.alias("n"),
            F.expm1(
                F.avg(target) - age_coef * F.avg(age) - mileage_coef * F.avg(mileage)
            ).alias("new_price"),
            F.exp(age_coef).alias("yearly_factor"),
            F.exp(mileage_coef).alias("mileage_factor"),
        )
    )


def make_model_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price multiplier for each make, model, age and mileage band, controlling for the others."""
    effects_df = fit_premiums(inputs.read_training_adverts(spark, data_dir))
    return effects_df.select(
        "field", "field_value", "n", F.exp("effect").alias("price_factor")
    )
