"""Categorical encoding analyses. Folds are assigned as ``advert_id`` modulo 5 so results can be audited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import FEATURES, ONE_HOT
from forecourt.functions.folds import fold_from_id
from forecourt.functions.literals import typed_literal, create_small_dataframe
from forecourt.jobs.refresh_encodings import refresh_encodings
from forecourt.operators.design import build_sparse_matrix, explode_splits
from forecourt.operators.one_hot import fit_vocabulary
from forecourt.operators.target_encoding import cross_fit, fit_encodings
from forecourt.plans import inputs
from forecourt.runtime import scratch_folder


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a target encoding for each make and model: its mean log price, shrunk toward the global mean."""
    return fit_encodings(inputs.read_training_adverts(spark, data_dir)).table.select(
        "feature", "category", "n", "encoding"
    )


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply make and model encodings fitted on the adverts to each update. Unseen categories get the global mean."""
    encoded_df = fit_encodings(inputs.read_training_adverts(spark, data_dir)).apply(
        inputs.read_distinct_updates(spark, data_dir)
    )
    return encoded_df.select(
        "update_id", "mark_enc", "model_enc", "mark_seen", "model_seen"
    )


def target_encoding_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each clean advert's make and model out of fold to prevent target leakage."""
    adverts_df = _read_adverts_with_folds(spark, data_dir)
    return (
        cross_fit(adverts_df)
        .apply(adverts_df)
        .select("advert_id", F.col("inner_fold").alias("fold"), "mark_enc", "model_enc")
    )


def encoding_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of full-data and out-of-fold encodings by category size.

    The difference measures target leakage, which is largest for rare categories.
    """
    n = F.col("n")
    size_class = (
        F.when(n == 1, "1").when(n < 10, "2-9").when(n < 100, "10-99").otherwise("100+")
    )
    return (
        cross_fit(_read_adverts_with_folds(spark, data_dir))
        .squared_errors()
        .groupBy("feature", size_class.alias("size_class"))
        .agg(
            F.count("*").alias("n_categories"),
            F.sum(n).alias("n_adverts"),
            F.round(F.sqrt(F.sum("full") / F.sum(n)), 6).alias("rmse_full"),
            F.round(F.sqrt(F.sum("out_of_fold") / F.sum(n)), 6).alias("rmse_oof"),
        )
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each update's fuel and province with the adverts' vocabulary. Unseen categories are all zeros."""
    vocabulary = fit_vocabulary(inputs.read_clean_adverts(spark, data_dir))
    one_hot_cols = [vocabulary.bits(field).alias(f"{field}_bits") for field in ONE_HOT]
    return vocabulary.with_positions(
        inputs.read_distinct_updates(spark, data_dir)
    ).select("update_id", *one_hot_cols)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix's non-zero entries: out-of-fold encodings, one-hot indicators and numeric features."""
    return build_sparse_matrix(
        inputs.read_training_adverts(spark, data_dir),
        fold_from_id("advert_id"),
        "advert_id",
    )


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, name and clean advert count for each column of the design matrix."""
    vocabulary = fit_vocabulary(inputs.read_clean_adverts(spark, data_dir))
    offsets = {field: vocabulary.span(field).start for field in FEATURES}
    one_hot_df = vocabulary.table.select(
        typed_literal(offsets, "map<string, int>")[F.col("field")] + F.col("position"),
        F.concat_ws("_", "field", F.coalesce("category", F.lit("nan"))),
        "n",
    )
    scalar_fields = [field for field in FEATURES if field not in ONE_HOT]
    scalar_features = [
        {"feature_no": offsets[field], "feature": field, "n": vocabulary.n_rows}
        for field in scalar_fields
    ]
    return create_small_dataframe(
        spark, scalar_features, "feature_no int, feature string, n bigint"
    ).union(one_hot_df)


def refresh_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored target encodings from the update feed and return the new and previous values."""
    output_dir = scratch_folder(spark, "encodings")
    refreshed_df = refresh_encodings(
        inputs.read_adverts(spark, data_dir),
        inputs.read_updates(spark, data_dir),
        output_dir,
    )
    return refreshed_df.select(
        "feature", "category", "n", "encoding", "previous_encoding"
    )


def _read_adverts_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_splits(
        inputs.read_training_adverts(spark, data_dir), [fold_from_id("advert_id")]
    )
