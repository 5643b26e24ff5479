"""Training data preparation from stored adverts, with audits of the dropped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import CATEGORICAL
from forecourt.jobs.merge import merge_updates
from forecourt.operators import cleaning
from forecourt.operators.sampling import assign_equal_folds
from forecourt.plans import inputs
from forecourt.runtime import scratch_folder, spread
from forecourt.sources import exports
from forecourt.sources.tables import ADVERT_COLUMNS, read_table


def derive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle age relative to the fixed base year for every advert, including outliers."""
    return cleaning.with_age(inputs.read_adverts(spark, data_dir)).select(
        "advert_id", "year", "age"
    )


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverts that pass all four outlier rules, with the columns those rules check."""
    adverts = cleaning.with_age(inputs.read_adverts(spark, data_dir))
    return cleaning.drop_outliers(adverts).select("advert_id", *cleaning.OUTLIER_RULES)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverts that pass the outlier rules, with all columns plus age."""
    return inputs.read_clean_adverts(spark, data_dir)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven features and the price of every clean advert."""
    return cleaning.select_features(
        inputs.read_clean_adverts(spark, data_dir), "advert_id"
    )


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data: each clean advert's features, price and ln(1 + price)."""
    return inputs.read_training_adverts(spark, data_dir)


def outlier_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adverts each outlier rule removes per make, to detect rules biased against a make."""
    return cleaning.audit_outlier_rules(inputs.read_adverts(spark, data_dir), by="mark")


def csv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, implausible and clean records per CSV export, so every record is accounted for."""
    lines = read_table(spark, data_dir, "advert_lines")
    outcome = F.col("outcome")
    has_null_category = F.concat(*CATEGORICAL).isNull()
    counts = (
        exports.parse_records(spread(lines, "line_id"))
        .withColumn("outcome", exports.outcome())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(outcome == exports.MALFORMED).alias("n_malformed"),
            F.count_if(outcome == exports.IMPLAUSIBLE).alias("n_implausible"),
            F.count_if(outcome == exports.CLEAN).alias("n_clean"),
            F.count_if((outcome == exports.CLEAN) & has_null_category).alias(
                "n_null_category"
            ),
        )
    )
    return (
        lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean adverts to five shuffled, reproducible folds whose sizes differ by at most one."""
    return assign_equal_folds(
        inputs.read_clean_adverts(spark, data_dir).select("advert_id")
    )


def merge_advert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the snapshot and return each advert's current version from the merged table."""
    output = scratch_folder(spark, "current-adverts")
    merged = merge_updates(
        inputs.read_adverts(spark, data_dir),
        inputs.read_updates(spark, data_dir),
        output,
    )
    return merged.select("advert_id", *ADVERT_COLUMNS, "update_id", "is_clean")
