"""Readers for the input tables used by the analyses.

With ``busy=True``, small tables are repartitioned across all cores for compute-heavy analyses.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.cleaning import clean, training_rows
from forecourt.operators.requests import check_requests, is_valid
from forecourt.runtime import checkpointed, leaves_cores_idle, over_all_cores, spread
from forecourt.sources.tables import read_table


def read_adverts(spark: SparkSession, data_dir: str, busy: bool = False) -> DataFrame:
    """Read the raw adverts table."""
    adverts_df = read_table(spark, data_dir, "adverts")
    return spread(adverts_df, "advert_id") if busy else adverts_df


def read_clean_adverts(
    spark: SparkSession, data_dir: str, busy: bool = False
) -> DataFrame:
    """Read the adverts that pass the cleaning rules and add ``age``."""
    return clean(read_adverts(spark, data_dir, busy))


def read_training_adverts(
    spark: SparkSession, data_dir: str, busy: bool = False
) -> DataFrame:
    """Read the ID, features, price and log price of the clean adverts.

    Training makes several passes, so with ``busy=True`` a small table is repartitioned once and checkpointed.
    """
    training_df = training_rows(read_clean_adverts(spark, data_dir), "advert_id")
    return (
        checkpointed(over_all_cores(training_df, "advert_id"))
        if busy and leaves_cores_idle(training_df)
        else training_df
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and updated adverts, including redelivered duplicates."""
    return read_table(spark, data_dir, "advert_updates")


def read_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the updates, deduplicated by ``update_id`` but not cleaned."""
    return read_updates(spark, data_dir).dropDuplicates(["update_id"])


def read_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the updates that pass the cleaning rules, add ``age`` and deduplicate by ``update_id``."""
    updates_df = read_updates(spark, data_dir)
    deduplicated_df = clean(updates_df).dropDuplicates(["update_id"])
    return (
        over_all_cores(deduplicated_df, "update_id")
        if leaves_cores_idle(updates_df)
        else deduplicated_df
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valuation service requests, including redelivered duplicates."""
    return spread(read_table(spark, data_dir, "valuation_requests"))


def read_checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated requests with their validation errors. Parsing first reduces the shuffle size."""
    return check_requests(read_requests(spark, data_dir)).dropDuplicates(["request_id"])


def read_valid_requests(
    spark: SparkSession, data_dir: str, busy: bool = False
) -> DataFrame:
    """Read valid requests with their parsed car fields, deduplicated by ``request_id``."""
    valid_df = (
        check_requests(read_requests(spark, data_dir))
        .filter(is_valid())
        .dropDuplicates(["request_id"])
    )
    should_repartition = busy and leaves_cores_idle(
        read_table(spark, data_dir, "valuation_requests")
    )
    return over_all_cores(valid_df, "request_id") if should_repartition else valid_df


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw valuation form submissions."""
    return spread(read_table(spark, data_dir, "form_submissions"), "submission_id")
