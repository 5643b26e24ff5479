"""Monthly backtest that replays the update feed to measure the benefit of retraining the linear model."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.domain import CAR_FIELDS
from forecourt.functions.buckets import utc_period
from forecourt.functions.folds import fold_from_id
from forecourt.functions.literals import create_small_dataframe
from forecourt.functions.metrics import METRICS, error_metrics
from forecourt.models.ridge import Ridge
from forecourt.models.training import Settings, fit_bundle
from forecourt.operators.cleaning import clean, training_rows
from forecourt.operators.design import build_design
from forecourt.operators.versions import as_of, history
from forecourt.runtime import checkpointed, concurrently, scratch_folder
from forecourt.sources.tables import write_table

FROZEN, RETRAINED = "frozen", "retrained"

_RESULT_SCHEMA = f"month_start date, policy string, n_train bigint, n bigint, {', '.join(f'{name} double' for name in METRICS)}"


def backtest(
    stock: DataFrame, updates: DataFrame, settings: Settings = Ridge()
) -> DataFrame:
    """Compute error metrics on each month's new adverts under two retraining policies.

    The ``frozen`` model is fitted once on the stock. The ``retrained`` model is refitted on the stock
    merged with all updates before the month. Metrics are null if there is too little training data.
    The feed is merged into the stock once, and each month reads a snapshot of the stored version history.
    """
    spark = stock.sparkSession
    stock = stock.select("advert_id", *CAR_FIELDS, "price")
    updates = updates.withColumn("month_start", utc_period("updated_at", "month"))
    first_seen = updates.groupBy("advert_id").agg(
        F.min("month_start").alias("month_start")
    )
    first_seen = checkpointed(first_seen.join(stock, "advert_id", "anti"))
    deduplicated = training_rows(
        clean(updates), "update_id", "advert_id", "month_start"
    ).dropDuplicates(["update_id"])
    test_rows = checkpointed(
        deduplicated.join(first_seen, ["advert_id", "month_start"], "semi")
    )
    versions = write_table(
        history(stock, updates, "month_start"),
        scratch_folder(spark, "backtest"),
        "versions",
    )

    def evaluate(policy: str, train_df: DataFrame, test_df: DataFrame) -> list[dict]:
        design = build_design(
            training_rows(clean(train_df), "advert_id"), [fold_from_id("advert_id")]
        )
        predictions = test_df.withColumn("valuation", F.lit(None).cast("double"))
        if design.encoder.can_train():
            predictions = fit_bundle(design, settings).value(test_df)
        by_month = predictions.groupBy(
            F.col("month_start").cast("string").alias("month_start")
        )
        errors = by_month.agg(
            F.count("*").alias("n"), *error_metrics("price", "valuation")[1:]
        )
        metadata = {"policy": policy, "n_train": design.encoder.training_rows()}
        return [row.asDict() | metadata for row in errors.collect()]

    def evaluate_retrained(month: date) -> list[dict]:
        return evaluate(
            RETRAINED,
            as_of(versions, F.lit(month)),
            test_rows.filter(F.col("month_start") == month),
        )

    monthly_jobs = [
        partial(evaluate_retrained, month)
        for (month,) in test_rows.select("month_start").distinct().collect()
    ]
    results = concurrently(
        spark, partial(evaluate, FROZEN, stock, test_rows), *monthly_jobs
    )
    return create_small_dataframe(
        spark, [row for rows in results for row in rows], _RESULT_SCHEMA
    )
