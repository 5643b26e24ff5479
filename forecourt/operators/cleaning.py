"""Clean raw adverts and prepare them for model training."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import BASE_YEAR, BOUNDS, FEATURES
from forecourt.functions.reshape import unpivot_columns

OUTLIER_RULES = ("price", "mileage", "vol_engine", "age")

# Default names that pandas and Spark assign to columns with a blank header.
_INDEX_COLUMN = re.compile(r"Unnamed.*|_c\d+", re.DOTALL)


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop the unnamed index columns left by CSV exports."""
    return df.drop(*filter(_INDEX_COLUMN.fullmatch, df.columns))


def with_age(df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Add ``age``, computed as ``base_year`` minus ``year``."""
    return df.withColumn("age", F.try_subtract(F.lit(base_year), F.col("year")))


def _within_bounds(fields: Iterable[str]) -> Column:
    return reduce(
        operator.and_, (F.col(field).between(*BOUNDS[field]) for field in fields)
    )


def drop_outliers(df: DataFrame) -> DataFrame:
    """Drop rows whose price, mileage, engine volume or age is out of bounds, null or NaN."""
    return df.where(_within_bounds(OUTLIER_RULES))


def is_plausible() -> Column:
    """Return the outlier rules as a predicate on stored columns, allowing Parquet predicate pushdown.

    Evaluates to null, which filters treat as false, if a value is missing and no other rule fails.
    """
    return _within_bounds(("price", "mileage", "vol_engine", "year"))


def clean(adverts_df: DataFrame) -> DataFrame:
    """Filter out outliers and add ``age``. String columns are unchanged and no values are imputed."""
    return with_age(adverts_df.where(is_plausible()))


def check_columns(df: DataFrame, required_cols: list[str]) -> None:
    """Raise a ``KeyError`` listing any ``required_cols`` missing from ``df``."""
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise KeyError(f"the table lacks these columns: {', '.join(missing_cols)}")


def select_required_columns(df: DataFrame, required_cols: list[str]) -> DataFrame:
    """Select ``required_cols``, raising a ``KeyError`` if any are missing."""
    check_columns(df, required_cols)
    return df.select(*required_cols)


def select_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, the seven features and ``price``."""
    return select_required_columns(df, [*keep_cols, *FEATURES, "price"])


def with_log_price(df: DataFrame) -> DataFrame:
    """Add the training target, ln(1 + price), which makes the skewed price distribution roughly symmetric."""
    return df.withColumn("log_price", F.log1p("price"))


def training_rows(clean_adverts_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select the features and price from cleaned adverts and add the training target."""
    return with_log_price(select_features(clean_adverts_df, *keep_cols))


def audit_outlier_rules(adverts_df: DataFrame, by: str) -> DataFrame:
    """For each group and rule, count failures by type and the adverts that fail only that rule."""
    values = {
        rule: F.nanvl(F.col(rule), F.lit(None))
        for rule in OUTLIER_RULES
        if rule != "age"
    }
    values["age"] = BASE_YEAR - F.col("year").cast("double")
    failure_flags = {
        rule: ~value.between(*BOUNDS[rule]).eqNullSafe(True)
        for rule, value in values.items()
    }
    n_failed = sum(flag.cast("int") for flag in failure_flags.values())
    rule_counts = [
        F.struct(
            F.count_if(value.isNull()).alias("n_missing"),
            F.count_if(value < BOUNDS[rule][0]).alias("n_below"),
            F.count_if(value > BOUNDS[rule][1]).alias("n_above"),
            F.count_if(failure_flags[rule] & (F.col("n_failed") == 1)).alias("n_only"),
        ).alias(rule)
        for rule, value in values.items()
    ]
    return (
        adverts_df.withColumn("n_failed", n_failed)
        .groupBy(by)
        .agg(F.count("*").alias("n_adverts"), *rule_counts)
        .select(
            by,
            "n_adverts",
            unpivot_columns(
                {rule: F.col(rule) for rule in values}, "rule_name", "tally"
            ),
        )
        .select(by, "rule_name", "n_adverts", "tally.*")
    )
