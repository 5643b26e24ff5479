"""Normalize, validate and route valuation form submissions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import BOUNDS, CAR_FIELDS, FUELS, MAX_LENGTH, RAW_NUMERIC_FIELDS
from forecourt.functions.reshape import projection_barrier
from forecourt.functions.text import parse_decimal, strip_whitespace
from forecourt.operators.requests import is_valid, service_validation_errors

MODEL = "model"
OFFLINE = "offline"
REJECTED = "rejected"

# User-facing validation messages.
NO_MARK = "Make is required."
LONG_MARK = "Make is too long (max 40 characters)."
NO_MODEL = "Model is required."
LONG_MODEL = "Model is too long (max 60 characters)."
NO_FUEL = "Pick a fuel type."
NO_PROVINCE = "Pick a province."
BAD_YEAR = "Year must be a whole number between 1984 and 2024."
BAD_MILEAGE = "Mileage must be between 0 and 1,000,000 km."
BAD_VOLUME = "Engine capacity must be between 0 and 8000 cm³."


def normalize(submissions_df: DataFrame) -> DataFrame:
    """Trim the seven fields and parse the numeric ones. Unparseable or non-finite values become null, not zero."""
    trimmed_df = submissions_df.withColumns(
        {name: strip_whitespace(F.col(name)) for name in CAR_FIELDS}
    )
    parsed_df = trimmed_df.withColumns(
        {name: parse_decimal(F.col(name)) for name in RAW_NUMERIC_FIELDS}
    )
    return parsed_df.withColumns(
        {
            name: F.when(F.abs(name) < math.inf, F.col(name))
            for name in RAW_NUMERIC_FIELDS
        }
    )


def validation_errors() -> Column:
    """Return an array of validation messages for a normalized submission, in form field order."""
    return F.array_compact(
        F.array(
            F.when(F.col("mark") == "", NO_MARK).when(
                F.length("mark") > MAX_LENGTH["mark"], LONG_MARK
            ),
            F.when(F.col("model") == "", NO_MODEL).when(
                F.length("model") > MAX_LENGTH["model"], LONG_MODEL
            ),
            F.when(~F.col("fuel").isin(*FUELS), NO_FUEL),
            F.when(F.col("province") == "", NO_PROVINCE),
            F.when(_is_invalid_number("year"), BAD_YEAR),
            F.when(_is_invalid_number("mileage"), BAD_MILEAGE),
            F.when(_is_invalid_number("vol_engine"), BAD_VOLUME),
        )
    )


def _is_invalid_number(field: str) -> Column:
    """Check whether a numeric field is null, fractional or out of bounds."""
    return ~(F.col(field).between(*BOUNDS[field]) & (F.col(field) % 1 == 0)).eqNullSafe(
        True
    )


def validate(submissions_df: DataFrame) -> DataFrame:
    """Normalize submissions, then add the concatenated messages as ``errors`` and their count as ``n_errors``."""
    validated_df = normalize(submissions_df).select(
        "*", projection_barrier(validation_errors().alias("errors"))
    )
    return validated_df.withColumns(
        {"n_errors": F.size("errors"), "errors": F.array_join("errors", "; ")}
    )


def route(submissions_df: DataFrame, model_loaded: bool = True) -> DataFrame:
    """Validate each submission and set ``source`` to ``MODEL``, ``OFFLINE`` or ``REJECTED``.

    Form validation runs first. Service validation only applies to submissions routed to the service.
    """
    use_service = (
        is_valid() & F.col("service_up").eqNullSafe(True) & F.lit(model_loaded)
    )
    df = validate(submissions_df).drop("n_errors")
    df = df.withColumn(
        "errors",
        F.when(use_service, service_validation_errors()).otherwise(F.col("errors")),
    )
    return df.withColumn(
        "source",
        F.when(use_service, MODEL).when(is_valid(), OFFLINE).otherwise(REJECTED),
    )
