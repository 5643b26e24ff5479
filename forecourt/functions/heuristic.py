"""Heuristic price estimate, used as a fallback when no model is available."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.domain import BASE_YEAR
from forecourt.functions.literals import typed_literal

# Heuristic parameters: prices in PLN, mileage in km. Unlisted fuel types default to a factor of 1.
BASE_PRICE = 6_000
PRICE_PER_CM3 = 22
FUEL_FACTORS = {
    "CNG": 0.85,
    "Diesel": 1.15,
    "Electric": 1.5,
    "Gasoline": 1.0,
    "Hybrid": 1.35,
    "LPG": 0.9,
}
ANNUAL_RETENTION_RATE = 0.92
LIFETIME_MILEAGE = 400_000
MIN_MILEAGE_FACTOR = 0.25
MIN_ESTIMATE = 2_000


def offline_estimate() -> Column:
    """Estimate a price in whole PLN from ``vol_engine``, ``fuel``, ``year`` and ``mileage``.

    Returns null if any numeric input is null.
    """
    year, mileage, volume = (
        F.col(name).cast("double") for name in ("year", "mileage", "vol_engine")
    )
    fuel_factor = F.coalesce(
        F.try_element_at(typed_literal(FUEL_FACTORS, "map<string, double>"), "fuel"),
        F.lit(1.0),
    )
    age_factor = F.pow(
        F.lit(ANNUAL_RETENTION_RATE), F.greatest(BASE_YEAR - year, F.lit(0.0))
    )
    mileage_factor = F.greatest(
        1 - mileage / LIFETIME_MILEAGE, F.lit(MIN_MILEAGE_FACTOR)
    )
    price = (
        (BASE_PRICE + PRICE_PER_CM3 * volume)
        * fuel_factor
        * age_factor
        * mileage_factor
    )
    has_inputs = year.isNotNull() & mileage.isNotNull() & volume.isNotNull()
    return F.when(
        has_inputs, F.greatest(_floor(price + 0.5), F.lit(float(MIN_ESTIMATE)))
    )


def _floor(value: Column) -> Column:
    """Round a positive double down. ``F.floor`` returns a bigint, which extreme inputs would overflow."""
    return value - value % 1
