"""Grouping keys: numeric buckets and UTC calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.domain import BAND_WIDTH

_MICROS_PER_DAY = 86_400 * 10**6


def round_down(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def band(field: str) -> Column:
    """Return the bucket's lower bound for a field in ``BAND_WIDTH``, otherwise the field's value."""
    return (
        round_down(F.col(field), BAND_WIDTH[field])
        if field in BAND_WIDTH
        else F.col(field)
    )


def band_label(field: str) -> Column:
    """Return :func:`band` as a string, so fields of different types can share a column."""
    return band(field).cast("string")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    midnight_micros = round_down(F.unix_micros(timestamp_col), _MICROS_PER_DAY)
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def utc_period(timestamp_col: str, unit: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``week`` (Monday) or ``month``."""
    return F.trunc(utc_day(timestamp_col), unit)
