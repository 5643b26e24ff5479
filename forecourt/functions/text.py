"""Number parsing and whitespace trimming for text from users and external systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that browsers trim from form fields: ASCII whitespace, Unicode spaces, separators and the BOM.
_WHITESPACE = r"[\t-\r\p{Z}\x{FEFF}]"

_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_PLAIN_INTEGER = r"\A *+[+-]?+[0-9]++(?:\.0++)? *+\z"
_ZERO = r"\A *+[+-]?+(?:0++\.?+0*+|\.0++)(?:[eE][+-]?+[0-9]++)?+ *+\z"

# Components of a decimal number: the fractional digits without trailing zeros, the trailing zeros
# of an integer mantissa, and the exponent.
_FRACTION = r"\.([0-9]*[1-9])"
_TRAILING_ZEROS = r"\A[^.eE]*[1-9](0*+)(?:\.0*+)?[eE]"
_EXPONENT = r"[eE](.*)"


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")),
        rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z",
        "",
    )


def is_decimal(text: Column) -> Column:
    """Return whether ``text`` is ASCII digits with an optional sign, decimal point, exponent and space padding."""
    return text.rlike(_DECIMAL)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to a double, or null if invalid. A plain cast would also accept '19d' and 'NaN'."""
    return F.when(is_decimal(text), text.try_cast("double"))


def is_plain_integer(text: Column) -> Column:
    """Return whether ``text`` is an integer written without an exponent, such as '+7' or '7.0'."""
    return text.rlike(_PLAIN_INTEGER)


def is_integer(text: Column) -> Column:
    """Return whether ``text`` is a decimal number with an integer value.

    Inspects the digits directly, so the result is exact even beyond double precision.
    """
    fraction, zeros, exponent = (
        F.regexp_extract(text, regex, 1)
        for regex in (_FRACTION, _TRAILING_ZEROS, _EXPONENT)
    )
    is_integral = F.octet_length(fraction) - F.octet_length(zeros) <= F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    return F.when(text.rlike(f"{_PLAIN_INTEGER}|{_ZERO}"), True).otherwise(
        is_decimal(text) & is_integral
    )
