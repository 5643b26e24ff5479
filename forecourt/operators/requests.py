"""Parse and validate the JSON request bodies sent to the valuation service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import (
    BOUNDS,
    CAR_FIELDS,
    CATEGORICAL,
    FUELS,
    MAX_LENGTH,
    RAW_NUMERIC_FIELDS,
)
from forecourt.functions.reshape import projection_barrier
from forecourt.functions.text import is_plain_integer, is_integer
from forecourt.operators.cleaning import with_age

MALFORMED = "body:malformed"

# from_json loses information that validation needs: it coerces 340 to the string "340", treats null
# as a missing key and rounds long numbers. Every scalar is therefore first rewritten as a type-tagged
# string: the string "a" becomes ":a", and an unquoted 340 or null becomes "340:" or "null:".
_TEXT_TOKEN = r'"((?:[^"\\]++|\\.)*+)"?'
_BARE_TOKEN = r"((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|null|true|false))(?!\s*:)"

# from_json also ignores trailing content after the first value. An end sentinel, which cannot occur
# in a rewritten body, confirms that the whole body was parsed.
_ENVELOPE = ('{"items":[', ',{"end":true}]}')
_SCHEMA = f"items array<struct<{', '.join(f'`:{name}` string' for name in CAR_FIELDS)}, end boolean>>, broken string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Parse and validate ``body``, replacing it with the car's fields, ``age`` and ``errors``.

    ``errors`` is empty for a valid request. Otherwise it concatenates one ``field:reason`` per invalid
    field, where the reason is ``missing``, ``type``, ``length``, ``unknown`` or ``range``.
    """
    passthrough_cols = [name for name in requests_df.columns if name != "body"]
    tagged_body = F.regexp_replace(
        "body", f"(?s){_TEXT_TOKEN}|{_BARE_TOKEN}", '"$2:$1"'
    )
    document = F.from_json(
        F.concat(F.lit(_ENVELOPE[0]), tagged_body, F.lit(_ENVELOPE[1])),
        _SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    items = F.col("document.items")
    is_object = (
        F.col("document.broken").isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)["end"]
    )
    tokens = {name: F.col("car")[f":{name}"] for name in CAR_FIELDS}
    parsed_cols = [
        (_parse_string if name in CATEGORICAL else _parse_integer)(token).alias(name)
        for name, token in tokens.items()
    ]
    field_errors = [
        F.when(token.isNull(), f"{name}:missing")
        .when(F.col(name).isNull(), f"{name}:type")
        .otherwise(_field_error(name))
        for name, token in tokens.items()
    ]
    errors = F.when(F.col("car").isNull(), MALFORMED).otherwise(
        F.concat_ws("; ", *field_errors)
    )
    numeric_cols = [
        F.col(name).try_cast("long").alias(name) for name in RAW_NUMERIC_FIELDS
    ]
    return with_age(
        requests_df.select(
            *passthrough_cols, projection_barrier(document.alias("document"))
        )
        .select(*passthrough_cols, F.when(is_object, F.get(items, 0)).alias("car"))
        .select(projection_barrier(*passthrough_cols, "car", *parsed_cols))
        .select(
            projection_barrier(
                *passthrough_cols, *CATEGORICAL, *numeric_cols, errors.alias("errors")
            )
        )
    )


def is_valid() -> Column:
    """Return whether a validated row has no errors."""
    return F.col("errors") == ""


def service_validation_errors() -> Column:
    """Return the service's validation errors, assuming all fields are present and correctly typed."""
    return F.concat_ws("; ", *map(_field_error, CAR_FIELDS))


def _field_error(name: str) -> Column:
    if name in MAX_LENGTH:
        return F.when(F.length(name) > MAX_LENGTH[name], f"{name}:length")
    if name == "fuel":
        return F.when(~F.col(name).isin(*FUELS), f"{name}:unknown")
    return F.when(~F.col(name).between(*BOUNDS[name]), f"{name}:range")


def _parse_string(token: Column) -> Column:
    """Return the token's text if it was a JSON string, otherwise null."""
    return F.when(token.startswith(":"), F.substr(token, F.lit(2)))


def _parse_integer(token: Column) -> Column:
    """Return the token's value if it was an integral JSON number or a string of digits, otherwise null."""
    quoted = _parse_string(token)
    unquoted = F.substring_index(token, ":", 1)
    return (
        F.when(is_plain_integer(quoted), quoted)
        .when(is_integer(unquoted), unquoted)
        .try_cast("double")
    )
