"""Helpers for embedding complex-type literals in query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, without building an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_one_of(text: Column, choices: Iterable[str]) -> Column:
    """Return whether ``text`` exactly matches one of ``choices``, or null if ``text`` is null."""
    return F.array_contains(typed_literal(list(choices), "array<string>"), text)


def create_small_dataframe(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model parameters. Reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(records, f"array<struct<{schema}>>"))
    )
