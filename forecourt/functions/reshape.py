"""Spark generator expressions for reshaping rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def unpivot_columns(
    columns: Mapping[str | int, Column], label_col: str, value_col: str
) -> Column:
    """Unpivot ``columns`` into one row per entry, with the key in ``label_col`` and the value in ``value_col``."""
    stack_args = (
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    )
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_col, value_col)


def projection_barrier(*columns: Column | str) -> Column:
    """Select ``columns`` in a projection that the optimizer cannot collapse into adjacent ones.

    Predicate pushdown inlines the expressions a filter references, which would re-parse a string
    for every predicate, and collapsed projections can generate code too large for the JIT compiler.
    Wrapping the columns in a generator prevents both.
    """
    return F.inline_outer(F.array(F.struct(*columns)))
