"""Regression metrics for prices in PLN, usable in grouped, global and streaming aggregations."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("mae", "rmse", "mape", "r2")


def error_metrics(actual: str, predicted: str) -> list[Column]:
    """Compute ``n``, ``mae``, ``rmse``, ``mape`` (percent) and ``r2`` over rows with a prediction.

    ``r2`` is null for fewer than two rows. If the actual prices are constant, it is 1 for a perfect fit, else 0.
    """
    label = F.when(F.col(predicted).isNotNull(), F.col(actual))
    abs_error = F.abs(F.col(actual) - F.col(predicted))
    n = F.count(abs_error)
    mse = F.avg(abs_error * abs_error)
    mean_relative_error = F.avg(
        abs_error / F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
    )
    r2 = F.when(
        has_multiple_values(label), 1 - F.try_divide(mse, F.var_pop(label))
    ).when(n > 1, (mse == 0).cast("double"))
    return [
        n.alias("n"),
        F.round(F.avg(abs_error), 1).alias("mae"),
        F.round(F.sqrt(mse), 1).alias("rmse"),
        F.round(100 * mean_relative_error, 2).alias("mape"),
        F.round(r2, 4).alias("r2"),
    ]


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation, returning null instead of raising if either column is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def standard_error(value: Column | str) -> Column:
    """Return the standard error of a group's mean, or null for a single row."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))
