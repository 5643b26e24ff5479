"""Diagnostics for saved models: error curves, partial dependence and bootstrap confidence intervals."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import SEED
from forecourt.functions.folds import shuffle_key
from forecourt.functions.hashing import GOLDEN, mix
from forecourt.models.bundle import Bundle
from forecourt.models.forest import Forest

RESAMPLES = 1_000
_ROWS_PER_BATCH = 256


def compute_error_curves(adverts_df: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Compute ``mae`` and ``log_rmse`` for each bundle's ensemble truncated after each ``tree_no``.

    Truncated forests are rescaled to the full forest's weight. Tasks evaluate each tree once per batch
    and emit partial sums, which avoids replicating rows per tree.
    """
    models = [
        (bundle.name, bundle.ensemble, bundle.kind == Forest.kind) for bundle in bundles
    ]
    for index, bundle in enumerate(bundles):
        adverts_df = bundle.encode(adverts_df, f"inputs_{index}")

    def sum_errors(batch: pa.RecordBatch) -> Iterator[dict]:
        price = batch["price"].to_numpy()
        target = np.log1p(price)
        for (name, ensemble, is_forest), features in zip(models, batch.columns[1:]):
            tree_ids = ensemble.numbers or range(len(ensemble.trees))
            scales = sum(ensemble.weights) / np.cumsum(ensemble.weights)
            for i, cumulative_score in enumerate(
                accumulate(ensemble.terms(ensemble.layout.matrix(features)))
            ):
                score = ensemble.base_score + cumulative_score * (
                    scales[i] if is_forest else 1
                )
                abs_error = np.abs(price - np.expm1(score)).sum()
                sq_error = np.square(target - score).sum()
                yield {
                    "bundle": name,
                    "tree_no": tree_ids[i],
                    "n": len(price),
                    "missed": abs_error,
                    "squared": sq_error,
                }

    sums_df = adverts_df.select(
        "price", *(f"inputs_{index}" for index in range(len(bundles)))
    ).mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist(list(sum_errors(batch))) for batch in batches
        ),
        "bundle string, tree_no bigint, n bigint, missed double, squared double",
    )
    return sums_df.groupBy("bundle", "tree_no").agg(
        (F.sum("missed") / F.sum("n")).alias("mae"),
        F.sqrt(F.sum("squared") / F.sum("n")).alias("log_rmse"),
    )


def compute_partial_dependence(
    cars_df: DataFrame, bundle: Bundle, grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute ``mean_valuation`` over all cars, fixing one numeric ``field`` at each grid value (``set_to``)."""
    ensemble = bundle.ensemble

    def sum_valuations(batch: pa.RecordBatch) -> Iterator[dict]:
        matrix = ensemble.layout.matrix(batch["inputs"])
        for field, values in grid.items():
            for value in values:
                total = np.expm1(ensemble.given(field, value).predict(matrix)).sum()
                yield {
                    "field": field,
                    "set_to": value,
                    "n": batch.num_rows,
                    "total": total,
                }

    sums_df = (
        bundle.encode(cars_df)
        .select("inputs")
        .mapInArrow(
            lambda batches: (
                pa.RecordBatch.from_pylist(list(sum_valuations(batch)))
                for batch in batches
            ),
            "field string, set_to bigint, n bigint, total double",
        )
    )
    return sums_df.groupBy("field", "set_to").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_valuation")
    )


def bootstrap_means(
    df: DataFrame, metrics: Mapping[str, Column], key: str, seed: int = SEED
) -> DataFrame:
    """Return each metric's ``name``, ``n``, exact ``mean`` and 95% confidence interval (``low``, ``high``).

    Uses the Poisson bootstrap (Chamandy et al., 2012). Sample weights are derived from a hash of each
    row's ``key``, so tasks compute partial sums for all resamples in a single pass.
    """
    names = list(metrics)

    def sum_resamples(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_hashes = batch["ticket"].to_numpy().view(np.uint64)
        terms = np.stack(
            [
                np.ones(len(row_hashes)),
                *(column.to_numpy() for column in batch.columns[1:]),
            ]
        )
        poisson_cdf = list(
            accumulate(math.exp(-1) / math.factorial(k) for k in range(9))
        )
        poisson_weights = np.searchsorted(
            poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
        ).astype(float)
        offsets = GOLDEN * np.arange(RESAMPLES // 4, dtype=np.uint64)
        totals = np.zeros((len(terms), RESAMPLES + 1))
        # Resample 0 is the original sample: every row has weight 1.
        totals[:, 0] = terms.sum(axis=1)
        for start in range(0, len(row_hashes), _ROWS_PER_BATCH):
            uniform_draws = mix(
                row_hashes[start : start + _ROWS_PER_BATCH, None] + offsets
            ).view(np.uint16)
            totals[:, 1:] += terms[
                :, start : start + _ROWS_PER_BATCH
            ] @ poisson_weights.take(uniform_draws)
        name_indices, resample_ids = np.indices(totals[1:].shape).reshape(2, -1)
        columns = [
            pa.array(names).take(name_indices),
            resample_ids,
            totals[0, resample_ids],
            totals[1:].ravel(),
        ]
        return pa.record_batch(columns, ["name", "resample", "n", "total"])

    means_df = (
        df.select(shuffle_key(key, "resample", seed).alias("ticket"), *metrics.values())
        .toDF("ticket", *(f"value_{index}" for index in range(len(names))))
        .mapInArrow(
            lambda batches: map(sum_resamples, batches),
            "name string, resample long, n double, total double",
        )
        .groupBy("name", "resample")
        .agg(
            F.sum("n").cast("long").alias("n"),
            F.expr("try_divide(sum(total), sum(n))").alias("mean"),
        )
    )
    is_original = F.col("resample") == 0
    resample_mean = F.when(~is_original, F.col("mean"))
    return means_df.groupBy("name").agg(
        F.max(F.when(is_original, F.col("n"))).alias("n"),
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        F.percentile(resample_mean, 0.025).alias("low"),
        F.percentile(resample_mean, 0.975).alias("high"),
    )
