"""Jointly fit one price effect per make, model, age and mileage band.

This is ridge regression on indicator variables, with too many distinct car models to solve on one machine.
Each advert has only one model, so a model's effect has a closed form given the remaining (shared) effects.
Substituting it leaves a system in the shared effects alone, which the conjugate gradient method solves with
one distributed matrix-vector product per iteration. Model names are never collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.buckets import band_label
from forecourt.operators.lookup import ROW_OVERHEAD, Lookup, join_lookups
from forecourt.runtime import checkpointed

SHARED_FIELDS = ("mark", "age", "mileage")
MAX_SHARED_EFFECTS = 1_000_000

# The subsystem for this many of the most frequent effects is solved directly, as a preconditioner.
# If that covers every effect, the solver converges in one iteration.
MAX_DIRECT_SOLVE_EFFECTS = 512
TOLERANCE = 1e-10
MAX_ITERATIONS = 500


def fit_premiums(
    df: DataFrame, penalty: float = 1.0, max_effects: int = MAX_SHARED_EFFECTS
) -> DataFrame:
    """Fit ``log_price`` with an unpenalised intercept and return ``field``, ``field_value``, ``n`` and ``effect``."""
    spark = df.sparkSession
    grouped_df = checkpointed(
        df.groupBy(
            "model", *(band_label(field).alias(field) for field in SHARED_FIELDS)
        ).agg(F.count("*").alias("n"), F.sum("log_price").alias("total"))
    )
    shared = _index_shared_effects(grouped_df, max_effects)
    terms_df = checkpointed(
        _build_rank_one_terms(_with_effect_indices(grouped_df, shared), penalty)
    )
    solution = (
        _solve_shared_effects(terms_df, shared.num_rows + 1, penalty)
        if shared.num_rows
        else np.zeros(1)
    )
    shared_df = spark.createDataFrame(
        shared.drop_columns("number").append_column("effect", pa.array(solution[1:]))
    )
    return _compute_model_effects(terms_df, solution, penalty).unionByName(shared_df)


def _compute_model_effects(
    terms_df: DataFrame, solution: np.ndarray, penalty: float
) -> DataFrame:
    """Compute each car model's effect: its mean log-price residual after the shared effects, shrunk by the penalty."""
    values_df = terms_df.sparkSession.createDataFrame(
        pa.table({"effect": np.arange(len(solution)), "value": solution})
    )
    links_df = terms_df.filter("is_model").select(
        "model", "n", "total", F.inline("links").alias("effect", "n_linked")
    )
    explained = F.sum(F.col("n_linked") * F.col("value"))
    return (
        join_lookups(
            links_df,
            Lookup(values_df, ("effect",), len(solution) * (16 + ROW_OVERHEAD)),
        )
        .groupBy("model", "n", "total")
        .agg(((F.col("total") - explained) / (F.col("n") + penalty)).alias("effect"))
        .select(
            F.lit("model").alias("field"),
            F.col("model").alias("field_value"),
            "n",
            "effect",
        )
    )


def _index_shared_effects(grouped_df: DataFrame, max_effects: int) -> pa.Table:
    """Collect the makes, ages and mileage bands and index them from 1 by descending frequency."""
    by_value = grouped_df.unpivot(
        "n", list(SHARED_FIELDS), "field", "field_value"
    ).groupBy("field", "field_value")
    effects = by_value.agg(F.sum("n").alias("n")).limit(max_effects + 1).toArrow()
    if effects.num_rows > max_effects:
        raise ValueError(
            f"over {max_effects} makes, ages and mileage bands; raise max_effects"
        )
    effects = effects.sort_by(
        [("n", "descending"), ("field", "ascending"), ("field_value", "ascending")]
    )
    return effects.append_column(
        "number", pa.array(np.arange(1, effects.num_rows + 1, dtype=np.int32))
    )


def _with_effect_indices(df: DataFrame, shared: pa.Table) -> DataFrame:
    """Replace the shared fields with an ``effects`` array of their indices. Index 0 is the intercept."""
    index_df = df.sparkSession.createDataFrame(shared)
    size_bytes = shared.nbytes + shared.num_rows * ROW_OVERHEAD

    def build_lookup(field: str) -> Lookup:
        table = index_df.filter(F.col("field") == field).selectExpr(
            f"field_value as {field}", f"number as {field}_no"
        )
        return Lookup(table, (field,), size_bytes)

    effects = F.array(F.lit(0), *(f"{field}_no" for field in SHARED_FIELDS))
    return join_lookups(df, *map(build_lookup, SHARED_FIELDS)).select(
        "model", "n", "total", effects.alias("effects")
    )


def _build_rank_one_terms(grouped_df: DataFrame, penalty: float) -> DataFrame:
    """Express the reduced system as a sum of rank-one terms over the sparse vectors ``links``.

    The matrix is the sum of ``weight * links * links'`` and the right-hand side is the sum of ``pull * links``.
    Each combination of shared effects adds a term, and each car model subtracts the part its own effect explains.
    A model has at most one link per shared effect.
    """
    n, total = F.col("n"), F.col("total")
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    combinations_df = (
        grouped_df.groupBy("effects")
        .agg(*sums)
        .select(
            F.transform(
                "effects",
                lambda effect: F.struct(effect.alias("effect"), F.lit(1.0).alias("n")),
            ).alias("links"),
            n.cast("double").alias("weight"),
            total.alias("pull"),
            F.lit(False).alias("is_model"),
        )
    )
    is_intercept = F.col("effect") == 0
    models_df = (
        grouped_df.withColumn("effect", F.explode("effects"))
        .groupBy("model", "effect")
        .agg(*sums)
        .groupBy("model")
        .agg(
            F.collect_list(F.struct("effect", n.cast("double").alias("n"))).alias(
                "links"
            ),
            F.max(F.when(is_intercept, n)).alias("n"),
            F.max(F.when(is_intercept, total)).alias("total"),
        )
        .withColumns(
            {
                "weight": -1 / (n + penalty),
                "pull": -total / (n + penalty),
                "is_model": F.lit(True),
            }
        )
    )
    return models_df.unionByName(combinations_df, allowMissingColumns=True)


def _solve_shared_effects(terms_df: DataFrame, size: int, penalty: float) -> np.ndarray:
    """Solve for the shared effects with the preconditioned conjugate gradient method."""
    ridge = np.append(0.0, np.full(size - 1, penalty))
    n_direct = min(size, MAX_DIRECT_SOLVE_EFFECTS)

    def assemble_system(term, effect, values, weight, rhs_weight) -> np.ndarray:
        is_frequent = effect < n_direct
        leading = np.zeros((len(weight), n_direct))
        leading[term[is_frequent], effect[is_frequent]] = values[is_frequent]
        rhs = np.bincount(effect, rhs_weight[term] * values, size)
        diagonal = np.bincount(effect, weight[term] * values**2, size)
        return np.concatenate([rhs, diagonal, (leading.T * weight @ leading).ravel()])

    residual, diagonal, leading_block = np.split(
        _sum_over_batches(terms_df, assemble_system, 2 * size + n_direct**2),
        [size, 2 * size],
    )
    leading_block = leading_block.reshape(n_direct, n_direct) + np.diag(
        ridge[:n_direct]
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.linalg.solve(leading_block, vector[:n_direct]),
            (vector / (diagonal + ridge))[n_direct:],
        )

    def matvec(vector: np.ndarray) -> np.ndarray:
        def batch_matvec(term, effect, values, weight, _rhs_weight) -> np.ndarray:
            return np.bincount(
                effect,
                (weight * np.bincount(term, values * vector[effect]))[term] * values,
                size,
            )

        return _sum_over_batches(terms_df, batch_matvec, size) + ridge * vector

    solution = np.zeros(size)
    direction = np.zeros(size)
    prev_rho = 1.0
    for _ in range(MAX_ITERATIONS):
        correction = precondition(residual)
        if np.abs(correction).max() < TOLERANCE:
            return solution
        rho = residual @ correction
        direction = correction + rho / prev_rho * direction
        prev_rho = rho
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise RuntimeError(f"the price effects did not converge in {MAX_ITERATIONS} steps")


def _sum_over_batches(
    terms_df: DataFrame, batch_fn: Callable[..., np.ndarray], length: int
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of terms in coordinate (COO) format and sum the resulting vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            links = batch["links"]
            arrays = [
                pc.list_parent_indices(links),
                *links.flatten().flatten(),
                batch["weight"],
                batch["pull"],
            ]
            total += batch_fn(*(array.to_numpy() for array in arrays))
        yield pa.record_batch(
            {"entry": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_df = terms_df.select("links", "weight", "pull").mapInArrow(
        sum_partition, "entry bigint, value double"
    )
    sums = partial_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["entry"].to_numpy(), sums["value"].to_numpy(), length)
