"""Exact ridge regression for vocabularies of any size, using a single pass over the rows.

Rows are grouped by all one-hot fields into cells, and each cell is aggregated to the sums of products of
its dense columns. The indicator matrix is never materialized:

- Indicators of the highest-cardinality field are mutually exclusive, so each is eliminated independently
  within its group of cells.
- The most frequent categories of the other fields are solved directly, together with the dense columns, in a
  system of bounded size.
- Any remaining categories (the tail) are updated along three search directions: the current solution, the
  previous step and the gradient. Each adds one column to the small system, which is solved repeatedly until
  the gradient vanishes. This is the locally optimal conjugate gradient method (Knyazev, 2001).

Every step is shared across all splits, penalties and feature subsets.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.literals import typed_literal, create_small_dataframe
from forecourt.models.ridge import LinearModel, Ridge
from forecourt.operators.design import Design
from forecourt.operators.lookup import Lookup, join_lookups, estimate_table_bytes
from forecourt.runtime import checkpointed, concurrently, scratch_folder
from forecourt.sources.tables import write_table

DIRECT_INDICATORS = 64

# The tail has converged once no coefficient would change by more than this with all others held fixed.
TOLERANCE = 1e-11
MAX_STEPS = 1_000

# A cell's ``terms`` holds the sums of, in order: 1, the target, dense columns, direct indicators, search directions.
_CONSTANT, _TARGET, _FIRST_DENSE = 0, 1, 2
_DIRECTIONS = 3
_INDICATORS_SCHEMA = "fit int, feature string, category string, encoding double"


def fit_linear(
    design: Design, fit_specs: Sequence[tuple[int, Ridge]]
) -> list[LinearModel]:
    """Fit one model per (split, parameters) pair. Every split must have training rows."""
    problem = _LeastSquaresProblem(design, fit_specs)
    tail_df = problem.resting_tail()
    scratch_dir = scratch_folder(design.rows.sparkSession, "ridge")
    for step in range(MAX_STEPS):
        cells_df = problem.cells_with_terms(tail_df)
        grams = problem.grams(cells_df, tail_df)
        solutions = [problem.solve(gram, *spec) for gram, spec in zip(grams, fit_specs)]
        eliminated_dfs = problem.eliminated_coefficients(cells_df, solutions)
        if tail_df is None:
            return problem.models(grams, solutions, eliminated_dfs)
        # Write a table, since a checkpoint would keep the plan's size estimate, whose digit count
        # multiplies with each iteration's joins.
        tail_df = write_table(
            problem.advanced_tail(cells_df, tail_df, solutions, *eliminated_dfs),
            scratch_dir,
            f"step_{step}",
        )
        if tail_df.agg(F.max(F.abs(F.col("directions")[2]))).first()[0] < TOLERANCE:
            return problem.models(
                grams,
                solutions,
                [
                    *eliminated_dfs,
                    tail_df.withColumn("encoding", F.col("directions")[0]),
                ],
            )
    raise ArithmeticError(f"the linear fit has not settled in {MAX_STEPS} steps")


class _LeastSquaresProblem:
    """A design's per-cell sufficient statistics, with the steps to solve several fits at once."""

    def __init__(self, design: Design, fit_specs: Sequence[tuple[int, Ridge]]):
        self.roles, self.wanted = design.roles, fit_specs
        centre = design.encoder.means(fit_specs[0][0])[-1]
        self.shifts = [
            0.0,
            centre,
            *(
                centre * (field in self.roles.target_encoded)
                for field in self.roles.dense
            ),
        ]
        self.pairs = list(combinations_with_replacement(range(len(self.shifts)), 2))
        self.cells = self._summed(design.training())

        vocabulary_df = _sum_by_category(
            self.cells, self.roles.one_hot, "split", F.col("products")[0]
        )
        agg_exprs = F.count("*").alias("width"), estimate_table_bytes(
            2, "category"
        ).alias("size")
        feature_stats = vocabulary_df.groupBy("feature").agg(*agg_exprs)
        actions = (
            self._spread_within_cells().collect,
            feature_stats.collect,
            _get_top_categories(vocabulary_df).collect,
        )
        within_scatter, feature_stats, top_categories = concurrently(
            design.rows.sparkSession, *actions
        )

        self.within = dict(within_scatter)
        fits_per_split = max(Counter(split for split, _ in fit_specs).values())
        self.sizes = {row.feature: row.size * fits_per_split for row in feature_stats}
        by_cardinality = [
            row.feature
            for row in sorted(feature_stats, key=lambda row: (row.width, row.feature))
        ]
        self.others = by_cardinality[:-1]
        self.widest = by_cardinality[-1:]
        ranked = {
            field: [
                row.category for row in sorted(top_categories) if row.feature == field
            ]
            for field in self.others
        }
        self.direct = {
            field: categories[:DIRECT_INDICATORS]
            for field, categories in ranked.items()
        }
        self.long_tailed = [
            field for field in self.others if ranked[field] != self.direct[field]
        ]

    def _summed(self, df: DataFrame) -> DataFrame:
        names = ["1D", "log_price", *map(self.roles.encoded, self.roles.dense)]
        terms = [f"({name} - {shift!r}D)" for name, shift in zip(names, self.shifts)]
        products = _array_of(f"sum({terms[a]} * {terms[b]})" for a, b in self.pairs)
        return checkpointed(
            df.groupBy("split", *self.roles.one_hot).agg(products.alias("products"))
        )

    def _spread_within_cells(self) -> DataFrame:
        """Compute each split's within-cell scatter (centred sums of products), which no indicator can explain."""
        scatter_template = (
            "sum(products[{}] - products[{}] * products[{}] / products[0])"
        )
        sums = _array_of(
            scatter_template.format(i, *pair) for i, pair in enumerate(self.pairs)
        )
        return self.cells.groupBy("split").agg(sums)

    def _per_fit(self, df: DataFrame) -> DataFrame:
        splits = [split for split, _ in self.wanted]
        fits = [
            [fit for fit, fit_split in enumerate(splits) if fit_split == split]
            for split in range(max(splits) + 1)
        ]
        return df.withColumn(
            "fit", F.explode(F.get(typed_literal(fits, "array<array<int>>"), "split"))
        )

    def _penalty(self, field: str | None = None) -> Column:
        """Return the penalty for each row's fit. An excluded ``field`` gets infinity, which zeroes its coefficients."""
        penalties = [
            math.inf if field in params.left_out else params.penalty
            for _, params in self.wanted
        ]
        return typed_literal(penalties, "array<double>")[F.col("fit")]

    def _lookup(self, df: DataFrame, field: str, value_col: str) -> Lookup:
        field_df = df.filter(F.col("feature") == field).select(
            "fit", F.col("category").alias(field), value_col
        )
        return Lookup(
            field_df.withColumnRenamed(value_col, f"{field}_{value_col}"),
            ("fit", field),
            2 * self.sizes[field],
        )

    def resting_tail(self) -> DataFrame | None:
        """Initialize the tail with row counts ``n`` and zero search directions, or return None if there is no tail.

        The tail consists of the indicators that are neither eliminated nor solved directly.
        """
        if not self.long_tailed:
            return None
        direct_categories = typed_literal(self.direct, "map<string, array<string>>")[
            F.col("feature")
        ]
        vocabulary_df = _sum_by_category(
            self.cells, self.long_tailed, "split", F.col("products")[0]
        )
        tail_df = vocabulary_df.filter(
            ~F.exists(
                direct_categories,
                lambda category: category.eqNullSafe(F.col("category")),
            )
        )
        return self._per_fit(tail_df).selectExpr(
            "fit",
            "feature",
            "category",
            "total as n",
            f"array_repeat(0D, {_DIRECTIONS}) as directions",
        )

    def cells_with_terms(self, tail_df: DataFrame | None) -> DataFrame:
        """Return one row per fit and cell, with its ``terms`` array."""
        n_rows = F.col("products")[0]

        def build_indicators(field: str) -> Column:
            categories = typed_literal(self.direct[field], "array<string>")
            return F.transform(
                categories,
                lambda category: category.eqNullSafe(F.col(field)).cast("int") * n_rows,
            )

        direction_cols = [F.col(f"{field}_directions") for field in self.long_tailed]
        directions = F.array(
            *(
                n_rows * sum(F.zeroifnull(col[i]) for col in direction_cols)
                for i in range(_DIRECTIONS)
            )
        )
        terms = F.concat(
            F.slice("products", 1, len(self.shifts)),
            *map(build_indicators, self.others),
            directions,
        )
        lookups = [
            self._lookup(tail_df, field, "directions") for field in self.long_tailed
        ]
        return join_lookups(self._per_fit(self.cells), *lookups).select(
            "fit", *self.roles.one_hot, terms.alias("terms")
        )

    @property
    def width(self) -> int:
        return len(self.shifts) + sum(map(len, self.direct.values())) + _DIRECTIONS

    def _groups(self, cells_df: DataFrame, field: str) -> DataFrame:
        """Sum ``terms`` by fit and ``field``, adding ``share``, the ratio of a coefficient to its residual sum."""
        sums = _array_of(f"sum(terms[{i}])" for i in range(self.width))
        grouped_df = cells_df.groupBy("fit", field).agg(sums.alias("terms"))
        return grouped_df.withColumn(
            "share", 1 / (F.col("terms")[_CONSTANT] + self._penalty(field))
        )

    def grams(self, cells_df: DataFrame, tail_df: DataFrame | None) -> np.ndarray:
        """Compute each fit's between-cell Gram matrix after eliminating the highest-cardinality field."""
        parts = [
            cells_df.select(
                "fit", (1 / F.col("terms")[_CONSTANT]).alias("weight"), "terms"
            )
        ]
        parts += [
            self._groups(cells_df, field).select("fit", -F.col("share"), "terms")
            for field in self.widest
        ]
        if tail_df is not None:
            padded = F.concat(
                F.array_repeat(F.lit(0.0), self.width - _DIRECTIONS), "directions"
            )
            parts.append(tail_df.select("fit", self._penalty(), padded))
        gram_rows_df = (
            reduce(DataFrame.union, parts)
            .select("*", F.posexplode_outer("terms").alias("line", "factor"))
            .filter("factor != 0")
            .groupBy("fit", "line")
            .agg(
                _array_of(
                    f"sum(weight * factor * terms[{i}])" for i in range(self.width)
                )
            )
        )
        grams = np.zeros((len(self.wanted), self.width, self.width))
        for fit, row_index, sums in gram_rows_df.collect():
            grams[fit, row_index] = sums
        return grams

    def solve(self, gram: np.ndarray, split: int, params: Ridge) -> np.ndarray:
        """Solve the normal equations for one coefficient per term.

        The target's coefficient is -1, so the dot product with the terms equals the score minus the target.
        """
        scatter = np.zeros_like(gram)
        scatter[tuple(np.transpose(self.pairs))] = self.within[split]
        fields = [
            None,
            None,
            *self.roles.dense,
            *(field for field in self.others for _ in self.direct[field]),
        ]
        fields += [None] * _DIRECTIONS
        system = (
            gram
            + scatter
            + np.triu(scatter, 1).T
            + np.diag([params.penalty * bool(field) for field in fields])
        )

        active = [
            i
            for i, field in enumerate(fields)
            if field not in params.left_out and system[i, i] > 0
        ]
        active = [i for i in active if i != _TARGET]
        # Mileage and indicators differ by ten orders of magnitude; diagonal scaling keeps the solve accurate.
        scale = np.sqrt(system[active, active])
        scaled_system = system[np.ix_(active, active)] / np.outer(scale, scale)
        rhs = system[active, _TARGET] / scale
        inverse = np.linalg.pinv(scaled_system, hermitian=True)
        estimate = inverse @ rhs
        solution = np.zeros(self.width)
        solution[active], solution[_TARGET] = (
            estimate + inverse @ (rhs - scaled_system @ estimate)
        ) / scale, -1
        return solution

    def eliminated_coefficients(
        self, cells_df: DataFrame, solutions: Sequence[np.ndarray]
    ) -> list[DataFrame]:
        """Back-substitute for the coefficients of the highest-cardinality one-hot field, if there is one."""
        encoding = -F.col("share") * _dot(F.col("terms"), _lookup_fit_vector(solutions))
        coef_dfs = (
            self._groups(cells_df, field).select("fit", F.lit(field), field, encoding)
            for field in self.widest
        )
        return [df.toDF("fit", "feature", "category", "encoding") for df in coef_dfs]

    def advanced_tail(
        self,
        cells_df: DataFrame,
        tail_df: DataFrame,
        solutions: Sequence[np.ndarray],
        eliminated_df: DataFrame,
    ) -> DataFrame:
        """Return the tail with updated ``directions``: the new coefficients, the step just taken and the gradient."""
        [eliminated_field], terms = self.widest, F.col("terms")
        residual = -_dot(terms, _lookup_fit_vector(solutions)) - terms[
            _CONSTANT
        ] * F.col(f"{eliminated_field}_encoding")
        fitted_df = join_lookups(
            cells_df, self._lookup(eliminated_df, eliminated_field, "encoding")
        )
        combined_df = _sum_by_category(
            fitted_df, self.long_tailed, "fit", residual
        ).unionByName(tail_df, allowMissingColumns=True)

        step_sizes = _lookup_fit_vector(
            [solution[-_DIRECTIONS:] for solution in solutions]
        )
        components = [
            F.col("directions")[i] * step_sizes[i] for i in range(_DIRECTIONS)
        ]
        field_penalty = F.coalesce(
            *(
                F.when(F.col("feature") == field, self._penalty(field))
                for field in self.long_tailed
            )
        )
        gradient = (F.col("total") - self._penalty() * sum(components)) / (
            F.col("n") + field_penalty
        )
        return (
            combined_df.groupBy("fit", "feature", "category")
            .agg(
                *(
                    F.any_value(name, True).alias(name)
                    for name in ("total", "n", "directions")
                )
            )
            .filter(F.col("n").isNotNull())
            .withColumn(
                "directions", F.array(sum(components), sum(components[1:]), gradient)
            )
            .drop("total")
        )

    def models(
        self,
        grams: np.ndarray,
        solutions: Sequence[np.ndarray],
        coef_dfs: list[DataFrame],
    ) -> list[LinearModel]:
        """Build the fitted models, combining ``coef_dfs`` with the direct indicators that had training rows."""
        n_dense = len(self.shifts)
        indicators = [
            (field, category)
            for field in self.others
            for category in self.direct[field]
        ]
        direct_rows = [
            {
                "fit": fit,
                "feature": field,
                "category": category,
                "encoding": solution[i],
            }
            for fit, solution in enumerate(solutions)
            for i, (field, category) in enumerate(indicators, n_dense)
            if grams[fit, i].any()
        ]
        coef_df = create_small_dataframe(
            self.cells.sparkSession, direct_rows, _INDICATORS_SCHEMA
        )
        coef_df = checkpointed(
            reduce(
                DataFrame.union,
                (df.select(coef_df.columns) for df in coef_dfs),
                coef_df,
            )
        )

        def build_model(fit: int, solution: np.ndarray) -> LinearModel:
            dense_weights = dict(
                zip(self.roles.dense, solution[_FIRST_DENSE:].tolist())
            )
            base_score = float(solution[_CONSTANT] - solution[:n_dense] @ self.shifts)
            weights = [dense_weights.get(field, 1.0) for field in self.roles.fields]
            return LinearModel(
                self.roles, base_score, weights, coef_df, self.sizes, fit
            )

        return [build_model(fit, solution) for fit, solution in enumerate(solutions)]


def _sum_by_category(
    cells_df: DataFrame, fields: Sequence[str], group_col: str, value: Column
) -> DataFrame:
    """Unpivot ``fields`` and sum ``value`` as ``total`` by ``group_col``, ``feature`` and ``category``."""
    pairs = F.array(
        *(
            F.struct(F.lit(field).alias("feature"), F.col(field).alias("category"))
            for field in fields
        )
    )
    typed_pairs = pairs.cast("array<struct<feature string, category string>>")
    unpivoted_df = cells_df.select(
        group_col, value.alias("value"), F.inline(typed_pairs)
    )
    return unpivoted_df.groupBy(group_col, "feature", "category").agg(
        F.sum("value").alias("total")
    )


def _get_top_categories(vocabulary_df: DataFrame) -> DataFrame:
    """Return each field's ``DIRECT_INDICATORS`` most frequent categories, plus one more to detect a tail."""
    rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(F.desc("total"), "category")
    )
    totals_df = vocabulary_df.groupBy("feature", "category").agg(
        F.sum("total").alias("total")
    )
    return totals_df.select("feature", rank.alias("place"), "category").filter(
        F.col("place") <= DIRECT_INDICATORS + 1
    )


def _array_of(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _lookup_fit_vector(vectors: Sequence[np.ndarray]) -> Column:
    return typed_literal(
        [vector.tolist() for vector in vectors], "array<array<double>>"
    )[F.col("fit")]


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
