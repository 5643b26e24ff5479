"""Compute exact row positions, ranks and quantiles without sorting an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.literals import typed_literal
from forecourt.functions.reshape import unpivot_columns
from forecourt.operators.lookup import (
    Lookup,
    join_lookups,
    null_safe_join,
    estimate_table_bytes,
)
from forecourt.runtime import checkpointed

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based ``position`` and the total row count ``n_rows``. ``order_by`` must define a unique ordering.

    Uses a single distributed sort. Only partition sizes are collected to the driver.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    position = (
        typed_literal(offsets, "array<bigint>")[partition_id]
        + F.col("_id") % 2**_ROW_BITS
    )
    return sorted_df.select(
        *df.columns,
        position.alias("position"),
        F.lit(offsets[-1]).cast("long").alias("n_rows"),
    )


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with ``copies``, ``rows_before`` and ``group_rows`` counts.

    ``extra_aggs`` are additional aggregates per group and value. Distinct values are range-partitioned
    evenly, so a large group spans many partitions. Counts are computed within each partition, then
    offset by the same group's counts in the other partitions.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("copies"), *extra_aggs
    )
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitioning.
    ranged_df = checkpointed(
        counts_df.repartitionByRange(*group_cols, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    join_keys = ("_range", *group_cols)
    n_before, n_total = _preceding_and_total_counts(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets_df = (
        ranged_df.groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
        .select(
            *join_keys,
            n_before.alias("_earlier"),
            (n_total - F.col("copies")).alias("_others"),
        )
        .filter(F.col("_others") > 0)
    )
    repartitioned_df = ranged_df.repartitionById(
        max(ranged_df.rdd.getNumPartitions(), 1), "_range"
    )
    # Safe to broadcast: only a range's first and last groups can span ranges, so each has at most two offset rows.
    joined_df = null_safe_join(repartitioned_df, F.broadcast(offsets_df), join_keys)
    n_before, n_total = _preceding_and_total_counts(
        Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    )
    return joined_df.select(
        *counts_df.columns,
        (F.zeroifnull("_earlier") + n_before).alias("rows_before"),
        (F.zeroifnull("_others") + n_total).alias("group_rows"),
    )


def _preceding_and_total_counts(window: WindowSpec) -> tuple[Column, Column]:
    """Return the sums of ``copies`` over the preceding rows and over the entire window partition."""
    n_cumulative, n_total = (
        F.sum("copies").over(window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    return n_cumulative - F.col("copies"), n_total


def quantile(value_col: str, q: float) -> Column:
    """Aggregate :func:`rank_values` output into quantile ``q``, interpolating linearly at ``q * (n - 1)``."""
    position = q * (F.col("group_rows") - 1)
    lower, upper = (
        F.max(F.when(F.col("rows_before") <= i, F.col(value_col)))
        for i in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)


def with_mean_ranks(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a one-based ``<field>_rank`` for each numeric field. Ties get their average rank."""
    long_df = df.select(
        unpivot_columns(
            {field: F.col(field).cast("double") for field in fields}, "field", "value"
        )
    )
    rank = F.col("rows_before") + (F.col("copies") + 1) / 2
    ranks_df = checkpointed(
        rank_values(long_df, ["field"], "value").select(
            "field", "value", rank.alias("rank")
        )
    )
    sizes = dict(ranks_df.groupBy("field").agg(estimate_table_bytes(2)).collect())

    def build_lookup(field: str) -> Lookup:
        lookup_df = ranks_df.filter(F.col("field") == field).selectExpr(
            f"value as {field}", f"rank as {field}_rank"
        )
        return Lookup(lookup_df, (field,), sizes.get(field, 0))

    return join_lookups(df, *map(build_lookup, fields))


def with_rank(summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a one-based row number, ``place``, to a small summary with one row per model, feature or setting."""
    return summary_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    )
