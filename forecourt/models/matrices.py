"""Training matrices for the tree learners.

Each split's matrix is built and checkpointed once and shared by all models fitted to it. Bootstrap samples and
candidate thresholds depend on each row's partition and position, so rows are partitioned and sorted by a
hash of their values. This makes the trees independent of input order and cluster size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.domain import FOLDS
from forecourt.models.histograms import Slots
from forecourt.operators.design import Design
from forecourt.operators.one_hot import Layout
from forecourt.runtime import checkpointed, concurrently

# Every partition sends one histogram per node, so partition count and size both scale with the square root of
# the row count: k partitions hold k * ROWS_PER_STEP rows each, capped at what one partition may cache.
ROWS_PER_STEP = 2**13
MAX_PARTITION_ROWS = 2**20

# Bin thresholds are quantiles of a sample of max_bins**2 rows, with this as the minimum sample size.
QUANTILE_ROWS = 10_000

# Arrays whose last axis indexes the same rows.
Block = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class TrainingMatrix:
    """A split's checkpointed training rows: log price minus ``centre``, one value per field and a unique ``row_no``."""

    rows: DataFrame
    layout: Layout
    centre: float
    n_rows: int


def get_partition_count(n_rows: int) -> int:
    """Return the partition count, always at least two so that small and large tables use the same code path."""
    return max(
        2,
        math.ceil(math.sqrt(n_rows / ROWS_PER_STEP)),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )


def write_training_matrices(
    design: Design, splits: Sequence[int]
) -> dict[int, TrainingMatrix]:
    """Checkpoint each split's training rows to shared storage so they can be reread after executor loss."""
    jobs = [partial(_stored, design, design.layout, split) for split in splits]
    return dict(zip(splits, concurrently(design.rows.sparkSession, *jobs)))


def _stored(design: Design, layout: Layout, split: int) -> TrainingMatrix:
    design.require_training_rows(split)
    centre = round(design.encoder.means(split)[FOLDS], 8)
    n_rows = design.encoder.training_rows(split)
    n_partitions = get_partition_count(n_rows)
    matrix_df = (
        layout.with_positions(design.training(split))
        .select(
            F.xxhash64(*design.source.columns).alias("ticket"),
            (F.col("log_price") - centre).alias("label"),
            *(
                _feature_column(layout, field).alias(f"input_{i}")
                for i, field in enumerate(design.roles.fields)
            ),
        )
        .repartitionById(
            n_partitions, F.pmod("ticket", F.lit(n_partitions)).cast("int")
        )
        .sortWithinPartitions("ticket")
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    return TrainingMatrix(
        checkpointed(matrix_df.drop("ticket")), layout, centre, n_rows
    )


def _feature_column(layout: Layout, field: str) -> Column:
    value = F.col(layout.roles.encoded(field))
    # Rounding to single precision removes floating-point summation noise from the target encodings.
    return (
        value.cast("float") if field in layout.roles.target_encoded else value
    ).cast("double")


def bin_features(matrix: TrainingMatrix, max_bins: int) -> tuple[Slots, RDD[Block]]:
    """Return the candidate splits and one block of bin codes, labels and row numbers per partition.

    Each category gets its own code, so even the rarest is a split candidate regardless of the threshold sample.
    """
    thresholds = _compute_bin_thresholds(matrix, max_bins)
    n_fields = len(matrix.layout.roles.fields)
    slots = Slots.of(matrix.layout, thresholds)
    code_type = np.min_scalar_type(slots.high.max())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, *features, row_no = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            if not np.isfinite(label).all() or np.isnan(features).any():
                raise ValueError(
                    "trees cannot be fitted to rows with a missing number or price"
                )
            codes = [
                np.searchsorted(thresholds[i], col) if i in thresholds else col
                for i, col in enumerate(features)
            ]
            arrays = {
                "codes": np.array(codes, code_type),
                "label": label,
                "row_no": row_no,
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def decode_partition(rows: Iterator[Row]) -> Iterator[Block]:
        blocks = [
            (
                np.frombuffer(codes, code_type).reshape(n_fields, -1),
                np.frombuffer(label),
                np.frombuffer(row_no, "u8"),
            )
            for codes, label, row_no in rows
        ]
        if blocks:
            yield concat_blocks(blocks)

    encoded_df = matrix.rows.mapInArrow(
        encode_batches, "codes binary, label binary, row_no binary"
    )
    return slots, encoded_df.rdd.mapPartitions(decode_partition)


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate the rows of several blocks into one block."""
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks))


def _compute_bin_thresholds(
    matrix: TrainingMatrix, max_bins: int
) -> dict[int, np.ndarray]:
    """Return the bin thresholds of every field that is not one-hot encoded, keyed by field index."""

    def compute_field_thresholds(value_counts: pa.Table) -> pa.Table:
        ordered = value_counts.sort_by("value")
        thresholds = _equal_frequency_thresholds(
            ordered["value"].to_numpy(), ordered["count"].to_numpy(), max_bins
        )
        return pa.table(
            {
                "place": value_counts["place"][:1],
                "cuts": pa.array([thresholds], pa.list_(pa.float64())),
            }
        )

    roles = matrix.layout.roles
    sample_fraction = min(1.0, max(max_bins**2, QUANTILE_ROWS) / matrix.n_rows)
    field_indices = [
        i for i, field in enumerate(roles.fields) if field not in roles.one_hot
    ]
    thresholds_df = (
        matrix.rows.filter(
            F.pmod(F.xxhash64("row_no"), F.lit(2**40)) < sample_fraction * 2**40
        )
        .select(
            F.posexplode(F.array(*(f"input_{i}" for i in field_indices))).alias(
                "place", "value"
            )
        )
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .applyInArrow(compute_field_thresholds, "place int, cuts array<double>")
    )
    return {
        field_indices[row.place]: np.array(row.cuts) for row in thresholds_df.collect()
    }


def _equal_frequency_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints between sorted values, reduced to roughly equal-frequency bins if over ``max_bins``."""
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.cumsum(counts).tolist()
    if len(values) <= max_bins:
        return midpoints
    selected = []
    rows_per_bin = cumulative_counts[-1] / max_bins
    target_count = rows_per_bin
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target_count) < abs(
            cumulative_counts[i + 1] - target_count
        ):
            selected.append(i)
            target_count += rows_per_bin
    return midpoints[selected]
