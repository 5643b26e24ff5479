"""One-hot vocabularies and the resulting column layout of the design matrix.

Spark rows hold one number per field, with fuel and province stored as vocabulary indices.
Indicator columns are only materialized inside tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.domain import FEATURES, ONE_HOT, FeatureRoles
from forecourt.functions.literals import typed_literal
from forecourt.operators.lookup import Lookup, join_lookups, estimate_table_bytes
from forecourt.operators.ranking import with_position

UNKNOWN = -1

# No category name can have this suffix, so a stored null never collides with the string 'nan'.
STORED_NULL = " is null"

# Number of design matrix cells that a task materializes at a time.
MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Layout:
    """Column layout of the design matrix: target encodings, then one-hot indicators, then numeric features."""

    vocabularies: dict[str, tuple[str | None, ...]]
    roles: FeatureRoles = FeatureRoles()

    @property
    def columns(self) -> list[tuple[str, str | None]]:
        """The source field of each column and, for indicator columns, the category."""
        return [
            (field, category)
            for field in self.roles.fields
            for category in self.vocabularies.get(field, (None,))
        ]

    def names(self, null_suffix: str = "_nan") -> list[str]:
        """Return readable column names, such as ``age`` and ``fuel_Diesel``."""
        return [
            (
                field
                if field not in self.vocabularies
                else field + (null_suffix if category is None else f"_{category}")
            )
            for field, category in self.columns
        ]

    def span(self, field: str) -> range:
        """Return the range of column indices for ``field``."""
        return _field_index_range(
            field,
            {name: len(vocab) for name, vocab in self.vocabularies.items()},
            self.roles.fields,
        )

    def position(self, field: str) -> Column:
        """Return the vocabulary index of the field's value, or ``UNKNOWN`` if it is unseen."""
        vocab = self.vocabularies[field]
        index = (
            F.array_position(typed_literal(list(vocab), "array<string>"), F.col(field))
            - 1
        )
        return F.coalesce(
            index.cast("int"), F.lit(vocab.index(None) if None in vocab else UNKNOWN)
        )

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add each one-hot field's :meth:`position` as ``*_enc`` and an in-vocabulary flag as ``*_seen``."""
        indexed_df = df.withColumns(
            {
                self.roles.encoded(field): self.position(field)
                for field in self.roles.one_hot
            }
        )
        seen_flags = {
            f"{field}_seen": F.col(self.roles.encoded(field)) != UNKNOWN
            for field in self.roles.one_hot
        }
        return indexed_df.withColumns(seen_flags)

    def matrix(self, features: pa.Array) -> np.ndarray:
        """Convert an Arrow column of feature arrays to a (columns, samples) design matrix, skipping null arrays."""
        inputs = (
            features.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.roles.fields))
        )
        return self.expand(np.ascontiguousarray(inputs.T))

    def matrices(self, features: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (slice, :meth:`matrix`) pairs in chunks whose size is bounded regardless of the column count."""
        step = max(1, MATRIX_CELLS // len(self.columns))
        return (
            (slice(i, i + step), self.matrix(features[i : i + step]))
            for i in range(0, len(features), step)
        )

    def expand(self, inputs: np.ndarray) -> np.ndarray:
        """Expand a (fields, samples) array into the one-hot encoded (columns, samples) design matrix."""
        blocks = [
            (
                values == np.arange(len(self.vocabularies[field]))[:, None]
                if field in self.vocabularies
                else values[None]
            )
            for field, values in zip(self.roles.fields, inputs)
        ]
        return np.concatenate(blocks, dtype=inputs.dtype)


@dataclass(frozen=True)
class Vocabulary:
    """Distributed fuel and province vocabularies, as a table of ``field``, ``category``, ``n`` and ``position``.

    Categories are sorted by code point, nulls last. ``widths`` holds each field's cardinality.
    """

    table: DataFrame
    widths: dict[str, int]
    sizes: dict[str, int]
    n_rows: int

    def span(self, field: str) -> range:
        """Return the range of column indices for ``field``."""
        return _field_index_range(field, self.widths)

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add ``fuel_position`` and ``province_position``, which are null for unseen categories."""

        def build_lookup(field: str) -> Lookup:
            vocab_df = self.table.filter(F.col("field") == field).select(
                "category", "position"
            )
            return Lookup(
                vocab_df.toDF(field, f"{field}_position"), (field,), self.sizes[field]
            )

        return join_lookups(df, *map(build_lookup, ONE_HOT))

    def bits(self, field: str) -> Column:
        """Return the field's one-hot vector as a string of '0' and '1'. Call :meth:`with_positions` first."""
        zeros = F.repeat(F.lit("0"), self.widths[field])
        return F.coalesce(
            F.overlay(zeros, F.lit("1"), F.col(f"{field}_position") + 1), zeros
        )


def _field_index_range(
    field: str, widths: dict[str, int], fields: tuple[str, ...] = FEATURES
) -> range:
    start = sum(widths.get(name, 1) for name in fields[: fields.index(field)])
    return range(start, start + widths.get(field, 1))


def _count_categories(df: DataFrame, fields: tuple[str, ...] = ONE_HOT) -> DataFrame:
    long_df = df.select(*fields).unpivot([], list(fields), "field", "category")
    return long_df.groupBy("field", "category").agg(F.count("*").alias("n"))


def fit_vocabulary(df: DataFrame) -> Vocabulary:
    """Fit distributed fuel and province vocabularies. Only per-field statistics are collected to the driver."""
    sorted_df = with_position(
        _count_categories(df), "field", F.asc_nulls_last("category")
    )
    stats_df = sorted_df.groupBy("field").agg(
        F.min("position"), F.count("*"), estimate_table_bytes(1, "category"), F.sum("n")
    )
    field_stats = dict.fromkeys(ONE_HOT, (0, 0, 0, 0)) | {
        field: stats for field, *stats in stats_df.collect()
    }
    offsets, widths, sizes, n_rows = (
        dict(zip(field_stats, stats)) for stats in zip(*field_stats.values())
    )
    position = (
        F.col("position")
        - typed_literal(offsets, "map<string, bigint>")[F.col("field")]
    )
    vocab_df = sorted_df.select(
        "field", "category", "n", position.cast("int").alias("position")
    )
    return Vocabulary(vocab_df, widths, sizes, n_rows[ONE_HOT[0]])


def fit_layout(df: DataFrame, roles: FeatureRoles = FeatureRoles()) -> Layout:
    """Collect the vocabularies into a layout for tree models, whose nodes reference the columns they split on."""
    counts = _count_categories(df, roles.one_hot).collect() if roles.one_hot else []
    ordered = sorted(counts, key=lambda row: (row.category is None, row.category))
    return Layout(
        {
            name: tuple(row.category for row in ordered if row.field == name)
            for name in roles.one_hot
        },
        roles,
    )
