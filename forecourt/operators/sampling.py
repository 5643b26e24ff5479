"""Deterministic, exact-size sampling and fold assignment based only on row keys and a seed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.domain import FOLDS, SEED
from forecourt.functions.folds import shuffle_key
from forecourt.operators.ranking import with_position


def draw_sample(
    df: DataFrame, size: int, key: str = "advert_id", seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest hashes. Rows far above the expected cut-off are filtered out
    first; otherwise every partition would send ``size`` rows to the final merge. The margin is
    over ten standard deviations, so the probability that the filter affects the result is below 1e-20.
    """
    row_hash = shuffle_key(key, "sample", seed)
    candidate_count = size + 10 * math.isqrt(size) + 100
    total_count = df.count()
    if candidate_count < total_count:
        df = df.filter(row_hash <= 2**64 * candidate_count // total_count - 2**63)
    return df.orderBy(row_hash, key).limit(size)


def assign_equal_folds(
    df: DataFrame, key: str = "advert_id", num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign ``fold`` round-robin in hash order, so fold sizes differ by at most one."""
    indexed_df = with_position(df, shuffle_key(key, "deal", seed), key)
    return indexed_df.select(
        *df.columns, (F.col("position") % num_folds).cast("int").alias("fold")
    )
