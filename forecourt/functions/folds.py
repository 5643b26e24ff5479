"""Deterministic fold and bucket assignment by row key, independent of partitioning and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.domain import FOLDS, SEED


def shuffle_key(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniform 64-bit integer. Different salts give independent orderings."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def random_bucket(
    key: Column | str, salt: str, n_buckets: int, seed: int = SEED
) -> Column:
    """Hash ``key`` into one of ``n_buckets`` roughly equal-sized buckets, numbered from 0."""
    return F.pmod(shuffle_key(key, salt, seed), F.lit(n_buckets)).cast("int")


def outer_fold(key: Column | str, folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign a row to a pseudo-random holdout fold for cross-validation."""
    return random_bucket(key, "outer", folds, seed)


def inner_fold(key: Column | str, seed: int = SEED) -> Column:
    """Assign a training row to a pseudo-random fold for out-of-fold target encoding."""
    return random_bucket(key, "inner", FOLDS, seed)


def is_validation_row(key: Column | str) -> Column:
    """Return whether a row is in the fixed validation split, which covers one fifth of the ids."""
    return fold_from_id(key) == 0


def fold_from_id(key: Column | str, digit: int = 0) -> Column:
    """Use a base-five digit of the id (0 is the least significant) as a fold that is easy to verify by hand."""
    place_value = FOLDS**digit
    return F.floor(F.pmod(key, F.lit(place_value * FOLDS)) / place_value).cast("int")
