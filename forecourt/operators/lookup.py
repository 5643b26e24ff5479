"""Skew-tolerant joins against lookup tables of any size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.runtime import checkpointed

BROADCAST_BYTES = 64 * 2**20

# Per-row hash table overhead, in bytes.
ROW_OVERHEAD = 48

# Key frequencies cannot be counted up front for a stream, so every key gets this many salt buckets.
STREAM_SALTS = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key. ``size`` is its estimated size in bytes."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int


def estimate_table_bytes(n_values: int | Column, text: str | None = None) -> Column:
    """Return an aggregate estimating table bytes, given ``n_values`` numbers per row and an optional ``text`` key."""
    key_bytes = F.lit(0) if text is None else F.coalesce(F.octet_length(text), F.lit(0))
    return F.sum(2 * key_bytes.cast("long") + 8 * n_values + ROW_OVERHEAD)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based on the size of a materialized table of numbers and numeric arrays."""
    array_sizes = [
        F.zeroifnull(F.array_size(name))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    n_bytes = (
        df.agg(
            estimate_table_bytes(sum(array_sizes, F.lit(len(df.columns)).cast("long")))
        ).first()[0]
        or 0
    )
    return df.hint("broadcast" if n_bytes <= BROADCAST_BYTES else "merge")


def join_lookups(df: DataFrame, *lookups: Lookup, reread: bool = False) -> DataFrame:
    """Left join each lookup table to ``df`` using null-safe key equality.

    Tables within ``BROADCAST_BYTES`` are broadcast. Larger ones use a single-shuffle salted join, which
    spreads each hot key over several tasks and replicates its lookup row to each.

    Set ``reread`` when scanning ``df`` twice is cheaper than shuffling it, e.g. if rows are replicated for many fits.
    A large table's most frequent keys are then also broadcast, and only the remaining rows are shuffled.
    """
    result = df
    for lookup in lookups:
        if lookup.size <= BROADCAST_BYTES:
            result = null_safe_join(result, F.broadcast(lookup.table), lookup.keys)
        elif df.isStreaming:
            result = _salted_join(result, lookup, None)
        else:
            counts_df = checkpointed(
                df.groupBy(_key_hash(df, lookup)).agg(F.count("*").alias("_rows"))
            )
            result = (
                _tiered_join(result, lookup, counts_df)
                if reread
                else _salted_join(result, lookup, _salts(counts_df))
            )
    return result


def null_safe_join(
    df: DataFrame, table: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Left join ``table`` to ``df`` on ``join_keys``, treating null keys as equal."""
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


def _key_hash(df: DataFrame, lookup: Lookup) -> Column:
    return F.xxhash64(
        *(F.col(key).cast(dict(df.dtypes)[key]) for key in lookup.keys)
    ).alias("_key")


def _tiered_join(df: DataFrame, lookup: Lookup, counts_df: DataFrame) -> DataFrame:
    max_broadcast_rows = BROADCAST_BYTES * lookup.table.count() // (2 * lookup.size)
    hot_keys_df = F.broadcast(
        counts_df.orderBy(F.desc("_rows"), "_key").limit(max_broadcast_rows)
    )
    hot_lookup_df = checkpointed(
        lookup.table.select("*", _key_hash(df, lookup)).join(
            hot_keys_df, "_key", "semi"
        )
    )
    hot_join_df = null_safe_join(df, F.broadcast(hot_lookup_df), lookup.keys)
    cold_join_df = _salted_join(
        hot_join_df.filter("_key is null").select(df.columns), lookup, _salts(counts_df)
    )
    return hot_join_df.filter("_key is not null").drop("_key").unionByName(cold_join_df)


def _salts(counts_df: DataFrame) -> DataFrame:
    """Return the hash and salt bucket count of each key with more than half an average partition's rows.

    Key frequencies sum to one, so there are fewer such keys than twice the number of shuffle partitions.
    """
    n_buckets = 2 * int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.ceil(
        F.col("_rows")
        * n_buckets
        / F.lit(counts_df.agg(F.sum("_rows")).first()[0] or 1)
    )
    return checkpointed(
        counts_df.select("_key", n_salts.alias("_salts")).filter("_salts > 1")
    )


def _salted_join(
    df: DataFrame, lookup: Lookup, salt_counts_df: DataFrame | None
) -> DataFrame:
    def with_salt_count(side_df: DataFrame) -> DataFrame:
        if salt_counts_df is None:
            return side_df.withColumn("_salts", F.lit(STREAM_SALTS).cast("long"))
        hashed_df = side_df.withColumn("_key", _key_hash(df, lookup))
        return (
            hashed_df.join(F.broadcast(salt_counts_df), "_key", "left")
            .fillna({"_salts": 1})
            .drop("_key")
        )

    row_hash = F.xxhash64(*(name for name, dtype in df.dtypes if "<" not in dtype))
    salted_df = (
        with_salt_count(df)
        .withColumn("_salt", F.pmod(row_hash, F.col("_salts")))
        .drop("_salts")
    )
    exploded_df = with_salt_count(lookup.table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return null_safe_join(
        salted_df, exploded_df.drop("_salts").hint("merge"), (*lookup.keys, "_salt")
    ).drop("_salt")
