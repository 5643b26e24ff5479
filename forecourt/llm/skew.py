"""Skew-resistant joins for when one hot key, such as a line or a bucket, accounts for much of the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators import lookup
from forecourt.runtime import checkpointed


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join ``df`` to a materialised numeric lookup table whose keys are unique and non-null.

    The lookup table is broadcast if its measured size is within the threshold. Otherwise hot keys are
    salted across as many tasks as needed.
    """
    size_bytes = (
        lookup_df.agg(lookup.estimate_table_bytes(len(lookup_df.columns))).first()[0]
        or 0
    )
    if size_bytes <= lookup.BROADCAST_BYTES:
        joined = df.join(
            F.broadcast(lookup_df),
            list(join_keys),
            "left" if keep_unmatched else "inner",
        )
    else:
        joined = lookup.join_lookups(
            df,
            lookup.Lookup(
                lookup_df.withColumn("_matched", F.lit(True)), join_keys, size_bytes
            ),
        )
        joined = joined if keep_unmatched else joined.filter("_matched")
    return joined.select(*df.columns, *lookup_df.drop(*join_keys).columns)


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Inner join in tiles of about ``tile_rows`` rows per side, regardless of key skew.

    Each side is hashed into blocks by its first column. For each key, every (``left_block``, ``right_block``)
    pair is joined exactly once. Keys missing from either side are dropped before the tiles are shuffled.
    """
    is_left = F.col("is_left")
    tagged_keys = left.select(*join_keys, F.lit(True).alias("is_left")).union(
        right.select(*join_keys, F.lit(False))
    )
    block_counts = tagged_keys.groupBy(*join_keys).agg(
        F.ceil(F.count_if(is_left) / tile_rows).alias("left_blocks"),
        F.ceil(F.count_if(~is_left) / tile_rows).alias("right_blocks"),
    )
    matched_block_counts = checkpointed(
        block_counts.filter("left_blocks > 0 and right_blocks > 0")
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return skew_aware_join(df, matched_block_counts, *join_keys).select(
            *df.columns,
            assign_salt(F.col(f"{side}_blocks"), df.columns[0]).alias(f"{side}_block"),
            explode_salts(F.col(f"{other_side}_blocks")).alias(f"{other_side}_block"),
        )

    tile_keys = [*join_keys, "left_block", "right_block"]
    return salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left").hint("merge"), tile_keys
    )


def join_endpoint_values(
    edges: DataFrame, values: DataFrame, edges_per_replica: int
) -> DataFrame:
    """Deduplicate ``edges`` and add an ``x_value`` column for each of its two id columns ``x``.

    ``values`` has an id column and a value column. The value of a high-degree id is replicated across
    tasks, once per ``edges_per_replica`` edges.
    """
    endpoints = edges.columns
    edges = checkpointed(edges.distinct())
    degrees = (
        edges.select(F.explode(F.array(*endpoints)).alias("id")).groupBy("id").count()
    )
    hot_keys = checkpointed(
        degrees.select(
            "id", F.ceil(F.col("count") / edges_per_replica).alias("n")
        ).filter("n > 1")
    )
    n_replicas = F.coalesce("n", F.lit(1))
    replicas = skew_aware_join(
        values.toDF("id", "value"), hot_keys, "id", keep_unmatched=True
    )
    replicas = replicas.select("id", explode_salts(n_replicas), "value")
    for endpoint, other_endpoint in (endpoints, endpoints[::-1]):
        edges = skew_aware_join(
            edges, hot_keys.toDF(endpoint, "n"), endpoint, keep_unmatched=True
        )
        edges = edges.withColumn(
            f"{endpoint}_copy", assign_salt(n_replicas, other_endpoint)
        ).drop("n")
    for endpoint in endpoints:
        salt_col = f"{endpoint}_copy"
        edges = edges.join(
            replicas.toDF(endpoint, salt_col, f"{endpoint}_value").hint("merge"),
            [endpoint, salt_col],
        ).drop(salt_col)
    return edges


def assign_salt(n_salts: Column, hash_col: str) -> Column:
    """Return a salt in [0, ``n_salts``) derived from the hash of ``hash_col``."""
    return F.pmod(F.xxhash64(hash_col), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Replicate the row once for each salt in [0, ``n_salts``)."""
    return F.explode(F.sequence(F.lit(0), n_salts - 1))
