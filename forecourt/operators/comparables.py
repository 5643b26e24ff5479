"""Find comparable adverts for a valuation: the nearest by mileage with the same make, model, fuel and age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.lookup import Lookup, join_lookups, estimate_table_bytes
from forecourt.runtime import checkpointed

MATCH_KEYS = ("mark", "model", "fuel", "age")
NUM_COMPARABLES = 5

# Approximate number of rows (adverts plus cars) that each task sorts by mileage.
MAX_SORT_ROWS = 2**18


def with_comparables(
    cars_df: DataFrame, clean_adverts_df: DataFrame, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Add the count of adverts matching on ``MATCH_KEYS`` as ``n_matches``, and the ``k`` nearest as ``comparables``.

    Comparables are structs of ``mileage_gap``, ``advert_id`` and ``price``, sorted by those fields.
    Null keys never match.

    To avoid joining each car to all its matches, both sides are reduced to one row per match key and mileage.
    The cleaning bounds limit this to a million mileages per key regardless of table size. A single sort then
    places each queried mileage next to the nearest advertised ones.
    """
    join_keys = [*MATCH_KEYS, "mileage"]
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy("advert_id")
    )
    offers_df = (
        clean_adverts_df.select(
            *join_keys, "advert_id", "price", row_number.alias("place")
        )
        .filter(F.col("place") <= k)
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("mileage", "advert_id", "price")).alias("offers"))
    )
    match_counts_df = checkpointed(
        clean_adverts_df.groupBy(*MATCH_KEYS).agg(F.count("*").alias("n_matches"))
    )
    n_rows = (match_counts_df.agg(F.sum("n_matches")).first()[0] or 0) + cars_df.count()
    n_partitions = max(
        cars_df.sparkSession.sparkContext.defaultParallelism,
        n_rows // MAX_SORT_ROWS + 1,
    )
    window_sql = f"ignore nulls over (partition by {', '.join(MATCH_KEYS)} order by mileage, is_asked)"
    neighbours = [
        F.expr(f"{fn}(offers, {i + 1}) {window_sql}")
        for fn in ("lag", "lead")
        for i in range(k)
    ]
    candidates = F.transform(
        F.flatten(F.array_compact("near")),
        lambda offer: F.struct(
            F.abs(offer["mileage"] - F.col("mileage")).alias("mileage_gap"),
            offer["advert_id"].alias("advert_id"),
            offer["price"].alias("price"),
        ),
    )
    nearest_df = checkpointed(
        offers_df.unionByName(
            cars_df.select(*join_keys).dropna().distinct(), allowMissingColumns=True
        )
        .repartition(n_partitions, *MATCH_KEYS)
        .withColumn("is_asked", F.col("offers").isNull())
        .withColumn("near", F.array(*neighbours))
        .filter("is_asked")
        .select(
            *join_keys, F.slice(F.sort_array(candidates), 1, k).alias("comparables")
        )
        .join(match_counts_df.hint("merge"), list(MATCH_KEYS))
    )
    n_bytes = (
        nearest_df.withColumn("key", F.concat(*MATCH_KEYS[:-1]))
        .agg(estimate_table_bytes(5 * k + 8, "key"))
        .first()[0]
        or 0
    )
    return join_lookups(cars_df, Lookup(nearest_df, tuple(join_keys), n_bytes)).fillna(
        {"n_matches": 0}
    )
