"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets share one representative; only representatives are bucketed.
2. Each bucket generates a star graph from its centre to every other member: n - 1 edges, not n^2 / 2.
3. Candidate edges are verified against the full shingle sets, then grouped into connected components.
4. Two members may match even if neither matches the centre. Buckets that still span several
   components generate additional stars, limited to members that exact bounds cannot prune.
   This search runs in bounded tiles, blocking on set partition digests where that cannot miss a match.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.hashing import mix
from forecourt.llm.arrays import list_array, sizes_to_offsets
from forecourt.llm.batches import map_batches, select_text_columns
from forecourt.llm.components import connected_components
from forecourt.llm.minhash import MinHashConfig, parity_bitmaps
from forecourt.llm.skew import skew_aware_join, tiled_join, join_endpoint_values
from forecourt.operators.lookup import broadcast_if_small
from forecourt.runtime import checkpointed

_FINGERPRINT_COLUMNS = ["sum", "mixed_sum"]

# Allowed partition counts for a shingle set. Finer partitions collide by chance more often than LSH buckets do.
_SPLITS = (1, 2, 4, 8, 16)


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased. ``component_id`` is the smallest id in
    the connected component, and that document is kept as a deterministic tie-break. Texts are never
    truncated; null or blank texts have no shingles and no links. Rows that share an id are treated as one
    document and get the same component. Rows with a null id have no links and no component, and are
    kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_text_columns(docs)
    schema = (
        "doc_id long, n_shingles long, sum long, mixed_sum long, buckets array<long>"
    )
    signatures = _with_representatives(
        checkpointed(map_batches(texts, partial(_compute_signatures, settings), schema))
    )

    members = _find_shared_bucket_members(
        signatures.filter("n_shingles > 0 and doc_id = leader")
    )
    candidate_texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "semi"
    )
    schema = "doc_id long, shingles array<long>, parity array<long>"
    shingle_sets = map_batches(
        candidate_texts, partial(_shingle_sets, settings), schema
    )
    shingle_sets = checkpointed(
        shingle_sets.withColumn("set_no", F.monotonically_increasing_id())
    )

    star_edges = _build_star_edges(members)
    components = connected_components(_verify_edges(star_edges, shingle_sets, settings))
    unresolved = _filter_cross_component_buckets(star_edges, components)
    if not unresolved.isEmpty():
        candidate_pairs = _build_candidate_pairs(
            _with_blocking_keys(
                _with_shared_shingle_counts(unresolved, shingle_sets), settings
            ),
            settings,
        )
        additional_edges = _verify_edges(
            _find_cross_component_edges(candidate_pairs, settings),
            shingle_sets,
            settings,
        )
        components = connected_components(components.union(additional_edges))

    assignments = skew_aware_join(
        signatures,
        components.toDF("leader", "component"),
        "leader",
        keep_unmatched=True,
    )
    component = F.coalesce("component", "leader")
    is_kept = F.col("doc_id").eqNullSafe(component)
    return assignments.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from :func:`near_duplicate_groups`, preserving all columns.

    Rows that share an id are treated as one document. If they differ, the row whose text sorts first is
    kept, with ties broken by the row's JSON serialisation.
    """
    groups_by_id = (
        near_duplicate_groups(docs, settings).dropna(subset="doc_id").groupBy("doc_id")
    )
    id_stats = groups_by_id.agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = checkpointed(id_stats.filter("not kept or n_rows > 1"))
    deduplicated = docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "semi")
        first_row = F.min_by(
            F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
        ).alias("row")
        deduplicated = deduplicated.union(
            duplicate_rows.groupBy("doc_id").agg(first_row).select("row.*")
        )
    return deduplicated.to(docs.schema.toNullable())


def _compute_signatures(
    settings: MinHashConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute each text's LSH buckets and two hash sums that form a 128-bit fingerprint of its shingle set."""
    sizes, hashes = settings.sets(batch["text"])
    buckets = settings.buckets(settings.signatures(sizes, hashes))
    sums = np.zeros((2, len(sizes)), np.int64)
    for total, terms in zip(sums, (hashes, mix(hashes))):
        total[sizes > 0] = np.add.reduceat(
            terms.view(np.int64), sizes_to_offsets(sizes)[:-1][sizes > 0]
        )
    columns = [
        batch["doc_id"],
        sizes,
        *sums,
        list_array(np.full(len(sizes), settings.bands), buckets.ravel()),
    ]
    return pa.record_batch(
        columns, ["doc_id", "n_shingles", *_FINGERPRINT_COLUMNS, "buckets"]
    )


def _shingle_sets(settings: MinHashConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes, hashes = settings.sets(batch["text"])
    columns = [
        batch["doc_id"],
        list_array(sizes, hashes.view(np.int64)),
        parity_bitmaps(sizes, hashes),
    ]
    return pa.record_batch(columns, ["doc_id", "shingles", "parity"])


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Add ``leader``, the smallest ``doc_id`` among documents with the same shingle set."""
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy(*_FINGERPRINT_COLUMNS)
    duplicate_groups = checkpointed(
        by_fingerprint.agg(
            F.min("doc_id").alias("leader"), F.count("doc_id").alias("n")
        ).filter("n > 1")
    )
    assignments = skew_aware_join(
        signatures,
        duplicate_groups.drop("n"),
        *_FINGERPRINT_COLUMNS,
        keep_unmatched=True
    )
    return assignments.withColumn(
        "leader", F.when(F.col("doc_id").isNotNull(), F.coalesce("leader", "doc_id"))
    )


def _find_shared_bucket_members(representatives: DataFrame) -> DataFrame:
    memberships = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = checkpointed(
        memberships.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    shared_memberships = skew_aware_join(memberships, shared_buckets, "bucket")
    return checkpointed(
        shared_memberships.groupBy("doc_id", "n_shingles").agg(
            F.collect_set("bucket").alias("buckets")
        )
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Connect each bucket's ``centre``, the member in the most shared buckets, to every other member.

    That member tends to be the original of its edited copies, and to be the centre in every band.
    """
    sort_key = F.struct(-F.size("buckets"), "doc_id").alias("standing")
    memberships = members.select(
        "doc_id", "n_shingles", sort_key, F.explode("buckets").alias("bucket")
    )
    centres = checkpointed(
        memberships.groupBy("bucket").agg(F.min("standing")["doc_id"].alias("centre"))
    )
    return skew_aware_join(memberships.drop("standing"), centres, "bucket").filter(
        "doc_id != centre"
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, settings: MinHashConfig
) -> Column:
    """Check whether the Jaccard similarity, ``overlap / (size + other_size - overlap)``, meets the threshold."""
    return (100 + settings.percent) * overlap.cast("long") >= settings.percent * (
        size.cast("long") + other_size
    )


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    pairs = join_endpoint_values(
        edges.select("doc_id", "centre"),
        shingle_sets.select("doc_id", "shingles"),
        settings.tile_rows,
    )
    overlap = F.size(F.array_intersect("doc_id_value", "centre_value"))
    is_match = _meets_jaccard_threshold(
        overlap, F.size("doc_id_value"), F.size("centre_value"), settings
    )
    return pairs.filter(is_match).select("doc_id", "centre")


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    key_stats = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return skew_aware_join(df, checkpointed(key_stats.filter("spans").select(key)), key)


def _filter_cross_component_buckets(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    memberships = star_edges.join(
        broadcast_if_small(components.toDF("doc_id", "component")), "doc_id", "left"
    )
    memberships = memberships.selectExpr(
        "bucket", "doc_id", "n_shingles", "coalesce(component, doc_id) as component"
    )
    return checkpointed(_filter_cross_component_keys(memberships, "bucket"))


def _with_shared_shingle_counts(
    memberships: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return one row per member shingle set, with its ``buckets``, ``parity`` bitmap and shared shingle statistics.

    ``reach`` counts the shingles shared with other components. Those shingles are hash-partitioned, and
    ``parts`` holds the XOR digest of each partition.
    """
    members = checkpointed(
        memberships.groupBy("doc_id", "component").agg(
            F.collect_set("bucket").alias("buckets")
        )
    )
    member_shingles = shingle_sets.join(
        broadcast_if_small(members.select("doc_id", "component")), "doc_id"
    )
    member_shingles = member_shingles.select(
        "set_no", "component", F.explode("shingles").alias("shingle")
    )
    partition_id = F.pmod("shingle", F.lit(_SPLITS[-1]))
    digests = F.array(
        *(
            F.bit_xor(F.when(partition_id == i, F.col("shingle")).otherwise(0))
            for i in range(_SPLITS[-1])
        )
    )
    shared_by_set = _filter_cross_component_keys(member_shingles, "shingle").groupBy(
        "set_no"
    )
    size = F.size("shingles").cast("long").alias("n_shingles")
    return (
        shared_by_set.agg(F.count("*").alias("reach"), digests.alias("parts"))
        .join(
            shingle_sets.select("set_no", "doc_id", size, "parity").hint("merge"),
            "set_no",
        )
        .join(members.hint("merge"), "doc_id")
        .drop("set_no")
    )


def _with_blocking_keys(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Add each member's blocking keys: ``visits`` to probe for centres, and ``hosts`` to index it as a centre.

    A member's ``slack`` is its share of the symmetric difference that the threshold allows, minus its
    shingles found in no other component. The shared shingles of a matching pair differ by at most their
    combined slack, and the member with more slack is the centre. If the partition count exceeds twice the
    centre's slack, at least one partition must be identical (Arasu, Ganti and Kaushik, 2006), so the centre
    is indexed by its partition digests. It falls back to its LSH buckets if it has too much slack or an
    empty partition. A member with negative slack cannot be a centre, so pages that add enough unique text
    to a common template generate no edges.
    """
    n_shared = F.col("reach")
    size = F.col("n_shingles")
    scale = 100 + settings.percent
    slack = (100 - settings.percent) * size - scale * (size - n_shared)
    base_digests = [F.col("parts")[i] for i in range(_SPLITS[-1])]
    digests_by_split = {
        n_parts: F.array(
            *(
                reduce(lambda acc, x: acc.bitwiseXOR(x), base_digests[i::n_parts])
                for i in range(n_parts)
            )
        )
        for n_parts in _SPLITS
    }
    selected_digests = F.coalesce(
        *(
            F.when(2 * slack < scale * n_parts, digests)
            for n_parts, digests in digests_by_split.items()
        )
    )
    index_keys = F.when(
        slack >= 0,
        F.when(~F.array_contains(selected_digests, 0), selected_digests).otherwise(
            F.col("buckets")
        ),
    )
    probe_keys = F.array_union(
        F.array_remove(F.concat(*digests_by_split.values()), 0), "buckets"
    )
    candidates = members.filter(
        _meets_jaccard_threshold(n_shared, size, n_shared, settings)
    )
    return checkpointed(
        candidates.withColumns(
            {"slack": slack, "hosts": index_keys, "visits": probe_keys}
        ).drop("parts", "buckets")
    )


def _build_candidate_pairs(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Join each member to every centre (the ``hub`` struct) indexed under one of its probe keys.

    Members of a blocking key's largest component are paired only with members of other components.
    """
    member_columns = members.drop("hosts", "visits").columns
    probes = members.select(*member_columns, F.explode("visits").alias("place"))
    centres = members.select(*member_columns, F.explode("hosts").alias("place"))
    component_sizes = probes.groupBy("place", "component").count().groupBy("place")
    largest_components = component_sizes.agg(
        F.max_by("component", "count").alias("largest"),
        F.count("*").alias("n_components"),
    )
    largest_components = checkpointed(
        largest_components.filter("n_components > 1").drop("n_components")
    )

    in_largest = F.col("component") == F.col("largest")
    target_in_largest = F.explode(
        F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    )
    probes = skew_aware_join(probes, largest_components, "place").select(
        *member_columns, "place", target_in_largest.alias("inside")
    )
    centres = skew_aware_join(centres, largest_components, "place").select(
        F.col("doc_id").alias("centre"),
        F.struct(*member_columns).alias("hub"),
        "place",
        in_largest.alias("inside"),
    )
    return tiled_join(probes, centres, ["place", "inside"], settings.tile_rows)


def _difference_lower_bound(smaller: Column, larger: Column) -> Column:
    """Compute a lower bound on the size of two sets' symmetric difference from their parity bitmaps."""

    def count_differing_bits(word: Column, index: Column) -> Column:
        upper_half = F.zeroifnull(F.get(larger, index + F.size(smaller)))
        return F.bit_count(word.bitwiseXOR(larger[index]).bitwiseXOR(upper_half))

    is_comparable = F.size(larger).between(F.size(smaller), 2 * F.size(smaller))
    return F.when(
        is_comparable,
        F.aggregate(
            F.transform(smaller, count_differing_bits), F.lit(0), lambda acc, x: acc + x
        ),
    ).otherwise(0)


def _find_cross_component_edges(
    candidate_pairs: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the cross-component edges that pass both the shared shingle count and parity bitmap bounds."""
    centre = F.col("hub")
    size = F.col("n_shingles")
    parity = F.col("parity")
    min_difference = F.when(
        centre["n_shingles"] <= size, _difference_lower_bound(centre["parity"], parity)
    )
    min_difference = min_difference.otherwise(
        _difference_lower_bound(parity, centre["parity"])
    )
    return (
        candidate_pairs.filter(F.col("component") != centre["component"])
        .filter(
            F.struct("slack", "doc_id") < F.struct(centre["slack"], centre["doc_id"])
        )
        .filter(
            _meets_jaccard_threshold(
                F.least("reach", centre["reach"]), size, centre["n_shingles"], settings
            )
        )
        .filter(
            _meets_jaccard_threshold(
                F.floor((size + centre["n_shingles"] - min_difference) / 2),
                size,
                centre["n_shingles"],
                settings,
            )
        )
        .select("doc_id", "centre")
    )
