"""Group near-duplicate embeddings using a product-quantised inverted index (IVF-PQ) and exact reranking.

Identical vectors are deduplicated before indexing. Each vector is a resident of its home inverted list
and a visitor of the lists it probes, which receive only its PQ codes. Lists are partitioned into tiles
of bounded size, and each tile computes approximate distances between its visitors and residents. Full
vectors are fetched for exact cosine similarity only for the resulting candidates. Tiles return link
counts and a spanning forest rather than individual pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    binary_array,
    enumerate_runs,
    list_array,
    get_bytes_and_offsets,
)
from forecourt.llm.batches import map_batches
from forecourt.llm.components import connected_components, contract_edges
from forecourt.llm.quantiser import SUBSPACE_DIMENSIONS, Quantiser
from forecourt.llm.skew import skew_aware_join, explode_salts, assign_salt
from forecourt.operators.lookup import broadcast_if_small
from forecourt.operators.sampling import draw_sample
from forecourt.runtime import checkpointed

_SAMPLE_ROWS_PER_LIST = 16
_ROUNDING_TOLERANCE = 1e-4
_TILE_KEY_COLUMNS = ["space", "list_no", "visitor_block", "resident_block"]
_ASSIGNMENT_COLUMNS = [*_TILE_KEY_COLUMNS, "vector_no", "home"]
_RERANK_SCHEMA = pa.schema(
    {"leader": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)


@dataclass(frozen=True)
class VectorSearchConfig:
    """Vector search settings. Two vectors match if their cosine similarity is at least ``min_cosine``.

    The index is fitted on at most ``sample_rows`` distinct vectors. The number of inverted lists is the
    square root of the distinct vector count, capped at 1/16 of the sample size, so increase
    ``sample_rows`` as the table grows. A neighbour in a random direction crosses a list boundary by about
    radius / sqrt(dimensions). Lists with a boundary within ``probe_depth`` times that distance are
    probed, with a minimum of ``min_probes`` lists.
    """

    min_cosine: float = 0.93
    sample_rows: int = 16_384
    probe_depth: float = 3.5
    min_probes: int = 8
    tile_rows: int = 1_024

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.min_cosine)


def group_similar_embeddings(
    vectors: DataFrame, settings: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are compared only if they have the same ``label`` and ``embedding`` length. Every link is
    verified in double precision. ``component_id`` is the smallest id in the connected component, and that
    row is kept. Rows with a null id, label or vector, or with an empty, zero or non-finite vector, have
    no links and are kept. Repeated rows are linked like any other duplicates. Other columns are
    ignored, and empty input produces empty output.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(_is_valid_vector(), F.xxhash64("label", F.size("embedding"))).alias(
            "space"
        ),
    )
    distinct_vectors = checkpointed(
        rows.dropna(subset="space")
        .groupBy("space", "embedding")
        .agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"))
    )
    matches = distinct_vectors.selectExpr(
        "leader", "copies - 1 as n_links", "leader as root"
    ).filter("n_links > 0")
    if n_distinct := distinct_vectors.count():
        quantiser = _fit_quantiser(distinct_vectors, n_distinct, settings)
        candidate_tiles = _find_candidates(
            _index_vectors(distinct_vectors, quantiser, settings), quantiser, settings
        ).groupBy(*_TILE_KEY_COLUMNS)
        reranked = candidate_tiles.applyInArrow(
            lambda tile: _rerank(settings, tile), matches.schema.toNullable()
        )
        matches = checkpointed(matches.union(reranked))

    link_counts = checkpointed(
        matches.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
    )
    components = connected_components(
        matches.filter("leader != root").select("leader", "root")
    )
    fingerprint = {
        f"hash_{salt}": F.xxhash64(F.lit(salt), "space", "embedding")
        for salt in range(2)
    }
    duplicate_groups = (
        distinct_vectors.filter("copies > 1")
        .withColumns(fingerprint)
        .select(*fingerprint, "leader")
    )
    fingerprinted = rows.withColumns(fingerprint).select("vec_id", *fingerprint)
    assignments = skew_aware_join(
        fingerprinted, duplicate_groups, *fingerprint, keep_unmatched=True
    )
    assignments = assignments.select(
        "vec_id", F.coalesce("leader", "vec_id").alias("leader")
    )
    for lookup in (link_counts, components.toDF("leader", "component")):
        assignments = skew_aware_join(
            assignments, lookup, "leader", keep_unmatched=True
        )
    component = F.coalesce("component", "leader")
    return assignments.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _pad_and_scale(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 rows, zero-padded to whole subspaces and scaled by a power of two to avoid rounding error."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    vectors = np.zeros(
        (
            len(lengths),
            SUBSPACE_DIMENSIONS * math.ceil(lengths.max() / SUBSPACE_DIMENSIONS),
        )
    )
    vectors[enumerate_runs(lengths)] = pc.list_flatten(embeddings).to_numpy()
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _pad_and_scale(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_quantiser(
    distinct_vectors: DataFrame, n_distinct: int, settings: VectorSearchConfig
) -> Quantiser:
    sample = _unit_vectors(
        draw_sample(distinct_vectors, settings.sample_rows, "leader").toArrow()[
            "embedding"
        ]
    )
    return Quantiser.fit(
        sample,
        max(1, min(math.isqrt(n_distinct), len(sample) // _SAMPLE_ROWS_PER_LIST)),
    )


def _index_vectors(
    distinct_vectors: DataFrame, quantiser: Quantiser, settings: VectorSearchConfig
) -> DataFrame:
    """Add ``vector_no``, PQ ``codes``, quantisation ``error`` and the ``lists`` to probe, home list first.

    Each pair is searched only in the higher-numbered of its two home lists to avoid double counting.
    """
    probe_radius = settings.radius * min(
        1, settings.probe_depth / math.sqrt(quantiser.centres.shape[1])
    )

    def index_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = quantiser.project(_unit_vectors(batch["embedding"]))
        home_lists, probe_mask = quantiser.probes(
            vectors, probe_radius, settings.min_probes
        )
        probe_mask &= np.arange(probe_mask.shape[1]) >= home_lists[:, None]
        codes, error = quantiser.encode(vectors, home_lists)
        return (
            batch.append_column(
                "lists",
                list_array(
                    probe_mask.sum(axis=1), probe_mask.nonzero()[1].astype(np.int32)
                ),
            )
            .append_column(
                "codes",
                binary_array(np.full(len(codes), codes.shape[1]), codes.ravel()),
            )
            .append_column("error", pa.array(error))
        )

    schema = f"{distinct_vectors.schema.toNullable().toDDL()}, lists array<int>, codes binary, error float"
    return checkpointed(
        map_batches(distinct_vectors, index_batch, schema).withColumn(
            "vector_no", F.monotonically_increasing_id()
        )
    )


def _build_tiles(indexed: DataFrame, tile_rows: int) -> DataFrame:
    """Salt each list's visitors and residents into blocks, replicated so that each block pair forms one tile.

    Resident rows hold the ``embedding``. Visitor rows hold the ``home`` list, ``codes`` and ``error`` instead.
    """
    home_list = F.col("lists")[0]
    probed_list = F.explode("lists").alias("list_no")
    residents = indexed.select(
        "space", home_list.alias("list_no"), "vector_no", "embedding"
    )
    visitors = indexed.select(
        "space", probed_list, "vector_no", home_list.alias("home"), "codes", "error"
    )
    block_counts = visitors.groupBy("space", "list_no").agg(
        F.ceil(F.count("*") / tile_rows).alias("visitor_blocks"),
        F.ceil(F.count_if(F.col("home") == F.col("list_no")) / tile_rows).alias(
            "resident_blocks"
        ),
    )
    block_counts = checkpointed(block_counts.filter("resident_blocks > 0"))

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return skew_aware_join(df, block_counts, "space", "list_no").select(
            *df.columns,
            assign_salt(F.col(f"{side}_blocks"), "vector_no").alias(f"{side}_block"),
            explode_salts(F.col(f"{other_side}_blocks")).alias(f"{other_side}_block"),
        )

    return assign_blocks(visitors, "visitor", "resident").unionByName(
        assign_blocks(residents, "resident", "visitor"), True
    )


def _find_candidates(
    indexed: DataFrame, quantiser: Quantiser, settings: VectorSearchConfig
) -> DataFrame:
    """Return each tile's candidate visitors and residents, joined to their full embeddings."""
    tiles = _build_tiles(indexed, settings.tile_rows)
    schema = tiles.select(*_ASSIGNMENT_COLUMNS).schema.toNullable()
    candidates = tiles.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
        lambda tile: _shortlist_tile(quantiser, settings, tile), schema
    )
    vectors = indexed.select("vector_no", "leader", "copies", "embedding")
    return vectors.join(broadcast_if_small(checkpointed(candidates)), "vector_no")


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's visitors, residents and a pair mask that excludes self-pairs and mirrored same-list pairs."""
    visitors = tile.filter(tile["home"].is_valid())
    residents = tile.filter(tile["home"].is_null())
    is_cross_list = visitors["home"].to_numpy() != visitors["list_no"].to_numpy()
    is_ordered = (
        visitors["vector_no"].to_numpy()[:, None] < residents["vector_no"].to_numpy()
    )
    return visitors, residents, is_cross_list[:, None] | is_ordered


def _shortlist_tile(
    quantiser: Quantiser, settings: VectorSearchConfig, tile: pa.Table
) -> pa.Table:
    """Return the endpoints of candidate pairs, allowing for quantisation error to avoid false negatives."""
    visitors, residents, pair_mask = _split_tile(tile)
    if pair_mask.any():
        codes = np.frombuffer(
            get_bytes_and_offsets(visitors["codes"].combine_chunks())[0], np.uint8
        ).reshape(len(pair_mask), -1)
        queries = quantiser.project(_unit_vectors(residents["embedding"]))
        approx_distances = quantiser.distances(
            queries, visitors["home"].to_numpy(), codes
        )
        pair_mask &= (
            approx_distances
            <= np.square(settings.radius + visitors["error"].to_numpy())[:, None]
            + _ROUNDING_TOLERANCE
        )
    endpoints = [
        visitors.select(_ASSIGNMENT_COLUMNS).filter(pair_mask.any(axis=1)),
        residents.select(_ASSIGNMENT_COLUMNS).filter(pair_mask.any(axis=0)),
    ]
    return pa.concat_tables(endpoints)


def _rerank(settings: VectorSearchConfig, tile: pa.Table) -> pa.Table:
    """Compute exact cosines and return each linked vector's link count and smallest connected id within the tile."""
    visitors, residents, pair_mask = _split_tile(tile)
    left = _pad_and_scale(visitors["embedding"])
    right = _pad_and_scale(residents["embedding"])
    cosines = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    visitor_idx, resident_idx = np.nonzero(pair_mask & (cosines >= settings.min_cosine))
    endpoints = (
        visitors["leader"].to_numpy()[visitor_idx],
        residents["leader"].to_numpy()[resident_idx],
    )
    neighbour_counts = (
        residents["copies"].to_numpy()[resident_idx],
        visitors["copies"].to_numpy()[visitor_idx],
    )
    node_ids, inverse_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
    merged_ids, merged_roots = contract_edges(*endpoints)
    roots = node_ids.copy()
    roots[np.searchsorted(node_ids, merged_ids)] = merged_roots
    return pa.table(
        [
            node_ids,
            np.bincount(inverse_idx, np.concatenate(neighbour_counts)).astype(np.int64),
            roots,
        ],
        schema=_RERANK_SCHEMA,
    )
