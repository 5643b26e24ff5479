"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Anchor blocks are crossed with candidate blocks to form tiles, and a matrix product scores every pair in
a tile. Scores are packed into composite keys of (anchor, descending score, id) and sorted by the shuffle.
A single scan of an anchor's keys opens a score window at each positive and fills it with subsequent negatives.

A pair outside its tile's top k cannot be in the global top k, so it is pruned before the shuffle.
Pruning needs the windows up front, so an initial pass with the same sort finds the positives.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import binary_array, enumerate_runs
from forecourt.runtime import checkpointed

# Number of pairs scored at a time within a tile.
_PAIRS_PER_BATCH = 2**20

_INT64_MAX = 2**63 - 1
_EXCLUDED_SCORE = -_INT64_MAX - 1
_SIGN_BIT = 2**63
_KEY_FORMAT = ">4Q"
_TRIPLES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` per anchor, each with up to ``negatives`` in its score window.

    The window spans ``low_percent`` to ``high_percent`` of the positive's score, inclusive. Each component
    x is quantised to floor(``scale`` * x). A block of vectors uses about ``block_bytes`` of task memory.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    block_bytes: int = 16 * 2**20

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.block_bytes) < 1:
            raise ValueError(f"counts must be positive: {self}")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(f"the window must lie between 0 and 100 percent: {self}")

    def window(self, score):
        """Return the inclusive score bounds for a negative. Divides by 100 first to avoid overflow."""
        quotient, remainder = divmod(score, 100)
        min_score = self.low_percent * quotient - (-self.low_percent * remainder) // 100
        return (
            min_score,
            self.high_percent * quotient + self.high_percent * remainder // 100,
        )


class Pair(NamedTuple):
    anchor_id: int
    score: int
    is_negative: bool
    vec_id: int


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, settings: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triples with both scores and the negative's ``rank``.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` may also reference its other
    columns. The score is the integer inner product with the anchor. Rows are ranked by descending score,
    with ties broken by ascending id. Positives are the top-ranked rows with the anchor's label, excluding
    the anchor itself; a positive that scores below zero has an empty window.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest label and vector. Short vectors are zero-padded, and scores
    are clamped to 64 bits. The result is empty if there are no rows or no anchors.
    """
    valid_df = checkpointed(_select_valid_vectors(vectors, is_anchor))
    n_rows, n_anchors, n_dims = valid_df.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
    ).first()
    spark = valid_df.sparkSession
    rows_per_block = max(1, settings.block_bytes // (8 * (n_dims or 1)))
    n_anchor_blocks = max(1, math.ceil(n_anchors / rows_per_block))
    n_row_blocks = max(
        math.ceil(n_rows / rows_per_block),
        math.ceil(spark.sparkContext.defaultParallelism / n_anchor_blocks),
    )
    candidates = _assign_tiles(
        valid_df.withColumn("is_anchor", F.lit(False)),
        "row_block",
        n_row_blocks,
        n_anchor_blocks,
    )

    def run_scoring_pass(
        anchors: DataFrame, select_pairs: Callable, reducer: Callable, schema: str
    ) -> DataFrame:
        tiles = _assign_tiles(
            anchors, "anchor_block", n_anchor_blocks, n_row_blocks
        ).unionByName(candidates, True)
        keys = tiles.groupBy("anchor_block", "row_block").applyInArrow(
            lambda tile: _tile_keys(tile, select_pairs, settings), "key binary"
        )
        return _map_with_secondary_sort(keys, partial(reducer, settings), schema)

    anchors = valid_df.filter("is_anchor")
    positives_df = run_scoring_pass(
        anchors,
        _select_top_positives,
        _positive_scores,
        "vec_id long, positive_scores array<long>",
    )
    return run_scoring_pass(
        anchors.join(checkpointed(positives_df).hint("merge"), "vec_id"),
        _select_window_candidates,
        _generate_triples,
        _TRIPLES_SCHEMA,
    )


def _select_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    row = F.struct("label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor"))
    return (
        vectors.filter(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
        )
        .select(F.col("vec_id").cast("long"), row.alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _assign_tiles(
    df: DataFrame, block_col: str, n_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Assign each row to a block and replicate it across tiles. Hashing by id avoids skew from frequent labels or vectors."""
    [other_block_col] = {"anchor_block", "row_block"} - {block_col}
    blocked_df = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    return blocked_df.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def _tile_keys(
    tile: pa.Table, select_pairs: Callable, settings: MiningConfig
) -> pa.Table:
    """Score every pair in a tile and return the sort keys of those selected by ``select_pairs``."""
    tile = tile.sort_by(
        [("is_anchor", "descending"), ("vec_id", "ascending")]
    ).combine_chunks()
    n_anchors = pc.sum(tile["is_anchor"]).as_py()
    ids = tile["vec_id"].to_numpy()
    labels = tile["label"].chunk(0).dictionary_encode().indices.to_numpy()
    quantised = np.floor(
        np.clip(_pad_lists(tile["embedding"], 0.0), -_INT64_MAX, _INT64_MAX)
        * settings.scale
    )
    positive_scores = (
        _pad_lists(tile["positive_scores"][:n_anchors], -_INT64_MAX)
        if "positive_scores" in tile.schema.names
        else None
    )

    chunks = [np.empty((0, 4), np.int64)]
    batch_size = max(1, _PAIRS_PER_BATCH // len(ids))
    for start in range(0, n_anchors if n_anchors < len(ids) else 0, batch_size):
        anchors = slice(start, min(start + batch_size, n_anchors))
        candidates = slice(n_anchors, None)
        scores = _inner_products(quantised[anchors], quantised[candidates])
        scores[ids[anchors, None] == ids[candidates]] = _EXCLUDED_SCORE
        is_negative = labels[anchors, None] != labels[candidates]
        anchor_idx, candidate_idx = np.nonzero(
            select_pairs(
                settings,
                scores,
                is_negative,
                None if positive_scores is None else positive_scores[anchors],
            )
        )
        chunks.append(
            np.stack(
                [
                    ids[anchors][anchor_idx],
                    -scores[anchor_idx, candidate_idx],
                    is_negative[anchor_idx, candidate_idx],
                    ids[candidates][candidate_idx],
                ],
                axis=1,
            )
        )
    fields = (np.concatenate(chunks).view(np.uint64) ^ np.uint64(_SIGN_BIT)).astype(
        ">u8"
    )
    sizes = np.full(len(fields), struct.calcsize(_KEY_FORMAT))
    return pa.table({"key": binary_array(sizes, fields.ravel().view(np.uint8))})


def _pad_lists(lists: pa.ChunkedArray, fill_value: float | int) -> np.ndarray:
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(sizes), sizes.max(initial=0)), fill_value)
    matrix[enumerate_runs(sizes)] = pc.list_flatten(lists).to_numpy()
    return matrix


def _inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using float64 when no sum can exceed its 53-bit precision."""
    if (
        np.abs(anchors).sum(axis=1).max()
        * max(candidates.max(initial=0), -candidates.min(initial=0))
        < 2**53
    ):
        return (anchors @ candidates.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(anchors) @ to_python_int(candidates).T, -_INT64_MAX, _INT64_MAX
    ).astype(np.int64)


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each anchor's top ``k`` eligible scores. Columns are sorted by id, so ties go to the smallest id."""
    remaining = np.where(eligible, scores, _EXCLUDED_SCORE)
    mask = np.zeros(scores.shape, bool)
    for _ in range(k):
        max_idx = np.arange(len(scores)), remaining.argmax(axis=1)
        mask[max_idx] |= remaining[max_idx] != _EXCLUDED_SCORE
        remaining[max_idx] = _EXCLUDED_SCORE
    return mask


def _select_top_positives(
    settings: MiningConfig,
    scores: np.ndarray,
    differs: np.ndarray,
    _: np.ndarray | None,
) -> np.ndarray:
    return _top_k_mask(scores, ~differs, settings.positives)


def _select_window_candidates(
    settings: MiningConfig,
    scores: np.ndarray,
    differs: np.ndarray,
    positives: np.ndarray,
) -> np.ndarray:
    """Return a mask of the positives in this tile and the tile's top negatives in each positive's window."""
    mask = _top_k_mask(
        scores,
        ~differs & (scores >= positives.min(axis=1, keepdims=True)),
        settings.positives,
    )
    for min_score, max_score in zip(*settings.window(positives.T[:, :, None])):
        mask |= _top_k_mask(
            scores,
            differs & (scores >= min_score) & (scores <= max_score),
            settings.negatives,
        )
    return mask


def _map_with_secondary_sort(
    keys: DataFrame, reducer: Callable[[Iterator[Pair]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Partition keys by anchor, sort within partitions, and stream each anchor's pairs to ``reducer`` in order."""

    def process_partition(entries: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
        for _, pairs in groupby(
            (_unpack_key(key) for key, _ in entries), lambda pair: pair.anchor_id
        ):
            yield from reducer(pairs)

    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_rdd = keys.rdd.map(lambda row: (bytes(row.key), None))
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        n_partitions, lambda key: zlib.crc32(key[:8])
    )
    return keys.sparkSession.createDataFrame(
        sorted_rdd.mapPartitions(process_partition), schema, verifySchema=False
    )


def _unpack_key(key: bytes) -> Pair:
    """Decode a sort key. On equal scores a positive sorts before negatives, since its window may include its own score."""
    anchor_id, negated_score, is_negative, vec_id = (
        field - _SIGN_BIT for field in struct.unpack(_KEY_FORMAT, key)
    )
    return Pair(anchor_id, -negated_score, bool(is_negative), vec_id)


def _positive_scores(settings: MiningConfig, pairs: Iterator[Pair]) -> Iterator[tuple]:
    top_pairs = list(islice(pairs, settings.positives))
    yield top_pairs[0].anchor_id, [pair.score for pair in top_pairs]


def _generate_triples(settings: MiningConfig, pairs: Iterator[Pair]) -> Iterator[tuple]:
    """Yield one anchor's triples, holding only its positives and a count of negatives for each in memory."""
    negative_counts: dict[Pair, int] = {}
    for pair in pairs:
        if not pair.is_negative:
            if len(negative_counts) < settings.positives:
                negative_counts[pair] = 0
            continue
        for positive, count in negative_counts.items():
            min_score, max_score = settings.window(positive.score)
            if count < settings.negatives and min_score <= pair.score <= max_score:
                negative_counts[positive] = count + 1
                yield pair.anchor_id, positive.vec_id, count + 1, pair.vec_id, positive.score, pair.score
