"""Benchmark contamination detection using a positional inverted index of the corpus.

A single index scan selects the posting lists for the benchmark's terms. Each shard of a few segments
is then cogrouped with each benchmark block, and every window of every item is matched by intersecting
posting lists, rarest term first. Neither the corpus nor the benchmark needs to fit on a single node.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import enumerate_runs, sizes_to_offsets
from forecourt.llm.batches import map_batches
from forecourt.llm.postings import (
    InvertedIndex,
    PostingLists,
    build_index,
    tokenize_for_index,
)
from forecourt.llm.skew import explode_salts, assign_salt
from forecourt.operators import lookup
from forecourt.runtime import checkpointed, scratch_folder

WINDOW_WORDS = 13
MIN_PERCENT = 5

# Approximate text size of a benchmark block. Each block is replicated to every shard.
BLOCK_BYTES = 2 * 2**20
SHARD_WORDS = 2**22

# Salts per term when the term table is too large to broadcast, to limit join skew from frequent terms.
TERM_SALTS = 64


class _Windows(NamedTuple):
    """Sliding word windows for a block of benchmark items.

    For each window width, ``by_width`` holds the item index of each window and a matrix of indices into
    ``terms``, with one row per window.
    """

    item_ids: pa.Array
    terms: pa.BinaryArray
    by_width: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words = tokenize_for_index(items["text"].combine_chunks())
        terms = words.strings().dictionary_encode()
        widths = np.minimum(words.counts, window_words)
        by_width = []
        for width in np.unique(widths[widths > 0]):
            item_indices, offsets = enumerate_runs(
                (widths == width) * (words.counts - width + 1)
            )
            by_width.append(
                (
                    item_indices,
                    terms.indices.to_numpy()[
                        (words.first[item_indices] + offsets)[:, None]
                        + np.arange(width)
                    ],
                )
            )
        return cls(items["item_id"].combine_chunks(), terms.dictionary, by_width)


def find_matches(
    index: InvertedIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find benchmark windows in the index, returning ``doc_id``, ``item_id``, ``start``, ``end`` and ``exact``.

    A window is ``window_words`` consecutive words of an item's ``text``, or the whole text if it is shorter.
    Proximity matches allow up to ``slop`` intervening words and have ``exact`` set to false. Overlapping
    matches with the same item and match type are merged. Positions are zero-based word offsets in the
    document. ``segment`` and ``doc_no`` identify the indexed row regardless of its id. Items with no words
    never match.
    """
    items = checkpointed(
        benchmark.select("item_id", F.col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) / block_bytes
    )
    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    )
    n_words = (
        index.documents.select(F.inline("documents")).agg(F.sum("n_words")).first()[0]
        or 0
    )
    n_shards = F.lit(
        max(
            math.ceil(n_words / SHARD_WORDS),
            items.sparkSession.sparkContext.defaultParallelism,
        )
    )

    replicated_docs = index.documents.withColumn(
        "block", explode_salts(F.lit(n_blocks))
    )
    index_rows = _postings_by_block(index.postings, items).unionByName(
        replicated_docs, allowMissingColumns=True
    )
    shards = index_rows.withColumn("shard", assign_salt(n_shards, "segment")).groupBy(
        "shard", "block"
    )
    blocks = items.withColumn("shard", explode_salts(n_shards.cast("long"))).groupBy(
        "shard", "block"
    )
    id_type = dict(items.dtypes)["item_id"]
    schema = f"segment long, doc_no long, doc_id long, item_id {id_type}, start long, end long, exact boolean"
    matches = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, window_words, slop), schema
    )
    return checkpointed(matches)


def compute_contamination(
    index: InvertedIndex, matches: DataFrame, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` for each indexed row.

    ``n_hit`` is the number of words covered by any match. A document is contaminated if ``n_hit`` is
    non-zero and at least ``min_percent`` percent of its word count. Null or empty text has no words, and
    text is never truncated. Rows with null or duplicate ids are evaluated independently. ``item_ids`` is
    deduplicated; items with a null id count towards ``n_hit`` but are not listed. An empty benchmark
    produces no hits, an empty corpus produces no rows, and extra columns in either are ignored.
    """
    hits = matches.groupBy("segment", "doc_no").agg(
        _count_covered_words(
            F.sort_array(F.collect_set(F.struct("start", "end")))
        ).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    documents = index.documents.select(
        "segment", F.posexplode("documents").alias("doc_no", "document")
    )
    n_hit = F.zeroifnull("n_hit")
    return documents.join(hits.hint("merge"), ["segment", "doc_no"], "left").select(
        "document.*",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("document.n_words"))).alias(
            "contaminated"
        ),
    )


def check_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Index ``docs`` in the shared scratch folder and run :func:`compute_contamination` on the exact matches."""
    index = build_index(docs, scratch_folder(docs.sparkSession, "postings"))
    return compute_contamination(index, find_matches(index, benchmark))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove contaminated documents from ``docs``. Rows with the same id, including null, are dropped together."""
    contaminated_ids = checkpointed(
        check_contamination(docs, benchmark).filter("contaminated").select("doc_id")
    )
    return docs.join(
        lookup.broadcast_if_small(contaminated_ids),
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "anti",
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        n_covered = acc["covered"] + max_end - F.greatest(acc["reached"], span["start"])
        return F.struct(n_covered.alias("covered"), max_end.alias("reached"))

    return F.aggregate(
        sorted_spans, F.expr("struct(0L as covered, 0L as reached)"), add_span
    )["covered"]


def _postings_by_block(postings: DataFrame, items: DataFrame) -> DataFrame:
    """Return each posting list once per benchmark ``block`` that contains its term."""

    def extract_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_for_index(batch["text"])
        return pa.record_batch(
            {
                "term": words.strings(),
                "block": np.repeat(batch["block"].to_numpy(), words.counts),
            }
        )

    terms = checkpointed(
        map_batches(items, extract_terms, "term binary, block long").distinct()
    )
    if (
        terms.agg(lookup.estimate_table_bytes(1, "term")).first()[0] or 0
    ) <= lookup.BROADCAST_BYTES:
        return postings.join(F.broadcast(terms), "term")
    salted_terms = terms.withColumn("salt", explode_salts(F.lit(TERM_SALTS))).hint(
        "merge"
    )
    return (
        postings.withColumn("salt", assign_salt(F.lit(TERM_SALTS), "segment"))
        .join(salted_terms, ["term", "salt"])
        .drop("salt")
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, window_words: int, slop: int
) -> pa.Table:
    if not (shard.num_rows and block.num_rows):
        id_fields = {
            "segment": pa.int64(),
            "doc_no": pa.int64(),
            "doc_id": pa.int64(),
            "item_id": block["item_id"].type,
        }
        return pa.schema(
            id_fields | {"start": pa.int64(), "end": pa.int64(), "exact": pa.bool_()}
        ).empty_table()
    windows = _Windows.of(block, window_words)
    shard = shard.append_column("term_no", pc.index_in(shard["term"], windows.terms))
    segments = (
        shard.filter(pc.equal(shard["segment"], segment_id))
        for segment_id in pc.unique(shard["segment"])
    )
    return pa.concat_tables(
        [_search_segment(segment, windows, slop) for segment in segments]
    )


def _search_segment(segment: pa.Table, windows: _Windows, slop: int) -> pa.Table:
    documents = pc.list_flatten(segment["documents"]).combine_chunks()
    doc_offsets = sizes_to_offsets(documents.field("n_words").to_numpy())
    postings = segment.filter(segment["term_no"].is_valid())
    posting_lists = PostingLists.decode(postings["gaps"].combine_chunks())
    term_to_list_index = np.full(len(windows.terms), -1)
    term_to_list_index[postings["term_no"].to_numpy()] = np.arange(postings.num_rows)

    # Pack the item index and exact-match flag into the high bits so that only spans sharing both can merge.
    spans = np.empty((2, 0), np.int64)
    for item_indices, window_terms in windows.by_width:
        candidates = np.flatnonzero((term_to_list_index >= 0)[window_terms].all(axis=1))
        for window_indices, start, end in posting_lists.phrases(
            term_to_list_index[window_terms[candidates]], slop
        ):
            merge_key = (
                2 * item_indices[candidates[window_indices]]
                + (end - start == window_terms.shape[1])
            ) << 32
            in_one_document = (
                end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
            )
            spans = _merge_spans(
                np.hstack([spans, (merge_key + [start, end])[:, in_one_document]])
            )

    (merge_key, _), (start, end) = np.divmod(spans, 2**32)
    doc_no = np.searchsorted(doc_offsets, start, "right") - 1
    return pa.table(
        {
            "segment": pa.repeat(segment["segment"][0], len(doc_no)),
            "doc_no": doc_no,
            "doc_id": documents.field("doc_id").take(doc_no),
            "item_id": windows.item_ids.take(merge_key // 2),
            "start": start - doc_offsets[doc_no],
            "end": end - doc_offsets[doc_no],
            "exact": merge_key % 2 == 1,
        }
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans and return the start and end positions of the merged intervals."""
    start, end = spans[:, spans[0].argsort()]
    max_end = np.maximum.accumulate(end)
    is_new_span = start >= np.append(-1, max_end)[:-1]
    return np.stack([start[is_new_span], max_end[np.roll(is_new_span, -1)]])
