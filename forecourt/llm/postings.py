"""A positional inverted index of a corpus, stored as Parquet tables.

The index is partitioned by document. Each batch of texts becomes a segment, with one row per term
holding its posting list and one row listing the documents. This bounds the posting list length for
frequent terms and allows the index to be built without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.arrays import (
    binary_array,
    enumerate_runs,
    sizes_to_offsets,
    get_bytes_and_offsets,
)
from forecourt.llm.batches import limit_batch_size, select_text_columns
from forecourt.llm.words import ALPHANUMERIC, Words

# ``gaps`` holds delta-encoded positions as uint32.
SCHEMA = "segment long, term binary, gaps binary, documents array<struct<doc_id long, n_words long>>"

CANDIDATES_PER_BATCH = 2**19

Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]

_POSITION_MASK = 2**32 - 1


def tokenize_for_index(texts: pa.Array) -> Words:
    """Split texts into runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC)


class InvertedIndex(NamedTuple):
    """Index tables by ``segment``: ``postings`` holds each ``term`` and its ``gaps``, and ``documents`` the document list."""

    postings: DataFrame
    documents: DataFrame


def build_index(docs: DataFrame, path: str) -> InvertedIndex:
    """Index every word of ``docs`` into the new directory ``path``, and return the stored index.

    Document lists are also written to a separate table so that reports can read them without scanning the postings.
    """
    spark = docs.sparkSession
    limit_batch_size(spark)
    segments = select_text_columns(docs).mapInArrow(_build_segments, SCHEMA)
    segments.write.option("parquet.enable.dictionary", False).parquet(
        f"{path}/segments"
    )
    stored_segments = spark.read.schema(SCHEMA).parquet(f"{path}/segments")
    stored_segments.filter("term is null").select("segment", "documents").write.parquet(
        f"{path}/documents"
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> InvertedIndex:
    """Load an index written by :func:`build_index` so it can be searched for additional benchmarks."""
    segments, documents = (
        spark.read.schema(SCHEMA).parquet(f"{path}/{name}")
        for name in ("segments", "documents")
    )
    return InvertedIndex(
        segments.filter("term is not null").drop("documents"),
        documents.select("segment", "documents"),
    )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = ["segment", "term", "gaps", "documents"]
    for segment_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        words = tokenize_for_index(batch["text"])
        doc_structs = pa.StructArray.from_arrays(
            [batch["doc_id"], words.counts], ["doc_id", "n_words"]
        )
        documents = pa.ListArray.from_arrays([0, len(doc_structs)], doc_structs)
        nulls = pa.nulls(1, pa.binary())
        yield pa.record_batch([[segment_id], nulls, nulls, documents], column_names)

        terms = words.strings().dictionary_encode()
        term_ids = terms.indices.to_numpy().astype(np.int64)
        sizes = np.bincount(term_ids)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & _POSITION_MASK
        gaps = np.diff(positions, prepend=0)
        list_offsets = sizes_to_offsets(sizes)[:-1]
        gaps[list_offsets] = positions[list_offsets]
        posting_lists = binary_array(sizes, gaps.astype("<u4"))
        nulls = pa.nulls(len(sizes), documents.type)
        yield pa.record_batch(
            [np.full(len(sizes), segment_id), terms.dictionary, posting_lists, nulls],
            column_names,
        )


class PostingLists(NamedTuple):
    """Posting lists from one segment, held as a sorted array of (list id, position) keys ending in a sentinel."""

    keys: np.ndarray
    heads: np.ndarray

    @classmethod
    def decode(cls, gaps: pa.BinaryArray) -> "PostingLists":
        data, byte_offsets = get_bytes_and_offsets(gaps)
        list_offsets = byte_offsets // 4
        prefix_sums = sizes_to_offsets(np.frombuffer(data, "<u4"))
        keys = prefix_sums[1:] + np.repeat(
            (np.arange(len(gaps)) << 32) - prefix_sums[list_offsets[:-1]],
            np.diff(list_offsets),
        )
        return cls(np.append(keys, 2**62), list_offsets)

    def following(self, list_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after ``position``, or an out-of-range sentinel if there is none."""
        base = list_ids << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + np.maximum(position, 0))]
            - base,
            2**31,
        )

    def phrases(self, windows: np.ndarray, slop: int) -> Iterator[Occurrences]:
        """Yield the window index, start and end of each phrase match, in batches of bounded size.

        Each row of ``windows`` is a phrase given as posting list ids. A match contains the window's terms
        in order, with at most ``slop`` other words among them.
        """
        sizes = np.diff(self.heads)[windows]
        rarest_first = sizes.argsort(axis=1, kind="stable")
        batch_ids = np.cumsum(sizes.min(axis=1)) * (slop + 1) // CANDIDATES_PER_BATCH
        for batch in np.split(
            np.arange(len(windows)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            window_idx, start = self._intersect(
                windows[batch], rarest_first[batch], slop
            )
            window_idx, start, end = self._in_order(
                windows[batch], window_idx, start, slop
            )
            yield batch[window_idx], start, end

    def _intersect(
        self, windows: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Take candidate starts from each window's shortest list, minus the term's offset, and filter by the other lists."""
        shortest_list_ids = windows[np.arange(len(windows)), rarest_first[:, 0]]
        window_idx, posting_idx = enumerate_runs(np.diff(self.heads)[shortest_list_ids])
        start = (
            self.keys[self.heads[shortest_list_ids][window_idx] + posting_idx]
            & _POSITION_MASK
        ) - rarest_first[window_idx, 0]
        for offsets in rarest_first.T[1:]:
            expected = start + offsets[window_idx]
            is_match = (
                self.following(
                    windows[window_idx, offsets[window_idx]], expected - slop
                )
                <= expected + slop
            )
            window_idx = window_idx[is_match]
            start = start[is_match]
        return window_idx, start

    def _in_order(
        self, windows: np.ndarray, window_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> Occurrences:
        """Keep candidates whose terms occur in order, trying every start position that ``slop`` allows."""
        window_idx = np.repeat(window_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        matches_first_term = self.following(windows[window_idx, 0], start) == start
        window_idx = window_idx[matches_first_term]
        start = start[matches_first_term]
        end = start + 1
        for list_ids in windows.T[1:]:
            end = self.following(list_ids[window_idx], end) + 1
        within_slop = end - start <= windows.shape[1] + slop
        return window_idx[within_slop], start[within_slop], end[within_slop]
