"""Compute shingle sets and one-permutation MinHash signatures for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.functions.hashing import mix
from forecourt.llm.arrays import list_array, sizes_to_offsets, mark_run_starts
from forecourt.llm.words import NON_SPACE, Words


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the defaults,
    this false negative rate is 3 in a million at the threshold and under one in a billion at 0.9. Large
    buckets are compared in blocks of about ``tile_rows`` members, which does not affect the result.
    """

    percent: int = 85
    width: int = 5
    bands: int = 40
    rows: int = 8
    tile_rows: int = 1_024

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.bands, self.rows, self.tile_rows) < 1
        ):
            raise ValueError(
                f"percent must be in (0, 100] and the counts positive: {self}"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and a flat array of 64-bit shingle hashes, sorted within each set."""
        counts, hashes = Words.split(pc.ascii_lower(texts), NON_SPACE).shingles(
            self.width
        )
        for start, end in pairwise(sizes_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_distinct = mark_run_starts(text_idx, hashes)
        return (
            counts - np.bincount(text_idx[~is_distinct], minlength=len(counts)),
            hashes[is_distinct],
        )

    def signatures(self, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash in each of ``bands * rows`` equal-width bins of the hash range.

        Uses optimal densification (Shrivastava, 2017): each empty bin copies the first non-empty bin in
        its own pseudorandom probe sequence, which is the same for all sets.
        """
        n_bins = self.bands * self.rows
        bin_idx = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + (
            (hashes >> 32) * n_bins >> 32
        ).view(np.int64)
        is_min = mark_run_starts(bin_idx)
        min_hashes = np.zeros(len(sizes) * n_bins, np.uint64)
        is_filled = np.zeros(len(sizes) * n_bins, bool)
        min_hashes[bin_idx[is_min]], is_filled[bin_idx[is_min]] = hashes[is_min], True

        empty_bins = np.flatnonzero(~is_filled & np.repeat(sizes > 0, n_bins))
        probes = (
            mix(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .argsort(axis=0)
        )
        for probe_offsets in probes - np.arange(n_bins):
            source_bins = empty_bins + probe_offsets[empty_bins % n_bins]
            found = is_filled[source_bins]
            min_hashes[empty_bins[found]] = min_hashes[source_bins[found]]
            empty_bins = empty_bins[~found]
        return min_hashes.reshape(-1, n_bins)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of each signature. Per-band weights keep the bands' keys separate."""
        weights = mix(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)) | 1
        return (
            (signatures * weights)
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def parity_bitmaps(sizes: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
    """Build a parity bitmap for each set, in which each shingle flips one bit.

    Each bitmap has a power-of-two number of 64-bit words, at four to eight bits per shingle. Shared shingles
    cancel under XOR, so the Hamming distance between equal-length bitmaps is a lower bound on the size of
    the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). XORing a bitmap's two halves gives the
    same set's bitmap at half the length.
    """
    n_words = 2 ** np.ceil(np.log2(np.maximum(sizes, 16) / 16)).astype(np.int64)
    bit_idx = hashes.view(np.int64) & np.repeat(64 * n_words - 1, sizes)
    bitmaps = np.zeros(n_words.sum(), np.int64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(sizes_to_offsets(n_words)[:-1], sizes) + bit_idx // 64,
        1 << bit_idx % 64,
    )
    return list_array(n_words, bitmaps)
