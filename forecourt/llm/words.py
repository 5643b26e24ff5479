"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.functions.hashing import GOLDEN, mix
from forecourt.llm.arrays import binary_array, enumerate_runs, get_bytes_and_offsets

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables of word bytes in lower-case UTF-8 text. All non-ASCII bytes count as word bytes.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9a-z\x80-\xFF]")


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` starts at byte ``origin[i]`` and word ``first[i]``."""

    data: bytes
    start: np.ndarray
    size: np.ndarray
    origin: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Split each text into maximal runs of ``word_bytes``. Null texts have no words."""
        data, text_offsets = to_space_delimited_bytes(texts)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        start = boundaries[::2].copy()
        return cls(
            data,
            start,
            boundaries[1::2] - start,
            text_offsets,
            np.searchsorted(start, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def strings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        boundaries = np.stack([self.start, self.start + self.size], axis=1).ravel()
        segments = binary_array(
            np.diff(boundaries, prepend=0), np.frombuffer(self.data, np.uint8)
        )
        return segments.take(np.arange(1, len(boundaries), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.start, self.size)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ``width``-word shingles per text, and all shingle hashes in order.

        A non-empty text with fewer than ``width`` words produces one shingle.
        """
        padded = np.insert(self.hashes(), np.repeat(self.first[1:], width), 0)
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            window_hashes *= GOLDEN
            window_hashes += padded[shift : shift + len(window_hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        run_lengths = np.stack([counts, self.counts + width - counts], axis=1).ravel()
        within_text = np.repeat(np.tile([True, False], len(counts)), run_lengths)
        return counts, mix(window_hashes[within_text[: len(window_hashes)]])

    def character_ranges(
        self, text_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the start and end code point offsets of words ``first`` through ``last`` in text ``text_idx``."""
        continuation_offsets = np.flatnonzero(
            (np.frombuffer(self.data, np.uint8) & 0xC0) == 0x80
        )
        offsets = np.stack(
            [
                self.origin[text_idx],
                self.start[first],
                self.start[last] + self.size[last],
            ]
        )
        offsets -= np.searchsorted(continuation_offsets, offsets)
        return (offsets[1:] - offsets[0]).astype(np.int32)


def to_space_delimited_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space after each, and return the bytes and offsets. Nulls are treated as empty."""
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def fold_case_and_symbols(texts: pa.Array) -> pa.Array:
    """Lower-case Unicode text and replace each non-ASCII symbol with a space, preserving character offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "
    )


def leading_bytes(data: bytes, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Pack up to the first eight bytes of each range into a little-endian integer."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return windows[start] & _LOW_BYTE_MASKS.take(size, mode="clip")


def hash_ranges(data: bytes, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges can have any length."""
    hashes = mix(leading_bytes(data, start, size)) + size.astype(np.uint64) * GOLDEN
    long_ranges = np.flatnonzero(size > 8)
    run_idx, chunk_idx = enumerate_runs((size[long_ranges] - 1) // 8)
    range_idx = long_ranges[run_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    chunks = leading_bytes(
        data, start[range_idx] + chunk_offsets, size[range_idx] - chunk_offsets
    )
    np.add.at(hashes, range_idx, mix(mix(chunks) + chunk_offsets.astype(np.uint64)))
    return hashes
