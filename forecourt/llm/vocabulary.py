"""Byte-level BPE: vocabulary loading, pre-tokenization and merging."""

import base64
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from forecourt.llm.arrays import binary_array, list_array, get_bytes_and_offsets

# GPT-2 pre-tokenization pattern: English contractions, then letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]

# Lookup table of the bytes that cannot start a UTF-8 whitespace character.
_NO_SPACE = bytes(value not in b"\t\n\v\f\r \xc2\xe1\xe2\xe3" for value in range(256))


def read_ranks(path: str | Path, max_bytes: int = 32 * 2**20) -> Ranks:
    """Read token ids from lines of base64 token and rank. Capped at ``max_bytes`` because every task gets a copy."""
    if Path(path).stat().st_size > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([value]) in ranks for value in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def pre_tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Return the distinct pre-tokens and, for each text, its sequence of indices into them.

    A space followed by non-whitespace always starts a pre-token. Texts are split at these boundaries
    first, so the regex only has to run on distinct segments.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = _mark_safe_boundaries(data)
    # The next text must not affect how a trailing space is tokenized.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = binary_array(
        np.diff(boundaries), np.frombuffer(data, np.uint8)
    ).dictionary_encode()
    by_text = list_array(
        np.diff(np.searchsorted(boundaries, text_offsets)), segments.indices
    )
    pre_tokens, by_segment = _split(segments.dictionary)
    # Otherwise Arrow retains its hash table memory in every worker on the executor.
    pa.default_memory_pool().release_unused()
    return pre_tokens, expand_sequences(by_text, by_segment)


def _mark_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the spaces that always start a pre-token, with one entry per byte plus the end offset."""
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & np.frombuffer(
        data.translate(_NO_SPACE), bool
    )[1:]
    return starts


def _split(segments: pa.BinaryArray) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Split segments into pre-tokens. A segment starting at a safe boundary shares the previous one's regex scan."""
    data, offsets = get_bytes_and_offsets(segments)
    is_safe = _mark_safe_boundaries(data)[offsets] & (
        np.diff(offsets, append=len(data)) > 1
    )
    findall = regex.compile(SPLIT_PATTERN).findall
    byte_ranges = pairwise([0, *offsets[~is_safe]])
    match_iter = chain.from_iterable(
        findall(data[start:end].decode(), concurrent=False)
        for start, end in byte_ranges
    )
    matches = pa.array(match_iter, pa.binary())
    encoded = matches.dictionary_encode()
    return encoded.dictionary, list_array(
        np.diff(np.searchsorted(get_bytes_and_offsets(matches)[1], offsets)),
        encoded.indices,
    )


def expand_sequences(
    sequences: pa.ListArray, replacements: pa.ListArray
) -> pa.ListArray:
    """Replace each index in ``sequences`` with the elements of the corresponding list in ``replacements``."""
    replaced = replacements.take(sequences.flatten())
    return pa.ListArray.from_arrays(
        replaced.offsets.take(sequences.offsets), replaced.flatten()
    )


def apply_bpe_merges(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a pre-token as token ids by repeatedly merging adjacent pairs, lowest rank first, then leftmost.

    Merge candidates are kept in a heap, so a word of n bytes takes O(n log n) time.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], start, end))
        if end < size and (rank := get_rank(word[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, end, next_pos[end]))
    return [
        ranks[word[start:end]] for start, end in zip(range(size), next_pos) if end >= 0
    ]
