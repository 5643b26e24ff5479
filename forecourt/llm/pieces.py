"""Tokenize documents with a ``tokenizers`` file and split the ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forecourt.llm.arrays import binary_array, enumerate_runs, get_bytes_and_offsets
from forecourt.llm.batches import limit_batch_size, release_memory, select_text_columns
from forecourt.llm.words import to_space_delimited_bytes

ID_TYPE = np.dtype("<u4")

# Approximate size limit of each task's cache of token ids by word.
CACHE_BYTES = 32 * 2**20

# Uncached words are joined into texts of this many words for encoding. A separator marks the end of each word's ids.
_WORDS_PER_TEXT = 100
_WORD_SEPARATOR = " \x01 "

_PROBE_TEXT = "It's THE\tend,\r\n of v2.0...\x0b\x0c(Ünï)  é X"
_NORMALISATION_TABLE = re.sub(rb"[\t-\r]", b" ", bytes(range(256)).lower())
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, id_bytes binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each row without special tokens, append ``eos_id``, and split into pieces of ``max_tokens``.

    Each piece has ``doc_id``, a zero-based ``piece`` index and ``start`` offset, ``length``, and ``id_bytes``
    (the token ids as little-endian uint32). Only a text's last piece may be shorter, and text length is
    unlimited. A null or empty text yields only ``eos_id``. Rows are split independently, even if ``doc_id``
    is null or duplicated. Other columns are ignored. Empty input gives an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            yield _split_into_pieces(
                batch["doc_id"], *encoder.encode(batch["text"]), max_tokens, eos_id
            )
        del encoder
        release_memory()

    limit_batch_size(docs.sparkSession)
    return select_text_columns(docs).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


class TextEncoder:
    """Batch tokenizer with a word-level cache.

    If the tokenizer lower-cases, drops whitespace and ends a token after every run of letters, a word has
    the same ids in any context. Each distinct word is then encoded once and cached, which is much faster.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = self.word_ids = pa.array([], pa.binary())
        word_pre_tokens = map(
            self._pre_tokens,
            _split_words(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist(),
        )
        self.added = list(self.tokenizer.get_added_tokens_decoder().values())
        self.by_word = list(chain(*word_pre_tokens)) == self._pre_tokens(
            _PROBE_TEXT
        ) and not any(token.normalized for token in self.added)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        texts = texts.fill_null("")
        data, offsets = get_bytes_and_offsets(
            self._word_by_word(texts) if self.by_word else self._ids_of_each(texts)
        )
        return np.frombuffer(data, ID_TYPE), offsets // ID_TYPE.itemsize

    def _word_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words, first_word_idx = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = binary_array(
            np.diff(offsets[first_word_idx]), np.frombuffer(data, np.uint8)
        )
        # Added tokens are matched before word splitting, so re-encode any text that contains one in full.
        for token in self.added:
            if (
                has_token := pc.match_substring_regex(texts, re.escape(token.content))
            ).true_count:
                ids = pc.replace_with_mask(
                    ids, has_token, self._ids_of_each(texts.filter(has_token))
                )
        return ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _remembered(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self.words.nbytes + self.word_ids.nbytes > CACHE_BYTES:
            self.words = self.word_ids = pa.array([], pa.binary())
        n_cached = len(self.words)
        merged = pa.concat_arrays([self.words, words]).dictionary_encode()
        new_ids = self._ids_of_words(merged.dictionary[n_cached:].cast(pa.string()))
        self.words, self.word_ids = merged.dictionary, pa.concat_arrays(
            [self.word_ids, new_ids]
        )
        return self.word_ids.take(merged.indices[n_cached:])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _ids_of_each(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _ids_of_words(self, words: pa.Array) -> pa.BinaryArray:
        separator_ids = self._ids(_WORD_SEPARATOR)
        chunks = [pa.array([], pa.binary())]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_TEXT):
            ids = self._ids(_WORD_SEPARATOR.join(batch) + _WORD_SEPARATOR)
            word_ends = (
                np.flatnonzero(ids == separator_ids[0])
                if len(separator_ids) == 1
                else []
            )
            if len(word_ends) == len(batch):
                chunks.append(
                    binary_array(
                        np.diff(word_ends, prepend=-1) - 1, ids[ids != separator_ids[0]]
                    )
                )
            else:
                chunks.append(self._ids_of_each(pa.array(batch)))
        return pa.concat_arrays(chunks)


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all words with A-Z lower-cased, and the index of each text's first word.

    Words are split on ASCII whitespace and wherever an ASCII letter is followed by an ASCII non-letter.
    """
    data, text_offsets = to_space_delimited_bytes(texts)
    normalised = np.frombuffer(data.translate(_NORMALISATION_TABLE), np.uint8)
    is_letter = (normalised >= ord("a")) & (normalised <= ord("z"))
    is_space = normalised == ord(" ")
    is_word_start = np.ones(len(normalised), bool)
    is_word_start[1:] = is_space[:-1] | (
        is_letter[:-1] & ~is_letter[1:] & (normalised[1:] < 0x80)
    )
    first_word_idx = np.searchsorted(
        np.flatnonzero(is_word_start & ~is_space), text_offsets
    )
    word_bytes = normalised[~is_space]
    return (
        binary_array(
            np.diff(np.flatnonzero(is_word_start[~is_space]), append=len(word_bytes)),
            word_bytes,
        ),
        first_word_idx,
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
    eos_id: int,
) -> pa.RecordBatch:
    token_counts = np.diff(offsets) + 1
    row_idx, piece_idx = enumerate_runs(-(-token_counts // max_tokens))
    lengths = np.minimum(token_counts[row_idx] - piece_idx * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": lengths,
            "id_bytes": binary_array(lengths, np.insert(ids, offsets[1:], eos_id)),
        }
    )
