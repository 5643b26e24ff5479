"""Distributed byte-level BPE that encodes each distinct word in the corpus only once.

1. Documents are hash-partitioned into blocks. Each block splits its texts into pre-tokens and their
   positions, and its distinct pre-tokens are shuffled to shards by hash.
2. Each shard encodes its words, caching the results, and returns the ids to each requesting block.
3. Blocks are cogrouped with their responses, and the token ids are reassembled by position.

All words sent from one block to one shard are packed into a single compressed row. A frequent word
therefore costs one entry per block instead of one row per occurrence, and positions are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import binary_array, list_array, get_bytes_and_offsets
from forecourt.llm.batches import (
    limit_batch_size,
    map_batches,
    releasing_memory,
    select_text_columns,
)
from forecourt.llm.vocabulary import (
    Ranks,
    apply_bpe_merges,
    pre_tokenize,
    expand_sequences,
)
from forecourt.llm.words import hash_ranges

BLOCK_BYTES = 6 * 2**20
BLOCKS_PER_SHARD = 4

_ROW_BYTES = 64
# Safe as a delimiter because this byte never appears in valid UTF-8.
_WORD_SEPARATOR = b"\xff"


def encode(docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``token_ids``, without special tokens.

    Null or empty text produces an empty array. Text longer than ``block_bytes`` is not truncated. Null and
    duplicate document ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    return _encode_documents(docs, ranks, block_bytes)


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The vocabulary is bounded in size, so token bytes are looked up locally in each task. An empty array
    decodes to empty bytes. A null array, or one containing a null or unknown id, decodes to null.
    """
    table = _build_token_table(ranks)

    @F.arrow_udf("binary")
    def decode_token_ids(sequences: pa.Array) -> pa.Array:
        return _decode_to_bytes(table, sequences)

    limit_batch_size(encoded.sparkSession)
    return encoded.withColumn(
        "decoded", decode_token_ids(F.col("token_ids").cast("array<int>"))
    )


def round_trip(
    docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the result of :func:`encode` then :func:`decode`, plus ``id_bytes``: the ids as little-endian int32.

    Ids are decoded in the UDF that assembles them, so each task needs one Python worker instead of two.
    """
    return _encode_documents(
        docs,
        ranks,
        block_bytes,
        decoded=partial(_decode_to_bytes, _build_token_table(ranks)),
        id_bytes=_serialize_ids,
    )


def _encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    block_bytes: int,
    **column_funcs: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Encode documents, adding one binary column computed from the token ids per entry in ``column_funcs``."""
    texts = select_text_columns(docs).fillna({"text": ""})
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(total_bytes / block_bytes))
    n_shards = max(parallelism, n_blocks // BLOCKS_PER_SHARD)
    word_end_id = max(ranks.values()) + 1
    id_dtype = np.min_scalar_type(word_end_id)

    @releasing_memory
    def build_requests(block: pa.Table) -> pa.Table:
        words, _ = pre_tokenize(_decompress_rows(block))
        order, shard_offsets = _sort_by_shard(words, n_shards)
        payloads = pc.binary_join(
            pa.ListArray.from_arrays(shard_offsets, words.take(order)), _WORD_SEPARATOR
        )
        shard_ids = np.flatnonzero(np.diff(shard_offsets)).astype(np.int32)
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {
                "block": block_ids,
                "shard": shard_ids,
                "packed": _compress_values(payloads.take(shard_ids).to_pylist()),
            }
        )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = cache(
            lambda word: np.array(
                [*apply_bpe_merges(word, ranks), word_end_id], id_dtype
            ).tobytes()
        )
        for batch in batches:
            payloads = [
                b"".join(map(encode_word, words.split(_WORD_SEPARATOR)))
                for words in _decompress_rows(batch).to_pylist()
            ]
            yield batch.set_column(2, "packed", _compress_values(payloads))

    @releasing_memory
    def assemble_token_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        words, positions = pre_tokenize(_decompress_rows(block))
        ids = np.frombuffer(
            get_bytes_and_offsets(_decompress_rows(responses.sort_by("shard")))[0],
            id_dtype,
        ).astype(np.int32)
        ids_in_request_order = list_array(
            np.diff(np.flatnonzero(ids == word_end_id), prepend=-1) - 1,
            ids[ids != word_end_id],
        )
        ids_by_word = ids_in_request_order.take(
            np.argsort(_sort_by_shard(words, n_shards)[0])
        )
        token_ids = expand_sequences(positions, ids_by_word)
        derived_columns = {name: func(token_ids) for name, func in column_funcs.items()}
        return pa.table(
            {"doc_id": block["doc_id"], "token_ids": token_ids} | derived_columns
        )

    texts_with_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    blocks = map_batches(
        texts_with_block, _pack_texts, "block long, doc_id long, packed binary"
    ).groupBy("block")
    shuffle_schema = "block long, shard int, packed binary"
    responses = (
        blocks.applyInArrow(build_requests, shuffle_schema)
        .repartitionById(n_shards, "shard")
        .mapInArrow(encode_shard, shuffle_schema)
    )
    output_schema = ", ".join(
        [
            "doc_id long",
            "token_ids array<int>",
            *(f"{name} binary" for name in column_funcs),
        ]
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        assemble_token_ids, output_schema
    )


def _build_token_table(ranks: Ranks) -> pa.BinaryArray:
    """Build a lookup table from token id to bytes, with a trailing null entry for unknown ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )


def _decode_to_bytes(table: pa.BinaryArray, sequences: pa.Array) -> pa.Array:
    indices = np.minimum(
        sequences.flatten().fill_null(-1).to_numpy().view(np.uint32), len(table) - 1
    )
    decoded = pc.binary_join(
        list_array(
            sequences.value_lengths().fill_null(0).to_numpy(), table.take(indices)
        ),
        b"",
    )
    return pc.if_else(sequences.is_valid(), decoded, None)


def _serialize_ids(sequences: pa.Array) -> pa.Array:
    return binary_array(
        sequences.value_lengths().to_numpy(),
        sequences.flatten().to_numpy().astype("<i4", copy=False),
    )


def _sort_by_shard(
    words: pa.BinaryArray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by shard and then by bytes, along with the shard offsets.

    The resulting word order is deterministic regardless of input row order.
    """
    data, offsets = get_bytes_and_offsets(words)
    shard_ids = (
        (hash_ranges(data, offsets[:-1], np.diff(offsets)) >> 24) % n_shards
    ).astype(np.int32)
    lexicographic_order = pc.sort_indices(words).to_numpy()
    order = lexicographic_order[
        np.argsort(shard_ids[lexicographic_order], kind="stable")
    ]
    return order, np.searchsorted(shard_ids[order], np.arange(n_shards + 1)).astype(
        np.int32
    )


def _pack_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(batch["text"].cast(pa.string()))
    packed = _compress_values(
        [data[start:end] for start, end in pairwise(offsets.tolist())]
    )
    return pa.record_batch(
        {"block": batch["block"], "doc_id": batch["doc_id"], "packed": packed}
    )


def _compress_values(values: list[bytes]) -> pa.BinaryArray:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, values), pa.binary()
    )


def _decompress_rows(rows: pa.Table | pa.RecordBatch) -> pa.BinaryArray:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, rows["packed"].to_pylist()),
        pa.binary(),
    )
