"""Queries that run the corpus operators with default settings on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import bpe, filter_audit
from forecourt.llm.boilerplate import boilerplate_report
from forecourt.llm.decontamination import check_contamination
from forecourt.llm.embeddings import group_similar_embeddings
from forecourt.llm.language import fit_languages, identify_languages
from forecourt.llm.near_duplicates import near_duplicate_groups
from forecourt.llm.negatives import mine_hard_negatives
from forecourt.llm.packing import pack_pieces
from forecourt.llm.pieces import tokenize_into_pieces
from forecourt.llm.toxicity import fit_toxicity, score_toxicity
from forecourt.llm.vocabulary import Ranks, read_ranks
from forecourt.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0


def held_out(id_col: str) -> Column:
    """Return whether a row is in the holdout set, the third of ids that must be excluded from all training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def load_default_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity threshold of 0.93."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_ranks()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    return boilerplate_report(read_table(spark, data_dir, "documents"))


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine up to five positives per anchor and three hard negatives per positive, using every fiftieth vector as an anchor.

    To simulate label noise, every seventh vector is reassigned to the next of the ten labels.
    """
    vec_id = F.col("vec_id")
    label = F.col("label").cast("long")
    noisy_label = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings").withColumn("label", noisy_label),
        vec_id % 50 == 0,
    )
