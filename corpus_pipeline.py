"""Corpus pipeline from raw documents to token ids: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage reads the previous stage's output and writes its own as Parquet to shared storage, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns, whatever their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import bpe
from forecourt.llm.boilerplate import remove_boilerplate
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.language import fit_languages, filter_known_languages
from forecourt.llm.minhash import MinHashConfig
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.queries import load_default_ranks
from forecourt.runtime import build_session, scratch_folder, spread
from forecourt.sources.tables import read_table, write_table

MINHASH_CONFIG = MinHashConfig(percent=80)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents that clearly match no language.

    Texts that are null or contain no letters are dropped. Unlabelled documents are classified like any other.
    """
    return filter_known_languages(spread(docs, "doc_id"), fit_languages(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, except from the first document that contains them.

    Drops documents that end up null or blank, and recomputes ``n_chars``.
    """
    stripped = remove_boilerplate(docs, keep_first=True).filter(
        F.col("text").rlike(r"\S")
    )
    return stripped.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest id in each group.

    Near-duplicates share at least 80% of their five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs, MINHASH_CONFIG)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and SHA-256 of the decoded text. Null is treated as empty."""
    return bpe.round_trip(docs, load_default_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing a table named after each to ``output``."""
    docs = read_table(spark, sf_dir, "documents")
    output = output or scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenise a corpus."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to write each stage's table to")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), arguments.tables, arguments.output)
