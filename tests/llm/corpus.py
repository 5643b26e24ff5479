"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "component",
    "count",
    "found",
    "host",
    "kept",
    "leader",
    "line",
    "lines",
    "n_words",
    "removed",
    "row",
    "rule",
    "score",
    "seed",
    "site",
    "spans",
    "ticket",
    "turn",
    "with.dot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "123 456",
    "Ünïcödé ǅ 漢字 🙂 x",
    "nul\0byte",
    "x" * 70_000,
]


def random_words(
    seed: int, n_words: int, syllables: str = "ka lo mi ne pu ra si to ve zu"
) -> list[str]:
    """Generate random words. Sequences from different seeds have no 5-word shingle in common."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def replace_words(
    words: list[str], *positions: int, mark: str = "changed"
) -> list[str]:
    return [f"{mark}{i}" if i in positions else word for i, word in enumerate(words)]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
