"""Pack document pieces into training sequences with little padding and no unnecessary splits.

The result matches best-fit decreasing over the whole corpus rather than per shard. Spark sorts and numbers
the pieces and counts them by length; each piece is then joined to a packing plan built from those counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import create_small_dataframe
from forecourt.llm.best_fit import Placement, best_fit_decreasing
from forecourt.operators.ranking import with_position
from forecourt.runtime import checkpointed

_PLACEMENT_SCHEMA = ", ".join(f"{name} long" for name in Placement._fields)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are ordered
    by ``doc_id`` and ``piece``, and duplicate rows are each packed. A null length, or one outside 1 to
    ``capacity``, raises an error. All other columns are preserved. Empty input gives an empty result.
    """
    input_df = pieces.drop("sequence_id", "offset")
    length = F.zeroifnull(F.col("length").cast("long")).alias("length")
    checkpointed_df = checkpointed(input_df.select(length, F.struct("*").alias("row")))
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    length_counts = dict(checkpointed_df.groupBy(clamped_length).count().collect())
    plan = [
        placement._asdict()
        for placement in best_fit_decreasing(length_counts, capacity)
    ]

    relative_position = F.col("position") - F.col("first")
    return (
        with_position(checkpointed_df, F.desc("length"), "row.doc_id", "row.piece")
        .join(
            F.broadcast(
                create_small_dataframe(pieces.sparkSession, plan, _PLACEMENT_SCHEMA)
            ),
            "length",
        )
        .filter((relative_position >= 0) & (relative_position < F.col("count")))
        .select(
            "row.*",
            (
                F.col("sequence_id")
                + F.call_function("div", relative_position, F.col("each"))
            ).alias("sequence_id"),
            (
                F.col("offset") + relative_position % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def build_packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return one row per training sequence with ``sequence_id``, ``n_tokens``, ordered ``pieces`` and ``id_bytes``.

    Expects the output of ``tokenize_into_pieces``. Token ids are joined back after packing to keep them
    out of the global sort.
    """
    checkpointed_df = checkpointed(
        pieces.withColumn("ticket", F.monotonically_increasing_id())
    )
    placements = pack_pieces(
        checkpointed_df.select("ticket", "doc_id", "piece", "start", "length"), capacity
    )
    piece_struct = F.struct(
        F.struct("offset", "doc_id", "piece", "start", "length").alias("about"),
        "id_bytes",
    )
    return (
        placements.join(checkpointed_df.select("ticket", "id_bytes"), "ticket")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece_struct)).alias("members"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("members.about").alias("pieces"),
            F.aggregate(
                "members.id_bytes", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("id_bytes"),
        )
    )
