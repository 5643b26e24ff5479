"""Streaming advert jobs: CSV ingestion, scoring and incremental target encoding."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.domain import CAR_FIELDS, TARGET_ENCODED
from forecourt.jobs import ingest
from forecourt.operators.cleaning import clean, is_plausible, with_age, with_log_price
from forecourt.operators.target_encoding import category_moments, encodings_from_moments
from forecourt.operators.versions import VERSION, latest
from forecourt.sources.bundles import load_bundle
from forecourt.sources.exports import (
    hidden_exports,
    parse_records,
    refuse_foreign_headers,
    refuse_hidden_exports,
)
from forecourt.sources.folders import make_folder, new_version
from forecourt.sources.lines import export_name, number_lines, read_lines
from forecourt.sources.tables import read_current, table_path, write_table
from forecourt.streaming.feed import Feed, deduplicate_stream
from forecourt.streaming.live_table import LiveTable, drain_if_replayed

# Size of the advert ID range reserved for each micro-batch of exports.
IDS_PER_BATCH = 2**38


def follow_exports(feed: Feed, output: str) -> StreamingQuery:
    """Ingest each new CSV export exactly once. Read the output with ``jobs.ingest``, as for the batch job.

    A file with an unexpected header, or a name that Spark would skip, fails the stream before any of its batch
    is written. The error names the file; fix, empty or rename it and restart the query.
    """
    path = table_path(output, ingest.TABLE)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        refuse_hidden_exports(hidden_exports(feed.spark, feed.folder))
        lines = number_lines(batch_df).withColumn(
            "file_name", export_name(F.col("address"))
        )
        refuse_foreign_headers(lines)
        records = parse_records(lines, "line_no").withColumn(
            "advert_id", batch * IDS_PER_BATCH + F.col("line_no")
        )
        # Dynamic partition overwrite keeps replays idempotent: a batch replaces only its own partitions.
        writer = (
            ingest.sort_out(records)
            .withColumn("batch", F.lit(batch))
            .write.partitionBy("outcome", "batch")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )

    refuse_hidden_exports(hidden_exports(feed.spark, feed.folder))
    make_folder(feed.spark, path)
    return feed.start(
        read_lines(feed.reader(), feed.folder).writeStream.foreachBatch(write_batch),
        output,
    )


def follow_valuations(
    feed: Feed, model_folder: str, output: str, bundle: str | None = None
) -> StreamingQuery:
    """Upsert each advert's latest asking price and valuation, handling out-of-order updates.

    An outlier version is stored with a null valuation as a tombstone. This excludes the advert from
    :func:`read_valuations` and prevents a late-arriving older version from restoring it.
    """
    model = load_bundle(feed.spark, model_folder, bundle).pinned()

    def upsert_batch(updates: DataFrame, batch: int) -> None:
        scored = model.value(with_age(latest(updates)))
        valuation = F.when(is_plausible(), F.round("valuation", 2)).alias("valuation")
        _valuations_table(output).upsert(
            scored.select("advert_id", "update_id", "updated_at", "price", valuation),
            batch,
        )

    versions = feed.rows("advert_updates").select(
        "advert_id", *VERSION, *CAR_FIELDS, "price"
    )
    return feed.start(versions.writeStream.foreachBatch(upsert_batch), output)


def read_valuations(spark: SparkSession, output: str) -> DataFrame:
    """Read the price and valuation of each advert whose current version passes the outlier rules."""
    return _valuations_table(output).read(spark).filter(F.col("valuation").isNotNull())


def _valuations_table(output: str) -> LiveTable:
    return LiveTable(f"{output}/valuations", ("advert_id",), VERSION)


def follow_encodings(feed: Feed, output: str) -> StreamingQuery:
    """After each micro-batch, publish make and model target encodings computed from all clean updates so far.

    The state is three sums per category. The full table is published each time because every
    encoding depends on the global mean and variance.
    """
    updates = with_log_price(clean(feed.rows("advert_updates"))).select(
        "update_id", *TARGET_ENCODED, "log_price"
    )
    moments = category_moments(deduplicate_stream(updates, "update_id"))
    publish = partial(_publish_encodings, f"{output}/encodings")
    return feed.start(
        moments.writeStream.outputMode("complete").foreachBatch(publish), output
    )


def read_encodings(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published encodings."""
    return read_current(spark, f"{output}/encodings", "encodings")


def _publish_encodings(folder: str, moments: DataFrame, batch: int) -> None:
    if drain_if_replayed(moments, folder, batch):
        return
    with new_version(moments.sparkSession, folder, batch) as path:
        encodings = encodings_from_moments(write_table(moments, path, "moments"))
        write_table(
            encodings.table.select("feature", "category", "n", "encoding"),
            path,
            "encodings",
        )
