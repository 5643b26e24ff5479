"""Shared streaming utilities: file source, trigger configuration and deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from forecourt.sources.tables import SCHEMAS

# Arbitrarily late rows are accepted, so there is no watermark to evict deduplication state. Keep that
# state on executor disk (RocksDB) with changelog checkpointing, unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source over a landing directory, with its trigger settings.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise
    it processes the available files and terminates. ``batch_size`` limits the input bytes per micro-batch.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    batch_size: int = 16 * 2**30

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            maxBytesPerTrigger=self.batch_size, recursiveFileLookup=True
        )

    def rows(self, table: str) -> DataFrame:
        """Read incoming Parquet files as a stream, using the declared schema of ``table``."""
        return self.reader().schema(SCHEMAS[table]).parquet(self.folder)

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start the query, resuming from the checkpoint in ``output`` if there is one."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        unset_keys = [
            key for key in STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, STATE_SETTINGS[key])
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{output}/checkpoint")
                .start()
            )
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` over the stream's lifetime. Rows with the same key are assumed identical."""
    return df.dropDuplicates([key])
