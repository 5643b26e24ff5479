"""A keyed Parquet table maintained by streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.versions import latest
from forecourt.sources.folders import (
    is_published,
    latest_published_version,
    new_version,
    version_path,
)
from forecourt.sources.tables import table_path, write_table

_BATCH = "_batch"
_ROWS = "rows"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: each batch writes only changed rows, and reads return the latest row per key.

    Recency is determined by ``order``, which defaults to the batch ID. Every ``full_every``-th batch
    writes a full snapshot instead, so readers can skip all earlier versions.
    """

    folder: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = (_BATCH,)
    full_every: int = 64

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Use this as the ``foreachBatch`` callback."""
        spark = changes_df.sparkSession
        if drain_if_replayed(changes_df, self.folder, batch_id):
            return
        df = changes_df.withColumn(_BATCH, F.lit(batch_id).cast("long"))
        if batch_id > 0 and batch_id % self.full_every == 0:
            df = latest(
                self._stored(spark, batch_id - 1).unionByName(df), self.keys, self.order
            )
        with new_version(spark, self.folder, batch_id) as path:
            write_table(df, path, _ROWS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the latest committed batch."""
        batch_id = latest_published_version(spark, self.folder)
        if batch_id is None:
            raise FileNotFoundError(f"no batch has been stored in {self.folder}")
        return latest(self._stored(spark, batch_id), self.keys, self.order).drop(_BATCH)

    def _stored(self, spark: SparkSession, batch_id: int) -> DataFrame:
        versions = range(batch_id - batch_id % self.full_every, batch_id + 1)
        return spark.read.parquet(
            *(
                table_path(version_path(self.folder, version), _ROWS)
                for version in versions
            )
        )


def drain_if_replayed(batch_df: DataFrame, folder: str, batch_id: int) -> bool:
    """Return whether the batch is already committed. If so, write it to a no-op sink to update the state store."""
    is_committed = is_published(batch_df.sparkSession, folder, batch_id)
    if is_committed:
        batch_df.write.format("noop").mode("append").save()
    return is_committed
