"""Maintain the current adverts table by upserting the update feed into the initial stock.

Each merge atomically publishes a new version, so a failed merge leaves the table unchanged. Most
versions are deltas holding only the changed adverts, which are merged on read with the latest snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.cleaning import is_plausible
from forecourt.operators.versions import (
    effective_updates,
    latest,
    overlaid,
    unversioned,
    upsert,
)
from forecourt.sources.folders import (
    current_version_path,
    exists,
    new_version,
    published_version_paths,
)
from forecourt.sources.tables import table_path, write_table

TABLE = "current_adverts"
CHANGES_TABLE = "changed_adverts"


def merge_updates(
    stock: DataFrame, updates: DataFrame, output: str, compact_every: int = 16
) -> DataFrame:
    """Upsert ``updates`` into the table at ``output``, creating it from ``stock`` if it does not exist.

    Each row stores the version of its source update, so out-of-order and duplicate updates are safe.
    The table is compacted into a full snapshot once every ``compact_every`` merges.
    """
    spark = stock.sparkSession
    if current_version_path(spark, output) is None:
        _publish(unversioned(stock), output, TABLE)
    current_df, (_, delta_paths) = read_current_adverts(spark, output).drop(
        "is_clean"
    ), _get_snapshot_and_delta_paths(spark, output)
    if len(delta_paths) + 1 < compact_every:
        _publish(effective_updates(current_df, updates), output, CHANGES_TABLE)
    else:
        _publish(upsert(current_df, updates), output, TABLE)
    return read_current_adverts(spark, output)


def read_current_adverts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current version of each advert. Implausible adverts are included with ``is_clean`` set to false."""
    snapshot_path, delta_paths = _get_snapshot_and_delta_paths(spark, output)
    if not delta_paths:
        return spark.read.parquet(snapshot_path)
    delta_df = spark.read.parquet(*delta_paths)
    return overlaid(
        spark.read.parquet(snapshot_path),
        latest(delta_df) if len(delta_paths) > 1 else delta_df,
    )


def _get_snapshot_and_delta_paths(
    spark: SparkSession, output: str
) -> tuple[str, list[str]]:
    """Return the paths of the latest snapshot and of the deltas published after it."""
    delta_paths = []
    for version_path in published_version_paths(spark, output):
        if exists(spark, snapshot_path := table_path(version_path, TABLE)):
            return snapshot_path, delta_paths
        delta_paths.append(table_path(version_path, CHANGES_TABLE))
    raise FileNotFoundError(f"nothing has been published in {output}")


def _publish(adverts: DataFrame, output: str, table: str) -> None:
    output_df = adverts.withColumns(
        {
            "price": F.nanvl("price", F.lit(None)),
            "is_clean": is_plausible().eqNullSafe(True),
        }
    )
    with new_version(adverts.sparkSession, output) as path:
        write_table(output_df, path, table)
