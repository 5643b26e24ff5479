"""Incrementally update the stored make and model target encodings without refitting them.

The store holds each category's moments and the latest applied version of every updated advert.
A refresh subtracts the moments of superseded versions and adds those of their replacements.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.domain import TARGET_ENCODED
from forecourt.operators.cleaning import is_plausible
from forecourt.operators.lookup import broadcast_if_small
from forecourt.operators.target_encoding import (
    MOMENTS,
    category_moments,
    encodings_from_moments,
)
from forecourt.operators.versions import VERSION, effective_updates, latest, unversioned
from forecourt.runtime import checkpointed
from forecourt.sources.folders import current_version_path, new_version
from forecourt.sources.tables import read_table, write_table

ENCODINGS = "encodings"
APPLIED = "applied_updates"


def refresh_encodings(stock: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Apply ``updates`` to the encoding store at ``output``, creating it from ``stock`` if it does not exist.

    Returns the stored encodings, where ``previous_encoding`` is the value before the last refresh
    that applied any updates. Already applied and stale updates are ignored.
    """
    spark = stock.sparkSession
    stock = _select_encoding_inputs(unversioned(stock))
    if current_version_path(spark, output) is None:
        initial_moments = _compute_moments(stock).withColumn(
            "previous_encoding", F.lit(None).cast("double")
        )
        _publish(initial_moments, stock.limit(0), output)
    version_path = current_version_path(spark, output)
    encodings = read_table(spark, version_path, ENCODINGS)
    applied_updates = read_table(spark, version_path, APPLIED)

    new_updates = effective_updates(applied_updates, _select_encoding_inputs(updates))
    if new_updates.isEmpty():
        return encodings

    changed_ids = broadcast_if_small(new_updates.select("advert_id"))
    superseded = latest(
        stock.unionByName(applied_updates).join(changed_ids, "advert_id", "left_semi")
    )
    retractions = _compute_moments(superseded).withColumns(
        {name: -F.col(name) for name in MOMENTS}
    )
    moments = (
        encodings.unionByName(
            _compute_moments(new_updates).unionByName(retractions),
            allowMissingColumns=True,
        )
        .groupBy("feature", "category")
        .agg(
            *(F.sum(name).alias(name) for name in MOMENTS),
            F.max("encoding").alias("previous_encoding")
        )
        .filter(F.col("n") > 0)
    )
    return _publish(
        moments,
        applied_updates.join(changed_ids, "advert_id", "left_anti").unionByName(
            new_updates
        ),
        output,
    )


def _select_encoding_inputs(adverts: DataFrame) -> DataFrame:
    """Select the columns needed for target encoding.

    Implausible rows get a null ``log_price``, so they add nothing to the moments but still supersede older versions.
    """
    log_price = F.when(is_plausible(), F.log1p("price"))
    return adverts.select(
        "advert_id", *VERSION, *TARGET_ENCODED, log_price.alias("log_price")
    )


def _compute_moments(adverts: DataFrame) -> DataFrame:
    return category_moments(adverts.filter(F.col("log_price").isNotNull()))


def _publish(moments: DataFrame, applied_updates: DataFrame, output: str) -> DataFrame:
    with new_version(moments.sparkSession, output) as path:
        write_table(applied_updates, path, APPLIED)
        return write_table(
            encodings_from_moments(checkpointed(moments)).table, path, ENCODINGS
        )
