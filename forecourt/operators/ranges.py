"""Prediction intervals for valuations, using split conformal prediction (Lei et al., 2018) per age band."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.domain import MAX_AGE
from forecourt.functions.literals import typed_literal
from forecourt.operators.ranking import rank_values

BAND_YEARS = 5

# Each tail outside an interval holds 1 / TAIL of prices. Bounds require at least TAIL - 1 calibration rows.
TAIL = 20

_ALL_AGES = -1


def compute_error_margins(scored_df: DataFrame) -> list[dict]:
    """Compute each age band's calibration size (``n_peers``) and exact residual bounds (``below``, ``above``).

    Bands with too few clean, scored adverts fall back to the residuals pooled across all ages.
    """
    bands = F.explode(
        F.array(F.floor(F.col("age") / BAND_YEARS), F.lit(_ALL_AGES))
    ).alias("band")
    residuals_df = scored_df.select(
        bands, (F.log1p("price") - F.col("score")).alias("residual")
    )
    n = F.col("group_rows")
    n_before = F.col("rows_before")
    residual = F.col("residual")
    k = F.nullifzero(F.floor((n + 1) / TAIL))
    bounds_df = (
        rank_values(residuals_df, ["band"], "residual")
        .groupBy("band")
        .agg(
            F.max(n).alias("n_peers"),
            F.min(F.when(n_before + F.col("copies") >= k, residual)).alias("below"),
            F.max(F.when(n - n_before >= k, residual)).alias("above"),
        )
    )
    margins = {
        row.band: row.asDict()
        for row in bounds_df.collect()
        if row.below is not None or row.band == _ALL_AGES
    }
    return [
        margins.get(band) or margins.get(_ALL_AGES, {"n_peers": 0})
        for band in range(MAX_AGE // BAND_YEARS + 1)
    ]


def with_prediction_intervals(scored_df: DataFrame, margins: list[dict]) -> DataFrame:
    """Add ``n_peers``, ``low_price`` and ``high_price`` to scored cars. ``age`` must be within bounds."""
    margins_by_band = typed_literal(
        margins, "array<struct<n_peers bigint, below double, above double>>"
    )
    margin = margins_by_band[F.floor(F.col("age") / BAND_YEARS)]
    low, high = (
        F.expm1(F.col("score") + margin[bound]) for bound in ("below", "above")
    )
    return scored_df.withColumns(
        {"n_peers": margin["n_peers"], "low_price": low, "high_price": high}
    )
