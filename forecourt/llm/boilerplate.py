"""Cross-site boilerplate line removal using only built-in DataFrame functions.

A line repeated within one site may be real content, whereas a line shared by many sites is typically
a menu, licence or cookie notice. Distinct sites per line are estimated with fixed-size HyperLogLog
sketches that are partially aggregated in each task, so very frequent lines do not cause skew. Exact
distinct counts are computed only for lines whose estimate is near the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.reshape import projection_barrier
from forecourt.llm.skew import skew_aware_join
from forecourt.operators.lookup import broadcast_if_small
from forecourt.runtime import checkpointed

MIN_SITES = 10

# Sketches have 2 ** 12 registers. Estimates within ten standard errors of the threshold get an exact recount.
SKETCH_BITS = 12
SKETCH_ERROR_MARGIN = 10 * 1.04 / math.sqrt(2**SKETCH_BITS)

_LINE_KEY_COLUMNS = ["line_high", "line_low"]
_DOCUMENT_KEY_COLUMNS = ["id_hash", "text_hash"]


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``, keeping all rows and columns.

    Text is split on line feeds, and lines are compared ignoring carriage returns and surrounding spaces.
    Blank lines are kept. With ``keep_first``, each boilerplate line is retained in the lowest-id document
    that contains it, so a text copied in full by many sites is not removed from the corpus entirely.

    Null text stays null, and text with every line removed becomes an empty string. Null sites do not
    count towards the threshold, but their documents are still cleaned. Duplicate rows do not increase
    site counts and are cleaned like any other row, as are rows with a null id. Text is never truncated.
    Other columns may have any name, and empty input produces empty output.
    """
    cleaned = _clean_documents(docs, site_col, min_sites, keep_first)
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def boilerplate_report(
    docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` per row, as cleaned by :func:`remove_boilerplate`."""
    return _clean_documents(docs, site_col, min_sites, keep_first=False).select(
        "row.doc_id", "n_lines", "n_removed", "text"
    )


def _clean_documents(
    docs: DataFrame, site_col: str, min_sites: int, keep_first: bool
) -> DataFrame:
    occurrences = _extract_line_occurrences(docs, site_col)
    lines_to_remove = skew_aware_join(
        occurrences, _find_boilerplate_lines(occurrences, min_sites), *_LINE_KEY_COLUMNS
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
    removals = checkpointed(
        lines_to_remove.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set("line_no").alias("removed")
        )
    )

    rows = docs.select(F.struct("*").alias("row"), *_document_key())
    rows = rows.join(broadcast_if_small(removals), _DOCUMENT_KEY_COLUMNS, "left")
    rows = rows.select(
        "row", "removed", projection_barrier(F.split("row.text", "\n").alias("lines"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return rows.select(
        "row",
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("long").alias("n_removed"),
        F.when(F.isnull("removed"), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
    )


def _document_key() -> list[Column]:
    """Return non-null join key columns that identify a row by the hashes of its id and text."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _DOCUMENT_KEY_COLUMNS)
    ]


def _extract_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, with the line's text replaced by a 128-bit hash."""
    lines = F.split(F.replace("text", F.lit("\r")), "\n").alias("lines")
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site")
    line_hashes = {
        name: F.xxhash64(F.lit(name), F.trim("line")) for name in _LINE_KEY_COLUMNS
    }
    return checkpointed(
        docs.select("doc_id", *_document_key(), site_hash, lines)
        .select(
            "doc_id",
            *_DOCUMENT_KEY_COLUMNS,
            "site",
            F.posexplode_outer("lines").alias("line_no", "line")
        )
        .filter(F.trim("line") != "")
        .withColumns(line_hashes)
        .drop("line")
    )


def _find_boilerplate_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Return the lines found on at least ``min_sites`` sites, each with its minimum ``doc_id`` as ``first_id``."""
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("site", SKETCH_BITS)
    ).alias("spread")
    estimates = occurrences.groupBy(*_LINE_KEY_COLUMNS).agg(
        approx_site_count, F.min("doc_id").alias("first_id")
    )
    candidates = checkpointed(
        estimates.filter(
            F.col("spread") >= round(min_sites * (1 - SKETCH_ERROR_MARGIN))
        )
    )
    is_near_threshold = F.col("spread") <= math.ceil(
        min_sites * (1 + SKETCH_ERROR_MARGIN)
    )
    verified_lines = (
        skew_aware_join(
            occurrences, candidates.filter(is_near_threshold), *_LINE_KEY_COLUMNS
        )
        .groupBy(*_LINE_KEY_COLUMNS, "first_id")
        .agg(F.count_distinct("site").alias("spread"))
        .filter(F.col("spread") >= min_sites)
    )
    return checkpointed(
        candidates.filter(~is_near_threshold).unionByName(verified_lines).drop("spread")
    )
