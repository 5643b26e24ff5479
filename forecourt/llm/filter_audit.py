"""Audit overlap between document filters: removals under every filter order, and Shapley attribution.

What a filter removes depends only on the set of filters applied before it. These sets are the states of
a subset lattice, where a filter order is a path and each step is an edge. The corpus is therefore
aggregated once into counts per failure pattern, and removals are summed per edge. The path counts into
and out of each state give the number of orders that use an edge, which is the edge's weight in the
filter's Shapley value.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.literals import typed_literal

# Sentinel filter: rejects a document if the same text appears with a smaller ``doc_id`` anywhere in the table.
IS_DUPLICATE = object()

# The report has one row per step of every filter order: 35,280 rows per part at this limit.
MAX_FILTERS = 7

_WORD = r"[^\x20\x09-\x0D]+"
_EDGE_SCHEMA = "struct<edge int, applied int, filter int, orders long>"
_STEP_SCHEMA = "struct<filter_order string, step int>"


def too_short(min_words: int) -> Column:
    """Reject texts with fewer than ``min_words`` words."""
    return F.size("words") < min_words


def too_repetitive(min_distinct_percent: int) -> Column:
    """Reject texts whose percentage of distinct words (case-sensitive) is below ``min_distinct_percent``."""
    return 100 * F.size(F.array_distinct("words")).cast(
        "long"
    ) < min_distinct_percent * F.size("words").cast("long")


def too_many_capitals(max_percent: int) -> Column:
    """Reject texts in which A-Z make up more than ``max_percent`` of the code points."""
    n_uppercase = F.octet_length("text") - F.octet_length(
        F.regexp_replace("text", "[A-Z]+", "")
    )
    return 100 * n_uppercase.cast("long") > max_percent * F.length("text").cast("long")


def matches_pattern(pattern: str) -> Column:
    """Reject texts that contain a match for the regular expression ``pattern``."""
    return F.col("text").rlike(pattern)


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | object],
    partition_col: Column | str,
    labels: DataFrame | None = None,
    separator: str = "",
) -> DataFrame:
    """Return document counts per ``part`` (the value of ``partition_col``), ``filter_order`` and 1-based ``step``.

    ``filters`` maps names to ``IS_DUPLICATE`` or to a failure predicate over ``text`` and ``words`` (the
    text split on ASCII whitespace). ``filter_order`` is the filter names joined by ``separator``. The
    counts are ``kept`` (remaining after the step), ``removed`` (dropped by it), ``redundant`` (failing it
    but already removed), ``unique_fails`` (failing only this filter) and ``shapley`` (removed by this
    filter, summed over all orders). ``labels`` holds ``doc_id`` and boolean flags. Each flag ``x`` adds an
    ``x_lost`` column counting the removed documents with that flag.

    A null text or part is treated as an empty string, and a null predicate passes. Texts are never
    truncated. Every row is counted, but rows with the same id or a null id are not duplicates of each
    other. A flag is set if it is true in any of the document's label rows. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"all orders can be listed for 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    flags = (
        [name for name in labels.columns if name != "doc_id"]
        if labels is not None
        else []
    )
    return _build_report(
        count_failure_patterns(docs, list(filters.values()), partition_col, labels),
        list(filters),
        flags,
        separator,
    )


def count_failure_patterns(
    docs: DataFrame,
    filters: Sequence[Column | object],
    partition_col: Column | str,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return the document count ``n`` per ``part``, ``failed`` filter bitmask and ``flags`` bitmask.

    Digests are shuffled instead of texts. Duplicates are pre-aggregated before partitioning by digest,
    so heavily repeated texts do not cause skew.
    """
    text = F.coalesce("text", F.lit(""))
    partition_col = (
        F.col(partition_col) if isinstance(partition_col, str) else partition_col
    )
    filter_results = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(partition_col.cast("string"), F.lit("")),
            text,
        )
        .toDF("doc_id", "part", "text")
        .withColumn("words", F.regexp_extract_all("text", F.lit(_WORD), 0))
        .select(
            "doc_id",
            "part",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            _build_bitmask(
                [
                    F.lit(False) if predicate is IS_DUPLICATE else predicate
                    for predicate in filters
                ]
            ).alias("failed"),
        )
        .groupBy("doc_id", "part", "digest", "failed")
        .agg(F.count("*").alias("n"))
    )
    digest_counts = (
        _with_flags(filter_results, labels)
        .groupBy("digest", "part", "failed", "flags")
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias(
                "first"
            ),
            F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias(
                "unnumbered"
            ),
        )
    )
    has_min_id = F.col("first.doc_id") == F.min("first.doc_id").over(
        Window.partitionBy("digest")
    )
    n_originals = F.when(has_min_id, F.col("first.n")).otherwise(0) + F.col(
        "unnumbered"
    )
    failed_as_duplicate = F.col("failed") + sum(
        1 << bit for bit, predicate in enumerate(filters) if predicate is IS_DUPLICATE
    )
    stacked_counts = F.stack(
        F.lit(2),
        "failed",
        "originals",
        failed_as_duplicate,
        F.col("n") - F.col("originals"),
    )
    return (
        digest_counts.withColumn("originals", n_originals)
        .select("part", "flags", stacked_counts.alias("failed", "n"))
        .groupBy("part", "failed", "flags")
        .agg(F.sum("n").alias("n"))
    )


def count_paths(n_filters: int) -> tuple[list[int], list[int]]:
    """For each bitmask of applied filters, count the lattice paths from the empty set and to the full set."""
    states = range(1 << n_filters)
    bits = [1 << filter_idx for filter_idx in range(n_filters)]
    paths_in = [1] * len(states)
    paths_out = [1] * len(states)
    for state in states[1:]:
        paths_in[state] = sum(paths_in[state ^ bit] for bit in bits if state & bit)
    for state in reversed(states[:-1]):
        paths_out[state] = sum(
            paths_out[state | bit] for bit in bits if not state & bit
        )
    return paths_in, paths_out


def _build_bitmask(conditions: Sequence[Column]) -> Column:
    return sum(
        (
            F.when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(conditions)
        ),
        F.lit(0),
    )


def _with_flags(filter_results: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return filter_results.withColumn("flags", F.lit(0))
    flags = _build_bitmask(
        [labels[name] for name in labels.columns if name != "doc_id"]
    )
    doc_flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bit_or(flags).alias("flags")
    )
    return filter_results.join(doc_flags.hint("merge"), "doc_id", "left").fillna(
        {"flags": 0}
    )


def _build_lattice(
    filter_names: Sequence[str], separator: str
) -> tuple[list[dict], list[list[dict]]]:
    """Return the lattice edges with their filter order counts, and the (order, step) entries for each edge."""
    paths_in, paths_out = count_paths(len(filter_names))
    steps_by_edge: dict[tuple[int, int], list[dict]] = {}
    for order in permutations(range(len(filter_names))):
        applied, order_label = 0, separator.join(
            filter_names[filter_idx] for filter_idx in order
        )
        for step, filter_idx in enumerate(order, 1):
            steps_by_edge.setdefault((applied, 1 << filter_idx), []).append(
                {"filter_order": order_label, "step": step}
            )
            applied |= 1 << filter_idx
    edges = [
        {
            "edge": edge,
            "applied": applied,
            "filter": bit,
            "orders": paths_in[applied] * paths_out[applied | bit],
        }
        for edge, (applied, bit) in enumerate(steps_by_edge)
    ]
    return edges, list(steps_by_edge.values())


def _build_report(
    pattern_counts: DataFrame,
    filter_names: Sequence[str],
    flags: Sequence[str],
    separator: str,
) -> DataFrame:
    edges, steps = _build_lattice(filter_names, separator)
    failed_mask = F.col("failed")
    passed_previous = failed_mask.bitwiseAND(F.col("applied")) == 0
    fails_current = failed_mask.bitwiseAND(F.col("filter")) != 0
    metrics = {
        "kept": passed_previous & ~fails_current,
        "removed": passed_previous & fails_current,
        "redundant": ~passed_previous & fails_current,
        "unique_fails": failed_mask == F.col("filter"),
    } | {
        f"{flag}_lost": passed_previous
        & fails_current
        & (F.getbit("flags", F.lit(bit)) == 1)
        for bit, flag in enumerate(flags)
    }
    shapley = F.sum(F.col("orders") * F.col("removed")).over(
        Window.partitionBy("part", "filter")
    )
    return (
        pattern_counts.select(
            "*", F.inline(typed_literal(edges, f"array<{_EDGE_SCHEMA}>"))
        )
        .groupBy("part", "edge", "filter", "orders")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            )
        )
        .withColumn("shapley", shapley)
        .select(
            "part",
            F.inline(
                typed_literal(steps, f"array<array<{_STEP_SCHEMA}>>")[F.col("edge")]
            ),
            *metrics,
            "shapley",
        )
    )
