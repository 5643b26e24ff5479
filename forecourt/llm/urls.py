"""URL filtering with allow/block rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path, and is fitted once on a small
labelled table. Classification is a single projection of SQL functions, with no shuffle or Python UDF.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import typed_literal
from forecourt.functions.reshape import projection_barrier
from forecourt.operators.sampling import draw_sample
from forecourt.runtime import checkpointed

ALLOW, BLOCK = "allow", "block"

GRAM_LENGTHS = (3, 4, 5)
SLOTS = 2**15

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic model whose log odds of blocking are ``intercept`` plus the weights of the active n-gram slots."""

    intercept: float
    weights: list[float]

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked. Slots match the ``HashingTF`` indices from training."""
        slots = F.array_distinct(
            F.transform(
                _hash_ngrams(host, path),
                lambda ngram: F.pmod(F.hash(ngram), F.lit(SLOTS)),
            )
        )
        weights = typed_literal(self.weights, "array<double>")
        log_odds = F.aggregate(
            slots, F.lit(self.intercept), lambda acc, slot: acc + weights[slot]
        )
        return (1 + F.tanh(log_odds / 2)) / 2


def fit_url_model(
    labelled: DataFrame, sample_rows: int = 2_000, reg_param: float = 1e-3
) -> UrlModel:
    """Fit a model on a table of ``url`` and ``blocked``, with balanced class weights.

    Up to ``sample_rows`` distinct URLs per class are sampled by hash. Rows with a null in either
    column are dropped. If only one class is present the model always predicts it, and with no
    training examples it allows everything.
    """
    labels = labelled.select(
        "url", F.col("blocked").cast("boolean").cast("double").alias("label")
    )
    examples = checkpointed(labels.dropna().distinct())
    allowed, blocked = (
        draw_sample(examples.filter(F.col("label") == label), sample_rows, "url")
        for label in (0, 1)
    )
    sample = _with_host_and_path(allowed.union(blocked), "label")
    sample = checkpointed(
        sample.select(
            "label", _hash_ngrams(F.col("host"), F.col("path")).alias("grams")
        )
    )
    n_rows, n_blocked = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_blocked in (0, n_rows):
        return UrlModel(10.0 if n_blocked else -10.0, [0.0] * SLOTS)

    weighted = sample.withColumn(
        "weight", F.when(F.col("label") == 1, n_rows / n_blocked - 1).otherwise(1.0)
    )
    features = HashingTF(
        numFeatures=SLOTS, binary=True, inputCol="grams", outputCol="features"
    ).transform(weighted)
    model = LogisticRegression(
        regParam=reg_param, standardization=False, weightCol="weight", maxIter=50
    ).fit(features)
    return UrlModel(model.intercept, model.coefficients.toArray().round(6).tolist())


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule``, the ``verdict`` and the model ``score`` per row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. The path follows
    it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule
    wins, with ties broken by longer host, then in favour of blocking. If no rule matches, a score at or
    above ``threshold`` blocks the URL. URLs are never truncated, null and duplicate ids pass through,
    other columns are ignored, and empty input gives empty output.
    """
    host, path = F.col("host"), F.col("path")
    rule = _find_matching_rule(host, path, rules).alias("rule")
    score = model.probability(host, path).alias("score")
    scored = _with_host_and_path(pages, "page_id").select(
        "*", projection_barrier(rule, score)
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    rule_name = F.concat("rule.host", "rule.path")
    return scored.select(
        "page_id",
        host,
        path,
        rule_name.alias("rule"),
        verdict.alias("verdict"),
        "score",
    )


def _with_host_and_path(df: DataFrame, keep_col: str) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.select(
        keep_col, projection_barrier(host.alias("host"), path.alias("path"))
    )


def _find_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}"
        )
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rule_array = typed_literal(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash every n-gram of the host and path. Slicing as binary avoids scanning the string for each offset."""

    def hash_part(part: Column, salt: int, length: int) -> Column:
        raw = part.cast("binary")
        starts = F.sequence(
            F.lit(1), F.greatest(F.octet_length(part) - length + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.lit(salt), F.substring(raw, start, length)),
        )

    return F.concat(
        *(
            hash_part(part, salt, length)
            for salt, part in enumerate((host, path))
            for length in GRAM_LENGTHS
        )
    )
