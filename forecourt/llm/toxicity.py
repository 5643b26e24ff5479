"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on word-level tags, taken from annotated spans where available. With only
document-level labels, a word in a toxic document is tagged if it matches a cue: a word or stem that
is significantly overrepresented in toxic documents. The document score is a logistic function of
the expected count and proportion of toxic words.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.hashing import GOLDEN
from forecourt.functions.literals import typed_literal
from forecourt.llm.arrays import list_array, sizes_to_offsets
from forecourt.llm.batches import map_batches, select_text_columns
from forecourt.llm.crf import NO_FEATURE, SLOT_BITS, ChainCrf
from forecourt.llm.words import (
    ALPHANUMERIC,
    Words,
    fold_case_and_symbols,
    leading_bytes,
)
from forecourt.operators.sampling import draw_sample
from forecourt.runtime import checkpointed

# Stem (prefix) lengths in bytes. A word's features are the word itself and each stem shorter than it.
STEM_BYTES = (4, 5, 6, 7, 8)

# Cue thresholds: minimum toxic to non-toxic frequency ratio, and minimum number of toxic documents.
MIN_CUE_LIFT = 20
MIN_CUE_DOCUMENTS = 2

_SCORED_SCHEMA = "doc_id long, score double, toxic_words double, spans array<struct<start int, end int, probability double>>"
_SPANS_SCHEMA = "array<struct<start int, end int>>"


class _Tokens(NamedTuple):
    """A tokenized batch: words, each word's text index, and hashed feature slots of shape (features, words)."""

    words: Words
    text: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.split(fold_case_and_symbols(texts), ALPHANUMERIC)
        features = np.empty((1 + len(STEM_BYTES), len(words.start)), np.int32)
        features[0] = words.hashes() >> (64 - SLOT_BITS)
        prefixes = leading_bytes(words.data, words.start, words.size)
        for slots, size in zip(features[1:], STEM_BYTES):
            slots[:] = (prefixes & np.uint64(2 ** (8 * size) - 1)) * GOLDEN >> (
                64 - SLOT_BITS
            )
            slots *= words.size > size
        return cls(
            words,
            np.repeat(np.arange(len(texts), dtype=np.int32), words.counts),
            features,
        )

    @property
    def opens(self) -> np.ndarray:
        return np.diff(self.text, prepend=-1) > 0

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, len(self.words.counts)).astype(float)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF and the calibration coefficients that map its marginals to a document score."""

    field: ChainCrf
    coefficients: np.ndarray

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _Tokens.of(batch["text"])
        marginals = self.field.marginals(tokens.features, tokens.opens)
        expected_toxic = tokens.per_text(marginals)
        score = _logistic(
            _build_calibration_features(expected_toxic, tokens.words.counts)
            @ self.coefficients
        )
        columns = [
            batch["doc_id"],
            score,
            expected_toxic,
            _extract_toxic_spans(tokens, marginals),
        ]
        return pa.record_batch(columns, ["doc_id", "score", "toxic_words", "spans"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the expected number of ``toxic_words`` and the toxic ``spans`` for each row.

    A span is a run of words that each have a toxicity probability above 0.5. ``start`` and ``end`` are
    zero-based code point offsets, and ``probability`` is the maximum over its words. Texts are tagged
    without truncation or a shuffle. Null or empty texts get no spans and the baseline score, and identical
    texts get identical scores. Null and duplicate ids pass through, other columns are ignored, and empty
    input gives empty output.
    """
    return map_batches(select_text_columns(docs), model.judge, _SCORED_SCHEMA)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2_000,
    sample_bytes: int = 4 * 2**20,
) -> ToxicityModel:
    """Fit a model on ``labels``: ``doc_id``, ``toxic`` (0 or 1) and optional ``toxic_spans`` (start, end).

    Whole documents are sampled by hash, up to ``sample_rows`` documents and ``sample_bytes`` of text per
    class. A text that exceeds the remaining budget is skipped and sampling continues. Near-duplicates are
    removed, and the CRF is trained on full sequences. Null labels and texts are dropped, and conflicting
    labels resolve to toxic. With no training examples, every score is 0.5.
    """
    spans = (
        F.col("toxic_spans")
        if dict(labels.dtypes).get("toxic_spans", "").startswith("array")
        else F.lit(None)
    )
    doc_labels = checkpointed(
        labels.select(
            F.col("doc_id").cast("long"),
            F.col("toxic").cast("int"),
            spans.cast(_SPANS_SCHEMA).alias("spans"),
        )
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max("spans").alias("spans"))
    )
    non_toxic, toxic = (
        draw_sample(doc_labels.filter(F.col("toxic") == label), sample_rows, "doc_id")
        for label in (0, 1)
    )
    eligible_docs = select_text_columns(docs).filter(
        F.octet_length("text") <= sample_bytes
    )
    candidates = checkpointed(
        eligible_docs.join(F.broadcast(non_toxic.union(toxic)), "doc_id").distinct()
    )
    sizes = candidates.groupBy(F.xxhash64("doc_id"), "doc_id", "toxic").agg(
        F.sum(F.octet_length("text"))
    )
    remaining_bytes = [sample_bytes, sample_bytes]
    selected_ids = []
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    sample = candidates.filter(
        F.array_contains(typed_literal(selected_ids, "array<bigint>"), F.col("doc_id"))
    )
    return fit_on_sample(
        sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )


def fit_on_sample(sample: pa.Table) -> ToxicityModel:
    """Fit a model on an in-memory table of ``text``, ``toxic`` and ``spans``."""
    sample = _deduplicate_sample(sample) if sample.num_rows else sample
    tokens = _Tokens.of(sample["text"].combine_chunks())
    toxic = sample["toxic"].to_numpy() == 1
    annotated = sample["spans"].is_valid().to_numpy()[tokens.text]
    tags = np.where(
        annotated,
        _mark_words_in_spans(tokens, sample["spans"].combine_chunks()),
        _mark_cue_words(tokens, toxic),
    )

    crf = ChainCrf.fit(tokens.features, tags.astype(int), tokens.opens)
    expected_toxic = tokens.per_text(crf.marginals(tokens.features, tokens.opens))
    return ToxicityModel(
        crf,
        _calibrate(
            _build_calibration_features(expected_toxic, tokens.words.counts), toxic
        ),
    )


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Keep one row per MinHash and label. Otherwise every word of a heavily duplicated toxic text would be a cue."""
    counts, hashes = Words.split(
        fold_case_and_symbols(sample["text"].combine_chunks()), ALPHANUMERIC
    ).shingles(5)
    min_hashes = np.minimum.reduceat(hashes, sizes_to_offsets(counts)[:-1][counts > 0])
    keys = min_hashes + sample["toxic"].to_numpy()[counts > 0].astype(np.uint64)
    return sample.take(np.flatnonzero(counts)[np.unique(keys, return_index=True)[1]])


def _mark_words_in_spans(tokens: _Tokens, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap an annotated span."""
    tags = np.zeros(len(tokens.text), bool)
    flat_spans = spans.flatten()
    if len(flat_spans):
        word_idx = np.arange(len(tags))
        start, end = tokens.words.character_ranges(tokens.text, word_idx, word_idx)
        for text_idx, span in zip(
            pc.list_parent_indices(spans).to_pylist(), flat_spans.to_pylist()
        ):
            if span and None not in span.values():
                word_slice = slice(*tokens.words.first[text_idx : text_idx + 2])
                tags[word_slice] |= (start[word_slice] < span["end"]) & (
                    end[word_slice] > span["start"]
                )
    return tags


def _mark_cue_words(tokens: _Tokens, toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the words in toxic documents that match a cue.

    Each distinct word counts once per document. The log-likelihood ratio of a feature's class
    distribution must exceed the log of the number of features tested.
    """
    in_toxic = toxic[tokens.text]
    has_cue = np.zeros(len(tokens.text), bool)
    text_keys = tokens.text.astype(np.int64) << SLOT_BITS
    unique_idx = np.unique(text_keys | tokens.features[0], return_index=True)[1]
    if in_toxic.all() or not in_toxic.any():
        return has_cue
    prior = in_toxic[unique_idx].mean()
    for slots in tokens.features:
        candidates, candidate_idx = np.unique(slots[unique_idx], return_inverse=True)
        total, n_toxic = np.bincount(candidate_idx), np.bincount(
            candidate_idx, in_toxic[unique_idx]
        )
        n_non_toxic = total - n_toxic
        pairs = np.unique(
            (text_keys[unique_idx] | candidate_idx)[in_toxic[unique_idx]],
            return_counts=True,
        )[0]
        doc_freq = np.bincount(pairs % 2**SLOT_BITS, minlength=len(candidates))
        llr = sum(
            n * np.log(np.maximum(n, 1) / (total * p))
            for n, p in ((n_toxic, prior), (n_non_toxic, 1 - prior))
        )
        high_lift = n_toxic * (1 - prior) >= MIN_CUE_LIFT * n_non_toxic * prior
        is_cue = (
            high_lift
            & (llr > np.log(len(candidates)))
            & (doc_freq >= MIN_CUE_DOCUMENTS)
            & (candidates != NO_FEATURE)
        )
        has_cue |= np.isin(slots, candidates[is_cue])
    return has_cue & in_toxic


def _build_calibration_features(
    expected_toxic: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    per_thousand = 1_000 * expected_toxic / np.maximum(n_words, 50)
    return np.stack(
        [
            np.ones(len(expected_toxic)),
            np.log1p(expected_toxic),
            np.log1p(per_thousand),
        ],
        axis=1,
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with balanced class weights and a standard normal prior."""
    coefficients = np.zeros(features.shape[1])
    weight = len(toxic) / 2 / np.where(toxic, toxic.sum(), (~toxic).sum())
    for _ in range(25):
        score = _logistic(features @ coefficients)
        hessian = (features.T * weight * score * (1 - score)) @ features + np.eye(
            len(coefficients)
        )
        coefficients += np.linalg.solve(
            hessian, features.T @ (weight * (toxic - score)) - coefficients
        )
    return coefficients


def _extract_toxic_spans(tokens: _Tokens, marginals: np.ndarray) -> pa.ListArray:
    flagged = np.flatnonzero(marginals > 0.5)
    run_starts = np.flatnonzero(np.diff(flagged + tokens.text[flagged], prepend=-2) > 1)
    first = flagged[run_starts]
    text_idx = tokens.text[first]
    start, end = tokens.words.character_ranges(
        text_idx, first, first + np.diff(run_starts, append=len(flagged)) - 1
    )
    arrays = [start, end, np.maximum.reduceat(marginals[flagged], run_starts)]
    spans = pa.StructArray.from_arrays(arrays, ["start", "end", "probability"])
    return list_array(np.bincount(text_idx, minlength=len(tokens.words.counts)), spans)
