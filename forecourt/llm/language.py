"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in each language's sample. The correct
language needs the fewest phrases. Longer samples yield longer matches, so each phrase is weighted by
the cost of encoding an offset into the sample.
"""

import math
import re
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.literals import typed_literal
from forecourt.llm.arrays import sizes_to_offsets
from forecourt.llm.automaton import PADDING, SuffixAutomaton
from forecourt.llm.batches import limit_batch_size, select_text_columns
from forecourt.llm.words import fold_case_and_symbols, to_space_delimited_bytes

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorised parsing. Phrases cannot span lanes,
# which adds at most one phrase per lane for each language.
LANE_BYTES = 256

_LETTER = r"\p{L}"
_LETTERS_OR_SPACE = re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)))


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``; see :func:`identify_languages`."""

        @F.arrow_udf("lang_pred string, score double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                self._predict(texts), ["lang_pred", "score"]
            )

        return cross_parse(text)

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Count the phrases needed to parse each normalised text in each language."""
        sizes = np.array([len(text) for text in texts])
        lane_counts = sizes // LANE_BYTES + 1
        padded = b"".join(
            text.ljust(n * LANE_BYTES, PADDING)
            for text, n in zip(texts, lane_counts.tolist())
        )
        interleaved = (
            np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.tobytes()
        )
        extension_counts = [
            automaton.extensions(interleaved, lane_counts.sum())
            for automaton in self.automata.values()
        ]
        return sizes - np.add.reduceat(
            extension_counts, sizes_to_offsets(lane_counts)[:-1], axis=1
        )

    def _predict(self, texts: pa.Array) -> list[pa.Array]:
        lang_idx = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.automata:
            normalised = normalise_texts(texts)
            bytes_per_phrase = [
                [math.log2(automaton.length + 256) / 8]
                for automaton in self.automata.values()
            ]
            cost = self.phrases(normalised) * bytes_per_phrase
            log_normaliser = np.logaddexp.reduce(
                [*-cost, [-len(text) for text in normalised]]
            )
            has_letter = (
                pc.match_substring_regex(texts, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lang_idx = has_letter * (cost.argmin(axis=0) + 1)
            score = has_letter * np.exp(-cost.min(axis=0) - log_normaliser)
        return [
            pa.array([UNDETERMINED, *self.automata]).take(lang_idx),
            pa.array(score),
        ]


def fit_languages(
    docs: DataFrame,
    sample_bytes: int = 2**16,
    sample_rows: int = 256,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on a sample of ``text`` for each non-null ``lang``.

    Up to ``sample_rows`` documents per language are sampled by hash, and a budget of ``sample_bytes`` is
    split evenly across their distinct texts. A text that exceeds its quota contributes a substring at a
    hash-derived offset, so common headers do not dominate the sample. The model uses under 36 bytes per
    sampled byte. Rows with no label or no letters are ignored. Raises ``ValueError`` if there are more
    than ``max_languages`` languages.
    """

    def build_automaton(rows: pa.Table) -> pa.Table:
        texts = sorted(
            set(normalise_texts(rows["text"].combine_chunks())),
            key=lambda text: (len(text), text),
        )
        sample = b""
        for i, text in enumerate(texts):
            n_bytes = min(len(text), (sample_bytes - len(sample)) // (len(texts) - i))
            start = zlib.crc32(text) % (len(text) - n_bytes + 1)
            sample += text[start : start + n_bytes]
        edges = SuffixAutomaton.of(sample).edges
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "length": [len(sample)],
                "edges": [edges.tobytes()],
            }
        )

    offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - sample_bytes, F.lit(0)) + 1
    ).cast("int")
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(
        F.col("lang").cast("string"),
        F.xxhash64("doc_id", "text").alias("ticket"),
        F.when(
            F.octet_length("text") > sample_bytes,
            F.substring("text", offset + 1, sample_bytes),
        )
        .otherwise(F.col("text"))
        .alias("text"),
    )
    candidates = _prefilter_sample_candidates(labelled, sample_rows, max_languages)
    ranked = candidates.withColumn(
        "turn", F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    )
    per_language = ranked.filter(F.col("turn") <= sample_rows).groupBy("lang")
    automata = per_language.applyInArrow(
        build_automaton, "lang string, length long, edges binary"
    ).filter("length > 0")
    model_rows = sorted(automata.collect(), key=lambda row: row.lang)
    return LanguageModel(
        {
            row.lang: SuffixAutomaton(
                row.length, np.frombuffer(row.edges, np.int32).reshape(-1, 3)
            )
            for row in model_rows
        }
    )


def _prefilter_sample_candidates(
    labelled: DataFrame, sample_rows: int, max_languages: int
) -> DataFrame:
    """Return the distinct rows whose ``ticket`` hash may be among the lowest ``sample_rows`` for their language.

    Other rows are dropped before the shuffle, so each language's task input does not grow with the
    corpus. The threshold allows ten standard deviations for the approximate count and ten for sampling.
    """
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("ticket"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"the labels name over {max_languages} languages; raise max_languages to learn them all"
        )
    target_rows = 1.5 * (sample_rows + 10 * math.isqrt(sample_rows) + 100)
    fractions = typed_literal(
        {lang: target_rows / count for lang, count in counts}, "map<string, double>"
    )
    return labelled.filter(
        F.col("ticket") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    ).dropDuplicates(["lang", "ticket"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its full text and no shuffle.

    The score is the predicted language's softmax weight over negative costs in bytes, across all languages
    and a raw-bytes baseline. It is low both for ambiguous text and for text that fits no language. Ties
    resolve to the first language by name. Null texts, texts without letters and all texts under an empty
    model get ``und`` with score 0. Null and duplicate ids pass through, other columns are ignored, and
    empty input produces empty output.
    """
    limit_batch_size(docs.sparkSession)
    return (
        select_text_columns(docs)
        .select("doc_id", model.identify(F.col("text")).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in a known language. If the model is empty, keep rows with any letter."""
    if not model.automata:
        return docs.filter(F.col("text").rlike(_LETTER))
    limit_batch_size(docs.sparkSession)
    prediction = model.identify(F.col("text"))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Convert texts to lower-case, space-terminated UTF-8 words, removing symbols and ASCII digits."""
    data, offsets = to_space_delimited_bytes(fold_case_and_symbols(texts))
    letters = np.frombuffer(data.translate(_LETTERS_OR_SPACE), np.uint8)
    keep_mask = letters != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    normalised, offsets = letters[keep_mask].tobytes(), offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
    return [normalised[start:end] for start, end in pairwise(offsets.tolist())]
