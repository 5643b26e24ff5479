"""Parse raw transcripts into role-labelled turns and render them in a canonical chat format.

The parser is a hidden Markov model with two states per role: a line either starts a turn or continues
one. Observations are the line's speaker marker, if any, and its shape features. Viterbi decoding
combines them with the transition probabilities, which makes it robust to unknown speaker names, missing
markers and false markers such as ``Note: ...``.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import limit_batch_size, map_batches
from forecourt.runtime import checkpointed

ROLES = ("user", "assistant", "system")
TURNS_SCHEMA = "array<struct<role string, text string>>"

# ChatML special tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_FEATURES = ("speaker", "has_marker", "length", "ending", "after_break")
_PREVIOUS = "previous"
_START = "start"
_OTHER = "?"
_SMOOTHING = 0.1

# Expected fraction of markers whose speaker name was not seen in training.
_UNSEEN_SPEAKER_PROBABILITY = 0.05

# Supported speaker markers: ``### Name``, ``[Name]``, ``<Name>``, ``<|Name|>``, ``**Name:**`` and ``Name:``.
_SPEAKER_NAME_PATTERN = r"([^\W\d]\w{0,19}(?: \w{1,12})?)"
_MARKER_FORMATS = (
    r"#{1,6} ?NAME(?::|$)",
    r"\[NAME\]:?",
    r"<\|?NAME\|?>",
    r"\*\*NAME:?\*\*:?",
    r"NAME:",
)
_MARKER = re.compile(
    rf"(?:{'|'.join(_MARKER_FORMATS)})(?:\s|$)".replace("NAME", _SPEAKER_NAME_PATTERN)
)
_LINE_END = re.compile(r"\r?\n")


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 * i`` starts a turn for ``roles[i]``, and state ``2 * i + 1`` continues it."""

    roles: tuple[str, ...]
    start: np.ndarray
    transitions: np.ndarray
    emissions: list[dict[str, np.ndarray]]

    def evidence(self, lines: list[str]) -> np.ndarray:
        """Return the emission log likelihood of each line in each state."""
        feature_log_probs = [
            [table.get(value, table[_OTHER]) for value in values]
            for table, values in zip(
                self.emissions, zip(*_extract_line_features(lines))
            )
        ]
        return sum(map(np.array, feature_log_probs))

    def viterbi(self, log_likelihoods: np.ndarray) -> list[int]:
        """Return the most likely state sequence, breaking ties in favour of the earlier role."""
        best_scores = self.start + log_likelihoods[0]
        backpointers = np.zeros(log_likelihoods.shape, np.int16)
        for line_no in range(1, len(log_likelihoods)):
            path_scores = best_scores[:, None] + self.transitions
            backpointers[line_no], best_scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + log_likelihoods[line_no],
            )
        states = [int(best_scores.argmax())]
        for previous_states in backpointers[:0:-1].tolist():
            states.append(previous_states[states[-1]])
        return states[::-1]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Parse a transcript into (role, text) pairs, stripping each turn's marker and surrounding whitespace."""
        if not transcript or transcript.isspace():
            return []
        lines = _LINE_END.split(transcript.strip())
        turns = []
        for line, state in zip(lines, self.viterbi(self.evidence(lines))):
            if state % 2:
                turns[-1][1].append(line)
            else:
                marker = _MARKER.match(line)
                turns.append(
                    (self.roles[state // 2], [line[marker.end() :] if marker else line])
                )
        return [(role, "\n".join(turn_lines).strip()) for role, turn_lines in turns]


def fit_transcript_model(
    examples: DataFrame, roles: tuple[str, ...] = ROLES, max_speakers: int = 1_000
) -> TranscriptModel:
    """Fit the HMM from transition and emission counts over all ``examples``.

    Each example has a ``transcript`` and ``line_roles``, which holds the role for lines that start a turn
    and null otherwise. Null examples and turns whose role is not in ``roles`` are ignored. To bound the
    model size, only the ``max_speakers`` most frequent speaker names are kept; the rest map to a single
    unknown name.
    """

    def count_events(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_counts = Counter(
            event
            for row in batch.to_pylist()
            for event in _extract_training_events(*row.values(), roles)
        )
        schema = pa.schema(
            {
                "feature": pa.string(),
                "value": pa.string(),
                "state": pa.int64(),
                "n": pa.int64(),
            }
        )
        return pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, (*event, n))) for event, n in batch_counts.items()],
            schema,
        )

    labelled = examples.select("transcript", "line_roles").dropna()
    events = map_batches(
        labelled, count_events, "feature string, value string, state long, n long"
    )
    counts_by_state = F.array(
        *(F.expr(f"sum(if(state = {state}, n, 0))") for state in range(2 * len(roles)))
    )
    event_counts = checkpointed(
        events.groupBy("feature", "value", "state").agg(F.sum("n").alias("n"))
    )
    is_speaker = F.col("feature") == "speaker"
    speaker_counts = (
        event_counts.filter(is_speaker)
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
    )
    top_speakers = [
        row.value
        for row in speaker_counts.orderBy(F.desc("n"), "value")
        .limit(max_speakers)
        .collect()
    ]
    mapped_value = F.when(
        is_speaker & ~F.col("value").isin(top_speakers), _OTHER
    ).otherwise(F.col("value"))

    counts = {
        feature: {_OTHER: np.zeros(2 * len(roles))}
        for feature in (*_FEATURES, _PREVIOUS)
    }
    for feature, value, n in (
        event_counts.groupBy("feature", mapped_value).agg(counts_by_state).collect()
    ):
        counts[feature][value] = np.array(n, float)
    return _build_smoothed_model(roles, counts)


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``transcript`` into a ``turns`` column and add its ChatML rendering as ``chat``.

    A null or blank transcript produces no turns and an empty ``chat``. Transcripts are never truncated.
    Rows are parsed independently without a shuffle, so duplicate rows get identical results and empty
    input produces empty output. Existing ``turns`` and ``chat`` columns are replaced; all others are kept.
    """

    @F.arrow_udf(TURNS_SCHEMA)
    def decode_turns(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(
            [model.turns(text) for text in texts.to_pylist()], pa.list_(turn_type)
        )

    limit_batch_size(transcripts.sparkSession)
    parsed = transcripts.withColumn(
        "turns", decode_turns(F.col("transcript").cast("string"))
    )
    return parsed.withColumn("chat", render_turns(F.col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiter tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        escaped_text = F.regexp_replace(
            F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>"
        )
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            escaped_text,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _extract_line_features(lines: list[str]) -> Iterator[tuple[str, ...]]:
    """Yield a tuple of feature values for each line, in ``_FEATURES`` order."""
    after_break = True
    for line in lines:
        marker = _MARKER.match(line)
        speaker = marker[marker.lastindex].lower() if marker else ""
        body = line[marker.end() if marker else 0 :].strip()
        ending = (
            body[-1]
            if body.endswith((".", "!", ":"))
            else "question" if body.endswith("?") else ""
        )
        yield speaker, str(bool(marker)), str(len(body).bit_length()), ending, str(
            after_break
        )
        after_break = not (marker or body)


def _extract_training_events(
    transcript: str, line_roles: list[str | None], roles: tuple[str, ...]
) -> Iterator[tuple[str, str, int]]:
    state, previous_state = None, _START
    for values, role in zip(
        _extract_line_features(_LINE_END.split(transcript)), line_roles
    ):
        if role is not None:
            state = 2 * roles.index(role) if role in roles else None
        if state is not None:
            yield _PREVIOUS, previous_state, state
            yield from (
                (feature, value, state) for feature, value in zip(_FEATURES, values)
            )
            previous_state, state = str(state), state | 1


def _build_smoothed_model(
    roles: tuple[str, ...], counts: dict[str, dict[str, np.ndarray]]
) -> TranscriptModel:
    states = np.arange(2 * len(roles))

    def estimate_transitions(previous_state: str, is_allowed: np.ndarray) -> np.ndarray:
        smoothed_counts = (
            counts[_PREVIOUS].get(previous_state, np.zeros(len(states))) + _SMOOTHING
        )
        return np.where(
            is_allowed,
            np.log(smoothed_counts / smoothed_counts[is_allowed].sum()),
            -np.inf,
        )

    def estimate_emissions(
        value_counts: dict[str, np.ndarray],
    ) -> dict[str, np.ndarray]:
        total = sum(value_counts.values()) + _SMOOTHING * len(value_counts)
        return {
            value: np.log((n + _SMOOTHING) / total) for value, n in value_counts.items()
        }

    counts["speaker"][_OTHER] += _UNSEEN_SPEAKER_PROBABILITY * counts["has_marker"].get(
        str(True), 0
    )
    is_turn_start = states % 2 == 0
    transitions = np.stack(
        [
            estimate_transitions(str(state), is_turn_start | (states == state | 1))
            for state in states
        ]
    )
    return TranscriptModel(
        roles,
        estimate_transitions(_START, is_turn_start),
        transitions,
        [estimate_emissions(counts[name]) for name in _FEATURES],
    )
