import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.automaton import SuffixAutomaton
from forecourt.llm.language import (
    LANE_BYTES,
    LanguageModel,
    normalise_texts,
)
from tests.llm import brute_force

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LETTERS = st.text("abc", min_size=1, max_size=60).map(str.encode)


@settings(deadline=None)
@given(
    LETTERS,
    st.lists(st.text("abcd", max_size=30).map(str.encode), min_size=1, max_size=4),
)
def test_cross_parsing_phrase_counts_match_brute_force(sample, texts):
    texts = [*texts, texts[0] * 40]
    [actual] = LanguageModel({"xx": SuffixAutomaton.of(sample)}).phrases(texts)
    chunked_texts = [
        [text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)]
        for text in texts
    ]
    assert actual.tolist() == [
        sum(brute_force.phrases(chunk, sample) for chunk in chunks)
        for chunks in chunked_texts
    ]


def test_normalisation_keeps_only_letters_and_word_boundaries():
    assert normalise_texts(pa.array(["  ÉTÉ, 42 “Ab”!", None, "?"])) == [
        "été ab ".encode(),
        b"",
        b"",
    ]
