import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from forecourt.llm.queries import load_default_ranks
from forecourt.llm.vocabulary import SPLIT_PATTERN, apply_bpe_merges, pre_tokenize


@pytest.fixture(scope="module")
def ranks():
    return load_default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n\t\x1c\x85\xa0 　'stlre1٣.é—漢🙂\0", max_size=30),
        min_size=1,
        max_size=4,
    )
)
@example(texts=["\n", " ", "1"])
@example(texts=["e\n ", "1"])
def test_pre_tokenization_and_bpe_merges_match_tiktoken(ranks, library, texts):
    words, word_indices = pre_tokenize(pa.array(texts))
    token_ids = [apply_bpe_merges(word, ranks) for word in words.to_pylist()]
    actual = [
        [token for i in indices for token in token_ids[i]]
        for indices in word_indices.to_pylist()
    ]
    assert actual == list(map(library.encode_ordinary, texts))
