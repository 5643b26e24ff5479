import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from forecourt.llm.components import contract_edges
from forecourt.llm.minhash import MinHashConfig, parity_bitmaps
from tests.llm import brute_force
from tests.llm.corpus import replace_words, random_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAB é\t\n\0", max_size=40), min_size=1, max_size=6)
)
def test_sets_have_one_hash_per_distinct_shingle(texts):
    sizes, _ = MinHashConfig().sets(pa.array(texts, pa.string()))
    assert sizes.tolist() == [
        len(set(brute_force.word_shingles(brute_force.words(text), 5)))
        for text in texts
    ]


@pytest.mark.parametrize("n_words", [12, 60, 3_000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(n_words):
    n_dropped, minhash = n_words // 4, MinHashConfig()
    texts = [
        " ".join(random_words(seed, n_words)[start:])
        for seed in range(40)
        for start in (0, n_dropped)
    ]
    signatures = minhash.signatures(*minhash.sets(pa.array(texts)))
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        1 - n_dropped / (n_words - 4), abs=0.02
    )


def test_parity_bitmap_distance_is_lower_bound_on_symmetric_difference():
    texts = [
        random_words(1, 130),
        replace_words(random_words(1, 130), 40, 80),
        random_words(1, 140),
    ]
    bitmaps = parity_bitmaps(*MinHashConfig().sets(pa.array(map(" ".join, texts))))
    base, changed, longer = map(np.array, bitmaps.to_pylist())
    assert 14 <= np.bitwise_count((base ^ changed).view(np.uint64)).sum() <= 20
    assert (
        6
        <= np.bitwise_count((base ^ longer[:8] ^ longer[8:]).view(np.uint64)).sum()
        <= 10
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=40))
def test_contraction_maps_each_node_to_min_id_in_component(edges):
    nodes, roots = contract_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = brute_force.connected_components(range(-9, 31), edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }
