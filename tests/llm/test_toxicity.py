from itertools import pairwise, product

import numpy as np
import pytest

from forecourt.llm.crf import forward_backward

# A made-up insult.
INSULT = "grobbly snörk"


def test_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 3, 12)
    transitions = rng.normal(0, 2, (2, 2))
    expected = []
    for emissions in np.split(scores, [7, 8]):
        tag_seqs = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            tag_seqs @ emissions
            + [sum(transitions[pair] for pair in pairwise(seq)) for seq in tag_seqs]
        )
        expected += list(weights @ tag_seqs / weights.sum())
    assert forward_backward(scores, np.isin(np.arange(12), [0, 7, 8]), transitions)[
        0
    ] == pytest.approx(expected)
