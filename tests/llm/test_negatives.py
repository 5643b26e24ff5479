import math
import random

import pytest

from forecourt.llm.negatives import MiningConfig
from forecourt.llm.queries import hard_negative_triples

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    """Compute the expected hard-negative triplets by scoring and ranking all rows for each anchor."""
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_rows[vec_id] = min(
                valid_rows.get(vec_id, (label, vector)), (label, vector)
            )
    quantised = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, (_, vector) in valid_rows.items()
    }
    triplets, max_long = [], 2**63 - 1
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        products = {
            other: sum(a * b for a, b in zip(quantised[anchor], point))
            for other, point in quantised.items()
        }
        scores = {
            other: max(-max_long, min(max_long, score))
            for other, score in products.items()
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        positives = [
            other for other in ranked if valid_rows[other][0] == valid_rows[anchor][0]
        ]
        for positive in positives[: config.positives]:
            low, high = (
                percent * scores[positive]
                for percent in (config.low_percent, config.high_percent)
            )
            negatives = [
                other
                for other in ranked
                if other not in positives and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def test_config_rejects_high_percent_above_100():
    with pytest.raises(ValueError, match="between 0 and 100"):
        MiningConfig(high_percent=101)
