import math
import re
from collections import Counter
from itertools import permutations

import pytest
from forecourt.llm.filter_audit import count_paths

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def failed_filters(
    doc_id: int | None, text: str, min_id_by_text: dict[str, int]
) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min_id_by_text[text] < doc_id,
    }
    return {name for name, fails in conditions.items() if fails}


def brute_force_report(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Build the expected audit report by applying every permutation of the filters to every document."""
    sorted_docs = sorted(
        ((doc_id, text or "") for doc_id, text, _ in docs if doc_id is not None),
        reverse=True,
    )
    min_id_by_text = {text: doc_id for doc_id, text in sorted_docs}
    report = []
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    for language in {lang or "" for *_, lang in docs}:
        group = [
            (row[0], failed_filters(row[0], row[1] or "", min_id_by_text))
            for row in docs
            if (row[2] or "") == language
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = group
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                n_redundant = sum(name in failed for _, failed in group) - len(removed)
                n_unique = sum(failed == {name} for _, failed in group)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        language,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                shapley[name] += len(removed)
        report += [(*row, shapley[row[1][row[2] - 1]]) for row in steps]
    return sorted(report)


def test_path_counts_match_permutations_of_applied_and_remaining_filters():
    for state, path_counts in enumerate(zip(*count_paths(6))):
        assert path_counts == (
            math.factorial(state.bit_count()),
            math.factorial(6 - state.bit_count()),
        )
