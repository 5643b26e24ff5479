"""Brute-force reference implementations of the corpus operators, written from their definitions."""

import re
import string
from collections import Counter, defaultdict

import numpy as np

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def word_shingles(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all shingles of ``width`` words. Shorter input yields one shingle, and empty input yields none."""
    return [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {node: min(members) for node, members in components.items()}


def find_near_duplicates(
    texts: dict[int, str | None], min_jaccard_pct: int = 85
) -> dict[int, tuple[int, int]]:
    """Return each document's distinct shingle count and near-duplicate component ID."""
    shingle_sets = {
        doc_id: set(word_shingles(words(text), 5)) for doc_id, text in texts.items()
    }
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        )
        union_sizes = {
            other: len(shingles) + len(shingle_sets[other]) - n
            for other, n in overlaps.items()
        }
        edges += [
            (doc_id, other)
            for other, n in overlaps.items()
            if 100 * n >= min_jaccard_pct * union_sizes[other]
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def cluster_vectors(
    rows: list[tuple], min_cosine: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Return each vector's degree and component ID in the similarity graph, given (id, vector, label) rows."""
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups[label, len(vector)][vec_id] = np.array(vector) / np.linalg.norm(
                vector
            )
    for group in groups.values():
        ids, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (ids[i], ids[j])
            for i, j in np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
            )
        ]
    degree = Counter(node for edge in edges for node in edge)
    return {
        vec_id: (degree[vec_id], root)
        for vec_id, root in connected_components(
            [row[0] for row in rows], edges
        ).items()
    }


def measure_contamination(
    texts: dict[int, str | None], benchmark_items: list[tuple]
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, matched item IDs and contamination flag."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    inverted_index = defaultdict(set)
    results = {}
    for item_id, text in benchmark_items:
        for shingle in word_shingles(words(text, pattern), 13):
            inverted_index[shingle].add(item_id)
    widths = set(map(len, inverted_index))
    for doc_id, text in texts.items():
        tokens = words(text, pattern)
        hits = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(tokens) - width + 1):
                if item_ids := inverted_index.get(tuple(tokens[start : start + width])):
                    hits.update(range(start, start + width))
                    matched_ids |= item_ids
        results[doc_id] = (
            len(tokens),
            len(hits),
            sorted(matched_ids - {None}),
            bool(hits) and 20 * len(hits) >= len(tokens),
        )
    return results


def remove_boilerplate(rows: list[tuple], min_sites: int) -> list[str | None]:
    """Return the text of each (text, site) row with boilerplate lines removed."""
    sites_by_line = defaultdict(set)
    for text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.replace("\r", "").strip(" ")] |= {site} - {None}
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    return [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if line.replace("\r", "").strip(" ") not in boilerplate
        )
        for text, _ in rows
    ]


def find_verbatim_repeats(
    texts: dict[int, str | None], width: int = 50
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a ``width``-word span that also occurs in a lower-ID one."""
    first_doc_ids = {}
    repeated_positions = defaultdict(set)
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        for start in range(len(tokens) - width + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(tokens[start : start + width])), doc_id
                )
                != doc_id
            ):
                repeated_positions[doc_id].update(range(start, start + width))
    return repeated_positions


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def phrases(text: bytes, sample: bytes) -> int:
    """Count the phrases in a greedy parse of ``text``: longest matches in ``sample``, or single unmatched bytes."""
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count
