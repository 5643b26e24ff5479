"""Best-fit decreasing bin packing: assign each chunk, longest first, to the fullest sequence it fits in.

A segment tree over the remaining capacities finds that sequence in logarithmic time (Ding et al., 2024).
Chunks of equal length are interchangeable, as are identically filled sequences, so one search assigns a range
of chunks to a range of sequences. The packing plan therefore needs only a histogram of chunk lengths, and its
size depends on the capacity rather than the number of chunks.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` chunks of size ``length``, starting at index ``first`` in packing order.

    Consecutive sequences from ``sequence_id`` receive ``each`` chunks per sequence, starting at ``offset``.
    """

    length: int
    first: int
    count: int
    sequence_id: int
    each: int
    offset: int


class OpenSequences:
    """Ranges of sequence ids indexed by remaining capacity. Each segment tree node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self.runs[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop the best-fitting range for ``length`` and return its free space and ids. Requires that one fits."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < length)
        free_space = node - self.leaves
        sequence_ids = self.runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.most_room[node] = free_space if self.runs[free_space] else 0
        while node := node // 2:
            self.most_room[node] = max(
                self.most_room[2 * node], self.most_room[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``counts[length]`` chunks of each length into sequences numbered from 0."""
    if invalid_lengths := sorted(
        length for length in counts if not 0 < length <= capacity
    ):
        raise ValueError(
            f"lengths must be from 1 to {capacity}, not {invalid_lengths[-1]}"
        )
    open_sequences = OpenSequences(capacity)
    n_placed = 0
    open_sequences.add(capacity, range(sum(counts.values())))
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            free_space, sequence_ids = open_sequences.take_tightest(length)
            # A sequence remains the best fit for as long as another chunk fits in it.
            n_per_seq = min(free_space // length, n_remaining)
            used_ids = sequence_ids[: n_remaining // n_per_seq]
            open_sequences.add(free_space, sequence_ids[len(used_ids) :])
            open_sequences.add(free_space - n_per_seq * length, used_ids)
            yield Placement(
                length,
                n_placed,
                n_per_seq * len(used_ids),
                used_ids.start,
                n_per_seq,
                capacity - free_space,
            )
            n_placed = n_placed + n_per_seq * len(used_ids)
            n_remaining = n_remaining - n_per_seq * len(used_ids)
