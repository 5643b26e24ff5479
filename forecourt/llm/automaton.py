"""Build suffix automata from sample text and cross-parse other texts against them."""

from typing import NamedTuple

import numpy as np

PADDING = b"\0"


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts exactly the substrings of a sample of ``length`` bytes (Blumer et al., 1985).

    ``edges`` has one (state, byte, next state) row per transition, fewer than ``3 * length`` in total.
    """

    length: int
    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        transitions = [{}]
        link = [-1]
        max_len = [0]
        last = 0

        def add_state(outgoing: dict, suffix_link: int, state_len: int) -> int:
            transitions.append(outgoing)
            link.append(suffix_link)
            max_len.append(state_len)
            return len(transitions) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, max_len[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = link[state]
            if state < 0:
                continue
            link[last] = target = transitions[state][byte]
            if max_len[target] > max_len[state] + 1:
                link[last] = link[target] = add_state(
                    dict(transitions[target]), link[target], max_len[state] + 1
                )
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = link[last]
                    state = link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(sample), np.array(edges, np.int32).reshape(-1, 3))

    def extensions(self, interleaved: bytes, n_lanes: int) -> np.ndarray:
        """Greedily parse parallel lanes of text into longest matches and count match-extending bytes per lane.

        Any byte that does not extend a match starts a new phrase. ``interleaved`` holds the first byte
        of every lane, then the second and so on, so one vectorized lookup advances all lanes. A missing
        transition leads to a restart state, indexed by the byte's symbol, which is a copy of the state
        reached by starting a new phrase with that byte.
        """
        source, byte, target = self.edges.T
        alphabet = np.unique(byte)
        n_symbols = len(alphabet) + 1
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[alphabet] = np.arange(1, n_symbols)
        table = np.tile(
            np.arange(n_symbols, dtype=np.int32), (n_symbols + target.max() + 1, 1)
        )
        table[n_symbols + source, byte_to_symbol[byte]] = n_symbols + target
        table[1:n_symbols] = table[table[n_symbols, 1:]]
        table *= n_symbols

        state, extension_counts = np.zeros((2, n_lanes), np.int32)
        for symbols in np.frombuffer(
            interleaved.translate(byte_to_symbol.tobytes()), np.uint8
        ).reshape(-1, n_lanes):
            state = table.take(state + symbols, mode="wrap")
            extension_counts += state >= n_symbols * n_symbols
        return extension_counts
