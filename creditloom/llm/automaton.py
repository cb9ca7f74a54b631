"""An Aho-Corasick automaton over integer symbols, stored in a few flat arrays.

Patterns are slices of one sequence, such as all sliding windows over a benchmark's words, and are never
copied. State ``pattern * width + depth`` represents a prefix of length ``depth``, where ``pattern`` is the first
pattern with that prefix. That pattern's next symbol implicitly transitions to the next state, so only branching
edges are stored. Each state takes five bytes: its failure link and a flag for whether patterns end there.
"""

import numpy as np

from creditloom.llm.arrays import FingerprintTable, run_offsets, mix_hash64

_LANE_SYMBOLS = 64
_BLOCK_PATTERNS = 2**17
_SUFFIX_ENDS, _PATTERN_ENDS = 1, 2


class Automaton:
    """Matches the patterns ``symbols[start:start + length]``. Duplicate patterns share a state in ``final_states``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._width = int(lengths.max(initial=1))
        if len(starts) * self._width >= 2**31:
            raise ValueError("The patterns have too many symbols for one automaton.")
        # Append an empty sentinel pattern whose final state is the root.
        self._symbols = np.append(symbols, 0).astype(np.int32)
        self._starts = np.append(starts, 0).astype(np.int32)
        self._lengths = np.append(lengths, 0).astype(np.min_scalar_type(self._width))
        self.final_states, prefix_lengths, branch_states = self._grow_trie()

        branching = np.flatnonzero(prefix_lengths < lengths)
        edges = mix_hash64(
            self._edge(
                branch_states[branching],
                symbols[starts[branching] + prefix_lengths[branching]],
            )
        )
        self._branches = FingerprintTable(
            edges,
            (branching * self._width + prefix_lengths[branching] + 1).astype(np.int32),
        )
        self._failures = np.zeros(len(starts) * self._width + 1, np.int32)
        self._endings = np.zeros(len(self._failures), np.uint8)
        self._endings[self.final_states] = _PATTERN_ENDS
        self._link_failures(prefix_lengths, branch_states)

    def _grow_trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's final state, longest common prefix length with earlier patterns, and branch state."""
        states, prefix_lengths, branch_states = (
            np.zeros(len(self._starts) - 1, np.int32) for _ in range(3)
        )
        for depth in range(self._width):
            active_patterns = np.flatnonzero(self._lengths > depth).astype(np.int32)
            edges = self._edge(
                states[active_patterns],
                self._symbols[self._starts[active_patterns] + depth],
            )
            active_patterns = active_patterns[np.argsort(edges, kind="stable")]
            edges.sort()
            offsets = run_offsets(edges)
            first_patterns = np.repeat(active_patterns[offsets[:-1]], np.diff(offsets))
            states[active_patterns] = first_patterns * self._width + depth + 1
            merged_patterns = active_patterns[active_patterns != first_patterns]
            prefix_lengths[merged_patterns], branch_states[merged_patterns] = (
                depth + 1,
                states[merged_patterns],
            )
        return states, prefix_lengths, branch_states

    def _link_failures(
        self, prefix_lengths: np.ndarray, branch_states: np.ndarray
    ) -> None:
        """Build failure links breadth-first, pointing each state to its longest proper suffix in the trie."""
        for depth in range(1, self._width):
            owner_patterns = np.flatnonzero(
                (prefix_lengths <= depth) & (depth < self._lengths[:-1])
            )
            for patterns in np.array_split(
                owner_patterns, len(owner_patterns) // _BLOCK_PATTERNS + 1
            ):
                states = patterns * self._width + depth + 1
                parents = np.where(
                    prefix_lengths[patterns] == depth,
                    branch_states[patterns],
                    states - 1,
                )
                failure_states = self._step(
                    self._failures[parents],
                    self._symbols[self._starts[patterns] + depth],
                )
                self._failures[states] = failure_states
                self._endings[states] |= np.minimum(
                    self._endings[failure_states], _SUFFIX_ENDS
                )

    @staticmethod
    def _edge(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return (states.astype(np.int64) << 32 | symbols).view(np.uint64)

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return the trie depth of each state. Not valid for the root."""
        return (states - 1) % self._width + 1

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each of ``states``. Negative symbols match no pattern and reset to the root."""
        next_states = np.zeros_like(states)
        pending = np.flatnonzero(symbols >= 0)
        states = states[pending]
        symbols = symbols[pending]
        while len(pending):
            patterns = (states - 1) // self._width
            depths = states - patterns * self._width
            expected_symbols = self._symbols.take(
                self._starts[patterns] + depths, mode="clip"
            )
            is_match = (depths < self._lengths[patterns]) & (
                symbols == expected_symbols
            )
            children = np.where(
                is_match,
                states + 1,
                self._branches.look_up(mix_hash64(self._edge(states, symbols))),
            )
            next_states[pending] = children
            failed = np.flatnonzero((children == 0) & (states > 0))
            pending = pending[failed]
            states = self._failures[states[failed]]
            symbols = symbols[failed]
        return next_states

    def _states(self, text: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. Lookback is bounded, so the scan is vectorized over overlapping lanes."""
        overlap = self._width - 1
        padded = np.pad(
            text,
            (overlap, _LANE_SYMBOLS - len(text) % _LANE_SYMBOLS),
            constant_values=-1,
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_SYMBOLS
        )[::_LANE_SYMBOLS]
        states = np.zeros((lanes.shape[1] + 1, len(lanes)), np.int32)
        for step, symbols in enumerate(lanes.T):
            states[step + 1] = self._step(states[step], symbols)
        return states[overlap + 1 :].T.ravel()[: len(text)]

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and final state of every match, including overlapping and nested ones."""
        states = self._states(text)
        positions = np.arange(len(text))
        results = [np.zeros((2, 0), np.int64)]
        while len(match_indices := np.flatnonzero(self._endings[states])):
            positions = positions[match_indices]
            states = states[match_indices]
            results.append(
                np.stack([positions, states])[:, self._endings[states] >= _PATTERN_ENDS]
            )
            states = self._failures[states]
        return tuple(np.concatenate(results, axis=1))
