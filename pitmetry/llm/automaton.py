"""A generalized suffix automaton over word ids that matches any contiguous word sequence in the indexed items."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from pitmetry.llm.common.ragged import group_offsets, concat_ranges

ROOT = 0
UNKNOWN_WORD = -1

_WORD_BITS = 32
_LANE_WORDS = 32


class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, in which states that represent an item's window are marked.

    A window is an n-gram of ``width`` consecutive words in an item. Each item has its own width.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        builder = _AutomatonBuilder(items)
        self._lengths = np.array(builder.lengths, np.int32)
        self._links = np.array(builder.links, np.int32)

        edges = np.fromiter(builder.edges(), (np.int64, 2))
        edges = edges[np.argsort(edges[:, 0])]
        # Append a sentinel edge that matches no word, so binary search always returns an in-bounds index.
        self._edge_keys = np.append(edges[:, 0], np.iinfo(np.int64).max)
        self._edge_targets = np.append(edges[:, 1], ROOT).astype(np.int32)

        marks = np.unique(
            np.fromiter(builder.marks(items, widths), (np.int64, 2)), axis=0
        )
        self._item_offsets = group_offsets(marks[:, 0])
        self._items = marks[:, 1].astype(np.int32)
        window_states, self.window_widths = np.divmod(
            marks[self._item_offsets[:-1], 0], 2**_WORD_BITS
        )
        self._window_offsets = np.searchsorted(
            window_states, np.arange(len(self._links) + 1)
        ).astype(np.int32)
        self._marked_ancestors = self._nearest_marked(window_states)

    def match(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run texts through the automaton and return the state and longest match length at each word.

        Multiple cursors advance in lockstep from different positions. A cursor that reaches the next one's segment
        continues while its match is longer, so the result is the same as scanning each text from its start.
        """
        states = np.full(len(words), ROOT)
        lengths = np.full(len(words), -1)
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[offsets] = True
        positions = np.union1d(np.arange(0, len(words), _LANE_WORDS), offsets)[:-1]
        cursor_states = np.full(len(positions), ROOT)
        cursor_lengths = np.zeros(len(positions), np.int64)
        while len(positions):
            self._advance(cursor_states, cursor_lengths, words[positions])
            is_longer = cursor_lengths > lengths[positions]
            states[positions[is_longer]], lengths[positions[is_longer]] = (
                cursor_states[is_longer],
                cursor_lengths[is_longer],
            )
            active = np.flatnonzero(is_longer & ~is_boundary[positions + 1])
            positions = positions[active] + 1
            cursor_states = cursor_states[active]
            cursor_lengths = cursor_lengths[active]
        return states, lengths

    def windows(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word position and window id of every window occurrence in the output of :meth:`match`."""
        end_chunks = [np.empty(0, np.int64)]
        window_id_chunks = [np.empty(0, np.int64)]
        positions = np.arange(len(states))
        states = self._marked_ancestors[states]
        while (is_marked := states != ROOT).any():
            positions = positions[is_marked]
            states = states[is_marked]
            counts = self._window_offsets[states + 1] - self._window_offsets[states]
            ends = np.repeat(positions, counts)
            window_ids = concat_ranges(self._window_offsets[states], counts)
            is_complete = self.window_widths[window_ids] <= lengths[ends]
            end_chunks.append(ends[is_complete])
            window_id_chunks.append(window_ids[is_complete])
            states = self._marked_ancestors[self._links[states]]
        return np.concatenate(end_chunks), np.concatenate(window_id_chunks)

    def items_of(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the items containing each window, flattened in window order, and the count per window."""
        counts = self._item_offsets[window_ids + 1] - self._item_offsets[window_ids]
        return (
            self._items[concat_ranges(self._item_offsets[window_ids], counts)],
            counts,
        )

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each cursor by one word, in place, following suffix links until a state has a transition for it."""
        is_unknown = words == UNKNOWN_WORD
        states[is_unknown], lengths[is_unknown] = ROOT, 0
        pending = np.flatnonzero(~is_unknown)
        while len(pending):
            keys = states[pending] << _WORD_BITS | words[pending]
            edges = np.searchsorted(self._edge_keys, keys)
            has_transition = self._edge_keys[edges] == keys
            matched = pending[has_transition]
            pending = pending[~has_transition & (states[pending] != ROOT)]
            states[matched], lengths[matched] = (
                self._edge_targets[edges[has_transition]],
                lengths[matched] + 1,
            )
            states[pending] = self._links[states[pending]]
            lengths[pending] = self._lengths[states[pending]]

    def _nearest_marked(self, marked_states: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor, including itself, or the root if there is none."""
        nearest = self._links.copy()
        nearest[marked_states], nearest[ROOT] = marked_states, ROOT
        while (nearest != nearest[nearest]).any():
            nearest = nearest[nearest]
        return nearest


class _AutomatonBuilder:
    """Builds the automaton incrementally, using the online construction of Blumer et al. (1985)."""

    def __init__(self, items: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.lengths, self.links = [0], [-1]
        for item in items:
            last_state = ROOT
            for word in item:
                last_state = self._extend(last_state, word)

    def edges(self) -> Iterator[tuple[int, int]]:
        """Yield each transition's packed (state, word) key and target state."""
        for state, transitions in enumerate(self.moves):
            for word, target in transitions.items():
                yield state << _WORD_BITS | word, target

    def marks(
        self, items: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield each window's packed (state, width) key and item id."""
        for item_id, (item, width) in enumerate(zip(items, widths)):
            state = ROOT
            for prefix_length, word in enumerate(item, start=1):
                state = self.moves[state][word]
                while self.lengths[self.links[state]] >= width:
                    state = self.links[state]
                if prefix_length >= width:
                    yield state << _WORD_BITS | width, item_id

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add(self.lengths[last_state] + 1, ROOT, {})
        while last_state >= 0 and word not in self.moves[last_state]:
            self.moves[last_state][word] = new_state
            last_state = self.links[last_state]
        if last_state >= 0:
            self.links[new_state] = self._exact_target(last_state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition's target state, cloning it first if it also represents longer word sequences."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1
