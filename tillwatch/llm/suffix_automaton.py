"""A generalised suffix automaton over the words of benchmark items."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word-level substring of any item, with at most two states per input word.

    A *window* is ``window`` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items, window)

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._moves) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition's target, cloned unless it is exactly one word longer than ``state``."""
        target = self._moves[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._new_state({}, 0, self._length[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _mark_windows(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int
    ) -> None:
        """Index item ids by window state and link each state to its nearest suffix with a window."""
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._length.__getitem__
        )
        window_states = list(range(len(self._moves)))
        for state in states_by_length:
            if self._length[self._link[state]] >= window:
                window_states[state] = window_states[self._link[state]]

        windows = defaultdict(dict)
        for item_id, words in items:
            size = min(window, len(words))
            for state, match_length in self.matches(words):
                if match_length >= size:
                    windows[window_states[state]].setdefault(size, []).append(item_id)
        self._windows: dict[int, dict[int, list]] = dict(windows)

        self._marked = [0] * len(self._moves)
        for state in states_by_length:
            self._marked[state] = (
                state if state in windows else self._marked[self._link[state]]
            )

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring of any item ending at each word."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            yield state, match_length

    def windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of each window that is a suffix of the match."""
        while state := self._marked[state]:
            yield from (
                (state, size) for size in self._windows[state] if size <= match_length
            )
            state = self._link[state]

    def items_with(self, windows: Iterable[tuple[int, int]]) -> set:
        """Return the ids of the items that contain any of the given windows."""
        return set().union(*(self._windows[state][size] for state, size in windows))
