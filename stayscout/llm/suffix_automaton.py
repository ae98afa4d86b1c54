"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT_STATE = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings with the same end positions.

    ``ends[state]`` lists those positions as (sequence index, exclusive end offset).
    ``completed[state]`` lists the sequences that occur in full as a suffix of the state's longest
    substring.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._next: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = _ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        self.completed: list[list[int]] = [[] for _ in self._next]
        for index, sequence in enumerate(sequences):
            for stop, _, state in self.matching_statistics(sequence):
                self.ends[state].append((index, stop))
                if stop == len(sequence):
                    self.completed[state].append(index)
        states_by_length = sorted(
            range(1, len(self._next)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self.completed[state] += self.completed[self._link[state]]
        for state in reversed(states_by_length):
            self.ends[self._link[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (tokens consumed, match length, state) for the longest match ending at each token.

        Matches shorter than ``min_length`` are skipped. Runtime is linear in the number of tokens.
        """
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for stop, token in enumerate(tokens, start=1):
            if token not in transitions[_ROOT_STATE]:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length += 1
            if length >= min_length:
                yield stop, length, state

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._next[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, _ROOT_STATE, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``.

        The transition's target is cloned if no such state exists yet.
        """
        target = self._next[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._next[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._next[state][token] == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
