"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns use Python's bytes regex syntax, without anchors, lookarounds, backreferences or lazy
quantifiers. They are combined into one position automaton (Glushkov), which is determinised by subset
construction and minimised by partition refinement (Moore).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
MAX_STATES = 20_000
LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A DFA where `transitions[state, byte]` is the next state and `accepts[state, n]` flags a match of pattern n."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def anchored(cls, pattern: str) -> "Automaton":
        """Build a forward DFA anchored at the first byte of a match."""
        return _minimise(
            _determinise(_Positions([pattern], backward=False), restart=False)
        )

    @classmethod
    def of_starts(cls, patterns: Sequence[str]) -> "Automaton":
        """Build a DFA that scans a text backwards and accepts wherever a match of a pattern starts."""
        return _minimise(
            _determinise(_Positions(patterns, backward=True), restart=True)
        )

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes for a vectorised scan, each beginning in the start state. The leading
        states of each lane are then corrected until they are consistent with the previous lane.
        """
        padded = np.append(
            data, np.full(LANE_BYTES - len(data) % LANE_BYTES, SEPARATOR, np.uint8)
        )
        lanes = padded.reshape(-1, LANE_BYTES).T.astype(np.int32, order="C")
        state = self.start
        table = self.transitions.ravel()
        for step in lanes:
            state = step[:] = table.take(state * 256 + step)
        states = lanes.T.ravel()
        stale_offsets = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        while len(stale_offsets):
            corrected = self.transitions[
                states[stale_offsets - 1], padded[stale_offsets]
            ]
            changed = corrected != states[stale_offsets]
            states[stale_offsets] = corrected
            stale_offsets = stale_offsets[changed] + 1
        return states[: len(data)]

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of matches beginning at `start`, in ascending order. Requires an anchored DFA."""
        state = self.start
        dead_state = self.transitions[self.start, SEPARATOR]
        for offset in range(start, len(data) + 1):
            if self.accepts[state, 0]:
                yield offset
            if (
                offset == len(data)
                or (state := self.transitions[state, data[offset]]) == dead_state
            ):
                return


class _Subexpression(NamedTuple):
    """A subexpression's first and last position sets, and whether it can match the empty string."""

    optional: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _Positions:
    """The Glushkov positions of a list of patterns, each with its accepted bytes and follow set."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self.bytes: list[list[bool]] = []
        self.follow: list[set[int]] = []
        self._backward = backward
        parsed = [_parser.parse(pattern.encode()) for pattern in patterns]
        self.patterns = [self._sequence(items, items.state.flags) for items in parsed]

    def _sequence(self, items: Sequence, flags: int) -> _Subexpression:
        parts = [self._item(opcode, argument, flags) for opcode, argument in items]
        return reduce(
            self._then, parts[::-1] if self._backward else parts, _Subexpression()
        )

    def _item(self, opcode, argument, flags: int) -> _Subexpression:
        match opcode:
            case _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY:
                matcher = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, argument)]), flags
                )
                self.bytes.append(
                    [
                        byte != SEPARATOR and bool(matcher.match(bytes([byte])))
                        for byte in range(256)
                    ]
                )
                self.follow.append(set())
                position = frozenset([len(self.follow) - 1])
                return _Subexpression(False, position, position)
            case _parser.SUBPATTERN:
                _, add_flags, del_flags, items = argument
                return self._sequence(items, (flags | add_flags) & ~del_flags)
            case _parser.BRANCH:
                optional, first, last = zip(
                    *[self._sequence(items, flags) for items in argument[1]],
                    strict=True,
                )
                return _Subexpression(
                    any(optional), frozenset().union(*first), frozenset().union(*last)
                )
            case _parser.MAX_REPEAT:
                return self._repeat(*argument, flags)
        raise re.error(f"{opcode} cannot be compiled into an automaton")

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, flags: int
    ) -> _Subexpression:
        is_unbounded = max_count == _parser.MAXREPEAT
        copies = [
            self._sequence(items, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        optional_tail = _Subexpression()
        for copy in copies[min_count:]:
            optional_tail = self._then(copy, optional_tail)._replace(optional=True)
        return reduce(self._then, [*copies[:min_count], optional_tail])

    def _then(self, left: _Subexpression, right: _Subexpression) -> _Subexpression:
        for position in left.last:
            self.follow[position] |= right.first
        return _Subexpression(
            left.optional and right.optional,
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
        )


def _determinise(positions: _Positions, restart: bool) -> Automaton:
    """Build a DFA by subset construction. With `restart`, a match may begin at any byte."""
    byte_masks = np.array([*positions.bytes, [False] * 256])
    byte_classes, byte_to_class = np.unique(byte_masks.T, axis=0, return_inverse=True)
    positions_by_class = [
        frozenset(np.flatnonzero(mask).tolist()) for mask in byte_classes
    ]
    first_positions = frozenset().union(
        *[pattern.first for pattern in positions.patterns]
    )
    # Each DFA state is the set of positions that matched the last byte. None is the start state.
    subsets = [None]
    state_ids = {None: 0}
    transitions = []
    for subset in subsets:
        reachable = frozenset().union(
            *[positions.follow[position] for position in subset or ()]
        )
        if restart or subset is None:
            reachable |= first_positions
        targets = [
            reachable & class_positions for class_positions in positions_by_class
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise re.error(
                f"The patterns need over {MAX_STATES} states; write long counted repeats as +"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        [
            pattern.optional if subset is None else bool(subset & pattern.last)
            for pattern in positions.patterns
        ]
        for subset in subsets
    ]
    return Automaton(
        np.array(transitions)[:, byte_to_class], np.array(accepts, bool), start=0
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA by merging equivalent states (Moore's algorithm)."""
    class_transitions = np.unique(automaton.transitions, axis=1)
    groups = np.zeros(len(class_transitions), int)
    n_groups = 0
    while n_groups <= groups.max():
        n_groups = groups.max() + 1
        signatures = np.column_stack(
            [groups, automaton.accepts, groups[class_transitions]]
        )
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = np.ascontiguousarray(
        groups[automaton.transitions[representatives]], np.int32
    )
    return Automaton(
        transitions, automaton.accepts[representatives], int(groups[automaton.start])
    )
