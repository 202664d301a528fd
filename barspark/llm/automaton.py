"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals, escapes, character classes, ``.``, groups, ``(?i:...)``, ``|`` and greedy
quantifiers. They never match ``SEPARATOR_BYTE``, which cannot occur in UTF-8 and can therefore delimit texts.
"""

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from barspark.llm.lanes import run_recurrence

SEPARATOR_BYTE = 0xFF
MAX_STATES = 100_000

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?i?:|\{\d+,?\d*\}|.", re.DOTALL
)
_QUANTIFIER_PATTERN = re.compile(r"\{(\d+)(,?)(\d*)\}")
_UNSUPPORTED = re.compile(r"[$^?*+]|\{.+|\\[AbBZ1-9]")
_QUANTIFIER_ALIASES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. ``transitions`` is indexed by state and byte, ``accepts`` by state and pattern."""

    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte, in linear time regardless of how long a state persists."""
        table = self.transitions.ravel()

        def step(states: np.ndarray, positions: slice | np.ndarray) -> np.ndarray:
            return table.take(states << 8 | data[positions])

        def recompute_sequentially(states: np.ndarray, start: int) -> None:
            table_view = table.data
            states_view = states.data
            state = int(states[start - 1])
            for pos, byte in enumerate(data[start:].data, start):
                state = table_view[state << 8 | byte]
                if state == states_view[pos]:
                    break
                states_view[pos] = state

        return run_recurrence(
            step, len(data), np.int32(0), redo_alone=recompute_sequentially
        )


class _Repeat(NamedTuple):
    """A byte set or list of alternative sequences, repeated ``least`` to ``most`` times (None means unbounded)."""

    body: frozenset[int] | list[list["_Repeat"]]
    least: int = 1
    most: int | None = 1


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Build a DFA that accepts a pattern after consuming a full match of it.

    With ``find_starts``, the DFA reads the text backwards instead and accepts wherever a match starts.
    """
    nfa = _PositionNFA(len(patterns), backwards=find_starts)
    start_states = reduce(
        or_, (nfa.add(_parse(pattern), 1 << i) for i, pattern in enumerate(patterns)), 0
    )
    class_masks, byte_classes = np.unique(
        np.array(nfa.by_byte, object), return_inverse=True
    )
    follow = cache(nfa.follow)

    subsets = [start_states]
    state_ids = {start_states: 0}
    table = []
    for subset in subsets:
        targets = [
            follow(subset & mask) | (start_states if find_starts else 0)
            for mask in class_masks
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        table.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
            )

    accepts = np.array(
        [[subset >> i & 1 for i in range(len(patterns))] for subset in subsets], bool
    )
    table, accepts = _minimize_dfa(np.array(table), accepts)
    return Automaton(np.ascontiguousarray(table[:, byte_classes], np.int32), accepts)


def _minimize_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement."""

    def factorize_rows(rows: np.ndarray) -> np.ndarray:
        group_ids: dict[bytes, int] = {}
        return np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in rows]
        )

    groups, refined = None, factorize_rows(accepts)
    while not np.array_equal(groups, refined):
        groups = refined
        refined = factorize_rows(np.column_stack([refined, refined[table]]))
    representatives = np.unique(groups, return_index=True)[1]
    return groups[table[representatives]], accepts[representatives]


class _PositionNFA:
    """A nondeterministic automaton with one state per byte set in the patterns. State sets are stored as bitmasks.

    The lowest-numbered states are the accepting states, one per pattern.
    """

    def __init__(self, patterns: int, backwards: bool) -> None:
        self.by_byte = [0] * 256
        self._next = [0] * patterns
        self._last_first = iter if backwards else reversed

    def follow(self, states: int) -> int:
        return reduce(
            or_,
            (
                successors
                for state, successors in enumerate(self._next)
                if states >> state & 1
            ),
            0,
        )

    def add(self, repeat: _Repeat, successors: int) -> int:
        """Add states that match ``repeat`` and then transition to ``successors``. Return the entry states."""
        entry_states = successors
        if repeat.most is None:
            loop_state = self._new_state(0)
            entry_states |= self._add_once(repeat.body, loop_state) & ~loop_state
            self._next = [
                mask & ~loop_state | entry_states if mask & loop_state else mask
                for mask in self._next
            ]
        else:
            for _ in range(repeat.most - repeat.least):
                entry_states = successors | self._add_once(repeat.body, entry_states)
        for _ in range(repeat.least):
            entry_states = self._add_once(repeat.body, entry_states)
        return entry_states

    def _add_once(
        self, body: frozenset[int] | list[list[_Repeat]], successors: int
    ) -> int:
        if isinstance(body, list):
            return reduce(
                or_, (self._add_sequence(sequence, successors) for sequence in body)
            )
        state = self._new_state(successors)
        for byte in body:
            self.by_byte[byte] |= state
        return state

    def _add_sequence(self, sequence: list[_Repeat], successors: int) -> int:
        for repeat in self._last_first(sequence):
            successors = self.add(repeat, successors)
        return successors

    def _new_state(self, successors: int) -> int:
        self._next.append(successors)
        return 1 << len(self._next) - 1


def _parse(pattern: str) -> _Repeat:
    validated_pattern = re.compile(pattern).pattern
    return _Repeat(
        _parse_alternatives(deque(_TOKEN.findall(validated_pattern)), re.NOFLAG)
    )


def _parse_alternatives(tokens: deque[str], flags: re.RegexFlag) -> list[list[_Repeat]]:
    """Consume tokens up to the end of the current group and return its alternatives."""
    sequences: list[list[_Repeat]] = [[]]
    while tokens and (token := tokens.popleft()) != ")":
        if token == "|":
            sequences.append([])
            continue
        if _UNSUPPORTED.fullmatch(token) or not token.isascii():
            raise ValueError(
                f"{token!r} is not supported here: no anchors, lookarounds, lazy repeats or non-ASCII"
            )
        if token.startswith("("):
            body = _parse_alternatives(
                tokens, re.IGNORECASE if token == "(?i:" else flags
            )
        else:
            body = frozenset(
                b"".join(
                    re.findall(token.encode(), bytes(range(SEPARATOR_BYTE)), flags)
                )
            )
        min_count = max_count = 1
        if tokens and (
            quantifier := _QUANTIFIER_PATTERN.fullmatch(
                _QUANTIFIER_ALIASES.get(tokens[0], tokens[0])
            )
        ):
            tokens.popleft()
            min_count = int(quantifier[1])
            max_count = (
                int(quantifier[3])
                if quantifier[3]
                else None if quantifier[2] else min_count
            )
        sequences[-1].append(_Repeat(body, min_count, max_count))
    return sequences
