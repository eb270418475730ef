"""Compile regular expressions to minimal byte-level DFAs and run them with vectorised scans.

Patterns are parsed by Python's ``re`` parser and may use ASCII literals, character classes, groups, alternation, greedy
quantifiers and the flags ``i`` and ``s``. Anchors, lookarounds, lazy quantifiers and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

MAX_STATES = 50_000
_LANE_BYTES = 256
_SINGLE_BYTE_OPCODES = {"LITERAL", "NOT_LITERAL", "IN", "ANY"}


@dataclass(frozen=True)
class Automaton:
    """A DFA in which ``transitions[s, byte]`` is the next state from state ``s``. State 0 is the start state.

    Bit ``i`` of ``accepts[s]`` is set if ``s`` is an accepting state for pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def states_along(
        self, content: np.ndarray, reset_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the state after each byte, resetting to the start state at each of ``reset_offsets``.

        The content is split into lanes that are scanned in lockstep, with one table lookup per byte. Each lane
        speculatively begins in the start state. Mispredicted lanes are then rescanned until their states converge
        with the speculative run.
        """
        num_lanes = -(-len(content) // _LANE_BYTES)
        # States are stored as offsets of 512-entry rows. Symbol byte + 256 always takes the transition from state 0.
        table = (
            np.hstack(
                (
                    self.transitions,
                    np.broadcast_to(self.transitions[0], self.transitions.shape),
                )
            ).ravel()
            << 9
        )
        symbols = np.zeros(num_lanes * _LANE_BYTES, np.uint16)
        symbols[: len(content)] = content
        symbols[reset_offsets] |= 256
        steps = np.ascontiguousarray(
            symbols.reshape(num_lanes, _LANE_BYTES).T, np.int32
        )
        lane_states = np.zeros(num_lanes, np.int32)
        for step in steps:
            step[:] = lane_states = table.take(lane_states + step)
        states = np.ascontiguousarray(steps.T).ravel()

        lane_starts = np.arange(_LANE_BYTES, len(content), _LANE_BYTES)
        mispredicted_starts = lane_starts[
            table[states[lane_starts - 1] + symbols[lane_starts]] != states[lane_starts]
        ]
        table_view = table.data
        symbols_view = symbols.data
        states_view = states.data
        for pos in mispredicted_starts.tolist():
            while (
                pos < len(content)
                and (state := table_view[states_view[pos - 1] + symbols_view[pos]])
                != states_view[pos]
            ):
                states_view[pos] = state
                pos += 1
        return states[: len(content)] >> 9


class Matcher:
    """Matcher for a single pattern, anchored at a given offset."""

    def __init__(self, pattern: str):
        automaton = compile_patterns([pattern])
        if automaton.accepts[0]:
            raise ValueError(f"The pattern {pattern!r} matches the empty text")
        self._transitions = automaton.transitions.tolist()
        self._accepts = automaton.accepts.tolist()
        sink_states = (
            state
            for state, targets in enumerate(self._transitions)
            if set(targets) == {state}
        )
        self._dead = next(
            (state for state in sink_states if not self._accepts[state]), None
        )

    def longest(self, content: bytes | memoryview, start: int) -> int | None:
        """Return the exclusive end offset of the longest match at ``start``, or None if there is no match."""
        state, end = 0, None
        for pos in range(start, len(content)):
            state = self._transitions[state][content[pos]]
            if self._accepts[state]:
                end = pos + 1
            elif state == self._dead:
                break
        return end


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile up to 64 patterns into one minimal DFA, using Thompson's construction and the subset construction.

    With ``find_starts``, the DFA expects reversed input and accepts at every position where a match begins.
    """
    if len(patterns) > 64:
        raise ValueError("One automaton takes at most 64 patterns")
    nfa = _Nfa(backwards=find_starts)
    start = nfa.new_state()
    if find_starts:
        nfa.moves[start].append((frozenset(range(256)), start))
    final_states = []
    for pattern in patterns:
        tree = _parser.parse(pattern.encode("ascii"))
        final_states.append(nfa.extend(nfa.new_state(start), tree, tree.state.flags))
    return _minimise_dfa(*_nfa_to_dfa(nfa, start, final_states))


class _Nfa:
    """An NFA builder that stores the byte transitions and epsilon transitions of each state."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty_moves: list[list[int]] = []

    def new_state(self, *predecessors: int) -> int:
        state = len(self.moves)
        self.moves.append([])
        self.empty_moves.append([])
        for source in predecessors:
            self.empty_moves[source].append(state)
        return state

    def extend(self, state: int, nodes: Iterable, flags: int) -> int:
        """Append a sequence of parsed regex nodes to ``state`` and return the end state."""
        for opcode, operand in reversed(list(nodes)) if self.backwards else nodes:
            if opcode.name in _SINGLE_BYTE_OPCODES:
                source, state = state, self.new_state()
                self.moves[source].append(
                    (_get_matching_bytes((opcode, operand), flags), state)
                )
            elif opcode.name == "BRANCH":
                state = self.new_state(
                    *[
                        self.extend(self.new_state(state), branch, flags)
                        for branch in operand[1]
                    ]
                )
            elif opcode.name == "SUBPATTERN":
                _, add_flags, del_flags, subpattern = operand
                state = self.extend(state, subpattern, (flags | add_flags) & ~del_flags)
            elif opcode.name == "MAX_REPEAT":
                state = self._repeat(state, *operand, flags)
            else:
                raise ValueError(f"A rule's pattern cannot use {opcode.name.lower()}")
        return state

    def _repeat(
        self, state: int, min_count: int, max_count: int, nodes: Iterable, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self.extend(state, nodes, flags)
        if max_count == _parser.MAXREPEAT:
            loop_state = self.new_state(state)
            self.empty_moves[self.extend(loop_state, nodes, flags)].append(loop_state)
            return self.new_state(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.extend(exit_states[-1], nodes, flags))
        return self.new_state(*exit_states)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited = set(states)
        stack = list(visited)
        while stack:
            unvisited = set(self.empty_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)


def _get_matching_bytes(node: tuple, flags: int) -> frozenset[int]:
    regex = _compiler.compile(
        _parser.SubPattern(_parser.State(), [node]),
        flags & (re.IGNORECASE | re.DOTALL).value,
    )
    return frozenset(match.start() for match in regex.finditer(bytes(range(256))))


def _nfa_to_dfa(
    nfa: _Nfa, start: int, final_states: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the subset construction and return the transitions by byte class, accept bitmasks, and each byte's class."""
    labels = list({label for edges in nfa.moves for label, _ in edges}) or [frozenset()]
    membership = [[byte in label for label in labels] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([start])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [edge for state in subset for edge in nfa.moves[state]]
        targets = [
            tuple(target for label, target in edges if byte in label)
            for byte in representatives.tolist()
        ]
        closures = {target: nfa.closure(target) for target in dict.fromkeys(targets)}
        for closure in closures.values():
            if state_ids.setdefault(closure, len(subsets)) == len(subsets):
                subsets.append(closure)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; move long counted repeats out of them"
            )
        transitions.append([state_ids[closures[target]] for target in targets])
    accepts = [
        sum(
            1 << pattern_id
            for pattern_id, final in enumerate(final_states)
            if final in subset
        )
        for subset in subsets
    ]
    return np.array(transitions), np.array(accepts, np.uint64), byte_classes.ravel()


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining blocks of states by their successor blocks until stable."""
    first_indices, (_, block_ids) = (), np.unique(accepts, return_inverse=True)
    while True:
        prev_block_count = len(first_indices)
        signatures = np.column_stack((block_ids, block_ids[transitions]))
        _, first_indices, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_indices) == prev_block_count:
            break
    new_state_ids = np.argsort(np.argsort(first_indices))[block_ids]
    representatives = np.sort(first_indices)
    return Automaton(
        np.ascontiguousarray(
            new_state_ids[transitions[representatives]][:, byte_classes], np.int32
        ),
        accepts[representatives],
    )
