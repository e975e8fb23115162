"""Minimum-cost edits that repair a conversation's role sequence, using divide and conquer (Hirschberg, 1975).

A valid sequence is either empty, or an optional system turn followed by user/assistant pairs, which is modeled as a
four-state machine. An audit string lists the edits by their initials (Keep, Rerole, Insert, Delete). Cost ties are
broken by the lexicographically smallest audit string.

A step is a transition table that maps each state to its reachable states and their costs, in audit string order. It
can represent one turn or any range of turns, so the same search works within a block of turns and across blocks.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
KEEP_COST = 0
REROLE_COST = 2
INSERT_COST = 2
DELETE_COST = 3
TRUNCATED_COST = 1

# A turn is encoded as its role's initial or `OTHER_ROLE`, uppercased if truncated. `UNUSABLE` turns must be deleted.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "x"
_END_CODE = "$"

Step = Sequence[dict[int, int]]


class Move(NamedTuple):
    """The edits for one turn, including insertions before it. `roles` holds the role each edit assigns, or None."""

    cost: int
    audit: str
    roles: tuple[str | None, ...]


def _expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it leads to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _candidate_turn_edits(code: str, state: int) -> Iterator[tuple[int, Move]]:
    if code == _END_CODE:
        if state in (START, AFTER_ASSISTANT):
            yield START, Move(0, "", ())
        return
    yield state, Move(DELETE_COST, "D", (None,))
    if code == UNUSABLE:
        return
    (role, next_state), penalty = _expected_turn(state), TRUNCATED_COST * code.isupper()
    yield next_state, Move(REROLE_COST + penalty, "R", (role,))
    if code.lower() == role[0]:
        yield next_state, Move(KEEP_COST + penalty, "K", (None,))
    if code.lower() == "s" and state == START:
        yield AFTER_SYSTEM, Move(KEEP_COST + penalty, "K", (None,))


def _best_moves(code: str, state: int) -> dict[int, Move]:
    """Return the lowest-cost move to each reachable state, in audit string order.

    At most two insertions are tried, because a third would reach the same state as the first.
    """
    best, inserted_roles = {}, ()
    for n_inserts in range(3):
        for target, edit in _candidate_turn_edits(code, state):
            move = Move(
                n_inserts * INSERT_COST + edit.cost,
                n_inserts * "I" + edit.audit,
                inserted_roles + edit.roles,
            )
            best[target] = min(best.get(target, move), move)
        role, state = _expected_turn(state)
        inserted_roles += (role,)
    return dict(sorted(best.items(), key=lambda item: item[1].audit))


_TURN_CODES = (
    ROLE_INITIALS
    + OTHER_ROLE
    + (ROLE_INITIALS + OTHER_ROLE).upper()
    + UNUSABLE
    + _END_CODE
)
_MOVES = {code: [_best_moves(code, state) for state in STATES] for code in _TURN_CODES}
_STEPS = {
    code: [{to: move.cost for to, move in moves.items()} for moves in table]
    for code, table in _MOVES.items()
}


def codes_to_steps(codes: str) -> list[Step]:
    """Return the transition table for each turn code."""
    return [_STEPS[code] for code in codes]


def _forward_costs(steps: Sequence[Step], first: int) -> dict[int, int]:
    """Return the minimum cost of reaching each state from `first`.

    Candidates are visited in audit string order, and the result preserves that order for tie-breaking.
    """
    costs = {first: 0}
    for step in steps:
        prev_costs, costs = costs, {}
        for state, path_cost in prev_costs.items():
            for target, step_cost in step[state].items():
                if path_cost + step_cost < costs.get(target, inf):
                    costs.pop(target, None)
                    costs[target] = path_cost + step_cost
    return costs


def _backward_costs(steps: Sequence[Step], last: int) -> list[float]:
    """Return the minimum cost of reaching `last` from each state."""
    costs = [0 if state == last else inf for state in STATES]
    for step in reversed(steps):
        costs = [
            min(cost + costs[target] for target, cost in step[state].items())
            for state in STATES
        ]
    return costs


def _decode_state_path(steps: Sequence[Step], first: int, last: int) -> list[int]:
    if len(steps) == 1:
        return [last]
    head = steps[: len(steps) // 2]
    tail = steps[len(steps) // 2 :]
    head_costs = _forward_costs(head, first)
    tail_costs = _backward_costs(tail, last)
    mid_state = min(head_costs, key=lambda state: head_costs[state] + tail_costs[state])
    return _decode_state_path(head, first, mid_state) + _decode_state_path(
        tail, mid_state, last
    )


def compose_steps(steps: Sequence[Step]) -> Step:
    """Combine consecutive steps into one equivalent step."""
    return [_forward_costs(steps, state) for state in STATES]


def find_best_states(
    steps: Sequence[Step], first: int, last: int | None
) -> list[int | None]:
    """Return the state before each step on the minimum-cost path from `first`, followed by `last`.

    `last` is None when the steps run to the end of the conversation.
    """
    if last is None:
        return [
            first,
            *_decode_state_path([*steps, _STEPS[_END_CODE]], first, START)[:-2],
            None,
        ]
    return [first, *_decode_state_path(steps, first, last)]


def best_edits(codes: str, first: int = START, last: int | None = None) -> dict:
    """Return the `cost`, `audit` string and output turns (`out`) of the minimum-cost repair between two states.

    Each output turn has its original index as `place` (None if inserted) and its new `role` (None if unchanged).
    """
    if last is None:
        codes, last = codes + _END_CODE, START
    transitions = pairwise(find_best_states(codes_to_steps(codes), first, last))
    moves = [
        _MOVES[code][state][target]
        for code, (state, target) in zip(codes, transitions, strict=True)
    ]
    turns = [
        {"place": None if edit == "I" else index, "role": role}
        for index, move in enumerate(moves)
        for edit, role in zip(move.audit, move.roles, strict=True)
        if edit != "D"
    ]
    return {
        "cost": sum(move.cost for move in moves),
        "audit": "".join(move.audit for move in moves),
        "out": turns,
    }
