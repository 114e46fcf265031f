"""Minimum-cost repair of a role sequence, using dynamic programming over a finite automaton.

A valid conversation has an optional system turn, then alternating user and assistant turns, and
ends with an assistant turn. The automaton's state is the role of the previous turn. A turn can be
assigned any role, at the cost of relabelling it, merging it into the previous turn, or inserting
empty turns before it.

Each turn is therefore a matrix of state transition costs. A sequence of turns is the min-plus
product of their matrices, so a long conversation can be solved exactly in chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

ROLES = ("system", "user", "assistant")
SYSTEM, USER, ASSISTANT, START = STATES = range(4)

# The role code of a turn whose role is missing or not one of ROLES.
UNKNOWN = len(ROLES)

NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}


def get_missing_turns_before(state: int, role: int) -> tuple[int, ...] | None:
    """Return the roles of the empty turns to insert before ``role``, or None if unreachable."""
    if role in NEXT_ROLES[state]:
        return ()
    return next(((via,) for via in NEXT_ROLES[state] if role in NEXT_ROLES[via]), None)


def get_missing_turns_at_end(state: int) -> tuple[int, ...]:
    return (
        ()
        if state == ASSISTANT
        else (*get_missing_turns_before(state, ASSISTANT), ASSISTANT)
    )


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair. Relabelling costs most, as it attributes text to another speaker."""

    merge: int = 2
    insert: int = 3
    relabel: int = 6
    label_unknown: int = 1

    def placement(self, state: int, role: int) -> tuple[bool, tuple[int, ...] | None]:
        """Return whether to merge a turn into the previous one and, if not, the turns to insert."""
        inserted = get_missing_turns_before(state, role)
        if role == state and (
            inserted is None or self.merge <= self.insert * len(inserted)
        ):
            return True, ()
        return False, inserted

    @cached_property
    def turn_matrices(self) -> np.ndarray:
        """Transition costs for one turn, indexed by ``[input role, previous state, next state]``."""
        costs = np.full((UNKNOWN + 1, len(STATES), len(STATES)), np.inf)
        for input_role, state, role in np.ndindex(UNKNOWN + 1, len(STATES), len(ROLES)):
            is_merged, inserted = self.placement(state, role)
            if inserted is not None:
                label_cost = (
                    self.label_unknown
                    if input_role == UNKNOWN
                    else self.relabel * (input_role != role)
                )
                placement_cost = self.merge * is_merged + self.insert * len(inserted)
                costs[input_role, state, role] = label_cost + placement_cost
        return costs

    def cheapest_states(
        self,
        cost_matrices: Sequence[np.ndarray],
        start_state: int = START,
        end_state: int | None = None,
    ) -> list[int]:
        """Return the states on a minimum-cost (Viterbi) path, including the start and end states.

        If ``end_state`` is None, the conversation ends here and the cost includes the empty turns
        needed to complete it. Ties are broken in ``ROLES`` order, from the last turn backwards.
        """
        path_costs = np.where(np.array(STATES) == start_state, 0.0, np.inf)
        backpointers = []
        for cost_matrix in cost_matrices:
            candidate_costs = path_costs[:, None] + cost_matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            path_costs = candidate_costs.min(axis=0)
        if end_state is None:
            end_state = np.argmin(
                path_costs
                + [self.insert * len(get_missing_turns_at_end(s)) for s in STATES]
            )
        states = [int(end_state)]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


def min_plus_product(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between each pair of states over a sequence of cost matrices."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )
