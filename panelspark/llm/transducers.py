"""Deterministic weighted finite-state transducers that emit one symbol per input symbol.

Weights are summed along a path. Composition feeds one transducer's output into the next, and
precomputing the reachable states of the product reduces a whole cascade to one lookup per symbol.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and the weight."""

    state: Hashable
    output: Hashable
    weight: float = 0.0


class Transducer(NamedTuple):
    """A ``start`` state and a transition function, ``arc``, of a state and an input symbol."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Return a transducer equivalent to applying the given transducers in order."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        def transition(state: tuple, symbol: Hashable) -> Arc:
            arc1 = first.arc(state[0], symbol)
            arc2 = second.arc(state[1], arc1.output)
            return Arc((arc1.state, arc2.state), arc2.output, arc1.weight + arc2.weight)

        return Transducer((first.start, second.start), transition)

    return reduce(compose_pair, transducers)


@dataclass(frozen=True, eq=False)
class ArcTable:
    """A transition table. Each state has one arc per symbol; its id is its first arc's index."""

    targets: list[int]
    weights: np.ndarray
    outputs: list[Hashable]

    @classmethod
    def of(cls, transducer: Transducer, alphabet: Sequence[Hashable]) -> Self:
        """Build the table for all states that are reachable over the alphabet."""
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []
        for state in states:
            for symbol in alphabet:
                arcs.append(arc := transducer.arc(state, symbol))
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
        targets, outputs, weights = zip(*arcs)
        return cls(
            [state_ids[target] * len(alphabet) for target in targets],
            np.array(weights),
            [*outputs],
        )

    def path(self, symbols: np.ndarray) -> np.ndarray:
        """Return the arcs traversed from the start state, for symbols given as alphabet indices."""
        targets, state, arc_indices = self.targets, 0, []
        for symbol in symbols.tolist():
            arc_indices.append(state + symbol)
            state = targets[state + symbol]
        return np.array(arc_indices, np.int64)
