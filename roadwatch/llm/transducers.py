"""Epsilon-free weighted finite-state transducers over the real (sum-product) semiring."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

State = Hashable


class Transducer(NamedTuple):
    """A weighted transducer. `arcs(state, symbol)` yields (output symbol, next state, weight)."""

    start: State
    arcs: Callable[[State, int], Iterable[tuple[int, State, float]]]
    final: Callable[[State], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose transducers, feeding the output of `first` into `second` and multiplying weights."""

    def composed_arcs(state: State, symbol: int) -> list[tuple[int, State, float]]:
        return [
            (output, (first_target, second_target), first_weight * second_weight)
            for intermediate, first_target, first_weight in first.arcs(state[0], symbol)
            for output, second_target, second_weight in second.arcs(
                state[1], intermediate
            )
        ]

    def final_weight(state: State) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), composed_arcs, final_weight)


class Matcher:
    """A transducer compiled to transition matrices.

    A match is a path that rewrites one symbol and copies the rest.
    """

    def __init__(self, transducer: Transducer, n_symbols: int):
        states, arcs = [transducer.start], []
        for source, state in enumerate(states):
            for symbol in range(n_symbols):
                for output, target, weight in transducer.arcs(state, symbol):
                    if target not in states:
                        states.append(target)
                    index = (
                        int(output != symbol),
                        symbol,
                        source,
                        states.index(target),
                    )
                    arcs.append((index, weight))
        matrices = np.zeros((2, n_symbols, len(states), len(states)), np.float32)
        for index, weight in arcs:
            matrices[index] += weight
        self.copying, self.rewriting = matrices
        self.final = np.array([transducer.final(state) for state in states], np.float32)

    def weights(self, symbols: Sequence[int]) -> np.ndarray:
        """Compute the total match weight at each position using the forward-backward algorithm."""
        forward = [np.eye(1, len(self.final), dtype=np.float32)[0]]
        for symbol in symbols[:-1]:
            forward.append(forward[-1] @ self.copying[symbol])
        weights = np.zeros(len(symbols))
        backward = self.final
        for position in reversed(range(len(symbols))):
            weights[position] = (
                forward[position] @ self.rewriting[symbols[position]] @ backward
            )
            backward = self.copying[symbols[position]] @ backward
        return weights
