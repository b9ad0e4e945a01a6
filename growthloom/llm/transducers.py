"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights multiply along a path, and a sequence's weight is the maximum over its paths (the Viterbi semiring).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its next state, output symbol and weight."""

    state: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by ``arcs`` per state and symbol, and ``final`` weights (0 if non-accepting)."""

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_arcs(state: tuple, symbol: int) -> list[Arc]:
            return [
                Arc(
                    (inner.state, outer.state),
                    outer.output,
                    inner.weight * outer.weight,
                )
                for inner in self.arcs(state[0], symbol)
                for outer in other.arcs(state[1], inner.output)
            ]

        def final_weight(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), composed_arcs, final_weight)

    def tabulate(self, alphabet: Sequence[int]) -> ArcTable:
        """Build the transition table of reachable states, indexed from 0. Symbols must be numbered from 0."""
        state_ids = {self.start: 0}
        states = [self.start]
        rows = []

        def encode_arc(arc: Arc) -> tuple[int, int, float]:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            return state_ids[arc.state], int(arc.output), arc.weight

        while len(rows) < len(states):
            rows.append(
                [
                    [encode_arc(arc) for arc in self.arcs(states[len(rows)], symbol)]
                    for symbol in alphabet
                ]
            )
        return ArcTable(rows, [self.final(state) for state in states])


@dataclass(frozen=True)
class ArcTable:
    """A transducer's transition table, stored as plain lists indexed by state and symbol."""

    arcs: list[list[list[tuple[int, int, float]]]]
    finals: list[float]

    def best_weight(
        self, symbols: Iterable[int], weights: Iterable[float], marked: int
    ) -> float:
        """Return the maximum path weight. Arcs emitting ``marked`` are scaled by the input symbol's weight."""
        scores = {0: 1.0}
        for symbol, symbol_weight in zip(symbols, weights):
            prev_scores, scores = scores, {}
            for state, score in prev_scores.items():
                for next_state, output, arc_weight in self.arcs[state][symbol]:
                    next_score = (
                        score
                        * arc_weight
                        * (symbol_weight if output == marked else 1.0)
                    )
                    if next_score > scores.get(next_state, 0.0):
                        scores[next_state] = next_score
        return max(
            (score * self.finals[state] for state, score in scores.items()), default=0.0
        )
