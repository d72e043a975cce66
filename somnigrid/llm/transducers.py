"""Weighted finite-state transducers that emit one output symbol per input symbol.

Arcs reference weights by name, so a grammar can be composed once and evaluated with different weight values.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

Weights = tuple[str, ...]


class Arc(NamedTuple):
    """A transition to ``state`` that emits ``symbol``."""

    state: Hashable
    symbol: int
    weights: Weights = ()


@dataclass(frozen=True)
class Transducer:
    """``arcs`` maps a state and symbol to transitions; ``finish`` returns final weights, or None if not accepting."""

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    finish: Callable[[Hashable], Weights | None] = lambda state: ()


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that the output of ``first`` is the input of ``second``."""

    def get_arcs(state: tuple, symbol: int) -> list[Arc]:
        return [
            Arc((inner.state, outer.state), outer.symbol, inner.weights + outer.weights)
            for inner in first.arcs(state[0], symbol)
            for outer in second.arcs(state[1], inner.symbol)
        ]

    def get_final_weights(state: tuple) -> Weights | None:
        inner = first.finish(state[0])
        outer = second.finish(state[1])
        return None if inner is None or outer is None else inner + outer

    return Transducer((first.start, second.start), get_arcs, get_final_weights)


class CompiledTransducer:
    """A transducer compiled to transition tables over its reachable states. State 0 is the start state."""

    def __init__(
        self, transducer: Transducer, symbol_count: int, marks: Sequence[int]
    ) -> None:
        states = [transducer.start]
        state_ids = {transducer.start: 0}

        def compile_arc(arc: Arc) -> tuple[int, bool, Weights]:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            return state_ids[arc.state], arc.symbol in marks, arc.weights

        self._arcs = []
        while len(self._arcs) < len(states):
            state = states[len(self._arcs)]
            self._arcs.append(
                [
                    list(map(compile_arc, transducer.arcs(state, symbol)))
                    for symbol in range(symbol_count)
                ]
            )
        self._finish = [transducer.finish(state) for state in states]

    def best_path(
        self,
        symbols: Sequence[int],
        strengths: Sequence[float],
        weight_values: Mapping[str, float],
    ) -> tuple[float, int, Weights] | None:
        """Return the weight, mark position and weight names of the highest-weight accepting path (Viterbi), or None.

        A path's weight is the product of its named ``weight_values`` and the strength of the input symbol it marked.
        Ties are broken by the later mark position.
        """
        paths = {0: (1.0, -1, ())}
        for position, symbol in enumerate(symbols):
            next_paths = {}
            for state, path in paths.items():
                for next_state, is_mark, names in self._arcs[state][symbol]:
                    weight, mark_position, applied_names = path
                    if is_mark:
                        weight, mark_position = weight * strengths[position], position
                    if names:
                        weight, applied_names = (
                            weight * prod(weight_values[name] for name in names),
                            applied_names + names,
                        )
                    if (
                        next_state not in next_paths
                        or (weight, mark_position, applied_names)
                        > next_paths[next_state]
                    ):
                        next_paths[next_state] = weight, mark_position, applied_names
            paths = next_paths
        accepting_paths = [
            (
                weight * prod(weight_values[name] for name in names),
                mark_position,
                applied_names + names,
            )
            for state, (weight, mark_position, applied_names) in paths.items()
            if (names := self._finish[state]) is not None
        ]
        return max(accepting_paths, default=None)
