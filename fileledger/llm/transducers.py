"""Small weighted finite-state transducers over word classes.

A transducer reads one symbol at a time and writes one in its place, moving
between states and adding up weights. Two of them compose: the second reads
what the first writes. The pattern grammar of :mod:`toxicity` is a chain of
such machines.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class Transducer:
    """Arcs by state and input symbol: output symbol, weight, next state.

    State 0 is the start. A symbol without an arc is copied at no weight and
    leaves the state as ``otherwise`` says (back to the start by default).
    """

    arcs: dict[tuple[int, str], tuple[str, float, int]] = field(default_factory=dict)
    otherwise: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[str, float, int]:
        return self.arcs.get((state, symbol)) or (symbol, 0.0, self.otherwise.get(state, 0))

    def run(self, symbols: Iterable[str]) -> tuple[list[str], float]:
        """The symbols written for a clause, and the weight of the path."""
        state, total, written = 0, 0.0, []
        for symbol in symbols:
            out, weight, state = self.step(state, symbol)
            written.append(out)
            total += weight
        return written, total


def composed(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One machine that writes what ``second`` makes of the output of ``first``."""
    symbols = list(symbols)
    numbers, waiting, result = {(0, 0): 0}, [(0, 0)], Transducer()
    while waiting:
        pair = waiting.pop()
        for symbol in symbols:
            middle, weight, left = first.step(pair[0], symbol)
            out, more, right = second.step(pair[1], middle)
            if (left, right) not in numbers:
                numbers[left, right] = len(numbers)
                waiting.append((left, right))
            result.arcs[numbers[pair], symbol] = (out, weight + more, numbers[left, right])
    return result


def within(trigger: str, reach: int, rewrites: dict[str, tuple[str, float]]) -> Transducer:
    """Rewrites symbols that follow ``trigger`` by at most ``reach`` words."""
    machine = Transducer(arcs={(0, trigger): (trigger, 0.0, 1)})
    for state in range(1, reach + 1):
        after = state + 1 if state < reach else 0
        machine.otherwise[state] = after
        machine.arcs[state, trigger] = (trigger, 0.0, 1)
        for symbol, (out, weight) in rewrites.items():
            machine.arcs[state, symbol] = (out, weight, after)
    return machine
