"""Probabilistic automata learned from example strings by merging states.

The examples form a prefix tree with counts.  From the root outwards, each state is
compared with those settled before it: if the shares of endings and of next symbols agree
within a Hoeffding bound, and so do those of the states they lead to, the two become one;
otherwise the state settles too.  What is left describes the format of the examples, with
loops where they repeat, and gives any string a likelihood.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterable

# Kinds of characters; any other character is a symbol of its own.
KINDS = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
         **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")}
SYMBOLS = 12
UNSEEN = 0.05  # examples that every symbol counts for beforehand


def shape(text: str) -> str:
    return text.translate(_KIND_TABLE)


_KIND_TABLE = str.maketrans(KINDS)


class State:
    __slots__ = ("count", "ends", "passes", "next")

    def __init__(self):
        self.count, self.ends, self.passes, self.next = 0, 0, Counter(), {}


def _prefix_tree(shapes: Iterable[str]) -> State:
    root = State()
    for text in shapes:
        state = root
        for symbol in text:
            state.count += 1
            state.passes[symbol] += 1
            state = state.next.setdefault(symbol, State())
        state.count += 1
        state.ends += 1
    return root


def _alike(one: State, two: State, confidence: float) -> bool:
    """Both states, and those reached from both, have compatible shares."""
    factor = math.sqrt(0.5 * math.log(2 / confidence))
    pairs = [(one, two)]
    while pairs:
        a, b = pairs.pop()
        bound = factor * (a.count ** -0.5 + b.count ** -0.5)
        if abs(a.ends / a.count - b.ends / b.count) > bound:
            return False
        for symbol in a.passes.keys() | b.passes.keys():
            if abs(a.passes[symbol] / a.count - b.passes[symbol] / b.count) > bound:
                return False
        pairs += [(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys() if bound < 1]
    return True


def _merge(kept: State, gone: State) -> None:
    """Add a subtree to a state; states reached by equal symbols merge as well."""
    pairs = [(kept, gone)]
    while pairs:
        a, b = pairs.pop()
        a.count += b.count
        a.ends += b.ends
        a.passes.update(b.passes)
        for symbol, below in b.next.items():
            if symbol in a.next:
                pairs.append((a.next[symbol], below))
            else:
                a.next[symbol] = below


class Automaton:
    """Learned from ``examples``; repeated examples weigh more."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05):
        self.root = _prefix_tree(map(shape, examples))
        settled, known = [self.root], {id(self.root)}
        waiting = deque((self.root, s) for s in sorted(self.root.next))
        while waiting:
            parent, symbol = waiting.popleft()
            state = parent.next[symbol]
            if id(state) in known:
                continue
            twin = next((s for s in settled if _alike(s, state, confidence)), None)
            if twin is None:
                settled.append(state)
                known.add(id(state))
                waiting.extend((state, s) for s in sorted(state.next))
            else:
                parent.next[symbol] = twin
                _merge(twin, state)
                # A merged state may have gained ways on that nobody has looked at.
                waiting.extend((s, n) for s in settled for n in sorted(s.next) if id(s.next[n]) not in known)
        self.states = self._table(settled)

    @staticmethod
    def _table(settled: list[State]) -> list[dict]:
        """Per state: symbol -> (log share, next state); '' stands for the end, None for the rest."""
        number = {id(s): i for i, s in enumerate(settled)}
        table = []
        for s in settled:
            total = s.count + UNSEEN * SYMBOLS
            row = {n: (math.log((s.passes[n] + UNSEEN) / total), number[id(t)]) for n, t in s.next.items()}
            row[""] = (math.log((s.ends + UNSEEN) / total), 0)
            row[None] = (math.log(UNSEEN / total), 0)
            table.append(row)
        return table

    def log_likelihood(self, text: str) -> float:
        """Logarithm of the chance of ``text``; a symbol that a state lacks goes back to the start."""
        score, state = 0.0, 0
        for symbol in shape(text):
            row = self.states[state]
            step, state = row.get(symbol) or row[None]
            score += step
        return score + self.states[state][""][0]
