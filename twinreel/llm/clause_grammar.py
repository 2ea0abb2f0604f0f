"""A weighted finite-state grammar for detecting abusive clauses.

A cascade of five small transducers processes a clause's word classes. The reported speech and negation transducers tag
words in their scope, the insult and threat transducers match abuse, and the target transducer detects whether it is
directed at someone. They compose into one deterministic finite-state transducer (FST). Each arc carries weight names,
and a clause's score is the sum of the weights along its path, so the same compiled FST provides feature counts for
training and scores with the trained weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from twinreel.llm.arrays import segment_sums

# Initial weights in log space: a single plain insult gives a text a toxicity probability of about 50%.
PRIOR_WEIGHTS = {
    "insult": 0.0,
    "further_insult": 0.7,
    "threat": 0.5,
    "aimed": 1.5,
    "negated": -3.0,
    "reported": -2.0,
}

_NEGATION_WINDOW = 4
_THREAT_WINDOW = 3
_TARGET_WINDOW = 4
_MAX_COUNTED_INSULTS = 3


class WordClass(IntEnum):
    """Word classes, plus an end-of-clause marker."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORTING = 6
    END = 7


class Symbol(NamedTuple):
    """A word class passed through the cascade, annotated with its enclosing scopes and an abuse flag."""

    word: WordClass
    scopes: tuple[str, ...] = ()
    is_abuse: bool = False


Arc = tuple[Hashable, Symbol, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer. ``arc(state, symbol)`` returns the next state, output symbol and weight names."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def compose(self, second: Transducer) -> Transducer:
        """Return a transducer that feeds this transducer's output into ``second``."""

        def composed_arc(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
            first_state, intermediate, first_weights = self.arc(states[0], symbol)
            second_state, output, second_weights = second.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weights + second_weights

        return Transducer((self.start, second.start), composed_arc)


@dataclass(frozen=True)
class Grammar:
    """A compiled transducer: a transition table and per-arc weight counts, both indexed by state and word class."""

    successors: list[list[int]]
    uses: np.ndarray

    def weight_uses(self, word_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count how often each clause's path uses each of ``PRIOR_WEIGHTS``. ``offsets`` delimits the clauses."""
        symbols = np.insert(word_classes, offsets[1:], WordClass.END)
        path = accumulate(
            symbols.tolist(),
            lambda state, word_class: self.successors[state][word_class],
            initial=0,
        )
        states = np.fromiter(path, np.int64, len(symbols))
        return segment_sums(
            self.uses[states, symbols], offsets + np.arange(len(offsets))
        )


def abuse_grammar() -> Grammar:
    """Compose the five transducers and compile all reachable states into tables. Every clause starts in state 0."""
    cascade = [
        Transducer(False, _tag_reported_speech),
        Transducer(0, _tag_negation),
        Transducer(0, _match_insult),
        Transducer((0, None, False), _match_threat),
        Transducer((0, 0, False, None), _match_target),
    ]
    fst = reduce(Transducer.compose, cascade)
    states = [fst.start]
    state_ids = {fst.start: 0}
    transitions = []
    weight_counts = []
    for state in states:
        arcs = [fst.arc(state, Symbol(word_class)) for word_class in WordClass]
        next_states = [
            fst.start if word_class == WordClass.END else arc[0]
            for word_class, arc in zip(WordClass, arcs)
        ]
        for next_state in next_states:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        transitions.append([state_ids[next_state] for next_state in next_states])
        weight_counts.append(
            [[weights.count(name) for name in PRIOR_WEIGHTS] for _, _, weights in arcs]
        )
    return Grammar(transitions, np.array(weight_counts, np.int8))


def _add_scope(symbol: Symbol, scope: str, in_scope: bool) -> Symbol:
    return symbol._replace(scopes=(*symbol.scopes, scope)) if in_scope else symbol


def _tag_reported_speech(is_quoting: bool, symbol: Symbol) -> Arc:
    """Tag the rest of the clause after a reporting verb as reported speech."""
    return (
        is_quoting or symbol.word == WordClass.REPORTING,
        _add_scope(symbol, "reported", is_quoting),
        (),
    )


def _tag_negation(reach: int, symbol: Symbol) -> Arc:
    """Tag the ``_NEGATION_WINDOW`` words after a negation as negated. ``reach`` is the number of words left in the window."""
    next_reach = (
        _NEGATION_WINDOW if symbol.word == WordClass.NEGATION else max(reach - 1, 0)
    )
    return next_reach, _add_scope(symbol, "negated", reach > 0), ()


def _match_insult(count: int, symbol: Symbol) -> Arc:
    """Match insults. The first emits ``insult`` and later ones ``further_insult``, up to ``_MAX_COUNTED_INSULTS`` in total."""
    if symbol.word != WordClass.INSULT:
        return count, symbol, ()
    weights = (
        ("insult",)
        if count == 0
        else ("further_insult",) if count < _MAX_COUNTED_INSULTS else ()
    )
    return min(count + 1, _MAX_COUNTED_INSULTS), symbol._replace(is_abuse=True), weights


def _match_threat(
    state: tuple[int, tuple[str, ...] | None, bool], symbol: Symbol
) -> Arc:
    """Match a violent verb shortly after an intent word ("will hurt") or directly before a target ("hurt you").

    The state holds the words left in the intent window, the scopes of a verb awaiting a target, and whether a threat
    has already matched.
    """
    reach, pending_scopes, has_matched = state
    if symbol.word == WordClass.TARGET and pending_scopes is not None:
        symbol = symbol._replace(scopes=pending_scopes)
    elif symbol.word != WordClass.VIOLENCE or reach == 0:
        reach = _THREAT_WINDOW if symbol.word == WordClass.INTENT else max(reach - 1, 0)
        return (
            (
                reach,
                symbol.scopes if symbol.word == WordClass.VIOLENCE else None,
                has_matched,
            ),
            symbol,
            (),
        )
    return (
        (0, None, True),
        symbol._replace(is_abuse=True),
        () if has_matched else ("threat",),
    )


def _match_target(
    state: tuple[int, int, bool, tuple[str, ...] | None], symbol: Symbol
) -> Arc:
    """Match a target near an abusive word and emit the end-of-clause weights.

    A scope lowers the score only if it covers every abusive word in the clause. The state holds the words left in the
    target and abuse windows, whether the windows have overlapped, and the scopes shared by all abusive words so far.
    """
    target_reach, abuse_reach, is_targeted, common_scopes = state
    if symbol.word == WordClass.END:
        return state, symbol, (common_scopes or ()) + ("aimed",) * is_targeted
    if symbol.is_abuse:
        common_scopes = tuple(
            scope
            for scope in symbol.scopes
            if common_scopes is None or scope in common_scopes
        )
    target_reach = (
        _TARGET_WINDOW + 1 if symbol.word == WordClass.TARGET else target_reach
    )
    abuse_reach = _TARGET_WINDOW + 1 if symbol.is_abuse else abuse_reach
    if is_targeted or (target_reach and abuse_reach):
        return (0, 0, True, common_scopes), symbol, ()
    return (
        (max(target_reach - 1, 0), max(abuse_reach - 1, 0), False, common_scopes),
        symbol,
        (),
    )
