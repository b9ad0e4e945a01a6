"""A grammar for abusive clauses, composed of five weighted transducers over word classes.

The first two rewrite one insult or threat in the clause as ``ABUSE``. The other three weight it by whether it
is targeted, negated or reported speech. The best path is the clause's most abusive interpretation.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum
from functools import reduce

from growthloom.llm.transducers import Arc, ArcTable, Transducer


class Symbol(IntEnum):
    """Token classes for words and punctuation."""

    WORD = 0
    FILLER = 1
    INSULT = 2
    HARM = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    COMMA = 9
    CLAUSE_END = 10
    LINE_END = 11
    ABUSE = 12


# Lexicon for each closed word class, in English, German, French and Spanish.
CLASS_WORDS = {
    Symbol.FILLER: "a an the is are am was were be to such so very really total complete just "
    "ein eine bist ist seid sind un une es est \u00eates eres una",
    Symbol.INTENT: "will i'll we'll gonna going shall should must deserve deserves hope "
    "werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yourself u he he's him she she's her they they're them "
    "du dich dir euch tu toi te vous t\u00fa usted",
    Symbol.NEGATION: "not no never nobody isn't aren't wasn't don't doesn't didn't won't wouldn't "
    "nicht kein keine nie pas jamais nunca",
    Symbol.REPORT: "said says told wrote writes called calls claimed claims shouted quoted reported "
    "sagte nannte schrieb dit \u00e9crit dijo llam\u00f3 escribi\u00f3",
    Symbol.QUOTE: '" \u201c \u201d \u201e \u00ab \u00bb',
    Symbol.COMMA: ", but aber mais pero",
    Symbol.CLAUSE_END: ". ! ? ; \u2026",
}

# Seed lexicon of abusive words, available before training on labelled text.
SEED_WORDS = {
    Symbol.INSULT: "idiot idiots moron morons imbecile stupid dumb loser losers pathetic worthless "
    "disgusting scum trash vermin clown jerk bastard "
    "dummkopf trottel abschaum cr\u00e9tin imb\u00e9cile abruti idiota est\u00fapido",
    Symbol.HARM: "kill murder hurt stab shoot strangle punch die t\u00f6ten umbringen tuer frapper matar golpear",
}

# Scope of an intent, target or negation, in words (excluding fillers).
CONTEXT_WINDOW = 3
UNTARGETED, NEGATED, REPORTED = 0.45, 0.15, 0.3


def build_clause_grammar() -> ArcTable:
    """Compose the five transducers into a single arc table."""
    transducers = (
        Transducer(None, _insult_arcs),
        Transducer(0, _threat_arcs),
        Transducer(
            ("before", 0), _target_arcs, lambda state: _TARGET_WEIGHTS[state[0]]
        ),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
    )
    return reduce(Transducer.compose, transducers).tabulate(list(Symbol))


def _insult_arcs(state: None, symbol: Symbol) -> Iterator[Arc]:
    """Optionally rewrite an insult as ``ABUSE``."""
    yield Arc(state, symbol)
    if symbol == Symbol.INSULT:
        yield Arc(state, Symbol.ABUSE)


def _threat_arcs(reach: int, symbol: Symbol) -> Iterator[Arc]:
    """Optionally rewrite a harm word as ``ABUSE`` within the context window after an intent word."""
    yield Arc(
        CONTEXT_WINDOW if symbol == Symbol.INTENT else _decrement_window(reach, symbol),
        symbol,
    )
    if symbol == Symbol.HARM and reach:
        yield Arc(0, Symbol.ABUSE)


_TARGET_WEIGHTS = {"before": 0.0, "untargeted": UNTARGETED, "targeted": 1.0}


def _target_arcs(state: tuple[str, int], symbol: Symbol) -> Iterator[Arc]:
    """Accept exactly one ``ABUSE``, at full weight if a target is within the context window on either side."""
    phase, reach = state
    if symbol == Symbol.ABUSE:
        if phase == "before":
            yield Arc(
                ("targeted", 0) if reach else ("untargeted", CONTEXT_WINDOW), symbol
            )
    elif symbol == Symbol.TARGET and phase == "before":
        yield Arc((phase, CONTEXT_WINDOW), symbol)
    elif symbol == Symbol.TARGET and reach:
        yield Arc(("targeted", 0), symbol)
    else:
        yield Arc((phase, _decrement_window(reach, symbol)), symbol)


def _negation_arcs(reach: int, symbol: Symbol) -> Iterator[Arc]:
    """Down-weight abuse within the context window after a negation. A comma ends the negation's scope."""
    next_state = {Symbol.NEGATION: CONTEXT_WINDOW, Symbol.COMMA: 0}.get(
        symbol, _decrement_window(reach, symbol)
    )
    yield Arc(next_state, symbol, NEGATED if symbol == Symbol.ABUSE and reach else 1.0)


def _reported_speech_arcs(state: tuple[bool, bool], symbol: Symbol) -> Iterator[Arc]:
    """Down-weight abuse inside quotation marks or after a reporting verb."""
    quoted, reported = state
    next_state = (
        quoted != (symbol == Symbol.QUOTE),
        reported or symbol == Symbol.REPORT,
    )
    yield Arc(
        next_state,
        symbol,
        REPORTED if symbol == Symbol.ABUSE and (quoted or reported) else 1.0,
    )


def _decrement_window(reach: int, symbol: Symbol) -> int:
    return reach if symbol == Symbol.FILLER else max(reach - 1, 0)
