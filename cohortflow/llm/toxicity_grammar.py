"""Clause grammar for toxicity scoring, composed from five weighted finite-state transducers.

Each transition reads a symbol and emits an output symbol and a weight. Composition feeds one
transducer's output into the next and multiplies their weights. A clause's weight is the sum over
the transitions on which the composed grammar emits an insult or a threat.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    HARM = 2
    FINAL_HARM = 3
    INTENT = 4
    TARGET = 5
    SPEAKER = 6
    NEGATION = 7
    REPORT = 8
    QUOTE = 9
    PAUSE = 10
    CONTRAST = 11
    BREAK = 12
    THREAT = 13


# Words and punctuation for each symbol, in English, German, French and Spanish. FINAL_HARM covers
# harm verbs that follow their object.
_VOCABULARY = {
    Symbol.INSULT: """
        asshole bastard bitch cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid worthless
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard connasse crétin imbécile salaud
        estúpida estúpido gilipollas idiota imbécil pendejo""",
    Symbol.HARM: """
        destroy hurt kill murder punch shoot stab strangle
        erschieße erwürge töte""",
    Symbol.FINAL_HARM: """
        erschießen erwürgen töten umbringen
        égorger étrangler tuer
        matar mataré""",
    Symbol.INTENT: "going gonna i'll should we'll will werde vais voy",
    Symbol.TARGET: """
        he he's her him she she's them they they're you you're your yourself
        dich dir du euch
        te toi tu vous
        eres tú usted""",
    Symbol.SPEAKER: "i i've we we've ich wir j'ai",
    Symbol.NEGATION: """
        ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie niemals
        jamais pas
        nadie nunca""",
    Symbol.REPORT: """
        alleged called claimed quoted replied reported said says shouted testified told wrote
        nannte sagte schrieb
        déclaré dit traité
        dijo escribió llamó""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.CONTRAST: "but aber mais pero",
    Symbol.BREAK: ". ! ? ;",
}
SYMBOLS = {"\n": Symbol.BREAK} | {
    word: symbol for symbol, words in _VOCABULARY.items() for word in words.split()
}
TRIGGERS = (Symbol.INSULT, Symbol.HARM, Symbol.FINAL_HARM)
_ATTACK_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)
_PAUSE_SYMBOLS = (Symbol.PAUSE, Symbol.CONTRAST)

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A weighted transducer. `arc(state, symbol)` returns (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    def arc(state: tuple, symbol: Symbol) -> Arc:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, second_output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), second_output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    """Upweight consecutive insults."""
    is_insult = symbol == Symbol.INSULT
    return is_insult, symbol, 1.5 if is_insult and after_insult else 1.0


def _threat_transition(state: tuple[int, int, int], symbol: Symbol) -> Arc:
    """Emit THREAT for a harm verb whose object is a person, upweighted after a stated intent.

    The state holds the remaining scope, in words, of the last intent marker, harm verb and target.
    """
    intent, harm, target = state
    if (symbol == Symbol.TARGET and harm) or (symbol == Symbol.FINAL_HARM and target):
        return (0, 0, 0), Symbol.THREAT, 5.0 if intent else 1.0
    if symbol == Symbol.INTENT:
        return (4, 0, target), symbol, 1.0
    if symbol == Symbol.HARM:
        return (2 if intent else 0, 2, 0), symbol, 1.0
    if symbol in _PAUSE_SYMBOLS:
        return (0, 0, 0), symbol, 1.0
    intent, harm, target = (max(remaining - 1, 0) for remaining in state)
    return (intent, harm, 2 if symbol == Symbol.TARGET else target), symbol, 1.0


def _target_transition(reach: int, symbol: Symbol) -> Arc:
    """Upweight targeted insults: those within four words after a reference to a person."""
    if symbol == Symbol.TARGET:
        return 4, symbol, 1.0
    if symbol == Symbol.INSULT:
        return reach, symbol, 2.5 if reach else 1.0
    return max(reach - 1, 0), symbol, 1.0


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Heavily downweight attacks within three words after a negation, unless a pause intervenes."""
    if symbol == Symbol.NEGATION:
        return 3, symbol, 1.0
    if symbol in _ATTACK_SYMBOLS:
        return reach, symbol, 0.05 if reach else 1.0
    if symbol in (Symbol.HARM, Symbol.INTENT):
        return reach, symbol, 1.0
    return 0 if symbol in _PAUSE_SYMBOLS else max(reach - 1, 0), symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Heavily downweight attacks in reported speech, and halve those that are only quoted.

    First-person reports such as "I said" don't count as reported speech. Reported speech ends at
    the closing quote, or at a contrast word such as "but" outside quotes.
    """
    reported, quoted, after_speaker = state
    reported |= symbol == Symbol.REPORT and not after_speaker
    quoted ^= symbol == Symbol.QUOTE
    reported &= quoted or symbol not in (Symbol.QUOTE, Symbol.CONTRAST)
    discount = 0.1 if reported else 0.5 if quoted else 1.0
    next_state = reported, quoted, symbol == Symbol.SPEAKER
    return next_state, symbol, discount if symbol in _ATTACK_SYMBOLS else 1.0


TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer((0, 0, 0), _threat_transition),
    Transducer(0, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False, False), _reported_speech_transition),
)


class Grammar:
    """Composed transducers, compiled into a transition table over the reachable states."""

    def __init__(self, transducers: Iterable[Transducer] = TRANSDUCERS):
        composed = reduce(compose, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._arcs: list[list[tuple[int, float]]] = []
        for state in states:
            self._arcs.append([])
            for symbol in Symbol:
                next_state, output, weight = composed.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self._arcs[-1].append(
                    (
                        state_ids[next_state],
                        weight if output in _ATTACK_SYMBOLS else 0.0,
                    )
                )

    def weigh(self, clause: Iterable[int]) -> float:
        state, clause_weight = 0, 0.0
        for symbol in clause:
            state, weight = self._arcs[state][symbol]
            clause_weight += weight
        return clause_weight
