"""Grammar for detecting abusive clauses, composed from five weighted finite-state transducers over word classes.

The first two mark one insult or threat in a clause as the hit. The other three weight that hit by its context: whether
it targets a person, is negated, or occurs in reported speech.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from somnigrid.llm.transducers import (
    Arc,
    CompiledTransducer,
    Transducer,
    Weights,
    compose,
)

(
    WORD,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    THING,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    CLAUSE_END,
) = range(11)
HITS = INSULT_HIT, THREAT_HIT = 11, 12

# A clause's score is the product of the weights on its path: about 1 for clear abuse, lower for ambiguous cases.
DEFAULT_WEIGHTS = {
    "insult": 0.95,
    "threat": 0.95,
    "no_intent": 0.15,
    "unknown_target": 0.65,
    "unaimed_insult": 0.65,
    "unaimed_threat": 0.05,
    "negated": 0.15,
    "reported": 0.3,
}

# Seed lexicon in English, German, French and Spanish. Additional insults are learned from labelled texts.
SEED_WORDS = {
    INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag
        stupid worthless
        abschaum arschloch dummkopf idioten mistkerl trottel versager vollidiot
        abruti connard connasse crétin imbécile salaud salope
        cabrón estúpida estúpido gilipollas idiota imbécil pendejo
    """,
    HARM: """
        hurt kill murder punch rape shoot stab strangle
        abstechen erschießen töten umbringen verprügeln
        égorger frapper poignarder tuer
        apuñalar golpear matar matarte
    """,
    INTENT: "going gonna ll shall should will  sollte werde werden  allons vais  vamos voy",
    TARGET: """
        he her him she them they u you your yourself
        dich dir du euch ihn ihr sie
        te toi tu vous
        eres ti tú usted vosotros
    """,
    THING: "it that this  das dies  ça ceci cela  eso esto",
    NEGATION: """
        cannot neither never no nobody nor not
        kein keine nicht nie niemals
        jamais ne pas
        jamás nunca tampoco
    """,
    REPORT: """
        alleged called claimed claims quoted reported said says shouted told wrote
        behauptete nannte sagte schrieb
        déclaré dit traité écrit
        dijo escribió llamó
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ", :",
    CLAUSE_END: ". ! ? ; … 。 ！ ？  but  aber sondern  mais  pero sino",
}

# Maximum distance, in tokens, at which a cue affects the hit.
_INTENT_REACH = 3
_TARGET_REACH = 5
_NEGATION_REACH = 3

# Maps each pre-hit phase of the target search to the phase it transitions to on an insult.
_PRE_HIT_OUTCOMES = {
    "opening": "alone",
    "thing": "unaimed_insult",
    "before": "unknown_target",
}


def _countdown(remaining: int, reset: bool, reach: int) -> int:
    return reach if reset else max(remaining - 1, 0)


def _insult_arcs(marked: bool, symbol: int) -> Iterator[Arc]:
    """Mark at most one insult as the hit."""
    yield Arc(marked, symbol)
    if symbol == INSULT and not marked:
        yield Arc(True, INSULT_HIT, ("insult",))


def _threat_arcs(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
    """Mark a harm word unless an insult is marked. It gets full threat weight only shortly after an intent word."""
    marked, intent_reach = state
    if symbol != INSULT_HIT:
        yield Arc(
            (
                marked,
                (
                    0
                    if marked
                    else _countdown(intent_reach, symbol == INTENT, _INTENT_REACH)
                ),
            ),
            symbol,
        )
    elif not marked:
        yield Arc((True, 0), symbol)
    if symbol == HARM and not marked:
        yield Arc(
            (True, 0),
            THREAT_HIT,
            ("threat",) if intent_reach else ("threat", "no_intent"),
        )


def _target_arcs(state: tuple[str, int], symbol: int) -> Iterator[Arc]:
    """Search for a target shortly before or after the hit.

    If none is found, an insult is untargeted when its clause starts with a ``THING`` word or has no other words.
    Otherwise the target is unknown, since it may be someone the lexicon does not cover.
    """
    phase, reach = state
    is_pre_hit = phase in _PRE_HIT_OUTCOMES
    is_word = symbol not in (QUOTE, PAUSE, CLAUSE_END)
    if (
        phase == "aimed"
        or reach
        and (symbol in HITS or symbol == TARGET and not is_pre_hit)
    ):
        yield Arc(("aimed", 0), symbol)
    elif symbol in HITS:
        yield Arc(
            (
                _PRE_HIT_OUTCOMES[phase] if symbol == INSULT_HIT else "unaimed_threat",
                _TARGET_REACH,
            ),
            symbol,
        )
    else:
        transitions = (
            {
                "opening": "thing" if symbol == THING else "before",
                "alone": "unknown_target",
            }
            if is_word
            else {}
        )
        yield Arc(
            (
                transitions.get(phase, phase),
                _countdown(reach, is_pre_hit and symbol == TARGET, _TARGET_REACH),
            ),
            symbol,
        )


def _target_weights(state: tuple[str, int]) -> Weights:
    return {"aimed": (), "alone": ("unaimed_insult",)}.get(state[0], state[:1])


def _negation_arcs(reach: int, symbol: int) -> Iterator[Arc]:
    """Down-weight a hit within the scope of a negation, which covers the next few tokens or ends at a ``PAUSE``."""
    remaining = (
        0 if symbol == PAUSE else _countdown(reach, symbol == NEGATION, _NEGATION_REACH)
    )
    yield Arc(remaining, symbol, ("negated",) if symbol in HITS and reach else ())


def _reported_speech_arcs(state: str, symbol: int) -> Iterator[Arc]:
    """Treat a hit as reported speech if it follows a reporting verb or is inside a quotation followed by one."""
    if symbol in HITS:
        transitions = {"plain": "own", "told": "reported", "quoting": "quoted"}
    elif symbol == REPORT:
        transitions = {"plain": "told", "quoting": "told", "quoted": "reported"}
    elif symbol == QUOTE:
        transitions = {"plain": "quoting", "quoting": "plain"}
    else:
        transitions = {}
    yield Arc(transitions.get(state, state), symbol)


def build_abuse_transducer() -> Transducer:
    """Compose the grammar into one transducer, with an accepting path for each insult or harm word in a clause."""
    cascade = [
        Transducer(False, _insult_arcs),
        Transducer((False, 0), _threat_arcs, lambda state: () if state[0] else None),
        Transducer(("opening", 0), _target_arcs, _target_weights),
        Transducer(0, _negation_arcs),
        Transducer(
            "plain",
            _reported_speech_arcs,
            lambda state: ("reported",) if state == "reported" else (),
        ),
    ]
    return reduce(compose, cascade)


def compile_abuse_machine() -> CompiledTransducer:
    """Compile the composed grammar into transition tables."""
    return CompiledTransducer(
        build_abuse_transducer(), symbol_count=min(HITS), marks=HITS
    )
