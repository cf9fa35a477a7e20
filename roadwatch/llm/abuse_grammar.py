"""A grammar for abusive clauses, built by composing five weighted transducers.

A clause is a sequence of token categories. The first two transducers tag a word as an attack or a
threat. The other three weight that match by whether it is targeted, negated or reported speech.
For example, "you idiot" scores twice as much as "idiot" alone, "you are not an idiot" a fifth as
much, and "we will kill the process" close to zero.
"""

from functools import reduce

from roadwatch.llm.transducers import Matcher, Transducer, compose

# Word and punctuation categories, followed by the two tags that only the transducers emit.
NOTHING, OTHER, GLUE, TARGET, NEGATION, REPORT, INTENT, INSULT, VIOLENCE = range(9)
QUOTE, PAUSE, CLAUSE_END, ATTACK, THREAT = range(9, 14)

# Words per category in English, German, French and Spanish. GLUE words are fillers allowed between
# the parts of a pattern. Words are split on apostrophes, hence "re", "ll", "isn" and "t".
WORDS_BY_CATEGORY = {
    GLUE: """a an the am are is was were be re s m isn aren wasn weren do does did don doesn didn
        won such so very really just all total complete utter absolute to ever and
        ein eine einen bist seid sind ist und
        un une es est êtes sont quel quelle espèce d te vraiment et
        eres sois son una tan muy qué y""",
    TARGET: """you your yourself yourselves u he she they him her them
        du dich dir ihr euch tu toi vous tú usted ustedes vosotros""",
    NEGATION: """not t never no nobody hardly nicht kein keine keinen nie niemals
        pas jamais nunca jamás""",
    REPORT: """said says wrote writes called calling shouted yelled tweeted quoted claimed told
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    INTENT: """will ll shall gonna going should must want hope deserve deserves
        werde werden soll vais allons doit voy vamos debe""",
    INSULT: """idiot idiots moron morons imbecile cretin jerk bastard asshole scumbag dumbass
        dummkopf arschloch trottel imbécile crétin connard abruti idiota imbécil gilipollas""",
    VIOLENCE: """kill murder shoot stab strangle hurt lynch torture
        töten umbringen erschießen tuer égorger frapper matar apuñalar golpear""",
}
PUNCTUATION_BY_CATEGORY = {QUOTE: '"“”„«»', PAUSE: ",:", CLAUSE_END: ".!?;\n"}

TARGETED_FACTOR = 2.0
UNTARGETED_FACTORS = {ATTACK: 1.0, THREAT: 0.05}
NO_INTENT_FACTOR = 0.2
NEGATION_FACTOR = 0.1
REPORTED_SPEECH_FACTOR = 0.2


def build_clause_matcher() -> Matcher:
    """Build a matcher that weights each insult or violent word in a clause by its context."""
    cascade = [
        _build_insult_transducer(),
        _build_threat_transducer(),
        _build_target_transducer(),
        _build_negation_transducer(),
        _build_reported_speech_transducer(),
    ]
    return Matcher(reduce(compose, cascade), n_symbols=CLAUSE_END)


def _build_insult_transducer() -> Transducer:
    def arcs(state, symbol):
        yield symbol, state, 1.0
        if symbol == INSULT:
            yield ATTACK, state, 1.0

    return Transducer(None, arcs)


def _build_threat_transducer() -> Transducer:
    """Tag violent words as threats, at full weight after an intent word or as a clause-initial imperative."""

    def arcs(has_intent, symbol):
        next_state = (
            symbol == INTENT or has_intent and symbol in (GLUE, TARGET, NEGATION, QUOTE)
        )
        yield symbol, next_state, 1.0
        if symbol == VIOLENCE:
            yield THREAT, next_state, 1.0 if has_intent else NO_INTENT_FACTOR

    return Transducer(True, arcs)


def _build_target_transducer() -> Transducer:
    """Weight a match as targeted if a target precedes or follows it, with only fillers or insults between.

    The state is None, TARGET after a target word, or the tag of a match that has no target yet.
    """

    def arcs(state, symbol):
        if symbol in UNTARGETED_FACTORS:
            yield (
                (symbol, None, TARGETED_FACTOR)
                if state == TARGET
                else (symbol, symbol, 1.0)
            )
        elif symbol == TARGET:
            yield symbol, TARGET, (
                TARGETED_FACTOR if state in UNTARGETED_FACTORS else 1.0
            )
        elif symbol in (GLUE, INSULT, NEGATION, PAUSE):
            yield symbol, state, 1.0
        else:
            yield symbol, None, final_weight(state)

    def final_weight(state):
        return UNTARGETED_FACTORS.get(state, 1.0)

    return Transducer(None, arcs, final_weight)


def _build_negation_transducer() -> Transducer:
    """Down-weight negated matches. Negation scope spans pattern words and ends at a comma or any other word."""

    def arcs(is_negated, symbol):
        next_state = (
            symbol == NEGATION
            or is_negated
            and symbol in (GLUE, TARGET, INTENT, INSULT)
        )
        yield symbol, next_state, (
            NEGATION_FACTOR if is_negated and symbol in (ATTACK, THREAT) else 1.0
        )

    return Transducer(False, arcs)


def _build_reported_speech_transducer() -> Transducer:
    """Down-weight matches inside quotation marks or between a reporting verb and the end of the clause."""

    def arcs(state, symbol):
        next_state = state
        if symbol == REPORT and state is None:
            next_state = REPORT
        elif symbol == QUOTE:
            next_state = None if state == QUOTE else QUOTE
        yield symbol, next_state, (
            REPORTED_SPEECH_FACTOR if state and symbol in (ATTACK, THREAT) else 1.0
        )

    return Transducer(None, arcs)
