"""A weighted finite-state grammar for hostile clauses.

Words become symbols: insult, threat, target, negation, report of someone's speech, or
other. Five small transducers read the symbols of a clause side by side; their
composition is one deterministic table over tuples of their states. At the end of a
clause it gives out what kind of clause was read, and each kind has a learned weight.
"""

from __future__ import annotations

import re

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
MATCHES = (INSULT, THREAT)

#: Closed word classes in English, German, French and Spanish.
THREATS = "kill killing hurt destroy burn shoot stab strangle töten umbringen schlagen tuer frapper détruire matar golpear destruir"
TARGETS = "you your yours he him she her they them du dich dir ihr euch tu toi vous ils eux tú usted ustedes él ellos"
NEGATIONS = "not no never neither without nicht kein keine nie pas jamais aucun nunca jamás sin"
REPORTS = "said says say wrote writes called quoted claims sagte schrieb nannte dit écrit disait dijo escribió llamó"
CLOSED = {word: symbol for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
          for word in words.split()}
TOKENS = re.compile(r"\w+|[.!?;\n]")

#: Each transducer: (state, symbol) -> next state; pairs not listed keep the state.
SEES_INSULT = {(0, INSULT): 1}
SEES_THREAT = {(0, THREAT): 1}
SEES_TARGET = {(0, TARGET): 1}
#: 1: a negation is open; 2: every match so far came after one; 3: some match did not.
SEES_NEGATION = {(0, NEGATION): 1} | {(s, m): t for m in MATCHES for s, t in ((0, 3), (1, 2))}
#: 1: someone's speech is introduced; 2: a match lies within it.
SEES_REPORT = {(0, REPORT): 1} | {(1, m): 2 for m in MATCHES}
TRANSDUCERS = (SEES_INSULT, SEES_THREAT, SEES_TARGET, SEES_NEGATION, SEES_REPORT)

KINDS = ("insult", "aimed insult", "threat", "aimed threat", "negated", "reported")
#: Weights before any labelled text is seen; fitting moves them as far as the labels say.
PRIOR = (2.0, 3.0, 1.0, 3.0, 0.5, 0.5)


def clause_kind(states: tuple[int, ...]) -> int | None:
    insult, threat, target, negation, report = states
    if not insult and not threat:
        return None
    if negation == 2:
        return 4
    if report == 2:
        return 5
    return (0 if insult else 2) + bool(target)


def composed() -> tuple[list[list[int]], list[int | None]]:
    """The product of the transducers: next state by state and symbol, and each state's clause kind."""
    start = (0,) * len(TRANSDUCERS)
    number, states, table = {start: 0}, [start], []
    for state in states:
        row = []
        for symbol in range(END):
            to = tuple(t.get((s, symbol), s) for t, s in zip(TRANSDUCERS, state, strict=True))
            if to not in number:
                number[to] = len(states)
                states.append(to)
            row.append(number[to])
        table.append([*row, 0])
    return table, [clause_kind(s) for s in states]


NEXT, KIND = composed()


class WordSymbols(dict):
    """Symbols of words; insults are listed words, or word beginnings that end in ``*``."""

    def __init__(self, insults: frozenset[str], max_words: int = 300_000) -> None:
        self._insults, self._max = insults, max_words
        self._sizes = sorted({len(x) - 1 for x in insults if x.endswith("*")})

    def __missing__(self, word: str) -> int:
        if len(self) >= self._max:
            self.clear()
        if word in ".!?;\n":
            symbol = END
        elif word in self._insults or any(len(word) > n and f"{word[:n]}*" in self._insults for n in self._sizes):
            symbol = INSULT
        else:
            symbol = CLOSED.get(word, OTHER)
        self[word] = symbol
        return symbol


def clause_counts(text: str, symbols: WordSymbols) -> list[int]:
    """How many clauses of each kind a text has."""
    counts, state = [0] * len(KINDS), 0
    read = bytes(map(symbols.__getitem__, TOKENS.findall(text.lower())))
    if INSULT not in read and THREAT not in read:
        return counts
    for symbol in read.translate(None, bytes([OTHER])) + bytes([END]):
        if symbol == END and KIND[state] is not None:
            counts[KIND[state]] += 1
        state = NEXT[state][symbol]
    return counts
