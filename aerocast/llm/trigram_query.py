"""Which trigrams a text must hold for a regular expression to match it.

A query is a trigram, ``("and", queries)``, ``("or", queries)``, or ``ANY`` if nothing is
required. Trigrams are in lower case, so that one index serves either case.
"""

from __future__ import annotations

from itertools import product
from re import _constants as kinds
from re import _parser as parser

ANY = ("and", ())
MOST_STRINGS = 16


def trigram_query(pattern: str) -> tuple | str:
    return _sequence(parser.parse(pattern))


def trigrams(query: tuple | str) -> set[str]:
    """All trigrams that a query asks for."""
    return {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


def _all_of(parts) -> tuple | str:
    parts = tuple(dict.fromkeys(p for p in parts if p != ANY))
    return parts[0] if len(parts) == 1 else ("and", parts)


def _any_of(parts) -> tuple | str:
    parts = tuple(dict.fromkeys(parts))
    return ANY if ANY in parts or not parts else parts[0] if len(parts) == 1 else ("or", parts)


def _of_strings(strings: set[str]) -> tuple | str:
    return _any_of(_all_of(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings))


def _strings(kind, value) -> set[str] | None:
    """Every string that a part can match, if these are few."""
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is kinds.SUBPATTERN:
        return _joined(value[-1])
    if kind is kinds.BRANCH:
        options = [_joined(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT) and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return {""} if kind in (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT) else None


def _joined(parts) -> set[str] | None:
    found = {""}
    for kind, value in parts:
        strings = _strings(kind, value)
        if strings is None or len(found) * len(strings) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, strings)}
    return found


def _sequence(parts) -> tuple | str:
    needed, run = [], {""}
    for kind, value in parts:
        strings = _strings(kind, value)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        needed.append(_of_strings(run))
        run = strings if strings is not None else {""}
        if strings is None:
            needed.append(_inner(kind, value))
    return _all_of([*needed, _of_strings(run)])


def _inner(kind, value) -> tuple | str:
    if kind is kinds.SUBPATTERN:
        return _sequence(value[-1])
    if kind is kinds.BRANCH:
        return _any_of(_sequence(option) for option in value[1])
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT) and value[0] > 0:
        return _sequence(value[2])
    return ANY
