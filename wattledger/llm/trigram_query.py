"""Derive the trigrams that a text must contain for a regular expression to match in it.

A query is a necessary condition on the lowercased text, following Cox's "Regular Expression
Matching with a Trigram Index". Unsupported constructs are assumed to match anything, which can add
false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax
from typing import Literal

# Alternatives are not enumerated beyond these limits.
_MAX_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (`&`) or OR (`|`) of `terms`, each of which is a trigram or a nested query."""

    operator: Literal["&", "|"]
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery("&", frozenset())

# The analysis result for a subpattern: the exact set of strings it can match, or else a query.
type _Known = frozenset[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query for `pattern`, or `MATCH_ALL` if a match requires no particular trigram."""
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except syntax.error:
        return MATCH_ALL


def _analyze_sequence(items: Iterable[tuple]) -> _Known:
    conjuncts: list[TrigramQuery] = []
    exact_strings = frozenset({""})
    for part in (
        part for opcode, argument in items for part in _analyze_item(opcode, argument)
    ):
        if isinstance(part, TrigramQuery):
            conjuncts += [_to_query(exact_strings), part]
            exact_strings = frozenset({""})
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts.append(_to_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    if not conjuncts:
        return exact_strings
    return TrigramQuery(
        "&", frozenset([*conjuncts, _to_query(exact_strings)]) - {MATCH_ALL}
    )


def _analyze_item(opcode: object, argument) -> Iterator[_Known]:
    """Analyze one item of a parsed pattern, yielding its parts in concatenation order."""
    match opcode:
        case syntax.LITERAL:
            yield _analyze_character_class([(opcode, argument)])
        case syntax.IN:
            yield _analyze_character_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            yield frozenset({""})
        case syntax.SUBPATTERN:
            yield _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            yield _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                yield _analyze_alternation([_analyze_sequence(body), frozenset({""})])
                return
            # Unrolling more than three repeats would add no new trigrams.
            n_unrolled = min(min_repeats, 3)
            yield from [_analyze_sequence(body)] * n_unrolled
            if max_repeats > n_unrolled:
                yield MATCH_ALL
        case _:
            yield MATCH_ALL


def _analyze_character_class(members: Iterable[tuple]) -> _Known:
    """Enumerate only small ASCII classes, since lowercasing other letters can depend on context."""
    characters = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode == syntax.RANGE else (argument, argument)
        if last > 0x7F:
            return MATCH_ALL
        characters.update(
            chr(code_point).lower() for code_point in range(first, last + 1)
        )
    return frozenset(characters) if len(characters) <= _MAX_CLASS_SIZE else MATCH_ALL


def _analyze_alternation(branches: list[_Known]) -> _Known:
    if not any(isinstance(branch, TrigramQuery) for branch in branches):
        return frozenset().union(*branches)
    return _build_or_query(map(_to_query, branches))


def _to_query(known: _Known) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    }
    return _build_or_query(
        TrigramQuery("&", trigrams)
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )


def _build_or_query(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery("|", terms)
