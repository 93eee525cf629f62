"""Derive a Boolean trigram query that every text matching a regular expression satisfies.

Literals, small character classes and alternations are expanded into the small set of strings that
a segment of the pattern can match. A text must then contain all trigrams of one of these strings.
Any other construct ends the segment and adds no constraint, so the query can have false positives
but no false negatives. Trigrams are lowercase ASCII, so one index serves patterns in either case.

Patterns are parsed with ``re._parser``, a private Python module. It has had that name since 3.11,
and this module is tested with 3.13.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser
from typing import TypeVar

# Maximum number of strings that a pattern segment is expanded into.
MAX_STRINGS = 16
MAX_CLASS_SIZE = 8

T = TypeVar("T")


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Always true if there are none."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def derive_query(pattern: str) -> Query:
    """Return the pattern's trigram query, or ``MATCH_ALL`` if no trigram is required."""
    return _to_query(*_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that the pattern can match."""
    return _parser.parse(pattern, re.ASCII).getwidth()[0]


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def evaluate(
    query: Query,
    get_postings: Callable[[str], T],
    intersect: Callable[[T, T], T],
    union: Callable[[T, T], T],
) -> T:
    """Evaluate the query over the trigrams' postings. The query must not be ``MATCH_ALL``."""
    if isinstance(query, str):
        return get_postings(query)
    results = (
        evaluate(part, get_postings, intersect, union)
        for part in sorted(query.parts, key=repr)
    )
    return reduce(intersect if isinstance(query, AllOf) else union, results)


# Analysis result for a subpattern: the set of strings it can match if known, otherwise a query.
_RegexInfo = tuple[set[str] | None, Query]


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    strings, constraints, is_exact = {""}, [], True
    for node in nodes:
        suffixes, query = _analyze_node(*node)
        if suffixes is not None and len(strings) * len(suffixes) <= MAX_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in suffixes}
        else:
            constraints += [_to_query(strings, MATCH_ALL), query]
            strings, is_exact = suffixes or {""}, False
    if is_exact:
        return strings, MATCH_ALL
    return None, _all_of([*constraints, _to_query(strings, MATCH_ALL)])


def _analyze_node(opcode: object, value) -> _RegexInfo:
    if opcode is op.LITERAL:
        return _analyze_char_class([value])
    if opcode is op.IN and all(
        member_op in (op.LITERAL, op.RANGE) for member_op, _ in value
    ):
        ranges = [(v, v) if member_op is op.LITERAL else v for member_op, v in value]
        if sum(high - low + 1 for low, high in ranges) <= MAX_CLASS_SIZE:
            return _analyze_char_class(
                [code for low, high in ranges for code in range(low, high + 1)]
            )
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is op.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is op.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([({""}, MATCH_ALL), _analyze_sequence(body)])
        if min_repeats:
            info = _analyze_sequence(list(body) * min(min_repeats, 3))
            return info if min_repeats == max_repeats <= 3 else (None, _to_query(*info))
    return None, MATCH_ALL


def _analyze_char_class(code_points: list[int]) -> _RegexInfo:
    return (
        {chr(code).lower() for code in code_points} if max(code_points) < 128 else None
    ), MATCH_ALL


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(strings is not None for strings, _ in branches):
        return set().union(*(strings for strings, _ in branches)), MATCH_ALL
    return None, _any_of(_to_query(*branch) for branch in branches)


def _to_query(strings: set[str] | None, query: Query) -> Query:
    if strings is None:
        return query
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
