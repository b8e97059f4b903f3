"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). For each node of a
pattern it computes either the exact set of matching strings, or their prefixes, suffixes and
required trigrams. A query may produce false positives, but never false negatives.

ASCII letters are lowercased, so one index serves case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Larger character classes and string sets are not selective enough to be worth enumerating.
_WIDEST_CLASS, _MOST_STRINGS = 8, 32
# Spark uses Java regexes. Python's parser accepts these constructs but interprets them differently.
_INCOMPATIBLE_ESCAPES = re.compile(r"\\(v|0|\d\d|u[dD])")
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[\^?\]?[^\]]*\[|\(\?[A-Za-z-]*[uUx]")


@dataclass(frozen=True)
class Query:
    """A boolean query that requires all ``trigrams`` and one option from each of ``choices``."""

    trigrams: frozenset[str] = frozenset()
    choices: frozenset[frozenset["Query"]] = frozenset()

    def __bool__(self) -> bool:
        """Return whether the query has any constraints."""
        return bool(self.trigrams or self.choices)

    def __and__(self, other: "Query") -> "Query":
        return Query(self.trigrams | other.trigrams, self.choices | other.choices)

    def vocabulary(self) -> frozenset[str]:
        """Return every trigram needed to evaluate the query."""
        options = (option for choice in self.choices for option in choice)
        return self.trigrams.union(*map(Query.vocabulary, options))


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regex. Java-specific syntax yields an empty query."""
    masked_pattern = re.sub(r"(?s)\\.", "_", pattern)
    if _INCOMPATIBLE_ESCAPES.search(pattern) or _INCOMPATIBLE_SYNTAX.search(
        masked_pattern
    ):
        return Query()
    try:
        parts = syntax.parse(pattern)
    except re.error:
        return Query()
    return _analyze_sequence(parts).loosened().query


def _any_of(options: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping subsumed options and factoring out common trigrams."""
    options = set(options)
    minimal = {
        query
        for query in options
        if not any(query & other == query for other in options - {query})
    }
    if len(minimal) == 1:
        return minimal.pop()
    common = frozenset.intersection(*(option.trigrams for option in minimal))
    choice = frozenset(
        Query(option.trigrams - common, option.choices) for option in minimal
    )
    return Query(common, frozenset([choice]))


def _contains_any_query(strings: Iterable[str]) -> Query:
    def extract_trigrams(string: str) -> frozenset[str]:
        return frozenset(string[i : i + 3] for i in range(len(string) - 2))

    return _any_of(Query(extract_trigrams(string)) for string in strings)


def _limit_affixes(affixes: Iterable[str]) -> frozenset[str]:
    """Return the affixes, or only the empty string (which always matches) if there are too many."""
    affixes = frozenset(affixes)
    return affixes if len(affixes) <= _MOST_STRINGS else frozenset([""])


@dataclass(frozen=True)
class _Matches:
    """Constraints on a match: a prefix in ``starts``, a suffix in ``ends`` and a trigram ``query``.

    If ``is_exact`` is set, both sets hold the complete matches. The defaults impose no constraints.
    """

    starts: frozenset[str] = frozenset([""])
    ends: frozenset[str] = frozenset([""])
    query: Query = Query()
    is_exact: bool = False

    @classmethod
    def exactly(cls, strings: Iterable[str]) -> "_Matches":
        lowercased = frozenset(
            string.translate(_ASCII_LOWERCASE_TABLE) for string in strings
        )
        return cls(lowercased, lowercased, is_exact=True)

    def loosened(self) -> "_Matches":
        if not self.is_exact:
            return self
        prefixes, suffixes = zip(*((string[:2], string[-2:]) for string in self.starts))
        return _Matches(
            frozenset(prefixes), frozenset(suffixes), _contains_any_query(self.starts)
        )

    def followed_by(self, other: "_Matches") -> "_Matches":
        if (
            self.is_exact
            and other.is_exact
            and len(self.ends) * len(other.starts) <= _MOST_STRINGS
        ):
            return _Matches.exactly(
                suffix + prefix for suffix in self.ends for prefix in other.starts
            )
        left, right = self.loosened(), other.loosened()
        prefixes = (prefix + tail for prefix in left.starts for tail in right.starts)
        suffixes = (head + suffix for head in left.ends for suffix in right.ends)
        boundary_strings = _limit_affixes(
            suffix + prefix for suffix in left.ends for prefix in right.starts
        )
        return _Matches(
            (
                _limit_affixes(prefix[:2] for prefix in prefixes)
                if self.is_exact
                else left.starts
            ),
            (
                _limit_affixes(suffix[-2:] for suffix in suffixes)
                if other.is_exact
                else right.ends
            ),
            left.query & right.query & _contains_any_query(boundary_strings),
        )


def _merge_alternatives(options: list[_Matches]) -> _Matches:
    strings = frozenset().union(*(option.starts for option in options))
    if all(option.is_exact for option in options) and len(strings) <= _MOST_STRINGS:
        return _Matches.exactly(strings)
    inexact_options = [option.loosened() for option in options]
    return _Matches(
        _limit_affixes(
            prefix for option in inexact_options for prefix in option.starts
        ),
        _limit_affixes(suffix for option in inexact_options for suffix in option.ends),
        _any_of(option.query for option in inexact_options),
    )


def _analyze_sequence(parts: Iterable[tuple]) -> _Matches:
    return reduce(
        _Matches.followed_by, map(_analyze_node, parts), _Matches.exactly([""])
    )


def _analyze_node(part: tuple) -> _Matches:
    opcode, argument = part
    match opcode.name:
        case "LITERAL":
            return _Matches.exactly([chr(argument)])
        case "IN":
            return _analyze_char_class(argument)
        case "BRANCH":
            return _merge_alternatives(
                [_analyze_sequence(option) for option in argument[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "ATOMIC_GROUP":
            return _analyze_sequence(argument)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, subpattern = argument
            return _analyze_repeat(_analyze_sequence(subpattern), min_count, max_count)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _Matches.exactly([""])
    return _Matches()


def _analyze_char_class(members: list[tuple]) -> _Matches:
    code_points = set()
    for opcode, argument in members:
        if opcode.name == "LITERAL":
            code_points.add(argument)
        elif opcode.name == "RANGE" and argument[1] - argument[0] < _WIDEST_CLASS:
            code_points.update(range(argument[0], argument[1] + 1))
        else:
            return _Matches()
    exact_matches = _Matches.exactly(map(chr, code_points))
    return exact_matches if len(exact_matches.starts) <= _WIDEST_CLASS else _Matches()


def _analyze_repeat(operand: _Matches, min_count: int, max_count: int) -> _Matches:
    if min_count == 0:
        return (
            _merge_alternatives([operand, _Matches.exactly([""])])
            if max_count == 1
            else _Matches()
        )
    # Repetitions beyond the third add no new trigrams.
    num_copies = min(min_count, 3)
    unrolled = reduce(_Matches.followed_by, [operand] * num_copies)
    return unrolled if max_count == num_copies else unrolled.loosened()
