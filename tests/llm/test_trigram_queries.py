import random
import re

import pytest

from hustings.llm.secret_scan import RULES
from hustings.llm.trigram_queries import Query, build_trigram_query


def matches_query(query: Query, text: str) -> bool:
    lowercased = text.encode().lower().decode()
    return all(trigram in lowercased for trigram in query.trigrams) and all(
        any(matches_query(option, text) for option in choice)
        for choice in query.choices
    )


def make_query(*trigrams, either=()):
    choices = (
        [frozenset(make_query(*option.split()) for option in either)] if either else []
    )
    return Query(frozenset(trigrams), frozenset(choices))


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AKIA[A-Z0-9]+", make_query("aki", "kia")),
        ("abc.*Édf", make_query("abc", "Édf")),
        ("abc[de]", make_query("abc", either=["bcd", "bce"])),
        ("(abcd|xyz)s?", make_query(either=["abc bcd", "xyz"])),
        ("(abc)?def", make_query("def")),
        (r"^a(?=b)b\bc{2,}d", make_query("abc", "bcc", "ccd")),
        ("x{40}", make_query("xxx")),
    ],
)
def test_builds_expected_trigram_query(pattern, expected):
    assert build_trigram_query(pattern) == expected


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)*", r"ab\wcd", "a[^b]c"]
)
def test_pattern_without_required_trigram_yields_match_all_query(pattern):
    assert not build_trigram_query(pattern)


@pytest.mark.parametrize(
    "pattern",
    [
        "[a[bc]]def",
        "[a&&b]cde",
        r"abc\v",
        r"\0101bcd",
        r"\Qabc\E",
        "(?iu)élan",
        r"key\p{L}",
    ],
)
def test_java_specific_regex_syntax_yields_match_all_query(pattern):
    assert not build_trigram_query(pattern)


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]


def random_pattern(rng, depth=0):
    def generate_subpattern():
        atoms = ["a", "b", "c", "A", "ab", "bca", "cab", "[ab]", "[^a]", ".", r"\w"]
        atom = rng.choice(atoms)
        if depth < 2 and rng.random() < 0.3:
            alternatives = (
                random_pattern(rng, depth + 1) for _ in range(rng.randint(1, 3))
            )
            return f"({rng.choice(['', '', '?=', '?!', '?>', '?i:'])}{'|'.join(alternatives)})"
        return f"(?:{atom})" + rng.choice(
            [""] * 8 + ["?", "*", "+", "{2}", "{4}", "{1,2}+"]
        )

    return "".join(generate_subpattern() for _ in range(rng.randint(1, 4)))


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbccA", k=rng.randint(0, 12))) for _ in range(300)]
    matched_count = rejected_count = 0
    for pattern in (random_pattern(rng) for _ in range(1_500)):
        query = build_trigram_query(pattern)
        compiled = re.compile(pattern)
        for text in texts if query else []:
            is_match = bool(compiled.search(text))
            is_candidate = matches_query(query, text)
            assert is_candidate or not is_match, (pattern, text)
            matched_count = matched_count + is_match
            rejected_count = rejected_count + (not is_candidate)
    assert matched_count > 3_000 and rejected_count > 100_000
