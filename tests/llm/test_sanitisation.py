"""Sanitisation tests. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product
from unittest import mock

import pytest

from hustings.llm import disclosure, queries
from hustings.llm.disclosure import DisclosurePolicy, find_disclosing_terms
from hustings.scratch import Workspace
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows, shuffles


def extract_digits(value):
    return list(map(int, re.findall("[0-9]", value)))


def passes_luhn(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"aZ@.-+ ()_19\n🙂é",
    *("ann@example.com", "@b.c", "10.0.0.1", "256", "0000255", "+1 (555) 010-0000"),
    *("4111 1111 1111 1111", "4111-1111-1111-1112", "1234567"),
]


@pytest.fixture
def village(spark):
    """Build a corpus where "Quenby" strongly and "oboist" moderately predicts one email address."""
    return documents(
        spark,
        [
            *(f"Ask the oboist Quenby at q@example.com{'!' * n}" for n in range(9)),
            "Ask Quenby",
            *(f"Ask the oboist at {n}" for n in range(6)),
            "Ask Zelda at z@example.com",
            "Ask Zelda at z@example.com",
            *(f"Ask the baker at {n}" for n in range(182)),
        ],
    )


def test_disclosure_is_mutual_information_over_information_content(spark, village):
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_rows(
            find_disclosing_terms(
                village, DisclosurePolicy(generalise_from=0.1), workspace
            )
        )
    assert actual == [
        (term, count, pytest.approx(math.log(200 / count) / math.log(200 / 9)))
        for term, count in [("oboist", 15), ("quenby", 10)]
    ]


def reference_disclosures(texts, min_texts, threshold):
    email_pattern = re.compile(r"\w+@example\.com")
    entity_doc_freq = Counter()
    term_doc_freq = Counter()
    cooccurrences = Counter()
    redacted_cooccurrences = Counter()
    for text, copies in Counter(texts).items():
        entities = set(email_pattern.findall(text))
        terms = set(re.findall(r"\w+", text))
        entity_doc_freq.update(dict.fromkeys(entities, copies))
        term_doc_freq.update(dict.fromkeys(terms, copies))
        cooccurrences.update(dict.fromkeys(product(entities, terms), copies))
        redacted_cooccurrences.update(
            product(entities, set(email_pattern.sub(" ", text).split()))
        )
    max_scores = {}
    for entity, term in (
        pair for pair, count in redacted_cooccurrences.items() if count >= min_texts
    ):
        information_content = math.log(len(texts) / entity_doc_freq[entity])
        score = (
            1
            + math.log(cooccurrences[entity, term] / term_doc_freq[term])
            / information_content
        )
        max_scores[term] = max(score, max_scores.get(term, -math.inf))
    return [
        (term, term_doc_freq[term], pytest.approx(max_scores[term]))
        for term in sorted(max_scores)
        if max_scores[term] >= threshold
    ]


@pytest.mark.parametrize(
    ("min_texts", "threshold"),
    [(1, -math.inf), (2, -math.inf), (3, -math.inf), (2, 0.61)],
)
def test_disclosures_match_document_level_reference_counts(
    spark, nothing_is_small, min_texts, threshold
):
    rng = random.Random(5)
    fragments = [f"w{n}" for n in range(300)] + [f"w{n}@example.com" for n in range(25)]
    fragments += [
        "one@example.com twin@example.com",
        "sure@example.com sure",
        "always together",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(80)]
    texts += rng.choices(texts, k=30)
    policy = DisclosurePolicy(generalise_from=threshold, min_texts=min_texts)
    with Workspace(spark, "test") as workspace, mock.patch.object(
        disclosure, "_BLOCK", 3
    ):
        actual = collect_sorted_rows(
            find_disclosing_terms(documents(spark, texts), policy, workspace)
        )
    assert actual == reference_disclosures(texts, min_texts, threshold) != []


def test_scales_to_long_lists_of_recurring_addresses(spark):
    staff, roster = (
        " ".join(f"{u}{n}@example.com {u}x{n}" for n in range(8_000)) for u in "ab"
    )
    notes = [f"ax{n} wrote from a{n}@example.com" for n in range(8_000)]
    docs = documents(spark, [staff, *notes, roster, f"{roster} again"])
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_rows(
            find_disclosing_terms(docs, DisclosurePolicy(), workspace)
        )
    assert actual == sorted((f"{u}x{n}", 2, 1.0) for u in "ab" for n in range(8_000))


def test_shuffle_size_is_linear_in_entries_for_overlapping_address_lists(spark):
    rng = random.Random(6)
    shuffle_row_counts = []
    original_save = Workspace.save
    entries = [f"name{n} the u{n}@example.com" for n in range(1_000)]
    texts = [" ".join(rng.sample(entries, 500)) for _ in range(20)] + ["the"] * 200

    def save_and_record_shuffles(workspace, df):
        shuffle_row_counts.extend(count for _, count in shuffles(df))
        return original_save(workspace, df)

    with mock.patch.object(Workspace, "save", save_and_record_shuffles), Workspace(
        spark, "test"
    ) as workspace:
        actual = collect_sorted_rows(
            find_disclosing_terms(
                documents(spark, texts), DisclosurePolicy(), workspace
            )
        )
    assert [term for term, *_ in actual] == sorted(f"name{n}" for n in range(1_000))
    assert sum(shuffle_row_counts) < 4 * 20 * 500
