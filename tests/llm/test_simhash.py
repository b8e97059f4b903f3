import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hustings.llm import queries
from hustings.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from hustings.scratch import Workspace
from tests.llm.corpora import collect_by_doc_id, documents, words, write_corpus
from tests.support import collect_sorted_rows


def plain_fingerprint(text):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    group_ids = list(range(len(fingerprints)))
    for (a, first), (b, second) in combinations(enumerate(fingerprints), 2):
        if (first ^ second).bit_count() <= 2 and group_ids[a] != group_ids[b]:
            target_id, source_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                target_id if group_id == source_id else group_id
                for group_id in group_ids
            ]
    return group_ids


@pytest.fixture(scope="module")
def drifting_texts():
    """Generate chains of single-word edits, with exact duplicates making up a third of the texts."""
    rng = random.Random(11)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "ONE\x0btwo",
        "É a b",
        "é a b",
        "a\xa0b c d",
    ]
    for _ in range(8):
        tokens = words(rng, 1_000)
        for _ in range(25):
            tokens[rng.randrange(1_000)] = words(rng, 1)[0]
            texts.append(" ".join(tokens))
    texts += [texts[-1]] * 110
    rng.shuffle(texts)
    return texts


def test_query_matches_brute_force_pairwise_comparison(spark, drifting_texts, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(n, text, None) for n, text in enumerate(drifting_texts)]
    )
    fingerprints = list(map(plain_fingerprint, drifting_texts))
    groups = reference_groups(fingerprints)
    expected = [(n, f"{value:016x}", groups[n]) for n, value in enumerate(fingerprints)]
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected
    assert len(set(groups)) < len(set(fingerprints)) / 2


def test_keeps_min_id_per_group_without_small_input_optimisations(
    spark, drifting_texts, nothing_is_small
):
    deduplicated = drop_near_duplicates(documents(spark, drifting_texts))
    canonical_ids = sorted(
        set(reference_groups(list(map(plain_fingerprint, drifting_texts))))
    )
    assert collect_by_doc_id(deduplicated, "text") == [
        drifting_texts[doc_id] for doc_id in canonical_ids
    ]


@pytest.mark.parametrize(
    ("distance", "capacity"), [(0, 256), (1, 256), (2, 4), (3, 16), (4, 256)]
)
def test_finds_all_similar_pairs_in_oversized_buckets(spark, distance, capacity):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (0, -1, rng.getrandbits(63), -rng.getrandbits(63)):
        for _ in range(200):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    with Workspace(spark, "test") as workspace:
        pairs = find_similar_pairs(workspace.save(df), distance, workspace, capacity)
        assert collect_sorted_rows(pairs) == expected


def test_edge_case_rows_are_grouped_and_deduplicated_by_text_only(odd_docs):
    groups = near_duplicate_groups(odd_docs).select("doc_id", "component_id")
    self_assigned = [(doc_id, doc_id) for doc_id in (4, 5, 5, 5, 2**63 - 1, None)]
    assert collect_sorted_rows(groups) == [
        (-1, -1),
        (1, 1),
        (2, 1),
        (3, 1),
        *self_assigned,
    ]
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (n,) for n in (-1, 1, 4, 5, 5, 2**63 - 1, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
