import random
import re
from itertools import product

from hustings.llm import queries
from hustings.llm.repeated_spans import SpanConfig, remove_repeated_spans
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_prose,
    read_column,
    words,
)

THREE_SENTENCES = SpanConfig(sentences=3, min_chars=0, ample_chars=10**9)
ANY_PASSAGE = SpanConfig(passage_words=50)


def remove_repeated_triples(texts):
    seen, results = set(), []
    for text in texts:
        sentences, duplicate_indices = re.findall(r"[^.]+\.\s*", text), set()
        for i in range(len(sentences) - 2):
            span = tuple(sentence.strip() for sentence in sentences[i : i + 3])
            duplicate_indices |= {i, i + 1, i + 2} if span in seen else set()
            seen.add(span)
        results.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    return results


def test_span_removal_matches_reference_implementation(spark):
    rng = random.Random(5)
    pool = [generate_prose(rng, 1, "ру") for _ in range(14)]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(150)]
    result = remove_repeated_spans(
        documents(spark, texts).repartition(5), THREE_SENTENCES
    )
    assert collect_by_doc_id(result, "text") == remove_repeated_triples(texts) != texts


def test_removes_entire_shared_passage_from_all_but_first_document(spark):
    rng = random.Random(6)
    passage = f"Ka. {generate_prose(rng, 6)} Ti. Ko."
    unique_parts = [
        (generate_prose(rng, 3), generate_prose(rng, 3)) for _ in range(300)
    ]
    variants = [passage, *[passage.replace(". ", ".\n\n")] * 299]
    texts = [
        f"{prefix} {shared} {suffix}"
        for (prefix, suffix), shared in zip(unique_parts, variants)
    ]
    result = remove_repeated_spans(documents(spark, texts).repartition(3))
    assert collect_by_doc_id(result, "text") == [
        texts[0],
        *map(" ".join, unique_parts[1:]),
    ]
    start = len(unique_parts[1][0]) + 1
    assert collect_by_doc_id(result, "removed")[:2] == [
        [],
        [(start, start + len(variants[1]) + 1)],
    ]


def test_keeps_short_common_phrases_and_removes_long_duplicate_sentence(spark):
    phrases = "Yes. No. Thank you. "
    long_sentence = "very " * 50 + "long。"
    texts = [
        f"{phrases}First.",
        f"{phrases}Second.",
        f"{long_sentence}甲",
        f"乙。{long_sentence}丙",
    ]
    assert collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts)), "text"
    ) == [*texts[:3], "乙。丙"]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(random.Random(7), 8)
    rows = [(None, text), (3, text), (3, text), (9, text), (9, text)]
    result = remove_repeated_spans(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert sorted((row.doc_id or 99, row.text) for row in result.collect()) == [
        *[(3, text)] * 2,
        *[(9, "")] * 2,
        (99, ""),
    ]


def test_removes_thousands_of_spans_from_one_document(spark):
    rng = random.Random(8)
    passage = generate_prose(rng, 4)
    unique_sentences = [f"Verse {number} 🙂." for number in range(3_000)]
    text = " ".join(f"{sentence} {passage}" for sentence in unique_sentences)
    (row,) = remove_repeated_spans(documents(spark, [text])).collect()
    assert row.text.strip() == " ".join(
        [unique_sentences[0], passage, *unique_sentences[1:]]
    )


def test_query_empties_later_duplicates_and_counts_removed_chars(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    seen = set()
    rows = sorted(queries.sentence_span_dedup(spark, sample_dir).collect())
    for row in rows:
        original = texts[row.doc_id]
        assert len(row.text) + row.removed_chars == len(original)
        assert row.text == "" or original not in seen or len(original) < 250
        seen.add(original)
    assert 0.7 < sum(row.removed_chars == 0 for row in rows) / len(texts) < 1


def find_minimal_spans(lengths):
    """Yield each sentence's shortest forward and backward spans that meet the length threshold."""
    for start, step in product(range(len(lengths)), (1, -1)):
        indices = []
        for i in range(start, len(lengths) if step == 1 else -1, step):
            indices.append(i)
            if sum(lengths[j] for j in indices) >= (120 if len(indices) >= 3 else 180):
                yield tuple(sorted(indices))
                break


def test_query_removes_same_sentences_as_reference_implementation(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    seen = set()
    expected = []
    for _, text in sorted(texts.items()):
        sentences = re.findall(r"(?=\S).*?(?:[.!?][^\w\s,;:]{0,8}\s|\n|\Z)\s*", text)
        duplicate_indices = set()
        for indices in sorted(
            set(
                find_minimal_spans(
                    [len(" ".join(sentence.split())) for sentence in sentences]
                )
            )
        ):
            span = "".join(word for i in indices for word in sentences[i].split())
            duplicate_indices.update(indices if span in seen else ())
            seen.add(span)
        retained_sentences = (
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        expected.append(text.removesuffix(text.lstrip()) + "".join(retained_sentences))
    assert (
        collect_by_doc_id(queries.sentence_span_dedup(spark, sample_dir), "text")
        == expected
    )


def test_sentence_boundaries_allow_trailing_quotes_and_markup(spark):
    shared = 'He said "go." **Really!** Yes, e.g., at 1.5 sharp? '
    texts = [f"One.\n{shared}Two", f"Three.) {shared}Four"]
    result = remove_repeated_spans(documents(spark, texts), THREE_SENTENCES)
    assert collect_by_doc_id(result, "text") == [texts[0], "Three.) Four"]


def generate_run_on_text(rng, count):
    """Generate words with so few sentence breaks that a passage often has no full sentence span."""
    boundary_rate = rng.choice([0, 0.02, 0.05, 0.1])
    terminators = [". ", "!\n", "\n\n", "。", '?" ']
    return [
        word
        + rng.choice(
            terminators if rng.random() < boundary_rate else [" ", " ", "\u00a0", " \t"]
        )
        for word in words(rng, count, "ру")
    ]


def test_detects_repeated_51_word_passage_regardless_of_sentence_boundaries(spark):
    rng = random.Random(9)
    passages = ["".join(generate_run_on_text(rng, 51)) for _ in range(300)]
    parts = [
        (
            "".join(generate_run_on_text(rng, rng.randint(0, 60))) + f"🙂{n} ",
            passage,
            f"{n} goes on.",
        )
        for n, passage in enumerate(passages * 2)
    ]
    docs = documents(spark, list(map("".join, parts))).repartition(4)
    removed = collect_by_doc_id(remove_repeated_spans(docs, ANY_PASSAGE), "removed")
    assert not any(removed[:300]) and all(removed[300:])
    for (prefix, passage, _), spans in zip(parts[300:], removed[300:]):
        assert len(prefix) <= spans[0].start and spans[-1].end <= len(prefix + passage)


def test_keeps_sentence_that_only_shares_prefix_with_earlier_sentence(spark):
    rng = random.Random(10)
    shared = [" ".join(words(rng, 70)) + "." for _ in range(40)]
    unique_sentences = [f"It is the {n}th time." for n in range(80)]
    texts = list(map(" ".join, zip(shared * 2, unique_sentences)))
    result = remove_repeated_spans(documents(spark, texts), ANY_PASSAGE)
    assert collect_by_doc_id(result, "text") == texts[:40] + unique_sentences[40:]


def test_long_single_word_repetition_yields_one_removed_span(spark):
    (row,) = remove_repeated_spans(
        documents(spark, ["ka " * 300_000]), ANY_PASSAGE
    ).collect()
    first_span_words, remainder = 34, 300_000 % 34
    assert len(row.removed) == 1 and row.text == "ka " * (first_span_words + remainder)


def test_texts_without_repeated_spans_are_unchanged(spark):
    rng = random.Random(11)
    sentences = (" ".join(words(rng, rng.randint(30, 38))) + "." for _ in range(3_000))
    texts = list(map(" ".join, zip(*[sentences] * 10)))
    assert (
        collect_by_doc_id(
            remove_repeated_spans(documents(spark, texts), ANY_PASSAGE), "text"
        )
        == texts
    )
