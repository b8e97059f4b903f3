"""Tests for the corpus pipeline. The email address in these documents is synthetic."""

import random

import pytest

import corpus_pipeline
from hustings.llm import pieces
from tests.llm.corpora import generate_prose, write_corpus
from tests.llm.test_simhash import plain_fingerprint
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
MAX_INT64 = 2**63 - 1


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), [], items=["123 ann example com", None]
    )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(21)
    clean_docs = [
        (n, generate_prose(rng, 90, lang), lang)
        for n, lang in enumerate(["ka", "lu"] * 10)
    ]
    benchmark_item = generate_prose(rng, 3)
    pii_prefix = generate_prose(rng, 5)
    near_duplicate = clean_docs[4][1].upper() + " ka"
    assert (
        plain_fingerprint(near_duplicate) ^ plain_fingerprint(clean_docs[4][1])
    ).bit_count() <= 2
    dirty_docs = [
        (20, "12345 67890", "ka"),
        (21, clean_docs[0][1], "ka"),
        (22, near_duplicate, "ka"),
        (
            23,
            f"{generate_prose(rng, 40)} {benchmark_item} {generate_prose(rng, 40)}",
            "ka",
        ),
        (24, f"{pii_prefix} ann@example.com", None),
        (25, "Η γρήγορη καφέ αλεπού πηδάει πάνω από τον τεμπέλη σκύλο.", "ka"),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, clean_docs + dirty_docs, [benchmark_item])
    )
    assert collect_sorted_rows(
        pieces.decode(result_df).select("doc_id", "decoded")
    ) == [
        *(doc[:2] for doc in clean_docs),
        (24, f"{pii_prefix} [EMAIL]"),
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [4, 5, 5, 5, None]),
        ("simhash_near_dedup", [-1, 1, 4, 5, 5, MAX_INT64, None]),
        ("benchmark_decontamination", [-1, 1, 2, 3, 4, 5, 5, 5, None]),
        ("pii", [-1, 1, 2, 3, 4, 5, 5, 5, MAX_INT64, None]),
        ("sentencepiece", [-1, 1, 2, 3, 4, 5, 5, 5, MAX_INT64, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd_docs, folder, name, kept):
    result_df = STAGES[name](spark, odd_docs, folder)
    ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(result_df.toArrow().select(["doc_id"]))
    ]
    assert ids == kept
    assert name == "sentencepiece" or result_df.dtypes == odd_docs.dtypes


def test_pii_masking_updates_n_chars_only_for_changed_texts(spark, odd_docs, folder):
    changed_df = STAGES["pii"](spark, odd_docs, folder).exceptAll(odd_docs)
    assert collect_sorted_rows(changed_df.select("text", "n_chars")) == [
        ("🙂 \x00 123 [EMAIL]", 15)
    ]


def test_cli_runs_all_stages_on_empty_corpus(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, f"{tmp_path}/ids"])
    corpus_pipeline.main()
    output_df = spark.read.parquet(f"{tmp_path}/ids")
    assert (output_df.columns, output_df.collect()) == (
        ["doc_id", "ids", "n_tokens"],
        [],
    )
