from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from hustings import schemas
from hustings.operators.custom_scoring import (
    sign_count_scorer,
    with_batch_scores,
    with_custom_scores,
)
from hustings.operators.informal_sentiment import informal_scores
from hustings.operators.sentiment import sentence_polarity, text_scores
from hustings.queries.scoring import score_with_full_rule_set
from tests.support import MODIFIERS, post, collect_sorted_rows, make_snapshot

LEXICON = [
    ("good", 1.9, 0.6),
    ("bad", -2.5, 0.4),
    ("death", -2.9, 0.1),
    ("fire", -1.4, 0.2),
    ("doubt", -1.5, 0.7),
    ("no", -1.2, None),
    ("tenth", 0.1, 0.1),
    ("fifth", 0.2, 0.7),
    ("minus", -0.3, 0.7),
    ("well done", 2.1, 0.55),
    (":)", 1.7, 0.9),
    (":(", -1.6, 0.95),
    ("👍", 3.0, 1.0),
]


@pytest.fixture
def score(make_tables):
    def score_texts(scorer, texts):
        tables = make_tables(
            stored_posts=[post(text=text) for text in texts],
            lexicon=LEXICON,
            modifiers=[*MODIFIERS, ("no", 0, 1, True)],
        )
        scored_df = scorer(tables.stored_posts, ["pk", "text"], tables.word_lists)
        return {
            row.text: (row.polarity, row.subjectivity) for row in scored_df.collect()
        }

    return score_texts


def test_sentiment_rules_match_hand_calculated_scores(score):
    expected = {
        "good": (0.4404, 0.6),
        "GOOD": (0.4404, 0.6),
        "not good": (-0.3412, 0.6),
        "not one two three good": (0.4404, 0.6),
        "very good": (0.4927, 0.78),
        "very old good": (0.4902, 0.6),
        "good!!": (0.5399, 0.6),
        "good!!!!!!": (0.6209, 0.6),
        "good?": (0.4404, 0.6),
        "good??": (0.504, 0.6),
        "good but bad": (-0.5859, 0.5),
        "table!": (0.0, 0.0),
        "": (0.0, 0.0),
        None: (0.0, 0.0),
    }
    assert score(text_scores, expected) == expected


def test_boundary_scores_have_no_floating_point_error(score):
    assert score(text_scores, ["tenth fifth minus!"]) == {
        "tenth fifth minus!": (0.0, 0.5)
    }


def test_informal_scores_match_text_scores_for_plain_text(score):
    texts = ["not very good, but bad!!", "good?? bad. good", "nothing", "", None]
    assert score(informal_scores, texts) == score(text_scores, texts)


def test_informal_scores_handle_idioms_emoji_and_negation(score):
    expected = {
        "Well done": 0.4767,
        "well doner": 0.0,
        "the kiss of death": -0.3612,
        "fine :)": 0.4019,
        "see http://a.invalid/(b:)": 0.0,
        "fine🙂": 0.4019,
        "not 😞": 0.2924,
        "👍": 0.6124,
        "kind of good": 0.3832,
        "kind  of\tgood": 0.3832,
        "kiss of\ndeath": -0.3612,
        "kiss of, death": -0.5994,
        "🔥": -0.34,
        "shouldn’t be good": -0.3412,
        "least good": -0.3412,
        "at least good": 0.4404,
        "without a doubt good": 0.4404,
        "never so good": 0.5228,
        "no good": -0.3412,
        "oh no": -0.296,
    }
    assert {
        text: scores[0] for text, scores in score(informal_scores, expected).items()
    } == expected


def test_sentence_polarity_excludes_sentences_about_other_candidates(make_tables):
    tables = make_tables(
        stored_posts=[post(pk="a", text="Ada is bad. Bo is good!\nAda came")]
    )
    polarity_df = sentence_polarity(
        tables.stored_posts, tables.catalog, tables.word_lists
    )
    assert collect_sorted_rows(polarity_df) == [("a", "Ada", 2, -0.5423 / 2)]


def test_custom_scorer_receives_lowercase_text(make_tables):
    tables = make_tables(
        stored_posts=[post(pk="a", text="AAB"), post(pk="b", text=None)]
    )
    scored_df = with_custom_scores(
        tables.stored_posts, lambda text: (text.count("a"), len(text))
    )
    assert collect_sorted_rows(scored_df.select("pk", "polarity", "subjectivity")) == [
        ("a", 2.0, 3.0),
        ("b", None, None),
    ]


def test_model_loads_once_per_task_with_text_and_receives_full_batches(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda texts: [(int(text), len(texts)) for text in texts]

    df = spark.range(75_000, numPartitions=3).selectExpr(
        "id", "if(id < 50000, id, NULL) AS text"
    )
    scored_rows = collect_sorted_rows(
        with_batch_scores(df, load_model, batch_texts=500).drop("text")
    )
    assert scored_rows == [
        (n, n, 500) if n < 50_000 else (n, None, None) for n in range(75_000)
    ]
    assert load_count.value == 2


def test_batches_group_texts_by_length_without_splitting_oversized_text(spark):
    lengths = [0, 400, 5, 3_000, 5, 400, 5, 400]
    df = spark.createDataFrame([("x" * n,) for n in lengths], "text string").coalesce(1)

    def load_model():
        return lambda texts: [(len(text), len(texts)) for text in texts]

    scored_df = with_batch_scores(df, load_model, batch_chars=1_200).drop("text")
    assert collect_sorted_rows(scored_df) == [
        (0, 4),
        *[(5, 4)] * 3,
        *[(400, 3)] * 3,
        (3_000, 1),
    ]
    with pytest.raises(PythonException, match="8 texts got scores of shape"):
        with_batch_scores(df, lambda: lambda texts: [(0, 0)]).collect()


def test_workers_load_large_lexicon_from_shared_storage(make_tables, nothing_is_small):
    tables = make_tables(stored_posts=[post(text="good good bad x")])
    scored_df = with_custom_scores(
        tables.stored_posts, sign_count_scorer(tables.lexicon)
    )
    assert collect_sorted_rows(scored_df.select("polarity", "subjectivity")) == [
        (1 / 3, 3 / 4)
    ]


def test_scoring_supports_large_custom_idiom_table_and_custom_emoji(spark, make_tables):
    expected = {
        "the\n19999th  hour": 0.4588,
        "the 20000th hour": 0.0,
        "kiss of death": 0.25,
        "very 🦄": 0.4927,
        "❤": -0.5423,
        "🐻‍❄️": -0.5423,
    }
    tables = make_tables(
        submissions=[make_snapshot(*pair) for pair in enumerate(expected)]
    )
    data_dir = Path(tables.location("lexicon")).parent
    idioms = [(f"The {number}th hour", Decimal(2)) for number in range(20_000)]
    idioms.append(("kiss of death", Decimal(1)))
    spark.createDataFrame(idioms, schemas.IDIOMS).write.parquet(
        f"{data_dir}/idioms.parquet"
    )
    csv_lines = [
        "emoji,description",
        "🦄,Good omen",
        "🐻‍❄️,bad weather",
        "❤\ufe0f,so bad",
    ]
    (data_dir / "emoji.csv").write_text("\n".join(csv_lines), "utf-8")
    scored_df = score_with_full_rule_set(
        spark, tables.relocated("emoji", f"{data_dir}/emoji.csv")
    )
    assert [polarity for _, polarity, _ in collect_sorted_rows(scored_df)] == list(
        expected.values()
    )
