from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    lit,
    repeat,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from hustings.functions import dates, exact, keys, text
from tests.support import epoch, utc, words_of

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column, schema, rows):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@few_examples
@given(st.lists(st.text("aZ9' \t\n.!_-éÉñЫ選½’\u00a0\u0301🙂\U0001d400"), min_size=30))
def test_words_tokenizes_runs_of_letters_numbers_and_apostrophes(spark, texts):
    actual = evaluate(
        spark, text.words("t"), "t STRING", [(t,) for t in [*texts, None]]
    )
    assert actual == [*map(words_of, texts), []]


def test_words_returns_all_tokens_for_long_text(spark):
    word_count = size(text.words(repeat(lit("añb "), 200_000)))
    assert spark.range(1).select(word_count).first()[0] == 200_000


def test_sentence_split_preserves_punctuation(spark):
    actual = evaluate(spark, text.sentences("t"), "t STRING", [("A. B!! 3.5?\nC?D",)])
    assert actual == [["A.", "B!!", "3.5?", "C?D"]]


def test_live_and_backfill_text_handle_bodies_differently(spark):
    cases = {
        None: ["T", "T"],
        "": ["T", "T"],
        "🙂": ["T", "T: 🙂"],
        "ok": ["T: ok", "T: ok"],
        "[removed]": ["T: [removed]", "T"],
        "a[deleted]b": ["T: a[deleted]b", "T: ab"],
        "[del[removed]eted]": ["T: [del[removed]eted]", "T"],
        "[rem[deleted]oved]": ["T: [rem[deleted]oved]", "T: [removed]"],
    }
    text_variants = array(text.live_text(), text.backfill_text())
    rows = [("T", body) for body in cases]
    assert evaluate(
        spark, text_variants, "title STRING, selftext STRING", rows
    ) == list(cases.values())


def test_weeks_start_on_sunday(spark):
    rows = [(date(2024, 6, 29),), (date(2024, 6, 30),), (date(2025, 1, 1),)]
    week_starts = evaluate(spark, dates.week_start("d"), "d DATE", rows)
    assert week_starts == [date(2024, 6, 23), date(2024, 6, 30), date(2024, 12, 29)]


def test_post_key_uses_utc_even_in_session_timezone_dst_gap(spark):
    timestamps = ["2024-03-10 02:30:00", "2024-06-29 10:00:00.9", "1969-12-31 23:59:59"]
    key = keys.post_key(lit("u1"), "t", lit("A"))
    actual = evaluate(spark, key, "t TIMESTAMP", [(utc(ts),) for ts in timestamps])
    assert actual == [f"u1_{ts[:19]}_A" for ts in timestamps]


def test_utc_ntz_conversion_round_trips(spark):
    utc_ntz = dates.to_utc_ntz(timestamp_seconds("s"))
    round_trip = struct(utc_ntz, unix_seconds(dates.from_utc_ntz(utc_ntz)))
    epoch_seconds = epoch("2024-11-03 08:30")
    assert evaluate(spark, round_trip, "s LONG", [(epoch_seconds,)]) == [
        (datetime(2024, 11, 3, 8, 30), epoch_seconds)
    ]


def test_extracts_month_from_primary_key(spark):
    rows = [("a_2023-01_2024-06-29 10:00:00_A",), ("legacy",)]
    assert evaluate(spark, keys.key_month("pk"), "pk STRING", rows) == [
        "2024-06",
        "none",
    ]


def test_day_range_bounds_are_inclusive(spark):
    day_range = dates.DayRange(date(2024, 6, 1), date(2024, 9, 29))
    start = epoch("2024-06-01")
    end = epoch("2024-09-30")
    rows = [(start - 1,), (start,), (end - 1,), (end,)]
    assert evaluate(spark, day_range.holds("s"), "s LONG", rows) == [
        False,
        True,
        True,
        False,
    ]
    windows = spark.range(1).select(day_range.windows()).collect()
    assert windows[-1] == (121, date(2024, 9, 29), date(2024, 9, 30))


def test_day_range_rejects_start_date_after_end_date():
    with pytest.raises(ValueError, match="after the end"):
        dates.DayRange(date(2024, 6, 2), date(2024, 6, 1))


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(2**62), 2**62), st.integers(-(2**62), 2**62)),
        min_size=30,
    )
)
def test_share_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    def reference_share(numerator, denominator):
        if denominator == 0:
            return None
        thousandths = int(abs(Fraction(1000 * numerator, denominator)) + Fraction(1, 2))
        return (thousandths if numerator * denominator > 0 else -thousandths) / 1000

    pairs = [
        *pairs,
        (1001, 2000),
        (-1001, 2000),
        (1001 * 10**15 - 1, 2 * 10**18),
        (1, 0),
    ]
    actual = evaluate(spark, exact.rounded_share("n", "d"), "n LONG, d LONG", pairs)
    assert actual == [reference_share(*pair) for pair in pairs]


def test_reported_accuracy_rounds_half_to_even(spark):
    rounded = exact.rounded_ratio_half_even("n", "d", 2)
    assert evaluate(spark, rounded, "n LONG, d LONG", [(165, 200), (167, 200)]) == [
        0.82,
        0.84,
    ]
