import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings import schemas
from hustings.scratch import new_scratch_path
from hustings.sources.archive import parse_archive_items, with_failure_reason
from hustings.sources.sheets import write_labelled_sheet
from hustings.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    epoch,
    make_archive_response,
    collect_sorted_rows,
    make_snapshot,
)

cells = st.none() | st.text("a,;\"'\\#\n\r\t \x00\x85 \ufeffé🙂", max_size=6)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(cells, cells), min_size=150, max_size=150))
def test_cell_values_round_trip_through_csv(spark, pairs):
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    path = f"{new_scratch_path(spark, 'test')}/sheet.csv"
    write_labelled_sheet(spark.createDataFrame(rows, schemas.LABELLED_POSTS), path)
    expected = [(row_id, text or None, label or None) for row_id, text, label in rows]
    assert (
        collect_sorted_rows(Tables(spark, labelled_posts=path).labelled_posts)
        == expected
    )


def test_reads_submissions_from_json_lines(spark, make_tables, tmp_path):
    record = {
        "post_id": 1,
        "author": "ann",
        "created_utc": epoch("2024-06-29 10:00"),
        "score": 3,
        "title": "Ada",
        "fetched_at": "2024-06-29T10:00:00",
    }
    (tmp_path / "posts.json").write_text(json.dumps(record))
    expected_df = make_tables(submissions=[make_snapshot(1, "Ada", None)]).submissions
    assert_same_rows(
        Tables(spark, submissions=f"{tmp_path}/posts.json").submissions, expected_df
    )


def test_archive_parser_ignores_whitespace_and_extra_fields(make_tables):
    body = '\n{"x": {"data": [1]}, "data": [{}, {"title": "caf\\u00e9", "created_utc": -0.5}]} '
    items_df = parse_archive_items(
        make_tables(
            archive_responses=[make_archive_response(1, body)]
        ).archive_responses
    )
    actual = collect_sorted_rows(items_df.select("item_no", "title", "created_utc"))
    assert actual == [(0, None, None), (1, "café", -1)]


def test_invalid_response_bodies_get_expected_failure_reasons(make_tables):
    # These bodies are deliberately broken for the test.
    expected_reasons = {
        None: "no_body",
        "": "no_body",
        " ": "malformed",
        '{"data": [{"score": 2}': "malformed",
        '{"data": []} trailing': "malformed",
        '{"data": [], "wait": NaN}': "malformed",
        '{"data":[{"score":5,"title":"x"}]}], "more": [1': "malformed",
        '{"data": []}]}': "malformed",
        '{"data": []}, {"data": []}': "malformed",
        "null": "malformed",
        '{"data": 3}': "no_data",
        '{"error": "busy"}': "no_data",
        '{"data": []}': None,
    }
    responses = [
        make_archive_response(response_id, body)
        for response_id, body in enumerate(expected_reasons)
    ]
    classified_df = with_failure_reason(
        make_tables(archive_responses=responses).archive_responses
    )
    assert (
        dict(collect_sorted_rows(classified_df.select("body", "reason")))
        == expected_reasons
    )
    assert parse_archive_items(classified_df).isEmpty()


def test_timestamp_just_below_whole_second_is_rounded_down(make_tables):
    body = (
        '{"data": [{"created_utc": 1719655199.99999999}, {"created_utc": 1.7196552e9}]}'
    )
    items_df = parse_archive_items(
        make_tables(
            archive_responses=[make_archive_response(1, body)]
        ).archive_responses
    )
    assert collect_sorted_rows(items_df.select("created_utc")) == [
        (1719655199,),
        (1719655200,),
    ]


def test_unknown_table_or_missing_location_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown tables: lexikon"):
        Tables(spark, lexikon="somewhere")
    with pytest.raises(ValueError, match="no location was given for the table lexicon"):
        Tables(spark).read("lexicon")
