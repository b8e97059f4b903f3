from datetime import date

import pytest
from hypothesis import strategies as st
from hustings.analytics import trends
from hustings.functions.opinion import APPROVES, DISAPPROVES
from hustings.operators import approval
from tests.support import assert_same_rows, post, collect_sorted_rows

POSTS = [
    post("A", "2024-06-29 10:00:00", 30, 0.5, 0.1),
    post("A", "2024-06-29 23:59:59", 10, 0.25, 0.4),
    post("A", "2024-06-29 12:00:00", 10, -0.8, 0.0),
    post("A", "2024-06-29 13:00:00", 99, 0.0, 0.1),
    post("A", "2024-06-29 14:00:00", 99, 0.9, 0.5),
    post("A", "2024-06-30 00:00:00", 20, -0.5, 0.2),
    post("A", "2024-07-01 09:00:00", 5, 0.4, 0.3),
    post("A", "2024-07-01 10:00:00", 0, -0.6, 0.3),
    post("A", "2024-07-02 09:00:00", 0, 0.7, 0.3),
    post("B", "2024-07-01 09:00:00", 10, 0.5),
    post("B", "2024-07-01 10:00:00", -2, -0.5),
    post("B", "2024-07-02 09:00:00", 3, 0.5),
    post("B", "2024-07-02 10:00:00", -3, -0.5),
    post("C", "2024-07-01 09:00:00", 1, 0.0149),
    post("C", "2024-07-01 10:00:00", 15, -0.0011),
    post("D", "2024-07-01 09:00:00", 1001, 0.5),
    post("D", "2024-07-01 10:00:00", 999, -0.5),
]


def june(day):
    return date(2024, 6, day)


def july(day):
    return date(2024, 7, day)


@pytest.fixture
def tallies(make_tables):
    return approval.day_tallies(make_tables(stored_posts=POSTS).stored_posts)


def test_daily_approval_matches_hand_computed_values(tallies):
    assert collect_sorted_rows(approval.daily_approval(tallies)) == [
        ("A", june(29), APPROVES, 40, 40, 17.5, 50, 25.5, 0.8, 0.686),
        ("A", june(29), DISAPPROVES, 10, -10, -8.0, 50, 25.5, 0.8, 0.686),
        ("A", june(30), DISAPPROVES, 20, -20, -10.0, 20, 10.0, 0.0, 0.0),
        ("A", july(1), APPROVES, 5, 5, 2.0, 5, 2.0, 1.0, 1.0),
        ("B", july(1), APPROVES, 10, 10, 5.0, 8, 6.0, 1.25, 0.833),
        ("B", july(2), APPROVES, 3, 3, 1.5, 0, 3.0, None, 0.5),
        ("C", july(1), APPROVES, 1, 1, 0.01, 16, 0.03, 0.063, 0.475),
        ("C", july(1), DISAPPROVES, 15, -15, -0.02, 16, 0.03, 0.063, 0.475),
        ("D", july(1), APPROVES, 1001, 1001, 500.5, 2000, 1000.0, 0.501, 0.501),
        ("D", july(1), DISAPPROVES, 999, -999, -499.5, 2000, 1000.0, 0.501, 0.501),
    ]


def test_weekly_and_monthly_approval_are_ratios_of_summed_daily_tallies(tallies):
    assert collect_sorted_rows(
        approval.weekly_approval(tallies).filter("candidate <= 'B'")
    ) == [
        ("A", june(23), 0.8, 50),
        ("A", june(30), 0.2, 25),
        ("B", june(30), 1.625, 8),
    ]
    assert collect_sorted_rows(
        approval.monthly_approval(tallies).filter("candidate = 'A'")
    ) == [
        ("A", june(1), 0.571, 70),
        ("A", july(1), 1.0, 5),
    ]


def test_merged_partial_tallies_match_full_aggregation(make_tables, tallies):
    batches = [
        make_tables(stored_posts=POSTS[start::2]).stored_posts for start in (0, 1)
    ]
    assert_same_rows(
        approval.merge_tallies(*map(approval.day_tallies, batches)), tallies
    )


upvoted_posts = st.builds(
    post,
    candidate=st.sampled_from("AB"),
    at=st.dates(date(2024, 12, 25), date(2025, 1, 6)).map(str),
    votes=st.integers(0, 50),
    polarity=st.integers(-10_000, 10_000).map(lambda units: units / 10_000),
)


def test_register_views_replaces_existing_views(spark, tallies):
    approval.register_views(tallies.limit(0))
    approval.register_views(tallies)
    for name, view in approval.VIEWS.items():
        assert_same_rows(spark.sql(f"SELECT * FROM {name}"), view(tallies))


def test_smoothing_spans_centuries_without_overflow(make_tables):
    days = ["1950-01-01", "2017-11-28", "2017-11-30", "2017-12-05", "2300-01-01"]
    rows = [
        post(at=day, votes=8, polarity=(-1) ** n * 0.5) for n, day in enumerate(days)
    ]
    expected = []
    for as_of_date in map(date.fromisoformat, days):
        weights = [
            (8 * 0.5 ** ((as_of_date - posted_at.date()).days / 7), polarity)
            for _, _, posted_at, _, _, _, polarity, _ in rows
            if posted_at.date() <= as_of_date
        ]
        total_weight = sum(weight for weight, _ in weights)
        approval_weight = sum(weight for weight, polarity in weights if polarity > 0)
        expected.append(
            ("Ada", as_of_date, total_weight, approval_weight / total_weight)
        )
    posts = make_tables(stored_posts=rows).stored_posts
    assert_same_rows(trends.smoothed_approval(posts), expected)
