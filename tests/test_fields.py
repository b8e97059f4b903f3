import json
import random
from collections import defaultdict
from datetime import date

from hustings.analytics.fields import approval_by_fields, profile_json_fields
from hustings.functions.dates import DayRange
from hustings.session import temporary_settings
from hustings.sources.archive import VARIANT_SETTINGS, ExtraField, parse_archive_items
from tests.support import (
    assert_same_rows,
    make_archive_item,
    make_archive_response,
    collect_sorted_rows,
)

DECLARED_FIELDS = {"post_id", "author", "created_utc", "score", "title", "selftext"}
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
# The last four bodies are intentionally malformed and must produce no rows.
BODIES = [
    '{"data": [{"a": 1, "\\u0061": {"b": null, "b": []}, "a.b": [], "A": 1e999, "": {"": -0.0}}]}',
    '{"data": [{"x": 1}], "data": [{}, {"score": 3, "big": %d, "s": "{\\"no\\": 1}"}]}'
    % 10**50,
    '{"data": [{"deep": %s}]}' % ("[" * 7 + "true" + "]" * 7),
    '{"data": [{"cut": 1}, {"off"',
    '{"data": [{"trailing": 1}]} <html>',
    '{"data": {"not": "an array"}}',
    '[{"data": [{"wrapped": 1}]}]',
]


def walk_field_types(value, path=None):
    if isinstance(value, dict):
        children = [
            (name if path is None else f"{path}.{name}", value[name]) for name in value
        ]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, JSON_TYPE_NAMES.get(type(child), "number")
        yield from walk_field_types(child, child_path)


def random_object(rng, depth=0):
    def random_value(depth):
        type_index = rng.randrange(8 if depth < 3 else 6)
        if type_index == 7:
            return random_object(rng, depth + 1)
        scalars = [None, True, 7, 2.5, "text", "[1]"]
        return (
            scalars[type_index]
            if type_index < 6
            else [random_value(depth + 1) for _ in range(rng.randrange(4))]
        )

    names = rng.sample(
        ["a", "b", "a.b", "a[]", "é🙂", "\uffff", "A", ""], rng.randrange(4)
    )
    return {name: random_value(depth) for name in names}


def test_field_profile_matches_python_reference(make_tables):
    rng = random.Random(1)
    random_bodies = [
        json.dumps({"data": [random_object(rng) for _ in range(9)]}) for _ in range(40)
    ]
    posts_by_field = defaultdict(list)
    for response_id, body in enumerate(random_bodies + BODIES[:3]):
        for position, post in enumerate(json.loads(body)["data"]):
            for field in walk_field_types(post):
                posts_by_field[field].append((response_id, position))
    expected = [
        (
            path,
            json_type,
            path in DECLARED_FIELDS,
            len(posts),
            len(set(posts)),
            posts[0][0],
        )
        for (path, json_type), posts in posts_by_field.items()
    ]
    responses = [
        make_archive_response(*id_and_body)
        for id_and_body in enumerate([*random_bodies, *BODIES, None, ""])
    ]
    actual_df = profile_json_fields(
        make_tables(archive_responses=responses).archive_responses
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_extra_fields_become_columns_without_dropping_posts(spark, make_tables):
    posts = [
        {"n": 3, "media": {"sizes": [1, 2]}},
        {"n": "many", "media": "none"},
        {"n": None},
        {},
    ]
    bodies = [posts, '{"data": [{"n": 1, "n": 2}]}', *BODIES, None]
    responses = [
        make_archive_response(*id_and_body) for id_and_body in enumerate(bodies)
    ]
    responses = make_tables(archive_responses=responses).archive_responses
    extra_fields = {
        "n": ExtraField("n", "INT"),
        "height": ExtraField("media.sizes[1]", "DOUBLE"),
    }
    assert_same_rows(
        parse_archive_items(responses, extra_fields).drop(*extra_fields),
        parse_archive_items(responses),
    )
    with temporary_settings(spark, VARIANT_SETTINGS):
        actual_df = parse_archive_items(responses, extra_fields).dropna(
            "all", subset=list(extra_fields)
        )
        assert collect_sorted_rows(actual_df.select("response_id", *extra_fields)) == [
            (0, 3, 2.0),
            (1, 2, None),
        ]


def test_approval_by_fields_deduplicates_posts_and_keeps_null_group(make_tables):
    def make_forum_item(forum, replies, *args, **kwargs):
        return make_archive_item(*args, **kwargs) | {"forum": forum, "replies": replies}

    initial_items = [
        make_forum_item("news", 1, "good", score=2),
        make_forum_item("news", 5, "bad", author="bob"),
    ]
    duplicate_items = [
        make_archive_item("good", score=9),
        make_forum_item("news", 4, "good", score=9),
    ]
    other_items = [
        make_archive_item("bad", author="cat"),
        make_forum_item("chat", 7, "lovely", author="dan"),
    ]
    responses = [
        make_archive_response(*id_and_body)
        for id_and_body in enumerate([initial_items, duplicate_items, other_items])
    ]
    tables = make_tables(archive_responses=responses)
    actual_df = approval_by_fields(
        tables.archive_responses,
        tables.word_lists,
        DayRange(date(2024, 6, 1), date(2024, 6, 30)),
        by={"forum": ExtraField("forum")},
        summed={"replies": ExtraField("replies", "INT")},
    )
    assert collect_sorted_rows(actual_df) == [
        ("Ada", "news", 2, 9, 12, 9, 0.75),
        ("Ada", None, 1, 0, 3, None, 0.0),
    ]
