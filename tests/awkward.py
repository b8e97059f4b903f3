"""Small synthetic tables that cover edge cases of valid input.

They include nulls, ties, duplicates, key collisions, calendar boundaries and malformed JSON. The
data is also skewed: one (author, second, candidate) key holds a third of the posts.
"""

import json
import random
from datetime import timedelta

from tests.support import epoch, utc

AUTHORS = [
    "ann",
    "Ann",
    "ann ",
    "bob",
    "bot",
    "",
    "é_1",
    "Ａ",
    "\U0001d400",
    "[deleted]",
    None,
]
CANDIDATES = ["Ada", "Bo", "Cé O'Dee", "ada", " Ada", "Gone"]
TIMES = [
    "2024-02-29 12:00:00",
    "2024-03-10 02:30:00",
    "2024-05-31 23:59:59",
    "2024-06-01 00:00:00",
    "2024-06-29 23:59:59",
    "2024-06-30 00:00:00",
    "2024-07-01 03:00:00",
    "2024-09-29 23:59:59",
    "2024-09-30 00:00:00",
    "2024-11-03 08:30:00",
    "2024-12-31 23:59:59",
    "2025-01-01 00:00:00",
]
CATALOG = [
    (3, "Ada", "ada"),
    (1, "Ada", "  Lovel, ADA "),
    (4, "Ada", "ada ada"),
    (7, "Bo", "bo"),
    (8, "Bo", "lovel"),
    (9, "Cé O'Dee", '"o\'dee"'),
    (10, "Cé O'Dee", "CÉ\n2024"),
    (11, "Cé O'Dee", "Lovel"),
    (12, "Silent", "nobody\\says"),
    (13, None, "tax"),
    (14, "Bo", None),
    (15, "Bo", ""),
    (16, "Bo", " ?! "),
    (17, "", "plan 選挙"),
]
LEXICON = [
    ("good", 1.9, 0.3),
    ("bad", -1.9, 0.7),
    ("vile", -3.125, 0.1),
    ("fine", 0.1, 0.5),
    ("flat", 0, 0),
    ("maybe", None, 0.9),
    ("win", 2.8, None),
    ("blank", None, None),
    ("no", -1.2, 0.2),
    ("but", 0.4, None),
    ("naïve", -0.7, 0.15),
    ("GOOD", 4, 1),
    ("well done", 2, 0.5),
    (":)", 1.7, 0.9),
]
MODIFIERS = [
    ("very", 0.293, 1.3, False),
    ("barely", -0.293, 0.6, None),
    ("hardly", -0.293, 0.8, True),
    ("not", None, None, True),
    ("no", 0, 1, True),
    ("so", 0.293, 9.999, False),
]
WORDS = [
    *(word for word, *_ in LEXICON + MODIFIERS),
    *"Ada ADA Bo bob Lovel O'Dee o’dee Cé 2024 tax Tax taxes plan slang 選挙 half½ a_b 🙂".split(),
    *["ce\u0301", "[removed]", "[del[removed]eted]", "NULL", '"', "\\", "'"],
]
SEPARATORS = [" "] * 8 + [", ", ". ", "! ", "!!", "? ", "??"]
SEPARATORS += ["\n", "\r\n", "\r", "\t", "\u00a0", "-", "  "]
BODIES = [None, "", "x", "🙂", " ", "[removed]", "[deleted]", "[removed] "]
# Deliberately malformed or unusable archive service responses.
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    "<html>busy</html>",
    '[{"data": []}]',
    '{"data": [{"score": 5, "title": "cut"}, {"sco',
    '{"data": [{"score": 5, "title": "unclosed"}]',
    '{"data": [{"score": 5, "title": "trailed"}]} <html>',
    '{"data": []}{"data": []}',
    '{"data": []}, {"data": []}',
    '{"data": []}]}',
    "{'data': []}",
    "{}",
    '{"data": null}',
    '{"data": "none"}',
    '{"data": {"score": 5}}',
    '{"Data": []}',
    '{"meta": {"data": []}}',
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    submissions = _generate_submissions(rng)
    return {
        "submissions": submissions,
        "stored_posts": _generate_stored_posts(rng, submissions),
        "archive_responses": _generate_archive_responses(rng, submissions),
        "labelled_posts": _generate_labelled_posts(rng),
        "entity_queries": CATALOG,
        "lexicon": LEXICON,
        "modifiers": MODIFIERS,
        "job_runs": _generate_job_runs(rng),
    }


def _random_text(rng: random.Random, word_limit: int = 14) -> str:
    length = rng.randrange(word_limit)
    return "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(length))


def _random_epoch_seconds(rng: random.Random) -> int:
    if rng.random() < 0.5:
        return epoch(rng.choice(TIMES))
    return epoch("2024-05-20") + rng.randrange(230 * 86_400)


def _inject_nulls(rng: random.Random, *values) -> list:
    return [None if rng.random() < 0.04 else value for value in values]


def _generate_submissions(rng: random.Random) -> list[tuple]:
    rows = []
    for post_id in range(-5, 600):
        author = rng.choice(AUTHORS)
        created_utc = _random_epoch_seconds(rng)
        title = _random_text(rng, 7)
        for delay_hours in rng.sample([1, 3, 50, 3000], rng.choice([1, 1, 2, 3])):
            body = rng.choice([rng.choice(BODIES), _random_text(rng)])
            fetched_at = utc("1970-01-01") + timedelta(
                hours=created_utc // 3600 + delay_hours
            )
            reported_created_utc = (
                _random_epoch_seconds(rng) if rng.random() < 0.1 else created_utc
            )
            row = (
                post_id,
                author,
                reported_created_utc,
                rng.randint(-3, 6),
                title,
                body,
                fetched_at,
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
            author = rng.choice([author, author, None])
    hot_key_epoch = epoch("2024-07-04 12:00")
    fetched_at = utc("2024-07-04 15:00")
    for n in range(330):
        rows.append(
            (
                1000 + n,
                "bot",
                hot_key_epoch + n % 2,
                n % 9 - 2,
                "Ada good",
                "",
                fetched_at,
            )
        )
    long_body = _random_text(rng, 2) + "fine " * 6000 + "vile Bo"
    rows.append((2000, "bob", hot_key_epoch, 9, "Ada", long_body, fetched_at))
    rows.append((2001, "bob", -1, 2, "Bo good before the epoch", None, fetched_at))
    rng.shuffle(rows)
    return rows


def _generate_stored_posts(rng: random.Random, submissions: list[tuple]) -> list[tuple]:
    rows_by_pk = {}
    for _, author, created_utc, *_ in rng.sample(submissions, 900):
        user_id = "[deleted]" if author is None else author
        candidate = rng.choice(CANDIDATES[:3] + CANDIDATES)
        posted_at = utc("1970-01-01") + timedelta(
            seconds=max(created_utc, epoch(TIMES[0]))
        )
        pk = f"{user_id}_{posted_at:%Y-%m-%d %H:%M:%S}_{candidate}"
        if rng.random() < 0.1:
            posted_at += rng.choice([timedelta(milliseconds=500), timedelta(days=45)])
        if rng.random() < 0.05:
            pk = f"legacy/{len(rows_by_pk)}"
        votes = rng.choice([-40, -2, -1, 0, 1, 1, 2, 2, 7, 999, 1001])
        random_polarity = round(rng.uniform(-1, 1), 4)
        polarity = rng.choice([0.0, 0.5, -0.5, 0.0025, -0.0001, 1.0, random_polarity])
        subjectivity = rng.choice([0.0, 0.1, 0.3, 0.49999, 0.5, 1.0])
        values = (
            user_id,
            posted_at,
            _random_text(rng),
            votes,
            candidate,
            polarity,
            subjectivity,
        )
        rows_by_pk[pk] = (pk, *_inject_nulls(rng, *values))
    return list(rows_by_pk.values())


def _generate_archive_responses(
    rng: random.Random, submissions: list[tuple]
) -> list[tuple]:
    def to_archive_item(row: tuple) -> dict:
        fields = dict(
            zip(["post_id", "author", "created_utc", "score", "title", "selftext"], row)
        )
        fields["created_utc"] += rng.choice([0, 0.0, 0.75])
        fields["score"] += rng.randrange(3)
        fields["media"] = {"title": "clip", "data": [1]}
        included_fields = rng.sample(list(fields), rng.choice([6, 7, 7]))
        return dict(
            zip(
                included_fields,
                _inject_nulls(rng, *(fields[name] for name in included_fields)),
            )
        )

    bodies = list(BAD_BODIES)
    for _ in range(90):
        items = [
            to_archive_item(row) for row in rng.sample(submissions, rng.randrange(9))
        ]
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        body = json.dumps({"error": None, "data": items}, **json_options)
        bodies.append(body + rng.choice(["", "\n"]))
    rng.shuffle(bodies)
    days = [
        epoch(day) for day in ("2024-05-31", "2024-06-01", "2024-09-29", "2024-09-30")
    ]
    return [
        (3 * i, rng.choice(CANDIDATES), rng.choice(["q", "Q"]), day, day + 86_400, body)
        for i, (body, day) in enumerate(zip(bodies, rng.choices(days, k=len(bodies))))
    ]


def _generate_labelled_posts(rng: random.Random) -> list[tuple]:
    labels = ["Positive", "Negative", "Neutral"] * 4 + [
        "positive",
        "Neutral ",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " ",
        '""',
        "\\",
        "#",
        "good" * 9000,
        *(_random_text(rng) for _ in range(400)),
    ]
    texts += texts[:9]
    return [(2 * i, text, rng.choice(labels)) for i, text in enumerate(texts)]


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    start_times = [utc(time) for time in TIMES[2:-2]] * 2
    start_times += [
        utc("2024-06-01") + timedelta(hours=rng.randrange(4500)) for _ in range(150)
    ]
    durations = [None, timedelta(seconds=0.5), timedelta(hours=2), timedelta(days=4)]
    runs = zip(start_times, rng.choices(durations, k=len(start_times)))
    return [
        (run_id, start, duration and start + duration)
        for run_id, (start, duration) in enumerate(runs)
    ]
