"""A small, seeded dataset of edge cases: nulls, ties, duplicates and unparseable text.

All data is synthetic, including the deliberately malformed timestamps and files.
"""

from __future__ import annotations

import copy
import json
import random
from datetime import datetime

from tests.support import make_book, checkin, checkout

DAYS = [
    *(
        "2023-12-31",
        "2024-01-31",
        "2024-02-29",
        "2024-03-10",
        "2024-04-01",
        "2024-04-24",
    ),
    *(f"2024-05-{day:02}" for day in (1, 2, 3, 9, 15, 23, 24, 25, 31)),
    "2024-06-02",
]
CHILDREN = [
    None,
    "",
    " ",
    "c",
    "c1",
    "c10",
    "c2",
    "C2",
    "d1",
    "é1",
    "\uff5e",
    "\U0001f4d6",
]
BRANCHES = [
    None,
    "",
    "central",
    "central",
    "central",
    "twice",
    "renamed",
    "unlisted",
    "nameless",
]
PARISHES = [None, None, "North", "North", "North", "NORTH", "North ", "South", ""]
BIRTHS = [
    None,
    None,
    "2015-06-01",
    "2015-06-01",
    "2018-05-01",
    "2018-05-02",
    "2012-02-29",
]
BIRTHS += [
    "2012-05-01",
    "2030-01-01",
    "2015-02-30",
    "2015-6-1",
    " 2015-06-01",
    "",
    "0000-01-01",
]
MINUTES = [
    None,
    "30",
    "30",
    "0",
    "7",
    "-5",
    "+12",
    "007",
    "2147483647",
    "2147483648",
    "12.5",
]
MINUTES += [" 30", "30\n", "NaN", "", "1e2", "\u0663"]
FLAGS = [None, "false", "false", "F", "0", "true", "T", "TRUE", "1", "yes", " true", ""]
TITLES = [
    None,
    "",
    " \t",
    "\u3000",
    "\u00a0",
    "Matilda",
    " matilda\n",
    "MATILDA",
    "Matilda\u00a0",
]
TITLES += ["Matlda", "Mat ilda", "Émile", "ÉMILE", "E\u0301mile"]
TITLES += ["Owl", "Owls", "Awl", "\U0001f989"]
GENRES = [
    None,
    None,
    "Humour",
    "humour",
    "Fiction",
    "Science",
    "Sport",
    "Poetry",
    "Comics",
    "",
]
NOTES = [None, "", 'said "again",\nplease', "long " * 4000]
SUFFIXES = ["Z", "Z", "", ".5Z", ".123456", "-05:00", ".250+14:00"]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "Invalid Date",
    "2024-02-30T10:00:00Z",
    "2024-03-01 10:00:00",
]
UNPARSEABLE_TIMESTAMPS += [
    "2024-03-01T24:00:00",
    "2024-03-01T10:00:00.1234567",
    "2024-03-01T10:00:00Z\n",
]
MALFORMED_JSON = [
    "",
    "not json",
    '{"child_id": "c1"',
    '{"child_id": "c1"} extra',
    "[{}]",
    "null",
    "7",
]


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    months = [
        "2023-10-01",
        "2024-01-01",
        "2024-02-15",
        "2024-05-01",
        "2022-06-01",
        "soon",
        None,
    ]
    children = [
        (rng.choice(CHILDREN), rng.choice(PARISHES), rng.choice(BIRTHS))
        for _ in range(14)
    ]
    honorees = [(rng.choice(CHILDREN), rng.choice(months)) for _ in range(7)]
    return {
        "bronze_checkouts_raw": events,
        "children_dim": children + children[:2],
        "monthly_honorees": honorees + honorees[:2] + [("stranger", "2024-01-01")],
        "dim_branches": [
            ("central", 'Central, "Old" \\ Hall\r\n', "North", "East"),
            ("twice", " Twice ", "South", "East"),
            ("twice", " Twice ", "South", "East"),
            ("renamed", "Côte", "South", None),
            ("renamed", "Hill", None, "West"),
            ("nameless", None, "North", ""),
            ("nameless", None, None, None),
            ("quiet", "Hill", None, "West"),
            ("quiet", "Hill", None, "West"),
            ("branch_id", "branch_name", "parish", "county"),
            (None, "#Nowhere", "North", "East"),
            (None, None, None, None),
        ],
        "event_files": _generate_event_files(rng, events),
        "child_files": _generate_record_files(
            rng, parish=PARISHES, date_of_birth=BIRTHS
        ),
        "honoree_files": _generate_record_files(rng, score_month=months),
    }


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for i in range(420):
        day = rng.choice(DAYS)
        session_id = None if i % 40 == 0 else f"s{i}"
        original_checkout = _random_checkout(rng, session_id, day)
        if rng.random() < 0.6:
            events.append(
                checkin(session_id, day, checked_in_at=_random_timestamp(rng, day, 2))
            )
        if rng.random() < 0.9:
            events.append(original_checkout)
        while rng.random() < 0.35:
            events.append(_random_redelivery(rng, original_checkout))
    for day in DAYS:
        events += [
            checkout(f"{name}-{day}", day, branch_id=name)
            for name in ("quiet", "central")
        ]
    events += [checkout(f"class{n}", "2024-05-25", branch_id="quiet") for n in range(9)]
    events += [
        checkout(f"pair{n}", branch_id="shared", child_id=f"c{n % 2}") for n in range(4)
    ]
    events.append(checkout("reset", "2024-05-02", checked_in_at="2001-01-01T00:00:05Z"))
    events += [
        checkout("odd", event_type=event_type)
        for event_type in (None, "CHECKOUT", "checkout ", "")
    ]
    events += [checkout("bare", envelope=None), checkout("void", payload=None)]
    rng.shuffle(events)
    return events


def _random_timestamp(rng: random.Random, day: str, hour: int) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(UNPARSEABLE_TIMESTAMPS)
    return f"{day}T{hour:02}:{rng.choice(['00', '30'])}:00{rng.choice(SUFFIXES)}"


def _random_checkout(rng: random.Random, session_id: str | None, day: str) -> dict:
    titles = rng.choices(TITLES, k=rng.randrange(4))
    books = [
        make_book(title, _random_genre(rng, title), rng.choice(NOTES))
        for title in titles
    ]
    return checkout(
        session_id,
        day,
        event_id=rng.choice(
            [None, f"a-{session_id}", f"a-{session_id}", f"b-{session_id}"]
        ),
        child_id=rng.choice(CHILDREN),
        branch_id=rng.choice(BRANCHES),
        librarian_id=rng.choice([None, "l1", "l2"]),
        # 02:00 to 03:00 on 10 March falls in the DST gap of the test session's time zone.
        checked_in_at=_random_timestamp(rng, day, 2),
        checked_out_at=_random_timestamp(rng, day, rng.choice([2, 3, 3, 4])),
        minutes_read=rng.choice(MINUTES),
        auto_checkout=rng.choice(FLAGS),
        parish=rng.choice(PARISHES),
        date_of_birth=rng.choice(BIRTHS),
        books=rng.choice([books, books, books, [None, *books], None]),
    )


def _random_genre(rng: random.Random, title: str | None) -> str | None:
    """Usually return the title's default genre, so that a book's ``max(genre)`` rarely changes."""
    default_genre = GENRES[TITLES.index(title) % len(GENRES)]
    return rng.choice(GENRES) if rng.random() < 0.03 else default_genre


def _random_redelivery(rng: random.Random, event: dict) -> dict:
    """Copy an event, regenerating up to two payload fields and possibly its envelope and date."""
    redelivery = copy.deepcopy(event)
    other_event = _random_checkout(rng, event["payload"]["session_id"], event["dt"])
    for field in rng.sample(list(other_event["payload"]), rng.randrange(3)):
        redelivery["payload"][field] = other_event["payload"][field]
    redelivery["envelope"] = rng.choice([redelivery, redelivery, other_event])[
        "envelope"
    ]
    redelivery["dt"] = rng.choice([event["dt"], rng.choice(DAYS)])
    return redelivery


def _generate_event_files(rng: random.Random, events: list[dict]) -> list[tuple]:
    schema_mismatches = [
        '{"payload": "text"}',
        '{"payload": {"books": "none"}}',
        '{"envelope": []}',
    ]
    typed_event = checkout("typed", "2024-06-03", minutes_read=25, auto_checkout=True)
    files = [("empty.json", "2024-06-09", "")]
    for i in range(12):
        new_event = _random_checkout(rng, f"june{i}", "2024-06-03")
        lines = [
            json.dumps(record)
            for record in (*rng.sample(events, 5), new_event, typed_event)
        ]
        lines += [rng.choice(MALFORMED_JSON + schema_mismatches), " \t"]
        rng.shuffle(lines)
        body = rng.choice(["\n", "\r\n"]).join(lines)
        files.append((f"{i}.json", f"2024-06-0{3 + i % 4}", body))
    return files


def _generate_record_files(rng: random.Random, **fields: list) -> list[tuple]:
    choices = {
        "child_id": [*CHILDREN[::2], "new", 42],
        "Child_Id": ["ignored"],
        **fields,
    }
    records = [
        {
            name: rng.choice(options)
            for name, options in choices.items()
            if rng.random() < 0.9
        }
        for _ in range(24)
    ]
    bodies = [json.dumps(record, indent=rng.choice([None, 2])) for record in records]
    return [
        (f"{i}.json", datetime(2024, 6, rng.randint(1, 3)), body)
        for i, body in enumerate(bodies + MALFORMED_JSON)
    ]
