"""Small tables of edge cases. All names, texts and corrupt files are synthetic test data."""

import gzip
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle

LEXICON = [
    ("good", "word", 1.9),
    ("great", "word", 3.1),
    ("bad", "word", -2.5),
    ("plain", "word", 0.0),
    ("délicieux", "word", 2.4),
    ("first-rate", "word", 2.8),
    ("very", "boost", 0.293),
    ("très", "boost", 0.4),
    ("slightly", "damp", -0.293),
    ("not", "negate", -0.74),
    ("isn't", "negate", -0.6),
    ("never", "negate", -0.74),
    ("without", "negate", -0.74),
]

TEXTS = [
    None,
    "",
    " \u00a0\t\r\n",
    "great great",
    "Not very good, but GREAT!!",
    "ends with not",
    "good starts the next one",
    "ALL GREAT HERE",
    "GREAT 5",
    "not not never bad",
    "not a b c good",
    "not -- ... !! a b good",
    "très très slightly DÉLICIEUX!!!!!!",
    "very plain, PLAIN!",
    "isn't (first-rate) isn’t good",
    "<b>great</b><br\n/>bad <> a < b and c > good <3",
    "see http://x.example/great! and www.bad.example good http www. HTTP://GREAT nothttpgood",
    "ht<i>tp://good www<i>.bad http<i>great",
    "good\u00a0bad\u2003great\u2028bad\u0085good\u200bbad",
    "good\x1cbad great",
    "good but bad but great, BUT good",
    "😊 部屋と朝食。 cafe\u0301 4/5 good…",
    '"great" \\ back\\slash, NaN',
    "filler " * 3000 + "very great",
]

DATES = [
    "2023-01-31 23:59:59",
    "2023-02-01",
    "2023-03-12 02:30:00",
    None,
    "2023-02-01 00:00:00",
    "2024-02-29 12:00:00",
    "",
    "2023-02-30",
    "2023-01-15 08:00:00",
    "2023-01-01 24:00:00",
    "2023-1-5",
    "2023-01-05T10:00:00",
    "2023-01-05\n",
    "0000-00-00",
    "31/12/2023 18:05",
    "1969-12-31 23:59:59",
    "2023-02-10 09:00:00",
]

PLACES = [
    ("Marrowgate", "OH"),
    ("Marrowgate ", "OH"),
    ("marrowgate", "oh"),
    ("Fairlume", "AB"),
    ("Fairlume", "FL"),
    ("Fairlume", None),
    ("Sainte-Orvélie", "QC"),
    ("A/B", "ON"),
    ("A\\B", "ON"),
    ("A_B", "OH"),
    ("A%2FB", "OH"),
    ("007", "BC"),
    ("x=1+[a]{b}*?:#'", "YT"),
    ("..", "WY"),
    (None, "AB"),
    ("", ""),
    ("Capital", "DC"),
]

CATEGORIES = ["Café, Nightlife", None, "", " Café ,Café,, café ", "Bed & Breakfast"]

PRICES = [
    *(
        "$1,234.50",
        "$80.00",
        " $99 ",
        "N/A",
        "",
        None,
        "$50-$90",
        "€70.00",
        "-$5",
        "1e3",
        ".5",
    ),
    *("5.", "$0.00", "+12.25", "$١٢", "12\n", "$310.00"),
]

_random = random.Random(7)


def _make_position(index: int) -> tuple:
    edge_cases = {3: (None, -83.0), 11: (40.0, None), 17: (0.0, 0.0), 23: (40.5, -83.0)}
    near_site = (40.0 + index % 9 + _random.random() / 3, -83.0 + _random.random())
    return edge_cases.get(index, near_site)


def _make_businesses() -> list[dict]:
    rows = []
    for index, (city, state) in zip(range(60), cycle(PLACES)):
        latitude, longitude = _make_position(index)
        rows.append(
            {
                "business_id": f"b{index % 50}" if index != 7 else "",
                "name": f"Venue {index}",
                "city": city,
                "state": state,
                "latitude": latitude,
                "longitude": longitude,
                "stars": (
                    None if index % 9 == 4 else _random.choice([1.0, 2.5, 4.0, 5.0])
                ),
                "review_count": None if index % 9 == 5 else _random.randrange(300),
                "categories": CATEGORIES[index % len(CATEGORIES)],
            }
        )
    return rows + rows[:3]


def _make_listings() -> list[dict]:
    markets = cycle(
        [("Marrowgate", "OH"), ("Fairlume", "AB"), ("A/B", "ON"), ("Lakeside", "MT")]
    )
    rows = []
    for index, (city, state), price in zip(range(70), markets, cycle(PRICES)):
        latitude, longitude = _make_position(index)
        rows.append(
            {
                "id": 999_999_999_999_999_000 + index % 63,
                "city": city,
                "state": state,
                "room_type": ["Entire home", "Private room", None][index % 3],
                "minimum_nights": [1, 2, None, 30][index % 4],
                "latitude": latitude,
                "longitude": longitude,
                "price": price,
                "reviews_per_month": (
                    None if index % 7 == 0 else round(_random.random() * 4, 2)
                ),
            }
        )
    return rows + rows[:2]


def _make_reviews(prefix: str, count: int) -> list[dict]:
    business_ids = cycle(
        ["b0", "b1", "b0", "", None, *"b3 B3 b0 b6 b8 b11 b12 b9".split()]
    )
    user_ids = cycle(["u0", "u1", None, "u2", "", "stranger", "u0"])
    stars = cycle([1.0, 2.5, None, 4.0, 5.0])
    return [
        {
            "review_id": f"{prefix}{index}",
            "user_id": next(user_ids),
            "business_id": next(business_ids),
            "stars": next(stars),
            "useful": -1.0,
            "funny": None,
            "cool": 0.0,
            "text": text,
            "date": date,
        }
        for index, text, date in zip(range(count), cycle(TEXTS), cycle(DATES))
    ]


BAD_JSON = [
    "",
    "upload interrupted",
    '{"business_id":"b0","hours":{"Monday":"9-5"}',
    '{"business_id":"b0"} trailing',
    '{"business_id":"b0"}{"business_id":"b1"}',
    '{"business_id":"b0"},"x"',
    '{"business_id":"b0"}]',
    '[{"business_id":"b0"}]',
    "{'business_id':'b0'}",
    '{"business_id":"b0","open":tru}',
    "42",
    "null",
]


def _make_dump_lines() -> list[tuple]:
    field_overrides = cycle(
        [
            {"hours": {"Monday": "9:0-17:0"}, "attributes": {"Parking": {"lot": True}}},
            {
                "hours": None,
                "attributes": {"Parking": {"lot": "True"}, "Take Out": "x"},
            },
            {"attributes": {"Parking": None}, "stars": "4.5", "review_count": True},
            {"attributes": {}, "Name": "other case", "latitude": 41},
            {},
        ]
    )
    edited_reviews = [
        {**row, "text": "edited", "date": "2025-06-01"}
        for row in _make_reviews("r", 20)
    ]
    entities = {
        "business": [{**row, **next(field_overrides)} for row in _make_businesses()]
        + [
            {"business_id": f"many{n}", "city": "Large", "state": "TX"}
            for n in range(100)
        ]
        + [
            {"business_id": f"some{n % 99}", "city": "Almost", "state": "TX"}
            for n in range(100)
        ]
        + [
            {"business_id": "many0", "city": "Aaa", "state": "TX"},
            {"city": "No id"},
            {},
        ],
        "review": _make_reviews("r", 30)
        + edited_reviews
        + _make_reviews("new", 20)
        + [
            {
                "business_id": "many0",
                "user_id": "u1",
                "stars": "5",
                "useful": 1e2,
                "date": "20",
            }
        ],
        "user": [
            {
                "user_id": "u0",
                "big": 2**63,
                "mixed": 1,
                "ratio": 1,
                "never": None,
                "tags": [],
            },
            {
                "user_id": "u1",
                "big": 1,
                "mixed": "a",
                "ratio": 1.0,
                "tags": ["x"],
                "ok": False,
            },
            {"user_id": "u1"},
            {"user_id": ""},
            {"user_id": "silent", "business_id": "b0"},
            {"user_id": None},
        ],
        "tip": [{"business_id": "b3", "user_id": "silent"}, {"business_id": "nowhere"}],
        "photo": [
            {"business_id": business_id, **label}
            for business_id in ("b0", "b3")
            for label in ({"label": "in/out"}, {"label": ""}, {"label": None}, {})
        ],
    }
    lines = []
    for entity, records in entities.items():
        json_lines = [
            json.dumps(record, ensure_ascii=n % 2 == 0)
            for n, record in enumerate(records)
        ]
        paths = cycle([f"release/a/{entity}.json", f"release/b/deep/set_{entity}.json"])
        lines += zip(
            paths, [*json_lines, *BAD_JSON, ' \t{ "business_id" : "\\u00623" } ']
        )
    for path in ("release/notes.txt", "release/review.json.bak", "release/Review.json"):
        lines += [(path, '{"business_id":"b0"}'), (path, "plain")]
    return [(index * 3, path, line) for index, (path, line) in enumerate(lines)]


def _make_messages() -> list[tuple]:
    reviews = _make_reviews("m", 70)
    values = [
        json.dumps({**review, "stream_timestamp": f"stamp {index}"})
        for index, review in enumerate(reviews + reviews[:12])
    ]
    values += [
        '{"stars": NaN, "text": "NaN \\" NaN, great", "date": "2024-02-29 10:00:00", "x": [NaN]}',
        '{"stars": "five", "business_id": "b0", "date": "2024-02-29 09:59:59"}',
        '{"stars": "NaN", "client": {"text": "bad"}, "date": "2024-01-30 12:00:00"}',
        '{"stars": true, "date": "2024-01-30 11:59:59"}',
        '\n{\n"stars": 3}\n',
        "{}",
        None,
        *BAD_JSON,
    ]
    start = datetime(2025, 3, 3, tzinfo=UTC)
    return [
        (1000 - index, start + timedelta(seconds=index // 3), value and value.encode())
        for index, value in enumerate(values)
    ]


_REVIEW_CSV = (
    'comments,date,listing_id,id\n"great, ""really""\r\ngood\\",2023-01-20,7,1\n'
    ",2023-02-01 10:00:00,+7,x\nbad,2023-02-30,7,3\ngood,2023-01-02,8,4\n"
).encode()

LODGING_FILES = [
    (
        "Town_Ohio_United_States/b1/listings.csv",
        'price,id,name,extra,latitude,longitude\n" $1,200 ",7,"two\nlines \\",x,40.5,NaN\n'
        ",9223372036854775808,,,1e999,-83\n$5,9223372036854775807,★,,north,1e-2\n,7,,,,\n".encode(),
    ),
    ("Town_Ohio_United_States/b2/listings.csv", b"id,name\n"),
    ("Town_Ohio_United_States/b3/listings.csv", b""),
    ("Town_Ohio_United_States/b4/listings.csv", b"id,name\n8,fine\n9,\xff\n"),
    ("Town_Ohio_United_States/b5/old_listings.csv", b"id\n8\n"),
    ("Town_Ohio_United_States/b1/reviews.csv.gz", gzip.compress(_REVIEW_CSV)),
    ("Other/b1/reviews.csv.gz", gzip.compress(b"listing_id,date\n7,2023-01-21\n")),
    ("Other/b2/reviews.csv.gz", gzip.compress(_REVIEW_CSV)[:-5]),
    ("Other/b3/reviews.csv.gz", b"<html>503</html>"),
]

CATALOG_PAGES = [
    (1, "https://example.org/a", None),
    (2, "https://example.org/a", ""),
    (
        4,
        "https://example.org/b",
        """<h3>No table of its own, Canada</h3><p><a href="outside.csv">x</a></p>
        <H3 class="a>b">\n <b>Town</b>,&#32;Ohio, United States&nbsp;</H3>
        <!-- <h3>Hidden, Canada</h3><table><a href="hidden.csv"></a></table> -->
        <TABLE><tr><td><A title='href="no.csv" >' HREF = 'b/listings.csv'>x</A>
        <a\nhref="get?a=1&amp;region=2&copy=3/caf&eacute;.csv.gz">x</a><a href=bare.csv>x</a>
        <a data-href="no.csv">x</a><a href="no.CSV"></a><a href="no.csv?v=1"></a><a>x</a>
        <area href="no.csv"><a href="c/listings.csv">x</a></td></tr></TABLE>
        <table><a href="second-table.csv"></a></table>
        <h3>Elsewhere, canada</h3><table><a href="elsewhere.csv"></a></table>
        <h3>Last, Canada</h3><a href="after.csv"></a>""",
    ),
    (
        3,
        "https://example.org/c",
        "<h3>Town, Ohio, United States</h3><table><a href='a/listings.csv'></a></table>",
    ),
]

TABLES = {
    "businesses": _make_businesses(),
    "checkins": [
        ("b0", "2023-01-01 10:00:00, 2023-01-01 10:00:00,2023-02-03,"),
        ("b0", "2023-01-01 10:00:00, 2023-01-01 10:00:00,2023-02-03,"),
        ("b1", None),
        ("b2", ""),
        ("b3", "2023-02-30 10:00:00, unknown,  2023-03-01  ,\t2023-03-02"),
        ("nowhere", "2023-01-01"),
        *[
            (f"b{n}", ", ".join(["2023-05-05 05:05:05"] * (n * n % 23 + 1)))
            for n in range(4, 40)
        ],
    ],
    "reviews": _make_reviews("r", 150) + _make_reviews("r", 10),
    "reviewers": [
        {"user_id": user_id, "name": user_id or None}
        for user_id in ("u0", "u0", "u1", "", "u9")
    ],
    "review_messages": _make_messages(),
    "dump_lines": _make_dump_lines(),
    "listings": _make_listings(),
    "lodging_reviews": [
        (index, 999_999_999_999_999_000 + index % 67, date, text)
        for index, date, text in zip(range(120), cycle(DATES), cycle(reversed(TEXTS)))
    ],
    "lodging_files": LODGING_FILES,
    "catalog_pages": CATALOG_PAGES,
    "lexicon": LEXICON,
    "zone_sites": [
        *[(10 + n, 40.0 + n, -83.0) for n in range(9)],
        (2, 42.0, -83.0),
        (99, 80.0, 9.0),
    ],
}
