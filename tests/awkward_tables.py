"""Small input tables sampled from a few edge-case values to produce nulls, duplicates and ties.

All data is synthetic, including the deliberately malformed JSON and CSV text.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    # These two sort in opposite orders by code point and by UTF-16 code unit.
    "\N{HALFWIDTH WHITE CIRCLE}",
    "\N{DIRECT HIT}",
    'q"\\',
    "x,y",
    "l\nb\r\n\t",
]

# Month and year boundaries, a leap day, a pre-epoch time, and both New York DST transitions.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2020, 2, 29, 12),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 20),
    datetime(2023, 1, 1),
    datetime(2023, 1, 2),
    datetime(2023, 1, 8),
    datetime(2023, 1, 25),
    datetime(2023, 1, 29),
    datetime(2023, 2, 1),
    datetime(2023, 2, 28),
    datetime(2023, 3, 1),
    datetime(2023, 3, 12, 2, 30),
]
OFFSETS = [
    timedelta(minutes=m, microseconds=u) for m in (-30, 0, 30, 60) for u in (-1, 0, 1)
]

ARCHIVE_TEXTS = [
    None,
    "",
    "null",
    "7",
    '"2022-09-01"',
    "{}",
    "[]",
    '["2022-09-02", "2022-09-01", "2022-09-02"]',
    ' \n["2023-01-01", null, 20220901, "n/a", "2022-09-31", "2022-9-1", ["2022-09-05"]]',
    '{"a": ["2022-09-03", "2023-01-02"], "": ["2020-02-29"], "unknown": ["2022-09-01 "]}',
    '{"b": null, "c": "2022-09-01", "d": {"e": ["2022-09-01"]}, "A": ["2022-10-31"]}',
    '{"a": "[\\"2022-09-01\\"]", "\\u00e9": ["2022-09-04"], "q\\"\\\\": ["2022-09-04"]}',
    '{"a": ["2022-09-02"], "a": ["2022-09-01"]}',
    '{"a": ["2022-09-01"], "b": ["2022-09',
    '{"a": ["2022-09-01"], "b": [\'2022-09-02\']}',
    '{"a": ["2022-09-01"]} trailing',
    '["2022-09-01"]]',
    '["2022-09-01"], "b": ["2022-09-02"]',
    '{"a":["2022-09-01"],"b":{"x":1,"x":2}}',
    '["2022-09-01",{"x":1,"x":[true, {"]": -0.5e3}]},"\\u0032022-09-02"]',
]

CSV_FILES = {
    ("details-1.csv", "match_details"): [
        "match_id,gamertag,kills,headshots,damage,assists,deaths",
        "\N{BYTE ORDER MARK}m1,marked,1,2,3.5,4,5",
        "m1,plain,1,2,3.5,4,5",
        "m1,plain,1,2,3.5,4,5",
        '"m2","a, ""b""","-1","",-0.25,,007',
        "m3, padded ,,,,,",
        'm3,"line\r\nbreak %0A",,,,,',
        '"m4","""",123456789012345678,0,123456789012345678.123456789,0,0',
        "m5,🎯,1234567890123456789,0,0,0,0",
        "",
        ",nobody,1,1,1,1,1",
        '"",nobody,1,1,1,1,1',
        "m6,few,1",
        "m6,many,1,1,1,1,1,",
        'm7,"open,1,1,1,1,1',
        'm7,in"side,1,1,1,1,1',
        'm7,"closed"early,1,1,1,1,1',
        *(f"m8,x,{number},1,1,1,1" for number in ["1.0", "+1", " 1", "١", "n/a", "-"]),
        *(f"m9,x,1,1,{number},1,1" for number in ["1.", ".5", "1e3", "NaN", "2"]),
        "match_id,gamertag,kills,headshots,damage,assists,deaths",
    ],
    ("details-2.csv", "match_details"): ["m0,record in place of the header,1,1,1,1,1"],
    ("matches-b.csv", "matches"): [
        'match_id,"play,list",,completion_date',
        "n1,second file,map0,2023-03-12 02:30:00",
        "n2,first line,,",
        "n2,later line,,",
        "m1,known already,map0,2023-01-01 00:00:00",
    ],
    ("matches-B.csv", "matches"): [
        'unsound"header',
        "n1,first file,map1,2020-02-29 23:59:59",
        "n3,p,map1,2023-02-29 00:00:00",
        "n3,p,map1,2023-01-01 24:00:00",
        "n3,p,map1,2023-01-01T00:00:00",
        "n3,p,map1,2023-1-1 00:00:00",
        "n3,after bad lines,map1,2023-03-12 02:30:00",
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, respecting only its guaranteed key constraints."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime | None:
        return choice([None, *[choice(TIMESTAMPS) + choice(OFFSETS)] * 12])

    def random_int(stop: int) -> int | None:
        return choice([None, *range(stop)])

    def random_credit(actorid: str | None, filmid: str | None) -> tuple:
        year = choice(
            [None, 1999, 2016, 2017, 2018, 2019, 2020, 2020, 2021, 2021, 2022]
        )
        rating = choice(
            [None, None, *map(Decimal, ["6.0", "6.1", "7.0", "7.9", "8.0", "8.1"])]
        )
        return (
            choice(TEXTS),
            actorid,
            choice(TEXTS),
            year,
            choice([None, -1, 0, 5, 9]),
            rating,
            filmid,
        )

    def random_player_stats() -> tuple:
        return random_int(4), random_int(2), choice([None, 0.1]), 1, random_int(2)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    actor_ids = TEXTS[1:] + [f"actor{i}" for i in range(25)]
    film_ids = TEXTS[1:] + [f"film{i}" for i in range(40)]
    credit_keys = sorted({(choice(actor_ids), choice(film_ids)) for _ in range(130)})
    update_keys = credit_keys + [
        (choice([None, "new", *actor_ids]), choice([None, "new"])) for _ in range(50)
    ]
    match_ids = [f"m{i}" for i in range(24)]
    match_foreign_keys = [None, "", "unknown", *match_ids[:-2]]
    labels = [None, "star", "star", "avg", "Star"]
    years = [None, 1900, *range(2012, 2023), 9999, 2**31 - 1]
    map_ids = [f"map{i}" for i in range(8)]
    medal_names = [
        None,
        "Killing Spree",
        "Killing Spree",
        "killing spree",
        "a",
        "a",
        "",
        "é",
    ]

    return {
        "actor_films": [random_credit(*key) for key in credit_keys],
        "actor_film_updates": [
            (i, *random_credit(*choice(update_keys)))
            for i in rng.sample(range(-9, 99), 70)
        ],
        "web_events": add_duplicates(
            [
                (
                    random_int(9),
                    random_int(7),
                    choice(TEXTS),
                    choice(TEXTS),
                    choice(TEXTS),
                    random_timestamp(),
                    random_timestamp(),
                )
                for _ in range(500)
            ]
        ),
        "devices": add_duplicates(
            [
                (random_int(5), choice(TEXTS), choice([None, "tv", "Phone", "kiosk"]))
                for _ in range(10)
            ]
        )
        + [(device_id, None, "crawler") for device_id in (None, 3, 3, 6)],
        "device_activity_archive": [
            (i, i % 3, text) for i, text in enumerate(ARCHIVE_TEXTS, -5)
        ],
        "game_details": [
            (
                i,
                random_int(3),
                random_int(2),
                random_int(3),
                random_int(2),
                choice([None, 1]),
                0,
                choice(TEXTS[:2]),
            )
            for i in rng.sample(range(-500, 500), 200)
        ],
        "played_matches": [
            (
                match_id,
                choice(TEXTS[:6]),
                choice([None, "unknown", *map_ids[1:]]),
                random_timestamp(),
            )
            for match_id in match_ids
        ],
        "match_details": add_duplicates(
            [
                (choice(match_foreign_keys), choice(TEXTS), *random_player_stats())
                for _ in range(70)
            ]
        ),
        "medals_matches_players": add_duplicates(
            [
                (
                    choice(match_foreign_keys),
                    choice(TEXTS),
                    random_int(9),
                    random_int(3),
                )
                for _ in range(120)
            ]
        ),
        "medals": [
            (i, choice(TEXTS[:4]), name, choice(TEXTS))
            for i, name in enumerate(medal_names)
        ],
        "maps": [(mapid, choice([None, "", "a", "A"])) for mapid in map_ids],
        "match_csv_lines": [
            (*file_key, line_no, text)
            for file_key, lines in CSV_FILES.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "actors_history_import": [
            (
                i,
                choice([None, *actor_ids]),
                choice(labels),
                choice([None, True]),
                choice(years),
                choice(years),
            )
            for i in rng.sample(range(-99, 999), 400)
        ],
    }
