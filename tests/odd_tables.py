"""Small edge-case input tables. All data, including patients and corrupt lines, is synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

MAX_ID = 2**63 - 1
MIN_ID = -(2**63)

# Daylight saving time starts in North America on this date, so 02:30 does not exist there.
DST_START_DATE = datetime(2025, 3, 9)


def assign_line_ids(lines: list[str]) -> list[tuple[int, str]]:
    """Assign increasing, non-contiguous line IDs that start negative and include 0."""
    return [(3 * i - 6, line) for i, line in enumerate(lines)]


def generate_stay_lines(n_stays: int, seed: int) -> list[str]:
    """Generate labelled ICU stays. The first two features are predictive; the last is constant."""
    rng = np.random.default_rng(seed)
    features = (rng.normal(size=(n_stays, 21)) * np.arange(1, 22) + 50).round(1)
    features[:, 0], features[:, -1] = features[:, 0].round(), 7
    died = features[:, 0] - features[:, 1] + rng.logistic(size=n_stays) > 1
    return [
        " ".join(map(str, [int(label), *row])) for label, row in zip(died, features)
    ]


def _ratings(n_rows: int, n_users: int, seed: int, zero_fraction: float) -> list[tuple]:
    """Generate random ratings with many duplicate user-movie pairs and a third skewed to movie 0."""
    rng = np.random.default_rng(seed)
    users = rng.integers(0, n_users, n_rows)
    movies = np.where(rng.random(n_rows) < 1 / 3, 0, rng.integers(-3, 25, n_rows))
    values = np.where(
        rng.random(n_rows) < zero_fraction, 0, rng.integers(1, 11, n_rows) / 2
    )
    return list(zip(users.tolist(), movies.tolist(), values.tolist()))


_EDGE_CASE_RATINGS = [
    (None, 1, 4.0),
    (1, None, 4.0),
    (None, None, None),
    (100, 1, None),
    (100, 2, nan),
    (100, 2, 1.5),
    (100, 3, inf),
    (100, 4, -inf),
    (100, 4, 0.0),
    (101, 1, -1.0),
    (101, 1, 0.0),
    (101, 2, -1.0),
    (101, 3, 10.0),
    (101, 3, 10.0),
    (101, 4, -0.0),
    (101, 5, 3.3),
    (101, 77, 0.0),
    (MAX_ID, MAX_ID, 5.0),
    (MAX_ID, 0, 0.0),
    (MIN_ID, MIN_ID, 5.0),
    (2**32, 2**32, 2.0),
    *((102, movie, 4.0) for movie in range(-3, 24)),
]

_EDGE_CASE_RATING_LINES = [
    "",
    " \t",
    "::::",
    "user::movie::rating",
    "1,2,3",
    "1::2",
    "1::2::",
    "1:::2::3",
    "1::2::3::",
    "1::2::3::" + "x" * 5_000,
    " 007 ::\t+3\v::\f4.50\r",
    "7::3::0",
    "-0::-3::.5",
    "8::1::5.",
    "8::2::12e-1",
    "8::3::-1",
    "8::3::-0.0",
    '"9"::1::4',
    "7.0::1::4",
    "1e1::1::4",
    "+::1::4",
    "1-1::1::4",
    "1 1::1::4",
    "٣::1::4",
    " 9::1::4",
    "\x009::1::4",
    f"{MAX_ID}::{MIN_ID}::4",
    f"{'0' * 30}9::1::4",
    f"{MAX_ID + 1}::1::4",
    f"1::{MIN_ID - 1}::4",
    *(
        f"9::2::{text}"
        for text in "NaN Infinity inf 1e999 3,5 4.1f 4d 0x1p2 . e5 1e 1_0".split()
    ),
]

_MOVIE_LINES = [
    '0::"Unpaired quote (1990)::Drama',
    "1::First title::Comedy",
    "001::Corrected title",
    "2::::Drama|War",
    "3::  Padded  inside \\ and: colon ::  ::further",
    "4::Amélie \U0001f3ac:: ",
    "5:::Third colon::Crime",
    "6::",
    "7",
    "seven::Bad id::Drama",
    "",
    f"{MIN_ID}::Lowest id::Short\r",
]

_MOVIES = [
    (0, "Zero", "Drama"),
    (0, "Zero", "Drama"),
    (1, "b second", None),
    (1, "Z first by bytes", "Comedy"),
    (1, None, "Comedy"),
    (2, None, None),
    (3, "", "War"),
    (4, "\U0001f3ac", "War"),
    (4, "Ａ", "War"),
    (None, "No id", "Drama"),
    (MAX_ID, "Highest id", "Short"),
    *((movie, "Shared title", "Crime") for movie in range(10, 20)),
]

_TWENTY_FEATURES = " ".join(["50"] * 19 + ["7"])
_EDGE_CASE_FEATURES = [
    *(
        f"{first} {_TWENTY_FEATURES}"
        for first in "0 -0 0.00 +5. .85 12e-1 999 1e-999".split()
    ),
    f"\t 1.50\v\f{_TWENTY_FEATURES}  \r",
    *(
        f"{first} {_TWENTY_FEATURES}"
        for first in "NA NaN Infinity 1e999 -1e999 4.1f 3,5 - 1.2.3".split()
    ),
    f"1 {_TWENTY_FEATURES}",
    f"1\x1f {_TWENTY_FEATURES}",
    _TWENTY_FEATURES,
    f"1 2 {_TWENTY_FEATURES}",
    " ".join([_TWENTY_FEATURES] * 200),
    "",
]
_EDGE_CASE_STAYS = [
    *(f"{i % 2} {features}" for i, features in enumerate(_EDGE_CASE_FEATURES)),
    *(
        f"{label} 51 {_TWENTY_FEATURES}"
        for label in ["1.0", "-0", "1e0", "2", "0.5", "-1", "yes"]
    ),
    "",
    " \t",
]

_PAYLOADS = [
    *(line.partition(" ")[2].encode() for line in generate_stay_lines(30, seed=3) * 2),
    *(features.encode() for features in _EDGE_CASE_FEATURES),
    None,
    b"\xff\xfe",
    b"\xe2 " + _TWENTY_FEATURES.encode(),
    b"1\\x09" + _TWENTY_FEATURES.encode(),
]


def _generate_flowers(n_flowers: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    labels = rng.choice(3, n_flowers, p=[0.6, 0.3, 0.1])
    measures = (rng.normal(size=(n_flowers, 4)) / 2 + 3 + labels[:, None]).round(1)
    species_names = ["alba", "Bruna", "cara"]
    return [
        (*row, species_names[label]) for row, label in zip(measures.tolist(), labels)
    ]


_FLOWERS = [
    *_generate_flowers(90),
    (None, 1.0, 1.0, 1.0, "alba"),
    (1.0, nan, 1.0, 1.0, "alba"),
    (1.0, 1.0, inf, 1.0, "only invalid"),
    (1.0, 1.0, 1.0, -inf, None),
    (3.0, 3.0, 3.0, 3.0, None),
    (3.0, 3.0, 3.0, 3.0, ""),
    (3.0, 3.0, 3.0, 3.0, " "),
    (0.0, -0.0, -0.1, 1.5, "alba"),
    (900.0, 30.0, 30.0, 30.0, "cara"),
    *((0.1, 2.0 + step, 0.1, 1.0 - step, "alba ") for step in range(3)),
    *(
        (4.0, 4.0, 4.0, 4.0, name)
        for name in ["Ａ", "\U0001f33c", "o'hara \\ ${x}", "é"]
    ),
    *((4.0, 4.0, 4.0, 4.0, f"rare {i}") for i in range(6)),
]

TABLES = {
    "rating_lines": assign_line_ids(
        _EDGE_CASE_RATING_LINES
        + ["{}::{}::{}::1700000000".format(*r) for r in _ratings(400, 30, 0, 0.1)]
    ),
    "personal_lines": assign_line_ids(
        _EDGE_CASE_RATING_LINES
        + ["{}::{}::{}".format(*row) for row in _ratings(300, 36, 1, 0.7)]
    ),
    "movie_lines": assign_line_ids(_MOVIE_LINES),
    "ratings": [
        (*row, DST_START_DATE + timedelta(days=i % 3) if i % 4 else None)
        for i, row in enumerate(_EDGE_CASE_RATINGS + _ratings(500, 30, 2, 0.1))
    ],
    "personal_ratings": [
        *_EDGE_CASE_RATINGS,
        *_ratings(300, 36, 3, 0.7),
        *((5, movie, 0.0) for movie in range(40)),
    ],
    "movies": _MOVIES,
    "icu_train_lines": assign_line_ids(
        _EDGE_CASE_STAYS
        + generate_stay_lines(120, seed=1)
        + generate_stay_lines(1, seed=9) * 60
    ),
    "icu_test_lines": assign_line_ids(
        _EDGE_CASE_STAYS
        + generate_stay_lines(40, seed=2)
        + generate_stay_lines(1, seed=9) * 20
    ),
    "biosignal_messages": [
        (i % 3, i // 3 * 5, DST_START_DATE + timedelta(minutes=i * 50 % 360), payload)
        for i, payload in enumerate(_PAYLOADS)
    ],
    "mortality_models": [
        (
            2**40,
            DST_START_DATE + timedelta(hours=1),
            -0.5,
            [1.0, -1.0, *[0.0] * 18, 0.001],
        ),
        (0, DST_START_DATE + timedelta(hours=2.5), 0.0, [0.0] * 21),
        (7, DST_START_DATE + timedelta(hours=2.5), -1e18, [1.0, *[0.0] * 20]),
        (
            -1,
            DST_START_DATE + timedelta(hours=4, microseconds=1),
            3.0,
            (np.cos(range(21)) / 9).tolist(),
        ),
    ],
    "flowers": [(7 * i - 14, *row) for i, row in enumerate(_FLOWERS)],
}
