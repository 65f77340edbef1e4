"""Small edge-case tables with many nulls, duplicates, ties and hot keys. All messages and names are synthetic."""

import random
from datetime import datetime, timedelta

from tests.helpers import make_message

_random = random.Random(7)

_AUTHORS = ["user1", "user1", "user1", "User1", "a/b=c%", "лиса 🦊", "", None]
_WORDS = [
    *"Кошки кошка нью йорк Йорке сити и не чё Дурак дураки хорошо плохо чтото тыж тире ещё еще x 42".split(),
    *[
        "!!!",
        "a-b",
        "<@12>",
        "<не\nтег>",
        "\u00a0",
        "\n",
        "café",
        "gifs-example",
        "https://sub.gifs.example/0",
    ],
    *(f"https://gifs.example/{gif_id}" for gif_id in range(6)),
]
_GAP_SECONDS = [
    0,
    0,
    0.4,
    30,
    299.9,
    301,
    1200,
    1200.999999,
    1201,
    1900,
    3601,
    86100,
    86700,
    9 * 86400 + 1200,
]
_TIME_FORMATS = ["%Y-%m-%d %H:%M:%S.%f+00:00"] * 9 + [
    "%Y-%m-%dT%H:%MZ",
    "%m/%d/%Y %H:%M",
    " %Y-%m-%d ",
    "junk",
]


def _generate_messages() -> list[tuple]:
    rows = []
    timestamps = dict.fromkeys(_AUTHORS, datetime(2023, 12, 31, 20, 30))
    for message_id in _random.sample(range(2**40, 2**40 + 400), 400):
        author = _random.choice(_AUTHORS)
        timestamps[author] += timedelta(seconds=_random.choice(_GAP_SECONDS))
        content = " ".join(
            _random.choices(_WORDS, k=_random.choice([0, 1, 1, 2, 3, 8]))
        )
        row = make_message(
            message_id,
            author,
            content,
            timestamps[author].strftime(_random.choice(_TIME_FORMATS)),
        )
        rows += [row] * _random.choice([1, 1, 1, 1, 2, 3])
    rows += [
        make_message(1, "silent", None, None),
        make_message(2, "only stop words", "и не чё и", "2024-01-01"),
        make_message(
            3,
            "talkative",
            "и " + "хорошо " * 512 + "плохо " * 900 + "нью йорк",
            "1969-12-31 20:59:59",
        ),
    ]
    _random.shuffle(rows)
    return rows


def _page(gif_id: int, day: int, status: int | None, image_url: str | None) -> tuple:
    html = (
        None
        if image_url is None
        else f'<html><meta property="og:image" content="{image_url}"></html>'
    )
    return f"https://gifs.example/{gif_id}", datetime(2024, 1, day), status, html


def _generate_books() -> list[tuple]:
    titles = [
        "The Cat",
        "cat, CAT & dog",
        "the",
        " Dog-days\u00a0",
        "Élan x",
        "Война и мир",
        " ",
        "",
        None,
    ]
    years = ["1999", " 2025 ", "1450", "1449", "2026", "0", "19??", "+1999", None]
    names = ["Ann", "ann", " Ann", "Ёж", "", None]
    return [
        (
            book_id,
            _random.choice(titles),
            _random.choice(names),
            _random.choice(years),
            _random.choice(names),
        )
        for book_id in _random.choices([*range(2**33, 2**33 + 45), None], k=90)
    ]


def _ratings() -> list[tuple]:
    # User IDs 5 and 5 + 2^32 would collide if cast to 32-bit integers.
    user_ids = [*range(1, 40), *[5 + 2**32] * 20, None]
    book_ids = [*range(2**33, 2**33 + 60), *[2**33] * 20, 5, None]
    scores = [*range(1, 11), 0, 0, 0, 11, -1, None]
    return [
        (_random.choice(user_ids), _random.choice(book_ids), _random.choice(scores))
        for _ in range(900)
    ]


def _generate_matrix_cells(
    pair_id: int, side: str, n_rows: int, n_cols: int, density: float = 1.0
) -> list[tuple]:
    cells = [(i, j) for i in range(n_rows) for j in range(n_cols)]
    sampled_cells = [
        cell for cell in cells if cell == cells[-1] or _random.random() < density
    ]
    return [
        (pair_id, side, i, j, _random.choice([0, 1, -7, 10**8]))
        for i, j in sampled_cells
    ]


TABLES = {
    "messages": _generate_messages(),
    "link_pages": [
        *[
            _page(0, 1, 200, "old"),
            _page(0, 2, 200, "a?x=&lt;1&gt;&amp;y=&#34;"),
            _page(0, 3, 500, "error"),
        ],
        *[
            _page(1, 1, 200, "z"),
            _page(1, 1, 200, "b"),
            _page(1, 1, 200, "b"),
            _page(1, 1, 200, None),
        ],
        *[_page(2, 1, 200, "b"), _page(3, 1, 200, "gone"), _page(3, 2, 200, None)],
        *[
            _page(4, 1, None, None),
            _page(4, 2, 404, "error"),
            _page(4, 2, 404, "error"),
            _page(9, 1, 200, ""),
        ],
    ],
    "word_forms": [
        *[
            ("кошки", 2, "кошка"),
            ("кошки", 3, "кот"),
            ("кошка", 1, "кот"),
            ("йорке", 1, "Йорк"),
            ("ещё", 1, "и"),
        ],
        *[
            ("дураки", 1, "дурак"),
            ("чтото", 1, "что-то"),
            ("тыж", 1, "ты же"),
            ("тире", 1, "-"),
        ],
    ],
    "stop_words": [
        ("и", "russian"),
        ("и", "russian"),
        ("не", "russian"),
        ("the", "english"),
        ("кот", "english"),
    ],
    "profanity_lines": [
        (" ДУРАК\u00a0",),
        ("дурак",),
        ("",),
        ("ты же",),
        ("плохо",),
        ("не",),
    ],
    "sentiment_weights": [
        ("хорошо", 0, 9000, 0),
        ("плохо", 0, 0, 9000),
        ("кот", 100, 100, -50),
        ("же", -1, 0, 0),
    ],
    "entity_phrases": [
        *[
            ("нью йорк", "place"),
            ("нью йорк", "person"),
            ("нью йорк сити", "place"),
            ("йорк сити", "place"),
        ],
        *[("йорк", "place"), ("кот", "person"), ("кот кот", "person")],
    ],
    "books": _generate_books(),
    "ratings": _ratings(),
    "matrix_cells": [
        *_generate_matrix_cells(1, "a", 9, 7),
        *_generate_matrix_cells(1, "b", 7, 8),
        *_generate_matrix_cells(2, "a", 40, 30, 0.05),
        *_generate_matrix_cells(2, "b", 30, 20, 0.05),
        *_generate_matrix_cells(3, "a", 2, 2),
        *_generate_matrix_cells(3, "b", 1, 2),
        *_generate_matrix_cells(4, "b", 2, 2),
    ],
    "sample_values": [
        *[(1, _random.expovariate(1)) for _ in range(200)],
        *[(2, 1e12 + _random.choice([0, 1, 1, 5])) for _ in range(50)],
        *[(3, 0.1)] * 7,
        *[
            (4, 3.0),
            (4, float("inf")),
            (5, None),
            (5, float("nan")),
            (1, float("-inf")),
        ],
    ],
    "embeddings": [
        (1, [1.0, 2.0]),
        (2, None),
        (3, []),
        (4, [0.5, None, float("nan"), float("inf")]),
        (5, [1.0, 2.0]),
    ],
}
