"""Edge-case rows for every rule. All rows, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import json
from datetime import date, timedelta

from tests.support import utc_time, make_movie_line

# TILDE sorts first by code point; CLAPPER sorts first by UTF-16 code unit, which is how Java compares strings.
TILDE = "\N{FULLWIDTH TILDE}"
CLAPPER = "\N{CLAPPER BOARD}"
NON_ASCII_DIGITS = "\N{ARABIC-INDIC DIGIT ONE}" * 10


def _make_dated_rows(day: int, *lines: str | None) -> list[tuple]:
    return [(line, date(2024, 3, day)) for line in lines]


def _make_action_line(
    user_id: str, item_id: str, event_time: str = "10 12:00:00"
) -> str:
    return f"{user_id}_!_{item_id}_!_{utc_time(event_time).timestamp():.0f}_!_open_!_tv"


def _make_event_payload(event_time: str, name: object, **fields) -> str:
    return json.dumps({"event_time": f"2024-03-{event_time}", "name": name, **fields})


def _records(*timed_payloads: tuple[str, str]) -> list[tuple]:
    return [
        (seq_no, f"shard-{seq_no % 2}", "odd", utc_time(arrival_time), payload)
        for seq_no, (arrival_time, payload) in enumerate(timed_payloads, start=-3)
    ]


def _make_on_time_event(event_time: str, name: object, **fields) -> tuple[str, str]:
    return event_time, _make_event_payload(event_time, name, **fields)


_MOVIE_LINES = [
    *_make_dated_rows(
        1, None, "", " \t ", "\N{NO-BREAK SPACE}", "lone", "short_!_x", "_!_", "_!_!_!_"
    ),
    *_make_dated_rows(
        1,
        make_movie_line("", "Ann", "noir"),
        make_movie_line("9", "Ann||Bo", "noir|"),
        make_movie_line("9", "Ann||Bo", "noir|"),
        make_movie_line("10", "Bo|Bo", "|"),
        make_movie_line("010", "noir", "Ann"),
        make_movie_line("10 ", " ann |ANN|Zoë|Zoe\N{COMBINING DIAERESIS}", "Noir"),
        make_movie_line(TILDE, f"{TILDE}|{CLAPPER}", "west", name='say "hi"\t\\n '),
        make_movie_line(CLAPPER, f"{CLAPPER}|{TILDE}|Cy", "west", name=""),
        make_movie_line("halves", "Cy", ""),
        make_movie_line("halves", "", "west"),
        make_movie_line("shifted", "Ann", "noir", name="a_!_b"),
        make_movie_line("long", "Di", "epic") + "_!_x" * 9,
        make_movie_line("cold", "Ann|Cy", ""),
    ),
    *_make_dated_rows(
        5,
        make_movie_line("9", "Bo|Ann|Cy", "noir"),
        make_movie_line("9", "Bo|Di", "epic"),
    ),
    *_make_dated_rows(
        9, make_movie_line("9", "", ""), make_movie_line("10", "Bo", "|")
    ),
    *_make_dated_rows(
        28,
        make_movie_line("fresh", "Di", "west"),
        make_movie_line("long", "Ann", "epic"),
    ),
    *_make_dated_rows(30, make_movie_line("future", "Cy", "noir")),
    *_make_dated_rows(31, None),
]

_ACTION_LINES = [
    *_make_dated_rows(
        2, None, "", "\t", "one field", "one field", "_!_", "u1_!_", "_!_9", "u1_!_!_9"
    ),
    *_make_dated_rows(
        3,
        "u1_!_9",
        "u1_!_9",
        "u1 _!_10 ",
        "01_!_010",
        "u2_!_halves",
        "u2_!_nowhere",
        "u3_!_long",
    ),
    *_make_dated_rows(
        3,
        f"{TILDE}_!_{CLAPPER}",
        f"{CLAPPER}_!_{TILDE}",
        "u3_!_shifted",
        "u4_!_fresh",
        "u4_!_future",
    ),
    *_make_dated_rows(3, "u5_!_77", "u6_!_nulls", "u7_!_no lists"),
    *_make_dated_rows(
        4,
        *[
            f"u2_!_10_!_{time}"
            for time in ("", "now", "170950000", "17095000000", "+170950000")
        ],
    ),
    *_make_dated_rows(
        4,
        *[
            f"u2_!_10_!_{time}"
            for time in ("0" * 10, "9" * 10, NON_ASCII_DIGITS, "1709500000 ")
        ],
    ),
    *_make_dated_rows(6, *[f"crawler_!_page{number}" for number in range(80)]),
    *_make_dated_rows(
        10,
        *[
            _make_action_line("u1", "10", f"10 {time}")
            for time in ("12:00:00", "12:00:00", "12:30:00")
        ],
    ),
    *_make_dated_rows(
        11,
        _make_action_line("u1", "9", "10 13:00:01"),
        _make_action_line("u1", "9", "10 23:50:00"),
    ),
    *_make_dated_rows(
        15, _make_action_line("u1", "10", "11 00:10:00"), _make_action_line("42", "9")
    ),
    *_make_dated_rows(21, _make_action_line("u3", "9", "21 08:00:00")),
    *_make_dated_rows(22, _make_action_line("u3", "10", "23 08:00:00")),
    *_make_dated_rows(28, _make_action_line("u8", "", "28 08:00:00")),
]

_MOVIE_JSON_LINES = [
    None,
    " ",
    "null",
    "{}",
    "[]",
    '[{"id": "1"}]',
    '{"id": "1"} tail',
    '{"id": "1"}{"id": "2"}',
    '{"id": "1"},{"id": "2"}',
    "{'id': '1'}",
    '{"id": "1", "actors": ["Ann"',
    '{"ID": "1", "name": "12", "extra": {"id": "inner"}}',
    '{"movie_type": ["noir"], "id": 77, "actors": ["\\u0041nn"], "name": "true"}',
    ' {"id": "nulls", "actors": ["Bo", null], "movie_type": [null], "name": null} ',
    '{"id": "no lists", "actors": null, "movie_type": []}',
    '{"id": "9", "actors": ["Ann", "Eve"], "movie_type": ["noir"]}',
    '{"actors": ["Ann"], "movie_type": ["noir"]}',
]

_STORED_RECS = [
    *[
        ("42", item_id)
        for item_id in ("9", "9", "10", "", "gone", "gone", TILDE, CLAPPER)
    ],
    ("", "9"),
    ("None", "9"),
    ("u1", "9"),
]

_VALID_REQUEST_PAYLOADS = [
    '{"user_id": 42}',
    '{"user_id": "42"}',
    '{"user_id": " 42"}',
    '{"user_id": ""}',
]
_INVALID_REQUEST_PAYLOADS = [
    "",
    "{}",
    "42",
    '{"USER_ID": 42}',
    '{"user_id": null}',
    '{"user_id": 42',
    '{"user_id": 42} x',
]

# User 42 has an action at noon on the 10th. These offsets fall on and just before both bounds of the preceding 24-hour window.
_LEAD_TIMES = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 24)
    for micros in (0, 1)
]

_LOOKUP_REQUESTS = [
    *[
        (request_id, utc_time("02 23:59:59.999"), payload)
        for request_id, payload in enumerate(
            _VALID_REQUEST_PAYLOADS + _INVALID_REQUEST_PAYLOADS
        )
    ]
    * 2,
    *[
        (-index, utc_time("10 12:00:00") - lead_time, _VALID_REQUEST_PAYLOADS[0])
        for index, lead_time in enumerate(_LEAD_TIMES, start=1)
    ],
]

_BAD_TIMES = [
    "32 10:00:00",
    "06 24:00:00",
    "06 10:00:60",
    "06T10:00:00",
    "06 10:00:00.5",
    "6 10:00:00",
]

_BAD_PAYLOADS = [
    *[
        ("06 10:00:00", payload)
        for payload in ("", "", " ", "null", "{}", "[1]", '{"name": "X"')
    ],
    *[
        ("06 10:00:00", _make_event_payload(time, "X", price=1, tx_name="Al"))
        for time in _BAD_TIMES
    ],
    _make_on_time_event("06 10:00:00", None, price=1, tx_name="Al"),
    ("08 10:00:00", ""),
]

_PRICE_RECORDS = _records(
    _make_on_time_event("04 23:59:58", "X", price=100),
    _make_on_time_event("05 00:00:03", "X", price=105.0),
    _make_on_time_event("05 00:00:03", "X", price=120.5),
    _make_on_time_event("05 00:00:03", "X", price=99.0),
    _make_on_time_event("05 00:00:59", "x ", price=1e3),
    _make_on_time_event("05 00:01:00", "", price=0.01),
    *[
        _make_on_time_event("06 00:00:00", "X", price=price)
        for price in (0, -1, "n/a", "12.5", None, [1], {"a": 1})
    ],
    *_BAD_PAYLOADS,
    _make_on_time_event("08 09:00:00", "X", price=99.5),
    ("08 09:00:01", _make_event_payload("05 00:00:01", "X", price=200)),
    ("08 09:00:02", _make_event_payload("07 12:00:00", "X", price=50)),
    ("08 09:00:03", _make_event_payload("04 23:59:58", "X", price=100)),
    ("08 09:00:04", _make_event_payload("04 12:00:04", "X", price=100)),
)

_TRADE_RECORDS = _records(
    _make_on_time_event("04 11:00:00", "X", tx_name=""),
    _make_on_time_event("04 12:00:00", "X", tx_name="Al"),
    _make_on_time_event("04 23:59:52", "X", tx_name="Al"),
    _make_on_time_event("04 23:59:58", "X", tx_name="Al"),
    _make_on_time_event("05 00:00:03", "X", tx_name="Al"),
    _make_on_time_event("05 00:00:03", "X", tx_name="Al"),
    _make_on_time_event("05 00:02:03", "", tx_name="Al"),
    _make_on_time_event("05 00:03:04", "Y", tx_name="Al"),
    ("05 10:01:00", _make_event_payload("05 10:00:00", "X", tx_name="Bea")),
    ("05 10:01:00.001", _make_event_payload("05 10:00:00", "X", tx_name="Cal")),
    _make_on_time_event("06 00:00:00", "X", tx_name=None),
    *_BAD_PAYLOADS,
    ("08 09:00:00", _make_event_payload("05 00:01:03", "X", tx_name="Al")),
    ("08 09:00:00", _make_event_payload("20 00:00:00", "X", tx_name="Al")),
)

EDGE_CASE_ROWS = {
    "movie_lines": _MOVIE_LINES,
    "action_lines": _ACTION_LINES,
    "movie_json_lines": [(line,) for line in _MOVIE_JSON_LINES],
    "stored_recs": _STORED_RECS,
    "lookup_requests": _LOOKUP_REQUESTS,
    "price_records": _PRICE_RECORDS,
    "trade_records": _TRADE_RECORDS,
}
