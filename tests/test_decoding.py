"""Tests for parsing delimited lines, JSON payloads and timestamps. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql.functions import col

from matinee.functions.payloads import (
    NUMBER,
    STRING,
    STRING_OR_INTEGER,
    with_json_members,
)
from matinee.functions.text import normalize_text
from matinee.functions.times import HOUR, parse_event_time, period_start, utc_date
from matinee.plans.actions import decode_action_lines, decode_timed_actions
from matinee.plans.movies import decode_movie_fields, decode_movies
from matinee.sources.files import read_lines
from tests.odd_rows import CLAPPER, NON_ASCII_DIGITS
from tests.support import (
    assert_rows,
    utc_time,
    make_lines_df,
    make_movie_line,
    write_file,
)


def generate_strings(tokens: list[str], max_tokens: int) -> list[str]:
    return [
        "".join(combination)
        for n in range(max_tokens + 1)
        for combination in product(tokens, repeat=n)
    ]


# Partial delimiters can overlap with a full delimiter, as in '_!_!_'.
TEXTS = generate_strings(["_!_", "_", "!", " ", CLAPPER], 5)
NON_BLANK_TEXTS = [text for text in TEXTS if text.strip(" ")]


def test_movie_fields_are_split_from_left_to_right():
    lines = [
        *NON_BLANK_TEXTS,
        "_!_".join("abcdefghijklmno"),
        "\ta",
        "\N{NO-BREAK SPACE}",
    ]
    expected = [(line.split("_!_") + [None] * 13)[:13] for line in lines]
    assert_rows(decode_movie_fields(make_lines_df(None, "", " \t ", *lines)), expected)


def test_action_lines_are_decoded_or_rejected():
    expected = [
        (*line.split("_!_")[:2], None) if "_!_" in line else (None, None, line)
        for line in NON_BLANK_TEXTS
    ]
    assert_rows(decode_action_lines(make_lines_df(None, *TEXTS)), expected)


def test_list_fields_preserve_order_duplicates_and_empty_elements():
    fields = generate_strings(["|", "a", " "], 4)
    movies_df = decode_movies(
        make_lines_df(*[make_movie_line(field, field, "t") for field in fields])
    )
    assert_rows(
        movies_df.select("id", "actors"),
        [(field, field.split("|") if field else []) for field in fields],
    )


def test_long_lines_are_not_truncated(spark, tmp_path):
    name = "né" * 500_000
    actors = [f"actor {n}" for n in range(20_000)]
    input_path = write_file(
        tmp_path / "catalog.txt", make_movie_line("m", "|".join(actors), "t", name)
    )
    assert_rows(
        decode_movies(read_lines(spark, input_path)), [("m", name, actors, ["t"])]
    )


def test_crlf_line_endings_are_stripped_from_last_field(spark, tmp_path):
    input_path = write_file(tmp_path / "log.csv", "u_!_m\r", "\r", "v_!_n\r")
    assert_rows(
        decode_action_lines(read_lines(spark, input_path)),
        [("u", "m", None), ("v", "n", None)],
    )


def test_action_timestamps_require_exactly_ten_ascii_digits():
    invalid_times = [
        "",
        "170925120",
        "1709251200000",
        " 709251200",
        "-709251200",
        "1709251e+3",
        NON_ASCII_DIGITS,
    ]
    lines_df = make_lines_df(
        "u_!_m_!_1709251200",
        "u_!_1709251200",
        "1709251200",
        *[f"u_!_m_!_{time}" for time in invalid_times],
    )
    assert_rows(decode_timed_actions(lines_df), [("u", "m", utc_time("01 00:00:00"))])


def test_event_times_must_be_valid_and_match_exact_format():
    valid_times = [
        "2024-02-29 23:59:59",
        "1969-12-31 23:59:59",
        "1582-10-10 00:00:00",
        "2024-09-29 03:00:00",
    ]
    invalid_times = [
        "2023-02-29 00:00:00",
        "2024-03-04 24:00:00",
        "2024-03-04 10:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid_times += [
        "2024-03-04T10:00:00",
        "2024-3-4 10:00:00",
        "2024-03-04 10:00:00\n",
        "2024-03-04",
        "",
        None,
    ]
    parsed_df = make_lines_df(*valid_times, *invalid_times).withColumn(
        "time", parse_event_time(col("line"))
    )
    expected = [(text, datetime.fromisoformat(text)) for text in valid_times] + [
        (text, None) for text in invalid_times
    ]
    assert_rows(parsed_df, expected)


def test_pre_epoch_timestamps_are_truncated_in_utc():
    event_time = parse_event_time(col("line"))
    periods_df = make_lines_df("1969-12-31 23:59:59").select(
        period_start(event_time, HOUR), utc_date(event_time)
    )
    assert_rows(
        periods_df, [(datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31))]
    )


def test_payload_must_be_single_complete_json_object():
    valid_json = '{"a": "x\\"}", "b": [1, {"c": null}], "d": -1.5e3}'
    truncated = [valid_json[:end] for end in range(len(valid_json))]
    invalid = [
        f"{valid_json}{suffix}"
        for suffix in (" x", ",", "]", "}", valid_json, f",{valid_json}")
    ]
    invalid += [
        None,
        "null",
        "7",
        '"a"',
        f"[{valid_json}]",
        "{'a': 'x'}",
        '{a: "x"}',
        '{"a": "x",}',
        '{"d": NaN}',
    ]
    invalid += [valid_json + ',{"__end_of_text__":0}] junk']
    parsed_df = with_json_members(
        make_lines_df(valid_json, f" {valid_json}\t", "{}", *truncated, *invalid),
        "line",
        {"a": STRING},
    )
    valid_rows = [
        (valid_json, True, 'x"}'),
        (f" {valid_json}\t", True, 'x"}'),
        ("{}", True, None),
    ]
    assert_rows(
        parsed_df, valid_rows + [(text, False, None) for text in truncated + invalid]
    )


def test_json_type_mismatch_nulls_only_the_affected_field():
    values = [
        "x",
        "",
        "12",
        "1.5",
        "true",
        "[1]",
        "NaN",
        12,
        -7,
        10**30,
        1.5,
        True,
        None,
        [1],
        {"text": "x"},
    ]
    combinations = list(product(values, repeat=3))
    field_types = {"number": NUMBER, "text": STRING, "key": STRING_OR_INTEGER}
    payloads_df = make_lines_df(
        *[
            json.dumps(dict(zip(field_types, combination)))
            for combination in combinations
        ]
    )
    expected = [
        (
            float(number) if type(number) in (int, float) else None,
            text if type(text) is str else None,
            str(key) if type(key) in (str, int) else None,
        )
        for number, text, key in combinations
    ]
    assert_rows(
        with_json_members(payloads_df, "line", field_types).select(*field_types),
        expected,
    )


def test_normalize_text_changes_only_case_surrounding_spaces_and_unicode_form():
    expected = {
        " ZOE\N{COMBINING DIAERESIS} ": "zoë",
        "Zoe": "zoe",
        "a  b": "a  b",
        "\tA": "\ta",
        " ": "",
    }
    assert_rows(
        make_lines_df(*expected).withColumn("folded", normalize_text(col("line"))),
        expected.items(),
    )
