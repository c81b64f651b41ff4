"""Tests for column functions. All malformed inputs are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import evaluate
from wiredesk.functions import json_text, text, times, urls, values

JSON_STRINGS = st.text(st.sampled_from('a"\\,:{}[] \n\té🚨') | st.just("n"), max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.just(0.5) | JSON_STRINGS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_STRINGS, inner, max_size=3),
    max_leaves=5,
)


def assert_function_results(spark, function, cases: dict, value_type="STRING"):
    assert dict(zip(cases, evaluate(spark, function, cases, value_type))) == cases


def test_wall_clock_drops_offset_and_rejects_invalid_iso_timestamps(spark):
    local_time = datetime(2025, 3, 9, 2, 30)
    valid = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30": local_time,
        "2025-03-09T02:30Z": local_time,
        "2025-03-09T02:30:00-08:00": local_time,
        "2025-03-09T02:30:00.999999999999Z": local_time
        + timedelta(microseconds=999_999),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        *(
            None,
            "",
            "2025",
            "2025-3-9",
            "1741487400",
            "09/03/2025",
            "2025-02-30",
            "0000-01-01",
        ),
        *(
            "2025-03-09T24:00",
            "2025-03-09T02:30:60",
            "2025-03-09T02",
            "2025-03-09Z",
            "2025-03-09T",
        ),
        *(
            " 2025-03-09",
            "2025-03-09\n",
            "2025-03-09t02:30",
            "2025-03-09T02:30+0800",
            "٢٠٢٥-٠٣-٠٩",
        ),
    ]
    assert_function_results(spark, times.wall_clock, valid | dict.fromkeys(invalid))


def test_utc_time_applies_offset(spark):
    noon = datetime(2025, 3, 9, 12)
    timestamps = [
        "2025-03-09T12:00",
        "2025-03-09T12:00Z",
        "2025-03-09T17:30+05:30",
        "2025-03-09T11:30-00:30",
    ]
    assert_function_results(
        spark, times.utc_time, dict.fromkeys(timestamps, noon) | {"noon": None}
    )


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start = datetime(2025, 3, 9, 1, 30)
    epsilon = timedelta(microseconds=1)
    cases = {start + epsilon: 0, start - epsilon: -1, start + timedelta(hours=2): 7200}
    assert_function_results(
        spark,
        lambda end: times.seconds_between(times.timestamp_ntz_literal(start), end),
        cases,
        "TIMESTAMP_NTZ",
    )


def test_as_utc_handles_ambiguous_dst_hour_in_session_timezone(spark):
    timestamps = [datetime(2025, 11, 2, hour, 30, 0, 7) for hour in (5, 6)]
    assert_function_results(
        spark,
        times.as_utc,
        {ts.replace(tzinfo=timezone.utc): ts for ts in timestamps},
        "TIMESTAMP",
    )


def test_weeks_start_on_monday(spark):
    monday = date(2025, 4, 21)
    assert_function_results(
        spark, times.week_start, {monday: monday, date(2025, 4, 27): monday}, "DATE"
    )


def test_lenient_integer(spark):
    invalid = dict.fromkeys(
        [None, "", "abc", "3.5", "1e1", "1,200", "1" * 19, "\u00a07", "- 1"], 0
    )
    assert_function_results(
        spark,
        values.lenient_integer,
        {"12": 12, " \t7\n": 7, "-3": -3, "+007": 7} | invalid,
    )


def test_null_tokens_require_exact_match(spark):
    cases = {"NULL": None, "\\N": None, "": None, "null": "null", " NULL": " NULL"}
    assert_function_results(spark, values.null_if_token, cases)


def test_digest_preserves_field_boundaries(spark):
    pairs = [["a", "bc"], ["ab", "c"], [None, "abc"], ["abc", None], ["abc", "null"]]
    digests = evaluate(
        spark,
        lambda pair: F.hex(values.digest(pair[0], pair[1])),
        pairs,
        "ARRAY<STRING>",
    )
    assert len(set(digests)) == len(pairs)


def test_headline_ignores_case_punctuation_and_spacing(spark):
    cases = {
        " Storm,\u00a0HITS_coast! ": "storm hits coast",
        "🚨?!": "",
        "ЖАРА 40%": "жара 40",
        None: None,
    }
    assert_function_results(spark, text.headline, cases)


def test_canonical_url(spark):
    cases = {
        "HTTPS://WWW.Site.example/Path//?utm_a=1&&b=2&UTM_c=3#x?y": "site.example/Path?b=2&UTM_c=3",
        "http://www.www.site.example?utm_a=1": "www.site.example",
        "http://site.example#/a": "site.example",
        "http://site.example/a b?q=?": "site.example/a b?q=?",
        " http://site.example": None,
        "/relative": None,
    }
    assert_function_results(spark, urls.canonical_url, cases)


def test_json_parsers_require_single_complete_object(spark):
    invalid = [
        *(
            None,
            "",
            "null",
            "7",
            '"a"',
            '[{"a":"x"}]',
            '{"a":"x"',
            '{"a":"x",}',
            "{'a':'x'}",
        ),
        *(
            '{"a":"x"} y',
            '{"a":"x"}{}',
            '{"a":"x"},{}',
            '{"a":"x"}]}',
            '{"a":NaN}',
            '{"a":"\t"}',
        ),
    ]
    valid = {
        ' {"a":"x"}\n': "x",
        '{"a":"x","a":"y"}': "y",
        '{"\\u0061": [1, {"b": null}]}': '[1,{"b":null}]',
    }
    for parser in (
        lambda col: json_text.parse_json_object(col, "a STRING"),
        json_text.json_members,
    ):
        assert_function_results(
            spark, lambda col: parser(col)["a"], valid | dict.fromkeys(invalid)
        )


def test_json_end_sentinel_cannot_be_spoofed(spark):
    payloads = [
        '{"a":"x"},{"end_of_json_text":""}]} junk',
        '{"a":"x"}],"items":[{"a":"y"}',
    ]
    assert_function_results(spark, json_text.json_members, dict.fromkeys(payloads))
    assert_function_results(spark, json_text.is_json, dict.fromkeys(payloads, False))


def test_non_string_json_values_preserve_literal_format(spark):
    cases = {
        **{
            f'{{"a": {n} }}': n
            for n in ("12345678901234567890.5", "1e999", "1745314200.5", "-0")
        },
        '{"b": "1", "a": [1.50, "2.50", {"c": -1E2}]}': '[1.50,"2.50",{"c":-1E2}]',
        r'{"a": ["🚨", "\ud83d\udea8", "\\uD83D\n\""]}': r'["🚨","🚨","\\uD83D\n\""]',
        r'{"a": "[\"\\uD83D\\uDEA8\", 1.50]"}': r'["\uD83D\uDEA8", 1.50]',
    }
    for parser in (
        lambda col: json_text.extract_json_fields(col, ("a",)),
        json_text.json_members,
    ):
        assert_function_results(spark, lambda col: parser(col)["a"], cases)


def test_is_json(spark):
    cases = dict.fromkeys(["null", "7", '""', " [1] ", "{}"], True)
    assert_function_results(
        spark,
        json_text.is_json,
        cases | dict.fromkeys([None, " ", "1,2", "1 2", "ping", "[1"], False),
    )


def test_json_member_types_distinguishes_quoted_from_unquoted_values(spark):
    line = r'{"a":"1","b":1,"c":1e3,"d":"[]","e":[],"f":{},"g":null,"h":"x\"","h":false,"":"null"}'
    (actual,) = evaluate(spark, json_text.json_member_types, [line])
    assert dict(actual) == {
        **dict.fromkeys(["a", "d", ""], "string"),
        **{
            "b": "integer",
            "c": "float",
            "e": "array",
            "f": "object",
            "g": "null",
            "h": "boolean",
        },
    }


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.dictionaries(JSON_STRINGS, JSON_VALUES, max_size=3), st.integers(0, 40)
        )
    )
)
def test_json_members_matches_python_on_complete_and_truncated_input(spark, cases):
    texts = [
        json.dumps(members, indent=1)[:end]
        for members, length in cases
        for end in (None, length)
    ]
    parsed = map(by_hand.json_object, texts)
    expected = [
        obj if obj is None else {k: by_hand.to_json_text(v) for k, v in obj.items()}
        for obj in parsed
    ]
    assert evaluate(spark, json_text.json_members, texts) == expected
