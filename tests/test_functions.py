"""Column expressions, value by value. The broken texts are made up for the tests."""

from datetime import date, timedelta

from pyspark.sql.functions import col, lit

from forgelake.functions.events import is_bot_login
from forgelake.functions.json import (
    parse_json_map_exact,
    get_json_value,
    extract_json_fields,
)
from forgelake.functions.numbers import parse_integer, rounded_ratio
from forgelake.functions.time import (
    date_key,
    hour_start,
    parse_instant,
    shift_timestamp,
    utc_date,
    utc_hour,
    utc_week,
)
from tests.building import at
from tests.comparing import collect_rows


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    assert (
        dict(collect_rows(input_df.withColumn("result", column_fn(col("value")))))
        == expected
    )


def test_is_bot_login_matches_only_bot_suffixes(spark):
    bots = dict.fromkeys(["tidy[bot]", "night-bot", "night-BoT", "[bot]"], True)
    non_bots = dict.fromkeys(
        ["tidy[BOT]", "robot", "[bot]tidy", "tidy[bot]\n", "night-bot ", "", None],
        False,
    )
    assert_maps(spark, is_bot_login, bots | non_bots)


def test_parse_instant_accepts_iso_8601_and_defaults_to_utc(spark):
    valid = {
        "2026-07-01T12:30:05Z": at("2026-07-01 12:30:05"),
        "2026-07-01 12:30:05": at("2026-07-01 12:30:05"),
        "2026-07-01T23:30:00-02:00": at("2026-07-02 01:30"),
        "2026-07-01T12:30+0530": at("2026-07-01 07:00"),
        "2026-07-01T12:30:05.123456Z": at("2026-07-01 12:30:05.123456"),
        "20260701T120000Z": at("2026-07-01 12:00"),
        "2026-07-01T12:00:00,5Z": at("2026-07-01 12:00:00.5"),
        "2026-07-01T12Z": at("2026-07-01 12:00"),
        "2026-07-01": at("2026-07-01 00:00"),
    }
    invalid = [
        "2026",
        "10:15",
        "2026-02-30T00:00:00Z",
        "2026-07-01T25:00:00Z",
        "2026-7-1",
        "now",
        "",
        None,
    ]
    assert_maps(spark, parse_instant, valid | dict.fromkeys(invalid))


def test_parse_integer_returns_null_for_non_integers_and_overflow(spark):
    expected = {"7": 7, "-7": -7, "2147483647": 2**31 - 1} | dict.fromkeys(
        ["2147483648", "3.7", "1e3", "x", "", None]
    )
    assert_maps(spark, lambda text: parse_integer(text, "int"), expected)


def test_get_json_value_requires_well_formed_document(spark):
    found = {
        '{"a":{"b":"x"}}': "x",
        ' { "z" : [], "\\u0061" : { "b" : "\\u00e9" } } ': "é",
        '{"a":{"b":""}}': "",
        '{"a":{"b":"null"}}': "null",
        '{"a":{"b":7}}': "7",
    }
    missing = [
        '{"a":{"b":null}}',
        '{"a":"b"}',
        '{"b":"x"}',
        '[{"a":{"b":"x"}}]',
        "null",
        "",
        None,
    ]
    malformed = [
        '{"a":{"b":"x"}',
        '{"a":{"b":"x"},"z":',
        '{"a":{"b":"x"}}}',
        '{"a":{"b":"x"}}{}',
        "{'a':{'b':'x'}}",
    ]
    suffixes = [
        ',"x":1',
        ',"v":{"a":{"b":"y"}}',
        ",{}",
        '],"v":[{},{"a":{"b":"y"}}',
        ",{}]}",
    ]
    malformed += ['{"a":{"b":"x"}}' + suffix for suffix in suffixes]
    assert_maps(
        spark,
        lambda text: get_json_value(text, "a.b"),
        found | dict.fromkeys(missing + malformed),
    )


def test_json_extraction_handles_escaped_keys(spark):
    found = dict.fromkeys(['{"a/b":"x"}', '{"a\\/b":"x"}', '{"\\u0061/b":"x"}'], "x")
    missing = dict.fromkeys(
        ['{"z":"x"}', '{"c":"a/b"}', '{"c":{"a/b":"x"}}', "{}", None]
    )
    assert_maps(
        spark,
        lambda text: extract_json_fields(text, "z", "a/b")["a/b"],
        found | missing,
    )
    assert_maps(spark, lambda text: get_json_value(text, "a/b"), found | missing)


def test_parse_json_map_exact_preserves_numeric_literals(spark):
    values = [
        "0.12345678901234567890123",
        "1e400",
        '{"a":[1.50,-2E-3,7],"b":"c:1.50, \\"[2.0]"}',
        "1" * 30,
    ]
    valid = {f'{{"id":1.0,"payload":{value}}}': value for value in values} | {
        '{"payload":"[1.0]"}': "[1.0]"
    }
    malformed = [
        '{"payload":' + suffix
        for suffix in ('1},"k":1', '1.5},"k":1', "01.5}", "1.}", "1,2.5:1}")
    ]
    assert_maps(
        spark,
        lambda text: parse_json_map_exact(text)["payload"],
        valid | dict.fromkeys(malformed),
    )


def test_rounded_ratio_rounds_exact_value_half_up(spark):
    # The double nearest to 1.005 lies just below it.
    expected = {1_005: 1.01, 1_004: 1.0, 0: 0.0, 5: 0.01}
    assert_maps(
        spark,
        lambda numerator: rounded_ratio(numerator, lit(1_000), decimals=2),
        expected,
        "bigint",
    )


def test_date_parts_ignore_session_timezone(spark):
    ts = lit(at("2026-06-01 00:10"))
    date_parts = (
        utc_date(ts),
        utc_hour(ts),
        hour_start(ts),
        utc_week(ts),
        date_key(utc_date(ts)),
    )
    monday = date(2026, 6, 1)
    assert collect_rows(spark.range(1).select(*date_parts)) == [
        (monday, 0, at("2026-06-01 00:00"), monday, 20260601)
    ]


def test_shift_timestamp_uses_elapsed_time_across_dst_transition(spark):
    expected = {at("2026-03-05 12:00"): at("2026-03-12 12:00")}
    assert_maps(
        spark, lambda ts: shift_timestamp(ts, timedelta(days=7)), expected, "timestamp"
    )
