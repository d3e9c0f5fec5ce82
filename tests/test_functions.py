import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from velotide.functions import clock, documents, geo, status

# This time falls in a DST gap, so it doesn't exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 44, 59)


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column `x`, preserving input order."""

    def evaluate_expression(expression, dtype, inputs):
        df = create_df(
            spark,
            {"n": "int", "x": dtype},
            [{"n": n, "x": value} for n, value in enumerate(inputs)],
        )
        column = F.expr(expression) if isinstance(expression, str) else expression
        return [value for _, value in sorted(df.select("n", column).collect())]

    return evaluate_expression


def test_wall_clock_arithmetic_ignores_session_timezone(evaluate):
    def evaluate_in_dst_gap(expression):
        return evaluate(expression, "timestamp_ntz", [DST_GAP_TIME])[0]

    assert evaluate_in_dst_gap(clock.time_bucket("x")) == datetime(2024, 3, 10, 2, 30)
    assert evaluate_in_dst_gap(clock.hour_floor("x")) == datetime(2024, 3, 10, 2)
    assert evaluate_in_dst_gap(clock.subtract_hours("x", -1)) == datetime(
        2024, 3, 10, 3, 44, 59
    )
    assert evaluate_in_dst_gap(clock.format_timestamp("x")) == "2024-03-10 02:44:59"
    assert (
        evaluate_in_dst_gap(clock.from_event_time(clock.to_event_time("x")))
        == DST_GAP_TIME
    )
    assert (
        evaluate_in_dst_gap(
            clock.seconds_between(clock.wall_clock(datetime(2024, 3, 10)), "x")
        )
        == 2 * 3600 + 44 * 60 + 59
    )


def test_wall_clock_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.wall_clock(datetime.now(timezone.utc))


def test_epoch_to_local_handles_dst_gap_and_overlap(evaluate):
    actual = evaluate(
        clock.epoch_to_local("x"),
        "bigint",
        [1552197600, 1552201200, 1572757200, 1572760800],
    )
    assert actual == [
        datetime(2019, 3, 10, 1),
        datetime(2019, 3, 10, 3),
        *[datetime(2019, 11, 3, 1)] * 2,
    ]


def test_parse_contact_time_accepts_only_two_formats(evaluate):
    cases = {
        "2024-11-04 05:03:11 PM": datetime(2024, 11, 4, 17, 3, 11),
        "2024-11-04 12:03:11 AM": datetime(2024, 11, 4, 0, 3, 11),
        "2024-11-04 12:03:11 PM": datetime(2024, 11, 4, 12, 3, 11),
        "2024-11-04T12:03:11": datetime(2024, 11, 4, 12, 3, 11),
        "2024-11-31 01:00:00 PM": None,
        "2024-11-04 13:00:00 PM": None,
        "2024-11-04T17:03:11 ": None,
    }
    assert evaluate(clock.parse_contact_time("x"), "string", cases) == list(
        cases.values()
    )


def test_parse_json_payload_requires_exactly_one_json_value(evaluate):
    # The malformed bodies are synthetic.
    cases = {None: "no_body", "": "no_body", "null": None, ' {"a": [1]}\n': None}
    cases |= dict.fromkeys(
        [
            " ",
            '{"a": 1',
            '{"a": 1} x',
            "{}{}",
            "1, 2",
            "1]",
            "1, 2]",
            "{'a': 1}",
            "NaN",
        ],
        "not_json",
    )
    assert evaluate(
        f"{documents.parse_json_payload('x')}.fault", "string", cases
    ) == list(cases.values())


def test_minify_json_removes_only_whitespace_outside_strings(evaluate):
    value = {
        "z": ["a b", 'say "hi" \\', " ", " 🚲"],
        "a": [None, 1.5, {}],
        "long": ["x \\ y"] * 50_000,
    }
    bodies = [
        json.dumps(value, indent="\t", ensure_ascii=False),
        " null ",
        "[1.10, 1e2]",
        "[1,",
    ]
    minified = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    assert evaluate(documents.minify_json("x"), "string", bodies) == [
        minified,
        "null",
        "[1.10,1e2]",
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "12": 12,
                "12.0": 12,
                "12.5": None,
                '"12"': None,
                "true": None,
                "null": None,
                "2147483648": None,
            },
        ),
        (
            "bigint",
            {
                "1e1": 10,
                "1.2e9": 1_200_000_000,
                "1e-30": None,
                "1e30": None,
                "9007199254740993.5": None,
            },
        ),
        (
            "bigint",
            {
                "1e17": 10**17,
                "-1.23456789012345e18": -123456789012345 * 10**4,
                "4503599627370497e0": 2**52 + 1,
            },
        ),
        (
            "bigint",
            {"9.3e18": None, "4503599627370497.5": None, "9007199254740993e0": None},
        ),
        ("boolean", {"true": True, "false": False, '"true"': None, "1": None}),
        (
            "decimal(5,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0.0049": 0,
                "999.995": None,
            },
        ),
    ],
)
def test_json_values_are_cast_strictly(evaluate, kind, cases):
    assert evaluate(
        documents.strict_cast_variant("parse_json(x)", kind), "string", cases
    ) == list(cases.values())


def test_weather_status_is_observed_after_more_than_one_hour(evaluate):
    hour_start = clock.wall_clock(datetime(2019, 5, 7, 10))
    actual = evaluate(
        status.weather_status(hour_start, F.col("x")),
        "bigint",
        [1557241200, 1557241201],
    )
    assert actual == ["predicted", "observed"]


def test_request_keys_never_use_scientific_notation(evaluate):
    actual = evaluate(
        geo.request_key("x", "x", F.lit(7)), "decimal(11,8)", [0, -1e-8, -122.4, None]
    )
    assert actual == [
        "0.00000000,0.00000000,7",
        "-0.00000001,-0.00000001,7",
        "-122.40000000,-122.40000000,7",
        None,
    ]
