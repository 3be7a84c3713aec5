"""Tests for parsing raw cell values and formatting timestamps and numbers as strings."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from tallydesk.functions.cells import (
    NULL_TOKENS,
    format_plain_decimal,
    parse_column,
    parse_columns,
)
from tallydesk.functions.changes import (
    month_code,
    month_code_of,
    normalized_action,
    parse_months,
)
from tallydesk.functions.expressions import identifier, literal
from tallydesk.functions.times import (
    hour_start,
    local_date,
    local_hour,
    local_month,
    local_text,
)
from tallydesk.operators.repair import fill_unknown
from tallydesk.schema import DATE, NUMBER, TEXT, TIME
from tests.comparison import to_tuples
from tests.folders import make_dataframe

NOON = datetime(2025, 3, 1, 12)

VALID_VALUES = {
    TEXT: {" a ": " a ", "na": "na", " NA": " NA", "None": "None", " ": " "},
    NUMBER: {"14": 14.0, "14.0": 14.0, " -6.67 ": -6.67, "+007": 7.0},
    DATE: {"2024-02-29": date(2024, 2, 29), " 2025-01-05 ": date(2025, 1, 5)},
    TIME: {
        "2025-03-01T12:00:00Z": NOON,
        "2025-03-01 12:00:00": NOON,
        " 2025-03-01T12:00:00 ": NOON,
        "2025-03-01 07:00:00-05:00": NOON,
        "2025-03-01T17:30:00+05:30": NOON,
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
    },
}

# Synthetic, deliberately malformed values. Spark's built-in casts accept many of them.
INVALID_VALUES = {
    TEXT: (),
    NUMBER: (
        " ",
        "7 min",
        "1e3",
        ".5",
        "5.",
        "Infinity",
        "nan",
        "5d",
        "\t5",
        "5\n",
        "٣",
        "1,5",
    ),
    DATE: (
        "2025-02-29",
        "2025-1-5",
        "2025",
        "2025-01-05T00:00:00",
        "0000-01-01",
        "Unknown",
    ),
    TIME: (
        "2025-03-01",
        "2025-02-30T12:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T23:59:60Z",
        "2025-03-01T12:00Z",
        "2025-03-01T12:00:00.5Z",
        "2025-03-01t12:00:00z",
        "2025-03-01  12:00:00",
        "2025-03-01T12:00:00 UTC",
        "2025-03-01T12:00:00-0500",
        "2025-03-01T12:00:00+05:60",
        "2025-03-01T12:00:00Z\n",
    ),
}


def evaluate_column(spark, inputs, schema, column):
    """Evaluate ``column`` on a single-column DataFrame and map each input to its result."""
    return dict(
        to_tuples(
            make_dataframe(spark, zip(inputs), schema).select(
                "*", column.alias("outcome")
            )
        )
    )


@pytest.mark.parametrize("kind", VALID_VALUES)
def test_parse_column_accepts_only_well_formed_values(spark, kind):
    expected = VALID_VALUES[kind] | dict.fromkeys(
        [None, *NULL_TOKENS, *INVALID_VALUES[kind]]
    )
    assert (
        evaluate_column(spark, expected, "cell string", parse_column("cell", kind))
        == expected
    )


def test_numbers_are_formatted_without_scientific_notation(spark):
    expected = {
        14.0: "14.0",
        6.67: "6.67",
        0.0: "0.0",
        0.1 + 0.2: "0.30000000000000004",
        -0.00001: "-0.00001",
        12345678.9: "12345678.9",
        1e21: "1000000000000000000000.0",
        None: None,
    }
    assert (
        evaluate_column(
            spark, expected, "number double", format_plain_decimal("number")
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Lord_Howe", "UTC"])
def test_local_time_functions_handle_dst_transitions(spark, zone):
    timestamps = [
        datetime(2024, 10, 1) + timedelta(minutes=47 * step) for step in range(6000)
    ]
    result_df = make_dataframe(spark, zip(timestamps), "at timestamp").select(
        "at",
        *(
            func("at", zone)
            for func in (local_text, local_month, local_date, local_hour)
        ),
        hour_start("at"),
    )
    for utc_ts, *actual in to_tuples(
        result_df.toDF("at", "text", "month", "date", "hour", "hour_start")
    ):
        local_ts = utc_ts.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(zone))
        text = local_ts.isoformat(" ")
        assert actual == [
            text,
            text[:7],
            local_ts.date(),
            local_ts.hour,
            utc_ts.replace(minute=0),
        ]


def test_local_text_preserves_instant_before_standard_time(spark):
    expected = {datetime(1800, 1, 1, 12): "1800-01-01 07:04:00-04:56", None: None}
    assert (
        evaluate_column(spark, expected, "at timestamp", local_text("at")) == expected
    )


def test_actions_are_lowercased_and_trimmed(spark):
    expected = {
        "add": "add",
        " UPDATE\t": "update",
        "\xa0Delete\u3000\n": "delete",
        "ad d": "ad d",
        "\u200badd": "\u200badd",
        " NA ": "na",
        " \t": "",
        "NA": None,
        None: None,
    }
    assert (
        evaluate_column(spark, expected, "action string", normalized_action())
        == expected
    )


def test_month_code_extracts_six_digit_suffix_from_file_stem(spark):
    expected = {
        "agents_delta_202502.csv": "202502",
        "agents_999999.csv": "999999",
        "agents_v1.2_202502.csv": "202502",
        "agents_202502_resend.csv": None,
        "agents_202502.old.csv": None,
        "agents_20250201.csv": None,
        "agents202502.csv": None,
    }
    assert (
        evaluate_column(spark, expected, "file_name string", month_code()) == expected
    )
    assert {name: month_code_of(name) for name in expected} == expected


def test_parse_months_trims_entries_and_accepts_empty_input():
    assert parse_months(" 202503,202502 ,, ") == {"202502", "202503"}
    assert parse_months(["202502"]) == {"202502"}
    assert parse_months("") == frozenset()


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "a`b.c", "${spark.master}", "\\u0041\n"]
)
def test_literal_and_identifier_escaping_prevents_sql_injection(spark, text):
    literal_df = spark.range(1).selectExpr(literal(text)).toDF(text)
    raw_df = literal_df.union(spark.range(1).selectExpr("'N/A'"))
    assert to_tuples(
        fill_unknown(parse_columns(raw_df, {})).select(identifier(text))
    ) == [
        (text,),
        ("Unknown",),
    ]
