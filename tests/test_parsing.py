"""Tests for field parsers and strict mode. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from makeready.functions import parsing
from makeready.operators.preparation import (
    UnreadableFieldError,
    parse_entries,
    parse_plans,
)
from tests.support import entry, make_df, plan, raw, session_settings

INVALID_NUMBER_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "-",
        ".",
        ",",
        "NaN",
        "Infinity",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "1d",
        "0x1",
    ]
)

CASES = {
    parsing.plain_decimal: {
        "1,5": Decimal("1.5"),
        "1.234": Decimal("1.234"),
        " -,5 ": Decimal("-0.5"),
        "+7,": Decimal(7),
        "0,0000005": Decimal("0.000001"),
        "-0,0000005": Decimal("-0.000001"),
        "0," + "3" * 50: Decimal("0.333333"),
        "999999999999,999999": Decimal("999999999999.999999"),
        "999999999999,9999995": None,
        "1.234,5": None,
        **INVALID_NUMBER_CASES,
    },
    parsing.grouped_decimal: {
        "1.234,5": Decimal("1234.5"),
        "1.5": 15,
        **INVALID_NUMBER_CASES,
    },
    parsing.grouped_integer: {
        "12.000": 12000,
        " +3 ": 3,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "12,0": None,
        **INVALID_NUMBER_CASES,
    },
    parsing.whole_quantity: {
        "1.000,00": 1000,
        "-2, ": -2,
        ",00": 0,
        "12,5": None,
        "1,0000000001": None,
        "9" * 20: None,
        **INVALID_NUMBER_CASES,
    },
    parsing.integer: {"0201": 201, "01.201": None, **INVALID_NUMBER_CASES},
    parsing.stage_suffix: {"01.201": 201, "7": 7, "201 ": 1, "1.20": None, "abc": None},
    parsing.calendar_date: {
        "1/2/2024": date(2024, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["29/02/2023", "00/00/0000", "01/01/0000", "1/2/24", "01/02/2024 "]
        ),
    },
    parsing.wall_clock_time: {
        "1/2/2024-6:5": datetime(2024, 2, 1, 6, 5),
        "08/09/2024-00:30": datetime(
            2024, 9, 8, 0, 30
        ),  # Falls in a DST gap in the session time zone
        **dict.fromkeys(["31/02/2024-06:05", "01/02/2024-24:00", "01/02/2024-06:60"]),
        **dict.fromkeys(["01/02/2024-06:05:01", "01/02/2024 06:05", "01/02/2024"]),
    },
    parsing.is_order_id: {
        **dict.fromkeys(["123456", "000001", "123456a"], True),
        **dict.fromkeys(
            ["12345", "1234567", "123456AB", " 123456", "123456\n", None], False
        ),
    },
    parsing.text: {" NA": " NA", "na": "na", **dict.fromkeys(parsing.MISSING_MARKERS)},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_field_parser_returns_expected_values(spark, reader, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(
            spark, "text string", [(text,) for text in CASES[reader]]
        ).repartition(2)
        assert (
            dict(input_df.select("text", reader(col("text"))).collect())
            == CASES[reader]
        )


@pytest.mark.parametrize(
    "field", ["planned_qty", "spent_h", "produced_qty", "hourly_cost", "total_cost"]
)
def test_strict_mode_raises_on_malformed_entry_number(spark, field):
    with pytest.raises(UnreadableFieldError, match=field):
        parse_entries(
            raw(spark, "time_entries", [entry(), entry(**{field: "?"})]), strict=True
        )


@pytest.mark.parametrize("field", ["stage", "budgeted_cost"])
def test_strict_mode_raises_on_malformed_plan_field(spark, field):
    with pytest.raises(UnreadableFieldError, match=field):
        parse_plans(raw(spark, "production_plans", [plan(**{field: "?"})]), strict=True)


def test_strict_mode_allows_malformed_timestamps_entry_stages_and_missing_values(spark):
    rows = [entry(stage="?", start_ts="?", avg_output="***", spent_h="N/A")]
    parsed = parse_entries(raw(spark, "time_entries", rows), strict=True).first()
    assert (parsed.stage, parsed.start_ts, parsed.avg_output, parsed.spent_h) == (
        0,
        None,
        None,
        None,
    )
