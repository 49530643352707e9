from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col, concat, lit

from makeready.functions import clock
from makeready.functions.measures import round3, exact_sum3
from makeready.rules import ShopRules
from tests.support import make_df


def make_timestamps(spark, *time_strings):
    df = make_df(spark, "text string", [(text,) for text in time_strings])
    return df.withColumn("t", concat(lit("2024-03-01 "), "text").cast("timestamp_ntz"))


def test_business_date_and_shift_boundaries(spark):
    prev_day = date(2024, 2, 29)
    same_day = date(2024, 3, 1)
    expected = {
        "00:00": (prev_day, "3 Turno", 0, datetime(2024, 2, 29, 22)),
        "05:59": (prev_day, "3 Turno", 0, datetime(2024, 2, 29, 22)),
        "06:00": (prev_day, "1 Turno", 0, datetime(2024, 3, 1, 6)),
        "06:34": (prev_day, "1 Turno", 34, datetime(2024, 3, 1, 6)),
        "06:35": (same_day, "1 Turno", 35, datetime(2024, 3, 1, 6)),
        "13:59": (same_day, "1 Turno", 479, datetime(2024, 3, 1, 6)),
        "14:00": (same_day, "2 Turno", 0, datetime(2024, 3, 1, 14)),
        "22:00": (same_day, "3 Turno", 0, datetime(2024, 3, 1, 22)),
        "23:59": (same_day, "3 Turno", 119, datetime(2024, 3, 1, 22)),
    }
    funcs = (
        clock.business_date,
        clock.shift_by_start,
        clock.minutes_into_shift,
        clock.shift_start,
    )
    result = make_timestamps(spark, *expected).select(
        "text", *(func(col("t")) for func in funcs)
    )
    assert {row[0]: row[1:] for row in result.collect()} == expected


@pytest.mark.parametrize(
    ("start", "minutes", "shift"),
    [
        ("05:00", 30, "3 Turno"),
        ("05:00", 31, "Sem Registro"),
        ("10:00", -5, "1 Turno"),
        ("21:59", 0, "2 Turno"),
        ("22:00", 10, "Sem Registro"),
        (None, None, "Sem Registro"),
    ],
)
def test_shift_by_duration_assigns_shift_only_to_short_daytime_work(
    spark, start, minutes, shift
):
    shift_col = clock.shift_by_duration(col("t"), lit(minutes))
    assert make_timestamps(spark, start).select(shift_col).first()[0] == shift


def test_boundaries_respect_custom_rules(spark):
    rules = ShopRules(day_cutoff=time(5), first_shift_start=time(5, 30))
    result = make_timestamps(spark, "05:30").select(
        clock.business_date(col("t"), rules), clock.shift_by_start(col("t"), rules)
    )
    assert tuple(result.first()) == (date(2024, 3, 1), "1 Turno")


@pytest.mark.parametrize(
    "settings", [{"overrun_cap": 0}, {"first_shift_start": time(8)}]
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        ShopRules(**settings)


def test_rounding_resolves_ties_using_binary_floating_point(spark):
    result = spark.range(1).select(
        *(round3(lit(value)) for value in (0.0625, 0.5015, -0.1875))
    )
    assert tuple(result.first()) == (0.062, 0.501, -0.188)


def test_sums_of_rounded_hours_are_exact(spark):
    assert (
        spark.range(10_000, numPartitions=7).agg(exact_sum3(lit(0.001))).first()[0]
        == 10.0
    )
