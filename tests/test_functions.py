import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from tests.support import evaluate
from theftmart.functions import addresses, dates, geo, periods, text
from theftmart.functions.periods import Period
from theftmart.operators.calendar import build_calendar, get_calendar_period
from theftmart.operators.schedule import scheduled_period


def assert_cases(spark, data_type: str, column_fn, cases: dict) -> None:
    assert evaluate(spark, data_type, list(cases), column_fn(col("value"))) == list(
        cases.values()
    )


def test_parses_only_three_part_addresses(spark):
    def parse_address(address):
        parts = addresses.split_address(address)
        extractors = (addresses.city, addresses.postal_prefix, addresses.country)
        return array(*(extract(parts) for extract in extractors))

    unparsed = [None, None, None]
    cases = {
        "Toronto, M5V 2T6, CA": ["Toronto", "M5V", "CA"],
        "\tYork\u00a0, m 6n1a1 ,\u3000CA\x85\n": ["York", "M6N", "CA"],
        "Toronto, ON, CA": ["Toronto", "ON", "CA"],
        "Toronto, ON M5V 2T6, CA": ["Toronto", "ONM", "CA"],
        "Buffalo,\t14201, US": ["Buffalo", "\t14", "US"],
        "Toronto,,": ["Toronto", "", ""],
        "Toronto, ON, M5V 2T6, CA": unparsed,
        "Toronto, CA": unparsed,
        ",,,,,": unparsed,
        "": unparsed,
        None: unparsed,
    }
    assert_cases(spark, "string", parse_address, cases)


def test_embedded_postal_code_matches_only_at_token_boundaries(spark):
    cases = {
        "Toronto, ON m5v2t6, then M6N 1A1": "M5V",
        "XM5V 2T6 or M6N 1A1": "M6N",
        "éM5V 2T6_": "M5V",
        "M5V 2T67": None,
        "M5V  2T6": None,
    }
    assert_cases(spark, "string", addresses.embedded_postal_prefix, cases)


def test_strips_one_leading_number_from_title(spark):
    cases = {
        "2019 Vale": "Vale",
        "2019 2020 V": "2020 V",
        "2019": None,
        "2019 ": "",
        "²": "²",
    }
    assert_cases(
        spark,
        "string",
        text.without_model_year,
        cases | {" 2019 V": " 2019 V", "7\n": "7\n"},
    )


def test_colours_are_concatenated_unless_any_is_null(spark):
    colour_lists = [["Red", "Black"], [], ["Red", None], None]
    actual = evaluate(spark, "array<string>", colour_lists, text.join_colours("value"))
    assert actual == ["Red,Black", "", None, None]


def test_formats_coordinates_without_scientific_notation(spark):
    cases = {
        43.625: "43.625",
        -79.0: "-79.0",
        0.0: "0.0",
        -0.00012: "-0.00012",
        None: "NaN",
    }
    assert_cases(spark, "double", geo.coordinate_text, cases)


def test_great_circle_distance_from_identical_to_antipodal_points(spark):
    distance = geo.great_circle_km(lit(0.0), lit(179.5), lit(0.0), col("value"))
    actual = evaluate(spark, "double", [179.5, -179.5, -0.5], distance)
    assert actual == [
        0,
        pytest.approx(geo.KM_PER_DEGREE),
        pytest.approx(math.pi * 6371),
    ]


def test_date_keys_use_utc_day(spark):
    cases = {
        1640995199: 20211231,
        1640995200: 20220101,
        -1: 19691231,
        2**62: None,
        None: None,
    }
    assert_cases(
        spark, "long", lambda seconds: dates.date_key(dates.utc_day(seconds)), cases
    )


def test_calendar_day_is_null_for_invalid_or_out_of_range_keys(spark):
    invalid_cases = dict.fromkeys(
        [20190229, 20201301, 20220101, 20071231, 0, -20200101, 2**31 - 1, None]
    )
    assert_cases(
        spark, "int", dates.calendar_day, {20200229: date(2020, 2, 29)} | invalid_cases
    )


def test_epoch_seconds_floors_fractional_seconds(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 1): -1,
        datetime(1970, 1, 1, 0, 0, 1, 999_999): 1,
    }
    assert_cases(spark, "timestamp_ntz", dates.epoch_seconds, cases)


def test_run_times_require_strict_iso_format(spark):
    valid_cases = {
        "2018-01-01T00:00:00+00:00": 1514764800,
        "2018-01-01T00:00:00Z": 1514764800,
        "2017-12-31T19:00:00.999999-05:00": 1514764800,
        "2018-01-01T05:30:00+05:30": 1514764800,
    }
    invalid_inputs = [
        "2018-01-01T00:00:00",
        "2018-02-30T00:00:00Z",
        "2018-01-01T24:00:00Z",
        None,
    ]
    invalid_inputs += [
        "2018-01-01T23:59:60Z",
        "2018-01-01T00:00:00Z\n",
        "2018-01-01T00:00:00+0000",
    ]
    assert_cases(
        spark,
        "string",
        periods.run_seconds,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_windows_align_to_schedule_before_and_after_start_date(spark):
    cases = {
        1514764800: 1514764800,
        1514764799: 1514332800,
        0: -259200,
        -259201: -691200,
    }
    assert_cases(spark, "long", periods.window_start, cases)


def test_run_period_covers_preceding_days():
    run_time = datetime.fromisoformat("2021-06-28T20:23:06.9+00:00")
    assert Period.of_run(run_time) == Period(1624479786, 1624911786)
    assert Period.of_run(run_time, days_back=10, time_delta=0) == Period(
        1624047786, 1624047786
    )
    with pytest.raises(ValueError, match="offset"):
        Period.of_run(datetime(2021, 6, 28))


def test_scheduled_period_ends_at_last_complete_run():
    end_time = datetime(2018, 1, 10, tzinfo=UTC)
    assert scheduled_period(periods.SCHEDULE_START, end_time) == Period(
        1514332800, 1515196800
    )


def test_calendar_matches_python_datetime_for_every_day(spark):
    calendar_df = build_calendar(spark)
    rows = calendar_df.collect()
    assert (
        len(rows) == 5114 and get_calendar_period(calendar_df) == periods.CALENDAR_YEARS
    )
    for row in rows:
        day = row.date
        week = day.isocalendar().week
        first_week = day.replace(day=1).isocalendar().week
        date_strings = (
            f"{day:%m/%d/%Y}",
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%Y-%m-%d}",
        )
        date_parts = (
            day.year,
            day.month,
            week,
            week - first_week + 1,
            day.timetuple().tm_yday,
            day.day,
        )
        names = (f"{day:%B}", f"{day:%B}"[:3], f"{day:%A}", f"{day:%A}"[:2])
        assert tuple(row) == (
            int(f"{day:%Y%m%d}"),
            day,
            *date_strings,
            *date_parts,
            day.isoweekday(),
            *names,
        )
    assert min(row.num_week_in_month for row in rows) == -51
