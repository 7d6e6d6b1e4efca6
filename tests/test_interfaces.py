"""Tests for user-facing interfaces: SQL functions and the CLI."""

from datetime import date

import pytest
from tests.made_up import DAY, T0, report
from theftmart import cli
from theftmart.operators.calendar import build_calendar
from theftmart.sql import routines


def test_date_key_returns_utc_day_for_dates_timestamps_and_epoch_seconds(spark):
    routines.register_date_key(spark)
    literals = [
        "DATE '2017-08-01'",
        "TIMESTAMP_NTZ '2017-08-01 23:59:59'",
        "1501545600",
    ]
    literals += [
        "TIMESTAMP '2017-08-01 23:59:59.999999Z'",
        "TIMESTAMP '2017-07-31 20:00:00-04:00'",
    ]
    edge_cases = {
        "TIMESTAMP '1969-12-31 23:59:59.999999Z'": 19691231,
        "NULL": None,
        str(2**62): None,
    }
    expected = dict.fromkeys(literals, 20170801) | edge_cases
    actual = spark.sql(
        f"SELECT {', '.join(f'date_key({literal})' for literal in expected)}"
    ).first()
    assert list(actual) == list(expected.values())


def test_sql_calendar_matches_dataframe_calendar(spark):
    routines.register_calendar(spark)
    actual_df = spark.sql(
        "SELECT * FROM calendar_days(DATE '2020-12-25', DATE '2021-01-05')"
    )
    expected_df = build_calendar(spark, date(2020, 12, 25), date(2021, 1, 5))
    assert (
        actual_df.dtypes == expected_df.dtypes
        and sorted(actual_df.collect()) == expected_df.collect()
    )
    assert spark.sql(
        "SELECT * FROM calendar_days(DATE '2021-01-02', DATE '2021-01-01')"
    ).isEmpty()


def test_cli_rejects_run_time_without_utc_offset(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "load",
                "--warehouse",
                "w",
                "--data",
                "d",
                "--run-time",
                "2021-07-04T00:00:00",
            ]
        )
    assert "--run-time" in capsys.readouterr().err
