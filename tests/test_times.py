import pytest
from pyspark.sql import functions as F

from blotter.functions.times import WindowConfig, format_window_bound, parse_timestamp
from blotter.operators.incidents import with_event_time
from blotter.operators.statistics import assign_windows
from tests.support import evaluate_expression, create_dataframe, rows, utc


def test_valid_timestamps_are_parsed_and_truncated_to_milliseconds(spark):
    expected = {
        "2023-02-01T00:30:00+05:00": utc("2023-01-31T19:30"),
        "2023-05-01t10:15z": utc("2023-05-01T10:15"),
        "2023-05-01T10:15-18:00": utc("2023-05-02T04:15"),
        "2023-05-01T10:15:07.-00:00": utc("2023-05-01T10:15:07"),
        "2024-02-29T00:00:00.123999999Z": utc("2024-02-29T00:00:00.123"),
        "1969-12-31T23:59:59.9999Z": utc("1969-12-31T23:59:59.999"),
        "1582-10-10T00:00:00.5Z": utc("1582-10-10T00:00:00.5"),
    }
    assert evaluate_expression(spark, parse_timestamp("text"), expected) == expected


def test_min_and_max_timestamps_are_valid(spark):
    expected = {
        "0000-01-01T00:00+18:00": -62_167_284_000_000,
        "9999-12-31T23:59-18:00": 253_402_365_540_000,
    }
    assert (
        evaluate_expression(spark, F.unix_millis(parse_timestamp("text")), expected)
        == expected
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        None,
        "",
        "2023-05-01",
        "2023-05-01T10:15:00",
        "2023-05-01 10:15Z",
        "2023-02-29T10:15Z",
        "2023-00-01T10:15Z",
        "2023-05-01T24:00Z",
        "2023-05-01T10:15:60Z",
        "2023-05-01T10:15.5Z",
        "2023-05-01T10:15:00.1234567890Z",
        "2023-05-01T10:15+18:01",
        "2023-05-01T10:15+0500",
        "2023-05-01T10:15Z\n",
        "２023-05-01T10:15Z",
    ]
    assert evaluate_expression(
        spark, parse_timestamp("text"), invalid_inputs
    ) == dict.fromkeys(invalid_inputs)


def test_month_uses_local_date_without_utc_conversion(spark):
    expected = {
        "2023-02-01T00:30:00+05:00": "2023-02",
        "0999-05-01T00:00Z": "999-05",
        "2023-02-30T00:00Z": "UNKNOWN",
    }
    assert (
        dict(
            rows(
                with_event_time(create_dataframe(spark, date_text=list(expected))),
                "date_text",
                "month",
            )
        )
        == expected
    )


def test_weekly_windows_start_on_thursday_before_and_after_epoch(spark):
    events_df = create_dataframe(
        spark,
        event_ts=[
            utc("1969-12-31T23:59:59.999999"),
            utc("2023-03-15T23:59"),
            utc("2023-03-16"),
        ],
    )
    window_starts = rows(
        assign_windows(events_df).select(format_window_bound("window_start"))
    )
    assert window_starts == [
        ("1969-12-25T00:00:00Z",),
        ("2023-03-09T00:00:00Z",),
        ("2023-03-16T00:00:00Z",),
    ]


def test_sliding_windows_match_spark_builtin(spark):
    events_df = create_dataframe(
        spark, event_ts=[utc("1969-12-30T01:00"), utc("2023-03-16"), None]
    )
    expected_df = events_df.select(
        "event_ts", F.window("event_ts", "6 days", "2 days").start
    )
    assert rows(assign_windows(events_df, WindowConfig(6, slide_days=2))) == rows(
        expected_df
    )


@pytest.mark.parametrize(
    "arguments", [(0,), (-7,), (0.5,), (True,), (7, 2), (7, 0), (7, None, -1)]
)
def test_window_config_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        WindowConfig(*arguments)
