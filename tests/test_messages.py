"""Tests for message encoding and decoding. Corrupted messages are synthetic."""

import json

from blotter.functions.messages import ALERT, STATS
from blotter.functions.times import WEEKLY_WINDOWS
from blotter.operators.messages import decode, encode, encode_alerts
from tests.support import create_dataframe, rows, utc

PLAIN_MESSAGE = (
    '{"Month":"2023-04","District":"7.0","PrimaryDescription":"A, {B}: C",'
    '"TotalCrimes":40,"Arrests":3,"DomesticCrimes":2,"FBICrimes":0}'
)
EXPECTED_VALUES = ("2023-04", "7.0", "A, {B}: C", 40, 3, 2, 0)


def decode_messages(spark, texts):
    decoded_df = decode(create_dataframe(spark, msg_value=texts), STATS)
    return {row[0]: row[1:] for row in rows(decoded_df)}


def test_equivalent_json_messages_decode_to_same_values(spark):
    variants = [
        PLAIN_MESSAGE,
        f" {json.dumps(json.loads(PLAIN_MESSAGE), indent=2, sort_keys=True)}\n",
        PLAIN_MESSAGE.replace("7.0", "\\u0037.0").replace("Month", "\\u004donth"),
        PLAIN_MESSAGE.replace('"Arrests"', '"more":{"Month":[1e999,null]},"Arrests"'),
    ]
    assert decode_messages(spark, variants) == dict.fromkeys(
        variants, (True, *EXPECTED_VALUES)
    )


def test_decode_supports_full_int64_range(spark):
    totals = [2**63 - 1, -(2**63), 10**18 - 1]
    decoded = decode_messages(
        spark, [PLAIN_MESSAGE.replace("40", str(total)) for total in totals]
    )
    assert sorted(row[4] for row in decoded.values()) == sorted(totals)


def test_malformed_json_and_schema_mismatches_are_unreadable(spark):
    invalid_totals = [
        "40.0",
        "4e1",
        '"40"',
        "040",
        "+40",
        "null",
        "true",
        "NaN",
        str(2**63),
    ]
    invalid_districts = ["7.0", "null", '["7"]', "'7'", '"7\t"', '"\\x"']
    texts = [
        *(PLAIN_MESSAGE.replace("40", total) for total in invalid_totals),
        *(PLAIN_MESSAGE.replace('"7.0"', district) for district in invalid_districts),
        *(
            PLAIN_MESSAGE + suffix
            for suffix in (
                "x",
                "]",
                ",",
                PLAIN_MESSAGE,
                f",{PLAIN_MESSAGE}",
                f",{PLAIN_MESSAGE}]",
                "//",
            )
        ),
        *(
            None,
            "",
            "null",
            "{}",
            f"[{PLAIN_MESSAGE}]",
            PLAIN_MESSAGE[:-1],
            PLAIN_MESSAGE[:-1] + ",}",
            PLAIN_MESSAGE.replace("Month", "month"),
        ),
    ]
    assert decode_messages(spark, texts) == dict.fromkeys(
        texts, (False, *[None] * len(EXPECTED_VALUES))
    )


def test_stats_round_trip_preserves_special_characters(spark):
    districts = ["", "7.0", '""', "back\\slash/", "\t\x1f\x7f", "🚓é\u2028"]
    counter_exprs = ("4L total", "3L arrests", "2L domestic", "1L index_crimes")
    stats_df = create_dataframe(spark, district=districts).selectExpr(
        "*", "0L msg_offset", "'m' month", "'c' category", *counter_exprs
    )
    messages_df = encode(stats_df, STATS)
    assert rows(decode(messages_df, STATS), *STATS.columns) == rows(
        stats_df, *STATS.columns
    )
    assert (
        '"District":"\\t\\u001F\x7f"'
        in dict(rows(messages_df, "msg_key", "msg_value"))["m_c_\t\x1f\x7f"]
    )


def test_alert_is_keyed_by_district_and_has_event_time_header(spark):
    counts_df = create_dataframe(
        spark, window_start=[utc("1969-12-25")], event_ts=[utc("1969-12-31T23:59:59")]
    ).selectExpr("*", "9L msg_offset", "'7' district", "3L total", "2L index_crimes")
    expected_payload = (
        '{"start":"1969-12-25T00:00:00Z","end":"1970-01-01T00:00:00Z","district":"7",'
        '"fbiCrimes":2,"totalCrimes":3,"percentage":66.66666666666666}'
    )
    alerts_df = encode_alerts(counts_df, WEEKLY_WINDOWS)
    assert rows(alerts_df) == [
        (
            9,
            "7",
            expected_payload,
            [{"header_key": "record-timestamp", "header_value": "-1000"}],
        )
    ]
    assert rows(decode(alerts_df, ALERT), "percentage") == [(2 / 3 * 100,)]
