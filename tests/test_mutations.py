"""Fuzz tests comparing the parsers with Python reference implementations on randomly mutated synthetic inputs."""

import csv
import json
import random
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from blotter.functions.lines import parse_csv_fields
from blotter.functions.messages import ALERT
from blotter.functions.times import parse_timestamp
from blotter.operators.incidents import parse_incidents
from blotter.operators.messages import decode
from tests.support import evaluate_expression, create_dataframe, rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def generate_mutations(seed_texts, alphabet, count=20_000):
    rng, texts = random.Random(5), set()
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.choice([0, 1, 1, 1, 3]) :]
            )
        texts.add(text)
    return sorted(texts)


def parse_epoch_millis(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d(:\d\d(\.\d{0,9})?)?(Z|[+-]\d\d:[0-5]\d)",
        text,
        re.A | re.I,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(re.sub(r"\.(?!\d)", "", text.upper()))
    except ValueError:
        return None
    return (
        (timestamp - EPOCH) // timedelta(milliseconds=1)
        if abs(timestamp.utcoffset()) <= timedelta(hours=18)
        else None
    )


def parse_alert_values(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(text, parse_constant=reject_constant)
        values = tuple(payload[field.name] for field in ALERT.fields)
    except (ValueError, KeyError, TypeError):
        return None
    value_types = tuple(map(type, values))
    has_valid_types = value_types[:5] == (str, str, str, int, int) and value_types[
        5
    ] in (int, float)
    return (
        values
        if has_valid_types and all(-(2**63) <= count < 2**63 for count in values[3:5])
        else None
    )


def test_timestamp_parsing_matches_reference(spark):
    seed_texts = [
        "2024-02-29T23:59:59.999Z",
        "1969-12-31T10:15+17:30",
        "1582-10-14t00:00:00.12345678-08:00",
    ]
    texts = generate_mutations(seed_texts, "0123456789" * 3 + "-:.TtZz+ \n٣")
    assert evaluate_expression(
        spark, F.unix_millis(parse_timestamp("text")), texts
    ) == {text: parse_epoch_millis(text) for text in texts}


def test_incident_parsing_matches_reference(spark):
    texts = generate_mutations(
        ["a,b,c,true,TRUE,f", "a,b,c,d,e,,,,", ",,,,,,g,h"], ',,,,x" \n'
    )
    fields_by_text = {text: text.rstrip(",").split(",") for text in texts}
    expected = [
        (text, fields[0], fields[3].lower() == "true", fields[5])
        for text, fields in fields_by_text.items()
        if fields[5:]
    ]
    incidents_df = parse_incidents(create_dataframe(spark, msg_value=texts))
    assert (
        rows(incidents_df, "msg_value", "incident_id", "arrest", "district") == expected
    )


def test_csv_parsing_matches_reference(spark):
    def parse_record(text):
        unquoted_fields = [
            re.sub(r'^"([^"]|"")*"$', "", field)
            for field in re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', text)
        ]
        return (
            next(csv.reader([text]))
            if len(unquoted_fields) == 3
            and not re.search('[",]', "".join(unquoted_fields))
            else None
        )

    texts = generate_mutations(['a,"b,c","d""e"', '"",,x'], '"",, a\\')
    assert evaluate_expression(spark, parse_csv_fields("text", 3), texts) == {
        text: parse_record(text) for text in texts
    }


def test_json_decoding_matches_reference(spark):
    payload = {
        "start": "s",
        "end": "",
        "district": "7",
        "fbiCrimes": 0,
        "totalCrimes": 10**17,
        "percentage": 50.5,
    }
    seed_texts = [
        json.dumps(payload, separators=(",", ":")),
        json.dumps({"x": [1, {}], **payload, "end": "\té"}),
    ]
    texts = generate_mutations(
        seed_texts, [*"0199.eE-+\"'\\,:{}[] \n\t\x00/é", "null", "NaN"]
    )
    expected = [
        (text, *values) for text in texts if (values := parse_alert_values(text))
    ]
    assert (
        rows(
            decode(create_dataframe(spark, msg_value=texts), ALERT)
            .filter("readable")
            .drop("readable")
        )
        == expected
    )
