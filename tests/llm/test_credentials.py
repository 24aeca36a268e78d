"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re

import pytest

from blotter.llm.credentials import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plan,
    text,
    with_conflicting_columns,
)
from tests.support import rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP01" * 2
OPAQUE_TOKEN = "madeUp0" * 4
HEX_TOKEN = "0123456789abcdef" * 2

# Rules that need no supporting match, as (kind, regex, capture group, minimum group length).
HIGH_CONFIDENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(HIGH_CONFIDENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_high_confidence_spans_match_reference_regex_search(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abc",
        "abcde",
        "AKIA",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        HEX_TOKEN,
        HEX_TOKEN[:23],
        "token=",
        "secret:",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=25)) for seed in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        f"{text(0, 50_000)} {HEX_TOKEN}",
        f"{HEX_TOKEN} " * 3000,
    ]
    secrets_df = find_secrets(
        with_conflicting_columns(documents(spark, texts), "spans", "doc", "row", "rank")
    )
    high_confidence_spans = [
        [tuple(span.values())[:3] for span in spans if not span["linked"]]
        for _, spans in rows(secrets_df)
    ]
    assert high_confidence_spans == list(map(plain_spans, texts))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan(secrets_df))


def test_low_confidence_matches_require_supporting_match_in_scope(spark):
    expected = {
        f"the build {OPAQUE_TOKEN} has finished": [],
        f"{FAKE_ACCESS_KEY} {OPAQUE_TOKEN}": [OPAQUE_TOKEN],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{OPAQUE_TOKEN}": [OPAQUE_TOKEN],
        f"{OPAQUE_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}": [OPAQUE_TOKEN],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{OPAQUE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY}\n \n{OPAQUE_TOKEN}": [],
        "user=kim\n[other]\npwd=abc": [],
        "Server=db.invalid;Uid=kim;Pwd=abc": [
            "Server=db.invalid",
            "Uid=kim",
            "Pwd=abc",
        ],
        "login: kim\npassword: abc": ["login: kim", "password: abc"],
        "password: abc and pin: 1234": [],
        "user=kim at https://site.invalid/": [],
        f"https://site.invalid/{OPAQUE_TOKEN}": [],
        f"192.0.2.1:5432 {HEX_TOKEN}": ["192.0.2.1:5432"],
    }
    secret_rows = rows(find_secrets(documents(spark, list(expected))))
    linked_matches = {
        text: [text[span["start"] : span["end"]] for span in spans if span["linked"]]
        for text, (_, spans) in zip(expected, secret_rows)
    }
    assert linked_matches == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_data(
    spark, tiny_limits
):
    texts = [
        f'é😀 token = "{HEX_TOKEN}.tail" then {FAKE_ACCESS_KEY}',
        HEX_TOKEN,
        HEX_TOKEN,
        "clean",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, 1, 1, 1, 2, 3]),
        "spans",
        "doc",
        "row",
        "covered",
    )
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.columns == docs.columns
    expected = [
        (None, 'é😀 #" then #'),
        (1, "#"),
        (1, "#"),
        (1, "clean"),
        (2, None),
        (3, ""),
    ]
    assert rows(redacted_df, "doc_id", "text", "spans") == [
        (*row, "clash") for row in expected
    ]


def test_empty_input_returns_no_rows_and_zero_reach_raises(spark):
    assert rows(find_secrets(documents(spark, []))) == []
    with pytest.raises(ValueError):
        find_secrets(documents(spark, []), reach=0)


def test_redacts_credential_dump_and_preserves_surrounding_text(spark):
    line_template = "\ufeff😀 é\x00 {}\ufeff\ufffe 東\n"
    dump_df = documents(
        spark, [line_template.format(f"token={HEX_TOKEN}") * 60_000, HEX_TOKEN]
    )
    assert rows(redact_secrets(dump_df, "█")) == [
        (0, line_template.format("█") * 60_000),
        (1, "█"),
    ]
