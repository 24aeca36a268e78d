"""Tests for field splitting, boolean flags, glob patterns and line keys. Malformed lines are synthetic."""

from blotter.functions.lines import (
    parse_csv_fields,
    is_true,
    line_key,
    matches_pattern,
    split_fields,
)
from blotter.operators.incidents import validate_lines, get_rejected_lines
from tests.support import evaluate_expression, create_dataframe, rows


def test_split_fields_drops_only_trailing_empty_fields(spark):
    expected = {
        "a,b,,": ["a", "b"],
        ",a,,b": ["", "a", "", "b"],
        '"a,b"': ['"a', 'b"'],
        ", ": ["", " "],
        ",,": [],
    }
    assert evaluate_expression(spark, split_fields("text"), expected) == expected


def test_csv_parsing_requires_exact_field_count_and_valid_quoting(spark):
    expected = {
        'a,"b,c"': ["a", "b,c"],
        '"say ""no""",': ['say "no"', ""],
        '"",""""': ["", '"'],
        'a,"b': None,
        'a,b"c"': None,
        'a, "b"': None,
        "a,b,": None,
        "a": None,
    }
    assert evaluate_expression(spark, parse_csv_fields("text", 2), expected) == expected


def test_is_true_matches_only_literal_true_ignoring_case(spark):
    expected = {
        "true": True,
        "TRUE": True,
        "tRuE": True,
        " true": False,
        "true\n": False,
        "1": False,
        "": False,
    }
    assert evaluate_expression(spark, is_true("text"), expected) == expected


def test_glob_pattern_matches_entire_file_name(spark):
    unmatched_names = [
        "part-1.csv",
        "PART-1-a.csv",
        "part-1-a.csv.tmp",
        "xpart-1-a.csv",
        "part--xcsv",
    ]
    expected = {
        "part-1-a.csv": True,
        "part--.csv": True,
        **dict.fromkeys(unmatched_names, False),
    }
    assert (
        evaluate_expression(spark, matches_pattern("text", "part-*-*.csv"), expected)
        == expected
    )


def test_line_key_wraps_on_overflow_and_hashes_utf16_code_units(spark):
    expected = {
        "": "0",
        "Aa": "2112",
        "BB": "2112",
        "polygenelubricants": "-2147483648",
    }
    expected["🚓"] = str(31 * 0xD83D + 0xDE93)
    assert evaluate_expression(spark, line_key("text"), expected) == expected


def test_validate_lines_labels_invalid_lines_with_failure_reason(spark):
    expected = [
        (None, "null_value"),
        ("1,2023-01-01T00:00Z,c,d,e,f", None),
        ("a,b,c,d,e,,", "too_few_fields"),
        ("a,b,c,d,e,,g", "bad_date"),
    ]
    lines_df = create_dataframe(spark, msg_value=[text for text, _ in expected])
    assert rows(validate_lines(lines_df), "msg_value", "problem") == expected
    assert rows(get_rejected_lines(lines_df), "field_count") == [(None,), (5,)]
