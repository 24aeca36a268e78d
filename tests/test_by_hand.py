"""Test each report against hand-computed results on small synthetic inputs that cover boundaries and ties.

Weeks begin on Thursdays, such as 4, 11 and 18 January 2024.
"""

import json

import pytest

from blotter.plans.catalog import all_queries
from tests.support import MINOR, SERIOUS, line, rows, utc, write_capture

ARSON = "0330"
BURGLARY = "0440"
THEFT = "055A"
QUOTED = "0660"
CODES = [
    "header",
    "110,ROBBERY,x,I",
    "0220,FRAUD,x,N",
    "0330,ARSON,x,I",
    "0440,BURGLARY,x,I",
    "055A,THEFT,x,I",
]
CODES += ['0660,THEFT,"CAR, PARKED",I']

# Two index crimes in five: exactly 40 percent, which is not above the threshold.
BORDERLINE_CODES = [SERIOUS] * 2 + [MINOR] * 3


@pytest.fixture
def report(spark, tmp_path):
    def run_query(name, *columns, **tables):
        capture = write_capture(tmp_path, code_lines=enumerate(CODES, 1), **tables)
        return rows(all_queries()[name](spark, capture), *columns)

    return run_query


def record(
    time,
    code=SERIOUS,
    district="7",
    arrest=None,
    area=None,
    at=(None, None),
    incident_id=None,
):
    return incident_id, time and utc(time), code, arrest, None, district, area, *at


def archive(*records):
    return {
        "incident_archive": [
            (record_no, *fields) for record_no, fields in enumerate(records, 1)
        ]
    }


def topic(name, *messages):
    """Build a topic table from messages given as values or (value, arrival time) pairs."""
    pairs = [
        message if isinstance(message, tuple) else (message, "2024-01-04")
        for message in messages
    ]
    return {
        name: [
            (offset, None, value, utc(time))
            for offset, (value, time) in enumerate(pairs, 1)
        ]
    }


def stats(total, category="ROBBERY", month="2024-01"):
    counters = {"TotalCrimes": total, "Arrests": 0, "DomesticCrimes": 0, "FBICrimes": 1}
    return json.dumps(
        {"Month": month, "District": "7", "PrimaryDescription": category, **counters}
    )


def make_alert_message(district):
    bounds = {"start": "2024-01-04T00:00:00Z", "end": "2024-01-11T00:00:00Z"}
    return json.dumps(
        {
            **bounds,
            "district": district,
            "fbiCrimes": 1,
            "totalCrimes": 1,
            "percentage": 100.0,
        }
    )


def test_streak_ends_at_borderline_or_empty_week(report):
    records = [
        record("2024-01-10T23:59"),
        record("2024-01-11"),
        record("2024-01-11", MINOR),
    ]
    records += [
        *(record("2024-01-18", code) for code in BORDERLINE_CODES),
        record("2024-01-25"),
        record("2024-02-08"),
    ]
    assert report(
        "anomaly_streaks",
        "streak_start",
        "windows",
        "total",
        "peak_percentage",
        **archive(*records),
    ) == [
        (utc("2024-01-04"), 2, 3, 100),
        (utc("2024-01-25"), 1, 1, 100),
        (utc("2024-02-08"), 1, 1, 100),
    ]


def test_drilldown_returns_top_three_by_increase_then_name(report):
    normal_week = [record("2024-01-04", code) for code in [ARSON] * 2 + [MINOR] * 3]
    anomaly_week = [
        record("2024-01-11", code)
        for code in (THEFT, THEFT, SERIOUS, BURGLARY, ARSON, ARSON)
    ]
    result = report(
        "anomaly_category_drilldown",
        "place",
        "category",
        "rise",
        **archive(*normal_week, *anomaly_week),
    )
    assert result == [(1, "THEFT", 2), (2, "BURGLARY", 1), (3, "ROBBERY", 1)]


def test_baseline_lookback_is_exactly_26_weeks(report):
    records = [
        record("2024-01-03"),
        record("2024-01-04"),
        record("2024-01-04", MINOR),
        record("2024-07-04"),
    ]
    result = report(
        "baseline_anomaly_scores",
        "base_total",
        "base_index_crimes",
        "score",
        **archive(*records),
    )
    assert result == [(0, 0, None), (1, 1, None), (2, 1, 1.0)]


def test_rollup_distinguishes_district_named_all_from_subtotal(report):
    records = [
        record("2024-01-04", district="ALL", arrest=True),
        record(None, None, district=None),
    ]
    result = report(
        "stats_rollup",
        "level",
        "month",
        "district",
        "total",
        "arrest_rate",
        **archive(*records),
    )
    assert len(result) == 15 and result[:2] == [
        (0, "2024-01", "ALL", 1, 1),
        (0, "UNKNOWN", "UNKNOWN", 1, 0),
    ]
    assert result[-3:] == [
        (6, "ALL", "ALL", 1, 1),
        (6, "ALL", "UNKNOWN", 1, 0),
        (7, "ALL", "ALL", 2, 0.5),
    ]


def test_top_categories_break_ties_by_name_and_compute_fraction_over_all_categories(
    report,
):
    records = [
        record("2024-01-31T23:59", code)
        for code in (THEFT, THEFT, SERIOUS, MINOR, ARSON)
    ]
    result = report(
        "top_categories", "month", "place", "category", "fraction", **archive(*records)
    )
    assert result == [
        ("2024-01", 1, "THEFT", 0.4),
        ("2024-01", 2, "ARSON", 0.2),
        ("2024-01", 3, "FRAUD", 0.2),
    ]


def test_trends_use_calendar_months_not_adjacent_rows(report):
    days = ["2023-02-01"] * 4 + ["2023-03-01"] * 2 + ["2023-12-31T23:59", "2024-02-01"]
    columns = (
        "month",
        "previous_month",
        "previous_year",
        "year_to_date",
        "last_twelve",
        "yearly_change",
    )
    assert report("monthly_trends", *columns, **archive(*map(record, days)))[1:] == [
        ("2023-03", 4, 0, 6, 6, None),
        ("2023-12", 0, 0, 7, 7, None),
        ("2024-02", 0, 4, 1, 4, -0.75),
    ]


def test_main_district_prefers_non_null_and_breaks_ties_lexicographically(report):
    records = [
        record("2024-01-01", district=name, area=1) for name in ("9", "10", None, None)
    ]
    records += [record("2023-12-31T23:59", district=None), record(None, area=1)]
    columns = ("year", "com_area", "total", "districts", "main_district")
    result = report("community_area_stats", *columns, **archive(*records))
    assert result == [(2023, None, 1, 0, None), (2024, 1, 4, 2, "10")]


def test_frequent_addresses_include_one_percent_and_exclude_below_half_percent(report):
    positions = [(1.0, 1.0)] * 296 + [(2.0, 2.0)] * 3 + [(3.0, 3.0)] + [(0.0, 0.0)] * 50
    records = [record(None, at=position) for position in positions]
    result = report(
        "frequent_addresses", "latitude", "district_total", **archive(*records)
    )
    assert result == [(1.0, 300), (2.0, 300)]


def test_hotspot_cells_are_dense_at_150_percent_of_mean_and_connect_diagonally(report):
    cells = [(-1, 1), (0, 0), (0, 3)] * 3 + [(0, 2), (7, 7), (9, 9)]
    records = [record(None, at=((y + 0.5) / 500, (x + 0.5) / 500)) for y, x in cells]
    columns = ("cell_y", "cell_x", "region_y", "region_x", "region_incidents")
    result = report("hotspot_regions", *columns, **archive(*records))
    assert result == [(-1, 1, -1, 1, 6), (0, 0, -1, 1, 6), (0, 3, 0, 3, 3)]


def test_duplicates_link_by_id_or_position_ignoring_empty_values(report):
    link_keys = [
        ("a", (1.0, 1.0)),
        ("a", (2.0, 2.0)),
        ("b", (2.0, 2.0)),
        ("", (0.0, 0.0)),
        ("", (0.0, 0.0)),
    ]
    records = [
        record("2024-01-04", incident_id=incident_id, at=position)
        for incident_id, position in link_keys
    ]
    result = report("linked_duplicate_reports", **archive(*records))
    assert result == [
        (1, 1, 3, False),
        (2, 1, 3, False),
        (3, 1, 3, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_near_repeat_requires_distinct_prior_incident_within_two_weeks_and_200_metres(
    report,
):
    origin = (10.0, 179.9995)
    near = (10.0, -179.9987)
    far = (10.0019, 179.9995)
    records = [record("2024-01-01", at=position) for position in (origin, near, far)]
    records += [
        record(time, at=origin, incident_id="a")
        for time in ("2024-01-02", "2024-01-15", "2024-01-15T00:01")
    ]
    result = report(
        "near_repeat_incidents",
        **archive(*records, record("2024-01-03", THEFT, at=origin)),
    )
    assert [row[2:] for row in result] == [(0, 0, None)] * 3 + [(2, 1, 2)] * 2 + [
        (0, 0, None)
    ] * 2


def test_alert_with_minimum_of_five_incidents_fires_on_fifth(report):
    false_alert = [line("2024-01-04", code) for code in [SERIOUS] * 2 + [MINOR] * 3]
    true_alert = [line("2024-01-11", code) for code in [MINOR] * 2 + [SERIOUS] * 3]
    result = report(
        "false_alert_audit",
        **topic("incident_topic", *false_alert, *true_alert, line("2024-01-04")),
    )
    assert result == [
        (1, "7", 2, 2, 1, 0),
        (5, "7", 2, 1, 0, 0),
        (20, "7", 2, 0, 0, 1),
        (100, "7", 2, 0, 0, 1),
    ]


def test_threshold_sweep_requires_percentage_strictly_above_threshold(report):
    lines = [
        line("2024-01-04"),
        *(line("2024-01-04", code) for code in BORDERLINE_CODES),
        line("2024-01-05"),
    ]
    files = [("part-1-a.csv", *numbered_line) for numbered_line in enumerate(lines, 1)]
    result = report(
        "threshold_sweep",
        "window_days",
        "threshold",
        "anomalies",
        "incidents",
        incident_files=files,
    )
    assert result[:2] + result[5:7] == [
        (1, 30, 2, 6),
        (1, 40, 1, 1),
        (7, 40, 1, 6),
        (7, 50, 0, 0),
    ]


def test_late_incident_is_dropped_when_stream_time_reaches_grace_period_end(report):
    lines = [
        line("2024-01-04"),
        line("2024-01-11", MINOR).replace("T12", "T06"),
        *[line("2024-01-05", MINOR)] * 2,
    ]
    result = report("grace_period_sweep", **topic("incident_topic", *lines))
    assert result[2:4] == [(6, 2, 2, 1, 1, 0), (24, 4, 0, 0, 0, 0)]


def test_event_time_and_broker_time_totals_differ_for_late_and_undated_incidents(
    report,
):
    arrivals = [
        (line("2024-01-10"), "2024-01-11"),
        (line("2024-01-18"), "2024-01-18"),
        (line("never"), "2024-01-18"),
    ]
    tables = topic("incident_topic", *arrivals)
    result = report(
        "time_basis_comparison", "event_total", "broker_total", "verdict", **tables
    )
    assert result == [(0, 1, "broker_only"), (1, 0, "event_only"), (1, 2, "both")]


def test_stats_audit_compares_each_total_with_previous_total(report):
    messages = [
        stats(1),
        "unreadable",
        stats(2),
        stats(2),
        stats(5),
        stats(6),
        stats(1),
        stats(2, "FRAUD"),
    ]
    result = report(
        "published_stats_audit",
        "msg_offset",
        "previous_total",
        "kind",
        **topic("stats_topic", *messages),
    )
    assert result == [(4, 2, "repeat"), (5, 2, "gap"), (7, 6, "fall"), (8, 0, "gap")]


def test_stats_published_at_start_of_next_month_count_as_revision(report):
    messages = [
        (stats(9), "2024-01-31T23:59"),
        (stats(3), "2024-01-20"),
        (stats(4), "2024-02-01"),
    ]
    messages += [(stats(2, "FRAUD"), "2024-01-05"), stats(1, month="2024-13")]
    assert report("published_stats_revisions", **topic("stats_topic", *messages)) == [
        ("2024-01", "7", 5, 6, 1)
    ]


def test_alert_context_uses_stats_as_of_alert_timestamp(report):
    alerts = topic(
        "alert_topic",
        (make_alert_message("7"), "2024-01-06"),
        (make_alert_message("7"), "2024-01-05"),
        make_alert_message("8"),
    )
    messages = [
        (stats(3), "2024-01-05"),
        (stats(4), "2024-01-06"),
        (stats(5), "2024-01-06T00:01"),
        stats(2, "FRAUD"),
    ]
    columns = ("msg_offset", "categories", "month_total")
    result = report(
        "alerts_with_monthly_context",
        *columns,
        **alerts,
        **topic("stats_topic", *messages),
    )
    assert result == [(1, 2, 6), (3, 0, 0)]


def test_unlisted_code_is_trimmed_uppercased_and_padded_for_lookup(report):
    lines = [
        line("2024-01-04", " 55a "),
        line("never", " 55a ", "8"),
        line("never", ""),
        line("never", "00110"),
    ]
    columns = (
        "offense_code",
        "incidents",
        "districts",
        "first_instant",
        "likely_category",
    )
    assert report(
        "unlisted_code_report",
        *columns,
        **topic("incident_topic", *lines, line("never")),
    ) == [
        ("", 1, 1, None, None),
        (" 55a ", 2, 2, utc("2024-01-04T12:00"), "THEFT"),
        ("00110", 1, 1, None, None),
    ]


def test_code_revision_detects_category_and_flag_changes_but_ignores_descriptions(
    report,
):
    revised = [
        "header",
        "0110,ROBBERY,x,N",
        "220,FRAUD,new words,n",
        "0330,ARSON ,x,I",
        CODES[4],
        "0770,NEW,x,N",
    ]
    records = archive(*map(record, ["2024-01-01", "2024-01-31", "2023-01-01", None]))
    columns = ("offense_code", "change", "incidents", "months")
    result = report(
        "code_revision_impact",
        *columns,
        code_lines_revised=enumerate(revised, 1),
        **records,
    )
    assert result[:2] == [(SERIOUS, "changed", 4, 2), (ARSON, "changed", 0, 0)]
    assert result[2:] == [(THEFT, "removed", 0, 0), ("0770", "added", 0, 0)]


def test_restatement_recategorizes_only_incidents_with_quoted_codes(report):
    lines = [line("2024-01-04", code) for code in (QUOTED, THEFT, SERIOUS)]
    result = report("quoted_code_restatement", **topic("incident_topic", *lines))
    assert result == [
        ("2024-01", "THEFT", "7", 1, 2, 1, 2),
        ("2024-01", "UNKNOWN", "7", 1, 0, 0, 0),
    ]
