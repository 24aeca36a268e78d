"""A small synthetic capture dominated by edge cases, with many deliberately malformed records."""

import json
import random
from datetime import timedelta

from tests.support import utc

START = utc("2023-09-20")
BOM = "\ufeff"

CODE_LINES = [
    f"{BOM}0001,A HEADER,THAT LOOKS LIKE A CODE,I",
    "110,ROBBERY,ARMED,I",
    "0220,FRAUD,BY MAIL,N",
    "220,FRAUD ,LISTED AGAIN,N",
    '0330,THEFT,"CAR, PARKED",I',
    '0440,"ARSON","THE ""OLD"" MILL",I',
    '0550,VANDALISM,"OPEN QUOTE,N',
    "7,SHORT_CODE,,I",
    "0660,BACK\\SLASH,LOWER-CASE FLAG,i",
    "0770,NO FLAG,NONE,",
    "0880,TRAILING,COMMAS,I,,",
    "09A0,UNKNOWN,LISTED UNDER THAT NAME,I",
    ",NO CODE,NONE,I",
    "",
    "too,few",
]
REVISED_CODE_LINES = [
    "header",
    "110,ROBBERY,ARMED,N",
    "0220,DECEIT,BY MAIL,N",
    "0330,THEFT,CAR,I",
    "7,SHORT_CODE,x,I",
]
CODES = (
    ["0110"] * 8
    + ["0220"] * 5
    + "0330 0440 0550 07 0660 0770 0880 09A0 9a0 110 0 99999".split()
    + ["", " 0110"]
)

DISTRICTS = (
    ["7.0"] * 10
    + ["8.0"] * 5
    + ["7", "07", " 7 ", "", '""', "7.5", "00.00", "ALL", "a_b", "\t\x01\\", "🚓é"]
)
FLAGS = ["True", "False", "False", "tRUE", " true", "1", ""]
EDGE_CASE_DATES = [
    "2023-10-01T00:30:00+05:00",
    "2023-09-27t23:59z",
    "2023-09-27T23:59:59.999999999Z",
    "2023-09-28T00:00:00.Z",
    "2023-09-27T06:00-18:00",
    "1969-12-31T23:59:59.9999Z",
    "1970-01-01T00:00Z",
    "0999-05-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "2023-02-30T00:00:00Z",
    "2023-10-01T24:00:00Z",
    "2023-10-01T00:00:00+18:01",
    "2023-10-01T00:00:00",
    " 2023-10-01T00:00Z",
    "",
]
EDGE_CASE_LINES = [
    "",
    ",,,",
    "a,b,c,d,e,,",
    "a,b,c,d,e,,g",
    ",,,,,,x",
    "a;b;c;d;e;f",
    "ID,Date,Code,Arrest,Domestic,District",
    f"{BOM}5,2023-09-21T00:00Z,0110,True,True,7.0",
    "6,2023-09-21T00:00Z,0110,True,True,7.0,,," + "a long note \u2028🚓\x00" * 300,
]


def make_dirty_tables():
    rng = random.Random(7)
    lines = [_random_line(rng, START + timedelta(hours=4 * i)) for i in range(500)]
    return {
        "code_lines": list(enumerate(CODE_LINES, 1)),
        "code_lines_revised": list(enumerate(REVISED_CODE_LINES, 1)),
        "incident_files": _make_file_rows(lines),
        "incident_topic": _make_topic_rows(
            rng, [*lines[100:], None, *lines[480:490]], first_hour=400
        ),
        "stats_topic": _make_topic_rows(rng, [_random_stats(rng) for _ in range(300)]),
        "alert_topic": _make_topic_rows(rng, [_random_alert(rng) for _ in range(200)]),
        "incident_archive": _archive(rng),
    }


def _random_line(rng, now):
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_LINES)
    event_time = now - timedelta(hours=rng.choice([0, 0, 0, 1, 5, 30, 100, 900]))
    date = (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.12
        else f"{event_time:%Y-%m-%dT%H:%M:%S}.000Z"
    )
    incident_id = rng.choice(
        ["", "hot", "hot", *(str(rng.randrange(200)) for _ in range(3))]
    )
    return ",".join(
        [incident_id, date, *map(rng.choice, (CODES, FLAGS, FLAGS, DISTRICTS)), '""']
    )


def _make_file_rows(lines):
    files = {
        "part-0-bulk.csv": [f"{BOM}header", *lines[:130]],
        "part-1-Z.csv": lines[130:170],
        "part-1-a.csv": ["", *lines[170:200], ""],
        "part-1-copy.csv": ["another header", *lines[170:200], ""],
        "part-1-swapped.csv": ["", lines[171], lines[170], *lines[172:200], ""],
        "part-1-without-tail.csv": ["", *lines[170:200]],
        "part-2-marks.csv": [f"{BOM}{line}" for line in lines[200:265]],
        "part--.csv": ["only a header"],
        "PART-3-a.csv": lines[:5],
        "part-3-a.csv.tmp": lines[:5],
        "old-part-3-a.csv": lines[:5],
    }
    return [
        (name, *numbered_line)
        for name, file_lines in files.items()
        for numbered_line in enumerate(file_lines, 1)
    ][::-1]


def _make_topic_rows(rng, values, first_hour=0):
    """Build shuffled messages whose offsets start negative and jump beyond the exact integer range of a double."""
    timestamps = [None, "12", "-5", "1664578284000", "16645782840000", "+1", "1\n"]
    messages = []
    for i, value in enumerate(values):
        offset = 3 * i - 50 + (2**60 if i > 150 else 0)
        arrival_time = START + timedelta(
            hours=first_hour + 4 * i - rng.choice([0, 0, 0, 0, 4, 200])
        )
        ts_header = ("record-timestamp", rng.choice(timestamps))
        headers = rng.choice(
            [
                None,
                [],
                [ts_header],
                [("record-timestamp", "1"), ts_header, None, (None, "2")],
            ]
        )
        messages.append(
            (offset, rng.choice([None, "0", "97"]), value, arrival_time, headers)
        )
    rng.shuffle(messages)
    return messages


def _random_stats(rng):
    fields = {
        "Month": rng.choice(
            ["2023-09", "2023-10", "2023-10", "2023-13", "999-05", "UNKNOWN"]
        ),
        "District": rng.choice(DISTRICTS),
        "PrimaryDescription": rng.choice(["ROBBERY", "FRAUD ", '"ARSON"']),
        **{
            name: rng.randrange(-1, 5)
            for name in ("TotalCrimes", "Arrests", "DomesticCrimes", "FBICrimes")
        },
    }
    return _as_json(rng, fields)


def _random_alert(rng):
    fields = {
        "start": rng.choice(
            [
                "2023-09-21T00:00:00Z",
                "2023-10-05T00:00:00Z",
                "2023-10-12T00:00:00Z",
                "UNKNOWN",
                "",
            ]
        ),
        "end": rng.choice(["2023-10-19T00:00:00Z", "later"]),
        "district": rng.choice(DISTRICTS),
        "fbiCrimes": rng.randrange(5),
        "totalCrimes": rng.randrange(9),
        "percentage": rng.choice([50, 100.0, 200 / 3, 1e-7]),
    }
    return _as_json(rng, fields)


def _as_json(rng, fields):
    compact = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    field_to_corrupt = rng.choice(list(fields))
    variants = [
        json.dumps(
            {"extra": [{"Month": 1}], **dict(reversed(fields.items()))}, indent=1
        ),
        json.dumps(
            {
                **fields,
                field_to_corrupt: rng.choice([None, "1", 1, 1.0, True, [], 2**63]),
            }
        ),
        json.dumps(
            {name: value for name, value in fields.items() if name != field_to_corrupt}
        ),
        rng.choice(
            [
                None,
                "",
                "plain text",
                "null",
                compact[:-1],
                f"[{compact}]",
                compact * 2,
                f"{compact}]",
            ]
        ),
    ]
    return compact if rng.random() < 0.6 else rng.choice(variants)


def _archive(rng):
    records = []
    for record_no in range(-5, 400):
        day = utc("2021-12-20") - timedelta(
            days=rng.randrange(rng.choice([60, 250, 800]))
        )
        event_time = rng.choice(
            [day] * 10 + [None, utc("1969-12-31T23:59:59.999999"), utc("2021-07-01")]
        )
        near_origin = (0.002 * rng.randrange(-4, 4), 0.002 * rng.randrange(-4, 4))
        coords = rng.choice(
            [near_origin] * 8
            + [(-0.0, 0.002), (0.0, 0.0), (None, 1.0), (91.0, 0.0), (90.0, -180.0)]
        )
        incident_id = rng.choice(
            [None, "", "hot", *(str(rng.randrange(300)) for _ in range(4))]
        )
        code = rng.choice([*CODES, None])
        district = rng.choice([*DISTRICTS, None, "UNKNOWN"])
        flags = rng.choices([True, False, False, None], k=2)
        records.append(
            (
                record_no,
                incident_id,
                event_time,
                code,
                *flags,
                district,
                rng.choice([1, 2, None]),
                *coords,
            )
        )
    return records + records[::9]
