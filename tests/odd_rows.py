"""Generate small tables of edge-case values. All reports, addresses and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timedelta
from random import Random

from blotter.schema import (
    AREA,
    CODE_COLUMNS,
    CRIME,
    CRIME_COLUMNS,
    CSV_LINES,
    EXTRACT,
    FEED,
    KEY_REQUESTS,
    LINK,
    LOCATION,
    PREMISES,
    REPORT,
    STATUS,
    WEAPON,
    Table,
)
from blotter.sources.csv_layout import HEADER

LARGE_INT = 2**53 + 1
REPORT_NUMBERS = [-7, 0, LARGE_INT, *range(1, 150)]
AREAS = [1, 2, 3, 9, LARGE_INT]
CRIMES = [-1, 2, 5, 10, 11, 100, 777]
STATUSES = ["OP", "OP", "AR", "YA", "op", "O", "O ", "", "😀😀"]
TEXTS = [
    "Theft",
    "theft",
    "Theft ",
    "",
    'the "quick", kind',
    "back\\slash",
    "it's",
    "￮",
    "😀",
    "two\r\nlines",
]
TEXTS += ["😀" * 255]
ADDRESSES = [
    *(
        "1 ELM PL",
        "1  ELM\tPLACE",
        "1 ELM PLACE",
        " 1 elm pl ",
        "1 ÉLM PL",
        "1 ELMS PL",
        "1 LMS PL",
        "2 ELM PL",
    ),
    *(
        "12 ELM PL",
        "1 ELM PL",
        "1\x0bELM\n\x0cPL",
        "PLPLACEACE",
        "",
        " ",
        "A",
        "B",
        "😀",
        "￮",
    ),
    *("00    WITHHELD    PLACE",) * 6,
    "9" + " " * 300 + "OAK ST",
    "X" * 255,
    "X" * 254 + "Y",
]
DATE_STRINGS = [
    "03/14/2021 12:00:00 AM",
    "11/07/2021 12:00:00 AM",
    "02/29/2020",
    "12/31/2022 x",
    "09/05/2023 12:00:00 AM",
]
INVALID_DATE_STRINGS = [
    "02/29/2021 12:00:00 AM",
    "7/4/2022 12:00:00 AM",
    "2023-04-17",
    "",
    "01/01/0000",
    " 01/01/2020",
]
TIME_STRINGS = [
    "0230",
    "130",
    "5",
    "0",
    "0000",
    "2359",
    "2400",
    "0860",
    "14:30",
    "",
    "845\n",
    " 845",
    "-1",
    "٨٤٥",
    "00845",
]
POINTS = [
    *((36.5, -41.5),) * 5,
    *(
        (36.5001, -41.5),
        (36.5017, -41.5),
        (36.5019, -41.5),
        (36.506, -41.505),
        (36.511, -41.51),
        (36.506, -41.505),
    ),
    *(
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, 0.0001),
        (-0.0, 0.0001),
        (math.nan, -41.5),
        (36.5, math.inf),
        (91.0, 0.5),
    ),
    *(
        (90.0, 10.0),
        (89.9995, -170.0),
        (10.0, 180.0),
        (10.0, -179.9995),
        (None, -41.5),
        (None, None),
    ),
]
# Timestamps around the DST gap and overlap, a year boundary, and the Unix epoch.
BASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 2),
    datetime(2021, 11, 7, 1),
    datetime(2023, 1, 1),
    datetime(1969, 12, 31, 23, 45),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 168 * 60, 40 * 24 * 60)
]
TIME_OFFSETS += [
    timedelta(minutes=90, microseconds=1),
    timedelta(hours=336, microseconds=1),
]


class _RandomDataGenerator(Random):
    def pick(self, values, null_probability=0.12):
        return None if self.random() < null_probability else self.choice(values)

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS)


def _generate_flat_row(rng: _RandomDataGenerator, too_long_share: float = 0.06) -> dict:
    lat, lon = rng.choice(POINTS)
    row = {
        "dr_no": (
            1
            if rng.random() < 0.3
            else rng.pick(REPORT_NUMBERS[:40] + REPORT_NUMBERS[-30:])
        ),
        "date_rptd": rng.pick(DATE_STRINGS * 2 + INVALID_DATE_STRINGS),
        "date_occ": rng.pick(DATE_STRINGS * 2 + INVALID_DATE_STRINGS),
        "time_occ": rng.pick(TIME_STRINGS),
        "area": rng.pick(AREAS),
        "crm_cd": rng.pick(CRIMES[:-2] * 9 + [100]),
        "vict_age": rng.pick([-4, 0, 35, 999]),
        "vict_sex": rng.pick(["F", "M", ""]),
        "vict_descent": rng.pick(["E", "EN"]),
        "premis_cd": rng.pick([1, 2, 9]),
        "weapon_used_cd": rng.pick([1, 2, 9], 0.5),
        "status": rng.pick(STATUSES),
        "location": rng.pick([*ADDRESSES, *(f"{rng.randrange(99)} NEW RD",) * 8]),
        "lat": lat,
        "lon": lon,
        **{name: rng.pick(CRIMES, 0.5) for name in CRIME_COLUMNS},
        **{name: rng.pick(TEXTS) for _, name in CODE_COLUMNS.values()},
    }
    if rng.random() < too_long_share:
        row.update(
            [
                rng.choice(
                    [
                        ("location", "X" * 256),
                        ("status", "OP "),
                        ("weapon_desc", "é" * 256),
                    ]
                )
            ]
        )
    return row


def to_csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(name) for name in EXTRACT.columns
    )
    return buffer.getvalue().replace("\r", " ").replace("\n", " ")


def _generate_csv_lines(rng: _RandomDataGenerator) -> list[tuple]:
    valid_line = to_csv_line(
        {"dr_no": 5, "area": "+07", "location": "1 ELM PL", "lat": ".5", "lon": "5."}
    )
    lines = [to_csv_line(_generate_flat_row(rng)) for _ in range(80)]
    lines += [
        "",
        "   ",
        "\t",
        HEADER,
        valid_line,
        valid_line,
        valid_line + ",",
        valid_line + valid_line,
        valid_line[:9],
        "," * 23,
        "a," * 30_000,
    ]
    lines += [
        valid_line.replace("1 ELM", '1 "ELM'),
        valid_line.replace("1 ELM", '"1 ELM'),
        valid_line.replace(",5.", ',"'),
    ]
    lines += [
        to_csv_line({"dr_no": report_id})
        for report_id in (" 5", "5.0", "1e3", 2**63, 2**63 - 1, "-0", "007", "٥")
    ]
    lines += [
        to_csv_line({"vict_age": 2**31, "lat": "north"}),
        to_csv_line({"lon": "1,5"}),
        to_csv_line({"lon": "1d"}),
    ]
    rng.shuffle(lines)
    file_names = [
        "a.csv",
        "001",
        "with space, %20+é.csv",
        "_hidden.csv",
        "sub/folder.csv",
    ]
    file_lines = [
        *((name, HEADER) for name in [*file_names, "empty.csv"]),
        *((rng.choice(file_names), line) for line in lines),
    ]
    return [(line_id, name, line) for line_id, (name, line) in enumerate(file_lines)]


def _generate_feed(rng: _RandomDataGenerator) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(-50, 5000), 180):
        load_no = rng.choice([0, 2, 5])
        row = _generate_flat_row(rng, too_long_share=0.15 if load_no == 2 else 0)
        changes.append(
            {
                **row,
                "change_id": LARGE_INT + change_id,
                "load_no": load_no,
                "published_at": rng.moment(),
            }
        )
    return changes + rng.choices(changes, k=40)


def _generate_report(rng: _RandomDataGenerator, report_id: int) -> dict:
    latitude, longitude = rng.choice(POINTS)
    return {
        "report_id_pk": report_id,
        "date_reported": rng.pick(
            [
                date(2021, 3, 14),
                date(2021, 11, 30),
                date(2022, 12, 31),
                date(2023, 9, 5),
            ]
        ),
        "date_occured": rng.pick([rng.moment()]),
        "victim_age": rng.pick([35] * 9 + [-4, 0, 9, 999]),
        "victim_sex": rng.pick(["F"] * 9 + ["", "F "]),
        "victim_decent": rng.pick(["E"], 0.8),
        "area_id_fk": rng.pick(AREAS),
        "premisis_id_fk": rng.pick([1, 2, 9]),
        "weapon_id_fk": rng.pick([1, 2, 9], 0.5),
        "location_id_fk": rng.pick([0] * 30 + list(range(0, 3 * len(ADDRESSES) + 3))),
        "status_code": rng.pick(STATUSES),
        "latitude": latitude,
        "longitude": longitude,
    }


def _generate_key_requests(rng: _RandomDataGenerator) -> list[dict]:
    requests = [
        *(
            {"action": "delete", name: key}
            for name, key in (("area_id", 3), ("area_id", 9), ("status_code", "O "))
        ),
        {
            "action": "delete",
            "report_id": 4,
            "location_id": 3,
            "crime_id": 5,
            "weapon_id": 2,
            "premisis_id": 9,
        },
        {"action": "DELETE", "area_id": 1},
        *(
            {
                "action": "merge",
                "location_id": location_id,
                "new_location_id": location_id + 1,
            }
            for location_id in range(100, 140)
        ),
        *(
            {
                "action": "merge",
                "location_id": 200 + offset,
                "new_location_id": 200 + (offset + 1) % 4,
            }
            for offset in range(6)
        ),
        {"action": "merge", "location_id": 300, "new_location_id": 300},
    ]
    for _ in range(90):
        requests.append(
            {
                "action": rng.choice(["rekey", "merge"]),
                "report_id": rng.pick(REPORT_NUMBERS, 0.4),
                "new_report_id": rng.pick([1, *range(900, 940)]),
                "location_id": rng.pick(range(40)),
                "new_location_id": rng.pick([*range(0, 40, 3), *range(500, 520)]),
                "crime_id": rng.pick(CRIMES, 0.8),
                "new_crime_id": rng.pick([2, 1, 3, 4, 50, 60]),
            }
        )
    return [
        {**request, "request_id": request_id}
        for request_id, request in enumerate(requests)
    ]


def generate_edge_case_tables(seed: int) -> dict[Table, list]:
    """Generate rows for every input table. Only primary keys are guaranteed valid; foreign keys may be orphaned."""
    rng = _RandomDataGenerator(seed)
    extract_rows = [_generate_flat_row(rng) for _ in range(200)]
    unchanged_row = {"dr_no": 5000, "lat": math.nan, "lon": -0.0}
    matching_report = {
        REPORT.id: 5000,
        "victim_sex": "X",
        "victim_decent": "X",
        "latitude": math.nan,
        "longitude": 0.0,
    }
    location_names = [name for name in ADDRESSES if len(name) <= 255]
    return {
        EXTRACT: [
            *extract_rows,
            *rng.choices(extract_rows, k=40),
            unchanged_row,
            unchanged_row,
            {},
        ],
        FEED: [
            *_generate_feed(rng),
            {
                **unchanged_row,
                "change_id": 1,
                "load_no": 5,
                "published_at": BASE_TIMESTAMPS[0],
            },
        ],
        CSV_LINES: _generate_csv_lines(rng),
        KEY_REQUESTS: _generate_key_requests(rng),
        REPORT: [
            *(_generate_report(rng, report_id) for report_id in REPORT_NUMBERS[:-20]),
            matching_report,
        ],
        LINK: sorted(
            {
                (rng.choice(REPORT_NUMBERS[:-15]), rng.choice([2, 2, *CRIMES]))
                for _ in range(260)
            }
        ),
        LOCATION: [
            (3 * index, name)
            for index, name in enumerate([*location_names, None, "1 ELM PL"])
        ],
        AREA: [(key, rng.pick(TEXTS)) for key in (1, 2, 3, 4)],
        PREMISES: [(key, rng.pick(TEXTS)) for key in (1, 2, 4)],
        WEAPON: [(key, rng.pick(TEXTS)) for key in (1, 2, 4)],
        STATUS: [(key, rng.pick(TEXTS)) for key in ("OP", "AR", "O ", "ZZ", " ")],
        CRIME: [(key, rng.pick(TEXTS)) for key in (-1, 2, 5, 10, 777, 888)],
    }
