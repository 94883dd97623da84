"""Small test tables sampled from pools of edge-case values. All names, addresses and malformed lines are synthetic."""

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tallyloom.sources.tables import SCHEMAS, table_path
from tests.support import create_arrow_table

Tables = dict[str, list[tuple]]

LOCATIONS = [
    "United States",
    "REAL ESTATES",
    "Norland",
    "Norland ",
    "norland",
    "",
    "Île 😀",
    None,
]
EVENT_TIMESTAMPS = [
    datetime(2020, 12, 31),
    datetime(2021, 1, 1),
    datetime(2021, 1, 1, 23, 45),
    datetime(2021, 2, 14),
    datetime(2021, 3, 31),
    datetime(2021, 4, 1),
    datetime(2021, 4, 2, 0, 0, 0, 1),
    None,
]
LOAD_TIMESTAMPS = [
    datetime(2020, 12, 31, 5),
    datetime(2021, 2, 1),
    datetime(2021, 3, 31, 23),
    datetime(2021, 4, 1),
]
MALFORMED_COUNTS = ["", "N/A", "12.0", "1,204", "\t4", "4\n", "٣", "9" * 19]
COUNT_STRINGS = [
    "9",
    "10",
    "+7",
    "-3",
    " 12 ",
    "007",
    "5000000000",
    *MALFORMED_COUNTS,
    None,
]
FLOAT_VALUES = [0.0, 1.0, 2.5, 40.0, 977.0, -3.0, 1e6, nan, inf, -inf, None]

ADDRESSES = [
    "1 ELM ST, TOWN",
    "1 Elm St,  TOWN  ",
    "2 OAK, UNIT 2, CITY",
    "NO COMMA",
    ",",
    "",
    "～ A, B",
    "😀 A, B",
]
OWNER_ADDRESSES = [
    "1 ELM, TOWN, ZV",
    "1 ST. ORVA RD, TOWN, ZV",
    "1 N. ST. X, TOWN, ZV",
    "TOWN, ZV",
    "9 ELM,,ZV",
    " , ,",
    "",
]
SALE_DATES = [
    datetime(2018, 11, 4),
    datetime(2018, 11, 4, 23, 45),
    datetime(2019, 1, 1),
    None,
]

NAMES = [
    "Ana",
    "ana",
    " Ana",
    "O'Neil, Jr.",
    'The "Kid"',
    "two\nlines",
    "back\\slash",
    "é",
    "é",
    "～",
    "😀",
    "",
    None,
]
TERMS = ["2020A", "2020B", "2021A", "2021A", "2021a", None]
COURSES = [*(f"BIOL {number}" for number in range(12)), "biol 1", None]
CREDITS = [
    "3",
    "3",
    "4",
    "1",
    "0",
    "0.1",
    "0.2",
    "1.5",
    " 3",
    "3.0 ",
    "1-3",
    "TBA",
    "-1",
    "1e1",
    ".5",
    "",
    None,
]
GRADES = [*"AAABBCDF", "W", "a", "A ", "B+", "", None]

TEXT_FIELDS = ["x", "y z", " ", "", '""', '"a,b"', '"say ""hi"""', "NA", '"N/A"', "é😀"]
ID_FIELDS = ["1", "-2", "+3", '"4"', " 5", "6.0", "", "x", "9" * 19]
AMOUNT_FIELDS = [
    "12",
    "7.9",
    "-7.9",
    "1.5e+07",
    '"30"',
    "250",
    "81.5",
    "4",
    "NaN",
    "1e30",
    " 5",
]
MALFORMED_LINES = ["", "   ", '"open', 'mid"quote,b', '"a" ,b', '"a"b"', ",", "\t"]


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate edge-case rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(n: int, *pools: list) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(n)]
        return rows + rows[: n // 10]

    def add_unique_ids(rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(
                rng.sample(range(-50, 5000), len(rows)), rows, strict=True
            )
        ]

    sids = [*range(60), None]
    fids = [1, 1, 1, 2, 2, 2, 3, 4, 5, None]
    depts = ["BIOL", "biol", "ARTS", None]
    amounts = [
        *(round(rng.lognormvariate(10, 2), 2) for _ in range(40)),
        0.0,
        -0.0,
        -9.75,
        1e19,
        nan,
        inf,
        None,
    ]
    return {
        "epi_deaths": sample_rows(
            90,
            ["East", "West", "", None],
            LOCATIONS,
            EVENT_TIMESTAMPS,
            *[FLOAT_VALUES] * 3,
            COUNT_STRINGS,
            COUNT_STRINGS,
            LOAD_TIMESTAMPS,
        ),
        "epi_vaccinations": sample_rows(
            90, LOCATIONS, EVENT_TIMESTAMPS, COUNT_STRINGS, LOAD_TIMESTAMPS
        ),
        "housing": add_unique_ids(
            sample_rows(
                200,
                [
                    *(f"P{number}" for number in range(40)),
                    *["HOT"] * 20,
                    "HOT ",
                    None,
                    None,
                    None,
                ],
                ADDRESSES + [None] * 6,
                SALE_DATES,
                [0, 100, 100, 100, 250, 5_000_000_000, None],
                ["D1", "D1", None],
                ["Y", "N", "Yes", "No", "y", "N ", "", None],
                [*OWNER_ADDRESSES, None],
                ["INNER", "OUTER", None],
            )
        ),
        "movies": add_unique_ids(
            sample_rows(
                200,
                NAMES,
                ["Drama"] * 9 + ["drama", "Comedy", "Comedy", None],
                ["12+", "All", ""],
                NAMES,
                [f"Studio {number}" for number in range(18)] + NAMES,
                [1999, 2005, 2014, 2015, 2020] * 4 + [None],
                ["1999-06-13", "June 13, 1999", "99", "😀😀😀😀😀", ""],
                amounts,
                amounts,
                [1.0, 2.5, 3.5, 6.1, 7.0, 10.0] * 4 + [nan, None],
                [*range(0, 3000, 97), 10**6, None],
                [90.0, 91.5, 120.0] * 8 + [-inf, None],
            )
        ),
        "accepted": sample_rows(
            70, TERMS, sids, NAMES, NAMES, ["BIOL", "BIOL ", "UNDC", "", None]
        ),
        "alumni": sample_rows(20, [*sids, 99]) + [(None,)],
        "unretained": sample_rows(12, sids) + [(None,), (98,)],
        "expelled": sample_rows(6, sids),
        "courses": sample_rows(22, depts, COURSES, [*COURSES, "GONE 1"], CREDITS),
        "faculty": sample_rows(14, [*fids[:-2], 77, None], NAMES, NAMES, depts),
        "grades": sample_rows(
            400, TERMS, [*COURSES, "GONE 1"], sids[8:] + [97], fids, GRADES
        ),
        "csv_lines": _generate_raw_lines(rng),
    }


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write `tables` to `output_dir` as Parquet files and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]),
            table_path(str(output_dir), name),
            write_statistics=False,
        )
    return str(output_dir)


def _generate_raw_lines(rng: random.Random) -> list[tuple]:
    non_null_fields = [
        field for field in TEXT_FIELDS if field.strip('"') not in ("", "NA", "N/A")
    ]
    pools_by_dataset = {
        "accepted": [TEXT_FIELDS, ID_FIELDS, *[TEXT_FIELDS] * 3],
        "alumni": [ID_FIELDS],
        "courses": [TEXT_FIELDS] * 4,
        "faculty": [ID_FIELDS, *[TEXT_FIELDS] * 3],
        "grades": [TEXT_FIELDS, TEXT_FIELDS, ID_FIELDS, ID_FIELDS, TEXT_FIELDS],
        "unretained": [ID_FIELDS],
        "movies": [
            TEXT_FIELDS,
            *[non_null_fields] * 4,
            ["1999", "+2005"],
            non_null_fields,
            AMOUNT_FIELDS[:-1],
            AMOUNT_FIELDS,
            ["7", "6.5"],
            ["3", "4", "9" * 19],
            ["90", "97 min"],
        ],
    }
    rows = []
    for dataset, pools in pools_by_dataset.items():
        lines = ["HEADER", *MALFORMED_LINES]
        for _ in range(80):
            fields = [rng.choice(pool) for pool in pools]
            lines.append(
                ",".join(rng.choice([fields] * 8 + [fields[:-1], [*fields, "extra"]]))
            )
        rows += [
            (dataset, f"{dataset}.csv", line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]
