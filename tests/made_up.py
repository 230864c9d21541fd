"""Test data builders. All trips and deliberately corrupted lines are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabtally.sources.tables import SCHEMAS

HEADER = "fleet,pickup,dropoff,riders,distance,lon,lat,note"

TEN_TRIPS = [
    "1,2016-01-01 00:00:00,2016-01-01 00:10:00,1,1.50,-73.99,40.75,first second of the period",
    "2,2016-01-01 08:00:00,2016-01-01 08:05:00,1,.50,-73.99001,40.75001,same location as the first",
    "3,2016-01-02 23:50:00,2016-01-03 00:10:00,1,4.00,-73.96875,40.78125,crosses midnight and lies on a half",
    "4,2016-01-03 12:00:00,2016-01-03 12:00:00,1,0,0,0,no position",
    "5,2016-01-04 09:00:00,2016-01-04 09:15:00,1,2.00,0,40.75,one zero coordinate is kept",
    "6,2016-01-31 23:59:59,2016-02-01 00:09:59,1,3.00,-73.99,40.75005,below the half as a float",
    "7,2016-02-01 00:00:00,2016-02-01 00:30:00,1,5.00,-73.96875,40.78125,in the year but not the month",
    "8,2016-02-29 10:00:00,2016-02-29 10:20:00,1,8.00,-0.00001,0.00001,leap day and negative zero",
    "9,2015-12-31 23:59:59,2016-01-01 00:04:59,1,100,-73.99,40.75,only the drop-off is in 2016",
    "10,2017-01-01 00:00:00,2017-01-01 00:05:00,1,200,-73.99,40.75,January of another year",
]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_TIMES = [
    "1969-12-31 23:55:00",
    "2009-01-01 00:00:00",
    "2015-11-30 12:00:00",
    "2015-12-28 09:00:00",
    "2015-12-31 23:59:59",
    "2016-01-01 00:00:00",
    "2016-01-31 23:59:59",
    "2016-02-01 00:00:00",
    "2016-02-29 10:00:00",
    "2016-03-13 01:55:00",
    "2016-03-13 02:30:00",
    "2016-07-03 23:59:59",
    "2016-07-04 00:00:00",
    "2016-11-06 01:30:00",
    "2016-12-05 08:00:00",
    "2016-12-31 23:59:59",
    "2017-01-01 00:00:00",
    "2041-06-15 12:00:00",
    "0001-01-02 12:00:00",
    "1582-10-10 12:00:00",
]
EDGE_SECONDS = [
    None,
    -90_000,
    -60,
    0,
    1,
    299,
    300,
    3_600,
    10_800,
    10_801,
    400_000,
    40_000_000,
]
EDGE_DISTANCES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -2.5,
    -0.0,
    0.0,
    1e-9,
    5.0,
    30.0,
    100.0,
    3_000.0,
    1e25,
]
EDGE_POINTS = [
    (None, -73.99),
    (40.75, None),
    (math.nan, 1.0),
    (1.0, math.inf),
    (0.0, 0.0),
    (-0.0, 0.0),
    (1e-60, -1e-60),
    (0.0, -73.99),
    (-0.0, -73.99),
    (1e-5, -1e-5),
    (-1e-5, 1e-5),
    (-4e-4, 3e-4),
    (40.78125, -73.96875),
    (40.125, -73.875),
    (40.99996, -73.99996),
    (90.0, 180.0),
    (-90.0, -180.0),
    (90.001, 0.5),
    (408.2, -740.1),
    (3e12, -1e9),
    (1e300, 1.0),
]
EDGE_TIME_STRINGS = [
    "",
    " ",
    "2016",
    "2016-01-05",
    "2016-1-5 1:2:3",
    "2016-01-32 10:00:00",
    "2015-02-29 10:00:00",
    "2016-01-05 24:00:00",
    "2016-01-05 10:00:60",
    "2016-01-05T10:00:00",
    " 2016-01-05 10:00:00",
    "2016-01-05 10:00:00Z",
    "2016-01-05 10:00:00 ",
    "0000-01-05 10:00:00",
    "２０１６-01-05 10:00:00",
]
EDGE_NUMBER_STRINGS = [
    "",
    " ",
    ".5",
    "5.",
    "+2.10",
    "-0",
    "1.25e1",
    "1E-2",
    " 3.5 ",
    "\t3.5",
    ".",
    "1e",
    "1f",
    "2d",
    "0x10",
    "1_0",
    "NaN",
    "Infinity",
    "inf",
    "1e39",
    "1e400",
    "1e-60",
    '"2.0"',
    "2.0 mi",
    "２.５",
]
EDGE_COUNT_LINES = [
    "",
    "   ",
    "{key}",
    "{key}\t",
    "  {key}   7 ",
    "\t{key}\x0b8\x0cremark",
    "{key}\xa03",
    "{key}\t+007",
    "{key}\t-4",
    "{key}\t3.0",
    "{key}\tn/a",
    "{key}\t４",
    "{key}\t9223372036854775808",
    "\ufeff{key}\t1",
    '#"{key}\t2',
    "é{key} 2",
    "\U0001f695 2",
    "～ 2",
    "huge 9223372036854775807",
    "huge 9223372036854775807",
    "low -9223372036854775808",
]


def trip(
    pickup: str | None, seconds: int | None = 600, distance=2.0, point=(40.75, -73.99)
) -> tuple:
    """Return (pickup, dropoff, distance, longitude, latitude). Note that `point` is (latitude, longitude)."""
    pickup_ts = datetime.fromisoformat(pickup) if pickup else None
    dropoff_ts = (
        None
        if seconds is None
        else (pickup_ts or datetime(2016, 1, 1)) + timedelta(seconds=seconds)
    )
    return pickup_ts, dropoff_ts, distance, point[1], point[0]


def add_trip_ids(trips: Iterable[tuple]) -> list[tuple]:
    return [(trip_id, *fields) for trip_id, fields in enumerate(trips, 1)]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_trips_df(spark: SparkSession, trips: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "trips", add_trip_ids(trips))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def folder_lines(folder: Path) -> list[str]:
    """Read all lines from a report's part files, in filename order."""
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text("utf-8").split("\n")[:-1]
    ]


def _make_edge_case_trip(rng: random.Random) -> tuple:
    def sample_value(typical_value, edge_cases: list):
        return typical_value if rng.random() < 0.75 else rng.choice(edge_cases)

    pickup_ts = datetime.fromisoformat(rng.choice(EDGE_TIMES))
    pickup_ts += timedelta(seconds=sample_value(rng.randrange(-9, 9) * 300, [0, 1]))
    point = (
        40.75 + rng.randrange(-6, 7) / 10_000,
        -73.99 + rng.randrange(-6, 7) / 10_000,
    )
    return trip(
        sample_value(str(pickup_ts), [str(pickup_ts), None]),
        sample_value(rng.randrange(60, 2_000), EDGE_SECONDS),
        sample_value(rng.randrange(10, 900) / 100, EDGE_DISTANCES),
        sample_value(rng.choice([point, (40.7463, -73.9716)]), EDGE_POINTS),
    )


def _make_edge_case_line(rng: random.Random) -> str:
    pickup, dropoff, *numeric_fields = (
        "" if value is None else str(value) for value in _make_edge_case_trip(rng)
    )
    fields = [
        rng.choice(["1", "#1", '"1', ""]),
        pickup,
        dropoff,
        "1",
        *numeric_fields,
        "note\twith a tab",
        "",
    ]
    fields += map(str, _make_edge_case_trip(random.Random(pickup + dropoff))[-2:])
    if rng.random() < 0.3:
        field_index = rng.choice([1, 2, 4, 5, 6])
        fields[field_index] = rng.choice(
            EDGE_TIME_STRINGS if field_index < 3 else EDGE_NUMBER_STRINGS
        )
    line = ",".join(fields)
    return (
        line
        if rng.random() < 0.9
        else rng.choice(["", "  ", "\t", HEADER, ",".join(fields[:5]), line[:15]])
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables covering invalid values, period boundaries, ties, duplicates and skew on one location."""
    rng = random.Random(7)
    trips = [_make_edge_case_trip(rng) for _ in range(1_500)]
    trips = add_trip_ids([*trips, *trips[:60], trip("9999-12-31 12:00:00")])

    feed = [
        (
            message_id,
            rng.randrange(1_400, 1_700),
            datetime.fromisoformat(rng.choice(EDGE_TIMES)),
            *_make_edge_case_trip(rng),
        )
        for message_id in range(500)
    ]
    cutoff_ts = datetime(2016, 3, 13, 2)
    feed += [
        (
            500 + delay,
            -1 - delay,
            cutoff_ts + timedelta(seconds=delay),
            *trip("2016-03-12 10:00:00"),
        )
        for delay in (0, 1)
    ]
    feed += feed[:40]

    january = date(2016, 1, 1)
    july = datetime(2016, 7, 1)
    files = [
        (1, "a.csv", january, datetime(2016, 2, 1)),
        (3, "a.csv", january, july),
        (2, "a.csv", None, july),
        (4, "A.csv", date(2016, 3, 1), datetime(2017, 1, 1)),
        (5, "", None, datetime(2016, 5, 1)),
        (6, "emptied/é.csv", january, july),
        (7, "emptied/é.csv", january, datetime(2017, 2, 1)),
        (8, "header only.csv", january, july),
        (9, "a.csv", january, datetime(2016, 1, 31)),
    ]
    shared_lines = [_make_edge_case_line(rng) for _ in range(150)]
    lines_by_file = {
        file_id: [HEADER, *rng.choices(shared_lines, k=150)] for file_id in (1, 2, 3)
    }
    lines_by_file |= {
        file_id: [TEN_TRIPS[0], *(_make_edge_case_line(rng) for _ in range(250))]
        for file_id in (4, 5, 6, 99)
    }
    trip_lines = [
        (file_id, *line)
        for file_id, lines in (lines_by_file | {8: [HEADER]}).items()
        for line in enumerate(lines)
    ]

    keys = {
        "location": ["(40.7463,-73.9716)", "(40.7500,-73.9900)", "(1.0,1.0)"],
        "weekday": ["MONDAY", "Monday"],
    }
    runs = [
        ("location", 1),
        ("location", 1),
        ("location", 2),
        ("weekday", 1),
        ("weekday", 2),
    ]
    count_lines = []
    for run_id, (report_type, month) in enumerate(runs):
        templates = rng.sample(EDGE_COUNT_LINES, 19) + [
            f"{{key}}\t{count}" for count in (100, 20, 9, 9, 9)
        ]
        lines = [
            template.format(key=rng.choice(keys[report_type])) for template in templates
        ]
        count_lines += [
            (run_id, line_no, report_type, date(2015, month, 1), line)
            for line_no, line in enumerate(lines)
        ]

    tables = {
        "trips": trips,
        "trip_feed": feed,
        "trip_files": files,
        "trip_lines": trip_lines,
        "count_lines": count_lines,
    }
    return {
        table_name: rng.sample(rows, len(rows)) for table_name, rows in tables.items()
    }
