"""Test the standard reports end to end, from text files to output directories, against hand-computed results.

All trip lines here, valid or malformed, are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from cabtally import paths
from cabtally.periods import DEFAULT_MONTH, DEFAULT_YEAR, Period
from cabtally.plans import report_runs
from cabtally.plans.intake import parse_trips
from cabtally.plans.reports import (
    distance_report,
    duration_report,
    location_report,
    weekday_report,
)
from cabtally.sources.tables import read_trips
from cabtally.sources.text_files import read_lines
from tests.comparing import assert_same_rows
from tests.made_up import (
    HEADER,
    TEN_TRIPS,
    folder_lines,
    trip,
    make_trips_df,
    write_file,
)

VALID_LINE = "1,2016-01-05 10:00:00,2016-01-05 10:10:00,1,2.0,-73.99,40.75"
REPORTS = {
    "distance": distance_report,
    "duration": duration_report,
    "location": location_report,
    "weekday": weekday_report,
}


@pytest.fixture
def ten_trips(spark, tmp_path):
    write_file(tmp_path / "in" / "short.csv", [HEADER, *TEN_TRIPS[:2]])
    write_file(tmp_path / "in" / "long.csv", [HEADER, *TEN_TRIPS[2:]])
    return read_lines(spark, str(tmp_path / "in"))


def run(report, lines, period, root, rejected=None) -> list[list[str]]:
    folders = [root / name for name in report.output_names]
    report.run(
        lines, period, [str(folder) for folder in folders], rejected and str(rejected)
    )
    return [folder_lines(folder) for folder in folders]


def test_means_weight_trips_equally_across_uneven_files(ten_trips, tmp_path):
    assert run(distance_report(), ten_trips, DEFAULT_YEAR, tmp_path) == [
        ["Average Distance\t3.0"]
    ]
    assert run(duration_report(), ten_trips, DEFAULT_MONTH, tmp_path) == [
        ["Average Duration\t600.0"]
    ]
    assert run(duration_report("clock"), ten_trips, DEFAULT_MONTH, tmp_path) == [
        ["Average Duration\t-28200.0"]
    ]


def test_location_report_writes_both_output_formats(ten_trips, tmp_path):
    assert run(location_report(), ten_trips, DEFAULT_YEAR, tmp_path) == [
        [
            "(0.0000,-0.0000)\t1",
            "(40.7500,-73.9900)\t3",
            "(40.7500,0.0000)\t1",
            "(40.7813,-73.9688)\t2",
        ],
        [
            "1\t(0.0000,-0.0000)",
            "1\t(40.7500,0.0000)",
            "2\t(40.7813,-73.9688)",
            "3\t(40.7500,-73.9900)",
        ],
    ]


def test_weekday_counts_sort_as_numbers_or_as_text(spark, tmp_path):
    days = ["2016-01-01"] * 100 + ["2016-01-03"] * 20 + ["2016-01-04", "2016-01-05"] * 9
    lines = read_lines(
        spark,
        write_file(tmp_path / "a.csv", [HEADER, *(f",{day} 10:00:00" for day in days)]),
    )
    counts, numeric_order = run(weekday_report(), lines, DEFAULT_MONTH, tmp_path)
    _, text_order = run(weekday_report("text"), lines, DEFAULT_MONTH, tmp_path)
    assert counts == ["FRIDAY\t100", "MONDAY\t9", "SUNDAY\t20", "TUESDAY\t9"]
    assert numeric_order == ["9\tMONDAY", "9\tTUESDAY", "20\tSUNDAY", "100\tFRIDAY"]
    assert text_order == ["100\tFRIDAY", "20\tSUNDAY", "9\tMONDAY", "9\tTUESDAY"]


def test_reports_accept_parsed_trips(ten_trips):
    trips = parse_trips(ten_trips)
    assert distance_report().of(trips, DEFAULT_YEAR).collect() == [
        ("Average Distance", 3.0)
    ]
    weekdays_df = weekday_report().of(trips, DEFAULT_MONTH)
    assert weekdays_df.collect() == [
        (1, "MONDAY"),
        (1, "SATURDAY"),
        (2, "FRIDAY"),
        (2, "SUNDAY"),
    ]


def test_period_without_trips_produces_empty_reports(ten_trips, tmp_path):
    assert run(distance_report(), ten_trips, Period.year(2014), tmp_path) == [[]]
    assert run(location_report(), ten_trips, Period.year(2014), tmp_path) == [[], []]


# These malformed lines are synthetic.
@pytest.mark.parametrize(
    ("line", "failing"),
    [
        (VALID_LINE.replace("2.0", "abc"), {"distance"}),
        (VALID_LINE.replace("2.0", "").replace("2016", "2015"), {"distance"}),
        (VALID_LINE.replace(" 10:10:00", ""), {"duration"}),
        (VALID_LINE.removesuffix(",-73.99,40.75"), {"location"}),
        (VALID_LINE.replace("01-05 10:00", "01-32 10:00"), set(REPORTS)),
        (HEADER, set(REPORTS)),
        ("  ", set(REPORTS)),
        ("", set(REPORTS)),
    ],
)
def test_strict_mode_fails_only_on_required_fields(spark, tmp_path, line, failing):
    lines = read_lines(
        spark, write_file(tmp_path / "a.csv", [HEADER, VALID_LINE, line])
    )
    for name, make_report in REPORTS.items():
        if name in failing:
            with pytest.raises(PySparkException, match="Unreadable line.*a.csv"):
                run(make_report(), lines, DEFAULT_MONTH, tmp_path / name)
            assert not (tmp_path / name).exists()
        else:
            assert all(run(make_report(), lines, DEFAULT_MONTH, tmp_path / name))
    with pytest.raises(PySparkException, match="Unreadable line.*a.csv"):
        report_runs.write_all_line_reports(lines, f"{tmp_path}/all", 2016, 1)
    assert not (tmp_path / "all").exists()


def test_lenient_mode_quarantines_malformed_lines_including_duplicates(spark, tmp_path):
    lines = read_lines(
        spark, write_file(tmp_path / "a.csv", [HEADER, "junk", VALID_LINE, "", "junk"])
    )
    assert run(distance_report(), lines, DEFAULT_YEAR, tmp_path, tmp_path / "bad") == [
        ["Average Distance\t2.0"]
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "bad")).select("block_line", "line")
    assert_same_rows(rejected_df, [(1, "junk"), (3, ""), (4, "junk")])


def test_single_scan_of_raw_lines_matches_five_individual_runs(spark, tmp_path):
    # Parsing this latitude via a double would move it across a rounding midpoint.
    double_rounding_line = VALID_LINE.replace("40.75", "40.750150680541992")
    corruptions = [
        ("2.0", "abc"),
        (" 10:10:00", ""),
        (",40.75", ""),
        ("01-05 10:00", "01-32 10:00"),
        (VALID_LINE, ""),
    ]
    invalid = [VALID_LINE.replace(*corruption) for corruption in corruptions]
    records = [
        HEADER,
        *TEN_TRIPS,
        double_rounding_line,
        *invalid,
        *(line.replace("2016", "2015") for line in invalid),
    ]
    lines = read_lines(spark, write_file(tmp_path / "a.csv", records))
    report_runs.write_all_line_reports(
        lines, f"{tmp_path}/all", 2016, 1, f"{tmp_path}/all/bad"
    )
    for name, report, period in [
        ("distance_year", distance_report(), DEFAULT_YEAR),
        ("duration_month", duration_report(), DEFAULT_MONTH),
        ("locations_year", location_report(), DEFAULT_YEAR),
        ("locations_month", location_report(), DEFAULT_MONTH),
        ("weekdays_month", weekday_report(), DEFAULT_MONTH),
    ]:
        folders = [
            tmp_path / "all" / name / output_name.removesuffix("mean")
            for output_name in report.output_names
        ]
        assert list(map(folder_lines, folders)) == run(
            report, lines, period, tmp_path / name, tmp_path / "bad" / name
        )
    assert "(40.7501,-73.9900)\t1" in folder_lines(
        tmp_path / "all" / "locations_year" / "counts"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/all/bad"),
        spark.read.parquet(f"{tmp_path}/bad/*").distinct(),
    )


def test_output_of_interrupted_run_is_overwritten(ten_trips, tmp_path):
    write_file(tmp_path / "mean" / "part-99999", ["stale"])
    write_file(
        tmp_path / "mean" / "_temporary" / "0" / "task" / "part-00000", ["half written"]
    )
    assert run(distance_report(), ten_trips, DEFAULT_YEAR, tmp_path) == [
        ["Average Distance\t3.0"]
    ]
    assert not (tmp_path / "mean" / "_temporary").exists()


@pytest.mark.parametrize(
    "outputs",
    [("in", "b"), ("a", "."), ("in/long.csv", "b"), ("a", "a/b"), ("a", "link/")],
)
def test_rejects_output_paths_that_overlap_input_or_each_other(
    ten_trips, tmp_path, outputs
):
    (tmp_path / "link").symlink_to(tmp_path / "in")
    with pytest.raises(ValueError, match="output folder"):
        location_report().run(
            ten_trips, DEFAULT_YEAR, [f"{tmp_path}/{name}" for name in outputs]
        )
    assert ten_trips.count() == 12


def test_output_path_validation_protects_input_on_other_file_systems(
    spark, settings, ten_trips, tmp_path
):
    settings({"fs.viewfs.mounttable.reports.link./data": tmp_path.as_uri()})
    lines = read_lines(spark, "viewfs://reports/data/in")
    paths.validate_output_paths(
        lines, "viewfs://reports/data/input", "viewfs://reports/data/i n"
    )
    with pytest.raises(ValueError, match="holds the input"):
        paths.validate_output_paths(lines, "viewfs://reports/data/in")


def test_combined_run_matches_individual_reports_and_is_sorted_across_files(
    spark, medium_dir, tmp_path, many_tasks
):
    trips = read_trips(spark, medium_dir)
    write_file(
        tmp_path / "locations_year" / "sorted" / "part-00000-stale",
        ["left by a stopped run"],
    )
    report_runs.write_all_reports(trips, str(tmp_path), 2016, 3)
    for name, report, period in [
        ("locations_year", location_report(), DEFAULT_YEAR),
        ("locations_month", location_report(), Period.month(2016, 3)),
        ("weekdays_month", weekday_report(), Period.month(2016, 3)),
    ]:
        rows = sorted(report.of(trips, period).collect())
        assert len(list((tmp_path / name / "sorted").glob("part-*"))) > 1
        assert folder_lines(tmp_path / name / "sorted") == [
            f"{count}\t{key}" for count, key in rows
        ]
        assert folder_lines(tmp_path / name / "counts") == sorted(
            f"{key}\t{count}" for count, key in rows
        )


def test_resumed_backfill_processes_only_incomplete_months(
    spark, edge_dir, tmp_path, monkeypatch, many_tasks
):
    trips = read_trips(spark, edge_dir)
    root = str(tmp_path / "resumed")
    months = report_runs.backfill_location_reports(trips, str(tmp_path / "whole"))

    def interrupt_after_four_months(
        session, folder, mark_complete=report_runs.paths.mark_complete
    ):
        if len(report_runs.list_completed_months(spark, root)) == 4:
            raise InterruptedError
        mark_complete(session, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report_runs.paths, "mark_complete", interrupt_after_four_months)
        report_runs.backfill_location_reports(trips, root, months_per_job=3)
    completed_files = set(
        (tmp_path / "resumed" / f"pickup_month={months[3]}").iterdir()
    )

    assert report_runs.backfill_location_reports(trips, root) == months[4:]
    assert report_runs.backfill_location_reports(trips, root) == []
    assert all(file.exists() for file in completed_files)
    resumed_rows = report_runs.read_location_reports(spark, root).collect()
    assert_same_rows(
        resumed_rows, report_runs.read_location_reports(spark, str(tmp_path / "whole"))
    )
    assert sorted(resumed_rows) == sorted(
        resumed_rows, key=lambda row: (row.pickup_month, row.pickups, row.location)
    )


def test_rebuilding_a_month_overwrites_only_its_partition(spark, tmp_path):
    report_runs.backfill_location_reports(
        make_trips_df(spark, [trip(f"2016-0{m}-05") for m in (1, 2, 3)]), str(tmp_path)
    )
    for month in (2, 3):
        report_runs.rebuild_location_report(
            make_trips_df(spark, [trip("2016-02-05")] * 2), str(tmp_path), 2016, month
        )
    reports_df = report_runs.read_location_reports(spark, str(tmp_path)).select(
        "pickup_month", "pickups"
    )
    assert_same_rows(reports_df, [(date(2016, 1, 1), 1), (date(2016, 2, 1), 2)])
