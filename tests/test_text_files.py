"""Tests for reading text files: headers, line numbers, file splits and path handling."""

from __future__ import annotations

import gzip

from cabtally.sources.text_files import number_lines, read_lines, skip_headers
from tests.made_up import write_file


def read_data_lines(spark, path) -> list[str]:
    return sorted(
        row.line for row in skip_headers(read_lines(spark, str(path))).collect()
    )


def test_skips_first_line_of_each_file_regardless_of_content(spark, tmp_path):
    for number in range(40):
        write_file(
            tmp_path / f"{number}.csv",
            [["header", "", "a trip"][number % 3], f"line {number}"],
        )
    write_file(tmp_path / "empty.csv", [])
    assert read_data_lines(spark, tmp_path) == sorted(
        f"line {number}" for number in range(40)
    )


def test_supports_files_directories_globs_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"header\r\none\r\ntwo")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"header\nthree\n"))
    assert read_data_lines(spark, tmp_path) == ["one", "three", "two"]
    assert read_data_lines(spark, tmp_path / "a.csv") == ["one", "two"]
    assert read_data_lines(spark, tmp_path / "*.gz") == ["three"]


def test_numbers_lines_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.maxPartitionNum": "2",
        }
    )
    lines = [f"{number} {'x' * (2_000 if number == 7 else 9)}" for number in range(500)]
    for name in "ab":
        write_file(tmp_path / f"{name}.csv", lines)
    assert (
        read_lines(spark, str(tmp_path)).select("block_start").distinct().count() > 10
    )
    assert len(read_data_lines(spark, tmp_path)) == 998

    lines_df = number_lines(read_lines(spark, str(tmp_path)))
    # Join from the caller's session, whose config would pack multiple splits into one partition.
    rows = spark.range(500).toDF("line_no").join(lines_df, "line_no").collect()
    assert len(rows) == 1_000 and all(
        row.line_no == int(row.line.split()[0]) for row in rows
    )


def test_read_lines_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    lines_df = read_lines(spark, write_file(tmp_path / "a.csv", ["header"]))
    assert spark.conf.getAll == original_conf
    assert (
        lines_df.sparkSession.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
