"""Test sorting and merging saved count tables. The manual edits in the test data are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabtally.plans.saved_counts import merge_count_tables, sort_saved_counts
from cabtally.sources.count_lines import read_count_table
from cabtally.sources.tables import read_table
from cabtally.sources.text_files import read_lines
from tests.comparing import assert_same_rows
from tests.made_up import folder_lines, write_file

SAVED_COUNT_LINES = ["FRIDAY\t100", "  MONDAY   9", "SUNDAY 20 ", "\tTUESDAY\t9"]


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        ("numeric", ["9\tMONDAY", "9\tTUESDAY", "20\tSUNDAY", "100\tFRIDAY"]),
        ("text", ["100\tFRIDAY", "20\tSUNDAY", "9\tMONDAY", "9\tTUESDAY"]),
    ],
)
def test_sorts_saved_counts_without_skipping_first_line(
    spark, tmp_path, order, expected
):
    sort_saved_counts(
        read_lines(spark, write_file(tmp_path / "saved", SAVED_COUNT_LINES)),
        "key",
        f"{tmp_path}/out",
        order=order,
    )
    assert folder_lines(tmp_path / "out") == expected


@pytest.mark.parametrize(
    ("order", "bad"), [("numeric", ["", "A\xa05", "A n/a"]), ("text", ["", "A\xa05"])]
)
def test_malformed_lines_fail_the_sort_or_are_quarantined(spark, tmp_path, order, bad):
    lines = read_lines(
        spark,
        write_file(tmp_path / "saved", [*SAVED_COUNT_LINES, "", "A\xa05", "A n/a"]),
    )
    with pytest.raises(PySparkException, match="Unreadable line"):
        sort_saved_counts(lines, "key", f"{tmp_path}/out", order=order)
    sort_saved_counts(lines, "key", f"{tmp_path}/out", f"{tmp_path}/bad", order)
    assert len(folder_lines(tmp_path / "out")) == 7 - len(bad)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("line"), [(line,) for line in bad]
    )


def test_strict_read_fails_on_malformed_line_despite_downstream_filter(spark, tmp_path):
    path = write_file(tmp_path / "saved", [*SAVED_COUNT_LINES, "A n/a"])
    with pytest.raises(PySparkException, match="Unreadable line"):
        read_count_table(spark, path, "key").where("pickups > 10").collect()
    lines = read_lines(spark, path).withColumns(
        {"kind": F.lit("weekday"), "run_id": F.lit(1)}
    )
    with pytest.raises(PySparkException, match="Unreadable line"):
        merge_count_tables(lines, f"{tmp_path}/out")


def test_sort_distributes_duplicate_lines_across_tasks(spark, tmp_path, many_tasks):
    lines = spark.range(4_000).select(
        F.col("id").alias("line_no"), F.lit("MONDAY 1").alias("line")
    )
    numbered_df = sort_saved_counts(lines, "key", str(tmp_path)).with_position()
    assert sorted(row.position for row in numbered_df.collect()) == list(
        range(1, 4_001)
    )
    assert (
        max(
            len(part_file.read_text().splitlines())
            for part_file in tmp_path.glob("part-*")
        )
        < 1_000
    )


def test_each_run_is_written_in_position_order(spark, medium_dir, tmp_path, many_tasks):
    lines = read_table(spark, medium_dir, "count_lines")
    sorted_counts = sort_saved_counts(
        lines, "key", f"{tmp_path}/out", f"{tmp_path}/bad", "text", ["run_id"]
    )
    rows = sorted_counts.with_position().orderBy("run_id", "position").collect()
    output_lines = [
        line
        for folder in sorted(tmp_path.glob("out/run_id=*"))
        for line in folder_lines(folder)
    ]
    assert output_lines == [f"{row.pickups}\t{row.key}" for row in rows]


def test_merged_tables_are_sorted_by_key_and_round_trip(
    spark, medium_dir, tmp_path, many_tasks
):
    lines = read_table(spark, medium_dir, "count_lines")
    merged_df = merge_count_tables(
        lines, f"{tmp_path}/out", f"{tmp_path}/bad"
    ).with_position()
    for kind in ("location", "weekday"):
        rows = (
            merged_df.where(F.col("kind") == kind)
            .orderBy("position")
            .select("count_key", "pickups")
            .collect()
        )
        assert folder_lines(tmp_path / "out" / f"kind={kind}") == [
            f"{key}\t{count}" for key, count in rows
        ]
        assert_same_rows(
            read_count_table(spark, f"{tmp_path}/out/kind={kind}", "count_key"), rows
        )
