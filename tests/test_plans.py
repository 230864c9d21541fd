"""Check the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from cabtally import workspace
from cabtally.periods import DEFAULT_MONTH, DEFAULT_YEAR
from cabtally.plans import demand, intake, locations, maps, quality
from cabtally.plans.reports import distance_report, location_report
from cabtally.sources.tables import read_table, read_trips
from cabtally.sources.trip_lines import summarize_lines


@pytest.fixture
def trips(spark, small_dir, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return read_trips(spark, small_dir)


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(trips, plan):
    scan = plan(distance_report().of(trips, DEFAULT_YEAR)).split("FileScan")[1]
    assert (
        "GreaterThanOrEqual(pickup_ts,2016-01-01T00:00), LessThan(pickup_ts,2017-01-01T00:00)"
        in scan
    )
    assert "ReadSchema: struct<pickup_ts:timestamp_ntz,trip_distance:double>" in scan


def test_month_filter_prunes_partitions_of_loaded_table(spark, small_dir, plan):
    plan_text = plan(
        DEFAULT_MONTH.select(intake.load_trip_table_query(spark, small_dir))
    )
    assert "pickup_month" in plan_text.split("PartitionFilters: [")[1].split("]")[0]


def test_locations_are_partially_aggregated_before_shuffle_and_formatted_after(
    trips, plan
):
    map_side, reduce_side = plan(
        location_report().of(trips, DEFAULT_YEAR), "formatted"
    ).split("hashpartitioning")
    assert (
        "partial_count" in map_side and "lpad" in reduce_side and "lpad" not in map_side
    )


def test_each_line_is_split_and_each_field_parsed_once(spark, small_dir, plan):
    plan_text = plan(
        DEFAULT_YEAR.select(
            intake.parse_trips(read_table(spark, small_dir, "trip_lines"))
        )
    )
    assert (
        plan_text.count("split("),
        plan_text.count("RLIKE"),
        plan_text.count("Exchange"),
    ) == (1, 5, 0)


def test_summary_scan_prunes_rejected_line_text(spark, small_dir, settings, plan):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    report = location_report()
    accepted, rejected = summarize_lines(
        read_table(spark, small_dir, "trip_lines"), report.summary, report.fields
    )
    assert "line:string" in plan(rejected) and "line:string" not in plan(accepted)


def test_top_n_limit_is_applied_before_shuffle(trips, plan):
    assert "TakeOrderedAndProject" in plan(locations.top_locations(trips, DEFAULT_YEAR))
    assert "5, Partial" in plan(locations.top_locations_by_hour(trips, DEFAULT_YEAR))


@pytest.mark.parametrize(
    ("analysis", "shuffles"),
    [
        (lambda trips, _: quality.derived_fields(trips), 0),
        (locations.location_profiles, 1),
        (maps.neighbourhoods, 2),
        (maps.heat_map, 2),
        (demand.trips_under_way, 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    trips, plan, analysis, shuffles
):
    plan_text = plan(analysis(trips, DEFAULT_YEAR))
    assert plan_text.count("Exchange") == shuffles
    assert not any(
        operator in plan_text
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def make_cluster_session_stub(settings: dict[str, str]) -> SimpleNamespace:
    """Build a minimal stub of a cluster session that records which checkpoint directory is set."""
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    assert (
        workspace.get_shared_folder(
            make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    session = make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared"})
    session.sparkContext.setCheckpointDir("file:/tmp/elsewhere")
    assert workspace.get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session_stub({}))
