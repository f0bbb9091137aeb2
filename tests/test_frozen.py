"""Tests that ingest, snapshot and stage jobs share one snapshot, run together or separately."""

import pytest

from bunchwatch import plans
from bunchwatch.plans.chain import StageChain
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.landing import snapshot_feeds, overlay_snapshots
from bunchwatch.transit import stages
from tests.builders import approaching, at, make_record, standing, write_data_dir


def make_stop_visit(stop, seconds, trip):
    return standing(stop, seconds, trip_id=trip, trip_start=at(-600), last_sequence=1)


# One report is received per second. At stop A, the second bus is bunched and the third is just
# outside the threshold. The bus at stop B has no trip ID, so it produces a pair but no visit.
# From second 7 onward, B gains three more pairs.
SCENARIO_ROWS = [
    make_stop_visit("A", 0, "first"),
    make_stop_visit("A", 20, "first"),
    make_stop_visit("A", 180.5, "second"),
    make_stop_visit("A", 361.5, "third"),
    approaching("A", 100),
    standing("B", 0),
    approaching("B", 60),
    *[approaching("B", 90)] * 3,
]


@pytest.fixture
def scene_dir(tmp_path):
    records = [make_record(i, at(i), report) for i, report in enumerate(SCENARIO_ROWS)]
    return write_data_dir(
        tmp_path / "data", city_feed=records, regional_feed=records[5:8]
    )


def test_analysis_reads_only_snapshot_and_rerun_overwrites_every_stage(
    spark, workspace, scene_dir
):
    def run_analysis(cutoff_seconds):
        result_df = plans.live_snapshot_analysis(
            spark, scene_dir, workspace, moment=at(cutoff_seconds)
        )
        return result_df.collect()

    assert run_analysis(7) == [(1, "A", 3, 3, 1), (2, "B", 1, 0, 0)]
    assert run_analysis(10) == [(1, "B", 4, 0, 0), (2, "A", 3, 3, 1)]
    assert run_analysis(6) == [(1, "A", 3, 3, 1)]

    new_session = spark.newSession()
    Workspace(new_session, workspace.location, database="frozen_reopened").attach()
    expected_counts = {
        "city_live": 10,
        "regional_live": 3,
        "city_snapshot": 6,
        "regional_snapshot": 1,
        stages.CITY_POSITIONS: 6,
        stages.REGIONAL_POSITIONS: 1,
        stages.LEADERS: 5,
        stages.FOLLOWERS: 6,
        stages.PAIRS: 3,
        stages.TOP_STOPS: 1,
        stages.VISITS: 3,
        stages.HEADWAYS: 3,
    }
    assert {
        name: new_session.table(f"frozen_reopened.{name}").count()
        for name in expected_counts
    } == expected_counts
    assert new_session.sql("SELECT * FROM frozen_reopened.hotspot_ids").collect() == [
        ("A",)
    ]


def test_snapshot_does_not_trigger_ingestion(spark, workspace, scene_dir):
    with pytest.raises(FileNotFoundError, match="city_live"):
        snapshot_feeds(workspace)
    plans.feed_ingest(spark, scene_dir, workspace)
    snapshot_feeds(workspace, at(3))
    snapshot_source = overlay_snapshots(scene_dir, workspace)
    assert sorted(
        row.trip_id for row in plans.stop_visits(spark, snapshot_source).collect()
    ) == [
        "first",
        "second",
    ]


def test_headways_are_computed_from_persisted_visits(spark, workspace, scene_dir):
    plans.feed_ingest(spark, scene_dir, workspace)
    snapshot_feeds(workspace)
    snapshot_source = overlay_snapshots(scene_dir, workspace)
    visits = plans.stop_visits(spark, snapshot_source, workspace)
    StageChain(spark, snapshot_source, workspace).save(
        stages.VISITS, visits.where("trip_id != 'second'")
    )
    headways = plans.stop_headways(spark, snapshot_source, workspace).select(
        "trip_id", "headway_s"
    )
    assert dict(headways.collect()) == {"first": None, "third": 361.5}
