"""Each stage job reuses the persisted upstream stage unless it is stale."""

from bunchwatch import plans
from bunchwatch.plans.chain import StageChain
from bunchwatch.plans.maps import HOTSPOT_POSITIONS_SQL
from bunchwatch.transit import stages
from tests.builders import approaching, at, make_report, standing, write_data_dir
from tests.compare import assert_matches_sql

CHAINED_JOBS = [
    plans.city_positions,
    plans.leading_buses,
    plans.following_buses,
    plans.bunching_pairs,
    plans.top_hotspots,
    plans.named_hotspots,
    plans.hotspot_positions,
]


def test_running_stages_sequentially_matches_reference_sql(
    spark, workspace, awkward_dir
):
    for job in CHAINED_JOBS:
        result_df = job(spark, awkward_dir, workspace)
    assert_matches_sql(result_df, HOTSPOT_POSITIONS_SQL, awkward_dir)


def test_persisted_stage_is_reused_until_snapshot_changes(spark, workspace, tmp_path):
    def write_snapshot(follower_count):
        messages = [standing("A", 0), *[approaching("A", 60)] * follower_count]
        rows = [make_report(i, at(i), message) for i, message in enumerate(messages)]
        return write_data_dir(tmp_path / "data", city_reports=rows)

    data_dir = write_snapshot(1)
    positions_df = StageChain(spark, data_dir, workspace).city()
    StageChain(spark, data_dir, workspace).save(
        stages.CITY_POSITIONS, positions_df.union(positions_df)
    )
    assert plans.bunching_pairs(spark, data_dir, workspace).count() == 4
    assert plans.top_hotspots(spark, data_dir, workspace).collect() == [("A", 4)]
    assert plans.top_hotspots(spark, write_snapshot(3), workspace).collect() == [
        ("A", 3)
    ]
