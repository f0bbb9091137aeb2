"""Tests for history tables under repeated, partial and interrupted updates."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from bunchwatch import plans
from bunchwatch.operators.ranking import first_per_group_by_range
from bunchwatch.plans.history import (
    HOTSPOT_COUNTS_INCREMENTAL_SQL,
    REPORT_HISTORY_MERGE_SQL,
)
from bunchwatch.plans.hotspots import DAILY_TOP_HOTSPOTS_SQL
from bunchwatch.plans.inputs import load_city_observations
from bunchwatch.sources.messages import CITY
from bunchwatch.sources.tables import read_records
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import history
from bunchwatch.transit.hotspots import rank_daily_top_stops
from bunchwatch.transit.observations import records_to_observations
from tests.builders import (
    approaching,
    at,
    make_record,
    reports,
    standing,
    write_data_dir,
)
from tests.compare import assert_matches_sql, assert_same_rows


class CrashingWorkspace(Workspace):
    """A workspace that simulates a crash after a given number of writes."""

    def __init__(self, workspace: Workspace, max_writes: int):
        super().__init__(workspace.spark, workspace.location, workspace.database)
        self.writes = max_writes

    def save_days(self, *args, **kwargs):
        if self.writes == 0:
            raise InterruptedError
        self.writes -= 1
        return super().save_days(*args, **kwargs)


def test_merge_rewrites_only_affected_partitions(spark, workspace):
    yesterday = standing("A", -86_400, delay=1)
    today = standing("A", 0, delay=2)
    null_vehicle = standing("A", 0, vehicle=None)
    snapshot_df = reports(spark, [yesterday, today, null_vehicle])
    before_df = history.merge_reports(workspace, snapshot_df, "snapshot")

    incoming_df = reports(spark, [standing("A", 0, delay=3), null_vehicle], first_id=10)
    for _ in range(2):
        after_df = history.merge_reports(workspace, incoming_df, "feed")
    delays_df = after_df.select("source", "properties.last_position.delay.actual")
    assert sorted(delays_df.collect()) == [("feed", 3), ("snapshot", 1)]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "day=2024-04-09" in unchanged_file
    quarantined_df = spark.table("under_test.reports_set_aside").select(
        "source", "record_id"
    )
    assert sorted(quarantined_df.collect()) == [("feed", 11), ("snapshot", 3)]


def test_merge_shuffles_and_sorts_once_per_write(spark, workspace, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet
    plan_nodes = []

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        plan_nodes.append(re.findall(r"\) (Exchange|Sort)\n", capsys.readouterr().out))
        original_write(writer, path)

    incoming_df = reports(spark, [standing("A", 0), standing("A", 0, vehicle=None)])
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    for source in ("snapshot", "feed"):
        history.merge_reports(workspace, incoming_df, source)
    assert plan_nodes == [["Exchange", "Sort"]] * 4


def test_skewed_key_is_partially_deduplicated_before_range_partitioning(spark, capsys):
    versions_df = spark.range(20_000).selectExpr("if(id < 100, id, NULL) AS key", "id")
    latest_df = first_per_group_by_range(versions_df, ["key"], [F.desc("id")])
    latest_df.explain()
    assert (
        "WindowGroupLimit" in capsys.readouterr().out.partition("rangepartitioning")[2]
    )
    assert sorted(row.id for row in latest_df.collect()) == [*range(100), 19_999]


def test_merge_recovers_from_interrupted_runs(spark, workspace, awkward_dir):
    for max_writes in (1, 3):
        with pytest.raises(InterruptedError):
            plans.report_history_merge(
                spark, awkward_dir, CrashingWorkspace(workspace, max_writes)
            )
    merged_df = plans.report_history_merge(spark, awkward_dir, workspace)
    assert_matches_sql(merged_df, REPORT_HISTORY_MERGE_SQL, awkward_dir)


def test_overlapping_and_interrupted_updates_match_full_recompute(
    spark, workspace, awkward_dir
):
    history.initialise_counts(workspace, load_city_observations(spark, awkward_dir))
    incoming_df = records_to_observations(read_records(spark, awkward_dir, CITY))
    since_april = F.col("received_at") >= dt.datetime(2024, 4, 1, tzinfo=dt.UTC)

    history.update_counts(
        workspace, incoming_df.where(~since_april | (F.col("record_id") < 3000))
    )
    with pytest.raises(InterruptedError):
        history.update_counts(
            CrashingWorkspace(workspace, 1), incoming_df.where(since_april)
        )
    counts_df = history.update_counts(workspace, incoming_df.where(since_april))
    assert_matches_sql(
        history.sum_counts_by_stop(counts_df),
        HOTSPOT_COUNTS_INCREMENTAL_SQL,
        awkward_dir,
    )


def test_dropping_counts_table_resets_incremental_state(spark, workspace, tmp_path):
    def run_incremental_count(follower_id):
        feed = [
            make_record(0, at(0), standing("A", 0)),
            make_record(follower_id, at(0), approaching("A", 0)),
        ]
        data_dir = write_data_dir(tmp_path / str(follower_id), city_feed=feed)
        return (
            plans.hotspot_counts_incremental(spark, data_dir, workspace)
            .first()
            .collision_count
        )

    assert run_incremental_count(1) == 1
    workspace.drop(history.COUNTS_TABLE)
    assert run_incremental_count(2) == 1


def test_backfill_reads_and_writes_only_the_target_partition(
    spark, workspace, awkward_dir, capsys
):
    full_df = plans.daily_top_hotspots(spark, awkward_dir, workspace)
    backfilled_df = plans.daily_top_hotspots(
        spark, awkward_dir, workspace, dt.date(2024, 4, 1)
    )
    assert_matches_sql(backfilled_df, DAILY_TOP_HOTSPOTS_SQL, awkward_dir)
    changed_files = set(full_df.inputFiles()) ^ set(backfilled_df.inputFiles())
    assert changed_files and all("day=2024-04-01" in file for file in changed_files)

    assert workspace.superseded("daily_timeline") == []
    rank_daily_top_stops(workspace.load("daily_timeline"), dt.date(2024, 4, 1)).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*day#\d+ = 2024-04-01", capsys.readouterr().out
    )


def test_stop_names_refresh_is_idempotent(spark, workspace, awkward_dir):
    first_df, second_df = (
        plans.stop_names_refresh(spark, awkward_dir, workspace) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert {row.change for row in second_df.collect()} == {
        "added",
        "renamed",
        "retired",
        "unchanged",
    }
    lookup_df = second_df.selectExpr("station_id", "stop_name", "change = 'retired'")
    assert_same_rows(spark.table("under_test.stop_name_lookup"), lookup_df)
    corrupt_files = {
        row.file_name
        for row in spark.table("under_test.broken_catalog_files").collect()
    }
    assert corrupt_files == {"cut.json", "trailing.json", "listed.json", "empty.json"}
