"""Streaming results are independent of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bunchwatch.plans import feeds, live, report
from bunchwatch.session import run_concurrently
from bunchwatch.sources.messages import CITY, FEEDS, RECORD_SCHEMA
from bunchwatch.sources.tables import read_records
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming import detection, fleet, landing
from bunchwatch.streaming.replay import replay_into_table, prepare_timely_slices
from bunchwatch.streaming.service import LIVE_TABLES, start_live_queries, live_rows
from bunchwatch.streaming.sinks import LateRowsError, append_to_table, await_queries
from bunchwatch.streaming.timely import timely_records
from bunchwatch.streaming.window_counts import start_window_counts
from bunchwatch.transit.hotspots import count_pairs_by_stop, rank_top_stops_by
from bunchwatch.transit.observations import (
    reports_to_observations,
    records_to_observations,
)
from tests.builders import (
    approaching,
    at,
    make_skewed_reports,
    make_df,
    make_record,
    reports,
    standing,
    write_data_dir,
)
from tests.compare import assert_matches_sql, to_sorted_rows

SQL_DEFINITIONS = {
    "live_pairs": live.STREAM_BUNCHING_PAIRS_SQL,
    "window_pair_counts": live.STREAM_HOTSPOT_WINDOWS_SQL,
    "headway_alerts": live.STREAM_HEADWAY_ALERTS_SQL,
    "deduplicated_reports": live.STREAM_REPORT_DEDUP_SQL,
    "line_delay_windows": live.STREAM_LINE_DELAY_WINDOWS_SQL,
    "vehicle_sessions": live.STREAM_VEHICLE_SESSIONS_SQL,
}


class FileBackedTopic:
    """A fake topic backed by a directory of Parquet files."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.spark, self.folder = spark, str(folder)
        self.stream = spark.readStream.schema(RECORD_SCHEMA).parquet(self.folder)

    def deliver(self, *rows: dict) -> None:
        make_df(self.spark, rows, RECORD_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)


@pytest.fixture
def inboxes(spark, tmp_path) -> dict[str, FileBackedTopic]:
    return {feed: FileBackedTopic(spark, tmp_path / feed) for feed in FEEDS}


@pytest.fixture
def streams(inboxes):
    return {feed: topic.stream for feed, topic in inboxes.items()}


@pytest.fixture(scope="module")
def resumed_tables(spark, awkward_dir, tmp_path_factory):
    """Return a future per live table, built by a five-slice replay restarted after a mid-batch failure."""
    location = str(tmp_path_factory.mktemp("resumed"))
    records_df = read_records(spark, awkward_dir, CITY)
    arrivals_df = records_df.select(F.unix_micros("received_at").alias("at"))
    fail_at_micros = arrivals_df.sort("at").offset(900).first().at
    assert (
        len(
            prepare_timely_slices(records_df, Workspace(spark, location), 350).streams()
        )
        == 5
    )

    def fail_and_resume(table):
        def replay(condition):
            slices = prepare_timely_slices(records_df, Workspace(spark, location), 350)
            if table != "window_pair_counts":
                transform = partial(live_rows, table)
                return replay_into_table(
                    slices, lambda df: transform(df.where(condition)), table
                )
            for stream in slices.streams():
                await_queries(
                    start_window_counts(stream.where(condition), slices.workspace)
                )
            return slices.workspace.load(table)

        with pytest.raises(StreamingQueryException, match="executor lost"):
            replay(
                f"if(unix_micros(received_at) >= {fail_at_micros}, raise_error('executor lost'), true)"
            )
        return replay("true")

    with ThreadPoolExecutor(len(LIVE_TABLES)) as pool:
        return {table: pool.submit(fail_and_resume, table) for table in LIVE_TABLES}


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_sliced_replay_matches_reference_sql_after_failure(
    resumed_tables, awkward_dir, table
):
    result_df = resumed_tables[table].result()
    if table == "window_pair_counts":
        result_df = rank_top_stops_by(
            count_pairs_by_stop(result_df, "window_start"), "window_start"
        )
    assert_matches_sql(result_df, SQL_DEFINITIONS[table], awkward_dir)


def test_salting_skewed_stops_preserves_pairs(spark, workspace, awkward_dir):
    records_df = read_records(spark, awkward_dir, CITY)
    skewed_stops_df = workspace.save(
        "crowded", detection.find_skewed_stops(timely_records(records_df), 2)
    )
    assert not skewed_stops_df.where("left_stripes > 1 AND right_stripes > 1").isEmpty()
    transform = partial(live_rows, "live_pairs", crowded=skewed_stops_df)
    pairs_df = replay_into_table(
        prepare_timely_slices(records_df, workspace, 1000), transform, "pairs", False
    )
    assert_matches_sql(pairs_df, live.STREAM_BUNCHING_PAIRS_SQL, awkward_dir)


def test_advancing_watermark_emits_results_and_evicts_state(
    workspace, inboxes, streams
):
    messages = [
        standing("A", 0, 1, delay=5),
        standing("A", 30, 2),
        approaching("A", 60, 3),
    ]
    inboxes[CITY].deliver(
        *[make_record(i, at(40), message) for i, message in enumerate(messages * 20)],
        make_record(100, at(10_000), standing("B", 10_000, 9, delay=0)),
        make_record(101, at(10_000), approaching("C", 10_000, 9)),
    )
    queries = start_live_queries(streams, workspace)
    await_queries(*queries)

    row_counts = {table: workspace.load(table).count() for table in LIVE_TABLES}
    assert row_counts == {
        "live_pairs": 40 * 20,
        "window_pair_counts": 1,
        "headway_alerts": 1,
        "deduplicated_reports": 3,
        "line_delay_windows": 3,
        "vehicle_sessions": 3,
    }
    state_row_counts = [
        state.numRowsTotal
        for query in queries
        for state in query.lastProgress.stateOperators
    ]
    assert max(state_row_counts) <= 3


def test_live_tables_and_counts_can_be_read_while_streams_run(
    spark, workspace, inboxes, streams
):
    queries = landing.ingest_feeds(streams, workspace, "1 second")
    queries.append(landing.start_feed_counts(streams, workspace, "1 second"))

    def process_batch(*rows):
        inboxes[CITY].deliver(*rows)
        for query in queries:
            query.processAllAvailable()
        spark.catalog.refreshTable("under_test.city_live")
        return spark.table("under_test.city_live").count()

    try:
        assert (
            process_batch(
                make_record(1, at(0), standing("A", 0)), make_record(2, at(1), None)
            )
            == 2
        )
        landing.freeze(workspace, CITY)
        assert process_batch(make_record(3, at(2), standing("A", -500))) == 3
        assert spark.table("under_test.city_snapshot").count() == 2
        counts_df = spark.table("under_test.feed_row_counts")
        assert sorted(counts_df.collect()) == [("city", 3, 1), ("regional", 0, 0)]
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def test_derived_tables_update_continuously_from_landing_table(
    workspace, inboxes, streams
):
    tables = ["live_pairs", "window_pair_counts"]
    queries = start_live_queries(streams, workspace, tables, every="1 second")
    try:
        messages = [standing("A", 0), approaching("A", 60)]
        inboxes[CITY].deliver(
            *[make_record(i, at(5), message) for i, message in enumerate(messages)]
        )
        for query in queries:
            query.processAllAvailable()
        assert [workspace.load(table).count() for table in tables] == [1, 1]
    finally:
        for query in queries:
            query.stop()


def test_live_table_ignores_uncommitted_files(spark, workspace, inboxes):
    inboxes[CITY].deliver(make_record(1, at(0), standing("A", 0)))
    await_queries(*landing.ingest_feeds({CITY: inboxes[CITY].stream}, workspace))
    committed_file = Path(
        workspace.load("city_live").inputFiles()[0].removeprefix("file://")
    )
    committed_file.with_name("part-unfinished.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert (
        workspace.load("city_live").count()
        == spark.table("under_test.city_live").count()
        == 1
    )


def test_late_report_merges_two_sessions(workspace, inboxes):
    for arrivals in [[(0, 0), (600, 600)], [(300, 900)], [(5000, 5000)]]:
        batch = [
            make_record(observed, at(received), standing("A", observed))
            for observed, received in arrivals
        ]
        inboxes[CITY].deliver(*batch)
        sessions_df = live_rows(
            "vehicle_sessions", timely_records(inboxes[CITY].stream)
        )
        await_queries(append_to_table(sessions_df, workspace, "sessions"))
    assert [row.reports for row in workspace.load("sessions").collect()] == [3]


def test_out_of_order_rows_are_accepted_or_raise_until_table_is_rebuilt(
    workspace, inboxes, streams
):
    def process_batch(*arrivals):
        rows = [
            make_record(observed, at(received), standing("A", observed))
            for observed, received in arrivals
        ]
        inboxes[CITY].deliver(*rows)
        await_queries(*start_live_queries(streams, workspace, ["deduplicated_reports"]))
        return [
            row[0] for row in to_sorted_rows(workspace.load("deduplicated_reports"))
        ]

    process_batch((700, 700))
    assert process_batch((0, 580), (5000, 5000)) == [0, 700]
    with pytest.raises(LateRowsError):
        process_batch((1000, 1000))
    workspace.drop("deduplicated_reports")
    assert process_batch() == [0, 700, 1000]


def test_window_counts_are_emitted_immediately_and_finalized_later(
    spark, workspace, inboxes, monkeypatch
):
    def process_record(record_id, received, message):
        inboxes[CITY].deliver(make_record(record_id, at(received), message))
        await_queries(
            start_window_counts(timely_records(inboxes[CITY].stream), workspace)
        )
        return to_sorted_rows(
            spark.table("under_test.window_pair_counts").select("pairs", "final")
        )

    assert process_record(1, 0, standing("A", 0)) == []
    assert process_record(2, 10, approaching("A", 60)) == [(1, False)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(workspace, "save_days", None)
        process_record(3, 20, approaching("A", 70))
    assert process_record(4, 10_000, standing("B", 10_000)) == [(2, True)]
    assert process_record(5, 10_001, standing("B", 10_001)) == [(2, True)]
    assert (
        workspace.load("window_pair_counts_timeline").where("stop_id = 'A'").isEmpty()
    )
    with pytest.raises(StreamingQueryException, match="beyond the slack"):
        process_record(6, 30, standing("A", 30))


def test_window_counts_scale_to_a_million_timestamps_per_window(
    spark, workspace, tmp_path
):
    size = 1_000_000
    make_skewed_reports(spark, size, 100).write.parquet(str(tmp_path / "crowd"))
    stream = spark.readStream.schema(make_skewed_reports(spark, 0, 0).schema).parquet(
        str(tmp_path / "crowd")
    )
    await_queries(start_window_counts(stream, workspace))
    assert workspace.load("window_pair_counts").select("pairs").collect() == [
        (size**2,)
    ]


def test_alerts_at_skewed_stop_find_preceding_bus_across_groups(spark):
    visits_df = make_skewed_reports(spark, 300_000, 0).withColumns(
        {
            "observed_at": F.expr(
                "timestamp_micros(greatest(record_id - 100000, 0) * 1000)"
            ),
            "bus_registr_num": F.expr("int(record_id div 7)"),
            "record_id": F.expr("record_id * 5000"),
        }
    )
    result_df = live_rows("headway_alerts", visits_df).selectExpr(
        "count(*)",
        "every(record_id % 35000 = 0 AND ahead_registr_num = bus_registr_num - 1)",
    )
    assert result_df.first() == (300_000 // 7, True)


def test_live_queries_salt_skewed_stops_detected_in_backlog(
    workspace, inboxes, streams
):
    messages = [standing("A", 0)] * 4100 + [approaching("A", 60)]
    inboxes[CITY].deliver(
        *[make_record(i, at(5), message) for i, message in enumerate(messages)]
    )
    await_queries(*start_live_queries(streams, workspace, ["live_pairs"]))
    assert workspace.load("live_pairs_layout").collect() == [("100", "A", 3, 1)]
    assert workspace.load("live_pairs").count() == 4100


def test_live_stream_after_replay_loses_no_rows(
    spark, workspace, inboxes, streams, tmp_path
):
    rows = [
        make_record(observed, at(observed), standing("A", observed))
        for observed in (0, 10, 5000)
    ]
    live.stream_report_dedup(
        spark, write_data_dir(tmp_path / "data", city_feed=rows), workspace
    )
    inboxes[CITY].deliver(*rows)
    await_queries(*start_live_queries(streams, workspace, ["deduplicated_reports"]))
    assert workspace.load("deduplicated_reports").count() == 2


def test_incremental_replay_matches_full_run(spark, workspace, awkward_dir, tmp_path):
    all_records = pq.read_table(f"{awkward_dir}/city_feed.parquet").to_pylist()
    all_records.sort(key=lambda row: (row["received_at"], row["record_id"]))
    partial_dir = write_data_dir(tmp_path / "begun", city_feed=all_records[:800])
    sql_by_job = {
        live.stream_bunching_pairs: live.STREAM_BUNCHING_PAIRS_SQL,
        live.stream_hotspot_windows: live.STREAM_HOTSPOT_WINDOWS_SQL,
        live.stream_vehicle_sessions: live.STREAM_VEHICLE_SESSIONS_SQL,
    }
    for data_dir in (partial_dir, awkward_dir):
        prepare_timely_slices(read_records(spark, data_dir, CITY), workspace)
        results = run_concurrently(
            spark, *[partial(job, spark, data_dir, workspace) for job in sql_by_job]
        )
    for result_df, reference_sql in zip(results, sql_by_job.values(), strict=True):
        assert_matches_sql(result_df, reference_sql, awkward_dir)


def test_vehicle_state_keeps_latest_observation_across_restarts(
    spark, workspace, inboxes
):
    snapshot_df = reports_to_observations(
        reports(spark, [standing("old", -100, 1), standing("parked", -100, 2)])
    )

    def process_batch(*rows):
        inboxes[CITY].deliver(*rows)
        reopened = Workspace(spark, workspace.location)
        await_queries(
            fleet.track_vehicles(
                snapshot_df, records_to_observations(inboxes[CITY].stream), reopened
            )
        )
        state_df = reopened.load(fleet.VEHICLE_STATE_TABLE)
        return dict(state_df.select("bus_registr_num", "last_stop_id").collect())

    assert process_batch(make_record(1, at(60), standing("new", 50))) == {
        1: "new",
        2: "parked",
    }
    late = standing("late", 40)
    future_dated = standing("wrong clock", 3600)
    assert process_batch(
        make_record(2, at(70), late), make_record(3, at(80), future_dated)
    ) == {1: "new", 2: "parked"}


def test_replay_rejects_resuming_from_different_recording(
    spark, workspace, awkward_dir
):
    records_df = read_records(spark, awkward_dir, CITY)
    prepare_timely_slices(records_df, workspace)
    modified_value = F.expr("binary(replace(string(value), 'at_stop', 'on_stop'))")
    with pytest.raises(ValueError, match="another recording"):
        prepare_timely_slices(records_df.withColumn("value", modified_value), workspace)


def test_snapshot_job_is_idempotent_after_ingestion(spark, workspace, awkward_dir):
    feeds.feed_ingest(spark, awkward_dir, workspace)
    feeds.feed_snapshot(spark, awkward_dir, workspace)
    rerun_df = feeds.feed_snapshot(
        spark, awkward_dir, Workspace(spark, workspace.location)
    )
    assert_matches_sql(rerun_df, feeds.FEED_SNAPSHOT_SQL, awkward_dir)


def test_end_to_end_report_can_rerun_on_partially_built_catalog(
    spark, workspace, awkward_dir
):
    report.bunching_report_end_to_end(spark, awkward_dir, workspace)
    workspace.drop("first_buses", "df_geo_table")
    workspace.save("collisions", spark.range(5))

    rerun_df = report.bunching_report_end_to_end(spark, awkward_dir, workspace)
    assert_matches_sql(rerun_df, report.BUNCHING_REPORT_END_TO_END_SQL, awkward_dir)
    for feed in FEEDS:
        snapshot_count = spark.table(f"under_test.{feed}_snapshot").count()
        assert snapshot_count == read_records(spark, awkward_dir, feed).count()
    point_count = sum(row.map_points for row in rerun_df.collect())
    assert spark.table("under_test.df_geo_table").count() == point_count
    assert to_sorted_rows(spark.table("under_test.hotspot_ids")) == to_sorted_rows(
        rerun_df.select("stop_id")
    )
