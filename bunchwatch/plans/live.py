"""Streaming jobs that replay the recorded city feed from start to end.

Each job writes to a table and resumes when rerun with the same workspace, even if new records were
appended in the meantime. To consume from the broker, see :mod:`bunchwatch.streaming.service`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.inputs import load_city_observations, load_city_top_stops
from bunchwatch.sources.messages import CITY
from bunchwatch.sources.tables import (
    DataDir,
    read_records,
    read_stop_groups,
    stream_records,
)
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming import alerts, fleet
from bunchwatch.streaming.replay import (
    ReplaySlices,
    replay_into_table,
    replay_table_name,
    prepare_timely_slices,
)
from bunchwatch.streaming.service import PAIRS_TABLE, live_rows, get_salting_plan
from bunchwatch.streaming.sinks import append_to_table, await_queries
from bunchwatch.streaming.window_counts import WINDOW_COUNTS_TABLE, start_window_counts
from bunchwatch.transit.hotspots import count_pairs_by_stop, rank_top_stops_by
from bunchwatch.transit.observations import records_to_observations
from bunchwatch.transit.stops import get_primary_groups


def stream_bunching_pairs(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Detect bunching pairs incrementally as reports arrive."""
    slices = _slices(spark, data_dir, workspace)
    salting_plan = get_salting_plan(
        slices.workspace, replay_table_name(PAIRS_TABLE), slices.first()
    )
    job = partial(live_rows, PAIRS_TABLE, crowded=salting_plan)
    return replay_into_table(slices, job, PAIRS_TABLE, holds_back=False)


def stream_hotspot_windows(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Count streamed pairs in 15-minute windows and rank the top ten stops in each window."""
    slices = _slices(spark, data_dir, workspace)
    table_name = replay_table_name(WINDOW_COUNTS_TABLE)
    for stream in slices.streams():
        await_queries(start_window_counts(stream, slices.workspace, table_name))
    counts = slices.workspace.load(table_name)
    return rank_top_stops_by(
        count_pairs_by_stop(counts, "window_start"), "window_start"
    )


def stream_headway_alerts(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Emit an alert when two buses on the same line are seen at a stop within three minutes."""
    return _replay(spark, data_dir, workspace, "headway_alerts")


def stream_report_dedup(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate resent messages so they do not inflate pair counts."""
    return _replay(spark, data_dir, workspace, "deduplicated_reports")


def stream_line_delay_windows(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the mean, minimum and maximum delay per line over sliding windows."""
    return _replay(spark, data_dir, workspace, "line_delay_windows")


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Sessionize each vehicle's reports to identify gaps in detection coverage."""
    return _replay(spark, data_dir, workspace, "vehicle_sessions")


def stream_vehicle_state_upsert(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert each vehicle's latest position for the live map, seeding state from the snapshot."""
    workspace = workspace or Workspace(spark)
    live_observations = records_to_observations(stream_records(spark, data_dir, CITY))
    await_queries(
        fleet.track_vehicles(
            load_city_observations(spark, data_dir), live_observations, workspace
        )
    )
    return workspace.load(fleet.VEHICLE_STATE_TABLE).drop("received_at")


def stream_hotspot_watch(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Flag live reports whose next stop is one of the latest snapshot's top ten hotspots."""
    workspace = workspace or Workspace(spark)
    stop_names = get_primary_groups(read_stop_groups(spark, data_dir))
    watched_stops = load_city_top_stops(spark, data_dir).join(
        stop_names, "stop_id", "left"
    )
    live_observations = records_to_observations(stream_records(spark, data_dir, CITY))
    flagged = alerts.filter_by_watched_stops(
        live_observations, workspace.save("watched_stops", watched_stops)
    )
    await_queries(append_to_table(flagged, workspace, "hotspot_watch"))
    return workspace.load("hotspot_watch")


def _slices(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None
) -> ReplaySlices:
    return prepare_timely_slices(
        read_records(spark, data_dir, CITY), workspace or Workspace(spark)
    )


def _replay(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None, table_name: str
) -> DataFrame:
    return replay_into_table(
        _slices(spark, data_dir, workspace), partial(live_rows, table_name), table_name
    )


STREAM_BUNCHING_PAIRS_SQL = f"""WITH {sql.TIMELY}, {sql.pairs_cte("timely")}
SELECT record_id AS leader_record_id, follower.record_id AS follower_record_id, line AS bus_number,
  stop_id, make_timestamp(observed) AS expected_departure1, gap // 1000000 AS diff_seconds
FROM pairs WHERE abs(follower.expected - follower.observed) <= 3600000000"""

STREAM_HOTSPOT_WINDOWS_SQL = f"""WITH counts AS (
  SELECT time_bucket(INTERVAL 15 MINUTES, expected_departure1) AS window_start, stop_id,
    count(*) AS collision_count
  FROM ({STREAM_BUNCHING_PAIRS_SQL}) GROUP BY 1, 2)
SELECT window_start, (row_number() OVER (
    PARTITION BY window_start ORDER BY collision_count DESC, stop_id))::INT AS place,
  stop_id, collision_count
FROM counts QUALIFY place <= 10"""

STREAM_HEADWAY_ALERTS_SQL = f"""WITH {sql.TIMELY}
SELECT record_id, line AS bus_number, last_stop AS stop_id, make_timestamp(observed) AS observed_at,
  vehicle AS bus_registr_num, lag(vehicle) OVER calls AS ahead_registr_num,
  (observed - lag(observed) OVER calls) // 1000000 AS gap_seconds
FROM timely
WHERE state = 'at_stop' AND line IS NOT NULL AND last_stop IS NOT NULL AND vehicle IS NOT NULL
WINDOW calls AS (PARTITION BY line, last_stop ORDER BY observed, record_id)
QUALIFY ahead_registr_num <> bus_registr_num AND gap_seconds <= 180"""

STREAM_REPORT_DEDUP_SQL = f"""WITH {sql.TIMELY}
SELECT record_id, vehicle AS bus_registr_num, make_timestamp(observed) AS observed_at,
  line AS bus_number, delay
FROM timely
QUALIFY vehicle IS NULL
  OR row_number() OVER (PARTITION BY vehicle, observed ORDER BY received, record_id) = 1"""

STREAM_LINE_DELAY_WINDOWS_SQL = f"""WITH {sql.TIMELY}
SELECT line AS bus_number,
  time_bucket(INTERVAL 5 MINUTES, make_timestamp(observed)) - to_minutes(back) AS window_start,
  count(*) AS reports, avg(delay) AS mean_delay_s, min(delay) AS min_delay, max(delay) AS max_delay
FROM (SELECT line, observed, delay, unnest([0, 5, 10]) AS back FROM timely)
WHERE line IS NOT NULL AND delay IS NOT NULL GROUP BY 1, 2"""

STREAM_VEHICLE_SESSIONS_SQL = f"""WITH {sql.TIMELY},
steps AS (
  SELECT vehicle, observed, state,
    observed - lag(observed) OVER (PARTITION BY vehicle ORDER BY observed) AS step
  FROM timely WHERE vehicle IS NOT NULL),
numbered AS (
  SELECT *,
    count(*) FILTER (step > 300000000) OVER (PARTITION BY vehicle ORDER BY observed) AS spell
  FROM steps)
SELECT vehicle AS bus_registr_num, make_timestamp(min(observed)) AS started_at,
  make_timestamp(max(observed)) AS ended_at, count(*) AS reports,
  count(*) FILTER (state = 'at_stop') AS at_stop_reports
FROM numbered GROUP BY vehicle, spell"""

STREAM_VEHICLE_STATE_UPSERT_SQL = f"""WITH {sql.SNAPSHOT_AND_LIVE}
SELECT vehicle AS bus_registr_num, source, record_id, make_timestamp(observed) AS observed_at,
  line AS bus_number, state AS bus_state, last_stop AS last_stop_id, delay, x, y
FROM old_and_new WHERE vehicle IS NOT NULL AND observed <= received
QUALIFY row_number() OVER (PARTITION BY vehicle
  ORDER BY observed DESC, received DESC, source = 'feed' DESC, record_id DESC) = 1"""

STREAM_HOTSPOT_WATCH_SQL = f"""WITH {sql.TOP_STOPS}, {sql.CATALOG}, {sql.CITY_LIVE}
SELECT record_id, stop_id, stop_name, line AS bus_number, make_timestamp(expected) AS expected_at
FROM top_stops LEFT JOIN first_names USING (stop_id) JOIN city_live ON next_stop = stop_id"""
