"""Jobs for the individual detection stages, from flattened positions to bunching pairs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.operators.ranking import top_n_rows
from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.chain import REGIONAL_INPUTS, StageChain
from bunchwatch.session import materialize, run_concurrently
from bunchwatch.sources.messages import CITY, REGIONAL
from bunchwatch.sources.tables import DataDir, read_snapshot, union_feeds
from bunchwatch.sources.workspace import Workspace, register_views
from bunchwatch.transit import pairs, positions, stages
from bunchwatch.transit.observations import reports_to_observations


def city_positions(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Flatten the city snapshot and save it as the positions table for detection and the map."""
    chain = StageChain(spark, data_dir, workspace)
    return positions.with_points(
        chain.save(stages.CITY_POSITIONS, _read_city_positions(spark, data_dir))
    )


def regional_positions(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Flatten the regional snapshot and save each position with its last stop."""
    chain = StageChain(spark, data_dir, workspace)
    saved_df = chain.save(
        stages.REGIONAL_POSITIONS,
        _read_regional_positions(spark, data_dir),
        REGIONAL_INPUTS,
    )
    return positions.with_points(saved_df)


def scheduled_dwell(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return regional reports whose scheduled arrival and departure at the last stop differ."""
    return positions.filter_scheduled_dwell(_read_regional_positions(spark, data_dir))


def shared_stop_count(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the stop overlap between the two networks without joining their reports."""
    return positions.count_at_shared_stops(
        _read_city_positions(spark, data_dir), _read_regional_positions(spark, data_dir)
    )


def shared_stop_join(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Join city and regional positions on their last stop and save the result."""
    chain = StageChain(spark, data_dir, workspace)
    joined_df = positions.join_at_shared_stops(chain.city(), chain.regional())
    return positions.with_points(
        chain.workspace.save(stages.SHARED_POSITIONS, joined_df)
    )


def leading_buses(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Save the leader side of the pair join: reports from buses that are at a stop."""
    chain = StageChain(spark, data_dir, workspace)
    return chain.save(stages.LEADERS, pairs.select_leaders(chain.city()))


def following_buses(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Save the follower side of the pair join: all reports, with expected next-stop departures."""
    chain = StageChain(spark, data_dir, workspace)
    return chain.save(stages.FOLLOWERS, pairs.select_followers(chain.city()))


def bunching_pairs(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Save all pairs of a bus at a stop and a same-line bus expected there within three minutes."""
    chain = StageChain(spark, data_dir, workspace)
    city_df = chain.city()
    common_cols = ["bus_number", "bus_registr_num"]
    leaders_df = pairs.select_leaders(city_df).select(
        *common_cols, "last_stop_id", "expected_departure1"
    )
    followers_df = pairs.select_followers(city_df).select(
        *common_cols, "next_stop_id", "expected_departure2"
    )
    join_inputs = run_concurrently(
        spark,
        lambda: chain.stored_or(stages.LEADERS, lambda: materialize(leaders_df)),
        lambda: chain.stored_or(stages.FOLLOWERS, lambda: materialize(followers_df)),
    )
    return chain.save(stages.PAIRS, pairs.join_pairs(*join_inputs))


def stage_preview(
    spark: SparkSession, data_dir: DataDir, num_rows: int = 5
) -> DataFrame:
    """Register each snapshot as the view ``<feed>_snapshot`` and return its first received rows."""
    preview_cols = [
        "record_id",
        "bus_number",
        "bus_registr_num",
        "last_stop_id",
        "bus_state",
    ]

    def preview_feed(feed: str) -> DataFrame:
        view_name = f"{feed}_snapshot"
        register_views(**{view_name: read_snapshot(spark, data_dir, feed)})
        observations_df = reports_to_observations(spark.table(view_name)).select(
            "received_at", *preview_cols
        )
        return top_n_rows(
            observations_df, ["received_at", "record_id"], num_rows, "position"
        ).drop("received_at")

    return union_feeds(preview_feed)


def stage_rebuild(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Force a rebuild of every detection stage table and return the row count per stage."""
    chain = StageChain(spark, data_dir, workspace)
    workspace, reports_df = chain.workspace, read_snapshot(spark, data_dir, CITY)
    stages.rebuild_stages(workspace, reports_df, chain.names(), origin=chain.origin())
    row_count_dfs = [
        workspace.load(stage).select(
            F.lit(stage).alias("stage"), F.count("*").alias("n_rows")
        )
        for stage in stages.DETECTION_STAGES
    ]
    return reduce(DataFrame.unionByName, row_count_dfs)


def _read_city_positions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return positions.flatten_city(read_snapshot(spark, data_dir, CITY))


def _read_regional_positions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return positions.flatten_regional(read_snapshot(spark, data_dir, REGIONAL))


CITY_POSITIONS_SQL = f"""WITH {sql.CITY}
SELECT route AS bus_id, line AS bus_number, vehicle AS bus_registr_num, vehicle_type AS bus,
  last_stop AS last_stop_id, next_stop AS next_stop_id, trip_id, state AS bus_state, delay,
  observed_text AS observed_at,
  last_arrival_text AS schedule_last_stop_arrival,
  last_departure_text AS schedule_last_stop_departure,
  next_arrival_text AS schedule_next_stop_arrival,
  next_departure_text AS schedule_next_stop_departure,
  x AS bus_x, y AS bus_y
FROM city"""

REGIONAL_POSITIONS_SQL = f"""WITH {sql.REGIONAL}
SELECT route AS regbus_id, line AS regbus_number, vehicle AS regbus_registr_num,
  vehicle_type AS regbus, last_stop AS regbus_stop_id, last_arrival_text AS regbus_arrival_time,
  last_departure_text AS regbus_departure_time, delay AS regbus_delay, x AS regbus_x, y AS regbus_y
FROM regional"""

SCHEDULED_DWELL_SQL = f"""
SELECT regbus_number, regbus_stop_id, regbus_arrival_time, regbus_departure_time, regbus_delay
FROM ({REGIONAL_POSITIONS_SQL}) WHERE regbus_arrival_time <> regbus_departure_time"""

SHARED_STOP_JOIN_SQL = f"""
SELECT * FROM ({CITY_POSITIONS_SQL}) JOIN ({REGIONAL_POSITIONS_SQL})
  ON last_stop_id = regbus_stop_id"""

SHARED_STOP_COUNT_SQL = f"""
SELECT count(*) AS n, count(DISTINCT last_stop_id) AS shared_stops FROM ({SHARED_STOP_JOIN_SQL})"""

LEADING_BUSES_SQL = f"""WITH {sql.CITY}
SELECT line AS bus_number, vehicle AS bus_registr_num, trip_id, last_stop AS last_stop_id, delay,
  make_timestamp(observed) AS expected_departure1, state AS bus_state
FROM city WHERE state = 'at_stop'"""

FOLLOWING_BUSES_SQL = f"""WITH {sql.CITY}
SELECT line AS bus_number, vehicle AS bus_registr_num, trip_id, next_stop AS next_stop_id, delay,
  state AS bus_state, make_timestamp(observed) AS observed_at,
  make_timestamp(next_departure) AS schedule_next_stop_departure,
  make_timestamp(expected) AS expected_departure2
FROM city"""

BUNCHING_PAIRS_SQL = f"""WITH {sql.PAIRS}
SELECT line AS bus_number, vehicle AS bus_registr_num1, follower.vehicle AS bus_registr_num2,
  stop_id, make_timestamp(observed) AS expected_departure1,
  make_timestamp(follower.expected) AS expected_departure2, gap // 1000000 AS diff_seconds
FROM pairs"""

STAGE_PREVIEW_SQL = f"""WITH {sql.SNAPSHOTS}
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY received, record_id))::INT AS position,
  record_id, line AS bus_number, vehicle AS bus_registr_num, last_stop AS last_stop_id,
  state AS bus_state
FROM snapshots QUALIFY position <= 5"""

STAGE_REBUILD_SQL = f"""WITH {sql.NAMED_TOP_STOPS}
SELECT 'buses_city' AS stage, count(*) AS n_rows FROM city
UNION ALL SELECT 'first_buses', count(*) FROM city WHERE state = 'at_stop'
UNION ALL SELECT 'following_buses', count(*) FROM city
UNION ALL SELECT 'collisions', count(*) FROM pairs
UNION ALL SELECT 'stops_names_table', count(*) FROM first_ids
UNION ALL SELECT 'top_collision_places', count(*) FROM named
UNION ALL SELECT 'df_geo_table', count(*) FROM named JOIN city ON last_stop = stop_id"""
