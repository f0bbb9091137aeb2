"""Jobs that count bunching pairs per stop, rank the hotspots and look up their names."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.chain import CITY_AND_CATALOG_INPUTS, StageChain
from bunchwatch.plans.inputs import load_all_observations, load_city_observations
from bunchwatch.sources.tables import DataDir, read_stop_groups
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import hotspots, stages
from bunchwatch.transit.history import with_day_partition
from bunchwatch.transit.pairs import (
    count_pairs,
    count_vehicle_pairs,
    build_pair_timeline,
)
from bunchwatch.transit.stops import get_primary_groups

DAILY_TOP_TABLE = "daily_top_hotspots"
DAILY_TIMELINE_TABLE = "daily_timeline"


def pairs_per_stop(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count bunching pairs per stop across all lines and days."""
    return hotspots.count_pairs_by_stop(
        count_pairs(load_city_observations(spark, data_dir))
    )


def top_hotspots(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Save the top ten stops by pair count and expose their IDs in the ``hotspot_ids`` view."""
    chain = StageChain(spark, data_dir, workspace)
    top_stops = chain.save(stages.TOP_STOPS, chain.count_top_stops())
    chain.workspace.save_view(stages.HOTSPOT_IDS, stages.TOP_STOPS, "stop_id")
    return top_stops


def named_hotspots(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Save the top ten stops by pair count, joined to their names from the stop catalog."""
    chain = StageChain(spark, data_dir, workspace)
    top_stops = chain.top_stops()
    origin = chain.origin(CITY_AND_CATALOG_INPUTS)
    named_stops = stages.store_named_stops(
        chain.workspace, top_stops, chain.names(), origin=origin
    )
    return named_stops.orderBy(*hotspots.hotspot_sort_order())


def hotspots_by_stop_group(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum pair counts across all platforms in each stop group."""
    stop_groups = read_stop_groups(spark, data_dir)
    return hotspots.count_pairs_by_group(pairs_per_stop(spark, data_dir), stop_groups)


def hotspots_per_feed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top ten stops by pair count for each feed, including stops with no name."""
    pair_counts = count_pairs(load_all_observations(spark, data_dir), within=["feed"])
    return (
        hotspots.rank_top_stops_by(
            hotspots.count_pairs_by_stop(pair_counts, "feed"), "feed"
        )
        .join(get_primary_groups(read_stop_groups(spark, data_dir)), "stop_id", "left")
        .select("feed", "place", "stop_id", "stop_name", "collision_count")
    )


def hotspots_without_self_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank stops with and without self-pairs, where leader and follower are the same vehicle."""
    pair_counts = count_vehicle_pairs(load_city_observations(spark, data_dir))
    return hotspots.rank_with_and_without_self_pairs(pair_counts)


def hotspot_weekly_change(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the week-over-week change in each stop's pair count."""
    return hotspots.compute_weekly_change(
        count_pairs(load_city_observations(spark, data_dir))
    )


def daily_top_hotspots(
    spark: SparkSession,
    data_dir: DataDir,
    workspace: Workspace | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Publish the top ten hotspots per UTC day. If ``day`` is set, backfill only that day.

    The snapshot stores timestamps as strings, so scans cannot be pruned by day. Its timeline is
    saved once, partitioned by day, so that a backfill reads a single partition.
    """
    chain = StageChain(spark, data_dir, workspace)
    workspace = chain.workspace
    if not chain.is_current(DAILY_TIMELINE_TABLE):
        timeline = with_day_partition(
            build_pair_timeline(load_city_observations(spark, data_dir))
        )
        workspace.save_days(DAILY_TIMELINE_TABLE, timeline, origin=chain.origin())
    ranking = hotspots.rank_daily_top_stops(workspace.load(DAILY_TIMELINE_TABLE), day)
    return workspace.save_days(DAILY_TOP_TABLE, ranking, [day] if day else None)


PAIRS_PER_STOP_SQL = f"WITH {sql.PAIRS_PER_STOP} SELECT * FROM per_stop"

TOP_HOTSPOTS_SQL = f"WITH {sql.TOP_STOPS} SELECT * FROM top_stops"

NAMED_HOTSPOTS_SQL = f"WITH {sql.NAMED_TOP_STOPS} SELECT * FROM named"

HOTSPOTS_BY_STOP_GROUP_SQL = f"""WITH {sql.PAIRS}, {sql.CATALOG}
SELECT group_no, full_name AS stop_name, count(DISTINCT stop_id) AS platforms,
  count(*) AS collision_count
FROM pairs JOIN places USING (stop_id) JOIN stop_groups USING (group_no) GROUP BY 1, 2"""

HOTSPOTS_PER_FEED_SQL = f"""WITH {sql.SNAPSHOTS}, {sql.pairs_cte("snapshots")}, {sql.CATALOG},
ranked AS (
  SELECT feed, stop_id, count(*) AS collision_count,
    (row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, stop_id))::INT AS place
  FROM pairs GROUP BY 1, 2)
SELECT feed, place, stop_id, stop_name, collision_count
FROM ranked LEFT JOIN first_names USING (stop_id) WHERE place <= 10"""

HOTSPOTS_WITHOUT_SELF_PAIRS_SQL = f"""WITH {sql.PAIRS},
per_stop AS (
  SELECT stop_id, count(*) AS collision_count,
    count(*) FILTER (NOT two_vehicles) AS self_pairs,
    count(*) FILTER (two_vehicles IS NOT FALSE) AS other_pairs
  FROM pairs GROUP BY 1)
SELECT *, (row_number() OVER (ORDER BY collision_count DESC, stop_id))::INT AS rank_all,
  (row_number() OVER (ORDER BY other_pairs DESC, stop_id))::INT AS rank_other
FROM per_stop"""

HOTSPOT_WEEKLY_CHANGE_SQL = f"""WITH {sql.PAIRS},
weekly AS (
  SELECT stop_id, date_trunc('week', make_timestamp(observed))::DATE AS week_start, count(*) AS n
  FROM pairs GROUP BY 1, 2),
grid AS (
  SELECT stop_id, week_start, coalesce(n, 0) AS collision_count
  FROM (
    SELECT DISTINCT stop_id, unnest((SELECT list(DISTINCT week_start) FROM weekly)) AS week_start
    FROM weekly)
  LEFT JOIN weekly USING (stop_id, week_start))
SELECT this.*, this.collision_count - earlier.collision_count AS change
FROM grid AS this LEFT JOIN grid AS earlier
  ON earlier.stop_id = this.stop_id AND earlier.week_start = this.week_start - 7"""

DAILY_TOP_HOTSPOTS_SQL = f"""WITH {sql.PAIRS},
daily AS (
  SELECT make_timestamp(observed)::DATE AS day, stop_id, count(*) AS collision_count
  FROM pairs GROUP BY 1, 2)
SELECT day,
  (row_number() OVER (PARTITION BY day ORDER BY collision_count DESC, stop_id))::INT AS place,
  stop_id, collision_count
FROM daily QUALIFY place <= 10"""
