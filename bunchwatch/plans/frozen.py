"""Bunching detection and headway analysis on a snapshot of the live tables."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.operators.ranking import top_n_rows
from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.feeds import DEFAULT_SNAPSHOT_CUTOFF, read_feed_streams
from bunchwatch.plans.headways import stop_headways, stop_visits
from bunchwatch.plans.hotspots import top_hotspots
from bunchwatch.plans.stages import (
    bunching_pairs,
    city_positions,
    following_buses,
    leading_buses,
    regional_positions,
)
from bunchwatch.session import run_concurrently
from bunchwatch.sources.broker import KafkaConfig
from bunchwatch.sources.tables import DataDir
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.landing import snapshot_feeds, ingest_feeds, overlay_snapshots
from bunchwatch.streaming.sinks import await_queries
from bunchwatch.transit import stages
from bunchwatch.transit.hotspots import TOP_STOPS, hotspot_sort_order

# Each job reads the stored output of earlier jobs in its chain. The chains are independent.
STAGE_CHAINS = (
    (city_positions, leading_buses, following_buses, bunching_pairs, top_hotspots),
    (stop_visits, stop_headways),
    (regional_positions,),
)


def live_snapshot_analysis(
    spark: SparkSession,
    data_dir: DataDir,
    workspace: Workspace | None = None,
    broker: KafkaConfig | None = None,
    moment: dt.datetime | None = None,
) -> DataFrame:
    """Ingest and snapshot the feeds, then compare the top hotspots with their observed headways.

    The snapshot contains records received before ``moment``; later records are only in the live
    tables. By default it covers everything received from ``broker``, or the recording up to
    ``DEFAULT_SNAPSHOT_CUTOFF``. A rerun ingests only new records and overwrites every stage.
    """
    workspace = workspace or Workspace(spark)
    await_queries(*ingest_feeds(read_feed_streams(spark, data_dir, broker), workspace))
    snapshot_feeds(workspace, moment or (None if broker else DEFAULT_SNAPSHOT_CUTOFF))
    snapshot_data_dir = overlay_snapshots(data_dir, workspace)

    def run_chain(chain: tuple) -> None:
        for job in chain:
            job(spark, snapshot_data_dir, workspace)

    run_concurrently(spark, *[partial(run_chain, chain) for chain in STAGE_CHAINS])
    return top_stops_with_visits(workspace)


def top_stops_with_visits(workspace: Workspace) -> DataFrame:
    """Return the stored top stops in rank order, with ``visits`` and ``bunched_visits`` counts."""
    top_stops = workspace.load(stages.TOP_STOPS)
    visit_counts = (
        workspace.load(stages.HEADWAYS)
        .join(broadcast_if_small(top_stops.select("stop_id")), "stop_id", "semi")
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("visits"), F.count_if("bunched").alias("bunched_visits")
        )
    )
    stops_with_counts = top_stops.join(visit_counts, "stop_id", "left").fillna(
        0, ["visits", "bunched_visits"]
    )
    return top_n_rows(stops_with_counts, hotspot_sort_order(), TOP_STOPS, "place")


LIVE_SNAPSHOT_ANALYSIS_SQL = f"""WITH {sql.CITY_LIVE},
frozen AS (FROM city_live WHERE received < epoch_us(TIMESTAMPTZ '{DEFAULT_SNAPSHOT_CUTOFF}')),
{sql.pairs_cte("frozen")}, {sql.visits_ctes("frozen")},
top_stops AS (
  SELECT stop_id, count(*) AS collision_count FROM pairs GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
SELECT row_number() OVER (ORDER BY collision_count DESC, stop_id)::INT AS place, stop_id,
  collision_count, count(arrived) AS visits, count(*) FILTER (bunched) AS bunched_visits
FROM top_stops LEFT JOIN headways USING (stop_id) GROUP BY stop_id, collision_count"""
