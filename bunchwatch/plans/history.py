"""Jobs for incremental updates and approximate aggregations over historical data."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.inputs import load_all_observations, load_city_observations
from bunchwatch.session import materialize_as_table
from bunchwatch.sources.messages import CITY, decode_reports
from bunchwatch.sources.tables import DataDir, read_records, read_snapshot
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import estimates, history
from bunchwatch.transit.observations import FIELD_PATHS, records_to_observations

SKETCHES_TABLE = "stop_day_sketches"


def report_history_merge(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the city feed into the history table, keeping each observation's latest version.

    If the history table does not exist, it is initialised from the snapshot.
    """
    workspace = workspace or Workspace(spark)
    if not workspace.has(history.HISTORY_TABLE):
        workspace.drop(history.QUARANTINE_TABLE)
        history.merge_reports(
            workspace, read_snapshot(spark, data_dir, CITY), history.SNAPSHOT
        )
    incoming_reports = materialize_as_table(
        decode_reports(read_records(spark, data_dir, CITY))
    )
    output_fields = ["bus_number", "last_stop_id", "bus_state", "delay"]
    return history.merge_reports(workspace, incoming_reports, history.FEED).selectExpr(
        "bus_registr_num",
        "observed_at",
        "source",
        "record_id",
        *[f"{FIELD_PATHS[name]} AS {name}" for name in output_fields],
    )


def hotspot_counts_incremental(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update the stored pair counts per stop from the city feed.

    If the counts table does not exist, it is initialised from the snapshot.
    """
    workspace = workspace or Workspace(spark)
    if not workspace.has(history.COUNTS_TABLE):
        history.initialise_counts(workspace, load_city_observations(spark, data_dir))
    incoming_observations = records_to_observations(read_records(spark, data_dir, CITY))
    return history.sum_counts_by_stop(
        history.update_counts(workspace, incoming_observations)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute approximate delay quantiles per line and per network."""
    return estimates.compute_delay_quantiles(load_all_observations(spark, data_dir))


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate distinct vehicle and trip counts per stop and week from stored daily sketches."""
    workspace = workspace or Workspace(spark)
    sketches = estimates.build_daily_sketches(load_city_observations(spark, data_dir))
    return estimates.estimate_weekly_distinct(workspace.save(SKETCHES_TABLE, sketches))


def approx_heavy_hotspots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find heavy-hitter stops that account for at least 1% of all bunching pairs."""
    return estimates.find_heavy_hitter_stops(load_city_observations(spark, data_dir))


REPORT_HISTORY_MERGE_SQL = f"""WITH {sql.SNAPSHOT_AND_LIVE}
SELECT vehicle AS bus_registr_num, make_timestamp(observed) AS observed_at, source, record_id,
  line AS bus_number, last_stop AS last_stop_id, state AS bus_state, delay
FROM old_and_new WHERE vehicle IS NOT NULL AND observed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle, observed
  ORDER BY received DESC, source = 'feed' DESC, record_id DESC) = 1"""

HOTSPOT_COUNTS_INCREMENTAL_SQL = f"""WITH {sql.SNAPSHOT_AND_LIVE}, {sql.pairs_cte("old_and_new")}
SELECT stop_id,
  count(*) FILTER (source = 'snapshot' AND follower.source = 'snapshot') AS previous_count,
  count(*) FILTER (source <> follower.source) AS spanning_count,
  count(*) FILTER (source = 'feed' AND follower.source = 'feed') AS new_count,
  count(*) AS collision_count
FROM pairs GROUP BY 1"""
