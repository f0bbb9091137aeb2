"""End-to-end pipeline from raw feeds and catalog files to named hotspots and their map data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.feeds import read_feed_streams
from bunchwatch.session import run_concurrently
from bunchwatch.sources.broker import KafkaConfig
from bunchwatch.sources.catalog import (
    explode_catalog_groups,
    read_catalog_files,
    unpack_downloads,
)
from bunchwatch.sources.messages import CITY, REGIONAL
from bunchwatch.sources.tables import DataDir, read_stop_downloads
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.landing import freeze, ingest_feeds
from bunchwatch.streaming.sinks import await_queries
from bunchwatch.transit import stages
from bunchwatch.transit.hotspots import hotspot_sort_order
from bunchwatch.transit.positions import (
    count_at_shared_stops,
    flatten_city,
    flatten_regional,
)
from bunchwatch.transit.stops import build_stop_name_lookup

OVERLAP_TABLE = "shared_stop_count"


def run_report(
    streams: Mapping[str, DataFrame], catalog_path: str, workspace: Workspace
) -> DataFrame:
    """Ingest both ``streams``, snapshot the ingested data and rebuild all stage tables from it.

    Returns the named hotspots with their pair counts and map point counts.
    Rerunning on the same workspace ingests only new records and overwrites all stage tables.
    """
    await_queries(*ingest_feeds(streams, workspace))
    stop_names = build_stop_name_lookup(
        explode_catalog_groups(read_catalog_files(workspace.spark, catalog_path))
    )
    city_snapshot = freeze(workspace, CITY)

    def compare_networks() -> None:
        regional_positions = flatten_regional(freeze(workspace, REGIONAL))
        regional_positions = workspace.save(
            stages.REGIONAL_POSITIONS, regional_positions
        )
        workspace.save(
            OVERLAP_TABLE,
            count_at_shared_stops(flatten_city(city_snapshot), regional_positions),
        )

    run_concurrently(
        workspace.spark,
        lambda: stages.rebuild_stages(workspace, city_snapshot, stop_names),
        compare_networks,
    )
    named_stops = workspace.load(stages.TOP_STOPS)
    point_counts = (
        workspace.load(stages.CITY_POSITIONS)
        .selectExpr("last_stop_id AS stop_id")
        .join(broadcast_if_small(named_stops.select("stop_id")), "stop_id", "semi")
        .groupBy("stop_id")
        .agg(F.count("*").alias("map_points"))
    )
    return named_stops.join(point_counts, "stop_id").orderBy(*hotspot_sort_order())


def bunching_report_end_to_end(
    spark: SparkSession,
    data_dir: DataDir,
    workspace: Workspace | None = None,
    broker: KafkaConfig | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Run the full pipeline from raw feeds and catalog files to named hotspots and map points.

    The feeds and the catalog are read from ``data_dir`` unless overridden by ``broker`` and
    ``catalog_path``, respectively.
    """
    workspace = workspace or Workspace(spark)
    catalog_path = catalog_path or unpack_downloads(
        read_stop_downloads(spark, data_dir), workspace.scratch_folder()
    )
    return run_report(
        read_feed_streams(spark, data_dir, broker), catalog_path, workspace
    )


BUNCHING_REPORT_END_TO_END_SQL = f"""
WITH {sql.CITY_LIVE}, {sql.pairs_cte("city_live")}, {sql.DOWNLOADS},
top_stops AS (
  SELECT stop_id, count(*) AS collision_count FROM pairs GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
SELECT stop_id, stop_name, collision_count,
  (SELECT count(*) FROM city_live WHERE last_stop = stop_id) AS map_points
FROM top_stops JOIN downloaded_ids USING (stop_id)"""
