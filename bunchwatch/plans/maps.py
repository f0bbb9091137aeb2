"""Jobs that produce data for the dashboard map."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.models.route_shapes import SEGMENT_COLUMNS, infer_shapes
from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.chain import StageChain
from bunchwatch.plans.inputs import (
    load_all_observations,
    load_city_named_stops,
    load_city_observations,
    load_city_top_stops,
)
from bunchwatch.session import run_concurrently
from bunchwatch.sources.tables import DataDir
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import maps, stages


def hotspot_positions(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Save the coordinates of each city report whose last stop is a named top-ten hotspot."""
    chain = StageChain(spark, data_dir, workspace)
    points = stages.map_points(chain.named_stops(), chain.city())
    return chain.workspace.save(stages.MAP_POINTS, points)


def hotspot_markers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build one marker per named hotspot at the median position of its at-stop reports."""
    return maps.build_stop_markers(
        load_city_named_stops(spark, data_dir), load_city_observations(spark, data_dir)
    )


def map_point_slice(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Skip the earliest hotspot point and return the next 300 for the map."""
    named_stops = load_city_named_stops(spark, data_dir)
    observations = load_city_observations(spark, data_dir)
    return maps.slice_points(
        maps.join_stop_points(named_stops, observations, keep=["observed_at"])
    )


def map_point_sample(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return a reproducible random sample of 30 points for each of the top ten hotspots."""
    return maps.sample_points(
        load_city_top_stops(spark, data_dir), load_city_observations(spark, data_dir)
    )


def bunching_heatmap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count bunching pairs per grid cell at three zoom levels."""
    return maps.build_heatmap_cells(load_city_observations(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Infer both networks' route shapes from vehicle positions for the map's background layer."""
    return infer_shapes(load_all_observations(spark, data_dir))


def hotspot_map_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Export the map as GeoJSON features, with a hotspot layer on top of a layer of all routes."""
    markers, routes = run_concurrently(
        spark,
        lambda: maps.build_marker_features(hotspot_markers(spark, data_dir)),
        lambda: maps.build_route_features(
            route_shape_inference(spark, data_dir), SEGMENT_COLUMNS
        ),
    )
    return markers.selectExpr("'hotspots' AS layer", "feature").union(
        routes.selectExpr("'routes' AS layer", "feature")
    )


HOTSPOT_POSITIONS_SQL = f"""WITH {sql.NAMED_TOP_STOPS}
SELECT stop_id, x, y FROM named JOIN city ON last_stop = stop_id"""

HOTSPOT_MARKERS_SQL = f"""WITH {sql.NAMED_TOP_STOPS}
SELECT * FROM named LEFT JOIN (
  SELECT last_stop AS stop_id, median(x) AS x, median(y) AS y
  FROM city WHERE state = 'at_stop' GROUP BY 1) USING (stop_id)"""

MAP_POINT_SLICE_SQL = f"""WITH {sql.NAMED_TOP_STOPS}
SELECT (row_number() OVER (ORDER BY observed NULLS LAST, x NULLS LAST, y NULLS LAST) - 1)::INT
    AS position,
  make_timestamp(observed) AS observed_at, x, y
FROM named JOIN city ON last_stop = stop_id QUALIFY position BETWEEN 1 AND 300"""

BUNCHING_HEATMAP_SQL = f"""WITH {sql.PAIRS}
SELECT cells_per_degree, floor(x * cells_per_degree)::BIGINT AS cell_x,
  floor(y * cells_per_degree)::BIGINT AS cell_y, count(*) AS collision_count,
  count(DISTINCT line) AS lines
FROM (SELECT line, x, y, unnest([64, 256, 1024]) AS cells_per_degree FROM pairs)
WHERE abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0) GROUP BY 1, 2, 3"""
