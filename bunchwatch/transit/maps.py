"""Data for the dashboard's map: points, markers, GeoJSON features and heatmap cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.geo import has_gps_fix
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.operators.quantiles import exact_quantiles, histogram, median
from bunchwatch.operators.ranking import top_n_rows, top_per_group
from bunchwatch.session import materialize
from bunchwatch.transit.observations import is_at_stop
from bunchwatch.transit.pairs import MAX_GAP_S, count_pairs

MAP_POINTS = 300
POINTS_PER_STOP = 30
CELLS_PER_DEGREE = (64, 256, 1024)

# About one metre.
_MEDIAN_BIN_DEGREES = 1e-5


def join_stop_points(
    stops: DataFrame, positions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the point of each report whose last stop is in ``stops``, once per matching row.

    ``positions`` must have ``last_stop_id``, ``x``, ``y`` and the ``keep`` columns. Moving buses
    are included.
    """
    stop_ids = broadcast_if_small(materialize(stops.select("stop_id")))
    points = positions.selectExpr("last_stop_id AS stop_id", "x", "y", *keep)
    return points.join(stop_ids, "stop_id")


def slice_points(points: DataFrame, n: int = MAP_POINTS, offset: int = 1) -> DataFrame:
    """Return the ``n`` earliest points after skipping ``offset``, numbered by ``position``."""
    columns = ["observed_at", "x", "y"]
    order = [F.asc_nulls_last(name) for name in columns]
    return top_n_rows(points.select(*columns), order, n, "position", offset)


def sample_points(
    hotspots: DataFrame,
    observations: DataFrame,
    points_per_stop: int = POINTS_PER_STOP,
    seed: int = 0,
) -> DataFrame:
    """Sample records with coordinates for each stop in ``hotspots``, uniformly without replacement.

    Records are ordered by a hash of their id, so the sample is deterministic across runs and
    task retries.
    """
    candidates = (
        join_stop_points(hotspots, observations, ["record_id"])
        .where(all_not_null("x", "y"))
        .distinct()
    )
    hash_order = [F.xxhash64("record_id", F.lit(seed)), "record_id"]
    sampled = top_per_group(
        candidates, ["stop_id"], hash_order, points_per_stop, "draw"
    )
    return sampled.select("stop_id", "draw", "record_id", "x", "y")


def build_stop_markers(stops: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the exact median ``x`` and ``y`` of each stop's at-stop reports to ``stops``."""
    stops = materialize(stops)
    at_stop_points = join_stop_points(
        stops.select("stop_id").distinct(), observations.where(is_at_stop())
    )
    keys = ["stop_id", "axis"]
    coord_histogram = histogram(
        at_stop_points.unpivot("stop_id", ["x", "y"], "axis", "degrees"),
        keys,
        "degrees",
    )
    medians = (
        exact_quantiles(coord_histogram, keys, _MEDIAN_BIN_DEGREES, {"median": median})
        .groupBy("stop_id")
        .agg(
            *[
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
                for axis in "xy"
            ]
        )
    )
    return stops.join(medians, "stop_id", "left")


def build_marker_features(markers: DataFrame) -> DataFrame:
    """Serialize each marker from :func:`build_stop_markers` as a GeoJSON ``feature`` string.

    The geometry is a Point, or null if the stop has no coordinates.
    """
    properties = F.struct("stop_id", "stop_name", "collision_count")
    point = F.when(all_not_null("x", "y"), F.array("x", "y"))
    return markers.select(
        _to_geojson_feature("Point", point, properties).alias("feature")
    )


def build_route_features(vertices: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Serialize each segment of numbered ``vertices`` as a GeoJSON ``feature`` string.

    The geometry is a LineString, a Point for a single vertex, or null for no vertices. The number
    of vertices collected per segment is bounded by its length, not by its report count.
    """
    vertex = F.when(
        all_not_null("vertex"), F.struct("vertex", F.array("x", "y").alias("point"))
    )
    path = F.col("path")
    properties = F.struct(*segment_keys)
    feature = F.when(
        F.size(path) > 1, _to_geojson_feature("LineString", path, properties)
    ).otherwise(_to_geojson_feature("Point", F.get(path, 0), properties))
    return (
        vertices.groupBy(*segment_keys)
        .agg(F.sort_array(F.collect_list(vertex))["point"].alias("path"))
        .select(feature.alias("feature"))
    )


def _to_geojson_feature(
    geometry_type: str, coordinates: Column, properties: Column
) -> Column:
    geometry = F.struct(
        F.lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.when(coordinates.isNotNull(), geometry).alias("geometry"),
        properties.alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def build_heatmap_cells(
    observations: DataFrame,
    resolutions: Sequence[int] = CELLS_PER_DEGREE,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Count pairs and their distinct lines by the leader's grid cell at each resolution."""
    cell_keys = ["cells_per_degree", "cell_x", "cell_y"]
    return (
        count_pairs(observations, max_gap_s, keep=["x", "y"])
        .where((F.col("pairs") > 0) & has_gps_fix(F.col("x"), F.col("y")))
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .withColumns(
            {
                f"cell_{axis}": F.expr(f"floor({axis} * cells_per_degree)")
                for axis in "xy"
            }
        )
        .groupBy(*cell_keys, "bus_number")
        .agg(F.sum("pairs").alias("pairs"))
        .groupBy(*cell_keys)
        .agg(F.sum("pairs").alias("collision_count"), F.count("*").alias("lines"))
    )
