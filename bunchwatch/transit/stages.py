"""The detection pipeline, with each stage saved as a table that analysts can query by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.session import run_concurrently
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit.hotspots import join_stop_names, count_pairs_by_stop, top_stops
from bunchwatch.transit.maps import join_stop_points
from bunchwatch.transit.pairs import select_followers, select_leaders, join_pairs
from bunchwatch.transit.positions import flatten_city, with_points

# The names of the stage tables.
CITY_POSITIONS = "buses_city"
REGIONAL_POSITIONS = "buses_reg"
SHARED_POSITIONS = "buses"
LEADERS = "first_buses"
FOLLOWERS = "following_buses"
PAIRS = "collisions"
STOP_NAMES = "stops_names_table"
TOP_STOPS = "top_collision_places"
MAP_POINTS = "df_geo_table"
HOTSPOT_IDS = "hotspot_ids"
VISITS = "stop_visits"
HEADWAYS = "stop_headways"

DETECTION_STAGES = (
    CITY_POSITIONS,
    LEADERS,
    FOLLOWERS,
    PAIRS,
    STOP_NAMES,
    TOP_STOPS,
    MAP_POINTS,
)


def store_named_stops(
    workspace: Workspace,
    ranked_stops: DataFrame,
    stop_names: DataFrame,
    **metadata: object
) -> DataFrame:
    """Save the top stops, then overwrite that table with stop names joined in.

    The view ``hotspot_ids`` lists the ids that remain after the join.
    """
    unnamed_stops = workspace.save(TOP_STOPS, ranked_stops)
    named_stops = workspace.save(
        TOP_STOPS, join_stop_names(unnamed_stops, stop_names), **metadata
    )
    workspace.save_view(HOTSPOT_IDS, TOP_STOPS, "stop_id")
    return named_stops


def rank_top_stops_from_pairs(pairs: DataFrame) -> DataFrame:
    """Return the top stops from a table with one row per pair."""
    return top_stops(count_pairs_by_stop(pairs.withColumn("pairs", F.lit(1))))


def map_points(named_stops: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the coordinates of every city position whose last stop is in ``named_stops``."""
    return join_stop_points(
        named_stops,
        with_points(positions).withColumnsRenamed({"bus_x": "x", "bus_y": "y"}),
    )


def rebuild_stages(
    workspace: Workspace, reports: DataFrame, stop_names: DataFrame, **metadata: object
) -> None:
    """Drop any existing detection stage tables and rebuild them all from nested city reports.

    Stages that depend only on the reports are saved with ``metadata``.
    """
    workspace.drop(*DETECTION_STAGES)
    positions = workspace.save(CITY_POSITIONS, flatten_city(reports), **metadata)
    leaders, followers, lookup = run_concurrently(
        workspace.spark,
        lambda: workspace.save(LEADERS, select_leaders(positions), **metadata),
        lambda: workspace.save(FOLLOWERS, select_followers(positions), **metadata),
        lambda: workspace.save(STOP_NAMES, stop_names),
    )
    pairs = workspace.save(PAIRS, join_pairs(leaders, followers), **metadata)
    named_stops = store_named_stops(workspace, rank_top_stops_from_pairs(pairs), lookup)
    workspace.save(MAP_POINTS, map_points(named_stops, positions))
