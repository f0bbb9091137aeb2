"""Bunching analysis on the stop graph, with edges derived from each report's last and next stop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import gap_seconds
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.graph import connected_components, nearest_source
from bunchwatch.operators.joins import join_totals
from bunchwatch.session import materialize
from bunchwatch.transit.pairs import MAX_GAP_S, count_vehicle_pairs
from bunchwatch.transit.patterns import report_count_aggregates

TROUBLED_PERCENT = 20


def find_corridors(
    observations: DataFrame,
    min_bunched_percent: int = TROUBLED_PERCENT,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Group adjacent stops with frequent bunching into corridors, keyed by their minimum stop id.

    A stop qualifies if at least ``min_bunched_percent`` % of its at-stop reports pair with a
    different vehicle.
    """
    bunched_stops = materialize(
        count_vehicle_pairs(observations, max_gap_s)
        .where("stop_id IS NOT NULL")
        .groupBy("stop_id")
        .agg(*report_count_aggregates(), F.sum("two_vehicle_pairs").alias("pairs"))
        .where(
            100 * F.col("bunched_reports")
            >= min_bunched_percent * F.col("at_stop_reports")
        )
        .select("stop_id", "pairs")
    )
    raw_edges = observations.selectExpr("last_stop_id AS a", "next_stop_id AS b")
    edges = materialize(raw_edges.distinct())
    for endpoint in "ab":
        edges = edges.join(
            bunched_stops.selectExpr(f"stop_id AS {endpoint}"), endpoint, "left_semi"
        )
    members = bunched_stops.join(
        connected_components(edges).withColumnRenamed("node", "stop_id"),
        "stop_id",
        "left",
    ).selectExpr("stop_id", "pairs", "coalesce(component, stop_id) AS corridor_id")
    totals = members.groupBy("corridor_id").agg(
        F.count("*").alias("corridor_stops"), F.sum("pairs").alias("corridor_pairs")
    )
    return join_totals(
        members, materialize(totals), "corridor_id", "corridor_stops"
    ).select("stop_id", "corridor_id", "corridor_stops", "corridor_pairs")


def find_downstream_stops(hotspots: DataFrame, observations: DataFrame) -> DataFrame:
    """Return every stop reachable from ``hotspots``, with the shortest scheduled travel time."""
    travel_time = gap_seconds("last_departure", "next_arrival")
    edges = (
        observations.where(all_not_null("last_stop_id", "next_stop_id"))
        .select("last_stop_id", "next_stop_id", travel_time.alias("length"))
        .groupBy(
            F.col("last_stop_id").alias("node"), F.col("next_stop_id").alias("target")
        )
        .agg(F.expr("min(length) FILTER (WHERE length > 0)").alias("length"))
        .where("length IS NOT NULL")
    )
    reachable_stops = nearest_source(
        edges, materialize(hotspots.selectExpr("stop_id AS node"))
    )
    return reachable_stops.selectExpr(
        "node AS stop_id", "source AS hotspot_id", "distance AS travel_s"
    )
