"""Flattened position tables for both networks, and joins on their shared stops.

Source values are copied unchanged: timestamps remain strings and nothing is trimmed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.geo import parse_coordinates
from bunchwatch.operators.joins import (
    broadcast_if_small,
    count_rows_per_key,
    salted_join,
)
from bunchwatch.session import materialize
from bunchwatch.sources.messages import MESSAGE_LEAVES, POSITION, TRIP
from bunchwatch.transit.observations import FIELD_PATHS

# Map each column of the two position tables to its source field path in the message.
CITY_COLUMNS = {
    "bus_id": f"{TRIP}.gtfs.route_id",
    "bus_number": FIELD_PATHS["bus_number"],
    "bus_registr_num": FIELD_PATHS["bus_registr_num"],
    "bus": FIELD_PATHS["bus"],
    "last_stop_id": FIELD_PATHS["last_stop_id"],
    "next_stop_id": FIELD_PATHS["next_stop_id"],
    "trip_id": FIELD_PATHS["trip_id"],
    "bus_state": FIELD_PATHS["bus_state"],
    "delay": FIELD_PATHS["delay"],
    "observed_at": FIELD_PATHS["observed_at"],
    "schedule_last_stop_arrival": FIELD_PATHS["last_arrival"],
    "schedule_last_stop_departure": FIELD_PATHS["last_departure"],
    "schedule_next_stop_arrival": FIELD_PATHS["next_arrival"],
    "schedule_next_stop_departure": FIELD_PATHS["next_departure"],
    "bus_geo": "geometry",
}
REGIONAL_COLUMNS = {
    "regbus_id": f"{TRIP}.gtfs.route_id",
    "regbus_number": FIELD_PATHS["bus_number"],
    "regbus_registr_num": FIELD_PATHS["bus_registr_num"],
    "regbus": FIELD_PATHS["bus"],
    "regbus_stop_id": FIELD_PATHS["last_stop_id"],
    "regbus_arrival_time": FIELD_PATHS["last_arrival"],
    "regbus_departure_time": FIELD_PATHS["last_departure"],
    "regbus_delay": FIELD_PATHS["delay"],
    "regbus_geo": "geometry",
}


def flatten_city(reports: DataFrame) -> DataFrame:
    """Flatten city reports into positions with the last stop, next stop and full geometry."""
    return reports.selectExpr(
        *[f"{path} AS {name}" for name, path in CITY_COLUMNS.items()]
    )


def flatten_regional(reports: DataFrame) -> DataFrame:
    """Flatten regional reports into positions with the last stop but no next stop."""
    return reports.selectExpr(
        *[f"{path} AS {name}" for name, path in REGIONAL_COLUMNS.items()]
    )


def flatten_message(reports: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, then every message leaf field as a column named after its path."""
    x, y = parse_coordinates(FIELD_PATHS["coordinates"])
    leaf_cols = []
    for path in MESSAGE_LEAVES:
        name = (
            path.removeprefix(f"{POSITION}.").removeprefix(f"{TRIP}.").replace(".", "_")
        )
        if path != FIELD_PATHS["coordinates"]:
            leaf_cols.append(
                F.col(path).alias("message_type" if name == "type" else name)
            )
    return reports.select(*keep_cols, x.alias("x"), y.alias("y"), *leaf_cols)


def with_points(positions: DataFrame) -> DataFrame:
    """Replace each ``<prefix>_geo`` geometry by the doubles ``<prefix>_x`` and ``<prefix>_y``."""
    columns = []
    for name in positions.columns:
        if name.endswith("_geo"):
            x, y = parse_coordinates(f"{name}.coordinates")
            prefix = name.removesuffix("_geo")
            columns += [x.alias(f"{prefix}_x"), y.alias(f"{prefix}_y")]
        else:
            columns.append(name)
    return positions.select(*columns)


def filter_scheduled_dwell(regional: DataFrame) -> DataFrame:
    """Return regional positions whose scheduled arrival and departure differ as strings."""
    time_cols = ["regbus_arrival_time", "regbus_departure_time"]
    return regional.where(F.col(time_cols[0]) != F.col(time_cols[1])).select(
        "regbus_number", "regbus_stop_id", *time_cols, "regbus_delay"
    )


def find_shared_stops(city: DataFrame, regional: DataFrame) -> DataFrame:
    """Return each ``stop_id`` that is a last stop in both networks, with row counts per side."""
    return count_rows_per_key(
        city.selectExpr("last_stop_id AS stop_id"),
        regional.selectExpr("regbus_stop_id AS stop_id"),
        ["stop_id"],
    )


def count_at_shared_stops(city: DataFrame, regional: DataFrame) -> DataFrame:
    """Count the rows (``n``) and stops of :func:`join_at_shared_stops` without running it."""
    return find_shared_stops(city, regional).agg(
        F.expr("coalesce(sum(left_rows * right_rows), 0)").alias("n"),
        F.count("*").alias("shared_stops"),
    )


def join_at_shared_stops(city: DataFrame, regional: DataFrame) -> DataFrame:
    """Join city and regional positions on their last stop, regardless of time.

    The output grows quadratically with a stop's traffic. The networks share few stops, so both
    sides are first filtered to those, keeping the wide rows of all other stops out of the join.
    """
    key_counts = materialize(find_shared_stops(city, regional))
    shared_stops = broadcast_if_small(key_counts)
    filtered_dfs = [
        df.withColumn("stop_id", F.col(stop_col)).join(
            shared_stops, "stop_id", "left_semi"
        )
        for df, stop_col in [(city, "last_stop_id"), (regional, "regbus_stop_id")]
    ]
    return salted_join(*filtered_dfs, ["stop_id"], key_counts).drop("stop_id")
