"""GPS track analysis: close approaches between buses and track anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.functions.geo import (
    to_cartesian_m,
    haversine_distance_m,
    has_gps_fix,
    is_valid_coordinate,
)
from bunchwatch.functions.instants import HOUR, SECOND, floor_to, utc_day
from bunchwatch.operators.joins import salted_join
from bunchwatch.operators.timeline import assign_time_slots
from bunchwatch.session import materialize
from bunchwatch.transit.observations import filter_not_null

APPROACH_M = 50.0
APPROACH_S = 10

# A jump is a move longer than the slack plus the distance covered at top speed in the elapsed time.
JUMP_SLACK_M = 500.0
TOP_SPEED_M_PER_S = 40.0
SILENCE_S = 300

# Grid cell size as a multiple of the search distance. Larger cells replicate each point less
# but produce more candidate pairs that fail the distance filter.
_CELL_SIZE_FACTOR = 6
_RECORD_BLOCK_BITS = 14


def find_close_approaches(
    observations: DataFrame, radius_m: float = APPROACH_M, max_gap_s: int = APPROACH_S
) -> DataFrame:
    """Summarise report pairs that are close in both space and time, per UTC day and vehicle pair.

    Points are joined on time slot and 3D grid cell in Earth-centred coordinates, which are
    continuous at the date line and poles. The earlier point of a pair is replicated to all cells
    within range while the later one stays in its own, so each pair is matched exactly once.
    """
    x, y = F.col("x"), F.col("y")
    points = materialize(
        filter_not_null(observations, "bus_registr_num", "observed_at", "x", "y")
        .where(has_gps_fix(x, y))
        .selectExpr(
            "bus_registr_num AS vehicle", "unix_micros(observed_at) AS at", "x", "y"
        )
        .distinct()
    )

    cell_size = _CELL_SIZE_FACTOR * radius_m
    slot_size = _CELL_SIZE_FACTOR * max(max_gap_s, 1) * SECOND // 2
    coords = dict(
        zip(["cube_x", "cube_y", "cube_z"], to_cartesian_m(x, y), strict=True)
    )
    # A chord is never longer than its arc; the extra millimetre allows for rounding error.
    buffer_m = radius_m + 0.001
    earlier = assign_time_slots(
        points.withColumns(coords), slot_size, later=max_gap_s * SECOND
    )
    for axis in coords:
        low, high = (
            F.floor((F.col(axis) + shift) / cell_size)
            for shift in (-buffer_m, buffer_m)
        )
        earlier = earlier.withColumn(axis, F.explode(F.sequence(low, high)))
    later = assign_time_slots(points, slot_size).select(
        "slot",
        *[
            F.floor(position / cell_size).alias(axis)
            for axis, position in coords.items()
        ],
        *[F.col(name).alias(f"other_{name}") for name in points.columns],
    )
    observed_at = F.timestamp_micros("at")
    return (
        salted_join(earlier, later, ["slot", *coords])
        .where(
            "vehicle != other_vehicle AND (at < other_at OR vehicle < other_vehicle)"
        )
        .where((F.col("other_at") - F.col("at")).between(0, max_gap_s * SECOND))
        .withColumn(
            "distance", haversine_distance_m(x, y, F.col("other_x"), F.col("other_y"))
        )
        .where(F.col("distance") <= radius_m)
        .groupBy(
            utc_day(observed_at).alias("day"),
            F.least("vehicle", "other_vehicle").alias("vehicle_low"),
            F.greatest("vehicle", "other_vehicle").alias("vehicle_high"),
        )
        .agg(
            F.count("*").alias("approaches"),
            F.min(observed_at).alias("first_at"),
            F.min("distance").alias("closest_m"),
        )
    )


def detect_track_anomalies(observations: DataFrame) -> DataFrame:
    """Count records with valid coordinates, implausible jumps and reporting gaps per vehicle.

    ``silences`` counts long reporting gaps within a run. To avoid sorting a whole track in one
    task, records are merged into segments by timestamp, then by hour, then by vehicle. Each
    segment keeps only its endpoints and counts.
    """
    point = F.struct(
        F.unix_micros("observed_at").alias("at"),
        "record_id",
        "x",
        "y",
        "trip_id",
        "trip_start",
    )
    segments = (
        filter_not_null(observations, "bus_registr_num", "observed_at", "x", "y")
        .where(is_valid_coordinate(F.col("x"), F.col("y")))
        .select(
            "bus_registr_num",
            "observed_at",
            "record_id",
            "x",
            "y",
            "trip_id",
            "trip_start",
        )
        .distinct()
        .select("bus_registr_num", point.alias("first"), point.alias("last"))
        .selectExpr("*", "1 AS reports", "0 AS jumps", "0 AS silences")
    )
    start_time = F.col("first.at")
    timestamp_block = F.struct(
        start_time, F.shiftright("first.record_id", _RECORD_BLOCK_BITS)
    )
    for block_key in (timestamp_block, floor_to(start_time, HOUR), F.lit(0)):
        segments = _merge_track_segments(segments, block_key)
    return segments.select("bus_registr_num", "reports", "jumps", "silences")


def _merge_track_segments(segments: DataFrame, block_key: Column) -> DataFrame:
    """Merge a vehicle's consecutive segments per block, counting jumps and gaps between them."""
    keys = ["bus_registr_num", "block"]
    window = Window.partitionBy(*keys).orderBy("first.at", "first.record_id")
    start, end = F.col("previous"), F.col("first")
    elapsed_s = (end["at"] - start["at"]) / SECOND
    distance = haversine_distance_m(start["x"], start["y"], end["x"], end["y"])
    same_run = (start["trip_id"] == end["trip_id"]) & (
        start["trip_start"] == end["trip_start"]
    )
    is_jump = distance > JUMP_SLACK_M + TOP_SPEED_M_PER_S * elapsed_s
    return (
        segments.withColumn("block", block_key)
        .withColumn("previous", F.lag("last").over(window))
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("reports").alias("reports"),
            (F.sum("jumps") + F.count_if(is_jump)).alias("jumps"),
            (F.sum("silences") + F.count_if(same_run & (elapsed_s > SILENCE_S))).alias(
                "silences"
            ),
        )
    )
