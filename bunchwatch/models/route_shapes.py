"""Infer each line's route shape from the positions reported by its buses.

A line may branch, so its shape is a set of stop-to-stop segments. Reports are binned by odometer
distance along their segment, and the median position in each bin becomes a vertex.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.functions.geo import haversine_distance_m, has_gps_fix
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.session import materialize
from bunchwatch.transit.observations import AT_STOP, is_at_stop

STEP_M = 100.0

# Longer distances since the last stop are treated as odometer errors.
MAX_SEGMENT_M = 500_000.0

# Position tolerance. A bus cannot be further from a stop than the distance driven plus this margin.
POSITION_ERROR_M = 100.0

SEGMENT_KEYS = ["feed", "bus_number", "from_stop_id", "to_stop_id"]
SEGMENT_COLUMNS = [*SEGMENT_KEYS, "status", "support", "reported"]

_STOP_CALL_KEYS = ["feed", "bus_number", "from_stop_id", "last_sequence"]


def infer_shapes(observations: DataFrame, step_m: float = STEP_M) -> DataFrame:
    """Return the numbered vertices of every reported segment, per ``feed`` and line.

    ``along_m`` is a vertex's distance from the first stop and ``reports`` is its sample size.
    ``reported`` counts a segment's distinct positions and ``support`` counts the valid ones: on
    track, excluding swapped coordinates and outliers. ``status`` describes the segment's quality:

    * ``traced``: the last vertex is the second stop itself, so consecutive segments connect.
    * ``open``: the second stop has too few reports to be located, so the path ends before it.
    * ``weak``: only one point supports the segment, e.g. because of a misspelt stop.
    * ``unplaced``: there are no valid points. The segment has one row, with a null vertex.
    """
    records = materialize(
        observations.withColumnsRenamed(
            {"last_stop_id": "from_stop_id", "next_stop_id": "to_stop_id"}
        )
        .select(
            *_STOP_CALL_KEYS,
            "to_stop_id",
            "trip_id",
            "bus_state",
            "distance_km",
            "x",
            "y",
        )
        .distinct()
    )
    has_position = has_gps_fix(F.col("x"), F.col("y"))
    report_count = F.count("*").alias("reports")
    stops = materialize(
        records.where(is_at_stop() & has_position)
        .groupBy("feed", "from_stop_id")
        .agg(
            _approx_median("x").alias("stop_x"),
            _approx_median("y").alias("stop_y"),
            report_count,
        )
    )
    stop_distance_m = haversine_distance_m(
        F.col("stop_x"), F.col("stop_y"), F.col("x"), F.col("y")
    )
    step_vertices = (
        _with_distance_driven(records)
        .where(
            has_position
            & all_not_null(*SEGMENT_KEYS)
            & F.col("bus_state").isin(AT_STOP, "on_track")
        )
        .join(broadcast_if_small(stops.drop("reports")), ["feed", "from_stop_id"])
        .where(F.col("along_m").between(0, MAX_SEGMENT_M))
        .where(stop_distance_m <= F.col("along_m") + POSITION_ERROR_M)
        .groupBy(*SEGMENT_KEYS, F.ceil(F.col("along_m") / step_m).alias("step"))
        .agg(
            *[_approx_median(name).alias(name) for name in ("along_m", "x", "y")],
            report_count,
        )
        .drop("step")
    )
    segments = (
        records.where(all_not_null(*SEGMENT_KEYS))
        .groupBy(*SEGMENT_KEYS)
        .agg(F.expr("count(*) reported"))
    )
    status_sql = """CASE WHEN support = 0 THEN 'unplaced' WHEN support = 1 THEN 'weak'
        WHEN closed THEN 'traced' ELSE 'open' END"""
    return (
        segments.join(
            _close_at_next_stop(materialize(step_vertices), stops), SEGMENT_KEYS, "left"
        )
        .fillna({"support": 0, "reports": 0})
        .withColumn("status", F.expr(status_sql))
        .select(
            *SEGMENT_KEYS,
            "vertex",
            "along_m",
            "x",
            "y",
            "reports",
            "status",
            "support",
            "reported",
        )
    )


def _with_distance_driven(records: DataFrame) -> DataFrame:
    """Add ``along_m``: the current odometer reading minus the reading at the last stop.

    Branches reach a stop at different readings, so the baseline is computed per trip. A trip with
    no report at the stop falls back to the line's reading, provided all other trips agree on it.
    """
    trip_readings = materialize(
        records.where(is_at_stop())
        .groupBy(*_STOP_CALL_KEYS, "trip_id")
        .agg(F.min("distance_km").alias("trip_km"))
    )
    is_consistent = 1000 * (F.max("trip_km") - F.min("trip_km")) <= POSITION_ERROR_M
    line_readings = trip_readings.groupBy(*_STOP_CALL_KEYS).agg(
        F.when(is_consistent, F.min("trip_km")).alias("line_km")
    )
    return (
        records.join(
            broadcast_if_small(trip_readings), [*_STOP_CALL_KEYS, "trip_id"], "left"
        )
        .join(broadcast_if_small(materialize(line_readings)), _STOP_CALL_KEYS)
        .withColumn(
            "along_m", 1000 * (F.col("distance_km") - F.coalesce("trip_km", "line_km"))
        )
    )


def _close_at_next_stop(step_vertices: DataFrame, stops: DataFrame) -> DataFrame:
    stop_distance_m = haversine_distance_m(
        F.col("end.x"), F.col("end.y"), F.col("stop_x"), F.col("stop_y")
    )
    end_vertices = (
        step_vertices.groupBy(*SEGMENT_KEYS)
        .agg(F.max(F.struct("along_m", "x", "y")).alias("end"))
        .join(
            stops.withColumnRenamed("from_stop_id", "to_stop_id"),
            ["feed", "to_stop_id"],
        )
        # The median needs at least three points to be robust to an outlier.
        .where("reports >= 3")
        .withColumn("along_m", F.col("end.along_m") + stop_distance_m)
        .selectExpr(*SEGMENT_KEYS, "along_m", "stop_x AS x", "stop_y AS y", "reports")
    )
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    window_columns = {
        "vertex": F.row_number().over(segment_window.orderBy("along_m", "is_end")),
        "support": F.sum(F.when(~F.col("is_end"), F.col("reports"))).over(
            segment_window
        ),
        "closed": F.max("is_end").over(segment_window),
    }
    vertices = step_vertices.selectExpr("*", "false AS is_end").union(
        end_vertices.selectExpr("*", "true")
    )
    return vertices.withColumns(window_columns)


def _approx_median(column: str) -> Column:
    """Return the approximate median, using bounded memory regardless of the number of reports."""
    return F.percentile_approx(column, 0.5, 1000)
