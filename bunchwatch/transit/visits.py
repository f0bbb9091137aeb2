"""Derive stop visits, headways and stop-to-stop rides from observations.

A *run* is one departure of a trip on a line. A *visit* aggregates a run's at-stop reports for one
stop and stop sequence. A *ride* is the segment between two consecutive visits of a run.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bunchwatch.functions.instants import HOUR, SECOND, micros_between
from bunchwatch.operators.timeline import (
    is_original_row,
    assign_time_slots,
    slot_window,
)
from bunchwatch.transit.observations import filter_not_null, is_at_stop
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S

RUN_KEYS = ["bus_number", "trip_id", "trip_start"]
VISIT_KEYS = [*RUN_KEYS, "stop_id", "stop_sequence"]

# Longer gaps indicate a service break or missing data and do not count as headways.
MAX_HEADWAY_S = 3600
MAX_RIDE_S = 1800

_HEADWAY_SLOT = 4 * HOUR


def first_observed_value(column: str) -> Column:
    """Aggregate ``column`` to its earliest observed value, breaking ties by lowest record id."""
    return F.min_by(column, F.struct("observed_at", "record_id"))


def find_visits(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate at-stop reports into one row per visit, including any ``extra_aggs``.

    Duplicate rows do not affect the result. ``due_at`` is the scheduled arrival. The vehicle and
    delay are taken from the visit's first report.
    """
    column_renames = {"last_stop_id": "stop_id", "last_sequence": "stop_sequence"}
    return (
        filter_not_null(
            observations.where(is_at_stop()), *RUN_KEYS, *column_renames, "observed_at"
        )
        .withColumnsRenamed(column_renames)
        .groupBy(*VISIT_KEYS)
        .agg(
            F.min("observed_at").alias("arrived_at"),
            F.max("observed_at").alias("last_seen_at"),
            F.count_distinct("record_id").alias("reports"),
            first_observed_value("bus_registr_num").alias("bus_registr_num"),
            first_observed_value("delay").alias("delay"),
            F.min("last_arrival").alias("due_at"),
            *extra_aggs,
        )
    )


def with_headways(
    visits: DataFrame,
    *lag_cols: str,
    max_gap_s: int = MAX_GAP_S,
    max_headway_s: int = MAX_HEADWAY_S,
) -> DataFrame:
    """Add ``headway_s`` (time since the line's previous visit to the stop) and a ``bunched`` flag.

    The previous visit's ``lag_cols`` are added as ``previous_<name>``. These columns and the
    headway are null if there is no previous visit within ``max_headway_s``.
    """
    max_headway_us = max_headway_s * SECOND
    arrival_window = slot_window(
        LINE_STOP_KEYS, "at", "trip_id", "trip_start", "stop_sequence"
    )
    headway_us = F.col("at") - F.col("before.at")
    new_cols = {f"previous_{name}": F.col(f"before.{name}") for name in lag_cols}
    new_cols["headway_s"] = headway_us / SECOND
    timeline = visits.withColumn("at", F.unix_micros("arrived_at"))
    return (
        assign_time_slots(timeline, _HEADWAY_SLOT, later=max_headway_us)
        .withColumn("before", F.lag(F.struct("at", *lag_cols)).over(arrival_window))
        .where(is_original_row(_HEADWAY_SLOT))
        .withColumns(
            {
                name: F.when(headway_us <= max_headway_us, value)
                for name, value in new_cols.items()
            }
        )
        .withColumn(
            "bunched", F.coalesce(F.col("headway_s") < max_gap_s + 1, F.lit(False))
        )
        .drop("at", "slot", "before")
    )


def stops_ahead_window(offset: int) -> WindowSpec:
    """Return a window over the run's visits whose stop sequence is exactly ``offset`` higher."""
    run_window = Window.partitionBy("trip_start", "trip_id", "bus_number")
    return run_window.orderBy(F.col("stop_sequence").cast("long")).rangeBetween(
        offset, offset
    )


def find_rides(
    visits: DataFrame, *extra_cols: str, max_ride_s: int = MAX_RIDE_S
) -> DataFrame:
    """Return rides between consecutive stop sequences with a duration in (0, ``max_ride_s``].

    ``duration`` is measured from arrival to arrival, in microseconds. The stop, arrival time and
    ``extra_cols`` of the two visits are returned as ``from_<name>`` and ``to_<name>``.
    """
    endpoint_cols = ["stop_id", "arrived_at", *extra_cols]
    # A stop sequence can have multiple visits, one for each spelling of its stop id.
    next_visits = F.collect_list(F.struct(*endpoint_cols)).over(stops_ahead_window(1))
    return (
        visits.withColumn("following", next_visits)
        .withColumn("next", F.explode("following"))
        .selectExpr(
            *RUN_KEYS,
            *[f"{name} AS from_{name}" for name in endpoint_cols],
            *[f"next.{name} AS to_{name}" for name in endpoint_cols],
        )
        .withColumn("duration", micros_between("from_arrived_at", "to_arrived_at"))
        .where(F.col("duration").between(1, max_ride_s * SECOND))
    )
