"""Streaming alerts for dispatchers. ``timely`` is a stream returned by ``with_watermark``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import SECOND, max_gap_micros, micros_to_seconds
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.streaming.timely import time_window, window_start
from bunchwatch.transit.observations import is_at_stop
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S

_SLOT_S = 300

# Reports are sorted hierarchically, in progressively coarser groups. Only the first report of a
# group is regrouped at the next level, so the fan-in between levels bounds the size of each
# collected list, even at a heavily skewed stop.
_GROUPING_LEVELS = (
    ("turn.at", "shiftright(turn.record_id, 14)"),
    ("turn.at", "shiftright(turn.record_id, 28)"),
    ("shiftright(turn.at, 15)",),
    (),
)


def filter_by_watched_stops(
    observations: DataFrame, watched_stops: DataFrame
) -> DataFrame:
    """Keep observations whose next stop is in the static ``watched_stops (stop_id, stop_name)``."""
    return (
        observations.withColumnRenamed("next_stop_id", "stop_id")
        .join(broadcast_if_small(watched_stops), "stop_id")
        .select("record_id", "stop_id", "stop_name", "bus_number", "expected_at")
    )


def headway_alerts(timely: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return at-stop reports at most ``max_gap_s`` behind another vehicle, per line and stop.

    Reports are ordered by observation time, then by record id. Each slot of a few minutes is
    therefore buffered, along with a lookback covering the gap, until the watermark passes it.
    """
    lookback_s = max_gap_s + 1
    stop_reports = (
        timely.where(is_at_stop())
        .withColumnsRenamed({"last_stop_id": "stop_id", "bus_registr_num": "vehicle"})
        .where(all_not_null(*LINE_STOP_KEYS, "vehicle"))
    )
    turn_expr = """named_struct('at', unix_micros(observed_at), 'record_id', record_id,
        'vehicle', vehicle, 'ahead', int(NULL), 'gap', bigint(NULL),
        'last_at', unix_micros(observed_at), 'last_vehicle', vehicle) AS turn"""
    turns = stop_reports.select(
        time_window(lookback_s + _SLOT_S, _SLOT_S), *LINE_STOP_KEYS, F.expr(turn_expr)
    )
    return (
        reduce(_link_previous_vehicle, _GROUPING_LEVELS, turns)
        .select("window", *LINE_STOP_KEYS, "turn.*")
        .where(F.col("at") >= window_start() + lookback_s * SECOND)
        .where(F.col("gap") <= max_gap_micros(max_gap_s))
        .select(
            "record_id",
            *LINE_STOP_KEYS,
            F.timestamp_micros("at").alias("observed_at"),
            F.col("vehicle").alias("bus_registr_num"),
            F.col("ahead").alias("ahead_registr_num"),
            micros_to_seconds(F.col("gap")).alias("gap_seconds"),
        )
    )


def _link_previous_vehicle(turns: DataFrame, group: Sequence[str]) -> DataFrame:
    """Set ``ahead`` and ``gap`` on each unlinked report from its predecessor in the ``group``.

    The first report stays unlinked and represents the group at the next level, carrying the
    group's last timestamp and vehicle. Already linked reports pass through as single-row groups,
    and reports preceded by the same vehicle are dropped.
    """
    passthrough_key = F.when(F.col("turn.ahead").isNotNull(), F.col("turn.record_id"))
    link_expr = """filter(
        transform(turns, (turn, i) -> named_struct(
          'at', turn.at,
          'record_id', turn.record_id,
          'vehicle', turn.vehicle,
          'ahead', coalesce(turn.ahead, get(turns, i - 1).last_vehicle),
          'gap', coalesce(turn.gap, turn.at - get(turns, i - 1).last_at),
          'last_at', element_at(turns, -1).last_at,
          'last_vehicle', element_at(turns, -1).last_vehicle)),
        turn -> turn.ahead IS DISTINCT FROM turn.vehicle)"""
    return (
        turns.groupBy("window", *LINE_STOP_KEYS, passthrough_key, *map(F.expr, group))
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("window", *LINE_STOP_KEYS, F.explode(F.expr(link_expr)).alias("turn"))
    )
