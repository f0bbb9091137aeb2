"""Excess passenger wait times, bunching onsets and the estimated benefit of holding buses.

``visits`` is a result of :func:`bunchwatch.transit.visits.find_visits`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.functions.instants import HOUR, SECOND, floor_to, micros_between
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.timeline import sum_event_gaps
from bunchwatch.session import materialize
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S
from bunchwatch.transit.regularity import SEGMENT_KEYS
from bunchwatch.transit.visits import (
    MAX_HEADWAY_S,
    MAX_RIDE_S,
    find_rides,
    with_headways,
)

MAX_HOLD_S = 120

# A half-day schedule deviation indicates a bad clock; some are off by a day or by decades.
MAX_CLOCK_SKEW_S = 12 * 3600


def compute_excess_waits(
    visits: DataFrame,
    max_headway_s: int = MAX_HEADWAY_S,
    max_clock_skew_s: int = MAX_CLOCK_SKEW_S,
) -> DataFrame:
    """Compute the excess wait per line and stop: actual minus scheduled mean passenger wait.

    A service period ends when no bus is due for more than ``max_headway_s``. Within a period, both
    waits use the same visits and include every gap, however long. Visits with no due time, or at
    least ``max_clock_skew_s`` from it, are excluded from both and counted as ``untimed_visits``.
    The waits are null if no two visits share a service period.
    """
    deviation = F.abs(micros_between("due_at", "arrived_at"))
    is_timed = F.coalesce(deviation < max_clock_skew_s * SECOND, F.lit(False))
    times = {"actual": F.unix_micros("arrived_at"), "planned": F.unix_micros("due_at")}
    visit_times = materialize(
        visits.withColumns({**times, "timed": is_timed}).select(
            *LINE_STOP_KEYS, *times, "timed"
        )
    )
    events = _assign_service_periods(
        visit_times.where("timed"), max_headway_s * SECOND
    ).unpivot([*LINE_STOP_KEYS, "service"], list(times), "basis", "at")
    mean_wait_exprs = [
        F.expr(
            f"try_divide(sum(squares) FILTER (WHERE basis = '{basis}'),"
            f" {2 * SECOND} * sum(span) FILTER (WHERE basis = '{basis}')) AS {basis}_wait_s"
        )
        for basis in times
    ]
    waits = (
        sum_event_gaps(events, [*LINE_STOP_KEYS, "service", "basis"], HOUR)
        .groupBy(*LINE_STOP_KEYS)
        .agg(*mean_wait_exprs)
    )
    return (
        visit_times.groupBy(*LINE_STOP_KEYS)
        .agg(
            F.expr("count_if(timed) AS visits"),
            F.expr("count_if(NOT timed) AS untimed_visits"),
        )
        .join(waits, LINE_STOP_KEYS, "left")
        .withColumn("excess_wait_s", F.col("actual_wait_s") - F.col("planned_wait_s"))
    )


def _assign_service_periods(visits: DataFrame, max_gap_us: int) -> DataFrame:
    """Sessionize visits into numbered ``service`` periods by ``planned`` time, per line and stop.

    A gap over ``max_gap_us`` cannot fit in one time bucket, so the window needs one row per bucket.
    """
    bucketed = visits.withColumn("piece", floor_to(F.col("planned"), max_gap_us + 1))
    window = Window.partitionBy(*LINE_STOP_KEYS).orderBy("piece")
    service_periods = (
        bucketed.groupBy(*LINE_STOP_KEYS, "piece")
        .agg(F.min("planned").alias("first"), F.max("planned").alias("last"))
        .withColumn("resumes", F.col("first") - F.lag("last").over(window) > max_gap_us)
        .select(
            *LINE_STOP_KEYS,
            "piece",
            F.count_if("resumes").over(window).alias("service"),
        )
    )
    return bucketed.join(service_periods, [*LINE_STOP_KEYS, "piece"])


def count_onsets(
    visits: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    max_headway_s: int = MAX_HEADWAY_S,
    max_ride_s: int = MAX_RIDE_S,
) -> DataFrame:
    """Count the rides on which bunching starts (onsets) or ends (recoveries), per segment.

    Bunching persists downstream, so the worst-affected stops are rarely where it starts.
    Only rides with a headway at both ends are counted.
    """
    headways = with_headways(visits, max_gap_s=max_gap_s, max_headway_s=max_headway_s)
    rides = find_rides(headways, "headway_s", "bunched", max_ride_s=max_ride_s)
    from_bunched = F.col("from_bunched")
    to_bunched = F.col("to_bunched")
    return (
        rides.where(all_not_null("from_headway_s", "to_headway_s"))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("rides"),
            F.count_if(~from_bunched & to_bunched).alias("onsets"),
            F.count_if(from_bunched & ~to_bunched).alias("recoveries"),
            F.avg(F.when(~from_bunched, to_bunched.cast("int"))).alias("onset_rate"),
        )
    )


def estimate_holding_gains(
    visits: DataFrame,
    max_hold_s: int = MAX_HOLD_S,
    max_gap_s: int = MAX_GAP_S,
    max_headway_s: int = MAX_HEADWAY_S,
) -> DataFrame:
    """Estimate the wait time saved by holding bunched buses, per line and stop.

    A bunched bus is held until it is midway between its neighbours, for at most ``max_hold_s``.
    ``wait_saved_s`` is the reduction in that stop's mean wait, evaluating each hold independently.
    """
    # Evaluate each bus on the next bus's row, which has the headways both before and after it.
    limits = {"max_gap_s": max_gap_s, "max_headway_s": max_headway_s}
    headways = with_headways(
        with_headways(visits, **limits), "headway_s", "bunched", **limits
    )
    imbalance = F.col("headway_s") - F.col("previous_headway_s")
    hold_s = F.when(
        F.col("previous_bunched") & (imbalance > 0),
        F.least(imbalance / 2, F.lit(max_hold_s)),
    )
    total_wait_saved = F.sum(hold_s * (imbalance - hold_s))
    return (
        headways.groupBy(*LINE_STOP_KEYS)
        .agg(
            F.count(hold_s).alias("holds"),
            F.avg(hold_s).alias("mean_hold_s"),
            F.try_divide(total_wait_saved, F.sum("headway_s")).alias("wait_saved_s"),
        )
        .where("holds > 0")
    )
