"""Headway regularity, segment travel times and causes of bunching.

``visits`` is a result of :func:`bunchwatch.transit.visits.find_visits`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.functions.instants import SECOND, micros_between, within_gap
from bunchwatch.operators.inversions import count_inversions
from bunchwatch.operators.quantiles import exact_quantiles, histogram, percentile
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S
from bunchwatch.transit.visits import MAX_RIDE_S, RUN_KEYS, find_rides, with_headways

SEGMENT_KEYS = ["from_stop_id", "to_stop_id"]


def mean_wait(headway_s: Column) -> Column:
    """Aggregate the mean wait of randomly arriving passengers. Long headways weigh more."""
    return F.try_divide(F.sum(headway_s * headway_s), 2 * F.sum(headway_s))


def compute_waiting_times(visits: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Compute mean headway and mean wait per line and stop, assuming random passenger arrivals.

    ``wait_ratio`` compares that wait with the wait under perfectly even headways.
    """
    return (
        with_headways(visits, max_gap_s=max_gap_s)
        .where("headway_s IS NOT NULL")
        .groupBy(*LINE_STOP_KEYS)
        .agg(
            F.count("*").alias("headways"),
            F.count_if("bunched").alias("bunched"),
            F.avg("headway_s").alias("mean_headway_s"),
            mean_wait(F.col("headway_s")).alias("mean_wait_s"),
        )
        .withColumn("wait_ratio", F.expr("try_divide(mean_wait_s, mean_headway_s / 2)"))
    )


def find_episodes(visits: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Group each run's consecutive bunched visits into episodes."""
    run_window = Window.partitionBy(*RUN_KEYS).orderBy("stop_sequence", "stop_id")
    stop = F.struct("stop_sequence", "stop_id")
    return (
        with_headways(visits, max_gap_s=max_gap_s)
        .withColumn("breaks", F.count_if(~F.col("bunched")).over(run_window))
        .where("bunched")
        .groupBy(*RUN_KEYS, "breaks")
        .agg(
            F.min(stop).alias("first"),
            F.max(stop).alias("last"),
            F.count("*").alias("visits"),
        )
        .selectExpr(
            *RUN_KEYS,
            "first.stop_sequence AS first_sequence",
            "first.stop_id AS first_stop_id",
            "last.stop_sequence AS last_sequence",
            "last.stop_id AS last_stop_id",
            "visits",
        )
    )


def count_causes(visits: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Count bunched visits per line by cause: the timetable, a late bus or an early bus.

    If two buses were not scheduled together, bunching is attributed to the one due first when it
    is at least as late as the other is early.
    """
    # The sign of the summed delays compares lateness with earliness, whichever bus was due first.
    summed_delay = micros_between("due_at", "arrived_at") + micros_between(
        "previous_due_at", "previous_arrived_at"
    )
    cause = (
        F.when(summed_delay.isNull(), "unknown")
        .when(within_gap("due_at", "previous_due_at", max_gap_s), "timetabled")
        .when(summed_delay >= 0, "first_late")
        .otherwise("second_early")
    )
    return (
        with_headways(visits, "arrived_at", "due_at", max_gap_s=max_gap_s)
        .where("bunched")
        .groupBy("bus_number", cause.alias("cause"))
        .agg(F.count("*").alias("cases"))
    )


def count_overtakings(visits: DataFrame) -> DataFrame:
    """Count rides, and pairs of rides that swap order between stops, per line and segment."""
    keys = ["bus_number", *SEGMENT_KEYS]
    rides = find_rides(visits).selectExpr(
        *keys,
        "unix_micros(from_arrived_at) AS at",
        "unix_micros(to_arrived_at) AS until",
    )
    return count_inversions(rides, keys, MAX_RIDE_S * SECOND).withColumnsRenamed(
        {"intervals": "rides", "inversions": "overtakings"}
    )


def compute_segment_times(visits: DataFrame) -> DataFrame:
    """Compute exact travel time quantiles and mean delay change per segment, across all lines."""
    delay_change = F.col("to_delay").cast("long") - F.col("from_delay")
    durations = histogram(
        find_rides(visits, "delay"),
        SEGMENT_KEYS,
        F.col("duration") / SECOND,
        F.sum(delay_change).alias("gain"),
        F.count(delay_change).alias("gains"),
    )
    totals = durations.groupBy(*SEGMENT_KEYS).agg(
        F.sum("weight").alias("rides"),
        F.expr("try_divide(sum(gain), sum(gains)) AS mean_gain_s"),
    )
    quantiles = {"median_s": percentile(50), "p90_s": percentile(90)}
    return totals.join(
        exact_quantiles(durations, SEGMENT_KEYS, 1.0, quantiles), SEGMENT_KEYS
    ).select(*SEGMENT_KEYS, "rides", *quantiles, "mean_gain_s")
