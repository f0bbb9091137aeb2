"""Infer run activity between reports: stop passages, interpolated positions and turnarounds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.functions.geo import has_gps_fix
from bunchwatch.functions.instants import DAY, HOUR, SECOND, floor_to, max_gap_micros
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.timeline import (
    is_original_row,
    assign_time_slots,
    slot_window,
)
from bunchwatch.transit.observations import filter_not_null, is_at_stop
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S
from bunchwatch.transit.visits import RUN_KEYS, VISIT_KEYS

_MILLISECOND = SECOND // 1000


def infer_passages(
    observations: DataFrame, max_report_gap_s: int = 600, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Infer visits that have no at-stop report, with the gap to the line's nearest other run.

    The inferred time is the midpoint of the last report before the stop and the first after it,
    if those are at most ``max_report_gap_s`` apart. ``nearest_gap_s`` is the time to the nearest
    reported or inferred visit of another run, with no upper bound.
    """
    unpivot_sql = """stack(2, last_stop_id, last_sequence, true, next_stop_id, next_sequence, false)
        AS (stop_id, stop_sequence, behind)"""
    event_time = F.unix_micros("observed_at")
    is_last_stop = F.col("behind")
    before, after = F.col("before"), F.col("after")
    midpoint = floor_to(F.shiftright(before + after, 1), _MILLISECOND)
    inferred_time = F.when(
        (after - before).between(0, max_report_gap_s * SECOND), midpoint
    )
    visits = (
        filter_not_null(observations, *RUN_KEYS, "observed_at")
        .selectExpr(*RUN_KEYS, "observed_at", "bus_state", unpivot_sql)
        .where(all_not_null("stop_id", "stop_sequence"))
        .groupBy(*VISIT_KEYS)
        .agg(
            F.min(F.when(is_last_stop & is_at_stop(), event_time)).alias("reported"),
            F.max(F.when(~is_last_stop, event_time)).alias("before"),
            F.min(F.when(is_last_stop, event_time)).alias("after"),
        )
        .withColumn("at", F.coalesce("reported", inferred_time))
        .where("at IS NOT NULL")
    )
    # Compare visits within each day, then compare only the boundary visits across days.
    within_day = _with_nearest_run_gap(
        visits.withColumn("gap", F.lit(None)), floor_to(F.col("at"), DAY)
    )
    across_days = _with_nearest_run_gap(
        within_day, F.when(~F.col("outermost"), floor_to(F.col("at"), DAY))
    )
    return across_days.where("reported IS NULL").select(
        *VISIT_KEYS,
        F.timestamp_micros("at").alias("passed_at"),
        (F.col("gap") / SECOND).alias("nearest_gap_s"),
        F.coalesce(F.col("gap") <= max_gap_micros(max_gap_s), F.lit(False)).alias(
            "bunched"
        ),
    )


def _with_nearest_run_gap(visits: DataFrame, partition_key: Column) -> DataFrame:
    """Reduce ``gap`` to the time to the nearest other run, per line, stop and ``partition_key``.

    ``outermost`` flags the first two and last two groups of consecutive same-run visits. For any
    visit outside the partition, the nearest other run inside it is among these groups.
    """
    run_key = F.struct("trip_id", "trip_start")
    event_time = F.col("at")
    sort_cols = ["at", "trip_id", "trip_start", "stop_sequence"]
    visits = visits.withColumns({"part": partition_key, "outermost": F.lit(False)})
    for direction in (F.asc, F.desc):
        window = Window.partitionBy("part", *LINE_STOP_KEYS).orderBy(
            *map(direction, sort_cols)
        )
        prev_run_end = F.when(
            F.lag(run_key).over(window) != run_key, F.lag(event_time).over(window)
        )
        other_run_time = F.last("changed", ignorenulls=True).over(window)
        visits = visits.withColumn("changed", prev_run_end).withColumns(
            {
                "gap": F.least("gap", F.abs(event_time - other_run_time)),
                "outermost": F.col("outermost") | (F.count("changed").over(window) < 2),
            }
        )
    return visits


def resample_runs(
    observations: DataFrame, tick_s: int = 30, max_report_gap_s: int = 300
) -> DataFrame:
    """Resample the positions of each ``feed``'s runs onto a shared fixed-interval time grid.

    Position and distance are linearly interpolated between reports at most ``max_report_gap_s``
    apart, and never extrapolated. Line and delay are forward-filled. Reports with the same
    timestamp are deduplicated, keeping the highest record id.
    """
    run_keys = ["feed", "trip_id", "trip_start"]
    interp_cols = ["x", "y", "distance_km"]
    tick_us = tick_s * SECOND
    max_gap_us = max_report_gap_s * SECOND
    event_time = F.col("at")
    reports = (
        filter_not_null(observations, "trip_id", "trip_start", "observed_at", "x", "y")
        .where(has_gps_fix(F.col("x"), F.col("y")))
        .groupBy(*run_keys, F.unix_micros("observed_at").alias("at"))
        .agg(
            F.max_by(F.struct("bus_number", "delay", *interp_cols), "record_id").alias(
                "report"
            )
        )
        .select(*run_keys, "at", "report.*")
    )
    gap_us = F.col("next.at") - event_time
    first_tick = floor_to(event_time + tick_us - 1, tick_us)
    end = F.when(gap_us <= max_gap_us, F.col("next.at") - 1).otherwise(event_time)
    ticks = F.when(
        first_tick <= end, F.sequence(first_tick, end, F.lit(tick_us).cast("long"))
    )

    def interpolate(name: str) -> Column:
        delta = (F.col(f"next.{name}") - F.col(name)) * (
            (F.col("tick") - event_time) / gap_us
        )
        return (
            F.col(name) + F.when(F.col("tick") > event_time, delta).otherwise(0)
        ).alias(name)

    return (
        assign_time_slots(reports, HOUR, earlier=max_gap_us)
        .withColumn(
            "next", F.lead(F.struct("at", *interp_cols)).over(slot_window(run_keys))
        )
        .where(is_original_row(HOUR))
        .withColumn("tick", F.explode(ticks))
        .withColumn("tick_at", F.timestamp_micros("tick"))
        .select(
            *run_keys, "tick_at", "bus_number", *map(interpolate, interp_cols), "delay"
        )
    )


def find_turnarounds(
    observations: DataFrame, max_layover_s: int = 3600, late_s: int = 180
) -> DataFrame:
    """Find runs that start soon after the vehicle's previous run, with inbound and outbound delay.

    A run starts with its last report at its first stop, and ends with its first report at its
    last stop. Delay is ``carried_over`` if both delays exceed ``late_s``.
    """
    vehicle_keys = ["feed", "bus_registr_num"]
    run_keys = ["trip_id", "trip_start"]
    required_cols = [
        "bus_registr_num",
        *run_keys,
        "last_stop_id",
        "last_sequence",
        "observed_at",
    ]
    event_time = F.unix_micros("observed_at")
    sequence = F.col("last_sequence").cast("long")
    report = F.struct(
        event_time.alias("at"), "trip_id", "bus_number", "last_stop_id", "delay"
    )
    runs = (
        filter_not_null(observations.where(is_at_stop()), *required_cols)
        .groupBy(*vehicle_keys, *run_keys)
        .agg(
            F.max_by(report, F.struct(-sequence, event_time, "record_id")).alias(
                "opening"
            ),
            F.max_by(report, F.struct(sequence, -event_time, "record_id")).alias(
                "closing"
            ),
        )
        .withColumn("day", floor_to(F.unix_micros("trip_start"), DAY))
    )
    # Link runs within each day, then link only each day's first and last runs across days.
    window = Window.partitionBy("day", *vehicle_keys).orderBy("trip_start", "trip_id")
    prev_run_end = F.lag("closing").over(window)
    next_trip_id = F.lead("trip_id").over(window)
    interior_run_day = F.when(
        prev_run_end.isNotNull() & next_trip_id.isNotNull(), F.col("day")
    )
    layover = F.col("opening.at") - F.col("previous.at")
    is_carried_over = (F.col("previous.delay") > late_s) & (
        F.col("opening.delay") > late_s
    )
    return (
        runs.withColumns({"previous": prev_run_end, "day": interior_run_day})
        .withColumn("previous", F.coalesce("previous", prev_run_end))
        .where(layover.between(0, max_layover_s * SECOND))
        .select(
            *vehicle_keys,
            *run_keys,
            F.col("previous.trip_id").alias("previous_trip_id"),
            "opening.bus_number",
            F.col("opening.last_stop_id").alias("stop_id"),
            (layover / SECOND).alias("layover_s"),
            F.col("previous.delay").alias("delay_in"),
            F.col("opening.delay").alias("delay_out"),
            F.coalesce(is_carried_over, F.lit(False)).alias("carried_over"),
        )
    )
