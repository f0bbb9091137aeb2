"""Compact summaries of historical data, each with a known error bound."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import max_gap_micros, week_start, utc_day
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.operators.quantiles import exact_quantiles, histogram, percentile
from bunchwatch.operators.timeline import assign_time_slots
from bunchwatch.session import materialize
from bunchwatch.transit.hotspots import count_pairs_by_stop
from bunchwatch.transit.observations import AT_STOP, filter_not_null, is_at_stop
from bunchwatch.transit.pairs import (
    LINE_STOP_KEYS,
    MAX_GAP_S,
    build_pair_timeline,
    leader_pair_count,
)

# Sketches have 2 ** 14 registers: at most 16 KB each, for a standard error of 0.8 %.
SKETCH_BITS = 14

HEAVY_HITTER_PERCENT = 1
HEAVY_HITTER_TOLERANCE = 0.2

_DELAY_BIN_S = 65_536
_TICKS_PER_GAP = 5
_SLOT_TICKS = 25


def compute_delay_quantiles(
    observations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute delay percentiles per line and per ``feed``, as ``p<percent>`` columns.

    Delays are whole seconds and cluster tightly, so an exact histogram is as small as a sketch.
    Unlike sketches, a feed's histograms do not have to be merged in a single task.
    """
    line_histogram = histogram(
        observations.where(all_not_null("bus_number", "delay")),
        ["feed", "bus_number"],
        "delay",
    )
    keys = ["level", "feed", "bus_number"]
    levels_expr = "stack(2, 'line', bus_number, 'feed', 'all') AS (level, bus_number)"
    delay_histogram = histogram(
        line_histogram.selectExpr(levels_expr, "feed", "value", "weight"),
        keys,
        "value",
        weight="weight",
    )
    quantiles = {f"p{percent}": percentile(percent) for percent in percentiles}
    return exact_quantiles(delay_histogram, keys, _DELAY_BIN_S, quantiles).select(
        *keys,
        F.col("size").alias("reports"),
        *[F.col(name).cast("int") for name in quantiles],
    )


def build_daily_sketches(observations: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build HyperLogLog sketches of at-stop vehicles and trips per stop and UTC day."""
    # Hash trip ids because sketches ignore empty strings.
    trip_hash = F.when(F.col("trip_id").isNotNull(), F.xxhash64("trip_id"))
    return (
        filter_not_null(observations.where(is_at_stop()), "last_stop_id", "observed_at")
        .groupBy(
            F.col("last_stop_id").alias("stop_id"), utc_day("observed_at").alias("day")
        )
        .agg(
            F.hll_sketch_agg("bus_registr_num", bits).alias("vehicles"),
            F.hll_sketch_agg(trip_hash, bits).alias("trips"),
        )
    )


def estimate_weekly_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct vehicles and trips from :func:`build_daily_sketches` output."""
    return sketches.groupBy("stop_id", week_start("day").alias("week_start")).agg(
        F.count("*").cast("int").alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("trips"),
    )


def compute_pair_bounds(
    observations: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Compute guaranteed ``low`` and ``high`` bounds on each stop's pair count.

    Timestamps are bucketed into ticks. Reports whose ticks are less than the gap apart always
    pair, and those exactly that far apart may pair. A single scan aggregates the tick counts into
    one row per line, stop and slot, however busy the stop is. Only those rows are shuffled, and
    no sort is needed.
    """
    tick_micros = (max_gap_micros(max_gap_s) + 1) // _TICKS_PER_GAP
    gap_ticks = _TICKS_PER_GAP
    roles_expr = f"""inline(array(
        if(bus_state = '{AT_STOP}', named_struct(
            'stop_id', last_stop_id, 'at', unix_micros(observed_at), 'reach', 0L), NULL),
        named_struct(
            'stop_id', next_stop_id, 'at', unix_micros(expected_at), 'reach', {gap_ticks * tick_micros}L)))"""
    events = observations.selectExpr("bus_number", roles_expr).where(
        all_not_null(*LINE_STOP_KEYS)
    )
    # Leaders use the first counters. Followers, which can fall outside the slot, use the rest.
    counter_expr = f"(at - slot + reach) div {tick_micros} + if(reach = 0, 0, {_SLOT_TICKS}) AS counter"
    tick_counts = [
        F.expr(f"count_if(counter = {n}) AS n{n}")
        for n in range(2 * (_SLOT_TICKS + gap_ticks))
    ]

    def build_pair_count_sql(max_ticks: int) -> str:
        def build_follower_sum_sql(leader_idx: int) -> str:
            centre_idx = _SLOT_TICKS + gap_ticks + leader_idx
            return " + ".join(
                f"n{i}"
                for i in range(centre_idx - max_ticks, centre_idx + max_ticks + 1)
            )

        return " + ".join(
            f"n{leader_idx} * ({build_follower_sum_sql(leader_idx)})"
            for leader_idx in range(_SLOT_TICKS)
        )

    return (
        assign_time_slots(
            events, _SLOT_TICKS * tick_micros, F.col("reach"), F.col("reach")
        )
        .selectExpr(*LINE_STOP_KEYS, "slot", counter_expr)
        .groupBy(*LINE_STOP_KEYS, "slot")
        .agg(*tick_counts)
        .selectExpr(
            "stop_id",
            f"{build_pair_count_sql(gap_ticks - 1)} AS low",
            f"{build_pair_count_sql(gap_ticks)} AS high",
        )
        .groupBy("stop_id")
        .agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
        .where("high > 0")
    )


def find_heavy_hitter_stops(
    observations: DataFrame,
    percent: float = HEAVY_HITTER_PERCENT,
    tolerance: float = HEAVY_HITTER_TOLERANCE,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Return every stop with at least ``percent`` % of all pairs, and none below half that share.

    The relative error of ``estimated_pairs`` is at most ``tolerance``. The guarantee is
    deterministic: stops are counted exactly if, and only if, their bounds from
    :func:`compute_pair_bounds` are too loose.
    """
    low = F.col("low").cast("double")
    high = F.col("high").cast("double")
    estimate = F.shiftright(F.col("low") + F.col("high"), 1)

    def sum_bounds() -> list[float]:
        return [total or 0.0 for total in bounds.agg(F.sum(low), F.sum(high)).first()]

    bounds = materialize(compute_pair_bounds(observations, max_gap_s))
    total_low, total_high = sum_bounds()
    meets_guarantee = (
        (200 * low >= percent * total_high)
        & (estimate <= (1 + tolerance) * low)
        & (estimate >= (1 - tolerance) * high)
    )
    # An exact count is enough to classify a stop once the total is known within a factor of two.
    widens_total_bounds = F.lit(total_high > 2 * total_low) & (high > 2 * low)
    stops_to_recount = bounds.where(
        (100 * high >= percent * total_low) & ~meets_guarantee | widens_total_bounds
    )
    if not stops_to_recount.isEmpty():
        stops = broadcast_if_small(stops_to_recount.select("stop_id"))
        timeline = build_pair_timeline(observations, max_gap_s, stops=stops)
        exact_counts = count_pairs_by_stop(
            timeline.withColumn("pairs", leader_pair_count(LINE_STOP_KEYS, max_gap_s))
        )
        exact_bounds = exact_counts.selectExpr(
            "stop_id", "collision_count AS low", "collision_count AS high"
        )
        bounds = materialize(bounds.join(stops, "stop_id", "anti").union(exact_bounds))
        total_low, _ = sum_bounds()
    heavy_hitters = bounds.where(100 * high >= percent * total_low)
    return heavy_hitters.select("stop_id", estimate.alias("estimated_pairs"))
