"""Bunching detection.

A *leader* is a report of a bus at a stop. A *follower* is any report on the same line whose next
stop is that stop. The two form a *pair* if the follower is expected to leave the stop at most
``max_gap_s`` whole seconds before or after the leader was observed there.

Pairs consist of reports, not buses: one encounter yields several pairs, duplicate reports
multiply them, and a bus pairs with its own approach reports. :func:`join_pairs` returns the
individual pairs. Code that only needs counts uses :func:`count_pairs`, whose cost is linear in
the number of reports.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import (
    MINUTE,
    add_seconds,
    floor_to,
    max_gap_micros,
    gap_seconds,
    parse_timestamp,
    within_gap,
)
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.joins import salted_join
from bunchwatch.operators.timeline import assign_time_slots, sum_within
from bunchwatch.transit.observations import is_at_stop

MAX_GAP_S = 180

# Join keys shared by both reports in a pair.
LINE_STOP_KEYS = ["bus_number", "stop_id"]

# Observation fields required for pairing.
PAIRING_FIELDS = [
    "bus_number",
    "bus_state",
    "last_stop_id",
    "next_stop_id",
    "observed_at",
    "expected_at",
]

_MIN_SLOT_LENGTH = 15 * MINUTE


def select_leaders(positions: DataFrame) -> DataFrame:
    """Select at-stop city positions, with the observation time as ``expected_departure1``."""
    observed_at = parse_timestamp(F.col("observed_at")).alias("expected_departure1")
    return positions.where(is_at_stop()).select(
        "bus_number",
        "bus_registr_num",
        "trip_id",
        "last_stop_id",
        "delay",
        observed_at,
        "bus_state",
    )


def select_followers(positions: DataFrame) -> DataFrame:
    """Select all city positions, with the expected next-stop departure as ``expected_departure2``."""
    passthrough_columns = [
        "bus_number",
        "bus_registr_num",
        "trip_id",
        "next_stop_id",
        "delay",
        "bus_state",
    ]
    time_columns = ["observed_at", "schedule_next_stop_departure"]
    return positions.select(
        *passthrough_columns,
        *[parse_timestamp(F.col(name)).alias(name) for name in time_columns],
    ).withColumn(
        "expected_departure2",
        add_seconds("schedule_next_stop_departure", F.col("delay")),
    )


def join_pairs(
    leaders: DataFrame,
    followers: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    exclude_same_vehicle: bool = False,
) -> DataFrame:
    """Join :func:`select_leaders` rows to :func:`select_followers` rows, returning one row per pair.

    The join keys are the line, the stop and a time slot as wide as the matching window. Reports
    far apart in time are never compared, so the cost stays proportional to the pairs returned.
    ``exclude_same_vehicle`` drops pairs whose vehicle ids are non-null and equal. Both inputs are
    read several times, so they should be materialized.
    """
    gap_micros = max_gap_micros(max_gap_s)
    slot_length = 2 * (gap_micros + 1)

    def prepare_join_side(df: DataFrame, stop_column: str, suffix: int) -> DataFrame:
        return df.selectExpr(
            "bus_number",
            f"{stop_column} AS stop_id",
            f"bus_registr_num AS bus_registr_num{suffix}",
            f"expected_departure{suffix}",
            f"unix_micros(expected_departure{suffix}) AS at",
        )

    leader_events = assign_time_slots(
        prepare_join_side(leaders, "last_stop_id", 1),
        slot_length,
        gap_micros,
        gap_micros,
    ).drop("at")
    follower_events = assign_time_slots(
        prepare_join_side(followers, "next_stop_id", 2), slot_length
    ).drop("at")
    time_columns = ["expected_departure1", "expected_departure2"]
    vehicle_columns = ["bus_registr_num1", "bus_registr_num2"]
    pairs = salted_join(
        leader_events, follower_events, [*LINE_STOP_KEYS, "slot"]
    ).where(within_gap(*time_columns, max_gap_s))
    if exclude_same_vehicle:
        pairs = pairs.where("(bus_registr_num1 = bus_registr_num2) IS NOT TRUE")
    return pairs.select(
        "bus_number",
        *vehicle_columns,
        "stop_id",
        *time_columns,
        gap_seconds(*time_columns).alias("diff_seconds"),
    )


def timeline_slot_length(max_gap_s: int = MAX_GAP_S) -> int:
    """Return the pair timeline's slot length: twice the gap, rounded up to a 15-minute multiple."""
    return _MIN_SLOT_LENGTH * math.ceil(
        2 * max_gap_micros(max_gap_s) / _MIN_SLOT_LENGTH
    )


def build_pair_timeline(
    observations: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    both: Sequence[str] = (),
    leader_only: Sequence[str] = (),
    stops: DataFrame | None = None,
) -> DataFrame:
    """Count observed ``leaders`` and expected ``followers`` per line, stop and timestamp.

    The result is a timeline bucketed into slots. Duplicates are aggregated into counts before the
    shuffle. Columns in ``both`` are kept for both roles, and those in ``leader_only`` for leaders.
    Leaders with a null line, stop or timestamp are retained so they can be counted as unpaired.
    If ``stops`` is given, all other stops are filtered out before the shuffle.
    """
    gap_micros = max_gap_micros(max_gap_s)
    slot_length = timeline_slot_length(max_gap_s)
    leader_events = observations.where(is_at_stop()).selectExpr(
        "bus_number",
        "last_stop_id AS stop_id",
        "unix_micros(observed_at) AS at",
        "true AS leads",
        *both,
        *leader_only,
    )
    follower_events = observations.where(
        all_not_null("bus_number", "next_stop_id")
    ).selectExpr(
        "bus_number",
        "next_stop_id AS stop_id",
        "unix_micros(expected_at) AS at",
        "false AS leads",
        *both,
    )
    events = leader_events.withColumn(
        "slot", floor_to(F.col("at"), slot_length)
    ).unionByName(
        assign_time_slots(follower_events, slot_length, gap_micros, gap_micros),
        allowMissingColumns=True,
    )
    return (
        (events if stops is None else events.join(stops, "stop_id", "semi"))
        .groupBy(*LINE_STOP_KEYS, "slot", "at", *both, *leader_only)
        .agg(
            F.expr("count_if(leads) AS leaders"),
            F.expr("count_if(NOT leads) AS followers"),
        )
    )


def leader_pair_count(
    match_keys: Sequence[str],
    max_gap_s: int = MAX_GAP_S,
    weight: Column | str = "followers",
) -> Column:
    """Count pairs between a pair timeline row's leaders and followers with equal ``match_keys``."""
    return F.col("leaders") * sum_within(weight, match_keys, max_gap_micros(max_gap_s))


def self_pair_count(max_gap_s: int = MAX_GAP_S) -> Column:
    """Count same-vehicle pairs per row of a timeline with vehicle ids, ignoring null ids."""
    has_vehicle_id = F.col("bus_registr_num").isNotNull().cast("int")
    return leader_pair_count(
        [*LINE_STOP_KEYS, "bus_registr_num"],
        max_gap_s,
        has_vehicle_id * F.col("followers"),
    )


def vehicle_pair_count_columns(
    max_gap_s: int = MAX_GAP_S, self_pairs: Column | None = None
) -> dict[str, Column]:
    """Return total, same-vehicle and two-vehicle pair counts for a timeline with vehicle ids.

    A pair with a null vehicle id counts towards neither ``self_pairs`` nor ``two_vehicle_pairs``.
    Pass ``self_pairs`` to reuse a precomputed :func:`self_pair_count` column.
    """
    has_vehicle_id = F.col("bus_registr_num").isNotNull().cast("int")
    followers_with_id = has_vehicle_id * F.col("followers")
    self_pairs = self_pair_count(max_gap_s) if self_pairs is None else self_pairs
    return {
        "pairs": leader_pair_count(LINE_STOP_KEYS, max_gap_s),
        "self_pairs": self_pairs,
        "two_vehicle_pairs": has_vehicle_id
        * leader_pair_count(LINE_STOP_KEYS, max_gap_s, followers_with_id)
        - self_pairs,
    }


def select_leader_rows(timeline: DataFrame) -> DataFrame:
    """Select a timeline's leader rows, with their ``reports`` count and ``observed_at`` time."""
    return (
        timeline.where("leaders > 0")
        .withColumns(
            {"observed_at": F.timestamp_micros("at"), "reports": F.col("leaders")}
        )
        .drop("slot", "at", "leaders", "followers")
    )


def count_pairs(
    observations: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    keep: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Count the ``pairs`` led by every at-stop report, without enumerating individual pairs.

    Each row aggregates the ``reports`` that share ``bus_number``, ``stop_id``, ``observed_at``
    and the ``keep`` columns. Reports pair only if they also match on the ``within`` columns.
    """
    timeline = build_pair_timeline(
        observations, max_gap_s, both=within, leader_only=keep
    )
    return select_leader_rows(
        timeline.withColumn(
            "pairs", leader_pair_count([*within, *LINE_STOP_KEYS], max_gap_s)
        )
    )


def count_vehicle_pairs(
    observations: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Count pairs as in :func:`count_pairs`, adding ``self_pairs`` and ``two_vehicle_pairs``."""
    timeline = build_pair_timeline(observations, max_gap_s, both=["bus_registr_num"])
    return select_leader_rows(
        timeline.withColumns(vehicle_pair_count_columns(max_gap_s))
    )
