"""Streaming bunching detection. ``timely`` is a stream returned by ``with_watermark``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import (
    SECOND,
    max_gap_micros,
    gap_seconds,
    micros_between,
    within_gap,
)
from bunchwatch.operators.joins import (
    broadcast_if_small,
    explode_salts,
    compute_salt_counts,
    count_rows_per_key,
    assign_salt,
)
from bunchwatch.operators.timeline import assign_time_slots
from bunchwatch.streaming.timely import EVENT_TIME_COLUMN, with_watermark
from bunchwatch.transit.observations import is_at_stop
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S

# Maximum difference between a follower's expected and observed times. This bounds state
# retention, which an implausible delay could otherwise extend to days.
HORIZON_S = 3600


def is_follower_candidate(horizon_s: int = HORIZON_S) -> Column:
    """Check whether an observation has a next stop and is expected there within the horizon."""
    time_to_arrival = F.abs(micros_between("observed_at", "expected_at"))
    return F.col("next_stop_id").isNotNull() & (time_to_arrival <= horizon_s * SECOND)


def live_pairs(
    timely: DataFrame,
    crowded: DataFrame | None = None,
    max_gap_s: int = MAX_GAP_S,
    horizon_s: int = HORIZON_S,
) -> DataFrame:
    """Emit each leader-follower pair as soon as both of its reports have arrived.

    The time slot in the join key distributes a busy stop across partitions. Stops listed in
    ``crowded``, a saved result of :func:`find_skewed_stops`, are also salted; that table must not
    change for the lifetime of the checkpoint. The event-time range condition does not affect the
    result, but lets Spark evict old reports from the join state.
    """
    leaders, followers = _build_join_sides(timely, max_gap_s, horizon_s)
    join_keys = [*LINE_STOP_KEYS, "slot"]
    if crowded is not None and not crowded.isEmpty():
        crowded = broadcast_if_small(crowded)
        leaders = _salt_join_side(leaders, crowded, own="left", other="right")
        followers = _salt_join_side(followers, crowded, own="right", other="left")
        join_keys += ["left_stripe", "right_stripe"]

    followers = followers.select(
        *[F.col(name).alias(f"follower_{name}") for name in followers.columns]
    )
    state_retention = F.expr(f"INTERVAL {horizon_s + max_gap_s + 2} SECONDS")
    time_columns = ["observed_at", "follower_expected_at"]
    conditions = [
        *[F.col(key) == F.col(f"follower_{key}") for key in join_keys],
        F.col(f"follower_{EVENT_TIME_COLUMN}")
        > F.col(EVENT_TIME_COLUMN) - state_retention,
        F.col(f"follower_{EVENT_TIME_COLUMN}")
        < F.col(EVENT_TIME_COLUMN) + state_retention,
        within_gap(*time_columns, max_gap_s),
    ]
    return leaders.join(followers, conditions).select(
        F.col("record_id").alias("leader_record_id"),
        "follower_record_id",
        *LINE_STOP_KEYS,
        F.col("observed_at").alias("expected_departure1"),
        gap_seconds(*time_columns).alias("diff_seconds"),
    )


def find_skewed_stops(observations: DataFrame, rows_per_salt: int = 2_000) -> DataFrame:
    """Return the skewed line and stop keys in timely observations, with their salt counts.

    This only affects how :func:`live_pairs` is partitioned, not its output. Slot sizes are averaged
    with their row counts as weights, so one spike does not dictate a mostly quiet stop's salting.
    """
    join_sides = _build_join_sides(with_watermark(observations), MAX_GAP_S, HORIZON_S)
    slot_sizes = count_rows_per_key(
        *join_sides, [*LINE_STOP_KEYS, "slot"], matched_only=False
    )
    weighted_means = [
        F.expr(f"sum(pow({column}, 2)) / greatest(sum({column}), 1) AS {column}")
        for column in ("left_rows", "right_rows")
    ]
    mean_sizes = slot_sizes.groupBy(*LINE_STOP_KEYS).agg(*weighted_means)
    return compute_salt_counts(
        mean_sizes.where(F.greatest("left_rows", "right_rows") > rows_per_salt),
        rows_per_salt,
    )


def _build_join_sides(
    timely: DataFrame, max_gap_s: int, horizon_s: int
) -> tuple[DataFrame, DataFrame]:
    max_gap_us = max_gap_micros(max_gap_s)

    def build_side(
        condition: Column, stop_column: str, time_column: str, padding_us: int
    ) -> DataFrame:
        columns = [
            "record_id",
            "bus_number",
            f"{stop_column} AS stop_id",
            EVENT_TIME_COLUMN,
            time_column,
        ]
        df = timely.where(condition).selectExpr(
            *columns, f"unix_micros({time_column}) AS at"
        )
        return assign_time_slots(df, 2 * (max_gap_us + 1), padding_us, padding_us).drop(
            "at"
        )

    return (
        build_side(is_at_stop(), "last_stop_id", "observed_at", max_gap_us),
        build_side(is_follower_candidate(horizon_s), "next_stop_id", "expected_at", 0),
    )


def _salt_join_side(
    df: DataFrame, crowded: DataFrame, own: str, other: str
) -> DataFrame:
    salt_count_columns = ["left_stripes", "right_stripes"]
    return (
        df.join(crowded, LINE_STOP_KEYS, "left")
        .fillna(1, salt_count_columns)
        .withColumn(f"{own}_stripe", assign_salt(own, "record_id"))
        .withColumn(f"{other}_stripe", explode_salts(other))
        .drop(*salt_count_columns)
    )
