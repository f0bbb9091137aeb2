"""Aggregate report pairs into two-vehicle bunching incidents and multi-vehicle platoons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.functions.instants import (
    SECOND,
    floor_to,
    max_gap_micros,
    micros_to_seconds,
)
from bunchwatch.operators.graph import connected_components
from bunchwatch.operators.joins import join_totals, salted_join
from bunchwatch.operators.timeline import (
    earliest_following,
    latest_preceding,
    sum_within,
)
from bunchwatch.session import materialize
from bunchwatch.transit.observations import filter_not_null
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S, build_pair_timeline

INCIDENT_BREAK_S = 600

# Number of time buckets per maximum gap when joining leaders to candidate followers.
_BUCKETS_PER_GAP = 2

_VEHICLE_PAIR_KEYS = [*LINE_STOP_KEYS, "vehicle_low", "vehicle_high"]


def find_incidents(
    observations: DataFrame, max_gap_s: int = MAX_GAP_S, break_s: int = INCIDENT_BREAK_S
) -> DataFrame:
    """Return one row per incident between two known vehicles at a stop, whichever of them leads.

    Pairs are sessionized by leader time: a gap longer than ``break_s`` starts a new incident.
    """
    break_us = break_s * SECOND
    # Leaders in the same break-length time bucket always share an incident, so pre-aggregate
    # them. This limits each window partition to one row per time bucket.
    buckets = (
        _count_pairs_by_vehicles(observations, max_gap_s)
        .groupBy(
            *_VEHICLE_PAIR_KEYS, floor_to(F.col("at"), break_us + 1).alias("stretch")
        )
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.sum("pairs").alias("pairs"),
            F.min("closest").alias("closest"),
        )
    )
    window_spec = Window.partitionBy(*_VEHICLE_PAIR_KEYS).orderBy("stretch")
    inactivity_gap = F.col("first") - F.lag("last").over(window_spec)
    return (
        buckets.withColumn("resumes", inactivity_gap > break_us)
        .withColumn("incident", F.count_if("resumes").over(window_spec))
        .groupBy(*_VEHICLE_PAIR_KEYS, "incident")
        .agg(
            F.timestamp_micros(F.min("first")).alias("started_at"),
            F.timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("pairs").alias("pair_count"),
            micros_to_seconds(F.min("closest")).alias("closest_seconds"),
        )
        .drop("incident")
    )


def join_candidate_followers(timeline: DataFrame, max_gap_us: int) -> DataFrame:
    """Join each ``leader`` timestamp to every ``follower`` that may be within ``max_gap_us``.

    ``timeline`` should be materialized. A short time bucket in the join key limits false positives.
    """
    bucket_us = (max_gap_us + 1) // _BUCKETS_PER_GAP
    at = F.col("at")
    slot_keys = [*LINE_STOP_KEYS, "slot"]
    leaders = timeline.where("leaders > 0").select(
        *slot_keys,
        floor_to(at, bucket_us).alias("step"),
        at,
        F.expr("bus_registr_num AS leader"),
        "leaders",
    )
    buckets = F.sequence(
        floor_to(F.col("since"), bucket_us), "until", F.lit(bucket_us).cast("long")
    )
    follower_ranges = (
        timeline.where("followers > 0")
        .groupBy(*slot_keys, F.col("bus_registr_num").alias("follower"))
        .agg(
            (F.min(at) - max_gap_us).alias("since"),
            (F.max(at) + max_gap_us).alias("until"),
        )
        .withColumn("step", F.explode(buckets))
    )
    return salted_join(leaders, follower_ranges, [*slot_keys, "step"]).drop("step")


def _count_pairs_by_vehicles(observations: DataFrame, max_gap_s: int) -> DataFrame:
    """Compute the ``pairs`` count and ``closest`` gap per leader timestamp and follower vehicle.

    Leaders are joined to candidate vehicles rather than to their individual reports. Pairs are
    then counted with a window over each follower's timeline.
    """
    max_gap_us = max_gap_micros(max_gap_s)
    with_vehicle = observations.where("bus_registr_num IS NOT NULL")
    timeline = materialize(
        build_pair_timeline(with_vehicle, max_gap_s, both=["bus_registr_num"])
    )
    followers = timeline.where("followers > 0").selectExpr(
        *LINE_STOP_KEYS,
        "slot",
        "at",
        "bus_registr_num AS follower",
        "followers",
        "at AS expected",
    )
    candidates = (
        join_candidate_followers(timeline, max_gap_us)
        .where("leader != follower AND at BETWEEN since AND until")
        .drop("since", "until")
    )
    keys = [*LINE_STOP_KEYS, "follower"]
    at = F.col("at")
    prev_expected = latest_preceding("expected", keys)
    next_expected = earliest_following("expected", keys)
    min_gap = F.least(at - prev_expected, next_expected - at)
    return (
        candidates.unionByName(followers, allowMissingColumns=True)
        .select(
            *LINE_STOP_KEYS,
            "at",
            F.least("leader", "follower").alias("vehicle_low"),
            F.greatest("leader", "follower").alias("vehicle_high"),
            (F.col("leaders") * sum_within("followers", keys, max_gap_us)).alias(
                "pairs"
            ),
            min_gap.alias("closest"),
        )
        .where("pairs > 0")
    )


def find_platoons(observations: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Group runs (trip id and start time) into platoons, the connected components of paired runs.

    A platoon is identified by its earliest run. Runs that pair with no other run are excluded.
    """
    components = connected_components(_build_run_edges(observations, max_gap_s))
    sizes = materialize(
        components.groupBy("component").agg(F.count("*").alias("platoon_size"))
    )
    return join_totals(components, sizes, "component", "platoon_size").selectExpr(
        "node.trip_id",
        "node.trip_start",
        "component.trip_id AS platoon_trip_id",
        "component.trip_start AS platoon_start",
        "platoon_size",
    )


def _build_run_edges(observations: DataFrame, max_gap_s: int) -> DataFrame:
    """Build a sparse edge list of runs with the same connected components as the full pair graph.

    Each report is linked only to the nearest preceding and following report of the opposite role.
    These edges form a path between the two reports of any pair, and each edge on that path is
    also a valid pair because it spans less time.
    """
    run_keys = ["trip_start", "trip_id"]
    timeline = build_pair_timeline(
        filter_not_null(observations, *run_keys), max_gap_s, both=run_keys
    )
    event = F.struct("at", F.struct(*run_keys).alias("run"))
    is_leader = F.col("leaders") > 0
    is_follower = F.col("followers") > 0
    leader = F.when(is_leader, event)
    follower = F.when(is_follower, event)
    # The path requires a total order of reports, so leaders sort first when timestamps tie.
    neighbors = [
        F.when(is_leader, latest_preceding(follower, LINE_STOP_KEYS, strictly=True)),
        F.when(is_leader, earliest_following(follower, LINE_STOP_KEYS)),
        F.when(is_follower, latest_preceding(leader, LINE_STOP_KEYS)),
        F.when(is_follower, earliest_following(leader, LINE_STOP_KEYS, strictly=True)),
    ]
    return (
        timeline.select(
            "at", F.struct(*run_keys).alias("a"), F.array(*neighbors).alias("partners")
        )
        .withColumn("partner", F.explode("partners"))
        .where(F.abs(F.col("partner.at") - F.col("at")) <= max_gap_micros(max_gap_s))
        .selectExpr("a", "partner.run AS b")
    )
