"""Bunching hotspots: pair counts, rankings and name lookups for stops.

``pair_counts`` is the output of :func:`bunchwatch.transit.pairs.count_pairs`, and ``stop_counts``
is the output of :func:`count_pairs_by_stop`.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunchwatch.functions.instants import week_start, utc_day
from bunchwatch.operators.ranking import rank_rows, top_per_group
from bunchwatch.session import materialize
from bunchwatch.transit.pairs import LINE_STOP_KEYS, leader_pair_count
from bunchwatch.transit.stops import get_primary_groups

TOP_STOPS = 10


def hotspot_sort_order() -> list[Column]:
    """Return the sort order for all rankings: pair count descending, with ties broken by stop id."""
    return [F.desc("collision_count"), F.asc("stop_id")]


def count_pairs_by_stop(pair_counts: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Sum pairs into ``collision_count`` per stop and ``extra_keys``, omitting zero counts."""
    return (
        pair_counts.where("pairs > 0")
        .groupBy(*extra_keys, "stop_id")
        .agg(F.sum("pairs").alias("collision_count"))
    )


def top_stops(stop_counts: DataFrame, k: int = TOP_STOPS) -> DataFrame:
    """Return the top ``k`` stops by pair count."""
    return stop_counts.orderBy(*hotspot_sort_order()).limit(k)


def rank_top_stops_by(
    stop_counts: DataFrame, key: str, k: int = TOP_STOPS
) -> DataFrame:
    """Return the top ``k`` stops by pair count per ``key``, with their rank as ``place``."""
    ranked = top_per_group(stop_counts, [key], hotspot_sort_order(), k, "place")
    return ranked.select(key, "place", "stop_id", "collision_count")


def rank_daily_top_stops(timeline: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Rank the top stops per day of a day-partitioned pair timeline, optionally for one ``day``."""
    filtered_timeline = timeline if day is None else timeline.where(F.col("day") == day)
    pair_counts = filtered_timeline.withColumn(
        "pairs", leader_pair_count(LINE_STOP_KEYS)
    )
    return rank_top_stops_by(count_pairs_by_stop(pair_counts, "day"), "day")


def join_stop_names(
    hotspots: DataFrame, stop_names: DataFrame, keep_unnamed: bool = False
) -> DataFrame:
    """Join ranked stops to names from :func:`~bunchwatch.transit.stops.build_stop_name_lookup`.

    A stop appears once per matching lookup row. Unmatched stops are dropped unless
    ``keep_unnamed`` is set.
    """
    lookup = stop_names.withColumnRenamed("station_id", "stop_id")
    named_stops = hotspots.join(lookup, "stop_id", "left" if keep_unnamed else "inner")
    return named_stops.select("stop_id", "stop_name", "collision_count")


def count_pairs_by_group(stop_counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum pairs per catalog group across all its platforms, matching on any of their ids."""
    return (
        stop_counts.join(get_primary_groups(groups, all_ids=True), "stop_id")
        .groupBy("group_no", "stop_name")
        .agg(
            F.count("*").alias("platforms"),
            F.sum("collision_count").alias("collision_count"),
        )
    )


def rank_with_and_without_self_pairs(vehicle_pair_counts: DataFrame) -> DataFrame:
    """Rank all stops by pair count, both including and excluding same-vehicle pairs."""
    measures = ["collision_count", "self_pairs", "other_pairs"]
    scores = (
        vehicle_pair_counts.where("pairs > 0")
        .groupBy("stop_id")
        .agg(
            F.sum("pairs").alias("collision_count"),
            F.sum("self_pairs").alias("self_pairs"),
        )
        .withColumn("other_pairs", F.col("collision_count") - F.col("self_pairs"))
        .selectExpr(
            "*",
            "stack(2, 'all', collision_count, 'other', other_pairs) AS (basis, score)",
        )
    )
    return (
        rank_rows(scores, ["basis"], [F.desc("score"), "stop_id"], "rank")
        .groupBy("stop_id", *measures)
        .agg(
            F.expr("int(max(rank) FILTER (WHERE basis = 'all')) AS rank_all"),
            F.expr("int(max(rank) FILTER (WHERE basis = 'other')) AS rank_other"),
        )
    )


def compute_weekly_change(pair_counts: DataFrame) -> DataFrame:
    """Compute each stop's weekly pair count and week-over-week change.

    Covers every week in which any stop has a pair, filling a stop's missing weeks with 0. The
    change is null if no stop had a pair in the previous week.
    """
    weekly_counts = materialize(
        count_pairs_by_stop(
            pair_counts, week_start(utc_day("observed_at")).alias("week_start")
        )
    )
    # The list of weeks is bounded by the date range, not by the data volume.
    weeks = weekly_counts.agg(F.collect_set("week_start")).scalar()
    zero_counts = (
        weekly_counts.select("stop_id")
        .distinct()
        .select("stop_id", weeks.alias("weeks"))
        .selectExpr("stop_id", "explode(weeks) AS week_start", "0 AS collision_count")
    )
    previous_week = (
        Window.partitionBy("stop_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_counts.unionByName(zero_counts)
        .groupBy("stop_id", "week_start")
        .agg(F.sum("collision_count").alias("collision_count"))
        .withColumn(
            "change",
            F.col("collision_count") - F.sum("collision_count").over(previous_week),
        )
    )
