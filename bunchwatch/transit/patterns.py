"""Bunching broken down by line, vehicle type, time of day and threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import local_hour, local_weekday
from bunchwatch.operators.columns import all_not_null
from bunchwatch.session import estimate_num_tasks
from bunchwatch.transit.pairs import (
    LINE_STOP_KEYS,
    MAX_GAP_S,
    count_pairs,
    count_vehicle_pairs,
    build_pair_timeline,
    leader_pair_count,
    self_pair_count,
    vehicle_pair_count_columns,
)

LOCAL_ZONE = "Europe/Prague"
SWEPT_GAPS_S = (30, 60, 120, 180, 300, 600)

_SWEEP_REPORTS_PER_TASK = 200_000


def report_count_aggregates() -> list[Column]:
    """Return aggregates over vehicle pair counts: all at-stop reports and bunched reports.

    A report is bunched if it pairs with a different vehicle.
    """
    return [
        F.sum("reports").alias("at_stop_reports"),
        F.expr("sum(if(two_vehicle_pairs > 0, reports, 0))").alias("bunched_reports"),
    ]


def aggregate_by_line_and_type(
    observations: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Aggregate pairs, distinct vehicles and time range by stop, line and leader vehicle type."""
    return (
        count_pairs(observations, max_gap_s, keep=["bus", "bus_registr_num"])
        .where("pairs > 0")
        .fillna({"bus": "unknown"})
        .groupBy("stop_id", "bus_number", "bus")
        .agg(
            F.sum("pairs").alias("collision_count"),
            F.count_distinct("bus_registr_num").alias("vehicles"),
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
    )


def aggregate_by_local_hour(
    observations: DataFrame, timezone: str = LOCAL_ZONE, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Count at-stop reports and two-vehicle pairs per weekday and hour in ``timezone``."""
    return (
        count_vehicle_pairs(observations, max_gap_s)
        .where("observed_at IS NOT NULL")
        .groupBy(
            local_weekday("observed_at", timezone).alias("weekday"),
            local_hour("observed_at", timezone).alias("hour_of_day"),
        )
        .agg(*report_count_aggregates(), F.sum("two_vehicle_pairs").alias("pair_count"))
    )


def compute_bunching_rates(
    observations: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Compute the share of at-stop reports that pair with another vehicle, per line and stop."""
    return (
        count_vehicle_pairs(observations, max_gap_s)
        .where(all_not_null(*LINE_STOP_KEYS, "observed_at"))
        .groupBy(*LINE_STOP_KEYS)
        .agg(*report_count_aggregates())
        .withColumn(
            "bunched_share", F.col("bunched_reports") / F.col("at_stop_reports")
        )
    )


def count_cross_line_pairs(
    observations: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Count same-line and cross-line pairs per stop, using the same gap rule for both."""
    timeline = build_pair_timeline(
        observations.where("bus_number IS NOT NULL"), max_gap_s
    )
    return (
        # Apply the coarser window first so that the finer one reuses its shuffle.
        timeline.withColumn("meetings", leader_pair_count(["stop_id"], max_gap_s))
        .withColumn("pairs", leader_pair_count(LINE_STOP_KEYS, max_gap_s))
        .where("meetings > 0")
        .groupBy("stop_id")
        .agg(
            F.sum("pairs").alias("same_line_pairs"),
            F.expr("sum(meetings - pairs)").alias("cross_line_pairs"),
        )
    )


def sweep_thresholds(
    observations: DataFrame, gaps_s: Sequence[int] = SWEPT_GAPS_S
) -> DataFrame:
    """Compute pair counts, the affected stop count and the top stop per threshold in one pass.

    The observations are counted first to size the partitions, so each task sorts a bounded
    number of rows.
    """
    spark, gaps_s = observations.sparkSession, sorted(set(gaps_s))
    num_partitions = estimate_num_tasks(
        spark, observations.count(), _SWEEP_REPORTS_PER_TASK
    )
    timeline = (
        build_pair_timeline(
            observations, gaps_s[-1], both=["bus_registr_num"]
        ).repartition(num_partitions, "slot", *LINE_STOP_KEYS)
        # Compute self-pairs first so the second sort carries one value per threshold, not four.
        .withColumns({f"own_{gap}": self_pair_count(gap) for gap in gaps_s})
    )
    count_structs = []
    for gap in gaps_s:
        count_columns = vehicle_pair_count_columns(gap, F.col(f"own_{gap}"))
        struct_fields = [count.alias(name) for name, count in count_columns.items()]
        count_structs.append(F.struct(F.lit(gap).alias("max_gap_s"), *struct_fields))
    totals = (
        timeline.select("stop_id", "leaders", F.array(*count_structs).alias("counts"))
        .where("leaders > 0")
        .select("stop_id", F.inline("counts"))
        .where("pairs > 0")
        .groupBy("max_gap_s", "stop_id")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("two_vehicle_pairs").alias("two_vehicle_pairs"),
        )
        .groupBy("max_gap_s")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.sum("two_vehicle_pairs").alias("two_vehicle_pairs"),
            F.count("*").alias("stops"),
            F.expr("min_by(stop_id, struct(-pairs, stop_id))").alias("top_stop_id"),
        )
    )
    thresholds = spark.tvf.explode(F.lit(gaps_s)).toDF("max_gap_s")
    return thresholds.join(totals, "max_gap_s", "left").fillna(0)
