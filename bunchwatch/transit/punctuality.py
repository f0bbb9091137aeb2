"""Delay metrics per line and per run, and the accuracy of delay-based departure predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import gap_seconds
from bunchwatch.operators.quantiles import exact_quantiles, histogram, median
from bunchwatch.transit.observations import filter_not_null, is_at_stop
from bunchwatch.transit.pairs import MAX_GAP_S
from bunchwatch.transit.visits import RUN_KEYS, VISIT_KEYS, find_visits

ON_TIME_S = 180


def compute_punctuality_by_level(
    observations: DataFrame, on_time_s: int = ON_TIME_S
) -> DataFrame:
    """Count early, on-time and late at-stop records per line, operator and ``feed``."""
    line_keys = ["feed", "operator", "bus_number"]
    delay = F.col("delay")
    counts = {
        "reports": F.count("*"),
        "early": F.count_if(delay < 0),
        "on_time": F.count_if(delay.between(0, on_time_s)),
        "late": F.count_if(delay > on_time_s),
    }
    level = (
        F.when(F.grouping("operator") == 1, "feed")
        .when(F.grouping("bus_number") == 1, "operator")
        .otherwise("line")
    )
    return (
        observations.where(is_at_stop() & delay.isNotNull())
        .select(*line_keys, "record_id", "delay")
        .distinct()
        .fillna("unknown", subset=line_keys)
        .groupBy(*line_keys)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.sum(delay).alias("total"),
        )
        .groupingSets([line_keys, line_keys[:2], line_keys[:1]], *line_keys)
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in counts],
            (F.sum("total") / F.sum("reports")).alias("mean_delay_s"),
        )
        .fillna("all", subset=line_keys)
        .select("level", *line_keys, *counts, "mean_delay_s")
    )


def summarise_runs(observations: DataFrame) -> DataFrame:
    """Summarise the observed time range, stops served and delays per ``feed``, trip and start."""
    run_keys = ["trip_start", "trip_id", "feed"]
    served = F.when(is_at_stop(), F.col("last_sequence")).alias("served")
    delay_record = F.when(
        F.col("delay").isNotNull(), F.struct("observed_at", "record_id", "delay")
    )
    return (
        filter_not_null(observations, "trip_id", "trip_start", "observed_at")
        .select(
            *run_keys,
            "record_id",
            "observed_at",
            "bus_registr_num",
            "delay",
            "is_canceled",
            served,
        )
        .distinct()
        # Two distinct counts triple the rows, so pre-aggregate to reduce their input.
        .groupBy(*run_keys, "bus_registr_num", "served")
        .agg(
            F.count("*").alias("reports"),
            F.min("observed_at").alias("first_seen_at"),
            F.max("observed_at").alias("last_seen_at"),
            F.min(delay_record).alias("first"),
            F.max(delay_record).alias("last"),
            F.max("delay").alias("max_delay"),
            F.count_if("is_canceled").alias("cancellations"),
        )
        .groupBy(*run_keys)
        .agg(
            F.sum("reports").alias("reports"),
            F.count_distinct("bus_registr_num").alias("vehicles"),
            F.count_distinct("served").alias("stops_served"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.min("first")["delay"].alias("first_delay"),
            F.max("last")["delay"].alias("last_delay"),
            F.max("max_delay").alias("max_delay"),
            (F.sum("cancellations") > 0).alias("canceled"),
        )
        .selectExpr("feed", "trip_id", "* EXCEPT (feed, trip_id)")
    )


def compute_departure_errors(
    observations: DataFrame, tolerance_s: int = MAX_GAP_S
) -> DataFrame:
    """Compare schedule plus delay with the bus's last-seen time at its next stop, per line."""
    rename_map = {"next_stop_id": "stop_id", "next_sequence": "stop_sequence"}
    predictions = (
        filter_not_null(observations, *RUN_KEYS, *rename_map, "expected_at")
        .withColumnsRenamed(rename_map)
        .groupBy(*VISIT_KEYS, "expected_at")
        .count()
    )
    error_hist = histogram(
        predictions.join(find_visits(observations), VISIT_KEYS),
        ["bus_number"],
        gap_seconds("expected_at", "last_seen_at"),
        weight="count",
    )
    abs_error = F.abs("value")
    weight = F.col("weight")
    tolerance_col = f"within_{tolerance_s}"
    totals = error_hist.groupBy("bus_number").agg(
        F.sum(weight).alias("predictions"),
        F.sum(F.when(abs_error <= tolerance_s, weight).otherwise(0)).alias(
            tolerance_col
        ),
        (F.sum(abs_error.cast("double") * weight) / F.sum(weight)).alias(
            "mean_abs_error_s"
        ),
    )
    medians = exact_quantiles(
        error_hist, ["bus_number"], 3600, {"median_error_s": median}
    )
    return totals.join(medians, "bus_number").select(
        "bus_number", "predictions", tolerance_col, "median_error_s", "mean_abs_error_s"
    )
