"""Predict a bus's travel time to a downstream stop.

The detector assumes a constant delay, so that travel time equals the scheduled time. In practice,
buses consistently lose or gain time on particular road segments. The model learns the median excess
over the schedule at three levels: network, stop and line-stop. Medians minimise absolute error and
are robust to outliers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import SECOND, micros_between
from bunchwatch.transit.pairs import LINE_STOP_KEYS
from bunchwatch.transit.visits import VISIT_KEYS, stops_ahead_window

STOPS_AHEAD = 3
MAX_RIDE_S = 3600

# At this many examples, a level's median and the coarser estimate have equal weight.
PRIOR_EXAMPLES = 5

# The approximate median has a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 1000

# Grouping keys for each model level, from coarsest to finest.
_LEVELS = {"network": [], "stop": ["stop_id"], "line": LINE_STOP_KEYS}


def examples(visits_df: DataFrame, stops_ahead: int = STOPS_AHEAD) -> DataFrame:
    """Compute ``actual_s`` and ``scheduled_s`` per visit for its run's next ``stops_ahead`` stops."""
    target = F.min(F.struct("stop_id", "arrived_at", "due_at")).over(
        stops_ahead_window(stops_ahead)
    )
    return (
        visits_df.withColumn("target", target)
        .select(
            *VISIT_KEYS,
            (micros_between("arrived_at", "target.arrived_at") / SECOND).alias(
                "actual_s"
            ),
            (micros_between("due_at", "target.due_at") / SECOND).alias("scheduled_s"),
        )
        .where("actual_s > 0 AND scheduled_s > 0")
        .where(F.greatest("actual_s", "scheduled_s") <= MAX_RIDE_S)
    )


def train(train_df: DataFrame) -> DataFrame:
    """Fit the model and return the median ``excess_s`` and ``examples`` count at each level."""
    level = (
        F.when(F.grouping("stop_id") == 1, "network")
        .when(F.grouping("bus_number") == 1, "stop")
        .otherwise("line")
    )
    return train_df.groupingSets(list(_LEVELS.values()), *LINE_STOP_KEYS).agg(
        level.alias("level"),
        F.percentile_approx(F.expr("actual_s - scheduled_s"), 0.5, _ACCURACY).alias(
            "excess_s"
        ),
        F.count("*").alias("examples"),
    )


def predict(model_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_s`` using only each row's line, stop and ``scheduled_s``.

    Each level adjusts the estimate towards its median, weighted by its example count. Unseen stops
    fall back to the network-wide excess, and an empty model predicts the scheduled time.
    """
    network_row = model_df.where("level = 'network'").first()
    scored_df = df.withColumn(
        "estimate", F.lit(network_row.excess_s if network_row else 0.0)
    )
    weight = F.col("examples") / (F.col("examples") + PRIOR_EXAMPLES)
    adjustment = F.coalesce(
        weight * (F.col("excess_s") - F.col("estimate")), F.lit(0.0)
    )
    for level, keys in _LEVELS.items():
        if keys:
            medians_df = model_df.where(F.col("level") == level).select(
                *keys, "excess_s", "examples"
            )
            scored_df = (
                scored_df.join(medians_df, keys, "left")
                .withColumn("estimate", F.col("estimate") + adjustment)
                .drop("excess_s", "examples")
            )
    scheduled = F.col("scheduled_s")
    predicted = F.greatest(scheduled + F.col("estimate"), scheduled / 4)
    return scored_df.select(*df.columns, predicted.alias("predicted_s"))
