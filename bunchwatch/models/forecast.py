"""Forecast bunched pairs per stop for each service hour of the next week.

Lines are recorded intermittently, so an hour with no pairs usually means missing data. Training
and evaluation therefore use only a stop's *recorded* hours: those with an at-stop observation.

The forecast is the stop's level multiplied by a network-wide seasonal factor for the local hour of
day. Bunching is bursty, so both estimates use shrinkage. Levels shrink towards the network mean,
more strongly for stops with fewer recorded hours (Bühlmann credibility). Seasonality is scaled by
how well the estimate from odd days predicts even days, and vice versa.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import HOUR, WEEK, floor_to, local_hour, utc_day
from bunchwatch.operators.columns import all_not_null
from bunchwatch.session import materialize
from bunchwatch.transit.pairs import LINE_STOP_KEYS, count_pairs
from bunchwatch.transit.patterns import LOCAL_ZONE

_DAY_HOURS = range(24)


def recorded_hours(observations_df: DataFrame) -> range:
    """Return hour starts, in epoch microseconds, from the first to the last ``received_at``.

    Uses the broker timestamp because vehicle clocks can be off by decades.
    """
    hour = floor_to(F.unix_micros("received_at"), HOUR)
    first, last = observations_df.agg(F.min(hour), F.max(hour)).first()
    return range(0, 0, HOUR) if first is None else range(first, last + HOUR, HOUR)


def count_hourly_pairs(observations_df: DataFrame) -> DataFrame:
    """Return ``collision_count`` per stop and recorded ``hour_start``, including zero counts."""
    hour = F.timestamp_micros(floor_to(F.unix_micros("observed_at"), HOUR))
    return (
        count_pairs(observations_df)
        .where(all_not_null(*LINE_STOP_KEYS, "observed_at"))
        .groupBy(hour.alias("hour_start"), "stop_id")
        .agg(F.sum("pairs").alias("collision_count"))
    )


def forecast_next_week(
    hourly_df: DataFrame, history: range, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Forecast ``expected_pairs`` for the 168 hours after ``history``, per stop recorded in it."""
    day_parity = F.pmod(F.unix_date(utc_day("hour_start")), F.lit(2))
    pairs = F.col("collision_count")
    stop_hour_stats_df = materialize(
        hourly_df.where(_in_hour_range(history))
        .groupBy(
            "stop_id",
            day_parity.alias("half"),
            local_hour("hour_start", timezone).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("hours"),
            F.sum(pairs.cast("double")).alias("pairs"),
            F.sum(pairs**2).alias("squares"),
        )
    )
    levels_df = _compute_stop_levels(stop_hour_stats_df)
    # Safe to collect: two folds (odd and even days) of 24 hours give at most 48 rows.
    fold_stats = (
        stop_hour_stats_df.join(levels_df, "stop_id")
        .groupBy("half", "hour_of_day")
        .agg(
            F.expr("sum(pairs) AS pairs"),
            F.expr("sum(level * hours) AS expected"),
            F.expr("sum(level * (pairs - level * hours)) AS surplus"),
            F.expr("sum(level * level * hours) AS weight"),
        )
        .collect()
    )
    shrinkage = _fit_shrinkage_factor(fold_stats)
    seasonality = F.lit(
        [1 + shrinkage * deviation for deviation in _hourly_seasonality(fold_stats)]
    )
    hour_start = F.timestamp_micros(
        F.lit(history.stop) + F.col("ahead").cast("long") * HOUR
    )
    return levels_df.withColumn(
        "ahead", F.explode(F.lit(list(range(WEEK // HOUR))))
    ).select(
        "stop_id",
        hour_start.alias("hour_start"),
        (F.col("level") * F.get(seasonality, local_hour(hour_start, timezone))).alias(
            "expected_pairs"
        ),
    )


def backtest(
    hourly_df: DataFrame, history: range, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Evaluate the forecast and two baselines, holding out the last week of ``history``.

    Every recorded stop-hour is scored, and all methods predict 0 for stops first seen in the
    holdout week. The baselines are the stop's mean and a seasonal naive forecast, which repeats the
    same hour of the previous week and falls back to the mean if that hour was not recorded.
    ``rmse`` and ``bias`` are in pairs per stop-hour.
    """
    hourly_df = materialize(hourly_df)
    join_keys = ["stop_id", "hour_start"]
    train_hours = history[: -(WEEK // HOUR)]
    holdout_hours = history[-(WEEK // HOUR) :]
    previous_week_df = hourly_df.where(_in_hour_range(train_hours)).select(
        "stop_id",
        F.timestamp_micros(F.unix_micros("hour_start") + WEEK).alias("hour_start"),
        F.col("collision_count").alias("repeated"),
    )
    stop_means_df = (
        hourly_df.where(_in_hour_range(train_hours))
        .groupBy("stop_id")
        .agg(F.avg("collision_count").alias("stop_mean"))
    )
    error = F.coalesce("predicted", F.lit(0)) - F.col("collision_count")
    return (
        hourly_df.where(_in_hour_range(holdout_hours))
        .join(forecast_next_week(hourly_df, train_hours, timezone), join_keys, "left")
        .join(previous_week_df, join_keys, "left")
        .join(stop_means_df, "stop_id", "left")
        .selectExpr(
            "*", "expected_pairs AS forecast", "nvl(repeated, stop_mean) AS week_before"
        )
        .unpivot(
            "collision_count",
            ["forecast", "week_before", "stop_mean"],
            "method",
            "predicted",
        )
        .groupBy("method")
        .agg(
            F.count("*").alias("stop_hours"),
            F.sum("collision_count").alias("pairs"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )


def _in_hour_range(hours: range) -> Column:
    return F.unix_micros("hour_start").between(hours.start, hours.stop - 1)


def _compute_stop_levels(stop_hour_stats_df: DataFrame) -> DataFrame:
    """Estimate each stop's credibility-weighted ``level``, in pairs per recorded hour."""
    stop_totals_df = stop_hour_stats_df.groupBy("stop_id").agg(
        *[F.sum(name).alias(name) for name in ("hours", "pairs", "squares")]
    )
    mean, total_var, within_var = (
        value or 0.0
        for value in stop_totals_df.selectExpr(
            "try_divide(sum(pairs), sum(hours)) AS mean",
            "try_divide(sum(squares), sum(hours)) - mean * mean",
            "try_divide(sum(squares - pairs * pairs / hours), sum(hours - 1))",
        ).first()
    )
    signal = max(total_var - within_var, 0.0) * F.col("hours")
    credibility = F.coalesce(F.try_divide(signal, signal + within_var), F.lit(0.0))
    stop_mean = F.col("pairs") / F.col("hours")
    return stop_totals_df.select(
        "stop_id", (mean + credibility * (stop_mean - mean)).alias("level")
    )


def _hourly_seasonality(fold_stats: list) -> list[float]:
    """Return each hour of day's relative deviation from the levels, smoothed over adjacent hours."""

    def weighted_sum(hour: int, field: str) -> float:
        weights = {hour: 2, (hour - 1) % 24: 1, (hour + 1) % 24: 1}
        return sum(weights.get(row.hour_of_day, 0) * row[field] for row in fold_stats)

    totals = [
        (weighted_sum(hour, "pairs"), weighted_sum(hour, "expected"))
        for hour in _DAY_HOURS
    ]
    return [pairs / expected - 1 if expected else 0.0 for pairs, expected in totals]


def _fit_shrinkage_factor(fold_stats: list) -> float:
    """Fit the least-squares factor in [0, 1] for predicting a fold from the other's seasonality."""
    oof_effects = [
        _hourly_seasonality([row for row in fold_stats if row.half != fold])
        for fold in (0, 1)
    ]
    numerator = sum(
        oof_effects[row.half][row.hour_of_day] * row.surplus for row in fold_stats
    )
    denominator = sum(
        oof_effects[row.half][row.hour_of_day] ** 2 * row.weight for row in fold_stats
    )
    return min(max(numerator / denominator, 0.0), 1.0) if denominator else 0.0
