"""Predict the risk that a bus will be bunched a few stops downstream.

A logistic regression combines features available on arrival (actual headway, scheduled headway and
the delays of this bus and the preceding one) with the line's bunching rate downstream of the stop.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import SECOND, micros_between, utc_day
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.session import materialize
from bunchwatch.transit.pairs import LINE_STOP_KEYS, MAX_GAP_S
from bunchwatch.transit.visits import (
    VISIT_KEYS,
    find_visits,
    first_observed_value,
    stops_ahead_window,
    with_headways,
)

STOPS_AHEAD = 3

# Smoothing strength: at this many examples, a stop's rate and the network rate have equal weight.
PRIOR_EXAMPLES = 20

_INTERCEPT = "intercept"
_LINE_STOP_TERM = "place"
_FOLDS = 5
_RIDGE = 0.003
_DELAY_SCALE_S = 300


def feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. All are bounded so outlier delays cannot dominate."""
    scheduled_headway_s = micros_between("previous_planned_at", "planned_at") / SECOND
    features = {
        "no_bus_ahead": F.col("headway_s").isNull(),
        "bunched": F.col("bunched"),
        "very_close": F.exp(-F.col("headway_s") / MAX_GAP_S),
        "close": F.exp(-F.col("headway_s") / (3 * MAX_GAP_S)),
        "timetabled_close": F.exp(-F.abs(scheduled_headway_s) / (3 * MAX_GAP_S)),
        "out_of_turn": scheduled_headway_s < 0,
        "delay": F.tanh(F.col("delay") / _DELAY_SCALE_S),
        "delay_ahead": F.tanh(F.col("previous_delay") / _DELAY_SCALE_S),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def build_examples(
    observations_df: DataFrame, stops_ahead: int = STOPS_AHEAD
) -> DataFrame:
    """Build features and the ``bunched_ahead`` label for each visit.

    Only visits whose run is observed again ``stops_ahead`` stops later are included. Features use
    only the first observation of the visit and of the preceding visit.
    """
    visits_df = find_visits(
        observations_df, first_observed_value("last_arrival").alias("planned_at")
    )
    return (
        with_headways(visits_df, "delay", "planned_at")
        .withColumn(
            "bunched_ahead", F.max("bunched").over(stops_ahead_window(stops_ahead))
        )
        .where("bunched_ahead IS NOT NULL")
        .select(
            *VISIT_KEYS,
            *[value.alias(name) for name, value in feature_columns().items()],
            "bunched_ahead"
        )
    )


def train(train_df: DataFrame) -> DataFrame:
    """Fit the model and return a log-odds ``weight`` per ``term`` and per line and stop.

    The line-stop bunching rate is a target encoding. Training uses out-of-fold rates, with folds
    split by day, because target leakage would otherwise make the regression heavily overweight it.
    """
    feature_names = list(feature_columns())
    fold = F.pmod(F.unix_date(utc_day("trip_start")), F.lit(_FOLDS)).alias("fold")
    label = F.col("bunched_ahead").cast("double").alias("label")
    train_df = materialize(
        train_df.select(*LINE_STOP_KEYS, *feature_names, fold, label)
    )
    folds_df = materialize(
        train_df.groupBy(*LINE_STOP_KEYS, "fold").agg(
            F.count("*").alias("fold_size"), F.sum("label").alias("fold_hits")
        )
    )
    sum_exprs = [F.sum("fold_size").alias("size"), F.sum("fold_hits").alias("hits")]
    line_stops_df = folds_df.groupBy(*LINE_STOP_KEYS).agg(*sum_exprs)
    num_examples, num_positives = (
        value or 0 for value in folds_df.agg(*sum_exprs).first()
    )
    base_rate = (num_positives + 1) / (num_examples + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    def target_encode(num_examples: Column, num_positives: Column) -> Column:
        rate = (num_positives + PRIOR_EXAMPLES * base_rate) / (
            num_examples + PRIOR_EXAMPLES
        )
        return F.log(rate / (1 - rate)) - base_log_odds

    weights = dict.fromkeys([*feature_names, _LINE_STOP_TERM], 0.0) | {
        _INTERCEPT: base_log_odds
    }
    if 0 < num_positives < num_examples:
        oof_encoding = target_encode(
            F.expr("size - fold_size"), F.expr("hits - fold_hits")
        )
        oof_df = folds_df.join(line_stops_df, LINE_STOP_KEYS).select(
            *LINE_STOP_KEYS, "fold", oof_encoding.alias(_LINE_STOP_TERM)
        )
        encoded_df = train_df.join(
            broadcast_if_small(materialize(oof_df)), [*LINE_STOP_KEYS, "fold"]
        )
        weights = _fit_regression(encoded_df, [*feature_names, _LINE_STOP_TERM])

    line_stop_weight = weights.pop(_LINE_STOP_TERM) * target_encode(
        F.col("size"), F.col("hits")
    )
    term_weights = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(weights.values()))
    )
    line_stop_weights_df = line_stops_df.select(
        F.lit(_LINE_STOP_TERM).alias("term"),
        *LINE_STOP_KEYS,
        line_stop_weight.alias("weight")
    )
    return line_stop_weights_df.unionByName(
        train_df.sparkSession.tvf.explode(term_weights).toDF("term", "weight"),
        allowMissingColumns=True,
    )


def _fit_regression(df: DataFrame, terms: list[str]) -> dict[str, float]:
    vectors_df = materialize(
        df.select("label", array_to_vector(F.array(*terms)).alias("features"))
    )
    model = LogisticRegression(regParam=_RIDGE, tol=1e-4, family="binomial").fit(
        vectors_df
    )
    weights = dict(zip(terms, map(float, model.coefficients), strict=True))
    return weights | {_INTERCEPT: model.intercept}


def predict(model_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add a ``risk`` probability to ``df``, which must have the line, stop and feature columns."""
    is_line_stop = F.col("term") == _LINE_STOP_TERM
    # Safe to collect: one row per feature, plus one for the intercept.
    weights = {row.term: row.weight for row in model_df.where(~is_line_stop).collect()}
    log_odds = F.coalesce("weight", F.lit(0.0)) + weights.pop(_INTERCEPT)
    for name, weight in sorted(weights.items()):
        log_odds += weight * F.col(name)
    return df.join(
        model_df.where(is_line_stop).drop("term"), LINE_STOP_KEYS, "left"
    ).select(*df.columns, (1 / (1 + F.exp(-log_odds))).alias("risk"))
