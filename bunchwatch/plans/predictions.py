"""Jobs that train and apply models using historical data."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.models import bunching_risk, forecast, ride_time, stop_clusters
from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.inputs import load_city_observations, load_city_visits
from bunchwatch.session import materialize
from bunchwatch.sources.messages import CITY
from bunchwatch.sources.tables import DataDir, read_records
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit.observations import records_to_observations, prefilter_at_stop
from bunchwatch.transit.pairs import PAIRING_FIELDS, count_vehicle_pairs
from bunchwatch.transit.visits import VISIT_KEYS, find_visits

RISK_MODEL_TABLE = "bunching_risk_weights"
RIDE_TIME_MODEL_TABLE = "ride_time_excess"


def bunching_risk_model(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Train on the snapshot to predict bunching three stops ahead, then score the feed."""
    workspace = workspace or Workspace(spark)
    trained_model = bunching_risk.train(
        bunching_risk.build_examples(load_city_observations(spark, data_dir))
    )
    model = workspace.save(RISK_MODEL_TABLE, trained_model)
    predictions = bunching_risk.predict(
        model, bunching_risk.build_examples(_load_visit_observations(spark, data_dir))
    )
    return predictions.select(*VISIT_KEYS, "bunched_ahead", "risk")


def arrival_time_model(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Train on the snapshot to predict ride time over the next three stops, then score the feed."""
    workspace = workspace or Workspace(spark)
    trained_model = ride_time.train(
        ride_time.examples(load_city_visits(spark, data_dir))
    )
    model = workspace.save(RIDE_TIME_MODEL_TABLE, trained_model)
    return ride_time.predict(
        model,
        ride_time.examples(find_visits(_load_visit_observations(spark, data_dir))),
    )


def stop_profile_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group stops into four clusters by their hourly bunching profiles."""
    pair_counts = count_vehicle_pairs(load_city_observations(spark, data_dir))
    profiles = stop_clusters.build_hourly_profiles(pair_counts)
    return stop_clusters.cluster_profiles(profiles).select(
        "stop_id", "pair_count", "cluster"
    )


def hotspot_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast hourly pair counts per stop for the week after the latest received report."""
    return forecast.forecast_next_week(*_load_hourly_history(spark, data_dir))


def hotspot_forecast_backtest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure forecast accuracy by backtesting on the most recent week of data."""
    return forecast.backtest(*_load_hourly_history(spark, data_dir))


def _load_hourly_history(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, range]:
    fields = ["received_at", *PAIRING_FIELDS]
    feed_observations = materialize(
        records_to_observations(read_records(spark, data_dir, CITY)).select(fields)
    )
    history = (
        load_city_observations(spark, data_dir)
        .select(fields)
        .unionByName(feed_observations)
    )
    return forecast.count_hourly_pairs(history), forecast.recorded_hours(history)


def _load_visit_observations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load the city feed observations needed to derive stop visits."""
    return records_to_observations(
        prefilter_at_stop(read_records(spark, data_dir, CITY))
    )


# SQL cannot reproduce the model scores, so these queries define the ground truth for evaluation.
BUNCHING_OUTCOMES_SQL = f"""WITH {sql.CITY_LIVE}, {sql.visits_ctes("city_live")}
SELECT line AS bus_number, trip_id, make_timestamp(started) AS trip_start, here.stop_id,
  here.stop_sequence, bool_or(ahead.bunched) AS bunched_ahead
FROM visits AS here JOIN headways AS ahead USING (line, trip_id, started)
WHERE ahead.stop_sequence = here.stop_sequence::BIGINT + 3 GROUP BY 1, 2, 3, 4, 5"""

RIDE_TIMES_SQL = f"""WITH {sql.CITY_LIVE}, {sql.visits_ctes("city_live")}
SELECT line AS bus_number, trip_id, make_timestamp(started) AS trip_start, here.stop_id,
  here.stop_sequence,
  first(ahead.arrived - here.arrived ORDER BY ahead.stop_id) / 1e6 AS actual_s,
  first(ahead.due - here.due ORDER BY ahead.stop_id) / 1e6 AS scheduled_s
FROM visits AS here JOIN visits AS ahead USING (line, trip_id, started)
WHERE ahead.stop_sequence = here.stop_sequence::BIGINT + 3 GROUP BY 1, 2, 3, 4, 5
HAVING actual_s > 0 AND actual_s <= 3600 AND scheduled_s > 0 AND scheduled_s <= 3600"""

PAIRS_PER_HOUR_OF_DAY_SQL = f"""WITH {sql.PAIRS}
SELECT stop_id, hour(make_timestamp(observed)) AS utc_hour, count(*) AS pair_count
FROM pairs WHERE two_vehicles GROUP BY 1, 2"""
