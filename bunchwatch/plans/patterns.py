"""Jobs that analyze bunching pairs by line, hour, threshold, vehicle and corridor."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.inputs import load_city_observations, load_city_top_stops
from bunchwatch.sources.tables import DataDir
from bunchwatch.transit import encounters, network, patterns


def bunching_by_line_and_type(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate bunching pairs by stop, line and vehicle type."""
    return patterns.aggregate_by_line_and_type(load_city_observations(spark, data_dir))


def bunching_hourly_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count at-stop reports, bunched reports and pairs by local weekday and hour."""
    return patterns.aggregate_by_local_hour(load_city_observations(spark, data_dir))


def bunching_rate_per_stop(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the bunching rate per line and stop to normalize for traffic volume."""
    return patterns.compute_bunching_rates(load_city_observations(spark, data_dir))


def cross_line_stop_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count same-line and cross-line pairs per stop to measure platform congestion."""
    return patterns.count_cross_line_pairs(load_city_observations(spark, data_dir))


def gap_threshold_sweep(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare detection results for gap thresholds from 30 seconds to 10 minutes."""
    return patterns.sweep_thresholds(load_city_observations(spark, data_dir))


def bunching_incidents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sessionize report pairs into incidents so each encounter between two buses counts once."""
    return encounters.find_incidents(load_city_observations(spark, data_dir))


def bunching_platoons(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group runs that bunch directly or transitively into platoons (connected components)."""
    return encounters.find_platoons(load_city_observations(spark, data_dir))


def bunching_corridors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group adjacent stops with frequent bunching into corridors so a street is reported once."""
    return network.find_corridors(load_city_observations(spark, data_dir))


def hotspot_downstream_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the shortest travel time from any top-ten hotspot to each downstream stop."""
    top_stops = load_city_top_stops(spark, data_dir)
    return network.find_downstream_stops(
        top_stops, load_city_observations(spark, data_dir)
    )


BUNCHING_BY_LINE_AND_TYPE_SQL = f"""WITH {sql.PAIRS}
SELECT stop_id, line AS bus_number, coalesce(vehicle_type, 'unknown') AS bus,
  count(*) AS collision_count, count(DISTINCT vehicle) AS vehicles,
  make_timestamp(min(observed)) AS first_at, make_timestamp(max(observed)) AS last_at
FROM pairs GROUP BY 1, 2, 3"""

BUNCHING_HOURLY_PROFILE_SQL = f"""WITH {sql.AT_STOP_REPORTS}
SELECT isodow(clock)::INT AS weekday, hour(clock)::INT AS hour_of_day, count(*) AS at_stop_reports,
  count(*) FILTER (led > 0) AS bunched_reports, sum(led)::BIGINT AS pair_count
FROM (
  SELECT led, timezone('Europe/Prague', timezone('UTC', make_timestamp(observed))) AS clock
  FROM standing WHERE observed IS NOT NULL)
GROUP BY 1, 2"""

BUNCHING_RATE_PER_STOP_SQL = f"""WITH {sql.AT_STOP_REPORTS}
SELECT line AS bus_number, last_stop AS stop_id, count(*) AS at_stop_reports,
  count(*) FILTER (led > 0) AS bunched_reports, bunched_reports / at_stop_reports AS bunched_share
FROM standing WHERE line IS NOT NULL AND last_stop IS NOT NULL AND observed IS NOT NULL
GROUP BY 1, 2"""

CROSS_LINE_STOP_CONFLICTS_SQL = f"""WITH {sql.CITY}
SELECT leader.last_stop AS stop_id,
  count(*) FILTER (leader.line = follower.line) AS same_line_pairs,
  count(*) FILTER (leader.line <> follower.line) AS cross_line_pairs
FROM city AS leader JOIN city AS follower ON leader.last_stop = follower.next_stop
WHERE leader.state = 'at_stop' AND leader.line IS NOT NULL AND follower.line IS NOT NULL
  AND abs(follower.expected - leader.observed) < 181000000
GROUP BY 1"""

GAP_THRESHOLD_SWEEP_SQL = f"""WITH {sql.CITY}, {sql.pairs_cte("city", 600)},
thresholds AS (SELECT unnest([30, 60, 120, 180, 300, 600]) AS max_gap_s),
per_stop AS (
  SELECT max_gap_s, stop_id, count(*) AS n, count(*) FILTER (two_vehicles) AS two
  FROM thresholds JOIN pairs ON abs(gap) < (max_gap_s + 1) * 1000000 GROUP BY 1, 2)
SELECT max_gap_s, coalesce(sum(n), 0)::BIGINT AS pair_count,
  coalesce(sum(two), 0)::BIGINT AS two_vehicle_pairs, count(stop_id) AS stops,
  first(stop_id ORDER BY n DESC, stop_id) AS top_stop_id
FROM thresholds LEFT JOIN per_stop USING (max_gap_s) GROUP BY 1"""

BUNCHING_INCIDENTS_SQL = f"""WITH {sql.PAIRS},
couples AS (
  SELECT line AS bus_number, stop_id, least(vehicle, follower.vehicle) AS vehicle_low,
    greatest(vehicle, follower.vehicle) AS vehicle_high, observed, gap
  FROM pairs WHERE two_vehicles),
steps AS (
  SELECT *, observed - lag(observed) OVER (
    PARTITION BY bus_number, stop_id, vehicle_low, vehicle_high ORDER BY observed) AS step
  FROM couples),
numbered AS (
  SELECT *, count(*) FILTER (step > 600000000) OVER (
    PARTITION BY bus_number, stop_id, vehicle_low, vehicle_high ORDER BY observed) AS incident
  FROM steps)
SELECT bus_number, stop_id, vehicle_low, vehicle_high, make_timestamp(min(observed)) AS started_at,
  make_timestamp(max(observed)) AS ended_at, count(*) AS pair_count,
  min(abs(gap)) // 1000000 AS closest_seconds
FROM numbered GROUP BY 1, 2, 3, 4, incident"""

BUNCHING_PLATOONS_SQL = f"""WITH RECURSIVE {sql.PAIRS},
paired_runs AS (
  SELECT DISTINCT {{'started': started, 'trip': trip_id}} AS a,
    {{'started': follower.started, 'trip': follower.trip_id}} AS b
  FROM pairs
  WHERE started + follower.started IS NOT NULL AND trip_id || follower.trip_id IS NOT NULL
    AND (started <> follower.started OR trip_id <> follower.trip_id)),
links AS (SELECT a, b FROM paired_runs UNION ALL SELECT b, a FROM paired_runs),
reach(run, other) AS (
  SELECT a, a FROM links UNION SELECT run, b FROM reach JOIN links ON other = a)
SELECT run.trip AS trip_id, make_timestamp(run.started) AS trip_start, head.trip AS platoon_trip_id,
  make_timestamp(head.started) AS platoon_start, platoon_size
FROM (SELECT run, min(other) AS head, count(*) AS platoon_size FROM reach GROUP BY 1)"""

BUNCHING_CORRIDORS_SQL = f"""WITH RECURSIVE {sql.AT_STOP_REPORTS},
troubled AS (
  SELECT last_stop AS stop_id, sum(led) AS led_pairs FROM standing WHERE last_stop IS NOT NULL
  GROUP BY 1 HAVING 5 * count(*) FILTER (led > 0) >= count(*)),
links AS (
  SELECT last_stop AS a, next_stop AS b FROM city UNION SELECT next_stop, last_stop FROM city),
reach(origin, other) AS (
  SELECT stop_id, stop_id FROM troubled
  UNION SELECT origin, b FROM reach JOIN links ON other = a JOIN troubled ON b = stop_id)
SELECT origin AS stop_id, min(other) AS corridor_id, count(*) AS corridor_stops,
  sum(led_pairs)::BIGINT AS corridor_pairs
FROM reach JOIN troubled ON other = troubled.stop_id GROUP BY 1"""

HOTSPOT_DOWNSTREAM_REACH_SQL = f"""WITH RECURSIVE {sql.TOP_STOPS},
links AS (
  SELECT DISTINCT last_stop, next_stop, (next_arrival - last_departure) // 1000000 AS ride_s
  FROM city WHERE next_stop IS NOT NULL AND ride_s > 0),
reach(hotspot_id, stop_id, travel_s) USING KEY (hotspot_id, stop_id) AS (
  SELECT stop_id, stop_id, 0::BIGINT FROM top_stops
  UNION ALL
  SELECT front.hotspot_id, next_stop, min(front.travel_s + ride_s)
  FROM reach AS front JOIN links ON front.stop_id = last_stop
  LEFT JOIN recurring.reach AS best
    ON best.hotspot_id = front.hotspot_id AND best.stop_id = next_stop
  WHERE best.travel_s IS NULL OR front.travel_s + ride_s < best.travel_s
  GROUP BY 1, 2)
SELECT stop_id, first(hotspot_id ORDER BY travel_s, hotspot_id) AS hotspot_id,
  min(travel_s) AS travel_s
FROM reach GROUP BY 1"""
