"""Jobs that analyse punctuality, runs and individual vehicle tracks."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.inputs import load_all_observations, load_city_observations
from bunchwatch.sources.tables import DataDir
from bunchwatch.transit import punctuality, runs, tracks


def line_punctuality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute punctuality at stops per line, with rollups by operator and network."""
    return punctuality.compute_punctuality_by_level(
        load_all_observations(spark, data_dir)
    )


def run_summaries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per run with its observed time range, stops served and delay statistics."""
    return punctuality.summarise_runs(load_all_observations(spark, data_dir))


def expected_departure_error(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the detector's per-line error from assuming a constant delay until the next stop."""
    return punctuality.compute_departure_errors(load_city_observations(spark, data_dir))


def vehicle_close_approaches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find buses observed within 50 metres and 10 seconds of each other, regardless of line."""
    return tracks.find_close_approaches(load_city_observations(spark, data_dir))


def vehicle_track_faults(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count position jumps and reporting gaps per vehicle, as both can mimic or mask bunching."""
    return tracks.detect_track_anomalies(load_city_observations(spark, data_dir))


def unreported_stop_passages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate when buses passed stops without reporting there, and whether they were bunched."""
    return runs.infer_passages(load_city_observations(spark, data_dir))


def run_trajectories(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resample all runs to a shared 30-second grid for time-distance diagrams and map playback."""
    return runs.resample_runs(load_all_observations(spark, data_dir))


def vehicle_turnarounds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pair each vehicle's consecutive runs and flag delays that carry over after the layover."""
    return runs.find_turnarounds(load_all_observations(spark, data_dir))


LINE_PUNCTUALITY_SQL = f"""WITH {sql.SNAPSHOTS},
records AS (
  SELECT DISTINCT feed, record_id, coalesce(agency, 'unknown') AS agency,
    coalesce(line, 'unknown') AS line, delay
  FROM snapshots WHERE state = 'at_stop' AND delay IS NOT NULL),
levels AS (
  SELECT 'line' AS level, feed, agency, line, delay FROM records
  UNION ALL SELECT 'operator', feed, agency, 'all', delay FROM records
  UNION ALL SELECT 'feed', feed, 'all', 'all', delay FROM records)
SELECT level, feed, agency AS operator, line AS bus_number, count(*) AS reports,
  count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay BETWEEN 0 AND 180) AS on_time,
  count(*) FILTER (delay > 180) AS late, avg(delay) AS mean_delay_s
FROM levels GROUP BY 1, 2, 3, 4"""

RUN_SUMMARIES_SQL = f"""WITH {sql.SNAPSHOTS}
SELECT feed, trip_id, make_timestamp(started) AS trip_start, count(*) AS reports,
  count(DISTINCT vehicle) AS vehicles,
  count(DISTINCT last_sequence) FILTER (state = 'at_stop') AS stops_served,
  make_timestamp(min(observed)) AS first_seen_at, make_timestamp(max(observed)) AS last_seen_at,
  first(delay ORDER BY observed, record_id) FILTER (delay IS NOT NULL) AS first_delay,
  last(delay ORDER BY observed, record_id) FILTER (delay IS NOT NULL) AS last_delay,
  max(delay) AS max_delay, coalesce(bool_or(is_canceled), false) AS canceled
FROM (SELECT DISTINCT * FROM snapshots)
WHERE trip_id IS NOT NULL AND started IS NOT NULL AND observed IS NOT NULL GROUP BY 1, 2, 3"""

EXPECTED_DEPARTURE_ERROR_SQL = f"""WITH {sql.VISITS},
errors AS (
  SELECT line, (last_seen - expected) // 1000000 AS error_s
  FROM city JOIN visits USING (line, trip_id, started)
  WHERE next_stop = stop_id AND next_sequence = stop_sequence AND expected IS NOT NULL)
SELECT line AS bus_number, count(*) AS predictions,
  count(*) FILTER (abs(error_s) <= 180) AS within_180, median(error_s)::DOUBLE AS median_error_s,
  avg(abs(error_s)) AS mean_abs_error_s
FROM errors GROUP BY 1"""

VEHICLE_CLOSE_APPROACHES_SQL = f"""WITH {sql.CITY},
points AS (
  SELECT DISTINCT vehicle, observed, x, y FROM city
  WHERE abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0)),
couples AS MATERIALIZED (
  SELECT a.vehicle AS vehicle_low, b.vehicle AS vehicle_high,
    make_timestamp(least(a.observed, b.observed)) AS seen,
    {sql.great_circle_distance("a.x", "a.y", "b.x", "b.y")} AS distance
  FROM points AS a JOIN points AS b
    ON b.observed >= a.observed - 10000000 AND b.observed <= a.observed + 10000000)
SELECT seen::DATE AS day, vehicle_low, vehicle_high, count(*) AS approaches, min(seen) AS first_at,
  min(distance) AS closest_m
FROM couples WHERE vehicle_low < vehicle_high AND distance <= 50 GROUP BY 1, 2, 3"""

VEHICLE_TRACK_FAULTS_SQL = f"""WITH {sql.CITY},
points AS (
  SELECT DISTINCT vehicle, record_id, observed, x, y, trip_id, started FROM city
  WHERE vehicle IS NOT NULL AND observed IS NOT NULL AND abs(x) <= 180 AND abs(y) <= 90),
steps AS (
  SELECT *, lag(points) OVER (PARTITION BY vehicle ORDER BY observed, record_id) AS earlier
  FROM points)
SELECT vehicle AS bus_registr_num, count(*) AS reports,
  count(*) FILTER ({sql.great_circle_distance("earlier.x", "earlier.y", "x", "y")}
    > 500 + (observed - earlier.observed) / 1e6 * 40) AS jumps,
  count(*) FILTER (observed - earlier.observed > 300000000
    AND trip_id = earlier.trip_id AND started = earlier.started) AS silences
FROM steps GROUP BY 1"""

UNREPORTED_STOP_PASSAGES_SQL = f"""WITH {sql.CITY},
named AS (
  SELECT line, trip_id, started, last_stop AS stop_id, last_sequence AS stop_sequence, observed,
    if(state = 'at_stop', 'at', 'after') AS role FROM city
  UNION ALL SELECT line, trip_id, started, next_stop, next_sequence, observed, 'before' FROM city),
calls AS (
  SELECT line, trip_id, started, stop_id, stop_sequence,
    min(observed) FILTER (role = 'at') AS reported,
    max(observed) FILTER (role = 'before') AS earlier,
    min(observed) FILTER (role <> 'before') AS later,
    coalesce(reported, CASE WHEN later - earlier BETWEEN 0 AND 600000000
      THEN (earlier + later - ((earlier + later) % 2000 + 2000) % 2000) // 2 END) AS passed
  FROM named WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT a.line AS bus_number, a.trip_id, make_timestamp(a.started) AS trip_start, a.stop_id,
  a.stop_sequence, make_timestamp(a.passed) AS passed_at,
  min(abs(a.passed - b.passed)) / 1e6 AS nearest_gap_s,
  coalesce(nearest_gap_s < 181, false) AS bunched
FROM calls AS a LEFT JOIN calls AS b ON a.line = b.line AND a.stop_id = b.stop_id
  AND (a.trip_id <> b.trip_id OR a.started <> b.started)
WHERE a.reported IS NULL AND a.passed IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6"""

RUN_TRAJECTORIES_SQL = f"""WITH {sql.SNAPSHOTS},
points AS (
  FROM snapshots
  WHERE trip_id IS NOT NULL AND started IS NOT NULL AND observed IS NOT NULL
    AND abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0)
  QUALIFY row_number() OVER (
    PARTITION BY feed, trip_id, started, observed ORDER BY record_id DESC) = 1),
steps AS (
  SELECT *, lead(points) OVER (PARTITION BY feed, trip_id, started ORDER BY observed) AS later
  FROM points),
ticks AS (
  SELECT *, (observed // 30000000 + n) * 30000000 AS tick,
    (tick - observed) / (later.observed - observed) AS share
  FROM (SELECT *, unnest(range(11)) AS n FROM steps))
SELECT feed, trip_id, make_timestamp(started) AS trip_start, make_timestamp(tick) AS tick_at,
  line AS bus_number,
  if(tick = observed, x, x + share * (later.x - x)) AS x,
  if(tick = observed, y, y + share * (later.y - y)) AS y,
  if(tick = observed, km, km + share * (later.km - km)) AS distance_km, delay
FROM ticks WHERE tick = observed
  OR (tick > observed AND tick < later.observed AND later.observed - observed <= 300000000)"""

VEHICLE_TURNAROUNDS_SQL = f"""WITH {sql.SNAPSHOTS},
runs AS (
  SELECT feed, vehicle, trip_id, started,
    first(snapshots ORDER BY last_sequence, observed DESC, record_id DESC) AS opening,
    first(snapshots ORDER BY last_sequence DESC, observed, record_id DESC) AS closing
  FROM snapshots
  WHERE state = 'at_stop' AND vehicle IS NOT NULL AND trip_id IS NOT NULL AND started IS NOT NULL
    AND last_stop IS NOT NULL AND last_sequence IS NOT NULL AND observed IS NOT NULL
  GROUP BY 1, 2, 3, 4),
chained AS (
  SELECT *, lag(closing) OVER (PARTITION BY feed, vehicle ORDER BY started, trip_id) AS earlier
  FROM runs)
SELECT feed, vehicle AS bus_registr_num, trip_id, make_timestamp(started) AS trip_start,
  earlier.trip_id AS previous_trip_id, opening.line AS bus_number, opening.last_stop AS stop_id,
  (opening.observed - earlier.observed) / 1e6 AS layover_s, earlier.delay AS delay_in,
  opening.delay AS delay_out, coalesce(delay_in > 180 AND delay_out > 180, false) AS carried_over
FROM chained WHERE opening.observed - earlier.observed BETWEEN 0 AND 3600000000"""
