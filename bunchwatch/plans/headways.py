"""Jobs that analyse observed stop visits, headways and travel between stops."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.chain import StageChain
from bunchwatch.plans.inputs import load_city_visits
from bunchwatch.sources.messages import REGIONAL
from bunchwatch.sources.tables import DataDir, read_snapshot, read_stop_groups
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import regularity, remedies, stages
from bunchwatch.transit.observations import reports_to_observations
from bunchwatch.transit.transfers import find_next_city_bus
from bunchwatch.transit.visits import VISIT_KEYS, find_visits, with_headways


def stop_visits(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Aggregate at-stop reports into one row per stop visit.

    If ``workspace`` is set, the visits are saved as a stage.
    """
    visits = load_city_visits(spark, data_dir).drop("due_at")
    if workspace is None:
        return visits
    return StageChain(spark, data_dir, workspace).save(stages.VISITS, visits)


def stop_headways(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Return each arrival with its headway and the previous trip on the same line and stop.

    If ``workspace`` is set, the headways are saved as a stage downstream of the stored visits.
    """

    def compute_headways(visits: DataFrame) -> DataFrame:
        headway_columns = ["previous_trip_id", "headway_s", "bunched"]
        return with_headways(visits, "trip_id").select(
            *VISIT_KEYS, "arrived_at", *headway_columns
        )

    if workspace is None:
        return compute_headways(load_city_visits(spark, data_dir))
    chain = StageChain(spark, data_dir, workspace)
    visits = chain.stored_or(stages.VISITS, lambda: load_city_visits(spark, data_dir))
    return chain.save(stages.HEADWAYS, compute_headways(visits))


def headway_regularity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute headway regularity and mean passenger wait time per line and stop."""
    return regularity.compute_waiting_times(load_city_visits(spark, data_dir))


def bunching_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group each run's consecutive bunched visits into episodes with a start, end and length."""
    return regularity.find_episodes(load_city_visits(spark, data_dir))


def bunching_causes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each line's bunched visits by cause: the timetable, a late bus or an early bus."""
    return regularity.count_causes(load_city_visits(spark, data_dir))


def overtakings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count how often buses on the same line overtake each other between two stops."""
    return regularity.count_overtakings(load_city_visits(spark, data_dir))


def segment_delay_gain(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute travel time percentiles and mean added delay for each stop-to-stop segment."""
    return regularity.compute_segment_times(load_city_visits(spark, data_dir))


def regional_transfer_waits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each regional bus arrival to the next city bus in the same stop group."""
    regional_visits = find_visits(
        reports_to_observations(read_snapshot(spark, data_dir, REGIONAL))
    )
    return find_next_city_bus(
        regional_visits,
        load_city_visits(spark, data_dir),
        read_stop_groups(spark, data_dir),
    )


def excess_wait_time(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute excess passenger wait time (actual minus scheduled) per line and stop."""
    return remedies.compute_excess_waits(load_city_visits(spark, data_dir))


def bunching_onsets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the segments where bunching starts, rather than the stops where it is observed."""
    return remedies.count_onsets(load_city_visits(spark, data_dir))


def holding_points(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the stops where briefly holding a bunched bus would most reduce passenger wait time."""
    return remedies.estimate_holding_gains(load_city_visits(spark, data_dir))


_VISIT_COLUMNS = """line AS bus_number, trip_id, make_timestamp(started) AS trip_start, stop_id,
  stop_sequence"""

STOP_VISITS_SQL = f"""WITH {sql.VISITS}
SELECT {_VISIT_COLUMNS}, make_timestamp(arrived) AS arrived_at, make_timestamp(last_seen) AS last_seen_at,
  reports, vehicle AS bus_registr_num, delay
FROM visits"""

STOP_HEADWAYS_SQL = f"""WITH {sql.VISITS}
SELECT {_VISIT_COLUMNS}, make_timestamp(arrived) AS arrived_at,
  CASE WHEN headway_s IS NOT NULL THEN previous_trip END AS previous_trip_id, headway_s, bunched
FROM headways"""

HEADWAY_REGULARITY_SQL = f"""WITH {sql.VISITS}
SELECT line AS bus_number, stop_id, count(*) AS headways,
  count(*) FILTER (headway_s < 181) AS bunched, avg(headway_s) AS mean_headway_s,
  sum(headway_s * headway_s) / nullif(2 * sum(headway_s), 0) AS mean_wait_s,
  mean_wait_s / (mean_headway_s / 2) AS wait_ratio
FROM headways WHERE headway_s IS NOT NULL GROUP BY 1, 2"""

BUNCHING_EPISODES_SQL = f"""WITH {sql.VISITS},
islands AS (
  SELECT *, row_number() OVER (PARTITION BY line, trip_id, started ORDER BY stop_sequence, stop_id)
      AS place,
    place - row_number() OVER (
      PARTITION BY line, trip_id, started, bunched ORDER BY stop_sequence, stop_id) AS island
  FROM headways)
SELECT line AS bus_number, trip_id, make_timestamp(started) AS trip_start,
  arg_min(stop_sequence, place) AS first_sequence, arg_min(stop_id, place) AS first_stop_id,
  arg_max(stop_sequence, place) AS last_sequence, arg_max(stop_id, place) AS last_stop_id,
  count(*) AS visits
FROM islands WHERE bunched GROUP BY 1, 2, 3, island"""

BUNCHING_CAUSES_SQL = f"""WITH {sql.VISITS}
SELECT line AS bus_number, CASE
    WHEN due IS NULL OR previous_due IS NULL THEN 'unknown'
    WHEN abs(due - previous_due) < 181000000 THEN 'timetabled'
    WHEN previous_due < due AND previous_arrived - previous_due >= due - arrived THEN 'first_late'
    WHEN due < previous_due AND arrived - due >= previous_due - previous_arrived THEN 'first_late'
    ELSE 'second_early' END AS cause,
  count(*) AS cases
FROM headways WHERE bunched GROUP BY 1, 2"""

OVERTAKINGS_SQL = f"""WITH {sql.RIDES}
SELECT line AS bus_number, from_stop_id, to_stop_id, count(*) AS rides, sum((
    SELECT count(*) FROM rides AS slow
    WHERE slow.line = fast.line AND slow.from_stop_id = fast.from_stop_id
      AND slow.to_stop_id = fast.to_stop_id
      AND slow.departed < fast.departed AND slow.reached > fast.reached))::BIGINT AS overtakings
FROM rides AS fast GROUP BY 1, 2, 3"""

SEGMENT_DELAY_GAIN_SQL = f"""WITH {sql.RIDES}
SELECT from_stop_id, to_stop_id, count(*) AS rides,
  list_sort(list(reached - departed))[(50 * count(*) + 99) // 100] / 1e6 AS median_s,
  list_sort(list(reached - departed))[(90 * count(*) + 99) // 100] / 1e6 AS p90_s,
  avg(gain) AS mean_gain_s
FROM rides GROUP BY 1, 2"""

REGIONAL_TRANSFER_WAITS_SQL = f"""WITH {sql.SNAPSHOTS}, {sql.visits_ctes("snapshots")}, {sql.CATALOG},
placed AS (FROM visits JOIN places USING (stop_id))
SELECT r.line AS regbus_number, r.trip_id, make_timestamp(r.started) AS trip_start, r.stop_id,
  r.stop_sequence, r.group_no, make_timestamp(r.arrived) AS arrived_at,
  make_timestamp(min(c.arrived)) AS city_arrived_at,
  first(c.line ORDER BY c.arrived, c.line) AS city_line
FROM placed AS r LEFT JOIN placed AS c
  ON c.feed = 'city' AND c.group_no = r.group_no AND c.arrived - r.arrived BETWEEN 0 AND 1800000000
WHERE r.feed = 'regional' AND r.group_no IN (SELECT group_no FROM placed WHERE feed = 'city')
GROUP BY 1, 2, 3, 4, 5, 6, 7"""

EXCESS_WAIT_TIME_SQL = f"""WITH {sql.VISITS},
timed AS (
  SELECT line, stop_id, arrived, due,
    due - lag(due) OVER (PARTITION BY line, stop_id ORDER BY due) AS pause
  FROM visits WHERE abs(arrived - due) < 43200000000),
services AS (
  SELECT *,
    count(*) FILTER (pause > 3600000000) OVER (PARTITION BY line, stop_id ORDER BY due) AS service
  FROM timed),
gaps AS (
  SELECT line, stop_id,
    (arrived - lag(arrived) OVER (stretch ORDER BY arrived)) / 1e6 AS actual,
    (due - lag(due) OVER (stretch ORDER BY due)) / 1e6 AS planned
  FROM services WINDOW stretch AS (PARTITION BY line, stop_id, service)),
waits AS (
  SELECT line, stop_id, count(*) AS timed,
    sum(actual * actual) / nullif(2 * sum(actual), 0) AS actual_wait_s,
    sum(planned * planned) / nullif(2 * sum(planned), 0) AS planned_wait_s
  FROM gaps GROUP BY 1, 2)
SELECT line AS bus_number, stop_id, coalesce(timed, 0) AS visits,
  n - coalesce(timed, 0) AS untimed_visits, actual_wait_s, planned_wait_s,
  actual_wait_s - planned_wait_s AS excess_wait_s
FROM (SELECT line, stop_id, count(*) AS n FROM visits GROUP BY 1, 2)
LEFT JOIN waits USING (line, stop_id)"""

BUNCHING_ONSETS_SQL = f"""WITH {sql.VISITS}
SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(*) AS rides,
  count(*) FILTER (b.bunched AND NOT a.bunched) AS onsets,
  count(*) FILTER (a.bunched AND NOT b.bunched) AS recoveries,
  onsets / nullif(count(*) FILTER (NOT a.bunched), 0) AS onset_rate
FROM headways AS a JOIN headways AS b USING (line, trip_id, started)
WHERE b.stop_sequence = a.stop_sequence::BIGINT + 1
  AND b.arrived - a.arrived BETWEEN 1 AND 1800000000 AND a.headway_s + b.headway_s IS NOT NULL
GROUP BY 1, 2"""

HOLDING_POINTS_SQL = f"""WITH {sql.VISITS},
held AS (
  SELECT line, stop_id, headway_s AS ahead, lead(headway_s) OVER (
      PARTITION BY line, stop_id ORDER BY arrived, trip_id, started, stop_sequence) AS behind,
    CASE WHEN bunched AND behind > ahead THEN least((behind - ahead) / 2, 120) END AS hold_s
  FROM headways)
SELECT line AS bus_number, stop_id, count(hold_s) AS holds, avg(hold_s) AS mean_hold_s,
  sum(ahead ** 2 + behind ** 2 - (ahead + hold_s) ** 2 - (behind - hold_s) ** 2)
    / (2 * sum(ahead)) AS wait_saved_s
FROM held GROUP BY 1, 2 HAVING holds > 0"""
