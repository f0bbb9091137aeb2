"""Common table expressions (CTEs) shared by the jobs' reference SQL queries.

The reference queries run in DuckDB against views named after the tables in the data directory.
They define each job's expected output, favoring clarity over scalability, and the tests compare
the Spark results against them. Timestamps are epoch microseconds until the final output.
"""

from collections.abc import Callable

from pyspark.sql.types import BooleanType, IntegerType

from bunchwatch.sources.messages import MESSAGE_LEAVES, POSITION, TRIP

_DATE_TIME = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parse_timestamp_micros(expr: str) -> str:
    """Return SQL that parses a timestamp string to epoch microseconds, or null if invalid."""
    return f"""CASE
      WHEN regexp_full_match({expr}, '{_DATE_TIME}{_OFFSET}')
        THEN epoch_us(try_cast({expr} AS TIMESTAMPTZ))
      WHEN regexp_full_match({expr}, '{_DATE_TIME}') THEN epoch_us(try_cast({expr} AS TIMESTAMP))
    END"""


def parse_double(expr: str) -> str:
    """Return SQL that parses a string to a finite double, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '{_DECIMAL}')
      AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def great_circle_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return SQL for the great-circle (haversine) distance between two points, in meters."""
    return f"""2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({y2} - {y1}) / 2), 2)
      + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2))))"""


def stored_leaf(path: str) -> str:
    """Return SQL for a leaf field of a snapshot row, using DuckDB's 1-based array indexes."""
    return path.replace("[1]", "[2]").replace("[0]", "[1]")


def json_leaf(path: str) -> str:
    """Return SQL that extracts a leaf field from ``message``, or null on a type mismatch."""
    value_expr = f"(message ->> '$.{path}')"
    type_expr = f"json_type(message, '$.{path}')"
    if isinstance(MESSAGE_LEAVES.get(path), IntegerType):
        return f"CASE WHEN {type_expr} IN ('BIGINT', 'UBIGINT') THEN try_cast({value_expr} AS INTEGER) END"
    if isinstance(MESSAGE_LEAVES.get(path), BooleanType):
        return f"CASE WHEN {type_expr} = 'BOOLEAN' THEN {value_expr} = 'true' END"
    return value_expr


def messages(feed: str) -> str:
    """Return a subquery of feed records; ``message`` is null unless the value is a JSON object."""
    return f"""(
    SELECT '{feed}' AS feed, record_id, received_at,
      CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
        AS message
    FROM (SELECT *, try(decode(value)) AS body FROM {feed}_feed))"""


def _reports_subquery(feed: str, source: str, leaf_expr: Callable[[str], str]) -> str:
    def position_field(path: str) -> str:
        return leaf_expr(f"{POSITION}.{path}")

    def trip_field(path: str) -> str:
        return leaf_expr(f"{TRIP}.{path}")

    return f"""(
  SELECT *,
    {parse_timestamp_micros("observed_text")} AS observed,
    {parse_timestamp_micros("start_text")} AS started,
    {parse_timestamp_micros("last_arrival_text")} AS last_arrival,
    {parse_timestamp_micros("last_departure_text")} AS last_departure,
    {parse_timestamp_micros("next_arrival_text")} AS next_arrival,
    {parse_timestamp_micros("next_departure_text")} AS next_departure,
    next_departure + delay::BIGINT * 1000000 AS expected
  FROM (
    SELECT '{feed}' AS feed, record_id, epoch_us(received_at) AS received,
      {trip_field("gtfs.route_id")} AS route,
      {trip_field("gtfs.route_short_name")} AS line,
      {trip_field("gtfs.trip_id")} AS trip_id,
      {trip_field("start_timestamp")} AS start_text,
      {trip_field("vehicle_registration_number")} AS vehicle,
      {trip_field("vehicle_type.description_en")} AS vehicle_type,
      {trip_field("agency_name.real")} AS agency,
      {position_field("state_position")} AS state,
      {position_field("is_canceled")} AS is_canceled,
      {position_field("delay.actual")} AS delay,
      {position_field("origin_timestamp")} AS observed_text,
      {position_field("last_stop.id")} AS last_stop,
      {position_field("last_stop.sequence")} AS last_sequence,
      {position_field("last_stop.arrival_time")} AS last_arrival_text,
      {position_field("last_stop.departure_time")} AS last_departure_text,
      {position_field("next_stop.id")} AS next_stop,
      {position_field("next_stop.sequence")} AS next_sequence,
      {position_field("next_stop.arrival_time")} AS next_arrival_text,
      {position_field("next_stop.departure_time")} AS next_departure_text,
      {parse_double(position_field("shape_dist_traveled"))} AS km,
      {parse_double(leaf_expr("geometry.coordinates[0]"))} AS x,
      {parse_double(leaf_expr("geometry.coordinates[1]"))} AS y
    FROM {source}))"""


CITY = f"city AS {_reports_subquery('city', 'city_reports', stored_leaf)}"
REGIONAL = (
    f"regional AS {_reports_subquery('regional', 'regional_reports', stored_leaf)}"
)
SNAPSHOTS = f"{CITY}, {REGIONAL}, snapshots AS (FROM city UNION ALL FROM regional)"

CITY_LIVE = f"city_live AS {_reports_subquery('city', messages('city'), json_leaf)}"
LIVE = f"""{CITY_LIVE},
live AS (FROM city_live UNION ALL FROM {_reports_subquery("regional", messages("regional"), json_leaf)})"""
MESSAGES = (
    f"messages AS (FROM {messages('city')} UNION ALL FROM {messages('regional')})"
)
FEEDS = "feeds(feed) AS (VALUES ('city'), ('regional'))"

SNAPSHOT_AND_LIVE = f"""{CITY}, {CITY_LIVE},
old_and_new AS (
  SELECT *, 'snapshot' AS source FROM city UNION ALL SELECT *, 'feed' FROM city_live)"""

TIMELY = f"""{CITY_LIVE},
timely AS (FROM city_live WHERE received - observed BETWEEN 0 AND 600000000)"""


def pairs_cte(reports: str, max_gap_s: int = 180) -> str:
    """Return the ``pairs`` CTE over ``reports``, with leader columns and a ``follower`` struct."""
    return f"""pairs AS (
  SELECT leader.*, leader.last_stop AS stop_id, follower,
    follower.expected - leader.observed AS gap,
    leader.vehicle <> follower.vehicle AS two_vehicles
  FROM {reports} AS leader JOIN {reports} AS follower
    ON leader.feed = follower.feed AND leader.line = follower.line
    AND leader.last_stop = follower.next_stop
  WHERE leader.state = 'at_stop'
    AND abs(follower.expected - leader.observed) < {(max_gap_s + 1) * 1_000_000})"""


PAIRS = f"{CITY}, {pairs_cte('city')}"
PAIRS_PER_STOP = f"""{PAIRS},
per_stop AS (SELECT stop_id, count(*) AS collision_count FROM pairs GROUP BY 1)"""
TOP_STOPS = f"{PAIRS_PER_STOP}, top_stops AS (FROM per_stop ORDER BY collision_count DESC, stop_id LIMIT 10)"

# Each at-stop report with the number of pairs in which it leads a different vehicle.
AT_STOP_REPORTS = f"""{CITY},
standing AS (
  SELECT *, (
    SELECT count(*) FROM city AS follower
    WHERE follower.line = leader.line AND follower.next_stop = leader.last_stop
      AND follower.vehicle <> leader.vehicle
      AND abs(follower.expected - leader.observed) < 181000000) AS led
  FROM city AS leader WHERE state = 'at_stop')"""

CATALOG = """catalog_stops AS (
  SELECT group_no, full_name, unnest(stops).gtfs_ids AS ids FROM stop_groups),
first_ids AS (
  SELECT group_no, full_name AS stop_name, ids[1] AS stop_id
  FROM catalog_stops WHERE ids[1] IS NOT NULL),
first_names AS (
  SELECT stop_id, first(stop_name ORDER BY group_no) AS stop_name FROM first_ids GROUP BY 1),
places AS (
  SELECT stop_id, min(group_no) AS group_no
  FROM (SELECT group_no, unnest(ids) AS stop_id FROM catalog_stops) GROUP BY 1)"""

NAMED_TOP_STOPS = f"""{TOP_STOPS}, {CATALOG},
named AS (
  SELECT stop_id, stop_name, collision_count FROM top_stops JOIN first_ids USING (stop_id))"""

DOWNLOADS = """documents AS (
  SELECT file_name, CASE WHEN json_valid(content) THEN
    CASE WHEN json_type(content, '$.stopGroups') = 'ARRAY' THEN from_json(
      content -> '$.stopGroups', '[{"fullName": "VARCHAR", "stops": [{"gtfsIds": ["VARCHAR"]}]}]')
    END END AS stop_list
  FROM stop_files),
downloaded_ids AS (
  SELECT * FROM (
    SELECT entry.fullName AS stop_name, unnest(entry.stops).gtfsIds[1] AS stop_id
    FROM (SELECT unnest(stop_list) AS entry FROM documents))
  WHERE stop_id IS NOT NULL)"""


def visits_ctes(reports: str) -> str:
    """Return the ``visits`` CTE over ``reports`` and a ``headways`` CTE adding headway columns."""
    return f"""visits AS (
  SELECT feed, line, trip_id, started, last_stop AS stop_id, last_sequence AS stop_sequence,
    min(observed) AS arrived, max(observed) AS last_seen, min(last_arrival) AS due,
    count(DISTINCT record_id) AS reports,
    first(vehicle ORDER BY observed, record_id) AS vehicle,
    first(delay ORDER BY observed, record_id) AS delay
  FROM {reports}
  WHERE state = 'at_stop' AND line IS NOT NULL AND trip_id IS NOT NULL AND started IS NOT NULL
    AND last_stop IS NOT NULL AND last_sequence IS NOT NULL AND observed IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6),
headways AS (
  SELECT *, lag(arrived) OVER calls AS previous_arrived, lag(due) OVER calls AS previous_due,
    lag(trip_id) OVER calls AS previous_trip,
    CASE WHEN arrived - previous_arrived <= 3600000000 THEN (arrived - previous_arrived) / 1e6 END
      AS headway_s,
    coalesce(headway_s < 181, false) AS bunched
  FROM visits
  WINDOW calls AS (
    PARTITION BY feed, line, stop_id ORDER BY arrived, trip_id, started, stop_sequence))"""


VISITS = f"{CITY}, {visits_ctes('city')}"
RIDES = f"""{VISITS},
rides AS (
  SELECT a.line, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
    a.arrived AS departed, b.arrived AS reached, b.delay::BIGINT - a.delay AS gain
  FROM visits AS a JOIN visits AS b
    ON a.line = b.line AND a.trip_id = b.trip_id AND a.started = b.started
    AND b.stop_sequence = a.stop_sequence::BIGINT + 1
  WHERE b.arrived - a.arrived BETWEEN 1 AND 1800000000)"""
