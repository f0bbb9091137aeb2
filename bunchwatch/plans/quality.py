"""Jobs that run data quality checks on the feeds and snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.plans import sql_parts as sql
from bunchwatch.session import run_concurrently
from bunchwatch.sources.messages import MESSAGE_LEAVES
from bunchwatch.sources.tables import DataDir, read_records, read_snapshot, union_feeds
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import quality
from bunchwatch.transit.observations import records_to_observations

VALID_TABLE = "valid_reports"
QUARANTINE_TABLE = "quarantined_records"


def feed_validation(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Save messages that are valid for detection and quarantine the rest with a failure reason."""
    workspace = workspace or Workspace(spark)
    valid, rejected = quality.split_valid_invalid(_read_all_records(spark, data_dir))
    saved_tables = run_concurrently(
        spark,
        lambda: workspace.save(VALID_TABLE, valid).withColumn(
            "verdict", F.lit(quality.OK)
        ),
        lambda: workspace.save(QUARANTINE_TABLE, rejected),
    )
    passed, quarantined = (
        table.select("feed", "record_id", "verdict") for table in saved_tables
    )
    return passed.union(quarantined)


def feed_schema_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect schema drift: unknown keys and mistyped values that decoding silently drops."""
    return quality.detect_schema_drift(_read_all_records(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count null and empty values for each message leaf field in each snapshot."""
    return union_feeds(
        lambda feed: quality.profile_completeness(read_snapshot(spark, data_dir, feed))
    )


def feed_lateness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile late and out-of-order reports to help choose a watermark delay."""
    return quality.profile_latency(
        records_to_observations(_read_all_records(spark, data_dir))
    )


def _read_all_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return union_feeds(lambda feed: read_records(spark, data_dir, feed))


_LEAVES = "leaves(field_path, kind) AS (VALUES {})".format(
    ", ".join(
        f"('{path}', '{data_type.typeName()}')"
        for path, data_type in MESSAGE_LEAVES.items()
    )
)

FEED_VALIDATION_SQL = f"""WITH {sql.LIVE}, {sql.MESSAGES}
SELECT feed, record_id, CASE
    WHEN message IS NULL THEN 'undecodable'
    WHEN line IS NULL THEN 'no_line'
    WHEN observed IS NULL THEN 'bad_time'
    WHEN last_stop IS NULL AND next_stop IS NULL THEN 'no_stop'
    WHEN state IS NULL OR state NOT IN
      ('at_stop', 'on_track', 'before_track', 'after_track', 'off_track', 'canceled')
      THEN 'bad_state'
    WHEN next_stop IS NOT NULL AND (delay IS NULL OR next_departure IS NULL) THEN 'no_prediction'
    ELSE 'ok' END AS verdict
FROM live JOIN messages USING (feed, record_id)"""

FEED_SCHEMA_DRIFT_SQL = f"""WITH {sql.MESSAGES}, {_LEAVES},
known_keys AS (
  SELECT DISTINCT parts[:depth - 1] AS parent, parts[depth] AS name
  FROM (SELECT string_split(field_path, '.') AS parts, unnest(range(1, len(parts) + 1)) AS depth
        FROM leaves)),
objects AS (
  SELECT *, unnest((SELECT list(DISTINCT parent) FROM known_keys)) AS parent FROM messages),
found_keys AS (
  SELECT feed, record_id, received_at, parent,
    unnest(json_keys(message, array_to_string(['$'] || parent, '.'))) AS name
  FROM objects),
typed AS (
  SELECT *, unnest((SELECT list(leaves) FROM leaves WHERE kind IN ('integer', 'boolean'))) AS leaf
  FROM messages),
findings AS (
  SELECT feed, record_id, received_at, array_to_string(parent || [name], '.') AS field_path,
    'unknown' AS problem
  FROM found_keys ANTI JOIN known_keys USING (parent, name)
  UNION
  SELECT feed, record_id, received_at, leaf.field_path, 'mistyped'
  FROM (SELECT *, json_extract(message, '$.' || leaf.field_path)::VARCHAR AS written FROM typed)
  WHERE written <> 'null' AND NOT CASE leaf.kind WHEN 'boolean' THEN written IN ('true', 'false')
    ELSE regexp_full_match(written, '-?[0-9]+') AND try_cast(written AS INTEGER) IS NOT NULL END)
SELECT feed, field_path, problem, count(*) AS messages,
  make_timestamp(epoch_us(min(received_at))) AS first_received
FROM findings GROUP BY 1, 2, 3"""

FIELD_COMPLETENESS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{path}' AS field_path, count(*) AS n_rows,
  count(*) FILTER ({path} IS NULL) AS n_null,
  count(*) FILTER (len({path}{"" if data_type.typeName() == "array" else "::VARCHAR"}) = 0) AS n_empty
FROM {feed}_reports"""
    for feed in ("city", "regional")
    for path, data_type in MESSAGE_LEAVES.items()
)

FEED_LATENESS_SQL = f"""WITH {sql.LIVE},
lags AS (
  SELECT feed, make_timestamp(received)::DATE AS day, (received - observed) / 1e6 AS lag_s, EXISTS (
      FROM live AS other WHERE other.feed = this.feed AND other.vehicle = this.vehicle
        AND other.received < this.received AND other.observed > this.observed) AS passed
  FROM live AS this WHERE observed IS NOT NULL)
SELECT feed, day, count(*) AS reports, count(*) FILTER (lag_s < 0) AS ahead,
  count(*) FILTER (lag_s > 600) AS late,
  list_sort(list(lag_s))[(50 * count(*) + 99) // 100] AS median_lag_s,
  list_sort(list(lag_s))[(99 * count(*) + 99) // 100] AS p99_lag_s,
  count(*) FILTER (passed) AS out_of_order
FROM lags GROUP BY 1, 2"""
