"""Ingestion jobs for the two vehicle position feeds."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.plans import sql_parts as sql
from bunchwatch.session import run_concurrently
from bunchwatch.sources.broker import DEFAULT_TOPICS, KafkaConfig, read_kafka_stream
from bunchwatch.sources.messages import FEEDS, MESSAGE_LEAVES, POSITION, TRIP
from bunchwatch.sources.tables import DataDir, read_records, stream_records, union_feeds
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming import landing
from bunchwatch.streaming.replay import ReplaySlices, replay_table_name
from bunchwatch.streaming.sinks import append_to_table, await_queries
from bunchwatch.transit.observations import is_at_stop, reports_to_observations
from bunchwatch.transit.positions import flatten_message

# Snapshot cutoff time for a replay when the caller does not specify one.
DEFAULT_SNAPSHOT_CUTOFF = dt.datetime(2024, 4, 11, tzinfo=dt.UTC)


def read_feed_streams(
    spark: SparkSession, data_dir: DataDir, broker: KafkaConfig | None = None
) -> dict[str, DataFrame]:
    """Read each feed's raw stream from Kafka if ``broker`` is set, otherwise from its recording."""
    if broker:
        return {feed: read_kafka_stream(spark, broker, feed) for feed in FEEDS}
    return {feed: stream_records(spark, data_dir, feed) for feed in FEEDS}


def feed_broker_subscription(
    spark: SparkSession,
    data_dir: DataDir,
    workspace: Workspace | None = None,
    broker: KafkaConfig | None = None,
) -> DataFrame:
    """Archive the raw records of both topics and return ingestion statistics per topic.

    Subscribes to Kafka if ``broker`` is set, otherwise reads the recorded feeds. The ``origin``
    column identifies the source. Credentials are never written to the result or the archive.
    """
    workspace = workspace or Workspace(spark)
    streams = read_feed_streams(spark, data_dir, broker)
    await_queries(
        *[
            append_to_table(streams[feed], workspace, f"{feed}_records")
            for feed in FEEDS
        ]
    )
    topics = broker.topics if broker else DEFAULT_TOPICS

    def compute_topic_stats(feed: str) -> DataFrame:
        return workspace.load(f"{feed}_records").select(
            F.lit(topics[feed]).alias("topic"),
            F.lit("broker" if broker else "recording").alias("origin"),
            F.count("*").alias("records"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).alias("value_bytes"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )

    return union_feeds(compute_topic_stats)


def feed_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    workspace: Workspace | None = None,
    broker: KafkaConfig | None = None,
) -> DataFrame:
    """Decode both feeds into their live tables and return all ingested reports, flattened."""
    workspace = workspace or Workspace(spark)
    await_queries(
        *landing.ingest_feeds(read_feed_streams(spark, data_dir, broker), workspace)
    )
    reports = union_feeds(lambda feed: workspace.load(landing.live_table_name(feed)))
    return flatten_message(reports, "feed", "record_id")


def feed_row_count(
    spark: SparkSession,
    data_dir: DataDir,
    workspace: Workspace | None = None,
    broker: KafkaConfig | None = None,
) -> DataFrame:
    """Maintain a running count of the records received from each feed."""
    workspace = workspace or Workspace(spark)
    await_queries(
        landing.start_feed_counts(read_feed_streams(spark, data_dir, broker), workspace)
    )
    return workspace.load(landing.COUNTS_TABLE)


def feed_snapshot(
    spark: SparkSession,
    data_dir: DataDir,
    workspace: Workspace | None = None,
    cutoff: dt.datetime = DEFAULT_SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Ingest the recorded feeds, taking a snapshot of each when the replay reaches ``cutoff``."""
    workspace = workspace or Workspace(spark)

    # A replay redelivers every record, so it must not write to the feed's own tables.
    replay_names = {feed: replay_table_name(feed) for feed in FEEDS}

    def ingest_and_snapshot(feed: str) -> None:
        records = read_records(spark, data_dir, feed)
        *before_cutoff, after_cutoff = ReplaySlices(
            records, workspace, replay_names[feed], lambda _: [cutoff]
        ).streams()
        for stream in before_cutoff:
            await_queries(
                *landing.ingest_feeds({replay_names[feed]: stream}, workspace)
            )
        landing.freeze(workspace, replay_names[feed], cutoff)
        await_queries(
            *landing.ingest_feeds({replay_names[feed]: after_cutoff}, workspace)
        )

    def compute_snapshot_stats(feed: str) -> DataFrame:
        live_row_count = (
            workspace.load(landing.live_table_name(replay_names[feed]))
            .select(F.count("*"))
            .scalar()
        )
        return (
            reports_to_observations(
                workspace.load(landing.snapshot_table_name(replay_names[feed]))
            )
            .select(
                F.count("*").alias("snapshot_rows"),
                F.count_if(is_at_stop()).alias("snapshot_at_stop"),
                F.max("received_at").alias("snapshot_last_received"),
            )
            .withColumn("live_rows", live_row_count)
        )

    run_concurrently(spark, *[partial(ingest_and_snapshot, feed) for feed in FEEDS])
    return union_feeds(compute_snapshot_stats)


_NESTED_LEAVES = ",\n  ".join(
    f"{sql.json_leaf(path)} AS {path.removeprefix(f'{parent}.').replace('.', '_')}"
    for parent in (POSITION, TRIP)
    for path in MESSAGE_LEAVES
    if path.startswith(parent)
)

FEED_INGEST_SQL = f"""WITH {sql.MESSAGES}
SELECT feed, record_id,
  {sql.parse_double(sql.json_leaf("geometry.coordinates[0]"))} AS x,
  {sql.parse_double(sql.json_leaf("geometry.coordinates[1]"))} AS y,
  {sql.json_leaf("geometry.type")} AS geometry_type,
  {_NESTED_LEAVES},
  {sql.json_leaf("type")} AS message_type
FROM messages"""

FEED_BROKER_SUBSCRIPTION_SQL = "\nUNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{topic}' AS topic, 'recording' AS origin, count(*) AS records,
  coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
  make_timestamp(epoch_us(min(received_at))) AS first_received,
  make_timestamp(epoch_us(max(received_at))) AS last_received
FROM {feed}_feed"""
    for feed, topic in DEFAULT_TOPICS.items()
)

FEED_ROW_COUNT_SQL = f"""WITH {sql.LIVE}, {sql.FEEDS}
SELECT feed, count(record_id) AS n, count(record_id) FILTER (line IS NULL) AS n_without_line
FROM feeds LEFT JOIN live USING (feed) GROUP BY 1"""

FEED_SNAPSHOT_SQL = f"""WITH {sql.LIVE}, {sql.FEEDS},
marked AS (
  SELECT *, received < epoch_us(TIMESTAMPTZ '{DEFAULT_SNAPSHOT_CUTOFF}') AS frozen FROM live)
SELECT feed, count(*) FILTER (frozen) AS snapshot_rows,
  count(*) FILTER (frozen AND state = 'at_stop') AS snapshot_at_stop,
  make_timestamp(max(received) FILTER (frozen)) AS snapshot_last_received,
  count(record_id) AS live_rows
FROM feeds LEFT JOIN marked USING (feed) GROUP BY 1"""
