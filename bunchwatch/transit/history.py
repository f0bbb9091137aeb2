"""History tables, updated incrementally by merging new messages into day partitions.

Every step overwrites whole partitions with rows that depend only on the set of messages seen.
Updates are therefore idempotent: replaying messages or rerunning after a partial failure
produces the same tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.functions.instants import max_gap_micros, utc_day
from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.ranking import Order, first_per_group_by_range
from bunchwatch.operators.timeline import sum_within
from bunchwatch.session import materialize
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit.observations import observation_fields
from bunchwatch.transit.pairs import (
    LINE_STOP_KEYS,
    MAX_GAP_S,
    PAIRING_FIELDS,
    build_pair_timeline,
    leader_pair_count,
)

# Report sources.
SNAPSHOT = "snapshot"
FEED = "feed"

HISTORY_TABLE = "report_history"
QUARANTINE_TABLE = "reports_set_aside"
COUNTS_TABLE = "hotspot_counts"

_SNAPSHOT_TIMELINE_TABLE = "snapshot_timeline"
_INCREMENTAL_TIMELINE_TABLE = "arrived_timeline"
_TIMELINE_KEYS = ["day", *LINE_STOP_KEYS, "slot", "at"]
_COUNT_COLUMNS = ["previous_count", "spanning_count", "new_count"]


def latest_version_first() -> list[Column]:
    """Return the version sort order: latest received, then feed source, then highest record id."""
    return [
        F.desc("received_at"),
        (F.col("source") == FEED).desc(),
        F.desc("record_id"),
    ]


def upsert_by_day(
    workspace: Workspace,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
) -> DataFrame:
    """Upsert ``df`` into its day partitions, keeping the first row by ``order`` per day and key."""
    days = None
    if workspace.has(table_name):
        days, partition_filter = collect_day_partitions(df)
        df = workspace.load(table_name).where(partition_filter).unionByName(df)
    deduplicated = first_per_group_by_range(df, ["day", *keys], order)
    return workspace.save_days(table_name, deduplicated, days, rebalance=False)


def merge_reports(workspace: Workspace, reports: DataFrame, source: str) -> DataFrame:
    """Upsert nested reports into the observation history and return the updated history.

    Observations are keyed by vehicle and timestamp, and only the latest version is kept. Reports
    missing either key are quarantined. ``reports`` is read several times, so it should be
    materialized.
    """
    keys = ["bus_registr_num", "observed_at"]
    fields = observation_fields()
    keyed_reports = reports.withColumns(
        {"source": F.lit(source), **{name: fields[name] for name in keys}}
    )
    has_keys = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    order = latest_version_first()
    invalid_reports = keyed_reports.where(~has_keys).withColumn(
        "day", utc_day("received_at")
    )
    upsert_by_day(
        workspace, QUARANTINE_TABLE, invalid_reports, ["source", "record_id"], order
    )
    valid_reports = keyed_reports.where(has_keys).withColumn(
        "day", utc_day("observed_at")
    )
    return upsert_by_day(workspace, HISTORY_TABLE, valid_reports, keys, order)


def initialise_counts(workspace: Workspace, snapshot: DataFrame) -> DataFrame:
    """Compute and save a snapshot's pair counts per day and stop.

    The snapshot's timeline is also saved, since it is all that incremental updates need from the
    snapshot. Any previous incremental updates are discarded.
    """
    workspace.drop(_INCREMENTAL_TIMELINE_TABLE)
    timeline = workspace.save_days(
        _SNAPSHOT_TIMELINE_TABLE, with_day_partition(build_pair_timeline(snapshot))
    )
    snapshot_counts = timeline.select(
        "day", "stop_id", leader_pair_count(LINE_STOP_KEYS).alias("previous_count")
    )
    counts = snapshot_counts.selectExpr("*", "0L AS spanning_count", "0L AS new_count")
    return workspace.save_days(COUNTS_TABLE, _sum_counts(counts, "day", "stop_id"))


def update_counts(workspace: Workspace, batch: DataFrame) -> DataFrame:
    """Add the pairs that the observations in ``batch`` form with each other and with earlier ones.

    Only the time slots affected by the batch are processed, and pairs of two snapshot reports
    are never recounted. Replayed records are deduplicated by record id.
    """
    # Building a timeline scans the input once per role, and decoding is the expensive step.
    batch = materialize(batch.select("record_id", *PAIRING_FIELDS))
    batch_timeline = materialize(
        with_day_partition(build_pair_timeline(batch, both=["record_id"]))
    )
    days, partition_filter = collect_day_partitions(batch_timeline)
    incremental_timeline = (
        upsert_by_day(
            workspace,
            _INCREMENTAL_TIMELINE_TABLE,
            batch_timeline,
            [*_TIMELINE_KEYS[1:], "record_id"],
            ["leaders"],
        )
        .where(partition_filter)
        .groupBy(*_TIMELINE_KEYS)
        .agg(
            F.sum("leaders").alias("new_leaders"),
            F.sum("followers").alias("new_followers"),
        )
    )
    slot_keys = [*LINE_STOP_KEYS, "slot"]
    affected_slots = incremental_timeline.select(slot_keys).distinct()
    snapshot_timeline = (
        workspace.load(_SNAPSHOT_TIMELINE_TABLE)
        .where(partition_filter)
        .join(affected_slots, slot_keys, "semi")
    )

    gap_micros = max_gap_micros(MAX_GAP_S)
    snapshot_followers = sum_within("followers", LINE_STOP_KEYS, gap_micros)
    new_followers = sum_within("new_followers", LINE_STOP_KEYS, gap_micros)
    incremental_counts = (
        snapshot_timeline.unionByName(incremental_timeline, allowMissingColumns=True)
        .fillna(0)
        .select(
            "day",
            "stop_id",
            (
                F.col("leaders") * new_followers
                + F.col("new_leaders") * snapshot_followers
            ).alias("spanning_count"),
            (F.col("new_leaders") * new_followers).alias("new_count"),
        )
    )
    snapshot_counts = (
        workspace.load(COUNTS_TABLE)
        .where(partition_filter)
        .drop("spanning_count", "new_count")
    )
    counts = snapshot_counts.unionByName(
        incremental_counts, allowMissingColumns=True
    ).fillna(0)
    return workspace.save_days(
        COUNTS_TABLE, _sum_counts(counts, "day", "stop_id"), days
    )


def sum_counts_by_stop(counts: DataFrame) -> DataFrame:
    """Sum the stored counts per stop across all days, with their total as ``collision_count``."""
    return _sum_counts(counts, "stop_id").withColumn(
        "collision_count", F.expr(" + ".join(_COUNT_COLUMNS))
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return (
        counts.where(F.greatest(*_COUNT_COLUMNS) > 0)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )


def with_day_partition(timeline: DataFrame) -> DataFrame:
    """Add the ``day`` partition column, dropping rows with a null line, stop or slot.

    A slot falls within one day and contains every follower its leaders pair with, so partitions
    can be processed independently.
    """
    valid_rows = timeline.where(all_not_null(*LINE_STOP_KEYS, "slot"))
    return valid_rows.withColumn("day", utc_day(F.timestamp_micros("slot")))


def collect_day_partitions(df: DataFrame) -> tuple[list[str], Column]:
    """Return the distinct days in ``df`` and a partition filter that selects them.

    The collected list is bounded by the date range. Days are collected as strings because a
    faulty clock can produce values outside Python's supported date range.
    """
    day = F.col("day").cast("string")
    days = [row[0] for row in df.select("day").distinct().select(day).collect()]
    return days, day.isin(days)
