"""Pair counts per line, stop and 15-minute window, updated incrementally by each micro-batch.

Counts are computed without enumerating pairs or collecting lists. The state is a timeline of the
open windows, with report counts per timestamp. Only windows that a batch updates or closes are
recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bunchwatch.functions.instants import SECOND, max_gap_micros
from bunchwatch.session import materialize
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.detection import HORIZON_S, is_follower_candidate
from bunchwatch.streaming.sinks import LateRowsError, for_each_batch
from bunchwatch.streaming.timely import DELIVERY_SLACK_S, MAX_LAG_S
from bunchwatch.transit.history import with_day_partition, collect_day_partitions
from bunchwatch.transit.pairs import (
    LINE_STOP_KEYS,
    MAX_GAP_S,
    PAIRING_FIELDS,
    build_pair_timeline,
    leader_pair_count,
    timeline_slot_length,
)

WINDOW_COUNTS_TABLE = "window_pair_counts"


def start_window_counts(
    timely: DataFrame,
    workspace: Workspace,
    name: str = WINDOW_COUNTS_TABLE,
    every: str | None = None,
    slack_s: int = DELIVERY_SLACK_S,
) -> StreamingQuery:
    """Maintain pair counts in table ``name`` by line, stop and the leader's ``window_start``.

    A pair is counted in the batch that contains its second report. ``final`` marks windows that
    timely reports can no longer change; their timeline rows are then evicted from the state.
    """
    state_table = f"{name}_timeline"
    retention_us = (
        (HORIZON_S + MAX_LAG_S + slack_s) * SECOND
        + max_gap_micros(MAX_GAP_S)
        + timeline_slot_length()
    )
    expected_at = F.when(is_follower_candidate(), F.col("expected_at"))
    reports = timely.withColumn("expected_at", expected_at).select(PAIRING_FIELDS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The timeline is committed together with its batch id, which makes retries idempotent.
        batch = materialize(batch)
        if workspace.notes(state_table)["batch"] < batch_id:
            _update_timeline_state(
                workspace, state_table, batch, batch_id, retention_us
            )
        _refresh_window_counts(workspace, name, state_table)
        for table in (name, state_table):
            workspace.discard_superseded(table)

    if not workspace.has(name):
        empty_reports = workspace.spark.createDataFrame([], reports.schema).limit(0)
        timeline = workspace.save(
            state_table,
            _build_batch_timeline(empty_reports),
            batch=-1,
            open_from=-(2**62),
        )
        workspace.save_days(name, _aggregate_window_counts(timeline, 0))
    workspace.attach(name)
    return for_each_batch(reports, workspace, name, process_batch, every=every)


def _build_batch_timeline(reports: DataFrame) -> DataFrame:
    return with_day_partition(build_pair_timeline(reports)).withColumn(
        "fresh", F.lit(True)
    )


def _update_timeline_state(
    workspace: Workspace,
    state_table: str,
    batch: DataFrame,
    batch_id: int,
    retention_us: int,
) -> None:
    """Merge a batch into the timeline and evict the windows closed by the previous batch."""
    watermark = workspace.notes(state_table)["open_from"]
    observed_us = F.unix_micros("observed_at")
    affected_from = F.least(
        observed_us, F.unix_micros("expected_at") - max_gap_micros(MAX_GAP_S)
    )
    earliest, latest = batch.agg(F.min(affected_from), F.max(observed_us)).first()
    if latest is not None and earliest - earliest % timeline_slot_length() < watermark:
        raise LateRowsError(batch_id)

    sums = [F.sum(name).alias(name) for name in ("leaders", "followers")]
    timeline = (
        workspace.load(state_table)
        .where(F.col("slot") >= watermark)
        .withColumn("fresh", F.lit(False))
        .unionByName(_build_batch_timeline(batch))
        .groupBy("day", *LINE_STOP_KEYS, "slot", "at")
        .agg(*sums, F.max("fresh").alias("fresh"))
        .select(workspace.load(state_table).columns)
    )
    watermark = watermark if latest is None else max(watermark, latest - retention_us)
    workspace.save(state_table, timeline, batch=batch_id, open_from=watermark)


def _refresh_window_counts(workspace: Workspace, name: str, state_table: str) -> None:
    timeline = workspace.load(state_table)
    watermark = workspace.notes(state_table)["open_from"]
    changed = timeline.where(F.col("fresh") | (F.col("slot") < watermark))
    days, partition_filter = collect_day_partitions(changed)
    windows = changed.selectExpr(
        *LINE_STOP_KEYS, "slot", "timestamp_micros(slot) AS window_start"
    )
    windows = windows.distinct()
    counts = _aggregate_window_counts(
        timeline.join(windows, [*LINE_STOP_KEYS, "slot"], "semi"), watermark
    )
    unchanged = (
        workspace.load(name)
        .where(partition_filter)
        .join(windows, [*LINE_STOP_KEYS, "window_start"], "anti")
    )
    workspace.save_days(name, counts.unionByName(unchanged), days)


def _aggregate_window_counts(timeline: DataFrame, watermark: int) -> DataFrame:
    return (
        timeline.withColumn("pairs", leader_pair_count(LINE_STOP_KEYS))
        .groupBy("day", "slot", *LINE_STOP_KEYS)
        .agg(F.sum("pairs").alias("pairs"))
        .where("pairs > 0")
        .select(
            F.timestamp_micros("slot").alias("window_start"),
            *LINE_STOP_KEYS,
            "pairs",
            (F.col("slot") < watermark).alias("final"),
            "day",
        )
    )
