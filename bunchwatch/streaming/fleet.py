"""Per-vehicle and per-line streams. ``timely`` is a stream returned by ``with_watermark``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bunchwatch.operators.columns import all_not_null
from bunchwatch.operators.ranking import first_per_group
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.sinks import overwrite_table_per_batch
from bunchwatch.streaming.timely import EVENT_TIME_COLUMN, time_window, window_start
from bunchwatch.transit.history import FEED, SNAPSHOT, latest_version_first
from bunchwatch.transit.observations import filter_not_null, is_at_stop

SESSION_BREAK_S = 300
VEHICLE_STATE_TABLE = "vehicle_state"


def first_copies(timely: DataFrame) -> DataFrame:
    """Deduplicate reports by vehicle and observation time, keeping the earliest received.

    ``dropDuplicates`` would keep whichever duplicate a batch happens to process first. Aggregating
    is deterministic and emits a report once the watermark rules out further duplicates. Reports
    with a null vehicle are never treated as duplicates.
    """
    null_vehicle_key = F.when(F.col("bus_registr_num").isNull(), F.col("record_id"))
    output_columns = [
        "record_id",
        "bus_registr_num",
        "observed_at",
        "bus_number",
        "delay",
    ]
    return (
        timely.groupBy(EVENT_TIME_COLUMN, "bus_registr_num", null_vehicle_key)
        .agg(F.min(F.struct("received_at", *output_columns)).alias("first"))
        .select([f"first.{name}" for name in output_columns])
    )


def on_air_sessions(timely: DataFrame, break_s: int = SESSION_BREAK_S) -> DataFrame:
    """Sessionize reports per vehicle with inactivity gap ``break_s``, emitting closed sessions."""
    return (
        timely.where("bus_registr_num IS NOT NULL")
        .groupBy(
            "bus_registr_num", F.session_window(EVENT_TIME_COLUMN, f"{break_s} seconds")
        )
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            F.count("*").alias("reports"),
            F.count_if(is_at_stop()).alias("at_stop_reports"),
        )
        .drop("session_window")
    )


def line_delays(
    timely: DataFrame, length_s: int = 900, slide_s: int = 300
) -> DataFrame:
    """Emit the mean, minimum and maximum delay per line as each sliding window closes."""
    metrics = {
        "reports": F.count("*"),
        "mean_delay_s": F.avg("delay"),
        "min_delay": F.min("delay"),
        "max_delay": F.max("delay"),
    }
    return (
        timely.where(all_not_null("bus_number", "delay"))
        .groupBy("bus_number", time_window(length_s, slide_s))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(
            "bus_number",
            F.timestamp_micros(window_start()).alias("window_start"),
            *metrics,
        )
    )


def track_vehicles(
    snapshot: DataFrame,
    stream: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each vehicle's latest observation into a table initialized from ``snapshot``.

    The latest observation is kept regardless of arrival order, so late or retried batches are safe.
    Observations timestamped after their arrival indicate clock skew and are ignored.
    """
    if not workspace.has(VEHICLE_STATE_TABLE):
        workspace.save(
            VEHICLE_STATE_TABLE,
            _get_latest_per_vehicle(_to_vehicle_updates(snapshot, SNAPSHOT)),
        )

    def merge_with_state(batch: DataFrame) -> DataFrame:
        return _get_latest_per_vehicle(
            batch.unionByName(workspace.load(VEHICLE_STATE_TABLE))
        )

    updates = _to_vehicle_updates(stream, FEED)
    return overwrite_table_per_batch(
        updates, workspace, VEHICLE_STATE_TABLE, merge_with_state, every=every
    )


def _to_vehicle_updates(observations: DataFrame, source: str) -> DataFrame:
    state_columns = [
        "observed_at",
        "bus_number",
        "bus_state",
        "last_stop_id",
        "delay",
        "x",
        "y",
    ]
    return (
        filter_not_null(observations, "bus_registr_num", "observed_at")
        .where("observed_at <= received_at")
        .withColumn("source", F.lit(source))
        .select("bus_registr_num", "source", "record_id", *state_columns, "received_at")
    )


def _get_latest_per_vehicle(updates: DataFrame) -> DataFrame:
    order = [F.desc("observed_at"), *latest_version_first()]
    return first_per_group(updates, ["bus_registr_num"], order)
