"""Replay a recorded feed in broker arrival order.

A file stream does not read a table's files in time order, so a watermark would treat much of a
recording as late data. A replay first partitions the recording into slices of consecutive arrival
times. Streaming the slices sequentially keeps state as small as it would be on the live feed.

Replays write to separately named tables, so they never interfere with a live stream.
"""

import datetime as dt
import json
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bunchwatch.sources.files import escape_glob
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.sinks import append_to_table, await_queries, dry_run_stream
from bunchwatch.streaming.timely import timely_records
from bunchwatch.transit.observations import AT_STOP

SLICE_RECORDS_PER_CORE = 500_000

# A watermark advances only when data arrives, so the last windows of a recording would stay open
# indefinitely. This far-future sentinel record closes them. It never appears in the output,
# because its own windows never close.
_SENTINEL_TIMESTAMP = "9999-12-31T00:00:00Z"
_SENTINEL_MESSAGE = {
    "properties": {
        "last_position": {
            "origin_timestamp": _SENTINEL_TIMESTAMP,
            "state_position": AT_STOP,
            "last_stop": {"id": ""},
            "delay": {"actual": 0},
        },
        "trip": {"gtfs": {"route_short_name": ""}, "vehicle_registration_number": 0},
    }
}


def replay_table_name(name: str) -> str:
    """Return the name of the replay's version of a table."""
    return f"replayed_{name}"


class ReplaySlices:
    """A recording processed by ``transform`` and stored in ``table_name``, partitioned by slice.

    The recording is identified by a digest of its records. If it was stored earlier and records
    have since been appended, only the new records are sliced and added. Any other recording
    raises ``ValueError``.
    """

    def __init__(
        self,
        records: DataFrame,
        workspace: Workspace,
        table_name: str,
        get_boundaries: Callable[[DataFrame], Sequence[dt.datetime]],
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    ):
        self.workspace = workspace
        prev_metadata = workspace.notes(table_name)
        sort_key = F.array(F.unix_micros("received_at"), "record_id")
        is_stored = (
            sort_key <= F.lit(prev_metadata["last"])
            if prev_metadata.get("last")
            else F.lit(False)
        )
        row_hash = F.xxhash64("record_id", "received_at", "value").cast("decimal(38)")
        prefix_digest, full_digest, max_sort_key = records.agg(
            F.sum(F.when(is_stored, row_hash)).cast("string"),
            F.sum(row_hash).cast("string"),
            F.max(sort_key),
        ).first()
        if prefix_digest != prev_metadata.get("digest"):
            raise ValueError(
                f"{table_name} was begun on another recording; use another workspace"
            )

        if not prev_metadata or prefix_digest != full_digest:
            new_df = records.where(~is_stored)
            boundaries = list(get_boundaries(new_df))
            transformed_df = transform(new_df)
            crossed_boundaries = F.filter(
                F.lit(boundaries), lambda boundary: boundary <= F.col("received_at")
            )
            sliced_df = transformed_df.withColumn(
                "slice", F.size(crossed_boundaries) if boundaries else F.lit(0)
            )
            metadata = {
                "digest": full_digest,
                "last": max_sort_key,
                "slices": len(boundaries) + 1,
            }
            metadata |= {
                "builds_on": self._stored(table_name),
                "rows": transformed_df.schema.jsonValue(),
            }
            with workspace.new_edition(table_name, **metadata) as path:
                sliced_df.write.partitionBy("slice").parquet(path)

        self.schema = StructType.fromJson(workspace.notes(table_name)["rows"])
        self._slices = [
            (path, slice_index)
            for path, num_slices in self._stored(table_name).items()
            for slice_index in range(num_slices)
        ]

    def streams(self) -> list[DataFrame]:
        """Return one streaming DataFrame per slice.

        Run the same query to completion on each in order, sharing one checkpoint, so that a
        restarted replay skips the data it has already processed.
        """
        return [
            self.stream_of(f"{path}/slice={slice_index}")
            for path, slice_index in self._slices
        ]

    def first(self) -> DataFrame:
        """Return the first slice, the only feed data available to a stream at startup."""
        path, slice_index = self._slices[0]
        schema = StructType(list(self.schema)).add("slice", "integer")
        return (
            self.workspace.spark.read.schema(schema)
            .parquet(path)
            .where(f"slice = {slice_index}")
        )

    def stream_of(self, path: str) -> DataFrame:
        """Read the Parquet files in ``path`` as a stream, using the slice schema."""
        reader = self.workspace.spark.readStream.schema(self.schema)
        return reader.parquet(f"{escape_glob(path)}/*.parquet")

    def _stored(self, table_name: str) -> dict[str, int]:
        """Return the slice count of each stored table version, keyed by path."""
        if not self.workspace.has(table_name):
            return {}
        path, metadata = self.workspace.latest_edition(table_name)
        return metadata["builds_on"] | {path: metadata["slices"]}


def even_cuts(
    records: DataFrame, slice_records: int | None = None
) -> list[dt.datetime]:
    """Return arrival-time boundaries for slices of about ``slice_records`` records each."""
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    num_slices = math.ceil(
        records.count() / (slice_records or SLICE_RECORDS_PER_CORE * num_cores)
    )
    if num_slices <= 1:
        return []
    quantiles = records.select(
        F.unix_seconds("received_at").alias("second")
    ).approxQuantile(
        "second", [i / num_slices for i in range(1, num_slices)], 0.05 / num_slices
    )
    return [
        dt.datetime.fromtimestamp(seconds, dt.UTC) for seconds in sorted(set(quantiles))
    ]


def prepare_timely_slices(
    records: DataFrame, workspace: Workspace, slice_records: int | None = None
) -> ReplaySlices:
    """Slice a recording's timely observations, decoding once for all replays in the workspace."""
    get_boundaries = partial(even_cuts, slice_records=slice_records)
    return ReplaySlices(
        records,
        workspace,
        replay_table_name("timely_observations"),
        get_boundaries,
        timely_records,
    )


def replay_into_table(
    slices: ReplaySlices,
    job: Callable[[DataFrame], DataFrame],
    name: str,
    holds_back: bool = True,
) -> DataFrame:
    """Run a streaming ``job`` over slices from :func:`prepare_timely_slices` and return all rows.

    Rows are appended to the replay table for ``name`` as they are finalized, and a second call
    resumes from the checkpoint. Set ``holds_back`` if the job buffers rows until the watermark
    advances. The remaining rows are then flushed using a copy of the checkpoint, so the original
    can still be resumed when the recording grows.
    """
    workspace = slices.workspace
    table_name = replay_table_name(name)
    for stream_df in slices.streams():
        await_queries(append_to_table(job(stream_df), workspace, table_name))
    if not holds_back:
        return workspace.load(table_name)

    sentinel_df = workspace.spark.range(1, numPartitions=1).select(
        F.lit(-1).cast("long").alias("record_id"),
        F.lit(_SENTINEL_TIMESTAMP).cast("timestamp").alias("received_at"),
        F.lit(json.dumps(_SENTINEL_MESSAGE)).cast("binary").alias("value"),
    )
    sentinel_path = workspace.scratch_folder()
    timely_records(sentinel_df).write.parquet(sentinel_path)
    return workspace.load(table_name).union(
        dry_run_stream(job(slices.stream_of(sentinel_path)), workspace, table_name)
    )
