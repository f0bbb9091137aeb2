"""Ingest the feeds into live tables, count their records, and take snapshots."""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bunchwatch.session import run_concurrently
from bunchwatch.sources.messages import FEEDS, decode_reports
from bunchwatch.sources.tables import DataDirOverlay, union_feeds
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.sinks import append_to_table, overwrite_table_per_batch
from bunchwatch.transit.observations import FIELD_PATHS

COUNTS_TABLE = "feed_row_counts"


def live_table_name(feed: str) -> str:
    """Return the name of the table to which a feed's reports are appended."""
    return f"{feed}_live"


def snapshot_table_name(feed: str) -> str:
    """Return the name of a feed's snapshot table."""
    return f"{feed}_snapshot"


def ingest_feeds(
    streams: Mapping[str, DataFrame], workspace: Workspace, every: str | None = None
) -> list[StreamingQuery]:
    """Start one query per feed that decodes its raw records into the feed's live table."""
    return [
        append_to_table(
            decode_reports(records), workspace, live_table_name(feed), every
        )
        for feed, records in streams.items()
    ]


def freeze(
    workspace: Workspace, feed: str, before: dt.datetime | None = None
) -> DataFrame:
    """Overwrite a feed's snapshot with the batches committed so far. Ingestion can keep running.

    ``before`` is an exclusive cutoff on arrival time, used to reproduce a past snapshot.
    """
    reports = workspace.load(live_table_name(feed))
    if before:
        reports = reports.where(F.col("received_at") < before)
    return workspace.save(snapshot_table_name(feed), reports)


def snapshot_feeds(workspace: Workspace, before: dt.datetime | None = None) -> None:
    """Snapshot the live tables of both feeds with :func:`freeze`, without ingesting new data."""
    run_concurrently(
        workspace.spark, *[partial(freeze, workspace, feed, before) for feed in FEEDS]
    )


def overlay_snapshots(data_dir: str, workspace: Workspace) -> DataDirOverlay:
    """Return an overlay of ``data_dir`` that uses the workspace's snapshots instead of its own.

    Every job accepts the overlay in place of a data directory.
    """
    paths = {
        f"{feed}_reports": workspace.latest_edition(snapshot_table_name(feed))[0]
        for feed in FEEDS
    }
    return DataDirOverlay(data_dir, paths)


def start_feed_counts(
    streams: Mapping[str, DataFrame], workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of running counts per feed: all records (``n``) and those with no line."""
    line_path = FIELD_PATHS["bus_number"]
    zero_counts = (
        workspace.spark.tvf.explode(F.lit(list(FEEDS)))
        .toDF("feed")
        .selectExpr("feed", "0L AS n", "0L AS n_without_line")
    )
    if not workspace.has(COUNTS_TABLE):
        workspace.save(COUNTS_TABLE, zero_counts)

    def fill_missing_feeds(totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n", "n_without_line")]
        return totals.unionByName(zero_counts).groupBy("feed").agg(*sums)

    totals = (
        union_feeds(lambda feed: decode_reports(streams[feed], [line_path]))
        .groupBy("feed")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col(line_path).isNull()).alias("n_without_line"),
        )
    )
    return overwrite_table_per_batch(
        totals, workspace, COUNTS_TABLE, fill_missing_feeds, "complete", every
    )
