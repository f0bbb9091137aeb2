"""Long-running queries that ingest both feeds and maintain the tables derived from the city feed.

Each topic is read and decoded once. Derived tables stream from the ingested table, so any of them
can be dropped and rebuilt from the full history.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bunchwatch.sources.messages import CITY, REPORT_SCHEMA
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming import alerts, detection, fleet
from bunchwatch.streaming.landing import ingest_feeds, live_table_name
from bunchwatch.streaming.sinks import append_to_table, await_queries
from bunchwatch.streaming.timely import DELIVERY_SLACK_S, with_watermark, filter_timely
from bunchwatch.streaming.window_counts import WINDOW_COUNTS_TABLE, start_window_counts
from bunchwatch.transit.observations import reports_to_observations

PAIRS_TABLE = "live_pairs"

# Maps each append-only table to the transformation that derives it from timely observations.
APPENDED_TABLES: dict[str, Callable[..., DataFrame]] = {
    PAIRS_TABLE: detection.live_pairs,
    "headway_alerts": alerts.headway_alerts,
    "deduplicated_reports": fleet.first_copies,
    "line_delay_windows": fleet.line_delays,
    "vehicle_sessions": fleet.on_air_sessions,
}
LIVE_TABLES = (*APPENDED_TABLES, WINDOW_COUNTS_TABLE)


def live_rows(
    table: str, timely: DataFrame, slack_s: int = DELIVERY_SLACK_S, **options: object
) -> DataFrame:
    """Build the output stream for one of ``APPENDED_TABLES`` from timely observations."""
    return APPENDED_TABLES[table](with_watermark(timely, slack_s), **options)


def get_salting_plan(
    workspace: Workspace, table: str, observations: DataFrame
) -> DataFrame:
    """Return the skewed stops used to salt the join that writes the pairs ``table``.

    The plan is computed from the timely ``observations`` available when the table is created, and
    then stays fixed because the join state is keyed by it. Drop the table to recompute the plan.
    """
    plan_table = f"{table}_layout"
    if not (workspace.has(table) and workspace.has(plan_table)):
        return workspace.save(plan_table, detection.find_skewed_stops(observations))
    return workspace.load(plan_table)


def start_live_queries(
    streams: Mapping[str, DataFrame],
    workspace: Workspace,
    tables: Iterable[str] = LIVE_TABLES,
    every: str | None = None,
    slack_s: int = DELIVERY_SLACK_S,
) -> list[StreamingQuery]:
    """Start the queries. Each has its own checkpoint, so tables can be added or paused freely.

    The backlog is ingested first. ``slack_s`` is the tolerance for out-of-order delivery of later
    records; beyond it :func:`~bunchwatch.streaming.sinks.await_queries` raises an error.
    """
    await_queries(*ingest_feeds(streams, workspace))
    queries = ingest_feeds(streams, workspace, every) if every else []
    live_path, _ = workspace.latest_edition(live_table_name(CITY))
    timely = filter_timely(
        reports_to_observations(
            workspace.spark.readStream.schema(REPORT_SCHEMA).parquet(live_path)
        )
    )

    def start_table_query(table: str) -> StreamingQuery:
        if table == WINDOW_COUNTS_TABLE:
            return start_window_counts(timely, workspace, table, every, slack_s)
        options = {}
        if table == PAIRS_TABLE:
            observations = filter_timely(
                reports_to_observations(workspace.load(live_table_name(CITY)))
            )
            options["crowded"] = get_salting_plan(workspace, table, observations)
        stream = live_rows(table, timely, slack_s, **options)
        return append_to_table(stream, workspace, table, every)

    return queries + list(map(start_table_query, tables))
