"""Command-line interface for running jobs, streaming the live feeds and managing a workspace."""

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from bunchwatch.plans import all_jobs
from bunchwatch.session import build_session
from bunchwatch.sources.broker import KafkaConfig, read_kafka_stream
from bunchwatch.sources.messages import FEEDS
from bunchwatch.sources.workspace import Workspace
from bunchwatch.streaming.landing import snapshot_feeds, overlay_snapshots
from bunchwatch.streaming.service import LIVE_TABLES, start_live_queries
from bunchwatch.streaming.sinks import await_queries
from bunchwatch.streaming.timely import DELIVERY_SLACK_S

_JOB_OPTIONS = ("workspace", "broker", "catalog_path", "day", "moment")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(_options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    print(
        "".join(f"{name:30}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(options, name) for name in _JOB_OPTIONS if getattr(options, name)
    }
    for name in job_kwargs:
        if name not in job_params:
            raise SystemExit(f"{options.job} has no use for --{name.replace('_', '-')}")

    spark = build_session(options.master)
    if "workspace" in job_params:
        job_kwargs["workspace"] = Workspace(spark, options.workspace, options.database)
    data_dir = options.data
    if options.snapshots:
        data_dir = overlay_snapshots(data_dir, Workspace(spark, options.snapshots))
    result_df = job(spark, data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)


def _follow(options: argparse.Namespace) -> None:
    workspace = _build_workspace(options)
    streams = {
        feed: read_kafka_stream(workspace.spark, options.broker, feed) for feed in FEEDS
    }
    await_queries(
        *start_live_queries(
            streams, workspace, options.tables, options.every, options.slack
        )
    )


def _snapshot(options: argparse.Namespace) -> None:
    snapshot_feeds(_build_workspace(options), options.moment)


def _drop(options: argparse.Namespace) -> None:
    _build_workspace(options).drop(*options.tables)


def _list_superseded(options: argparse.Namespace) -> None:
    workspace = _build_workspace(options)
    for name in workspace.names():
        print(
            "".join(f"{directory}\n" for directory in workspace.superseded(name)),
            end="",
        )


def _build_workspace(options: argparse.Namespace) -> Workspace:
    return Workspace(build_session(options.master), options.workspace, options.database)


def _load_broker_config(path: str) -> KafkaConfig:
    """Load the Kafka config from a file to keep credentials out of process lists and history."""
    try:
        return KafkaConfig(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from None


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bunchwatch", description="Find bus bunching with Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job on a data folder")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--snapshots", help="a workspace whose frozen snapshots to analyse instead"
    )
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    run.add_argument("--catalog-path", help="a stop catalog file, or a folder of them")
    run.add_argument(
        "--day", type=dt.date.fromisoformat, help="the one UTC day to backfill"
    )
    run.add_argument(
        "--moment", type=_parse_timestamp, help="when to take the snapshot, in ISO 8601"
    )

    follow = subparsers.add_parser(
        "follow", help="keep the live tables up to date until stopped"
    )
    follow.set_defaults(command=_follow)
    follow.add_argument(
        "--every", default="30 seconds", help="the interval between micro-batches"
    )
    follow.add_argument(
        "--tables", nargs="*", choices=LIVE_TABLES, default=list(LIVE_TABLES)
    )
    follow.add_argument(
        "--slack",
        type=int,
        default=DELIVERY_SLACK_S,
        help="how many seconds of disorder to allow",
    )

    snapshot = subparsers.add_parser(
        "freeze", help="take a snapshot of both live tables"
    )
    snapshot.set_defaults(command=_snapshot)
    snapshot.add_argument(
        "--moment", type=_parse_timestamp, help="leave out what arrived from then on"
    )

    drop = subparsers.add_parser(
        "drop", help="drop tables, so that their jobs start afresh"
    )
    drop.set_defaults(command=_drop)
    drop.add_argument("tables", nargs="+")

    superseded = subparsers.add_parser(
        "superseded", help="list the folders that no table uses"
    )
    superseded.set_defaults(command=_list_superseded)

    for subparser in (run, follow):
        subparser.add_argument(
            "--broker",
            type=_load_broker_config,
            required=subparser is follow,
            help="a JSON file with servers, username and password",
        )
    for subparser in (run, follow, snapshot, drop, superseded):
        subparser.add_argument(
            "--workspace",
            required=subparser is not run,
            help="the folder of stored tables and checkpoints",
        )
        subparser.add_argument(
            "--database", help="the database in which SQL finds the tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
    return parser
