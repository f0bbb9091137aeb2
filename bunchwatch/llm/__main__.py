"""Run one corpus job from the command line and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from bunchwatch.llm import jobs
from bunchwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="bunchwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in jobs.JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
