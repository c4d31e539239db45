"""Command-line entry point for corpus jobs: ``python -m tillrank.llm JOB --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillrank.llm import queries
from tillrank.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillrank.llm", description="Text corpus jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            help_text = inspect.getdoc(job)
            subparser = subparsers.add_parser(name, help=help_text.replace("%", "%%"))
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus's tables"
            )
            subparser.add_argument(
                "--result", help="new Parquet folder; else the result is shown"
            )
            subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result to Parquet or print it."""
    args = _build_parser().parse_args(argv)
    result_df = args.job(SparkSession.getActiveSession() or build_session(), args.data)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
