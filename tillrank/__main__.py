"""CLI entry point: ``python -m tillrank JOB --data FOLDER`` runs any batch or streaming job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillrank import plans
from tillrank.session import build_session
from tillrank.sources.workspace import Workspace
from tillrank.streaming.batches import read_table_stream
from tillrank.streaming.copurchases import CopurchaseCounter
from tillrank.streaming.feed import FeedIngest
from tillrank.streaming.popularity import PopularityTracker

# Maps each streaming job name to its class and the table that defines its input schema.
STREAMING_JOBS = {
    "follow_feed": (FeedIngest, "purchase_feed"),
    "follow_popularity": (PopularityTracker, "purchases"),
    "follow_copurchases": (CopurchaseCounter, "purchases"),
}
OPTION_TYPES = {int: int, float: float, str: str, str | None: str}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``tillrank.plans`` functions that take an input path and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(job)
            input_dir_params = {"data_dir", "raw_dir"} & {*signature.parameters}
            if (
                input_dir_params
                and signature.return_annotation is DataFrame
                and name[0] != "_"
            ):
                jobs[name] = job
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillrank", description="Retail recommendation jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    jobs = discover_batch_jobs() | {
        name: job for name, (job, _) in STREAMING_JOBS.items()
    }
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder of input tables or arriving files"
        )
        subparser.add_argument(
            "--result", help="new Parquet folder for the result; else it is shown"
        )
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--output", required=True, help="folder for state and tables"
            )
            subparser.add_argument(
                "--every", help="keep running at this interval, e.g. '1 minute'"
            )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "output_dir":
                subparser.add_argument(
                    "--output", dest="output_dir", help="folder for all outputs"
                )
            elif (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation in OPTION_TYPES
            ):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=OPTION_TYPES[parameter.annotation],
                    default=parameter.default,
                    required=parameter.default is parameter.empty,
                )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job in STREAMING_JOBS:
        job_class, table_name = STREAMING_JOBS[args.job]
        job = job_class(Workspace(spark, args.output))
        job.start(
            read_table_stream(spark, args.data, table_name), args.every
        ).awaitTermination()
        return job.current()
    job = discover_batch_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    return job(
        spark, args.data, **{k: v for k, v in vars(args).items() if k in job_params}
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its result to Parquet or print it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillrank").setLevel(logging.INFO)
    result_df = _run_job(SparkSession.getActiveSession() or build_session(), args)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
