"""CLI entry point: `python -m pulsegate JOB --data FOLDER [--output FOLDER]`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulsegate.jobs import JOBS
from pulsegate.session import build_session
from pulsegate.sources.published import Published
from pulsegate.streaming.runner import TriggerOptions

# Maps each job parameter to its CLI flag.
_CLI_FLAGS = {
    "data_dir": "--data",
    "output_dir": "--output",
    "threshold": "--threshold",
    "floors": "--floors",
    "experiment_name": "--experiment",
    "cut_off": "--cut-off",
    "pace": "--every or --files-per-batch",
}

type Job = Callable[..., DataFrame]


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> int:
    """Run the requested job, or list all `jobs` if none is specified, and return the exit code."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    job_kwargs = _build_job_kwargs(parser, args, jobs[args.job])

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pulsegate").setLevel(logging.INFO)
    spark = spark or build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result_df = jobs[args.job](spark, **job_kwargs)
    except (FileNotFoundError, LookupError, ValueError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.output and "output_dir" not in job_kwargs:
        result_df = Published(spark, args.output, args.job).replace(result_df)
    rows_to_show = args.show if args.show is not None or args.output else 20
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pulsegate", description="Run a job. Without a job, list them all."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data", help="the folder of the input tables, or of CSV exports"
    )
    parser.add_argument(
        "--output",
        help="the folder in which results are published; jobs that write need it",
    )
    parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="result rows to print; 20 unless --output is given",
    )
    parser.add_argument(
        "--threshold", type=float, help="a threshold in place of the frozen one"
    )
    parser.add_argument(
        "--floors", type=float, nargs="+", help="the precision floors to report"
    )
    parser.add_argument(
        "--experiment",
        metavar="NAME",
        help="the experiment in which runs are logged and compared",
    )
    parser.add_argument(
        "--cut-off",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the end of the training data",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, such as every '1 minute'",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch of a stream"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def _build_job_kwargs(
    parser: argparse.ArgumentParser, args: argparse.Namespace, job: Job
) -> dict:
    """Map CLI arguments to job kwargs, exiting on a missing required option or an unsupported one."""
    parameters = inspect.signature(job).parameters
    cli_values = {
        "data_dir": args.data,
        "output_dir": args.output if "output_dir" in parameters else None,
        "threshold": args.threshold,
        "floors": args.floors,
        "experiment_name": args.experiment,
        "cut_off": args.cut_off,
        "pace": (
            TriggerOptions(args.files_per_batch, args.every)
            if args.files_per_batch or args.every
            else None
        ),
    }
    job_kwargs = {
        name: value for name, value in cli_values.items() if value is not None
    }
    for name, flag in _CLI_FLAGS.items():
        if name in job_kwargs and name not in parameters:
            parser.error(f"{args.job} does not take {flag}")
        if name in parameters and name not in job_kwargs:
            # Without an output directory, the job would write to a temp location and could not be resumed or inspected.
            if (
                name == "output_dir"
                or parameters[name].default is inspect.Parameter.empty
            ):
                parser.error(f"{args.job} needs {flag}")
    return job_kwargs


if __name__ == "__main__":
    sys.exit(main())
