"""Command-line interface for running the pipeline on delivered recap files: ``python -m tabprep --help``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabprep.plans.run import PHASES, PipelineRun
from tabprep.queries.runs import RECAP_CONFIG
from tabprep.recaps import read_deliveries


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabprep", description="Prepare delivered recap files for analysis."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run = subparsers.add_parser("run", help="run all phases")
    run.add_argument("input", help="folder with CSV files or a recap_files table")
    run.add_argument(
        "--no-report", action="store_true", help="do not write run_summary.json"
    )
    phase = subparsers.add_parser("phase", help="run one phase")
    phase.add_argument("name", choices=PHASES)
    phase.add_argument(
        "--input",
        help="deliveries to load, or a Parquet table to use instead of the previous phase's",
    )
    resume = subparsers.add_parser(
        "resume", help="run the phases that have not finished"
    )
    resume.add_argument(
        "--until", choices=PHASES, default=PHASES[-1], help="the last phase to run"
    )
    for subparser in run, phase, resume:
        subparser.add_argument("output", help="folder of the run")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Execute a subcommand and print the run report as JSON."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("tabprep").getOrCreate()
    run = PipelineRun(spark, args.output, RECAP_CONFIG)
    if args.command == "run":
        run.run_all(
            lambda: read_deliveries(spark, args.input), save_report=not args.no_report
        )
    elif args.command == "resume":
        run.resume(args.until)
    elif args.input is None:
        run.run_phase(args.name)
    elif args.name == "loading":
        run.run_phase(args.name, read_deliveries(spark, args.input))
    else:
        run.run_phase(args.name, spark.read.parquet(args.input))
    print(json.dumps(run.report(), indent=2))


if __name__ == "__main__":
    main()
