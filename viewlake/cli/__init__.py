"""Run data lake jobs and queries from the command line.

Each job prints its metrics as JSON and exits with status 1 if any of its tables, topics or sub-jobs failed.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewlake.catalog import get_named_queries
from viewlake.cli import lake, vod, web
from viewlake.cli.options import validate_overwrite_paths
from viewlake.runs import serialize_metrics, first_error, logger
from viewlake.scratch import cleanup_scratch
from viewlake.session import get_spark_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="viewlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (web, vod, lake):
        module.command.add_to(subparsers)
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        handler=None
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in the given Spark session, print its metrics and return the exit status."""
    validate_overwrite_paths(spark, args)
    metrics = args.handler(spark, args)
    if metrics is not None:
        print(serialize_metrics(metrics))
    return 1 if first_error(metrics) else 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    if args.handler is None:
        for name, query_fn in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query_fn)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    with get_spark_session(f"viewlake {args.handler.__name__}") as spark:
        try:
            return run(spark, args)
        finally:
            cleanup_scratch(spark)
