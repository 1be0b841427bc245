"""Command registration, shared CLI options, and helpers for the inputs and outputs they specify."""

import argparse
import inspect
import os
from collections.abc import Callable
from datetime import UTC, date, datetime
from itertools import permutations
from typing import Any
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from viewlake import files
from viewlake.operators.frames import no_rows
from viewlake.schemas import INPUT_TABLE_SCHEMAS
from viewlake.sources.database import (
    DEFAULT_CONNECTIONS,
    Database,
    ExportedDatabase,
    JdbcDatabase,
)
from viewlake.sources.listing import list_files
from viewlake.sources.log import MAX_BATCH_MESSAGES, FileLog, KafkaLog, Log
from viewlake.sources.tables import MAX_BATCH_BYTES

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], Any]
Option = tuple[str, dict[str, Any]]

_KAFKA_PREFIX = "kafka://"
_JDBC_PREFIX = "jdbc:"
# Path arguments, grouped by whether a command may overwrite the data at that path.
_OVERWRITTEN_PATH_ARGS = ("output", "silver")
_PROTECTED_PATH_ARGS = (
    "bronze",
    "data",
    "database",
    "history",
    "landed",
    "log",
    "rows",
)


class CommandRegistry:
    """Decorator that registers a function as a subcommand of the same name, using its docstring as help text."""

    def __init__(self):
        self._declared: list[tuple[Handler, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add the registered commands to an argument parser's subparsers."""
        for handler, options in self._declared:
            help_text = inspect.getdoc(handler)
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=help_text,
                description=help_text,
            )
            parser.set_defaults(handler=handler)
            tuning_options = (
                tuning_option
                for flag, _ in options
                for tuning_option in _TUNING_OPTIONS.get(flag, ())
            )
            for flag, kwargs in (*options, *tuning_options):
                parser.add_argument(flag, **kwargs)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a CLI option, which is required unless it has a default or an action."""
    if flag.startswith("--"):
        kwargs["required"] = not kwargs.keys() & {"default", "action"}
    return flag, {"help": help_text, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(flag, help_text, action="store_true")


def day(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an option that takes an ISO date."""
    return option(
        flag, help_text, type=date.fromisoformat, metavar="YYYY-MM-DD", **kwargs
    )


def every(default_seconds: int) -> Option:
    """Define the ``--every`` option, which enables continuous polling, with the given default interval."""
    help_text = f"keep polling, every {default_seconds} seconds or as given, instead of running once"
    return option(
        "--every",
        help_text,
        nargs="?",
        type=int,
        const=default_seconds,
        default=None,
        metavar="SECONDS",
    )


def month(text: str) -> date:
    """Parse ``YYYY-MM`` as the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime. Input without a time zone is assumed to be UTC."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


LOG_OPTION = option(
    "--log",
    f"folder of a file-backed log, or {_KAFKA_PREFIX}HOST:PORT[,HOST:PORT...][?OPTION=VALUE&...]",
)
DATABASE_OPTION = option(
    "--database", "folder of vod_<table>.parquet exports, or a jdbc: URL"
)
DATA = option("--data", "folder of the input tables, each <name>.parquet")
ROWS_OPTION = option("--rows", "Parquet table of response rows")
LAKE_OPTION = option("--lake", "root folder of the lake")
BRONZE_OPTION = option("--bronze", "location of the bronze table")
SILVER_OPTION = option("--silver", "location of the silver table")
OUTPUT_OPTION = option("--output", "location to write to")
RESULT_OPTION = option(
    "--output",
    "new Parquet location for the result (default: show its first rows)",
    default=None,
)
CHECKPOINT_OPTION = option("--checkpoint", "folder in which progress is saved")
LANDED_OPTION = option(
    "--landed",
    "folder of files landed by earlier tools, which count as present",
    default=None,
)
RUN_TIME_OPTION = option(
    "--run-time", "UTC time of the run (default: now)", type=utc_time, default=None
)

# Options added automatically to every command that takes --log or --database.
_TUNING_OPTIONS = {
    "--log": (
        option(
            "--batch-messages",
            "most Kafka messages in one batch of a stream",
            type=int,
            default=MAX_BATCH_MESSAGES,
        ),
        option(
            "--batch-bytes",
            "most bytes of log files in one batch of a stream",
            type=int,
            default=MAX_BATCH_BYTES,
        ),
        option(
            "--log-partitions",
            "partitions of a new topic in a folder (default: cores)",
            type=int,
            default=None,
        ),
    ),
    "--database": (
        option(
            "--connections",
            "parallel JDBC connections per table",
            type=int,
            default=DEFAULT_CONNECTIONS,
        ),
    ),
}


def validate_overwrite_paths(spark: SparkSession, args: Arguments) -> None:
    """Raise ``ValueError`` if a path that may be overwritten equals or contains another of the command's paths."""
    path_args = {
        name: vars(args).get(name)
        for name in (*_OVERWRITTEN_PATH_ARGS, *_PROTECTED_PATH_ARGS)
    }
    qualified_paths = {
        name: files.qualify_path(spark, path).rstrip("/") + "/"
        for name, path in path_args.items()
        if path and not path.startswith((_KAFKA_PREFIX, _JDBC_PREFIX))
    }
    for target, other in permutations(qualified_paths, 2):
        if target in _OVERWRITTEN_PATH_ARGS and qualified_paths[other].startswith(
            qualified_paths[target]
        ):
            raise ValueError(f"--{target} would overwrite --{other}")


def open_log(spark: SparkSession, args: Arguments) -> Log:
    """Open a file-backed or Kafka message log. URL query parameters are passed to Spark's Kafka connector."""
    if not args.log.startswith(_KAFKA_PREFIX):
        return FileLog(spark, args.log, args.batch_bytes, args.log_partitions)
    bootstrap_servers, _, query_string = args.log.removeprefix(_KAFKA_PREFIX).partition(
        "?"
    )
    return KafkaLog(
        spark, bootstrap_servers, args.batch_messages, dict(parse_qsl(query_string))
    )


def open_database(spark: SparkSession, args: Arguments) -> Database:
    """Open a directory of table exports, or a JDBC database using credentials from the environment."""
    if not args.database.startswith(_JDBC_PREFIX):
        return ExportedDatabase(spark, args.database)
    credentials = {
        "user": os.environ.get("VIEWLAKE_DB_USER"),
        "password": os.environ.get("VIEWLAKE_DB_PASSWORD"),
    }
    return JdbcDatabase(
        spark,
        args.database,
        {key: value for key, value in credentials.items() if value},
        args.connections,
    )


def read_input(spark: SparkSession, path: str | None, table: str) -> DataFrame:
    """Read Parquet from ``path`` with the schema of ``table``, or return an empty DataFrame if no path is given."""
    return (
        spark.read.schema(INPUT_TABLE_SCHEMAS[table]).parquet(path)
        if path
        else no_rows(spark, INPUT_TABLE_SCHEMAS[table])
    )


def read_landed_file_listing(spark: SparkSession, landed_dir: str | None) -> DataFrame:
    """List the files that legacy tools wrote to ``landed_dir``, or return an empty DataFrame if it is not given."""
    return (
        list_files(spark, landed_dir)
        if landed_dir
        else read_input(spark, None, "landed_files")
    )


def deliver(df: DataFrame, output_path: str | None) -> None:
    """Write ``df`` as Parquet to a path that must not exist yet, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
