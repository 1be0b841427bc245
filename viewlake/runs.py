"""Helpers for running independent tasks concurrently and reporting their metrics."""

import json
import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, is_dataclass
from datetime import UTC, datetime
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger("viewlake")

Figures = TypeVar("Figures")


@dataclass(frozen=True)
class TaskResult:
    """The return value or error of one task in a run, such as a single table or job."""

    name: str
    result: Any = None
    error: str | None = None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the lake stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_error(error: Exception) -> str:
    """Return a one-line summary of an exception. See the log for the full traceback."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def serialize_metrics(figures: Any) -> str:
    """Serialize dataclasses, dates and plain values to single-line JSON."""
    return json.dumps(
        figures,
        default=lambda value: asdict(value) if is_dataclass(value) else str(value),
        ensure_ascii=False,
    )


def report(job_name: str, figures: Figures) -> Figures:
    """Log a job's metrics as single-line JSON and return them unchanged."""
    logger.info("%s %s", job_name, serialize_metrics(figures))
    return figures


def run_concurrently(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], Any]
) -> list[TaskResult]:
    """Call ``func`` for each name concurrently. A failure is recorded and does not stop the other tasks."""

    def run_task(name: str) -> TaskResult:
        try:
            return TaskResult(name, result=func(name))
        except Exception as error:
            logger.exception("%s failed", name)
            return TaskResult(name, error=format_error(error))

    with ThreadPoolExecutor() as pool:
        # Wrap once per task so that each thread gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_task), name)
            for name in names
        ]
        return [future.result() for future in futures]


def call_with_retries(
    func: Callable[[], Figures], max_retries: int, delay_seconds: float
) -> Figures:
    """Call ``func``, retrying up to ``max_retries`` times on error. ``func`` must be idempotent."""
    for _ in range(max_retries):
        try:
            return func()
        except Exception as error:
            logger.warning(
                "Trying again in %s seconds after %s",
                delay_seconds,
                format_error(error),
            )
            time.sleep(delay_seconds)
    return func()


def first_error(figures: Any) -> str | None:
    """Return the first ``error`` in a job's metrics, searching nested dataclasses, dicts and lists."""
    if is_dataclass(figures):
        return getattr(figures, "error", None) or first_error(vars(figures))
    children = (
        figures.values()
        if isinstance(figures, dict)
        else figures if isinstance(figures, list) else ()
    )
    return next(filter(None, map(first_error, children)), None)


def require_success(results: list[TaskResult]) -> None:
    """Raise if any task failed. Use this when partial results would produce incorrect output."""
    if first_error(results):
        raise RuntimeError(f"Part of the run failed: {serialize_metrics(results)}")


def get_successful_names(results: list[TaskResult]) -> list[str]:
    """Return the names of the tasks that succeeded, or raise if there are none."""
    names = [result.name for result in results if result.error is None]
    if not names:
        raise RuntimeError(f"Nothing succeeded: {serialize_metrics(results)}")
    return names
