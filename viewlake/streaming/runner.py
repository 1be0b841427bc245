"""Helpers for running streaming queries with ``foreachBatch``."""

import threading
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from viewlake.runs import logger

BatchHandler = Callable[[DataFrame, int], None]

# Stop polling after this many consecutive failures, since the error is unlikely to be transient.
MAX_FAILED_POLLS = 30

_POLL_STOP_EVENTS: set[threading.Event] = set()


def run_stream(
    stream: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    every: int | None = None,
) -> None:
    """Pass each micro-batch and its id to ``handler``, checkpointing to ``checkpoint_path``.

    Returns once all available data is processed, in one or more bounded batches. If ``every`` is set, polls at
    that interval in seconds until :func:`stop_polling` is called, retrying a failed poll at the next interval.
    After an interruption or a failure, the last batch may be replayed with the same rows and id.
    """
    if not every:
        _process_available(stream, checkpoint_path, handler)
        return
    stop_event = threading.Event()
    consecutive_failures = 0
    _POLL_STOP_EVENTS.add(stop_event)
    while not stop_event.is_set():
        next_poll = time.monotonic() + every
        try:
            _process_available(stream, checkpoint_path, handler)
            consecutive_failures = 0
        except StreamingQueryException:
            if (consecutive_failures := consecutive_failures + 1) == MAX_FAILED_POLLS:
                raise
            logger.exception(
                "A poll failed; the next one resumes from %s", checkpoint_path
            )
        stop_event.wait(next_poll - time.monotonic())


def stop_polling() -> None:
    """Signal all polling streams in this process to stop after their current poll."""
    while _POLL_STOP_EVENTS:
        _POLL_STOP_EVENTS.pop().set()


def _process_available(
    stream: DataFrame, checkpoint_path: str, handler: BatchHandler
) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .trigger(availableNow=True)
        .start(checkpointLocation=checkpoint_path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_cached_batch(
    handler: BatchHandler, selector: Callable[[DataFrame], DataFrame] | None = None
) -> BatchHandler:
    """Wrap a handler that scans its batch several times, caching the batch so it is fetched and parsed only once.

    If ``selector`` is given, only its result is cached. The handler must call the same function to hit the cache.
    """

    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        cached = (selector(batch) if selector else batch).persist()
        try:
            handler(batch, batch_id)
        finally:
            cached.unpersist()

    return handle_cached
