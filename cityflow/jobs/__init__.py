"""Batch jobs that write to a warehouse. Every job is safe to rerun after an interruption at any point."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log a pipeline stage's duration. On failure, add the stage name to the exception and re-raise it."""
    start_time = time.perf_counter()
    try:
        yield
    except Exception as error:
        error.add_note(
            f"Stage '{name}' failed. Earlier stages are kept; run the chain again to retry."
        )
        raise
    log.info("stage '%s' took %.1f s", name, time.perf_counter() - start_time)
