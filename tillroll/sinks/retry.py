"""Retries with exponential backoff for idempotent writes."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

Result = TypeVar("Result")

log = logging.getLogger(__name__)


def with_retries(
    action: Callable[[], Result],
    errors: tuple[type[Exception], ...],
    retries: int,
    first_pause: float,
) -> Result:
    """Run ``action``, retrying up to ``retries`` times on any of ``errors``. The delay doubles after each retry."""
    for attempt in range(retries):
        try:
            return action()
        except errors as error:
            log.warning("attempt %d of %d failed: %s", attempt + 1, retries + 1, error)
            time.sleep(first_pause * 2**attempt)
    return action()
