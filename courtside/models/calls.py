"""Batching, request budget and retries around a model call."""

from __future__ import annotations

import re
import time
from collections import deque
from collections.abc import Callable


class Throttled(Exception):
    """The service refused a call for rate reasons; ``retry_after`` in seconds."""

    def __init__(self, message: str = "429 Too Many Requests", retry_after: float | None = None):
        super().__init__(message)
        self.retry_after = retry_after


_RETRY_HINT = re.compile(r"(?:retry after |retryDelay\W*)([0-9.]+)", re.IGNORECASE)


def is_throttled(error: Exception) -> bool:
    """Throttling errors are the only ones retried."""
    return isinstance(error, Throttled) or "429" in str(error)


def retry_hint(error: Exception) -> float | None:
    if isinstance(error, Throttled) and error.retry_after is not None:
        return error.retry_after
    m = _RETRY_HINT.search(str(error))
    return float(m.group(1)) if m else None


class RequestBudget:
    """At most ``limit`` calls in any sliding ``window`` seconds."""

    def __init__(self, limit: int, window: float = 60.0,
                 clock: Callable[[], float] = time.monotonic,
                 sleep: Callable[[float], None] = time.sleep):
        self.limit = max(1, int(limit))
        self.window = window
        self.clock = clock
        self.sleep = sleep
        self.calls: deque[float] = deque()

    def acquire(self) -> None:
        while True:
            now = self.clock()
            while self.calls and now - self.calls[0] >= self.window:
                self.calls.popleft()
            if len(self.calls) < self.limit:
                self.calls.append(now)
                return
            self.sleep(self.window - (now - self.calls[0]))


def call_with_retry(fn: Callable, *args, max_retries: int = 5, first_wait: float = 10.0,
                    max_wait: float = 120.0, hint_margin: float = 2.0,
                    sleep: Callable[[float], None] = time.sleep, budget: RequestBudget | None = None):
    """Call ``fn``; on throttling wait (hint + margin, else doubling backoff) and retry."""
    wait = first_wait
    for attempt in range(max_retries + 1):
        if budget is not None:
            budget.acquire()
        try:
            return fn(*args)
        except Exception as error:
            if not is_throttled(error) or attempt == max_retries:
                raise
            hint = retry_hint(error)
            sleep(hint + hint_margin if hint is not None else wait)
            wait = min(wait * 2, max_wait)
    raise AssertionError("unreachable")


def batches(items: list, size: int):
    for start in range(0, len(items), size):
        yield items[start:start + size]
