"""Sharing a budget of requests per host among tasks that cannot talk to each other.

Time is cut into slots of one request each, and the slots are dealt out to the tasks in turn. No
slot is used twice for a host, so any stretch of time sees no more requests than it touches slots.
That holds for any number of tasks, whenever each starts, and for a task that is tried again.
Clocks that differ between machines shift single requests but not the rate.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark import TaskContext


class RateLimiter:
    """A task's part of ``per_second`` requests to each host, when ``tasks`` share them."""

    def __init__(
        self,
        per_second: float,
        tasks: int,
        clock: Callable[[], float] = time.time,
        sleep: Callable[[float], object] = time.sleep,
    ):
        if not per_second > 0:
            raise ValueError(f"The rate of requests must be positive, got {per_second}")
        self.per_second = per_second
        self.tasks = tasks
        self.clock = clock
        self.sleep = sleep
        self._used: dict[str | None, int] = {}

    def wait(self, url: str, task: int | None = None) -> None:
        """Return within a slot in which this task may send a request for ``url``."""
        task = TaskContext.get().partitionId() if task is None else task
        host = _parse_host(url)
        # The slot that is under way at the start may have served an earlier job or attempt.
        used = self._used.get(host, self._slot())
        while (slot := self._slot()) <= used or (slot - task) % self.tasks:
            following = max(slot, used) + 1
            own = following + (task - following) % self.tasks
            self.sleep(max(own / self.per_second - self.clock(), 1e-6))
        self._used[host] = slot

    def _slot(self) -> int:
        return int(self.clock() * self.per_second)


def _parse_host(url: str) -> str | None:
    try:
        return urlsplit(url).hostname
    except ValueError:
        return None
