"""Lease-based locking for jobs that write to the same table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from time import monotonic, sleep, time
from typing import TypeVar

from stocktide.storage.journal import Journal, WriteConflict
from stocktide.storage.table import Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class WritePolicy:
    """Lock timeout, lease and retry settings for a writer.

    A lock expires after ``lease_seconds``, so a crashed writer cannot block the table forever.
    Overrunning a lease is still safe: one of the concurrent writers gets a write conflict.
    """

    lock_wait_seconds: float = 60
    poll_seconds: float = 1
    lease_seconds: float = 3600
    attempts: int = 5
    first_backoff_seconds: float = 2


@contextmanager
def write_lock(table: Table, policy: WritePolicy = WritePolicy()) -> Iterator[None]:
    """Hold the table's write lock; raise ``TimeoutError`` if it cannot be acquired in time."""
    leases = Journal(table.spark, f"{table.root}/_locks")
    deadline = monotonic() + policy.lock_wait_seconds
    while not (lease_number := _try_acquire_lease(leases, policy.lease_seconds)):
        if monotonic() >= deadline:
            raise TimeoutError(f"another writer still holds {table.root}")
        log.info("waiting for the writer that holds %s", table.root)
        sleep(policy.poll_seconds)
    log.info("locked %s", table.root)
    try:
        yield
    finally:
        leases.try_add(lease_number + 1, {"held_until": 0})
        log.info("unlocked %s", table.root)


def write_with_lock(
    table: Table, write_fn: Callable[[], Result], policy: WritePolicy = WritePolicy()
) -> Result:
    """Run ``write_fn`` under the table's lock, retrying conflicts with exponential backoff.

    Conflicts come from writers that bypass the lock. Any other error is raised immediately.
    """
    with write_lock(table, policy):
        for attempt in count(1):
            try:
                result = write_fn()
            except Exception as error:
                log.warning(
                    "attempt %d to write %s failed: %s", attempt, table.root, error
                )
                if not isinstance(error, WriteConflict) or attempt >= policy.attempts:
                    raise
                sleep(policy.first_backoff_seconds * 2 ** (attempt - 1))
            else:
                log.info("attempt %d to write %s succeeded", attempt, table.root)
                return result


def _try_acquire_lease(leases: Journal, lease_seconds: float) -> int | None:
    last_number = leases.last_number()
    if last_number and leases.entry(last_number)["held_until"] > time():
        return None
    return (
        last_number + 1
        if leases.try_add(last_number + 1, {"held_until": time() + lease_seconds})
        else None
    )
