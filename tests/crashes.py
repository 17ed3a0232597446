"""Fault injection that crashes a job after its table commits to test recovery."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from stocktide.storage.table import Table


class InjectedCrash(Exception):
    pass


def run_with_injected_crashes(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, injecting a crash after its first commit to each table.

    Returns the number of crashes.
    """
    original_publish = Table.publish
    crashed_tables = set()

    def publish_and_crash(table: Table, *args, **kwargs):
        version = original_publish(table, *args, **kwargs)
        if table.root not in crashed_tables:
            crashed_tables.add(table.root)
            raise InjectedCrash
        return version

    with patch.object(Table, "publish", publish_and_crash):
        for crash_count in count():
            try:
                job()
            except (InjectedCrash, StreamingQueryException):
                if len(crashed_tables) == crash_count:
                    raise
            else:
                return crash_count
