"""Temporary views that expose stored tables to SQL and refresh when the tables change."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

_view_sources: dict[
    tuple[SparkSession, str], tuple[Callable[[], DataFrame], Collection[str]]
] = {}


def register_view(
    name: str, read_fn: Callable[[], DataFrame], table_roots: Collection[str]
) -> None:
    """Register ``read_fn()`` as a temp view, refreshed when this process changes a source table.

    Commits from other processes become visible once the view is registered again.
    """
    df = read_fn()
    df.createOrReplaceTempView(name)
    _view_sources[df.sparkSession, name] = read_fn, table_roots


def refresh_views(spark: SparkSession, root: str) -> None:
    """Refresh the views that depend on the table at ``root`` in all sessions of the application."""
    for (session, name), (read_fn, table_roots) in list(_view_sources.items()):
        if root in table_roots and session.sparkContext is spark.sparkContext:
            read_fn().createOrReplaceTempView(name)
