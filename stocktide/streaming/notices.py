"""Changelog and outbox for publishing alert changes to subscribers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.folds import latest_per_key
from stocktide.operators.keyed import UpsertTable
from stocktide.operators.layout import compact_small_folders
from stocktide.sources.feeds import to_kafka
from stocktide.storage.store import Store
from stocktide.storage.table import Progress, Table

Sender = Callable[[DataFrame], None]
"""Sends ``topic``, ``key`` and ``value`` rows. Each key's rows are in one partition, in order."""


class AlertChangelog:
    """Maintains an append-only changelog (``notices``) and the active alerts derived from it.

    Each entry records that an alert was raised, updated or withdrawn. ``sequence`` increases with
    each revision, and a revision without changes adds no entries.
    """

    def __init__(self, store: Store, schema: str, keys: Sequence[str]) -> None:
        self.notices = store.table(
            "notices", f"sequence bigint, notice string, {schema}"
        )
        self._standing = UpsertTable(store, "standing", schema, keys)

    def standing(self) -> DataFrame:
        """Return the active alerts, first applying any entries left by an interrupted revision."""
        self._settle()
        return self._standing.read()

    def revise(
        self, before: DataFrame, after: DataFrame, batch: Progress | None = None
    ) -> None:
        """Replace the active alerts ``before`` with ``after`` and log the diff to the changelog."""
        keys = self._standing.keys
        alert = F.struct(*self._standing.columns)
        changes = (
            after.select(*keys, alert.alias("new"))
            .join(before.select(*keys, alert.alias("old")), keys, "full")
            .filter("old is distinct from new")
            .selectExpr(
                f"{self.notices.current().number + 1} as sequence",
                "if(old is null, 'raised', if(new is null, 'withdrawn', 'updated')) as notice",
                "coalesce(new, old) as alert",
            )
            .select("sequence", "notice", "alert.*")
        )
        _append_in_sequence(self.notices, changes, batch)
        self._settle()

    def _settle(self) -> None:
        log_version = self.notices.current()
        last_applied = self._standing.log.current().progress.get("notices", 0)
        if last_applied < log_version.number:
            changes = self.notices.read(log_version).filter(
                F.col("sequence") > last_applied
            )
            upserts = changes.filter("notice != 'withdrawn'")
            self._standing.replace(
                upserts, stale=changes, progress={"notices": log_version.number}
            )


class Outbox:
    """Stores all outgoing messages and tracks delivery progress separately."""

    def __init__(self, store: Store) -> None:
        schema = "sequence bigint, topic string, key string, value string"
        self.messages = store.table("outbox", schema)
        self._deliveries = store.table("deliveries", "sequence bigint")

    def take(
        self, changelog: AlertChangelog, topic: str, keys: Sequence[str], **labels: str
    ) -> None:
        """Enqueue a JSON message per new changelog entry, adding ``labels`` as constant fields."""
        progress_key = " ".join([topic, *labels.values()])
        log_version = changelog.notices.current()
        outbox_version = self.messages.current()
        if log_version.number <= (
            last_enqueued := outbox_version.progress.get(progress_key, 0)
        ):
            return
        changes = changelog.notices.read(log_version).filter(
            F.col("sequence") > last_enqueued
        )
        labelled = changes.withColumns(
            {name: F.lit(value) for name, value in labels.items()}
        )
        messages = to_kafka(labelled, topic, keys).withColumn(
            "sequence", F.lit(outbox_version.number + 1)
        )
        _append_in_sequence(self.messages, messages, {progress_key: log_version.number})

    def deliver(self, send: Sender) -> None:
        """Send pending messages with at-least-once delivery.

        Messages are marked as sent only after ``send`` returns, so some may be resent after a
        failure. Subscribers can deduplicate them using the ``sequence`` field in the payload.
        """
        outbox_version = self.messages.current()
        delivery_version = self._deliveries.current()
        if outbox_version.number <= (
            last_sent := delivery_version.progress.get("outbox", 0)
        ):
            return
        pending = self.messages.read(outbox_version).filter(
            F.col("sequence") > last_sent
        )
        send(
            pending.repartition("key")
            .sortWithinPartitions("sequence", "value")
            .drop("sequence")
        )
        self._deliveries.publish(
            delivery_version, progress={"outbox": outbox_version.number}
        )


def replay_alert_messages(
    messages: DataFrame, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Replay messages in order and return each active alert with its latest message."""
    alert = F.from_json("value", f"notice string, {schema}").alias("alert")
    decoded = messages.select(alert, "*").selectExpr(
        "alert.*", "key as message_key", "value as message", "sequence"
    )
    latest = latest_per_key(decoded, keys, ["sequence"])
    return latest.filter("notice != 'withdrawn'").drop("notice", "sequence")


def _append_in_sequence(table: Table, df: DataFrame, progress: Progress | None) -> None:
    table.append(df, progress)
    compact_small_folders(
        table, lambda existing_df: existing_df.sortWithinPartitions("sequence")
    )
