"""Load the movement stream into the fact table for historical reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import standard_text
from stocktide.layers.star import (
    FACT_TABLE_NAME,
    append_batch,
    filter_new_transactions,
    get_violation_conditions,
)
from stocktide.maintenance.tiering import TieredFact
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import cached, materialize
from stocktide.operators.merge import append_sorted
from stocktide.operators.ordered import split_into_balanced_chunks
from stocktide.sources.topics import MOVES
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.logs import DeduplicatingConsumer, Quarantine

_TRANSACTION_ORDER = ("transaction_timestamp", "transaction_id", "unit_cost")


class MovementFactLoader(DeduplicatingConsumer):
    """Costs each movement and appends it to the fact table once, as one batch per micro-batch.

    Costs and existing IDs come from rows written by other loads, never from earlier streamed
    movements, so the result is independent of arrival order. Malformed records go to
    ``quarantine``, and movements that fail fact table validation go to ``set_aside``.
    """

    _OPENING_BATCH = "opening batch"

    def __init__(
        self, store: Store, fact: TieredFact, warehouses: DataFrame, products: DataFrame
    ) -> None:
        super().__init__(store, MOVES)
        self.quarantine = Quarantine(store.section("quarantine"), MOVES)
        self.set_aside = store.table("set_aside", f"{MOVES.schema}, reason string")
        self._fact = fact
        self._sites = warehouses.select("warehouse_id", F.lit(True).alias("is_placed"))
        self._products = products.select(
            "product_id",
            standard_text("sku").alias("sku"),
            "supplier_id",
            F.lit(True).alias("is_listed"),
        )

    def open(self) -> None:
        if not self.set_aside.exists():
            last_batch_id = self._fact.read().agg(F.max("batch_id")).first()[0] or 0
            self.set_aside.publish(
                self.set_aside.current(), progress={self._OPENING_BATCH: last_batch_id}
            )

    def prepare(self, records: DataFrame) -> DataFrame:
        return self.quarantine.decode_all(records)

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        with cached(batch_df):
            super().apply(self.dated(self.quarantine.sift(batch_df, batch)), batch)

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        non_streamed_df = self._fact.read().filter(f"not ({self._is_streamed()})")
        movements = materialize(
            filter_new_transactions(
                non_streamed_df,
                new_events.withColumn("transaction_id", F.col("move_id")),
            )
        )
        with cached(
            self._conformed(with_last_cost(movements, non_streamed_df), movements)
        ) as validated_df:
            append_sorted(
                self.set_aside, validated_df.filter("reason is not null"), ["ts"], batch
            )
            append_batch(
                self._fact, lambda _: validated_df.filter("reason is null"), batch
            )

    def read(self) -> DataFrame:
        """Return the fact table rows loaded by this stream."""
        return self._fact.read().filter(self._is_streamed()).drop("tier")

    def _is_streamed(self) -> str:
        initial_batch_id = self.set_aside.current().progress.get(self._OPENING_BATCH)
        if initial_batch_id is None:
            return "false"
        return f"source_system = '{MOVES.name}' and batch_id > {initial_batch_id}"

    def _conformed(self, costed_df: DataFrame, movements: DataFrame) -> DataFrame:
        """Add the fact table columns and a rejection ``reason``, which is null for valid rows."""
        with_warehouse_df = join_dimension(
            costed_df, self._sites, "warehouse_id", "left", skewed_like=movements
        )
        conformed_df = join_dimension(
            with_warehouse_df,
            self._products,
            "product_id",
            "left",
            skewed_like=movements,
        ).selectExpr(
            "*",
            "ts as transaction_timestamp",
            "type as transaction_type",
            "try_cast(qty as decimal(18,2)) as quantity",
            "try_cast(quantity * unit_cost as decimal(18,4)) as total_value",
            f"'{MOVES.name}' as source_system",
            "0 as batch_id",
        )
        reject_conditions = {
            "unknown_warehouse": F.isnull("is_placed"),
            "unknown_product": F.isnull("is_listed"),
            "no_cost": F.isnull("unit_cost"),
            "amount_too_large": F.isnull("total_value"),
            **{
                f"{column}_breaks_{rule}": condition
                for (column, rule), condition in get_violation_conditions(
                    FACT_TABLE_NAME
                ).items()
            },
        }
        return conformed_df.withColumn(
            "reason",
            F.coalesce(
                *(
                    F.when(condition, reason)
                    for reason, condition in reject_conditions.items()
                )
            ),
        )


def with_last_cost(movements: DataFrame, fact: DataFrame) -> DataFrame:
    """Add the ``unit_cost`` of the product's latest transaction as of each movement's ``ts``.

    History before the earliest movement is first reduced to one row per product. Movements and
    costs are then sorted together in equal-sized chunks to avoid skew from hot products.
    """
    min_micros, max_micros = movements.agg(
        F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    transaction_ts = F.col("transaction_timestamp")
    costs = (
        fact.filter(transaction_ts <= F.timestamp_micros(F.lit(max_micros)))
        .groupBy(
            "product_id",
            F.greatest(transaction_ts, F.timestamp_micros(F.lit(min_micros))).alias(
                "ts"
            ),
        )
        .agg(F.max(F.struct(*_TRANSACTION_ORDER)).alias("booking"))
    )
    combined_df = movements.unionByName(costs, allowMissingColumns=True)
    chunked_df, product_window = split_into_balanced_chunks(
        combined_df, ["product_id"], ["ts", "move_id"]
    )
    forward_filled_df = product_window.with_totals_before(
        chunked_df, sums={}, maxima={"last": F.col("booking")}
    )
    return forward_filled_df.filter("move_id is not null").select(
        *movements.columns, "last.unit_cost"
    )
