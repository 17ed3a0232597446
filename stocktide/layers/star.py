"""Loading cleaned transactions into the fact table of the star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.layers.silver import SILVER_SCHEMA
from stocktide.maintenance.tiering import TieredFact
from stocktide.operators.folds import latest_per_key
from stocktide.operators.joins import join_dimension, semi_join, anti_join
from stocktide.operators.layout import cluster_by_range
from stocktide.operators.lineage import cached
from stocktide.operators.merge import build_range_filter
from stocktide.schemas import FACT, FACT_STAGING, STAR_SCHEMA, TEXT_LIMITS
from stocktide.storage.files import FileSystem
from stocktide.storage.locking import WritePolicy, write_with_lock
from stocktide.storage.store import Store
from stocktide.storage.table import Progress, Table

log = logging.getLogger(__name__)

FACT_TABLE_NAME = "fact_inventory_transactions"


def get_or_create_fact_table(
    store: Store, seed_paths: Sequence[str] | None = None
) -> Table:
    """Return the fact table, initializing a new one from the Parquet directories ``seed_paths``.

    The new table is a shallow clone: it references the source directories, which no job modifies.
    """
    table = store.table(f"star/{FACT_TABLE_NAME}", FACT)
    if seed_paths is not None and not table.exists():
        table.point_to(
            [FileSystem(store.spark, path).qualified(path) for path in seed_paths]
        )
    return table


def get_violation_conditions(table_name: str) -> dict[tuple[str, str], Column]:
    """Map each (column, constraint) pair of a star schema table to its violation condition."""
    required_cols = [
        c.name for c in StructType.fromDDL(STAR_SCHEMA[table_name]) if not c.nullable
    ]
    max_lengths = TEXT_LIMITS[table_name]
    return {
        **{(name, "not_null"): F.isnull(name) for name in required_cols},
        **{
            (name, "max_length"): F.length(name) > limit
            for name, limit in max_lengths.items()
        },
    }


def conform_to_fact_schema(cleaned_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the fact table's columns and ``reject_reason``, which is null for valid rows."""
    lookup_df = products_df.select(
        "product_id", "supplier_id", F.lit(True).alias("_listed")
    )
    enriched_df = join_dimension(cleaned_df, lookup_df, "product_id", "left").select(
        "*",
        F.col("unit_price").try_cast("decimal(18,4)").alias("unit_cost"),
        (F.col("quantity") * F.col("unit_price"))
        .try_cast("decimal(18,4)")
        .alias("total_value"),
    )
    reject_rules = {
        "null_in_critical_column": F.col("has_null_in_critical_cols"),
        "unknown_warehouse": F.col("is_invalid_warehouse_id"),
        "unknown_product": F.isnull("_listed"),
        "no_price": F.isnull("unit_price"),
        "amount_too_large": F.isnull("unit_cost") | F.isnull("total_value"),
        **{
            f"{column}_breaks_{rule}": condition
            for (column, rule), condition in get_violation_conditions(
                FACT_TABLE_NAME
            ).items()
        },
    }
    reject_reason = F.coalesce(
        *(F.when(condition, reason) for reason, condition in reject_rules.items())
    )
    return enriched_df.withColumn("reject_reason", reject_reason).drop("_listed")


class Staging:
    """Staging and reject tables for the fact table load."""

    def __init__(self, store: Store) -> None:
        self.accepted = store.table("star/staging", FACT_STAGING)
        self.rejected = store.table(
            "star/rejects", f"{SILVER_SCHEMA}, reject_reason string not null"
        )

    def fill(
        self,
        cleaned_df: DataFrame,
        products_df: DataFrame,
        progress: Progress | None = None,
        load_fn: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Overwrite both tables, routing each cleaned transaction to exactly one of them.

        ``load_fn`` is called with the accepted rows. The rejected rows and ``progress`` are
        committed only after it returns, so a run that fails earlier can be retried from the start.
        """
        with cached(conform_to_fact_schema(cleaned_df, products_df)) as conformed_df:
            self.accepted.overwrite(conformed_df.filter("reject_reason is null"))
            if load_fn:
                load_fn(self.accepted.read())
            self.rejected.overwrite(
                conformed_df.filter("reject_reason is not null"), progress
            )


def filter_new_transactions(history_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows whose transaction id is not in ``history_df``. Scans ``df`` three times."""
    join_keys = ["transaction_id"]
    existing_keys_df = (
        history_df.filter(build_range_filter(df, *join_keys))
        .select(*join_keys)
        .distinct()
    )
    return anti_join(df, semi_join(existing_keys_df, df, join_keys), join_keys)


def append_batch(
    fact: TieredFact,
    get_new_rows: Callable[[DataFrame], DataFrame],
    progress: Progress | None = None,
    policy: WritePolicy = WritePolicy(),
) -> int:
    """Append the result of ``get_new_rows`` as the next batch and return its row count.

    ``get_new_rows`` receives the fact history, including the archive. The append commits only on
    the version it was checked against, so neither retries nor concurrent writers can lose or
    duplicate a transaction.
    """

    def try_append() -> int:
        base_version = fact.hot.current()
        if base_version.covers(progress):
            return 0
        history_df = fact.read(base_version)
        with cached(get_new_rows(history_df)) as new_df:
            if appended_count := new_df.count():
                last_batch_id = history_df.agg(F.max("batch_id")).first()[0] or 0
                batch_df = new_df.withColumn("batch_id", F.lit(last_batch_id + 1))
                written = fact.hot.write(
                    cluster_by_range(batch_df, "transaction_timestamp")
                )
                fact.hot.publish(base_version, written, progress=progress)
        log.info("appended %d transactions to %s", appended_count, fact.hot.root)
        return appended_count

    return write_with_lock(fact.hot, try_append, policy)


def append_staged(
    fact: TieredFact, staged_df: DataFrame, policy: WritePolicy = WritePolicy()
) -> int:
    """Deduplicate staged transactions by id, append the new ones and return their count."""
    with cached(
        latest_per_key(staged_df, ["transaction_id"], ["transaction_timestamp"])
    ) as deduped_df:
        return append_batch(
            fact,
            lambda history_df: filter_new_transactions(history_df, deduped_df),
            policy=policy,
        )
