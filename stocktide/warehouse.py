"""Current view of the warehouse: the input tables combined with the data loaded into a store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stocktide.layers.bronze import BronzeLayer
from stocktide.layers.gold import GoldLayer
from stocktide.layers.silver import SilverLayer
from stocktide.layers.star import FACT_TABLE_NAME, Staging, get_or_create_fact_table
from stocktide.maintenance.recovery import StandbyRegion
from stocktide.maintenance.tiering import TieredFact
from stocktide.reports.refresh import read_latest_summary, get_summary_tables
from stocktide.sources.inputs import Inputs
from stocktide.sources.landing import LandingZone, LandingFolder, LandingTable
from stocktide.storage.store import Store
from stocktide.storage.views import register_view

# Spark config key for the standby region, so that jobs follow a cutover automatically.
STANDBY_CONFIG_KEY = "spark.stocktide.standby"


class Warehouse(Inputs):
    """Inputs whose raw layer and fact table include the data loaded into ``store``, if given.

    After a cutover, the restored tables and the standby region's store are used instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: str | None = None,
        standby: str | None = None,
        follow_cutover: bool = True,
    ) -> None:
        super().__init__(spark, data_dir)
        standby = standby or spark.conf.get(STANDBY_CONFIG_KEY, None)
        cutover = (
            StandbyRegion(Store(spark, standby)).live()
            if standby and follow_cutover
            else None
        )
        self._restored = cutover.snapshot.tables if cutover else {}
        self._root = cutover.store.root if cutover else store

    @cached_property
    def store(self) -> Store:
        """The store that jobs write their tables to. Defaults to a new scratch directory."""
        store = Store(self._spark, self._root)
        self._root = store.root
        return store

    @property
    def has_store(self) -> bool:
        """Whether a store has been configured or created."""
        return self._root is not None

    def paths(self, name: str) -> list[str]:
        return (
            self._restored[name].folders
            if name in self._restored
            else super().paths(name)
        )

    @property
    def raw(self) -> DataFrame:
        """Raw input transactions, plus those ingested into the bronze layer."""
        input_df = super().raw
        if not self.has_store:
            return input_df
        return input_df.unionByName(
            BronzeLayer(self.store).read().select(*input_df.columns)
        )

    @property
    def fact(self) -> DataFrame:
        """All stock movements, including appended and archived rows."""
        if self.has_store and get_or_create_fact_table(self.store).exists():
            return self.stored_fact().read().drop("tier")
        return super().fact

    def stored_fact(self) -> TieredFact:
        """Return the writable fact table, initializing it from the input on first use."""
        return TieredFact(
            get_or_create_fact_table(self.store, self.paths(FACT_TABLE_NAME)),
            self.store,
        )

    def landing(self, landing_dir: str | None, streamed: bool = True) -> LandingZone:
        """Return the landing zone at ``landing_dir``, defaulting to the ``landing_files`` table."""
        if landing_dir:
            return LandingFolder(self._spark, landing_dir)
        return LandingTable((self.stream if streamed else self.table)("landing_files"))

    def name_tables(self) -> list[str]:
        """Register the layers as SQL views in this session and return their names. Loads no data.

        Each view reflects its table's current rows and is empty until the table is first written.
        """
        store = self.store
        silver = SilverLayer(store)
        staging = Staging(store)
        gold = GoldLayer(store)
        views = {
            "bronze_transactions": (
                lambda: self.raw,
                *BronzeLayer(store).tables.values(),
            ),
            "silver_daily_transactions": (silver.daily.read, silver.daily),
            "silver_transactions": (silver.merged.read, silver.merged.log),
            "star_staging": (staging.accepted.read, staging.accepted),
            "star_rejects": (staging.rejected.read, staging.rejected),
            "star_fact": (lambda: self.fact, get_or_create_fact_table(store)),
            "star_warehouses": (lambda: self.warehouses,),
            "star_products": (lambda: self.products,),
            "gold_daily_snapshot": (gold.reported.read, gold.reported),
            "gold_movement_snapshot": (gold.read_derived, gold.derived),
            "gold_monthly_summary": (
                lambda: read_latest_summary(store),
                *get_summary_tables(store),
            ),
        }
        for name, (read_fn, *tables) in views.items():
            register_view(name, read_fn, [table.root for table in tables])
        return list(views)
