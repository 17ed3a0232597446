"""Reconcile record counts from the raw layer to the fact table, querying tables by name only."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stocktide.operators.lineage import materialize
from stocktide.quality.verdict import CheckResult

_LOAD_AUDIT_SQL = """
WITH loaded AS (
    SELECT transaction_id, (min(batch_id) <= :opening_batch) IS TRUE AS was_known,
           sum(total_value) AS value
    FROM star_fact SEMI JOIN star_staging USING (transaction_id)
    GROUP BY transaction_id
), sightings AS (
    SELECT ingestion_date, source_system, 'raw' AS place, 0 AS value FROM bronze_transactions
    UNION ALL SELECT ingestion_date, source_system, 'daily', 0 FROM silver_daily_transactions
    UNION ALL SELECT ingestion_date, source_system, 'merged', 0 FROM silver_transactions
    UNION ALL SELECT ingestion_date, source_system, 'rejected', 0 FROM star_rejects
    UNION ALL SELECT ingestion_date, source_system, if(was_known, 'known', 'appended'), value
    FROM silver_transactions JOIN loaded USING (transaction_id)
)
SELECT ingestion_date, source_system,
       count_if(place = 'raw') AS raw_records,
       count_if(place = 'raw') - count_if(place = 'daily') AS same_day_duplicates,
       count_if(place = 'daily') - count_if(place = 'merged') AS superseded,
       count_if(place = 'rejected') AS rejected,
       count_if(place = 'known') AS already_loaded,
       count_if(place = 'appended') AS appended,
       CAST(sum(if(place = 'appended', value, 0)) AS DECIMAL(28,4)) AS appended_value
FROM sightings
GROUP BY ingestion_date, source_system
"""


def audit_load(spark: SparkSession, opening_batch: int | None) -> CheckResult:
    """Count raw records by outcome per ingestion date and source, and check that they reconcile.

    Requires ``Warehouse.name_tables``. ``opening_batch`` is the last fact batch before the load.
    """
    counts = materialize(spark.sql(_LOAD_AUDIT_SQL, {"opening_batch": opening_batch}))
    report = counts.selectExpr(
        "*",
        """least(same_day_duplicates, superseded) >= 0 and raw_records =
        same_day_duplicates + superseded + rejected + already_loaded + appended as accounted_for""",
    )
    return CheckResult("load audit", report, "accounted_for")
