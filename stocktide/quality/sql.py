"""DuckDB reference queries (UTC time zone) that tests compare with the data quality reports."""

from stocktide.layers.sql import (
    CLEANED_PER_DAY,
    LANDED_CSV_FIELDS,
    LANDED_JSON_OBJECTS,
    SNAPSHOT_FROM_POSITIONS,
    parse_id_sql,
    parse_timestamp_sql,
)
from stocktide.schemas import BUSINESS_COLUMNS

COLUMN_TEST_RESULTS = f"""
SELECT ingestion_date, split_part(test, ' ', 1) AS test_name,
       split_part(test, ' ', 2) AS column_name, failures, failures = 0 AS passed
FROM (
    UNPIVOT (
        SELECT ingestion_date,
               count(*) - count(transaction_id) AS "not_null transaction_id",
               count(*) - count(transaction_timestamp) AS "not_null transaction_timestamp",
               count(*) - count(warehouse_id) AS "not_null warehouse_id",
               count(*) - count(product_id) AS "not_null product_id",
               count(*) - count(quantity) AS "not_null quantity",
               count(DISTINCT transaction_id) FILTER (copies > 1) AS "unique transaction_id",
               count(warehouse_id) FILTER (is_invalid_warehouse_id) AS "relationships warehouse_id"
        FROM (
            SELECT *, count(*) OVER (PARTITION BY ingestion_date, transaction_id) AS copies
            FROM ({CLEANED_PER_DAY})
        )
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE ingestion_date) INTO NAME test VALUE failures
)
"""

THRESHOLD_BREACHES = f"""
SELECT * EXCLUDE allowed FROM (
    SELECT ingestion_date,
           unnest(['duplicate', 'null', 'invalid_warehouse']) || '_rate_exceeded' AS test_name,
           unnest([0.001, 0.01, 0]::DOUBLE[]) AS allowed,
           unnest([count(*) - count(DISTINCT transaction_id),
                   count(*) FILTER (has_null_in_critical_cols),
                   count(*) FILTER (is_invalid_warehouse_id)]) / count(*) AS metric_value
    FROM ({CLEANED_PER_DAY}) GROUP BY ingestion_date
)
WHERE metric_value > allowed
"""

SNAPSHOT_TEST_RESULTS = f"""
SELECT snapshot_date, split_part(test, ' ', 1) AS test_name,
       split_part(test, ' ', 2) AS column_name, failures, failures = 0 AS passed
FROM (
    UNPIVOT (
        SELECT snapshot_date,
               count(*) - count(warehouse_id) AS "not_null warehouse_id",
               count(*) - count(product_id) AS "not_null product_id",
               count(*) - count(total_quantity) AS "not_null total_quantity",
               count(warehouse_id) - count(region) AS "relationships warehouse_id",
               count(product_id) - count(sku) AS "relationships product_id",
               count(*) FILTER (total_quantity < 0) AS "not_negative total_quantity",
               count(*) FILTER (avg_daily_sales_7d < 0) AS "not_negative avg_daily_sales_7d",
               -- A snapshot that was built correctly cannot fail these.
               0 AS "unique product_id", 0 AS "accepted_values stockout_risk",
               0 AS "agrees_with_risk reorder_flag", 0 AS "matches_source total_quantity",
               0 AS "matches_source total_value"
        FROM ({SNAPSHOT_FROM_POSITIONS})
        LEFT JOIN dim_warehouses USING (warehouse_id) LEFT JOIN dim_products USING (product_id)
        GROUP BY snapshot_date
    ) ON COLUMNS(* EXCLUDE snapshot_date) INTO NAME test VALUE failures
)
"""

FLAG_COUNTS = f"""
SELECT ingestion_date, source_system, count(*) AS records,
       count(*) FILTER (is_negative_qty) AS negative_qty,
       count(*) FILTER (is_missing_warehouse_id) AS missing_warehouse_id,
       count(*) FILTER (is_missing_product_id) AS missing_product_id,
       count(*) FILTER (is_missing_sku) AS missing_sku,
       count(*) FILTER (has_null_in_critical_cols) AS null_in_critical_cols,
       count(*) FILTER (is_invalid_warehouse_id) AS invalid_warehouse_id,
       count(*) FILTER (true NOT IN (
           is_negative_qty, is_missing_warehouse_id, is_missing_product_id, is_missing_sku,
           has_null_in_critical_cols, is_invalid_warehouse_id)) AS clean_records
FROM ({CLEANED_PER_DAY}) GROUP BY ALL
"""

DUPLICATE_IDS = f"""
SELECT id AS transaction_id, count(*) AS copies,
       count(DISTINCT [{", ".join(BUSINESS_COLUMNS[1:])}]) AS versions,
       count(DISTINCT ingestion_date) AS ingestion_days,
       min(ingestion_timestamp) AS first_ingested_at, max(ingestion_timestamp) AS last_ingested_at
FROM (SELECT *, {parse_id_sql("transaction_id")} AS id FROM inventory_raw)
WHERE id IS NOT NULL GROUP BY id HAVING copies > 1
"""

FRESHNESS = """
SELECT cadence.source_system, allowed_minutes, max(ingestion_timestamp) AS last_ingested_at,
       (epoch_us(TIMESTAMP '2025-07-01') - epoch_us(last_ingested_at)) / 6e7 AS age_minutes,
       (age_minutes <= allowed_minutes) IS TRUE AS is_fresh
FROM (VALUES ('wms', 15), ('ecommerce', 60), ('erp', 1440)) cadence(source_system, allowed_minutes)
LEFT JOIN inventory_raw raw
       ON raw.source_system = cadence.source_system AND ingestion_timestamp <= '2025-07-01'
GROUP BY 1, 2
"""

OUTAGES = """
SELECT * FROM (
    SELECT source_system, run AS silent_from,
           lead(run) OVER (PARTITION BY source_system ORDER BY run) AS silent_until,
           (epoch_us(ifnull(silent_until, '2025-07-01')) - epoch_us(run)) / 6e7 AS silent_minutes,
           round(silent_minutes / minutes)::BIGINT - 1 AS missed_runs
    FROM (VALUES ('wms', 15), ('ecommerce', 60), ('erp', 1440)) cadence(source_system, minutes)
    LEFT JOIN (
        SELECT DISTINCT source_system, ingestion_timestamp AS run FROM inventory_raw
        WHERE run <= '2025-07-01'
    ) USING (source_system)
)
WHERE missed_runs > 0 OR silent_from IS NULL
"""

SCHEMA_DRIFT = f"""
WITH files AS (
    SELECT file_name, source_system, list_distinct(flatten(list(json_keys(object)))) AS found
    FROM ({LANDED_JSON_OBJECTS}) WHERE object IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT file_name, source_system, cells FROM ({LANDED_CSV_FIELDS}) WHERE is_header
), names AS (
    SELECT *, unnest(list_distinct(found || {list(BUSINESS_COLUMNS)})) AS field_name FROM files
)
SELECT file_name, source_system, field_name,
       if(list_contains(found, field_name), 'unexpected', 'missing') AS issue
FROM names WHERE list_contains(found, field_name) != (field_name IN {BUSINESS_COLUMNS})
"""

LATENESS = f"""
SELECT *, (ingestion_date - event_date)::INT AS days_late, (days_late > 0) IS TRUE AS is_late
FROM (
    SELECT source_system, ingestion_date, {parse_timestamp_sql("timestamp_string")}::DATE AS event_date,
           count(*) AS records
    FROM inventory_raw GROUP BY ALL
)
"""

DUPLICATE_KEYS = """
SELECT 'transaction_id' AS column_name, transaction_id::VARCHAR AS key_value,
       count(*) AS copies, count(DISTINCT fact) AS versions
FROM fact_inventory_transactions fact GROUP BY 2 HAVING copies > 1
UNION ALL
SELECT 'sku', lower(trim(sku, ' ')), count(*), count(DISTINCT dim_products)
FROM dim_products GROUP BY 2 HAVING count(*) > 1
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, {key} AS missing_id, count(*) AS orphan_rows,
           sum(quantity::DECIMAL(19,2) * unit_cost) AS orphan_value,
           min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen
    FROM fact_inventory_transactions ANTI JOIN {dimension} USING ({key}) GROUP BY 2
    """
    for key, dimension in (
        ("warehouse_id", "dim_warehouses"),
        ("product_id", "dim_products"),
    )
)

VALUE_CONSISTENCY = """
SELECT date_trunc('month', transaction_timestamp)::DATE AS month, source_system,
       count(*) AS transaction_count, sum(total_value)::DECIMAL(28,4) AS booked_value,
       sum(computed) AS computed_value,
       count(*) FILTER (abs(total_value - computed) > 0.00005) AS mismatched_rows,
       mismatched_rows = 0 AS passed
FROM (SELECT *, quantity::DECIMAL(19,2) * unit_cost AS computed FROM fact_inventory_transactions)
GROUP BY 1, 2
"""
