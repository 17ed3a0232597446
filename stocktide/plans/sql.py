"""DuckDB reference queries (UTC time zone) that tests compare with the batch pipeline's output."""

from stocktide.layers.sql import (
    CLEANED_AND_MERGED,
    CLEANED_PER_DAY,
    LANDED_RECORDS,
    STAGED_FACT_ROWS,
    cleaned,
    snapshot,
    build_daily_stock_query,
)

_RAW_WITH_LANDED = f"""(
    FROM inventory_raw
    UNION ALL
    SELECT * EXCLUDE (corrupt_record, arrived_at), 'new', arrived_at, arrived_at::DATE
    FROM ({LANDED_RECORDS})
)"""

_COUNTABLE_WITH_LANDED = f"""(
    SELECT *, unit_price AS unit_cost FROM ({cleaned(_RAW_WITH_LANDED, "transaction_id")})
    WHERE NOT has_null_in_critical_cols AND NOT is_invalid_warehouse_id
)"""

SNAPSHOT_FROM_LANDED_FILES = snapshot(build_daily_stock_query(_COUNTABLE_WITH_LANDED))

LOAD_AUDIT = f"""
WITH daily AS (
    SELECT ingestion_date, source_system, count(*) AS n FROM ({CLEANED_PER_DAY}) GROUP BY ALL
), merged AS (
    SELECT ingestion_date, merged.source_system, count(*) AS n, count(total_value) AS accepted,
           count(total_value) FILTER (is_new) AS appended, sum(total_value) FILTER (is_new) AS worth
    FROM (
        SELECT *, transaction_id NOT IN (SELECT transaction_id FROM fact_inventory_transactions)
                  AS is_new
        FROM ({CLEANED_AND_MERGED})
    ) merged LEFT JOIN ({STAGED_FACT_ROWS}) USING (transaction_id)
    GROUP BY ALL
)
SELECT ingestion_date, source_system, raw.n AS raw_records,
       raw.n - ifnull(daily.n, 0) AS same_day_duplicates,
       ifnull(daily.n, 0) - ifnull(merged.n, 0) AS superseded,
       ifnull(merged.n - accepted, 0) AS rejected,
       ifnull(accepted - merged.appended, 0) AS already_loaded,
       ifnull(merged.appended, 0) AS appended, ifnull(worth, 0)::DECIMAL(28,4) AS appended_value
FROM (SELECT ingestion_date, source_system, count(*) AS n FROM inventory_raw GROUP BY ALL) raw
LEFT JOIN daily USING (ingestion_date, source_system)
LEFT JOIN merged USING (ingestion_date, source_system)
"""
