"""DuckDB reference query (UTC time zone) that tests compare against the supplier dimension."""

from stocktide.streaming.sql import COMPLETED_DELIVERIES

SUPPLIERS = f"""
WITH finished AS ({COMPLETED_DELIVERIES}),
ids AS (
    SELECT supplier_id AS id FROM dim_products WHERE supplier_id IS NOT NULL
    UNION SELECT supplier_id FROM fact_inventory_transactions
    UNION SELECT supplier_id FROM finished
)
SELECT id AS supplier_id,
       (SELECT ifnull(min(supplier), 'Unknown') FROM dim_products WHERE supplier_id = id)
           AS supplier_name,
       'Unknown' AS country,
       (SELECT round(avg(if(status = 'short', 0, 500)))::INT * 0.01
        FROM finished WHERE supplier_id = id)::DECIMAL(3,2) AS rating,
       if(id IN (SELECT supplier_id FROM fact_inventory_transactions
                 WHERE transaction_timestamp >= '2025-04-02'), 'Active', 'Inactive') AS status,
       (SELECT ifnull(min(transaction_timestamp)::DATE, DATE '2025-07-01')
        FROM fact_inventory_transactions WHERE supplier_id = id) AS created_date
FROM ids
"""
