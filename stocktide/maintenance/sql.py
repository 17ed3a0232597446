"""Reference DuckDB queries (UTC time zone) that tests compare with the maintenance jobs' output."""

import re

from stocktide.schemas import FACT

UNCHANGED_FACT = "SELECT * FROM fact_inventory_transactions"

TOTALS_BY_TIER = """
SELECT if(transaction_timestamp < '2022-07-01', 'cold', 'hot') AS tier,
       date_trunc('month', transaction_timestamp)::DATE AS month, warehouse_id,
       count(*) AS transaction_count, sum(quantity)::DECIMAL(28,2) AS total_quantity,
       sum(quantity::DECIMAL(19,2) * unit_cost) AS total_value
FROM fact_inventory_transactions GROUP BY ALL
"""

KEY_SKEW = """
SELECT column_name, count(*) AS distinct_values, first(id ORDER BY n DESC, id) AS top_value,
       max(n) AS top_rows, max(n) / sum(n) AS top_share, max(n) / avg(n) AS skew_ratio
FROM (
    SELECT column_name, id, count(*) AS n
    FROM (UNPIVOT fact_inventory_transactions ON warehouse_id, product_id, supplier_id
          INTO NAME column_name VALUE id)
    GROUP BY ALL
)
GROUP BY ALL
"""

EXACT_COLUMN_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_values,
           replace(min({name})::VARCHAR, '+00', '') AS min_value,
           replace(max({name})::VARCHAR, '+00', '') AS max_value,
           max(if(typeof({name}) = 'VARCHAR', length({name}::VARCHAR), NULL))::INT AS max_length
    FROM fact_inventory_transactions
    """ for name in re.findall(r"(\w+) \S+ not null", FACT))

WRITE_TIMES = """
SELECT table_name, one, written_at
FROM unnest(['fact_inventory_transactions', 'inventory_raw', 'dim_warehouses', 'dim_products'])
     names(table_name)
LEFT JOIN (
    SELECT 'fact_inventory_transactions' AS table_name, 1 AS one,
           transaction_timestamp AS written_at
    FROM fact_inventory_transactions
    UNION ALL SELECT 'inventory_raw', 1, ingestion_timestamp FROM inventory_raw
    UNION ALL SELECT 'dim_warehouses', 1, NULL FROM dim_warehouses
    UNION ALL SELECT 'dim_products', 1, NULL FROM dim_products
) USING (table_name)
"""

SNAPSHOT_SIZES = f"""
SELECT snapshot_at, table_name, row_count,
       row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY snapshot_at)
           AS new_rows,
       last_written_at
FROM (
    SELECT snapshot_at, table_name,
           count(one) FILTER ((written_at < snapshot_at) IS NOT FALSE) AS row_count,
           max(written_at) FILTER (written_at < snapshot_at) AS last_written_at
    FROM ({WRITE_TIMES}),
         generate_series(TIMESTAMPTZ '2025-06-30', TIMESTAMPTZ '2025-07-01', INTERVAL 8 HOURS)
         schedule(snapshot_at)
    GROUP BY 1, 2
)
"""
