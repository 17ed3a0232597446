"""DuckDB queries for the actuals that tests compare forecasts against. Time zone must be UTC."""

from stocktide.layers.sql import REPORTED_STOCK

MONTHLY_SALES = """
SELECT product_category, date_trunc('month', transaction_timestamp)::DATE AS month,
       sum(quantity) AS units
FROM fact_inventory_transactions JOIN dim_products USING (product_id)
WHERE transaction_type = 'pick' GROUP BY ALL
"""

STOCKOUT_OUTCOMES = f"""
SELECT warehouse_id, product_id, bool_or(days_left < 7 AND units <= 0) IS TRUE AS ran_out
FROM (SELECT *, max(snapshot_date) OVER () - snapshot_date AS days_left FROM ({REPORTED_STOCK}))
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING bool_or(days_left = 7 AND units > 0)
"""
