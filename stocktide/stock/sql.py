"""DuckDB reference queries (UTC time zone) that tests compare with the stock reports."""

from stocktide.layers.sql import REPORTED_STOCK, SNAPSHOT_FROM_POSITIONS
from stocktide.streaming.sql import COMPLETED_DELIVERIES

_MOVEMENTS = """
SELECT *, transaction_timestamp::DATE AS day,
       if(transaction_type = 'pick', -quantity, quantity) AS moved
FROM fact_inventory_transactions
"""

ON_HAND = f"""
SELECT snapshot_date, warehouse_id, product_id,
       sum(if(day = snapshot_date, moved, 0))::DECIMAL(28,2) AS net_movement,
       sum(moved)::DECIMAL(28,2) AS quantity_on_hand
FROM (SELECT DATE '2025-04-01' + range::INT AS snapshot_date FROM range(91))
JOIN ({_MOVEMENTS}) ON day <= snapshot_date
GROUP BY ALL
"""

TRAILING_SALES = f"""
SELECT day + age::INT AS sales_date, warehouse_id, product_id,
       sum(if(age = 0, quantity, 0))::DECIMAL(28,2) AS units_sold,
       sum(quantity)::DECIMAL(28,2) AS units_7d, sum(quantity) / 7 AS avg_daily_sales_7d
FROM (SELECT *, unnest(range(7)) AS age FROM ({_MOVEMENTS}) WHERE transaction_type = 'pick')
GROUP BY ALL
"""

MONTH_END_VALUE = f"""
SELECT month, warehouse_id, product_category, sum(stock)::DECIMAL(28,2) AS closing_quantity,
       sum(stock * cost) AS closing_value
FROM (
    SELECT month, warehouse_id, product_id, sum(moved) AS stock,
           arg_max(unit_cost, (transaction_timestamp, transaction_id, unit_cost)) AS cost
    FROM (SELECT (DATE '2022-07-01' + to_months(range::INT))::DATE AS month FROM range(36))
    JOIN ({_MOVEMENTS}) ON day <= last_day(month)
    GROUP BY ALL
)
JOIN dim_warehouses USING (warehouse_id) JOIN dim_products USING (product_id)
GROUP BY ALL
"""

MOVING_AVERAGE_VALUE = f"""
SELECT warehouse_id, product_id, stock::DECIMAL(28,2) AS quantity_on_hand,
       list_reduce(receipts, lambda old, new: {{
           held: new.held, units: new.units,
           cost: if(new.held <= 0, new.cost,
                    (new.held * old.cost + new.units * new.cost) / (new.held + new.units))
       }}).cost AS average_cost,
       stock * average_cost AS stock_value
FROM (
    SELECT warehouse_id, product_id, sum(moved) AS stock,
           list({{held: held::DOUBLE, units: quantity::DOUBLE, cost: unit_cost::DOUBLE}}
                ORDER BY step) FILTER (transaction_type = 'receipt' AND quantity > 0) AS receipts
    FROM (
        SELECT *, sum(moved) OVER (PARTITION BY warehouse_id, product_id ORDER BY step) - moved
                  AS held
        FROM (
            SELECT *, row_number() OVER (ORDER BY transaction_timestamp, transaction_id,
                                                  transaction_type, quantity, unit_cost) AS step
            FROM ({_MOVEMENTS})
        )
    )
    GROUP BY ALL
)
"""

REORDER_LIST = f"""
SELECT warehouse_id, product_id, sku, supplier, units::DECIMAL(28,2) AS total_quantity,
       units * days / sold AS days_of_supply,
       if(units * days < 3 * sold, 'HIGH', 'MEDIUM') AS stockout_risk,
       ((((7 * sold - units * days) * 10000)::HUGEINT - 1) // (days * 10000) + 1)::BIGINT
           AS shortfall_units,
       row_number() OVER (PARTITION BY warehouse_id
                          ORDER BY round(days_of_supply, 6), product_id)::INT AS priority
FROM ({REPORTED_STOCK}) LEFT JOIN dim_products USING (product_id)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_positions)
  AND warehouse_id IS NOT NULL AND product_id IS NOT NULL AND sold > 0 AND units * days < 7 * sold
"""

STOCKOUT_RISK_PERIODS = f"""
WITH risky AS (
    SELECT *, (snapshot_date - 1 = lag(snapshot_date) OVER
                  (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date)) IS TRUE AS goes_on
    FROM ({SNAPSHOT_FROM_POSITIONS})
    WHERE stockout_risk = 'HIGH' AND warehouse_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT warehouse_id, product_id, start_date, max(snapshot_date) AS end_date,
       count(*) AS spell_days, count(*) FILTER (total_quantity <= 0) AS empty_days,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM stock_positions) AS is_ongoing
FROM (
    SELECT *, max(snapshot_date) FILTER (NOT goes_on) OVER
                  (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date) AS start_date
    FROM risky
)
GROUP BY 1, 2, 3
"""

WAREHOUSE_HEALTH = f"""
SELECT snapshot_date, warehouse_id, region, sum(total_quantity)::DECIMAL(28,2) AS total_quantity,
       sum(total_value) AS total_value,
       if(capacity > 0, 100 * sum(total_quantity) / capacity, NULL) AS utilization_pct,
       count(product_id) AS products, count(product_id) FILTER (reorder_flag) AS reorder_products,
       count(product_id) FILTER (stockout_risk = 'HIGH') AS high_risk_products
FROM ({SNAPSHOT_FROM_POSITIONS}) JOIN dim_warehouses USING (warehouse_id)
GROUP BY snapshot_date, warehouse_id, region, capacity
"""

STOCK_BY_AGE = f"""
WITH past AS (FROM ({_MOVEMENTS}) WHERE day <= '2025-06-30'),
stock AS (
    SELECT warehouse_id, product_id, sum(moved) AS held,
           max(day) FILTER (transaction_type = 'pick') AS last_sale_date
    FROM past GROUP BY ALL HAVING held > 0
), lots AS (
    SELECT warehouse_id, product_id, day, DATE '2025-06-30' - day AS age, sum(quantity) AS size,
           sum(quantity::DECIMAL(19,2) * unit_cost) / size AS cost,
           sum(sum(quantity)) OVER (PARTITION BY warehouse_id, product_id ORDER BY day DESC) AS upto
    FROM past WHERE transaction_type = 'receipt' AND quantity > 0 GROUP BY 1, 2, 3
), kept AS (
    SELECT *, size - greatest(upto - held, 0) AS units
    FROM lots JOIN stock USING (warehouse_id, product_id) WHERE upto - size < held
)
SELECT warehouse_id, product_id, stock.held::DECIMAL(28,2) AS quantity_on_hand,
       ifnull(sum(units * cost), 0) AS fifo_value, sum(units * age) / sum(units) AS avg_age_days,
       min(day) AS oldest_receipt_date, stock.last_sale_date,
       sum(if(age < 30, units, 0))::DECIMAL(28,2) AS units_0_to_29_days,
       sum(if(age BETWEEN 30 AND 89, units, 0))::DECIMAL(28,2) AS units_30_to_89_days,
       sum(if(age BETWEEN 90 AND 364, units, 0))::DECIMAL(28,2) AS units_90_to_364_days,
       sum(if(age >= 365, units, 0))::DECIMAL(28,2) AS units_from_365_days,
       (stock.held - ifnull(sum(units), 0))::DECIMAL(28,2) AS units_without_receipt
FROM stock LEFT JOIN kept USING (warehouse_id, product_id)
GROUP BY warehouse_id, product_id, stock.held, stock.last_sale_date
"""

_ANNUAL_SALES = f"""(
    SELECT *, quantity::DECIMAL(19,2) * unit_cost AS worth FROM ({_MOVEMENTS})
    WHERE transaction_type = 'pick' AND day BETWEEN '2024-07-01' AND '2025-06-30'
)"""

TURNOVER = f"""
SELECT warehouse_id, product_category, ifnull(sold, 0)::DECIMAL(38,6) AS cost_of_sales,
       held AS avg_stock_value, if(held > 0, cost_of_sales / held, NULL) AS turns,
       if(held > 0 AND sold > 0, 365 * held / sold, NULL) AS days_in_stock
FROM (
    SELECT warehouse_id, product_category, sum(closing_value) / 12 AS held
    FROM ({MONTH_END_VALUE}) WHERE month >= '2024-07-01' GROUP BY ALL
) LEFT JOIN (
    SELECT warehouse_id, product_category, sum(worth) AS sold
    FROM {_ANNUAL_SALES} JOIN dim_products USING (product_id) GROUP BY ALL
) USING (warehouse_id, product_category)
"""

PRODUCT_CLASSES = f"""
WITH monthly AS (
    SELECT warehouse_id, product_id, range AS month,
           sum(if(month(day) = range, quantity, 0)) AS units,
           sum(if(month(day) = range, worth, 0)) AS worth
    FROM {_ANNUAL_SALES}, range(1, 13) GROUP BY ALL
), yearly AS (
    SELECT warehouse_id, product_id, sum(worth) AS sales_value,
           stddev_pop(units) / avg(units) AS variation
    FROM monthly GROUP BY ALL HAVING sales_value > 0 AND sum(units) > 0
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(sales_value) OVER best AS reached,
           sum(sales_value) OVER (PARTITION BY warehouse_id) AS whole
    FROM yearly WINDOW best AS (PARTITION BY warehouse_id ORDER BY sales_value DESC, product_id)
)
SELECT warehouse_id, product_id, sales_rank, sales_value, reached / whole AS cumulative_share,
       CASE WHEN 20 * (reached - sales_value) >= 19 * whole THEN 'C'
            WHEN 5 * (reached - sales_value) >= 4 * whole THEN 'B' ELSE 'A' END AS abc_class,
       variation,
       if(round(variation, 12) > 1, 'Z', if(round(variation, 12) > 0.5, 'Y', 'X')) AS xyz_class
FROM ranked
"""

REORDER_LEVELS = f"""
WITH demand AS (
    SELECT warehouse_id, product_id, sum(units) / 91 AS daily_demand, var_pop(units) AS wobble
    FROM (
        SELECT warehouse_id, product_id, range,
               sum(if(day = DATE '2025-06-30' - range::INT, quantity, 0)) AS units
        FROM (FROM {_ANNUAL_SALES} WHERE day >= '2025-04-01'), range(91) GROUP BY ALL
    )
    GROUP BY ALL HAVING sum(units) > 0
), leads AS (SELECT supplier_id, hours / 24 AS days FROM ({COMPLETED_DELIVERIES}))
SELECT warehouse_id, product_id, supplier_id, daily_demand, ifnull(own_mean, mean) AS lead_days,
       own_mean IS NOT NULL AS has_own_lead_time,
       1.6448536269514722 * sqrt(lead_days * wobble + daily_demand ** 2 * ifnull(own_var, var))
           AS safety_stock,
       daily_demand * lead_days + safety_stock AS reorder_point
FROM demand LEFT JOIN dim_products USING (product_id) LEFT JOIN (
    SELECT supplier_id, avg(days) AS own_mean, var_pop(days) AS own_var FROM leads GROUP BY 1
) USING (supplier_id), (SELECT avg(days) AS mean, var_pop(days) AS var FROM leads)
"""

TRANSFERS = f"""
WITH takers AS (
    SELECT region, product_id, warehouse_id, shortfall_units AS units,
           sum(shortfall_units) OVER (
               PARTITION BY region, product_id
               ORDER BY round(days_of_supply, 6), shortfall_units DESC, warehouse_id) AS upto
    FROM ({REORDER_LIST}) JOIN dim_warehouses USING (warehouse_id)
), givers AS (
    SELECT region, product_id, warehouse_id, spare,
           sum(spare) OVER (PARTITION BY region, product_id ORDER BY -spare, warehouse_id) AS upto
    FROM (
        SELECT *, ((units * days - 14 * sold) * 10000)::HUGEINT // (days * 10000) AS spare
        FROM ({REPORTED_STOCK}) JOIN dim_warehouses USING (warehouse_id)
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_positions) AND sold >= 0
    )
    WHERE spare > 0
)
SELECT * FROM (
    SELECT region, product_id, givers.warehouse_id AS from_warehouse_id,
           takers.warehouse_id AS to_warehouse_id,
           (least(givers.upto, takers.upto)
            - greatest(givers.upto - spare, takers.upto - takers.units))::BIGINT AS units
    FROM givers JOIN takers USING (region, product_id)
)
WHERE units > 0
"""

COUNT_VARIANCES = """
WITH standing AS (
    FROM stock_counts
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND counted_quantity IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY warehouse_id, product_id, counted_at::DATE
                                   ORDER BY counted_at DESC, count_id DESC)
), booked AS (
    SELECT standing.warehouse_id, standing.product_id, counted_at, counted_quantity,
           ifnull(sum(if(transaction_type = 'pick', -quantity, quantity)), 0)::DECIMAL(28,2)
               AS book_quantity,
           (counted_quantity - book_quantity)::DECIMAL(28,2) AS variance_quantity,
           last(unit_cost ORDER BY transaction_timestamp, transaction_id, unit_cost) AS cost
    FROM standing LEFT JOIN fact_inventory_transactions fact
      ON fact.warehouse_id = standing.warehouse_id AND fact.product_id = standing.product_id
     AND transaction_timestamp <= counted_at
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (cost),
       (variance_quantity - lag(variance_quantity, 1, 0) OVER earlier)::DECIMAL(28,2)
           AS new_variance,
       new_variance * cost AS new_variance_value
FROM booked WINDOW earlier AS (PARTITION BY warehouse_id, product_id ORDER BY counted_at)
"""

MONTHLY_SHRINKAGE = f"""
WITH entries AS (
    SELECT counted_at AS moment, warehouse_id, new_variance, new_variance_value, NULL AS sold
    FROM ({COUNT_VARIANCES})
    UNION ALL
    SELECT transaction_timestamp, warehouse_id, NULL, NULL, quantity::DECIMAL(19,2) * unit_cost
    FROM fact_inventory_transactions WHERE transaction_type = 'pick'
)
SELECT date_trunc('month', moment)::DATE AS month, warehouse_id, region,
       count(new_variance) AS counts_taken, count(*) FILTER (new_variance != 0) AS counts_off,
       ifnull(-sum(new_variance_value), 0) AS shrinkage_value,
       ifnull(sum(sold), 0) AS cost_of_sales,
       if(counts_taken > 0 AND cost_of_sales > 0,
          100 * shrinkage_value::DOUBLE / cost_of_sales, NULL) AS shrinkage_pct
FROM entries JOIN dim_warehouses USING (warehouse_id) GROUP BY 1, 2, 3
"""
