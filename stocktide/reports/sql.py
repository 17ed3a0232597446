"""DuckDB reference queries (UTC time zone) that tests compare with the monthly reports."""

ENRICHED_FACT = """
SELECT fact.*, warehouse_name, region, product_category,
       date_trunc('month', transaction_timestamp)::DATE AS month,
       quantity::DECIMAL(19,2) * unit_cost AS worth
FROM {fact} fact JOIN dim_warehouses USING (warehouse_id) JOIN dim_products USING (product_id)
"""

_ROWS = ENRICHED_FACT.format(fact="fact_inventory_transactions")
_REPORTED_ROWS = (
    f"FROM ({_ROWS}) WHERE region = 'North America' AND month >= '2023-01-01'"
)
_TOTALS = "sum(quantity)::DECIMAL(28,2) AS total_quantity, sum(worth) AS total_value"
_SUMMARY = (
    f"month, warehouse_id, product_category, count(*) AS transaction_count, {_TOTALS}"
)

PRODUCT_TOTALS = f"""
SELECT warehouse_id, warehouse_name, product_id, product_category, month, {_TOTALS}
FROM ({_REPORTED_ROWS}) GROUP BY ALL
"""

PRODUCT_REPORT = f"SELECT * EXCLUDE (warehouse_id, product_id) FROM ({PRODUCT_TOTALS})"

CATEGORY_REPORT = f"""
SELECT warehouse_name, product_category, month, {_TOTALS} FROM ({_REPORTED_ROWS}) GROUP BY ALL
"""

CATEGORY_SUMMARY = f"SELECT {_SUMMARY} FROM ({_ROWS}) GROUP BY ALL"

SUMMARY_WITH_LAST_BATCH = f"""
SELECT {_SUMMARY}, max(batch_id) AS last_batch_id FROM ({_ROWS}) GROUP BY ALL
"""

_LATEST_VERSIONS = """(
    FROM fact_inventory_transactions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY (batch_id, transaction_timestamp, quantity, unit_cost, warehouse_id, product_id)
        DESC)
)"""

LATEST_VERSIONS_SUMMARY = f"""
SELECT {_SUMMARY} FROM ({ENRICHED_FACT.format(fact=_LATEST_VERSIONS)}) GROUP BY ALL
"""


def build_year_over_year_query(
    fact_relation: str, first_month: str, last_month: str
) -> str:
    """Build the year-over-year query over ``fact_relation``, including transaction counts."""
    return f"""
    WITH summary AS (SELECT {_SUMMARY} FROM ({ENRICHED_FACT.format(fact=fact_relation)}) GROUP BY ALL)
    SELECT month, warehouse_id, warehouse_name, product_category, transaction_count,
           total_quantity, total_value, prior_year_value,
           total_value - prior_year_value AS yoy_change,
           100 * yoy_change::DOUBLE / nullif(abs(prior_year_value), 0) AS yoy_pct
    FROM summary
    JOIN dim_warehouses USING (warehouse_id)
    LEFT JOIN (
        SELECT (month + INTERVAL 1 YEAR)::DATE AS month, warehouse_id, product_category,
               total_value AS prior_year_value
        FROM summary
    ) USING (month, warehouse_id, product_category)
    WHERE month BETWEEN '{first_month}' AND '{last_month}'
    """


_TREND = build_year_over_year_query(
    "fact_inventory_transactions", "2022-07-01", "2025-06-01"
)

YEAR_OVER_YEAR = f"SELECT * EXCLUDE (transaction_count) FROM ({_TREND})"

TOP_MOVERS = f"""
SELECT month, region, if(yoy_change > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY month, region, direction
                          ORDER BY abs(yoy_change) DESC, warehouse_id, product_category)::INT
           AS place,
       warehouse_id, product_category, total_value, yoy_change
FROM ({YEAR_OVER_YEAR}) JOIN dim_warehouses USING (warehouse_id)
WHERE yoy_change != 0
QUALIFY place <= 5
"""

_GRAINS = " UNION ALL ".join(
    f"""
    SELECT date_trunc('quarter', month)::DATE AS quarter_start, '{grain}' AS grain,
           {region} AS region, {category} AS product_category, {_TOTALS},
           count(DISTINCT warehouse_id) AS active_warehouses
    FROM ({_ROWS}) GROUP BY ALL
    """
    for grain, region, category in (
        ("region_category", "region", "product_category"),
        ("region", "region", "NULL"),
        ("category", "NULL", "product_category"),
        ("total", "NULL", "NULL"),
    )
)

QUARTERLY_ROLLUP = f"""
WITH grains AS ({_GRAINS})
SELECT part.*, part.total_value::DOUBLE / nullif(whole.total_value, 0) AS value_share
FROM grains part JOIN grains whole USING (quarter_start) WHERE whole.grain = 'total'
"""

TREND_LINES = f"""
WITH points AS (
    SELECT *, date_diff('month', DATE '2022-07-01', month) AS x FROM ({CATEGORY_SUMMARY})
    WHERE x BETWEEN 0 AND 35
), series AS (
    SELECT *, ifnull(total_value, 0) AS y
    FROM (SELECT DISTINCT warehouse_id, product_category, unnest(range(36)) AS x FROM points)
    LEFT JOIN points USING (warehouse_id, product_category, x)
)
SELECT warehouse_id, product_category, count(total_value) AS active_months,
       regr_slope(y, x) AS slope_per_month, regr_intercept(y, x) AS intercept,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM series GROUP BY ALL
"""

EXACT_ACTIVE_PRODUCTS = """
WITH moved AS (
    SELECT DISTINCT region, date_trunc('month', transaction_timestamp)::DATE AS month, product_id
    FROM fact_inventory_transactions JOIN dim_warehouses USING (warehouse_id)
)
SELECT region, shown.month,
       count(DISTINCT product_id) FILTER (moved.month = shown.month) AS active_products,
       count(DISTINCT product_id) AS active_products_12m
FROM (SELECT DISTINCT region, month FROM moved) shown JOIN moved USING (region)
WHERE date_diff('month', moved.month, shown.month) BETWEEN 0 AND 11
GROUP BY ALL
"""
