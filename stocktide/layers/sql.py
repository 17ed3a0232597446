"""DuckDB reference queries (UTC time zone) that tests compare against the batch layers."""

from stocktide.schemas import BUSINESS_COLUMNS


def parse_id_sql(column: str) -> str:
    """Build an expression that parses a string column as an id, or null if malformed."""
    return f"if(regexp_full_match({column}, ' *[+-]?[0-9]+ *'), try_cast({column} AS BIGINT), NULL)"


def parse_amount_sql(column: str) -> str:
    """Build an expression that parses a string column as an amount, or null if malformed."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *"
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast({column} AS DECIMAL(18,2)), NULL)"


def parse_timestamp_sql(column: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build an expression that parses a UTC timestamp, or null unless the format matches exactly."""
    parsed = f"try_strptime({column}, '{pattern}')"
    is_exact_match = (
        f"strftime({parsed}, '{pattern}') = {column} AND year({parsed}) > 0"
    )
    return f"if({is_exact_match}, timezone('UTC', {parsed}), NULL)"


LANDED_LINES = r"""
SELECT * FROM (
    SELECT file_name, source_system, arrived_at,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM landing_files)
)
WHERE regexp_matches(line, '\S')
"""

LANDED_JSON_OBJECTS = f"""
SELECT *, if(json_valid(line), if(json_type(line) = 'OBJECT', line, NULL), NULL) AS object
FROM ({LANDED_LINES}) WHERE source_system = 'wms'
"""

LANDED_CSV_FIELDS = f"""
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
FROM ({LANDED_LINES}) WHERE source_system = 'ecommerce'
"""

_JSON_PROJECTION = ", ".join(
    f"object ->> '{name}' AS {name}" for name in BUSINESS_COLUMNS
)
_CSV_PROJECTION = ", ".join(
    f"nullif(body.cells[list_position(head.cells, '{name}')], '') AS {name}"
    for name in BUSINESS_COLUMNS
)
_PARQUET_PROJECTION = ", ".join(
    f"typed.{name}::VARCHAR AS {name}" for name in BUSINESS_COLUMNS
)

LANDED_RECORDS = f"""
SELECT {_JSON_PROJECTION}, if(object IS NULL, line, NULL) AS corrupt_record,
       source_system, file_name AS source_file, arrived_at
FROM ({LANDED_JSON_OBJECTS})
UNION ALL
SELECT {_CSV_PROJECTION}, NULL, body.source_system, body.file_name, body.arrived_at
FROM ({LANDED_CSV_FIELDS}) body JOIN ({LANDED_CSV_FIELDS}) head USING (file_name)
WHERE head.is_header AND NOT body.is_header
UNION ALL
SELECT {_PARQUET_PROJECTION}, NULL, source_system, file_name, arrived_at
FROM (SELECT *, unnest(file_rows) AS typed FROM landing_files WHERE source_system = 'erp')
"""

RECORDS_PER_FILE = f"""
SELECT file_name, files.source_system, count(source_file) AS stored_records,
       least(count(source_file), 1) AS batches
FROM landing_files files LEFT JOIN ({LANDED_RECORDS}) ON source_file = file_name
WHERE files.source_system IN ('wms', 'ecommerce', 'erp')
GROUP BY ALL
"""


def cleaned(raw_relation: str, dedup_keys: str) -> str:
    """Build a query that cleans ``raw_relation`` and deduplicates it by ``dedup_keys``."""
    return f"""
    SELECT DISTINCT ON ({dedup_keys}) * FROM (
        SELECT id AS transaction_id, moment AS transaction_timestamp, site AS warehouse_id,
               item AS product_id, lower(trim(sku, ' ')) AS sku,
               lower(trim(transaction_type, ' ')) AS transaction_type, units AS quantity,
               {parse_amount_sql("unit_price")} AS unit_price, ifnull(currency, 'USD') AS currency,
               ingestion_timestamp, ingestion_date, source_system, source_file, batch_id,
               (units < 0) IS TRUE AS is_negative_qty,
               sent.warehouse_id IS NULL AS is_missing_warehouse_id,
               sent.product_id IS NULL AS is_missing_product_id,
               (sent.sku = '') IS NOT FALSE AS is_missing_sku,
               (id IS NULL OR moment IS NULL OR site IS NULL OR item IS NULL OR units IS NULL)
                   AS has_null_in_critical_cols,
               (site IN (SELECT warehouse_id FROM dim_warehouses)) IS NOT TRUE
                   AS is_invalid_warehouse_id
        FROM (
            SELECT *, {parse_id_sql("transaction_id")} AS id, {parse_timestamp_sql("timestamp_string")} AS moment,
                   {parse_id_sql("warehouse_id")} AS site, {parse_id_sql("product_id")} AS item,
                   {parse_amount_sql("quantity")} AS units
            FROM {raw_relation}
        ) sent
    )
    ORDER BY ingestion_timestamp DESC, COLUMNS(*) DESC NULLS LAST
    """


CLEANED_PER_DAY = cleaned("inventory_raw", "ingestion_date, transaction_id")

CLEANED_AND_MERGED = cleaned("inventory_raw", "transaction_id")


def build_staging_query(cleaned_query: str) -> str:
    """A query for the fact rows that a query for cleaned transactions gives."""
    return f"""
    SELECT * FROM (
        SELECT transaction_id, transaction_timestamp, warehouse_id, product_id, cleaned.sku,
               supplier_id, transaction_type, quantity,
               try_cast(unit_price AS DECIMAL(18,4)) AS unit_cost,
               try_cast(quantity::DECIMAL(19,2) * unit_price AS DECIMAL(18,4)) AS total_value,
               source_system
        FROM ({cleaned_query}) cleaned JOIN dim_products USING (product_id)
        WHERE NOT is_invalid_warehouse_id
    )
    WHERE COLUMNS(*) IS NOT NULL
      AND length(sku) <= 50 AND length(transaction_type) <= 20 AND length(source_system) <= 30
    """


STAGED_FACT_ROWS = build_staging_query(CLEANED_AND_MERGED)

FACT_AFTER_APPEND = f"""
FROM fact_inventory_transactions
UNION ALL
SELECT staged.*, (SELECT ifnull(max(batch_id), 0) + 1 FROM fact_inventory_transactions)
FROM ({STAGED_FACT_ROWS}) staged ANTI JOIN fact_inventory_transactions USING (transaction_id)
"""

CALENDAR = """
SELECT d::DATE AS date_value, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day,
       dayofweek(d)::INT + 1 AS day_of_week, dayname(d) AS day_name, week(d)::INT AS week_of_year,
       year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter,
       month(d)::INT AS fiscal_period, (dayofyear(d)::INT + 6) // 7 AS fiscal_week,
       isodow(d) > 5 AS is_weekend, false AS is_holiday
FROM (
    SELECT unnest(generate_series(make_date(min(year(transaction_timestamp)), 1, 1),
                                  make_date(max(year(transaction_timestamp)), 12, 31),
                                  INTERVAL 1 DAY)) AS d
    FROM fact_inventory_transactions
)
"""

REPORTED_STOCK = """
SELECT snapshot_date, warehouse_id, product_id, sum(quantity_on_hand) AS units,
       avg(unit_cost) AS cost, sum(quantity_on_hand::DECIMAL(19,2) * unit_cost) AS worth,
       sum(avg_daily_sales_7d) AS sold, count(avg_daily_sales_7d) AS days
FROM stock_positions GROUP BY ALL
"""


def snapshot(stock_query: str) -> str:
    """Build a query that adds days of supply, reorder flag and stockout risk to daily stock."""
    return f"""
    SELECT snapshot_date, warehouse_id, product_id, units::DECIMAL(28,2) AS total_quantity,
           cost AS avg_unit_cost, worth AS total_value, sold / days AS avg_daily_sales_7d,
           if(sold > 0, units * days / sold, NULL) AS days_of_supply,
           (sold > 0 AND units * days < 7 * sold) IS TRUE AS reorder_flag,
           if(reorder_flag, if(units * days < 3 * sold, 'HIGH', 'MEDIUM'),
              if(sold > 0, 'LOW', 'UNKNOWN')) AS stockout_risk
    FROM ({stock_query})
    """


def build_daily_stock_query(transactions_relation: str) -> str:
    """Build a query that derives daily stock levels from ``transactions_relation``."""
    return f"""
    SELECT transaction_timestamp::DATE AS snapshot_date, warehouse_id, product_id,
           sum(sum(if(transaction_type = 'pick', -quantity, quantity))) OVER history AS units,
           avg(unit_cost) AS cost, units * cost AS worth, 7 AS days,
           sum(sum(if(transaction_type = 'pick', quantity, 0)))
               OVER (history RANGE INTERVAL 6 DAYS PRECEDING) AS sold
    FROM {transactions_relation}
    GROUP BY 1, 2, 3
    WINDOW history AS (PARTITION BY warehouse_id, product_id ORDER BY transaction_timestamp::DATE)
    """


SNAPSHOT_FROM_POSITIONS = snapshot(REPORTED_STOCK)

SNAPSHOT_FROM_MOVEMENTS = snapshot(
    build_daily_stock_query("fact_inventory_transactions")
)
