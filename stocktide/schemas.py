"""Spark DDL schemas for the input tables and the star schema."""

# The fields every source system sends for a transaction.
BUSINESS_COLUMNS = (
    "transaction_id",
    "timestamp_string",
    "warehouse_id",
    "product_id",
    "sku",
    "transaction_type",
    "quantity",
    "unit_price",
    "currency",
)
BUSINESS_TEXT = ", ".join(f"{name} string" for name in BUSINESS_COLUMNS)

LANDING_FILES = """
    file_name string, source_system string, arrived_at timestamp, file_text string,
    file_rows array<struct<
        transaction_id: bigint, timestamp_string: string, warehouse_id: bigint,
        product_id: bigint, sku: string, transaction_type: string, quantity: decimal(18,2),
        unit_price: decimal(18,2), currency: string>>
"""

RAW_TRANSACTIONS = f"""
    {BUSINESS_TEXT}, source_system string, source_file string, batch_id string,
    ingestion_timestamp timestamp, ingestion_date date
"""

FACT_STAGING = """
    transaction_id bigint not null, transaction_timestamp timestamp not null,
    warehouse_id bigint not null, product_id bigint not null, sku string not null,
    supplier_id bigint not null, transaction_type string not null,
    quantity decimal(18,2) not null, unit_cost decimal(18,4) not null,
    total_value decimal(18,4) not null, source_system string not null
"""

FACT = f"{FACT_STAGING}, batch_id bigint not null"

WAREHOUSES = """
    warehouse_id bigint not null, warehouse_name string, location string not null,
    region string not null, capacity decimal(18,2) not null
"""

PRODUCTS = """
    product_id bigint not null, sku string not null, product_category string not null,
    subcategory string not null, brand string not null, supplier string not null,
    supplier_id bigint
"""

SUPPLIERS = """
    supplier_id bigint not null, supplier_name string not null, country string not null,
    rating decimal(3,2), status string not null, created_date date not null
"""

DATES = """
    date_value date not null, year int not null, quarter int not null, month int not null,
    month_name string not null, day int not null, day_of_week int not null,
    day_name string not null, week_of_year int not null, fiscal_year int not null,
    fiscal_quarter int not null, fiscal_period int not null, fiscal_week int not null,
    is_weekend boolean not null, is_holiday boolean not null
"""

STAR_SCHEMA = {
    "fact_inventory_transactions": FACT,
    "dim_warehouses": WAREHOUSES,
    "dim_products": PRODUCTS,
    "dim_suppliers": SUPPLIERS,
    "dim_date": DATES,
}

# Maximum length, in characters, of the star schema's string columns.
TEXT_LIMITS = {
    "fact_inventory_transactions": {
        "sku": 50,
        "transaction_type": 20,
        "source_system": 30,
    },
    "dim_warehouses": {"location": 50, "region": 30},
    "dim_products": {
        "sku": 50,
        "product_category": 30,
        "subcategory": 30,
        "brand": 30,
        "supplier": 30,
    },
    "dim_suppliers": {"supplier_name": 100, "country": 50, "status": 20},
    "dim_date": {"month_name": 15, "day_name": 15},
}

STOCK_POSITIONS = """
    snapshot_date date, warehouse_id bigint, product_id bigint, storage_zone string,
    quantity_on_hand decimal(18,2), unit_cost decimal(18,4), avg_daily_sales_7d decimal(18,4)
"""

STOCK_COUNTS = """
    count_id bigint, counted_at timestamp, warehouse_id bigint, product_id bigint,
    counted_quantity decimal(18,2)
"""

STREAM_RECORDS = """
    topic string, partition_id bigint, record_offset bigint, arrived_at timestamp,
    record_key string, payload string
"""

CONSUMER_OFFSETS = """
    commit_id bigint, consumer_group string, topic string, partition_id bigint,
    committed_at timestamp, committed_offset bigint, start_from string
"""

TABLE_CATALOG = """
    table_id bigint, schema_name string, table_name string, size_mb bigint, tbl_rows bigint,
    unsorted double, vacuum_sort_benefit double,
    slices array<struct<
        node: int, slice_no: int, row_count: bigint, unsorted: double, size_mb: bigint,
        node_capacity_mb: bigint>>
"""

SCAN_LOG = "table_id bigint, starttime timestamp, endtime timestamp"

QUERY_LOG = """
    query_id bigint, userid bigint, usename string, job_name string, starttime timestamp,
    endtime timestamp, spill_mb bigint
"""

ERROR_LOG = "query_id bigint, starttime timestamp, err_reason string"

QUERY_TEXT = "query_id bigint, chunk_no int, chunk string"
