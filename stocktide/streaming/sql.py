"""Reference DuckDB queries (time zone UTC) that tests compare the consumers' output against."""

from stocktide.layers.sql import REPORTED_STOCK, parse_timestamp_sql


def _json_integer_sql(name: str) -> str:
    is_integer = f"json_type(body, '{name}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(body ->> '{name}' AS BIGINT), NULL) AS {name}"


def _json_string_sql(name: str) -> str:
    return f"if(json_type(body, '{name}') = 'VARCHAR', body ->> '{name}', NULL)"


def _decoded_records_sql(topic: str, integer_fields: str, *extra_exprs: str) -> str:
    fields = ", ".join([*map(_json_integer_sql, integer_fields.split()), *extra_exprs])
    return f"""
    SELECT *, {fields}, {parse_timestamp_sql(_json_string_sql("ts"), "%Y-%m-%dT%H:%M:%S.%gZ")} AS ts
    FROM (
        SELECT DISTINCT *,
               if(json_valid(payload), if(json_type(payload) = 'OBJECT', payload, NULL), NULL)
                   AS body
        FROM stream_records WHERE topic = '{topic}'
    )
    """


def _valid_records_sql(
    topic: str, integer_fields: str, **words: tuple[str, ...]
) -> str:
    decoded = _decoded_records_sql(
        topic,
        integer_fields,
        *(f"{_json_string_sql(name)} AS {name}" for name in words),
    )
    predicates = [f"{name} IS NOT NULL" for name in (*integer_fields.split(), "ts")]
    predicates += [
        f"{name} IN {allowed_values}" for name, allowed_values in words.items()
    ]
    return f"FROM ({decoded}) WHERE {' AND '.join(predicates)}"


_OP_AND_SKU = (
    f"{_json_string_sql('op')} AS op",
    f"lower(trim({_json_string_sql('sku')}, ' ')) AS sku",
)

_CHANGE_RECORDS = f"""
SELECT * REPLACE (if(op = 'DELETE', NULL, qty) AS qty),
       list_position(['INSERT', 'UPDATE', 'DELETE'], op) AS op_rank,
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN op_rank IS NULL THEN 'bad_op'
            WHEN ifnull(sku, '') = '' THEN 'bad_sku'
            WHEN wh IS NULL THEN 'bad_wh'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN op != 'DELETE' AND qty IS NULL THEN 'bad_qty' END AS reason
FROM ({_decoded_records_sql("inventory_cdc", "wh qty", *_OP_AND_SKU)})
"""
_MOVES = _valid_records_sql(
    "inventory.moves",
    "move_id warehouse_id product_id qty",
    type=("receipt", "pick", "adjustment"),
)
_DELIVERY_EVENTS = _valid_records_sql(
    "supplier.deliveries",
    "delivery_id supplier_id warehouse_id product_id qty",
    event=("shipment", "receipt"),
)
_ORDER_EVENTS = _valid_records_sql(
    "order.fulfillment",
    "order_id warehouse_id",
    stage=("pick", "pack", "ship", "deliver"),
)

_CHANGES = f"""(
    SELECT *, row_number() OVER (ORDER BY ts, op_rank, qty, wh, sku) AS step FROM (
        SELECT op, op_rank, sku, wh, qty, ts, min(arrived_at) AS first_arrival
        FROM ({_CHANGE_RECORDS}) WHERE reason IS NULL GROUP BY ALL
    )
)"""
_STOCK_KEY_WINDOW = "PARTITION BY wh, sku ORDER BY step"
_IS_LAST_RECORD = """1 = row_number() OVER (
    PARTITION BY record_key ORDER BY arrived_at DESC, partition_id DESC, record_offset DESC)"""
_LATEST_STOCK = f"""(
    FROM ({REPORTED_STOCK})
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_positions)
      AND warehouse_id IS NOT NULL AND product_id IS NOT NULL
)"""

ARCHIVE = "SELECT DISTINCT *, arrived_at::DATE AS arrival_date FROM stream_records"

EVENT_LOG = f"""
SELECT partition_id, record_offset, arrived_at, op, sku, wh, qty, ts
FROM ({_CHANGE_RECORDS}) WHERE reason IS NULL
"""

REJECTS = f"""
SELECT partition_id, record_offset, arrived_at, payload, reason
FROM ({_CHANGE_RECORDS}) WHERE reason IS NOT NULL
"""

DISTINCT_CHANGES = f"SELECT op, sku, wh, qty, ts FROM {_CHANGES}"

RECEIVED_PER_CONSUMER = f"""
SELECT consumer, partition_id, count(*) AS records, count(*) - count(reason) AS valid_records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM (SELECT *, unnest(['analytics', 'alerts']) AS consumer FROM ({_CHANGE_RECORDS}))
WHERE consumer = 'analytics' OR arrived_at >= '2025-06-30'
GROUP BY ALL
"""

CURRENT_STOCK = f"""
SELECT wh, sku, qty, ts AS updated_at FROM {_CHANGES}
QUALIFY lead(step) OVER ({_STOCK_KEY_WINDOW}) IS NULL AND op != 'DELETE'
"""

LIVE_STOCK = f"""
WITH changed AS (
    SELECT wh AS warehouse_id, product_id, op, qty, ts
    FROM {_CHANGES} JOIN (
        SELECT lower(trim(sku, ' ')) AS sku, min(product_id) AS product_id
        FROM dim_products GROUP BY 1
    ) USING (sku)
    WHERE (ts::DATE > (SELECT max(snapshot_date) FROM stock_positions)) IS NOT FALSE
    QUALIFY lead(step) OVER ({_STOCK_KEY_WINDOW}) IS NULL
)
SELECT warehouse_id, product_id, ifnull(qty, units)::DECIMAL(28,2) AS quantity, ts AS changed_at
FROM {_LATEST_STOCK} FULL JOIN changed USING (warehouse_id, product_id)
WHERE op IS DISTINCT FROM 'DELETE'
"""

COMPACTED_TOPIC = f"""
SELECT record_key, payload, arrived_at, payload IS NULL AS is_tombstone
FROM stream_records WHERE topic = 'inventory.current.state' AND record_key IS NOT NULL
QUALIFY {_IS_LAST_RECORD} AND NOT (is_tombstone AND arrived_at < '2025-06-30')
"""

STOCK_HISTORY = f"""
SELECT wh, sku, ts AS valid_from, lead(ts) OVER ({_STOCK_KEY_WINDOW}) AS valid_to, qty,
       valid_to IS NULL AS is_current
FROM (FROM {_CHANGES} QUALIFY step = max(step) OVER (PARTITION BY wh, sku, ts))
QUALIFY op != 'DELETE'
"""

DAILY_STOCK = f"""
SELECT stock_date, wh, sku, qty, ts AS updated_at
FROM (SELECT DISTINCT ts::DATE AS stock_date FROM {_CHANGES})
JOIN {_CHANGES} ON ts::DATE <= stock_date
QUALIFY step = max(step) OVER (PARTITION BY stock_date, wh, sku) AND op != 'DELETE'
"""

BATCH_TOTALS = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, first_arrival) AS batch_start, wh, sku, count(*) AS events,
       last(op ORDER BY step) AS last_op, last(qty ORDER BY step) AS last_qty, max(ts) AS last_ts
FROM {_CHANGES} GROUP BY ALL
"""

REGION_ACTIVITY = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, region, count(*) AS events,
       count(*) FILTER (op = 'INSERT') AS inserts, count(*) FILTER (op = 'UPDATE') AS updates,
       count(*) FILTER (op = 'DELETE') AS deletes, avg(qty) AS avg_qty
FROM {_CHANGES} LEFT JOIN dim_warehouses ON wh = warehouse_id GROUP BY ALL
"""

HOURLY_STOCK_CHANGE = f"""
SELECT date_trunc('hour', ts) AS window_start, wh, count(*) AS events,
       count(DISTINCT sku) AS skus_changed, try_cast(sum(change) AS BIGINT) AS net_change
FROM (
    SELECT *, ifnull(qty, 0)::HUGEINT - ifnull(lag(qty) OVER ({_STOCK_KEY_WINDOW}), 0) AS change
    FROM {_CHANGES}
)
GROUP BY ALL
"""

HOURLY_MOVES = f"""
SELECT date_trunc('hour', ts) AS window_start, warehouse_id, region, count(*) AS moves,
       sum(if(type = 'receipt', qty, 0))::BIGINT AS received_qty,
       sum(if(type = 'pick', qty, 0))::BIGINT AS picked_qty,
       sum(if(type = 'adjustment', qty, 0))::BIGINT AS adjusted_qty,
       sum(if(type = 'pick', -qty, qty))::BIGINT AS net_qty
FROM (SELECT DISTINCT move_id, type, warehouse_id, product_id, qty, ts {_MOVES})
LEFT JOIN dim_warehouses USING (warehouse_id)
GROUP BY ALL
"""

LOW_STOCK_ALERTS = f"""
SELECT wh, sku, ts AS raised_at, op, qty,
       min(ts) FILTER (NOT is_low) OVER ({_STOCK_KEY_WINDOW} DESC) AS cleared_at
FROM (SELECT *, (qty < 10) IS TRUE AS is_low FROM {_CHANGES})
QUALIFY is_low AND NOT lag(is_low, 1, false) OVER ({_STOCK_KEY_WINDOW})
"""

ANOMALIES = f"""
SELECT wh, sku, ts, op, qty, avg(qty) OVER usual AS baseline_mean,
       stddev_samp(qty) OVER usual AS baseline_stddev,
       (qty - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM {_CHANGES} WHERE op != 'DELETE'
WINDOW usual AS (PARTITION BY wh, sku)
QUALIFY round(abs(z_score), 12) > 3
"""

ACTIVE_ALERTS = f"""
SELECT *, wh || ':' || sku AS message_key FROM (
    SELECT 'low_stock' AS alert_type, *, NULL::DOUBLE AS z_score FROM ({LOW_STOCK_ALERTS})
    UNION ALL SELECT 'anomaly', wh, sku, ts, op, qty, NULL, z_score FROM ({ANOMALIES})
)
"""

VALUED_MOVES = f"""
SELECT * FROM (
    SELECT move_id AS transaction_id, ts AS transaction_timestamp, warehouse_id, product_id,
           lower(trim(sku, ' ')) AS sku, supplier_id, type AS transaction_type,
           try_cast(qty AS DECIMAL(18,2)) AS quantity, cost AS unit_cost,
           try_cast(quantity::DECIMAL(19,2) * cost AS DECIMAL(18,4)) AS total_value,
           'inventory.moves' AS source_system
    FROM (
        SELECT *, (
            SELECT last(unit_cost ORDER BY transaction_timestamp, transaction_id, unit_cost)
            FROM fact_inventory_transactions booked
            WHERE booked.product_id = moves.product_id AND transaction_timestamp <= ts
        ) AS cost
        FROM (SELECT DISTINCT move_id, type, warehouse_id, product_id, qty, ts {_MOVES}) moves
        ANTI JOIN fact_inventory_transactions ON transaction_id = move_id
    )
    SEMI JOIN dim_warehouses USING (warehouse_id) JOIN dim_products USING (product_id)
)
WHERE COLUMNS(*) IS NOT NULL AND length(sku) <= 50
"""

HOURLY_LAG = """
WITH positions AS (
    FROM generate_series(TIMESTAMPTZ '2025-06-29', TIMESTAMPTZ '2025-07-01', INTERVAL 1 HOUR)
         hours(checked_at)
    JOIN consumer_offsets ON committed_at <= checked_at
    QUALIFY 1 = row_number() OVER (PARTITION BY checked_at, consumer_group, topic, partition_id
                                   ORDER BY committed_at DESC, commit_id DESC)
), paired AS (
    SELECT positions.*, record_offset, arrived_at,
           CASE WHEN committed_offset IS NOT NULL THEN record_offset >= committed_offset
                WHEN start_from = 'latest' THEN arrived_at > committed_at
                ELSE record_offset IS NOT NULL END AS is_unread
    FROM positions LEFT JOIN (SELECT DISTINCT * FROM stream_records) records
      ON records.topic = positions.topic AND records.partition_id = positions.partition_id
     AND arrived_at <= checked_at
)
SELECT checked_at, consumer_group, topic, partition_id, committed_offset,
       max(record_offset) AS last_offset, count(*) FILTER (is_unread) AS lag_records,
       ifnull(max(epoch_us(checked_at) - epoch_us(arrived_at)) FILTER (is_unread), 0) / 1e6
           AS lag_seconds
FROM paired GROUP BY 1, 2, 3, 4, 5
"""

RESTOCK_SIGNALS = f"""
SELECT warehouse_id, product_id, qty, sold / days AS avg_daily_sales_7d,
       qty * days / sold AS days_of_supply,
       if(qty * days < 3 * sold, 'HIGH', 'MEDIUM') AS stockout_risk
FROM (
    FROM ({_decoded_records_sql("inventory.current.state", "qty")})
    WHERE payload IS NULL OR (qty IS NOT NULL AND ts IS NOT NULL)
    QUALIFY {_IS_LAST_RECORD}
)
JOIN {_LATEST_STOCK} ON record_key = warehouse_id || ':' || product_id
WHERE sold > 0 AND qty * days < 7 * sold
"""

MATCHED_DELIVERIES = f"""
SELECT delivery_id, min(supplier_id) AS supplier_id,
       min(ts) FILTER (event = 'shipment') AS shipped_at,
       (sum(qty) FILTER (event = 'shipment'))::BIGINT AS shipped_qty,
       max(ts) FILTER (event = 'receipt') AS received_at,
       (sum(qty) FILTER (event = 'receipt'))::BIGINT AS received_qty,
       ifnull(['short', 'complete', 'over'][2 + sign(received_qty - shipped_qty)],
              if(received_qty IS NULL, 'in_transit', 'unannounced')) AS status
FROM (
    SELECT DISTINCT delivery_id, event, supplier_id, warehouse_id, product_id, qty, ts
    {_DELIVERY_EVENTS}
)
GROUP BY delivery_id
"""

COMPLETED_DELIVERIES = f"""
SELECT *, (epoch_us(received_at) - epoch_us(shipped_at)) / 3.6e9 AS hours
FROM ({MATCHED_DELIVERIES}) WHERE received_at >= shipped_at
"""

LEAD_TIMES = f"""
SELECT supplier_id, count(*) AS deliveries, count(*) FILTER (status = 'short') AS short_deliveries,
       avg(hours) AS avg_lead_hours, min(hours) FILTER (covered >= 0.9) AS p90_lead_hours,
       sum(received_qty) / nullif(sum(shipped_qty), 0) AS fill_rate
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY supplier_id ORDER BY hours) AS covered
    FROM ({COMPLETED_DELIVERIES})
)
GROUP BY ALL
"""

ORDER_STATUS = f"""
SELECT order_id, first(warehouse_id ORDER BY ts, warehouse_id) AS warehouse_id,
       min(ts) FILTER (place = 1) AS picked_at, min(ts) FILTER (place = 2) AS packed_at,
       min(ts) FILTER (place = 3) AS shipped_at, min(ts) FILTER (place = 4) AS delivered_at,
       arg_max(stage, place) AS stage,
       [picked_at, packed_at, shipped_at, delivered_at]
           != list_sort([picked_at, packed_at, shipped_at, delivered_at], 'ASC', 'NULLS LAST')
           AS out_of_sequence,
       delivered_at IS NULL AND max(ts) + INTERVAL 72 HOURS < '2025-07-01' AS is_stalled
FROM (SELECT *, list_position(['pick', 'pack', 'ship', 'deliver'], stage) AS place {_ORDER_EVENTS})
GROUP BY order_id
"""

_AVG_STAGE_HOURS = ", ".join(
    f"avg((epoch_us({end}) - epoch_us({start})) / 3.6e9) FILTER ({end} >= {start}) AS {name}"
    for name, start, end in (
        ("avg_pack_hours", "picked_at", "packed_at"),
        ("avg_ship_hours", "packed_at", "shipped_at"),
        ("avg_deliver_hours", "shipped_at", "delivered_at"),
    )
)

FUNNEL = f"""
SELECT warehouse_id, count(*) AS order_count, count(picked_at) AS picked,
       count(packed_at) AS packed, count(shipped_at) AS shipped, count(delivered_at) AS delivered,
       {_AVG_STAGE_HOURS}
FROM ({ORDER_STATUS}) GROUP BY ALL
"""

OFFSET_AUDIT = """
SELECT topic, partition_id, count(DISTINCT record_offset) AS records,
       count(*) FILTER (gap < 0) AS redeliveries, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, sum(greatest(gap, 0))::BIGINT AS missing_offsets,
       count(*) FILTER (gap > 0) AS gaps, max(greatest(gap, 0)) AS longest_gap
FROM (
    SELECT *, record_offset - 1 - lag(record_offset)
                  OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS gap
    FROM stream_records
)
GROUP BY ALL
"""

HOURLY_THROUGHPUT = """
SELECT date_trunc('hour', arrived_at) AS window_start, topic, partition_id,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       ifnull(max(strlen(payload)), 0)::INT AS max_payload_bytes,
       count(DISTINCT record_offset) AS records
FROM stream_records GROUP BY ALL
"""

_VALID_RECORDS = " UNION ALL ".join(
    f"SELECT topic, arrived_at, ts {from_clause}"
    for from_clause in (
        f"FROM ({_CHANGE_RECORDS}) WHERE reason IS NULL",
        _valid_records_sql("inventory.current.state", "qty"),
        _MOVES,
        _DELIVERY_EVENTS,
        _ORDER_EVENTS,
    )
)

SORTED_LATENCIES = f"""
SELECT topic, arrived_at::DATE AS arrival_date,
       list_sort(list((epoch_us(arrived_at) - epoch_us(ts)) / 1e6)) AS delays
FROM ({_VALID_RECORDS}) GROUP BY ALL
"""
