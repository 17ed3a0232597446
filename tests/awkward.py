"""Generate small input tables made up of edge cases.

Values are sampled from small sets, so ties, duplicates, nulls and boundary values are common.
All data is synthetic, including the user names and the corrupted text.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from stocktide.functions.times import DAY, HOUR, MINUTE, SECOND
from stocktide.schemas import BUSINESS_COLUMNS
from stocktide.sources.inputs import REPORT_TIME, TABLES
from tests.build import make_arrow_table, utc

NOW = REPORT_TIME
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables in random row order, adding duplicates where there is no unique key."""
    unique_key_generators = {
        "dim_warehouses": _warehouses,
        "dim_products": _products,
        "landing_files": _generate_landing_files,
        "table_catalog": _generate_catalog,
        "query_log": _generate_statements,
    }
    non_unique_generators = {
        "inventory_raw": _generate_raw_rows,
        "fact_inventory_transactions": _fact,
        "stock_positions": _generate_stock_positions,
        "stock_counts": _generate_stock_counts,
        "stream_records": _generate_stream_records,
        "consumer_offsets": _generate_commits,
        "scan_log": _generate_scans,
        "error_log": _generate_errors,
        "query_text": _generate_query_text_chunks,
    }
    for name, make_rows in (unique_key_generators | non_unique_generators).items():
        random = Random(f"{name} {seed}")
        rows = list(make_rows(random))
        if name in non_unique_generators:
            rows += random.choices(rows, k=len(rows) // 6)
        random.shuffle(rows)
        pq.write_table(
            make_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )


def _choose_with_edge_cases(random: Random, common_values: list, edge_cases: list):
    return random.choice(edge_cases if random.random() < 0.08 else common_values)


def _warehouses(_: Random) -> Iterator[tuple]:
    yield 1, "Depot", "Here", "North America", 100
    yield 2, "Depot", "There", "North America", 0
    yield 3, None, "x" * 51, "North America", -1
    yield 4, "Dépôt", "Far", "north america", 50


def _products(_: Random) -> Iterator[tuple]:
    yield 1, "A", "Tools", "Hand", "Brand", "Maker", 7
    yield 2, " a ", "tools", "Hand", "Brand", "Maker", 7
    yield 3, "GRÜN", "Tools", "Hand", "Brand", "Maker", None
    yield 4, "", "", "Hand", "Brand", "Other", 8


def _generate_business_values(random: Random) -> list[str | None]:
    transaction_id = random.randrange(150)
    time_of_day = random.choice(["00:00:00", "18:30:00", "23:59:59"])
    bad_ids = [None, "", "x", "1.0", "1e1", "\t1", "9" * 19, "1 ", "١"]
    bad_timestamps = [
        None,
        "",
        "2025-02-30 00:00:00",
        "2025-6-1 1:00:00",
        "2025-06-01 24:00:00",
    ]
    bad_amounts = [None, "", ".", "1e2", "NaN", "1,5", "9" * 17, "9" * 15]
    return [
        _choose_with_edge_cases(
            random, [f"{transaction_id}", f" +00{transaction_id} "], bad_ids
        ),
        _choose_with_edge_cases(
            random, [f"2025-06-{random.randint(10, 20)} {time_of_day}"], bad_timestamps
        ),
        _choose_with_edge_cases(random, ["1", "2", " 4"], [*bad_ids, "9", "-1"]),
        _choose_with_edge_cases(random, ["1", "2", "3", "4"], [*bad_ids, "9"]),
        _choose_with_edge_cases(
            random,
            ["A", " a ", "GRÜN"],
            [None, "", "  ", "a\t", 'a,"b"', "ü" * 50, "s" * 51],
        ),
        _choose_with_edge_cases(
            random, ["PICK", " pick", "Receipt"], [None, "", "t" * 21]
        ),
        _choose_with_edge_cases(
            random, ["1", "7", "2.345", "-0.004", "-.5", "3."], bad_amounts
        ),
        _choose_with_edge_cases(random, ["1.005", "10"], bad_amounts),
        random.choice(["EUR", None, ""]),
    ]


def _generate_raw_rows(random: Random) -> Iterator[tuple]:
    for _ in range(400):
        ingested_at = NOW - random.choice(
            [-MINUTE, 15 * MINUTE, DAY, DAY + MICROSECOND, 3 * DAY]
        )
        system = _choose_with_edge_cases(random, ["wms", "erp"], ["WMS", "s" * 31])
        yield *_generate_business_values(
            random
        ), system, f"{system}.file", "run", ingested_at, ingested_at.date()


def _generate_json_lines(random: Random) -> list[str]:
    columns = random.choice([BUSINESS_COLUMNS, [*BUSINESS_COLUMNS[:-1], "Currency"]])
    lines = [
        json.dumps(dict(zip(columns, _generate_business_values(random))))
        for _ in range(8)
    ]
    edge_cases = [
        '{"sku": 12, "quantity": true, "more": {"sku": "x"}}',
        "{}",
        "[]",
        "null",
        " \t",
        "",
    ]
    corrupt_lines = [lines[0][:30], lines[0] + " x", lines[0] * 2, "{'sku': 'a'}"]
    return random.choices(lines + edge_cases + corrupt_lines, k=random.choice([1, 14]))


def _generate_csv_lines(random: Random) -> list[str]:
    columns = random.sample(
        [*BUSINESS_COLUMNS, "note, long"], random.choice([9, 10, 10])
    )
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, restval="x", extrasaction="ignore")
    writer.writeheader()
    writer.writerows(
        dict(zip(BUSINESS_COLUMNS, _generate_business_values(random))) for _ in range(8)
    )
    header, *lines = buffer.getvalue().splitlines()
    return random.choice(
        [[header], ["  ", header, *lines, "", "1,2", header, lines[0] + ",y,z"]]
    )


def _generate_typed_records(random: Random) -> list[dict | None]:
    amounts = [Decimal("5.00"), Decimal("-0.50"), Decimal("0.00"), None]
    rows = [
        [
            random.randrange(300),
            "2025-06-15 10:00:00",
            1,
            2,
            " A",
            "PICK",
            amount,
            amount,
            None,
        ]
        for amount in amounts
    ]
    return [None, *(dict(zip(BUSINESS_COLUMNS, row)) for row in rows)]


def _generate_landing_files(random: Random) -> Iterator[tuple]:
    for index in range(8):
        arrived_at = NOW + random.choice([MINUTE, HOUR, DAY])
        newline = random.choice(["\n", "\r\n"])
        yield f"w {index}.json", "wms", arrived_at, newline.join(
            _generate_json_lines(random)
        ) + newline, None
        yield f"é{index}.csv", "ecommerce", arrived_at, newline.join(
            _generate_csv_lines(random)
        ), None
        yield f"e/{index}.parquet", "erp", arrived_at, None, _generate_typed_records(
            random
        )
    for system in ("wms", "ecommerce", "erp"):
        yield f"null {system}", system, NOW, None, None
        yield f"empty {system}", system, NOW, "", []
    yield "stranger", "WMS", NOW, "{}", None


def _fact(random: Random) -> Iterator[tuple]:
    base_dates = [
        "2021-07-01",
        "2022-07-01",
        "2023-01-01",
        "2023-07-01",
        "2024-01-01",
        "2025-04-01",
    ]
    time_offsets = [-MICROSECOND, 0 * DAY, HOUR, DAY, 6 * DAY, 7 * DAY, 91 * DAY]
    for _ in range(900):
        quantity = Decimal(random.choice(["-7", "0", "0.33", "1", "3", "7", "21"]))
        unit_cost = Decimal(random.choice(["0", "1.0015", "2.5"]))
        total_value = round(quantity * unit_cost, 4) + _choose_with_edge_cases(
            random, [0], [Decimal("0.0001")]
        )
        yield (
            random.randrange(700),
            utc(random.choice(base_dates)) + random.choice(time_offsets),
            random.choice([1, 1, 1, 2, 3, 4, 9]),
            random.choice([1, 1, 1, 2, 3, 4, 9]),
            "a",
            random.choice([7, 8]),
            _choose_with_edge_cases(
                random, ["pick", "receipt"], ["return", "adjustment", "PICK"]
            ),
            quantity,
            unit_cost,
            total_value,
            random.choice(["wms", "erp"]),
            random.choice([-1, 0, 2, 5, 9]),
        )


def _generate_stock_positions(random: Random) -> Iterator[tuple]:
    for _ in range(450):
        yield (
            date(2025, 6, random.choice([1, 23, 24, 25, 27, 28, 28])),
            _choose_with_edge_cases(random, [1, 2, 3, 4], [9, None]),
            _choose_with_edge_cases(random, [1, 2, 3, 4, 5, 6], [None]),
            random.choice(["shelf", "dock"]),
            random.choice([None, -1, 0, "0.1", "0.7", 1, 3, 7]),
            random.choice([None, "0.3333", 2]),
            random.choice([None, -1, 0, "0.1", "0.1", 1, 1, 2]),
        )


def _generate_stock_counts(random: Random) -> Iterator[tuple]:
    for count_id in range(250):
        day = utc(
            random.choice(["2020-01-01", "2021-07-01", "2023-01-01", "2025-04-01"])
        )
        yield (
            count_id,
            day
            + random.choice(
                [-MICROSECOND, 0 * DAY, HOUR - MICROSECOND, HOUR, 6 * DAY, 40 * DAY]
            ),
            _choose_with_edge_cases(random, [1, 2, 3, 4], [9, None]),
            _choose_with_edge_cases(random, [1, 2, 3, 4, 5], [None]),
            random.choice([None, 0, 0, "0.33", 7, -1]),
        )


def _generate_commits(random: Random) -> Iterator[tuple]:
    ages = [
        -MICROSECOND,
        0 * DAY,
        HOUR,
        HOUR + 5 * MINUTE,
        2 * HOUR + MICROSECOND,
        DAY,
        3 * DAY,
    ]
    for commit_id in range(110):
        yield (
            commit_id,
            random.choice(["alerts", "Alerts", "audit"]),
            random.choice(
                ["inventory_cdc", "inventory_cdc", "inventory.moves", "silent"]
            ),
            _choose_with_edge_cases(random, [0, 1], [7]),
            NOW - random.choice(ages),
            random.choice(
                [None, None, -(2**63), 4001, 4020, 2**26, 2**28, 2**29, 2**63 - 1]
            ),
            random.choice(["earliest", "latest", "latest", "LATEST", None]),
        )


def _generate_payload(random: Random, fields: dict, event_time: datetime) -> str | None:
    fields["ts"] = event_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    if random.random() < 0.12:
        invalid_timestamp = "2025-02-30T00:00:00.000Z"
        bad_values = [
            None,
            "",
            " ",
            "1",
            1.0,
            1,
            2**63,
            True,
            [1],
            {"ts": 1},
            invalid_timestamp,
        ]
        fields[random.choice(list(fields))] = random.choice(bad_values)
    payload = json.dumps(
        fields, indent=random.choice([None, 1]), ensure_ascii=random.random() < 0.5
    )
    return _choose_with_edge_cases(
        random,
        [payload],
        [None, None, "", payload[:-1], payload + "}", f"[{payload}]", "null"],
    )


def _generate_messages(random: Random) -> Iterator[tuple[str, str | None, dict]]:
    choice = random.choice
    for _ in range(500):
        op = choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
        sku = choice(["A", " a ", "a", "GRÜN", "b"])
        qty = 500 if random.random() < 0.02 else choice([-1, 0, 9, 10, 11, 20])
        yield "inventory_cdc", sku, {
            "op": op,
            "sku": sku,
            "wh": choice([1, 1, 2, 4, 9]),
            "qty": qty,
        }
    for _ in range(120):
        stock_key = {"warehouse_id": choice([1, 2, 9]), "product_id": 1}
        qty = {"qty": choice([-2, 0, 2, 3, 7])}
        move = {
            "move_id": choice([1, 2]),
            "type": choice(["receipt", "pick", "adjustment"]),
        }
        delivery = {
            "delivery_id": choice(range(35)),
            "event": choice(["shipment", "receipt"]),
        }
        order = {
            "order_id": choice(range(45)),
            "stage": choice(["pick", "pack", "ship", "deliver"]),
        }
        key = _choose_with_edge_cases(
            random, [f"{random.randint(1, 4)}:{random.randint(1, 6)}"], [None, "01:1"]
        )
        yield "inventory.moves", None, move | stock_key | qty
        yield "inventory.current.state", key, dict(qty)
        yield "supplier.deliveries", None, delivery | stock_key | qty | {
            "supplier_id": choice([7, 8, 9])
        }
        yield "order.fulfillment", None, order | stock_key
    for topic in ("", "007", "a/b=c %2F*"):
        yield topic, "", {}


def _generate_stream_records(random: Random) -> Iterator[tuple]:
    ages = [HOUR, HOUR + 5 * MINUTE, 2 * HOUR, DAY, 2 * DAY, 3 * DAY, 9 * DAY]
    offset = 4000
    for topic, key, fields in _generate_messages(random):
        offset += _choose_with_edge_cases(random, [1], [2, 5000, 2**25])
        event_time = (
            NOW
            - random.choice(ages)
            + random.choice([-MILLISECOND, 0 * DAY, 30 * SECOND])
        )
        arrived_at = NOW - random.choice(ages) - random.choice([0 * DAY, MICROSECOND])
        partition = _choose_with_edge_cases(random, [0], [1, 2])
        yield topic, partition, offset, arrived_at, key, _generate_payload(
            random, fields, event_time
        )


def _generate_catalog(random: Random) -> Iterator[tuple]:
    choice = random.choice
    for table_id in range(90):
        table_slice = {
            "node": choice([None, 1, 2, 3, table_id]),
            "slice_no": choice([None, 1]),
            "row_count": choice([None, 5]),
            "unsorted": choice([None, 1.5]),
            "size_mb": choice([None, 0, 1, 30]),
            "node_capacity_mb": choice([None, 0, 800]),
        }
        yield (
            table_id,
            choice(["pg_catalog", "information_schema", "PG_CATALOG", "gold", "gold"]),
            choice(
                ["orders", "pick_attempts", "WorkTable_TEMP", "work_table", "INTERNAL"]
            ),
            choice([128, 10239, 10240, 10368, 20000]),
            choice([None, 10]),
            choice([None, 5.0, 5.01]),
            choice([None, 0.0, 9.0]),
            choice([None, [], [table_slice], [table_slice, None, table_slice]]),
        )
    # A node at full capacity: dropping three of these tables brings its usage to exactly 85%.
    names = ["temp", "orders", "orders", "orders", "tiny"]
    for table_id, (name, size_mb) in enumerate(zip(names, [3, 6, 6, 6, 79]), 100):
        table_slice = {"node": 100, "size_mb": size_mb, "node_capacity_mb": 100}
        yield table_id, "gold", name, 1 if name == "tiny" else 10240, 1, None, None, [
            table_slice
        ]


def _generate_scans(random: Random) -> Iterator[tuple]:
    for _ in range(130):
        start = NOW - random.choice(
            [180 * DAY + MICROSECOND, 180 * DAY, 61 * DAY, 60 * DAY + MICROSECOND]
        )
        yield random.randrange(95), start, random.choice(
            [None, start, start + MICROSECOND]
        )


def _generate_statements(random: Random) -> Iterator[tuple]:
    for query_id in range(160):
        start = NOW - 6 * HOUR + random.randint(-8, 8) * MINUTE
        end = _choose_with_edge_cases(
            random, [start + random.randint(-2, 5) * MINUTE], [None]
        )
        job = random.choice(
            [None, "Load", "Load", f"job {query_id % 50}", f"job {query_id % 50}"]
        )
        user = _choose_with_edge_cases(random, ["someone"], [None])
        user_id = random.choice([1, 2])
        spilled = random.choice([None, -1, 0, 4])
        yield query_id, user_id, user, job, start, end, spilled


def _generate_errors(random: Random) -> Iterator[tuple]:
    messages = [
        "Cannot SERIALIZE",
        "deserialize",
        "📦" * 201 + "serializ",
        "serialisation",
        None,
    ]
    for _ in range(260):
        logged_at = (
            NOW
            - random.randint(0, 22) * 5 * MINUTE
            + random.choice([0 * DAY, MICROSECOND])
        )
        yield _choose_with_edge_cases(
            random, [random.randrange(170)], [None]
        ), logged_at, random.choice(messages)


def _generate_query_text_chunks(random: Random) -> Iterator[tuple]:
    dml_prefixes = [
        "INSERT  INTO ",
        "\n update\t",
        "Delete\r\nFrom ",
        "merge into ",
        " " * 30 + "COPY ",
    ]
    for query_id in range(5, 165):
        prefix = _choose_with_edge_cases(
            random, dml_prefixes, ["select * from ", "updated ", "-- update "]
        )
        table_name = f"t{random.randrange(60)}"
        sql = (
            prefix
            + random.choice(
                ["s.Stock", '"S"."stock"', '""', table_name, table_name, table_name]
            )
            + "(ü) values"
        )
        for chunk_index, start in enumerate(range(0, len(sql), 3)):
            if random.random() > 0.01:
                yield query_id, chunk_index, sql[start : start + 3]
