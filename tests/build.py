"""Build test tables from Python values. Timestamps, dates and decimals may be given as strings."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide.schemas import STREAM_RECORDS


def utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def make_arrow_table(ddl: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl).toNullable())
    typed_rows = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(ddl: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, rows))


def records(
    topic: str, payloads: Iterable[str | None], first_offset: int = 0
) -> DataFrame:
    """Build stream records with consecutive offsets in a single topic partition."""
    offset_payloads = enumerate(payloads, first_offset)
    return make_df(
        STREAM_RECORDS,
        [
            (topic, 0, offset, "2025-06-30", "key", payload)
            for offset, payload in offset_payloads
        ],
    )


def make_change_payload(
    time_of_day: str, qty: int | None, op: str = "UPDATE", sku: str = "a"
) -> str:
    """Build the JSON payload of a CDC event for warehouse 1 on 29 June 2025."""
    event_time = f"2025-06-29T{time_of_day}:00.000Z"
    return json.dumps({"op": op, "sku": sku, "wh": 1, "qty": qty, "ts": event_time})


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return utc(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
