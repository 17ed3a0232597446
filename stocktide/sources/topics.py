"""Message topic definitions, with JSON payload decoding and validation.

All functions support both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import parse_event_time, standard_text
from stocktide.operators.json_objects import with_json_object


@dataclass(frozen=True)
class Field:
    """A payload field. ``read`` converts the parsed value to the event value, or null if invalid.

    When the SQL condition ``ignored_if`` is true, the field skips validation and is set to null.
    """

    name: str
    parsed_type: str
    event_type: str
    read: Callable[[Column], Column]
    ignored_if: str = "false"


@dataclass(frozen=True)
class Topic:
    """A topic and its payload fields, in validation order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The event column names, with the timestamp last."""
        return [field.name for field in self.fields if field.name != "ts"] + ["ts"]

    @property
    def key(self) -> list[str]:
        """The composite event key: all columns, with the timestamp first to narrow lookups."""
        return self.columns[::-1]

    @property
    def schema(self) -> str:
        """The event schema as a DDL string."""
        types = {field.name: field.event_type for field in self.fields}
        return ", ".join(f"{name} {types[name]}" for name in self.columns)


def _integer_field(name: str, ignored_if: str = "false") -> Field:
    return Field(name, "bigint", "bigint", lambda value: value, ignored_if)


def _enum_field(name: str, *allowed: str) -> Field:
    return Field(
        name, "string", "string", lambda value: F.when(value.isin(*allowed), value)
    )


def _parse_sku(value: Column) -> Column:
    # Parsed as a variant because a string field would also accept numbers and objects.
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return F.nullif(standard_text(text), F.lit(""))


_SKU = Field("sku", "variant", "string", _parse_sku)
_EVENT_TIME = Field("ts", "string", "timestamp", parse_event_time)

# CDC operations with the same event time are applied in this order.
OPERATIONS = ("INSERT", "UPDATE", "DELETE")
# Fulfillment stages, in lifecycle order.
STAGES = ("pick", "pack", "ship", "deliver")

CHANGES = Topic(
    "inventory_cdc",
    (
        _enum_field("op", *OPERATIONS),
        _SKU,
        _integer_field("wh"),
        _EVENT_TIME,
        _integer_field("qty", ignored_if="op <=> 'DELETE'"),
    ),
)
MOVES = Topic(
    "inventory.moves",
    (
        _integer_field("move_id"),
        _enum_field("type", "receipt", "pick", "adjustment"),
        _integer_field("warehouse_id"),
        _integer_field("product_id"),
        _integer_field("qty"),
        _EVENT_TIME,
    ),
)
STOCK_LEVELS = Topic("inventory.current.state", (_integer_field("qty"), _EVENT_TIME))
DELIVERIES = Topic(
    "supplier.deliveries",
    (
        _integer_field("delivery_id"),
        _enum_field("event", "shipment", "receipt"),
        _integer_field("supplier_id"),
        _integer_field("warehouse_id"),
        _integer_field("product_id"),
        _integer_field("qty"),
        _EVENT_TIME,
    ),
)
FULFILLMENT = Topic(
    "order.fulfillment",
    (
        _integer_field("order_id"),
        _enum_field("stage", *STAGES),
        _integer_field("warehouse_id"),
        _EVENT_TIME,
    ),
)
ALL_TOPICS = (CHANGES, MOVES, STOCK_LEVELS, DELIVERIES, FULFILLMENT)


def filter_by_topic(df: DataFrame, topic: Topic) -> DataFrame:
    """Return the records for the given topic."""
    return df.filter(F.col("topic") == topic.name)


def decode(df: DataFrame, topic: Topic) -> DataFrame:
    """Return the topic's records with decoded payload fields and a reject ``reason``.

    The reason is null for a valid payload, ``bad_json`` if it is not a single JSON object,
    and otherwise ``bad_<field>`` for the first missing or invalid field.
    """
    field_exprs = [
        f"if({f.ignored_if}, null, {f.name}) as {f.name}" for f in topic.fields
    ]
    return _with_fields(filter_by_topic(df, topic), topic.fields).selectExpr(
        *df.columns, *field_exprs, f"{_build_reject_reason_sql(topic)} as reason"
    )


def events(df: DataFrame, topic: Topic, *extra_columns: Column | str) -> DataFrame:
    """Return the payload fields and any ``extra_columns`` for the topic's valid records."""
    return (
        decode(df, topic)
        .filter("reason is null")
        .select(*topic.columns, *extra_columns)
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Return valid records from all known topics with their event time ``ts``, in one scan."""
    fields = {field.name: field for topic in ALL_TOPICS for field in topic.fields}
    known_topics_df = df.filter(
        F.col("topic").isin([topic.name for topic in ALL_TOPICS])
    )
    is_valid = " or ".join(
        f"(topic = '{topic.name}' and {_build_reject_reason_sql(topic)} is null)"
        for topic in ALL_TOPICS
    )
    return (
        _with_fields(known_topics_df, fields.values())
        .filter(is_valid)
        .select(*df.columns, "ts")
    )


def _with_fields(df: DataFrame, fields: Collection[Field]) -> DataFrame:
    schema = [f"{field.name} {field.parsed_type}" for field in fields]
    body = F.col("_body")
    values = F.struct(
        body.isNotNull().alias("_is_object"),
        *(field.read(body[field.name]).alias(field.name) for field in fields),
    )
    # The generator blocks predicate pushdown. With a plain projection, Spark would duplicate
    # the JSON parsing in every downstream filter on a field.
    parsed_df = with_json_object(df, "_body", "payload", schema)
    return parsed_df.select(*df.columns, F.inline(F.array(values)))


def _build_reject_reason_sql(topic: Topic) -> str:
    when_clauses = " ".join(
        f"when {field.name} is null and not ({field.ignored_if}) then 'bad_{field.name}'"
        for field in topic.fields
    )
    return f"case when not _is_object then 'bad_json' {when_clauses} end"
