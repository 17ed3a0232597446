"""Strict parsers for string columns. Malformed input returns null instead of raising an error.

Spark's casts accept formats that a source system should not send (exponents, tabs, partial dates),
so each parser validates the format first and relies on the cast only for range checks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r" *+[+-]?[0-9]++ *+"
_DECIMAL = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_CSV_CELL = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_id(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, ignoring surrounding spaces."""
    return _null_unless_matches(text, _INTEGER).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal number, rounding half up to two places."""
    return _null_unless_matches(text, _DECIMAL).try_cast("decimal(18,2)")


def parse_business_time(text: Column) -> Column:
    """Parse a UTC timestamp formatted like ``2025-06-29 08:15:00``."""
    return F.concat(
        _null_unless_matches(text, f"{_DATE} {_TIME}"), F.lit("Z")
    ).try_cast("timestamp")


def parse_event_time(text: Column) -> Column:
    """A time written like ``2025-06-29T08:15:00.250Z``."""
    return _null_unless_matches(text, rf"{_DATE}T{_TIME}\.[0-9]{{3}}Z").try_cast(
        "timestamp"
    )


def standard_text(text: Column | str) -> Column:
    """Normalize a code such as a SKU by trimming spaces and lowercasing it."""
    return F.lower(F.trim(text))


def has_content(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return text.rlike(r"\S")


def contains_any(text: Column, *words: str) -> Column:
    """Return whether ``text`` contains any of ``words``, ignoring case."""
    return text.rlike("(?i)" + "|".join(map(re.escape, words)))


def split_lines(text: Column | str) -> Column:
    """Split ``text`` on LF or CRLF. A single regex matching both is several times slower."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def csv_cells(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields (``from_csv`` needs a fixed count)."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL), 1)
    return F.transform(fields, unquote)
