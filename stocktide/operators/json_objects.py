"""Strict parsing of text that should be exactly one JSON object.

``from_json`` stops at the end of the first value, so it accepts ``{"a": 1} junk``. The text is
therefore parsed as the first element of an array whose second element is a sentinel derived from
the text's hash. The sentinel is parsed in second position only if the text was one complete value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a numeric value that Spark would reformat: a fraction, an exponent or -0.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-?[0-9]++[.eE]|-0)"
# Captures everything up to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def with_json_object(
    df: DataFrame, name: str, text: str, fields: Sequence[str]
) -> DataFrame:
    """Parse the JSON object in column ``text`` into the struct ``name`` with the DDL ``fields``.

    The struct is null unless the text is exactly one complete object. A field is null if it is
    missing or does not match its declared type.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    schema = ", ".join([*fields, "_seal bigint"])
    elements = F.from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    is_valid = F.get(name, 1)["_seal"] == sentinel
    return df.withColumn(name, elements).withColumn(
        name, F.when(is_valid, F.get(name, 0))
    )


def with_json_strings(
    df: DataFrame, name: str, text: str, fields: Sequence[str]
) -> DataFrame:
    """Like ``with_json_object``, but parse all fields as strings and preserve number formatting.

    Spark parses fractions as doubles, which turns 12345678.90 into 1.23456789E7. Text containing
    such numbers is parsed a second time, with each number quoted and wrapped in markers derived
    from the text's hash. The markers and quotes are then stripped at every nesting level.
    """
    ddl = [f"{field} string" for field in fields]
    prefix, suffix = (
        F.format_string(fmt, F.xxhash64(text)) for fmt in ("<%x|", "|%x>")
    )
    replacement = F.format_string('$1"%s$2%s"', prefix, suffix)
    quoted = F.regexp_replace(F.col(text), F.lit(_NEXT_NUMBER_PATTERN), replacement)
    is_lossy = F.col(text).rlike(_LOSSY_NUMBER_PATTERN)
    markers = F.format_string('"?<%1$x\\||\\|%1$x>"?', F.xxhash64(text)).alias("marks")
    verbatim = F.when(
        is_lossy, F.struct(F.from_json(quoted, ", ".join(ddl)).alias("of"), markers)
    )

    def restore_field(field: str) -> Column:
        stripped = F.regexp_replace(
            F.col("_verbatim.of")[field], F.col("_verbatim.marks"), ""
        )
        return F.coalesce(stripped, F.col(name)[field]).alias(field)

    return (
        with_json_object(df, name, text, ddl)
        .withColumn("_verbatim", verbatim)
        .withColumn(
            name, F.when(F.col(name).isNotNull(), F.struct(*map(restore_field, fields)))
        )
        .drop("_verbatim")
    )
