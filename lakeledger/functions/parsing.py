"""Column expressions that parse and type JSON response text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.

JSON text is parsed once into VARIANT values, which keep their JSON type and all
digits of a number. An object is then a ``map<string,variant>``, which tells an
absent name from one that holds null. Names may repeat if the session allows it (see
``session.prepare``); the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# An integer: optional sign and digits, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# A calendar date written YYYY-MM-DD.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the fields of the JSON object in column ``text``; null unless the text is exactly one object.

    The text is parsed as the only element of an array, since a parser stops after the
    first value and would overlook what follows it.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))).try_cast("array<map<string,variant>>")
    return (df.withColumn("_values", whole)
            .withColumn(out, F.when(F.size("_values") == 1, F.col("_values")[0])).drop("_values"))


def as_object(value: Column) -> Column:
    """A VARIANT as ``map<string,variant>``; null unless it is an object."""
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    """A VARIANT as ``array<variant>``; null unless it is an array."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """The text of a JSON string or number; JSON null is null, and nested values are their JSON text."""
    return value.cast("string")


def is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def has_key(obj: Column, key: str) -> Column:
    """True when the object holds ``key`` (even with a JSON null value)."""
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def field(obj: Column, key: str) -> Column:
    """The value of ``key``; null when it is absent."""
    return F.try_element_at(obj, F.lit(key))


def field_text(obj: Column, key: str) -> Column:
    return as_text(field(obj, key))


def lenient_double(text: Column) -> Column:
    """Number text to double; anything that is not a number becomes null."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def lenient_decimal(text: Column) -> Column:
    """Number text to exact ``decimal(38,6)``; non-numbers and overflow become null."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("decimal(38,6)"))


def integer_value(text: Column) -> Column:
    """Integer text to bigint; null when not integer text or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint"))


def iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; invalid dates such as 2024-02-30 become null."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def with_payload_fields(df: DataFrame, column: str = "raw_payload", out: str = "payload") -> DataFrame:
    """Add ``out``: the top-level fields of a stored JSON payload, such as ``payload['Symbol']``.

    Values are VARIANT, so ``variant_get(payload['Officers'], '$[0].name', 'string')`` reads what is
    nested. The text column stays the stored form, since a VARIANT cannot be grouped or compared.
    """
    return json_object(df, column, out)
