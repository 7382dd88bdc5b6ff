"""Tokenization and strict number parsing that, unlike a cast, does not trim whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    split,
    when,
)

ASCII_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def tokens(text: Column | str, separator: str = ASCII_WHITESPACE_PATTERN) -> Column:
    """Split text on a regular expression and drop empty tokens."""
    return array_remove(split(text, separator), "")


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null on failure.

    Numbers must be ASCII digits with an optional minus sign. Floating-point types also allow a
    decimal point followed by digits.
    """
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
    if data_type in ("float", "double"):
        return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def build_composite_key(separator: str, *columns: str) -> Column:
    """Concatenate columns into a key, writing nulls as ``null`` to preserve field positions."""
    parts = [coalesce(col(column).cast("string"), lit("null")) for column in columns]
    return concat_ws(separator, *parts)
