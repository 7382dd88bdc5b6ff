"""Extract typed fields from untrusted JSON strings.

``from_json`` accepts trailing garbage and can't distinguish a malformed record from one whose
fields are all missing. These helpers parse once into a variant and validate each field
independently, so one bad field doesn't affect the others. They return SQL expression strings,
which work in both ``selectExpr`` and catalog views.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json

DOCUMENT_COLUMN = "_document"

# Captures (1) the text since the previous match and (2) the next number outside a string literal.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def parse_object(column: str) -> str:
    """Build a single-value generator: the parsed document, or null if not a complete JSON object.

    Spark's parser stops after the first value, so the text is wrapped in an array with its own
    hash; the hash is the second element only if there is no trailing content. Using a generator
    prevents the optimizer from repeating the parse in every filter that references a field.
    """
    checksum = f"xxhash64({column})"
    wrapped = f"try_parse_json(concat('[', {column}, ',', {checksum}, ']'))"
    is_complete = (
        f"{value('[1]', 'bigint', 'pair')} = {checksum} AND {is_object('[0]', 'pair')}"
    )
    return (
        f"explode(transform(array({wrapped}), pair -> IF({is_complete}, pair, NULL)))"
    )


def value(path: str, data_type: str, within: str | None = None) -> str:
    """Extract and cast the field at a path such as ``a.b[0]``; null if missing or not castable.

    The path is relative to the decoded object, or to ``within``, a variant extracted from it.
    """
    variant, root = (DOCUMENT_COLUMN, "$[0]") if within is None else (within, "$")
    dot = "" if path.startswith("[") else "."
    return f"try_variant_get({variant}, '{root}{dot}{path}', '{data_type}')"


def text(path: str, within: str | None = None) -> str:
    """Extract a field as an unescaped string. Non-string values are returned as JSON text."""
    return value(path, "string", within)


def source_text(path: str, column: str) -> str:
    """Like ``text``, but preserve number formatting from ``column``: ``1.10``, not ``1.1``.

    A variant stores only the numeric value, so if the field is a number, the record is reparsed
    with all its numbers quoted.
    """
    is_number = (
        f"schema_of_variant({value(path, 'variant')}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    )
    quoted = f"""try_parse_json(regexp_replace({column}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"'))"""
    return f"IF({is_number}, {text(path, quoted)}, {text(path)})"


def integer(path: str, data_type: str = "bigint", within: str | None = None) -> str:
    """Extract a JSON integer that fits the type; ``"7"``, ``7.0`` and ``true`` yield null."""
    is_integer = f"schema_of_variant({value(path, 'variant', within)}) = 'BIGINT'"
    return f"IF({is_integer}, {value(path, data_type, within)}, NULL)"


def array_elements(path: str) -> str:
    """Extract an array's elements as variants, including nulls; null for a non-array field."""
    return value(path, "array<variant>")


def length(path: str) -> str:
    """Return the size of ``array_elements`` without copying the elements."""
    return f"array_size({value(path, 'array<struct<>>')})"


def is_object(path: str, within: str | None = None) -> str:
    return f"({value(path, 'struct<>', within)} IS NOT NULL)"


def is_valid_document() -> str:
    """Check that the decoded text was a single complete JSON object."""
    return f"({DOCUMENT_COLUMN} IS NOT NULL)"


def decode(rows: DataFrame, column: str, fields: Mapping[str, str]) -> DataFrame:
    """Add a column for each declared field of the JSON in ``column``. No rows are dropped."""
    return (
        rows.withColumn(DOCUMENT_COLUMN, expr(parse_object(column)))
        .withColumns({name: expr(field_expr) for name, field_expr in fields.items()})
        .drop(DOCUMENT_COLUMN)
    )


def encode(fields: Mapping[str, str]) -> Column:
    """Serialize columns to a JSON object, given a mapping of field names to column names."""
    return to_json(
        struct(*(col(column).alias(name) for name, column in fields.items()))
    )
