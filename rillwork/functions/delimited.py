"""Strict parsing of external delimited text, and CSV options for lossless round trips."""

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import StructType

from rillwork.frames import with_pushdown_barrier
from rillwork.functions.text import parse_field

# Nulls are written as empty fields and empty strings as "". Whitespace is preserved.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader converts any field equal to nullValue to null, so use a sentinel that matches no field.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "nullValue": uuid.uuid4().hex}


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited text feed.

    Attributes:
        separator: The field delimiter.
        quote: The quote character, escaped by doubling. None disables quoting.
        comment: The prefix that marks a comment line.
        nulls: Field values to interpret as null.
    """

    separator: str = ","
    quote: str | None = None
    comment: str | None = None
    nulls: tuple[str, ...] = ()

    def __post_init__(self):
        if len(self.separator) != 1 or (
            self.quote is not None and len(self.quote) != 1
        ):
            raise ValueError("The separator and the quote must be single characters.")

    def holds_record(self, line: Column) -> Column:
        """Check that a line is neither empty nor a comment."""
        return (
            (line != "") & ~line.startswith(self.comment)
            if self.comment
            else line != ""
        )

    def split(self, line: Column, num_fields: int) -> Column:
        """Split a line into raw fields; return null if malformed or the field count is wrong."""
        separator = _escape_regex_char(self.separator)
        if self.quote is None:
            fields = F.split(line, separator)
            return when(array_size(fields) == num_fields, fields)
        quote = _escape_regex_char(self.quote)
        quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
        field_pattern = f"({quoted_pattern}|(?!{quote})[^{separator}]*+){separator}"
        terminated_line = concat(line, lit(self.separator))
        well_formed = terminated_line.rlike(rf"\A(?:{field_pattern}){{{num_fields}}}\z")
        return when(
            well_formed, regexp_extract_all(terminated_line, lit(field_pattern))
        )

    def content(self, field: Column) -> Column:
        """Unquote a raw field and convert null markers to null."""
        if self.quote is not None:
            inner = substring(field, lit(2), length(field) - 2)
            unquoted = replace(inner, lit(self.quote * 2), lit(self.quote))
            field = when(field.startswith(self.quote), unquoted).otherwise(field)
        return when(~field.isin(*self.nulls), field) if self.nulls else field


UNQUOTED = Dialect()


def parse_lines(
    lines: DataFrame,
    column: str,
    schema: str,
    dialect: Dialect = UNQUOTED,
    check: Column | None = None,
) -> DataFrame:
    """Parse each line into the schema's columns by position and add an ``is_valid`` flag.

    A line is valid if its field count matches the schema, each field parses as its type and
    ``check`` is true. Lines are never truncated or padded; all fields of an invalid line are null.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    values = {name: dialect.content(get("_fields", i)) for i, name in enumerate(types)}
    conditions = [isnotnull("_fields"), lit(True) if check is None else check]
    conditions += [isnotnull(name) | value.isNull() for name, value in values.items()]
    return (
        lines.withColumn(
            "_fields", with_pushdown_barrier(dialect.split(col(column), len(types)))
        )
        .withColumns({name: parse_field(values[name], types[name]) for name in types})
        .withColumn("is_valid", reduce(and_, conditions).eqNullSafe(True))
        .withColumns({name: when(col("is_valid"), col(name)) for name in types})
        .drop("_fields")
    )


def _escape_regex_char(character: str) -> str:
    """Escape a character so it matches literally, inside or outside a regex character class."""
    return character if character.isalnum() else f"\\{character}"
