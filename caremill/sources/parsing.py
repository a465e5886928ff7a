"""Strict wrappers around Spark's JSON and CSV parsers for string columns."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_csv,
    from_json,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from caremill.functions.base import ColumnOrName, as_column, is_full_match

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"
# Above roughly this many fields, the CSV parser fails the job instead of marking the line as malformed.
_MAX_SEPARATORS = 20_000


def build_string_ddl(column_names: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in column_names)


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object with the given DDL ``schema``. Validate the result with :func:`is_well_formed`."""
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return from_json(
        _null_unless_enclosed(text, "{", "}"),
        f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
        options,
    )


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of JSON strings, or null if the text is not a valid array."""
    return from_json(
        _null_unless_enclosed(text, "[", "]"), "array<string>", _STRICT_JSON_OPTIONS
    )


def parse_csv_record(
    line: ColumnOrName, schema: str, separator: str, quote: str
) -> Column:
    """Parse a delimited line. It passes :func:`is_well_formed` only if it matches the DDL ``schema`` exactly."""
    options = {
        "sep": separator,
        "quote": quote,
        "escape": quote,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    line = as_column(line)
    within_limit = (octet_length(line) < _MAX_SEPARATORS) | (
        _count_separators(line, separator, quote) < _MAX_SEPARATORS
    )
    return from_csv(
        when((line != "") & within_limit, line),
        f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
        options,
    )


def split_csv_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a delimited line into a variable-length array of fields. Empty fields are null."""
    field_pattern = f"({_quoted_field_pattern()}|[^{separator}]*){re.escape(separator)}"

    def unquote(text: Column) -> Column:
        unescaped = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
        return when(is_full_match(text, _quoted_field_pattern()), unescaped).otherwise(
            text
        )

    fields = regexp_extract_all(
        concat(as_column(line), lit(separator)), lit(field_pattern)
    )
    return transform(transform(fields, unquote), lambda text: when(text != "", text))


def is_well_formed(record_col: str) -> Column:
    return (
        col(record_col).isNotNull() & col(record_col)[_CORRUPT_RECORD_COLUMN].isNull()
    )


def _quoted_field_pattern(quote: str = '"') -> str:
    return f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"


def _count_separators(line: Column, separator: str, quote: str) -> Column:
    """Count separators outside quoted fields. From the first malformed quoted field onward, every separator counts."""
    if quote:
        field_pattern = (
            f"(?:{_quoted_field_pattern(quote)}|[^{quote}{separator}][^{separator}]*+)?"
        )
        line = regexp_replace(
            line, rf"\G{field_pattern}({re.escape(separator)}|\z)", "$1"
        )
    return regexp_count(line, lit(re.escape(separator)))


def _null_unless_enclosed(text: ColumnOrName, opening: str, closing: str) -> Column:
    # Spark's parser ignores anything after the first value, and reads a single object as a one-element array.
    trimmed = btrim(as_column(text), lit(_JSON_WHITESPACE))
    return when(
        trimmed.startswith(opening) & trimmed.endswith(closing), as_column(text)
    )
