"""Parse numbers from strings. Malformed or overflowing values become null unless the function name says otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    translate,
    when,
)

from caremill.functions.base import (
    ColumnOrName,
    as_column,
    null_unless_matches,
    is_full_match,
    or_default,
)

DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_LONG_DIGITS = 19


def digits(
    text: ColumnOrName, data_type: str = "int", max_length: int | None = None
) -> Column:
    """Parse a string of only ASCII digits as an integer: ``'-1'``, ``'4.0'`` and ``' 37'`` give null."""
    return null_unless_matches(text, f"[0-9]{{1,{max_length or ''}}}").try_cast(
        data_type
    )


def digits_within(text: ColumnOrName) -> Column:
    """Strip non-digit characters and parse the rest as an integer: ``'34 Años'`` gives 34."""
    return regexp_replace(as_column(text), "[^0-9]+", "").try_cast("int")


def signed_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    return null_unless_matches(text, "[+-]?[0-9]+").try_cast(data_type)


def grouped_integer(text: ColumnOrName) -> Column:
    """Parse an integer with dots as thousands separators: ``'1.234.567'`` gives 1234567."""
    return signed_integer(translate(as_column(text), ".", ""))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string with optional sign and exponent as a double. ``'NaN'`` gives null."""
    return null_unless_matches(text, DECIMAL_NUMBER).try_cast("double")


def truncated_or_zero(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Truncate a decimal string toward zero: ``'-12.7'`` gives -12, ``'1e3'`` gives 1000, invalid input gives 0."""
    text = as_column(text)
    # Truncate the string itself to avoid losing precision on numbers with many digits.
    truncated = when(
        is_full_match(text, r"[+-]?[0-9]+\.?[0-9]*"), substring_index(text, ".", 1)
    )
    return or_default(
        truncated.when(
            is_full_match(text, DECIMAL_NUMBER), _integer_part(text)
        ).try_cast(data_type),
        0,
    )


def _integer_part(number: Column) -> Column:
    """Return the sign and integer digits after applying the exponent; null if there are none or too many for a long."""
    mantissa = regexp_extract(number, r"[0-9.]+", 0)
    significant_digits = ltrim(translate(mantissa, ".", ""), lit("0"))
    scale = F.length(regexp_extract(mantissa, r"\.([0-9]*)", 1))
    exponent = regexp_extract(
        concat(number, lit("e0")), r"[eE]([+-]?[0-9]+)", 1
    ).try_cast("int")
    length = exponent.cast("bigint") + F.length(significant_digits) - scale
    integer_digits = rpad(
        significant_digits,
        when(length.between(1, _LONG_DIGITS), length).cast("int"),
        "0",
    )
    return concat(regexp_extract(number, "^-?", 0), integer_digits)


def percent_or_zero(text: ColumnOrName) -> Column:
    """Parse a percentage as a fraction: ``'85%'`` and ``'85'`` both give 0.85."""
    return or_default(decimal_number(translate(as_column(text), "%", "")) / 100, 0.0)


def lab_reading(text: ColumnOrName) -> Column:
    """Parse a lab value as an exact decimal. A value outside the instrument's range (``'>14.00'``) gives its bound."""
    reading = null_unless_matches(text, r"[<>]?[0-9]{1,7}(?:\.[0-9]{1,2})?")
    return translate(reading, "<>", "").try_cast("decimal(9,2)")
