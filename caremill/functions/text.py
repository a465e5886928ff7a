"""String cleaning and normalisation expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)

from caremill.functions.base import ColumnOrName, any_of, as_column, or_default


def null_if_in(text: ColumnOrName, tokens: Iterable[str]) -> Column:
    """Replace tokens such as ``''``, ``'nul'`` or ``'nan'`` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


def null_if_empty(text: ColumnOrName) -> Column:
    return null_if_in(text, [""])


def strip_float_suffix(text: ColumnOrName) -> Column:
    """Fix an id that a spreadsheet coerced to a float: ``'123.0'`` gives ``'123'``, ``'10.05'`` is unchanged."""
    return regexp_replace(as_column(text), r"\.0+\z", "")


def split_part(text: ColumnOrName, separator: str, position: int) -> Column:
    """Split on a literal separator and return the part at the 1-based position, or null if out of range."""
    return get(split(as_column(text), rf"\Q{separator}\E"), position - 1)


def digits_after_hyphen(text: ColumnOrName) -> Column:
    """Extract the first run of digits that directly follows a hyphen, or null if there is none."""
    return null_if_empty(regexp_extract(as_column(text), "-([0-9]+)", 1))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, treating nulls as empty strings."""
    return concat(or_default(first_name, ""), lit(" "), or_default(last_name, ""))


def fold_accents(text: ColumnOrName) -> Column:
    """Strip accents from uppercase Spanish letters so that spelling variants of a name group together."""
    return translate(as_column(text), "ÁÉÍÓÚÑ", "AEIOUN")


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    return any_of(as_column(text).contains(substring) for substring in substrings)


def snake_case(header: ColumnOrName) -> Column:
    """Convert a header to snake case: ``'Birth Date'`` gives ``'birth_date'``."""
    return translate(lower(header), " ", "_")


def column_name(header: ColumnOrName) -> Column:
    """A plain column name from a hand-typed header: ``'Sede - Año Toma'`` gives ``'sede_ano_toma'``."""
    single_spaced = replace(translate(as_column(header), "-", ""), lit("  "), lit(" "))
    return translate(snake_case(single_spaced), "ñ", "n")
