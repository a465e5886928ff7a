"""Column helpers shared by the other expression modules."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return when(is_full_match(text, pattern), as_column(text))


def or_default(value: ColumnOrName, default: object) -> Column:
    return coalesce(as_column(value), lit(default))


def flag(condition: ColumnOrName) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(as_column(condition), 1).otherwise(0)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression exactly once per row. The result must be a top-level column, not nested.

    The optimiser inlines an ordinary projection into every filter that references it, but never inlines a generator.
    """
    return explode(array(expr))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])
