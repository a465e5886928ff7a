"""Code-to-label mappings and placeholder member id detection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from caremill.functions.base import ColumnOrName, as_column

# Sentinel values that the source systems use for an unknown member.
MEMBER_PLACEHOLDERS = ("", "0", "00", "000", "noencontrado", "Noencontrado")

# Minimum age of each group used in visit reporting.
AGE_GROUPS = {"0-5": 0, "6-14": 6, "15-44": 15, "45-59": 45, "60+": 60}


def is_real_member(member_id: ColumnOrName) -> Column:
    """Check that the id is neither null nor a placeholder. The result is never null."""
    member_id = as_column(member_id)
    return member_id.isNotNull() & ~member_id.isin(*MEMBER_PLACEHOLDERS)


def classify(code: ColumnOrName, code_sets: Mapping[str, Iterable[str]]) -> Column:
    """Return the label of the first set that contains the code, or null if none does."""
    return coalesce(
        *(
            when(as_column(code).isin(*codes), label)
            for label, codes in code_sets.items()
        )
    )


def recode(
    code: ColumnOrName, labels: Mapping[str, str], *, keep_unknown: bool = False
) -> Column:
    """Map codes to labels. Unknown codes become null unless ``keep_unknown`` is set."""
    label = coalesce(
        *(when(as_column(code) == key, value) for key, value in labels.items())
    )
    return coalesce(label, as_column(code)) if keep_unknown else label


def age_group(age: ColumnOrName) -> Column:
    """Return the reporting group for an age in years, or null if the age is null or negative."""
    return coalesce(
        *(
            when(as_column(age) >= min_age, label)
            for label, min_age in reversed(AGE_GROUPS.items())
        )
    )
