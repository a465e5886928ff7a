"""Age and sex bands. Bands may overlap, and all of them are counted in a single aggregation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from caremill.functions import times
from caremill.functions.base import all_of


@dataclass(frozen=True)
class AgeBand:
    """An inclusive age range, ``youngest`` to ``oldest`` in completed years, optionally restricted to one ``sex``.

    A bound of ``None`` is not checked. As a result, a band with no lower bound includes children born after the period
    date, and only a band with neither bound includes members whose age is null.
    """

    name: str
    youngest: int | None = None
    oldest: int | None = None
    sex: str | None = None

    @classmethod
    def parse(cls, spec: str) -> AgeBand:
        """Parse an age condition and an optional sex, such as ``'5..19'``, ``'=1'``, ``'>64'`` or ``'>=18 F'``."""
        age_spec, _, sex = spec.partition(" ")
        if range_match := re.fullmatch(r"(-?\d+)\.\.(-?\d+)", age_spec):
            return cls(spec, int(range_match[1]), int(range_match[2]), sex or None)
        if comparison_match := re.fullmatch(r"(=|[<>]=?)(-?\d+)", age_spec):
            age = int(comparison_match[2])
            bounds = {
                "=": (age, age),
                ">": (age + 1, None),
                ">=": (age, None),
                "<": (None, age - 1),
                "<=": (None, age),
            }
            return cls(spec, *bounds[comparison_match[1]], sex or None)
        raise ValueError(f"unknown age test {spec!r}: use A..B, =A, >A, >=A, <A or <=A")

    def holds(self, age: Column, sex: Column) -> Column:
        conditions = []
        if self.youngest is not None:
            conditions.append(age >= self.youngest)
        if self.oldest is not None:
            conditions.append(age <= self.oldest)
        if self.sex is not None:
            conditions.append(sex == self.sex)
        return all_of(conditions)


def _make_standard_band(
    min_age: int | None, max_age: int | None, sex: str | None = None
) -> AgeBand:
    if min_age is None:
        age_label = "any" if max_age is None else f"to_{max_age}"
    else:
        age_label = f"{min_age}_{'up' if max_age is None else max_age}"
    return AgeBand(f"{(sex or 'all').lower()}_{age_label}", min_age, max_age, sex)


# Age ranges for the monthly population report, as (min_age, max_age).
_AGE_RANGES_BY_SEX = [
    (None, None),
    (None, 0),
    (1, 4),
    (None, 4),
    (5, 14),
    (6, 19),
    (15, 44),
    (45, 59),
    (60, None),
]
_LIFE_STAGE_AGE_RANGES = [(12, 17), (18, 28), (29, 59)]
_FEMALE_AGE_RANGES = [(15, 19), (15, 49), (10, 49), (10, 14), (14, 49), (18, None)]
_PROGRAM_AGE_RANGES = [
    (18, None),
    (6, 10),
    (18, 85),
    (40, None),
    (None, 17),
    (None, 40),
    (None, 2),
    (None, 15),
    (65, None),
]

REPORT_BANDS = (
    *(
        _make_standard_band(*age_range, sex)
        for age_range in _AGE_RANGES_BY_SEX
        for sex in (None, "F", "M")
    ),
    *(_make_standard_band(*age_range) for age_range in _LIFE_STAGE_AGE_RANGES),
    *(_make_standard_band(*age_range, "F") for age_range in _FEMALE_AGE_RANGES),
    *(_make_standard_band(*age_range) for age_range in _PROGRAM_AGE_RANGES),
)

DENTAL_BANDS = (
    AgeBand("over_2", youngest=3),
    AgeBand("up_to_4", oldest=4),
    AgeBand("from_5_to_19", 5, 19),
    AgeBand("from_3_to_15", 3, 15),
    AgeBand("over_12", youngest=13),
)

ADULTS = AgeBand("adults", youngest=18)


def count_by_band(
    df: DataFrame, keys: Sequence[str], bands: Sequence[AgeBand]
) -> DataFrame:
    """Group by ``keys`` and return one count column per band. Age is computed from ``birth_date`` as of ``period``."""
    with_age_df = df.withColumn("_age", times.completed_years("birth_date", "period"))
    age, sex = col("_age"), col("sex")
    return with_age_df.groupBy(*keys).agg(
        *(count_if(band.holds(age, sex)).alias(band.name) for band in bands)
    )


def band_columns_ddl(bands: Sequence[AgeBand]) -> str:
    """Return the DDL schema string for the columns that :func:`count_by_band` adds."""
    return ", ".join(f"{band.name} bigint" for band in bands)
