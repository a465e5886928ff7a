"""Reference tables (sites and code lists) and helpers for filtering and enriching data with them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, when

from caremill.operators.joins import lookup
from caremill.operators.totals import densify_with_totals, add_total_rows

# The site code of an organisation-wide total row.
ALL_SITES = "ALL"


def add_all_sites_totals(per_site_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append all-site total rows to measures grouped by ``keys`` and ``site_code``."""
    return add_total_rows(per_site_df, keys, {"site_code": ALL_SITES})


@dataclass(frozen=True)
class CaptionLookup:
    """Looks up a code's caption in a code list, taking the minimum if the code has duplicate entries."""

    list_name: str
    default: str | None = None

    def aggregate(self) -> Column:
        return F.min(when(col("list_name") == self.list_name, col("caption")))


@dataclass(frozen=True)
class AmountLookup:
    """Looks up a code's amount in a code list, taking the maximum if the code has duplicate entries."""

    list_name: str
    default: int | None = None

    def aggregate(self) -> Column:
        return F.max(when(col("list_name") == self.list_name, col("amount")))


CodeLookup = CaptionLookup | AmountLookup


@dataclass(frozen=True)
class Codebook:
    """The site and code list reference tables.

    A *main* site is one for which the insurer sends a roster. A code list may contain duplicate codes.

    ``small`` means both tables are known to be small enough to broadcast. Otherwise Spark picks the join strategy.
    """

    sites: DataFrame
    code_lists: DataFrame
    small: bool = False

    def side(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the codebook is small. ``df`` must be derived from the codebook only."""
        return broadcast(df) if self.small else df

    def at_sites(self, df: DataFrame, *, main_only: bool = False) -> DataFrame:
        """Filter to rows whose ``site_code`` is a configured site."""
        return df.join(self.side(self._site_codes(main_only)), "site_code", "left_semi")

    def with_site(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Left join the given site columns on ``site_code``. They are null for unknown sites."""
        return lookup(
            df, self.side(self.sites.select("site_code", *columns)), "site_code"
        )

    def site_report(
        self,
        per_site_df: DataFrame,
        keys: Sequence[str],
        *,
        main_only: bool = False,
        total: str | None = ALL_SITES,
    ) -> DataFrame:
        """Densify measures grouped by ``keys`` and ``site_code``: zero-fill missing sites and add total rows."""
        site_codes = self._site_codes(main_only).agg(collect_list("site_code")).scalar()
        return densify_with_totals(per_site_df, keys, "site_code", site_codes, total)

    def entries(self, *list_names: str) -> DataFrame:
        return self.code_lists.filter(col("list_name").isin(*list_names))

    def in_list(self, df: DataFrame, column: str, *list_names: str) -> DataFrame:
        """Filter to rows whose ``column`` value appears in any of the given code lists."""
        codes_df = self.entries(*list_names).select(col("code").alias(column))
        return df.join(self.side(codes_df), column, "left_semi")

    def per_code(self, column: str, **lookups: CodeLookup) -> DataFrame:
        """Build a lookup table with one row per code in the lists ``lookups`` use, with ``column`` as the join key."""
        entries_df = self.entries(*(spec.list_name for spec in lookups.values()))
        agg_exprs = (spec.aggregate().alias(name) for name, spec in lookups.items())
        return self.side(entries_df.groupBy(col("code").alias(column)).agg(*agg_exprs))

    def with_listed(
        self, df: DataFrame, column: str, **lookups: CodeLookup
    ) -> DataFrame:
        """Add one column per lookup for the code in ``column``, using a single join across all code lists."""
        defaults = {
            name: spec.default
            for name, spec in lookups.items()
            if spec.default is not None
        }
        return lookup(df, self.per_code(column, **lookups), column, defaults)

    def _site_codes(self, main_only: bool) -> DataFrame:
        return (self.sites.filter("is_main") if main_only else self.sites).select(
            "site_code"
        )
