"""Joins between a fact table with potentially skewed keys and a lookup table with few rows per key.

Adaptive query execution (AQE) splits a skewed partition only if *both* join inputs come directly from a shuffle. The
lookup side is nearly always an aggregate on the join key, so Spark reuses the aggregate's partitioning and the hot
key ends up in a single task. These joins therefore compare with ``<=>``, which makes Spark derive its own join keys
and reshuffle the already aggregated side. Standard ``=`` semantics are preserved by first dropping its null keys.

Broadcasting is left to Spark's own size threshold or to :func:`broadcast_if_small`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from caremill.functions.base import all_of, or_default

Keys = str | Sequence[str]

MAX_BROADCAST_ROWS = 100_000

# Maximum Bloom filter size in 64-bit words. With eight million keys, the false positive rate is about 4%.
FILTER_WORDS = 1 << 20


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def splittable_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: Keys,
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on same-named columns so that AQE can split skewed partitions. Key columns come from ``rows``."""
    key_aliases = {key: f"_side_{key}" for key in to_key_list(on)}
    if not nulls_match:
        right_df = right_df.filter(all_of(col(key).isNotNull() for key in key_aliases))
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup(
    rows: DataFrame,
    right_df: DataFrame,
    on: Keys,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join ``right_df`` and fill nulls from ``defaults``. Duplicate keys in ``right_df`` multiply rows."""
    joined_df = splittable_join(rows, right_df, on, "left")
    return (
        joined_df.withColumns(
            {name: or_default(name, value) for name, value in defaults.items()}
        )
        if defaults
        else joined_df
    )


def override_columns(rows: DataFrame, right_df: DataFrame, on: Keys) -> DataFrame:
    """Overwrite same-named non-key columns from ``right_df``, keeping the original on a null or missing match."""
    aliases = {
        name: f"_found_{name}"
        for name in right_df.columns
        if name not in to_key_list(on)
    }
    joined_df = lookup(rows, right_df.withColumnsRenamed(aliases), on)
    return joined_df.withColumns(
        {name: coalesce(alias, name) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def flag_matching(
    rows: DataFrame, right_df: DataFrame, on: Keys, name: str
) -> DataFrame:
    """Add a 0/1 column ``name`` indicating whether the row's key appears at least once in ``right_df``."""
    keys_df = right_df.select(*to_key_list(on)).distinct()
    return lookup(rows, keys_df.withColumn(name, lit(1)), on, {name: 0})


def anti_join(
    rows: DataFrame, right_df: DataFrame, on: Keys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``right_df``."""
    return splittable_join(
        rows,
        right_df.select(*to_key_list(on)).distinct(),
        on,
        "left_anti",
        nulls_match=nulls_match,
    )


def split_by_bloom_filter(
    rows: DataFrame, right_df: DataFrame, on: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``right_df``.

    Only a bounded-size Bloom filter is broadcast. False positives increase with the number of keys, so the possible
    matches still need an exact join. Nulls compare as equal, and key types must match on both sides.
    """
    keys = to_key_list(on)
    if rows.select(*keys).dtypes != right_df.select(*keys).dtypes:
        raise TypeError(
            f"the key {', '.join(keys)} has different types on the two sides"
        )
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (46, 52, 58)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bloom_filter_df = broadcast(
        right_df.groupBy(word_index.alias("_slot")).agg(bit_or(bit_mask).alias("_word"))
    )
    might_contain = (word_index == col("_slot")) & (
        col("_word").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(bloom_filter_df, might_contain, "left_semi"), rows.join(
        bloom_filter_df, might_contain, "left_anti"
    )


def broadcast_if_small(
    summary_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly evaluate a narrow aggregate and mark it for broadcast if it has at most ``max_rows`` rows.

    Spark estimates an aggregate's size from its input, so it would shuffle a whole fact table before detecting that
    the counts per month and site are tiny. A larger aggregate is returned unchanged and uses a shuffle join.
    """
    arrow_table = summary_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return summary_df
    return broadcast(
        summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)
    )
