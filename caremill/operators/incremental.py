"""Key checks that make a load repeatable.

A batch may span many runs, told apart by ``run_date``. Each check returns what those runs would have appended one
after the other, but in a single plan. Keys are compared column by column with nulls equal, so a rerun adds nothing
even for rows with holes in their key. Repeats within one run are not the check's business and all pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_append,
    array_except,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
    xxhash64,
)

from caremill.functions.base import all_of, or_default
from caremill.operators.components import CheckpointFn
from caremill.operators.joins import (
    anti_join,
    lookup,
    split_by_bloom_filter,
    splittable_join,
)


def _with_key_columns(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Evaluate a key, given as column names or SQL expressions such as ``date(ts)``, into helper columns."""
    parts = {f"_key_{position}": expr(part) for position, part in enumerate(key)}
    return rows.withColumns(parts), list(parts)


def new_keys(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``batch`` whose key ``stored`` lacks."""
    keyed, parts = _with_key_columns(batch, key)
    return anti_join(
        keyed, _with_key_columns(stored, key)[0], parts, nulls_match=True
    ).drop(*parts)


def filter_to_key_range(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Narrow ``stored`` to the span of ``column`` in ``batch``, without losing any row that could match.

    Ids mostly rise with time, so Parquet statistics then skip nearly all of a large table's history.
    """
    lowest, highest = batch.agg(F.min(column), F.max(column)).first()
    return stored.filter(
        col(column).between(lit(lowest), lit(highest)) | col(column).isNull()
    )


def earliest_wins(
    batch: DataFrame, key: Sequence[str], turn: str = "run_date"
) -> DataFrame:
    """Per key, every row of its lowest ``turn``: what survives when turns load in order and skip known keys."""
    keyed, parts = _with_key_columns(batch, key)
    turns = keyed.groupBy(*parts).agg(
        F.min(turn).alias("_first_turn"), F.max(turn).alias("_last_turn")
    )
    # Only keys seen in several turns can lose a row, which keeps the side of the join small.
    contested = turns.filter(col("_first_turn") < col("_last_turn")).drop("_last_turn")
    marked = splittable_join(keyed, contested, parts, "left", nulls_match=True)
    return marked.filter(or_default(col(turn) == col("_first_turn"), True)).drop(
        *parts, "_first_turn"
    )


def deduplicate_sparse(
    batch: DataFrame, key: Sequence[str], save: CheckpointFn, turn: str = "run_date"
) -> DataFrame:
    """:func:`earliest_wins` for a large batch that is cheap to read again, and in which few keys come back.

    Hashes of the keys tell which rows may be in more than one turn. Only those are shuffled and compared exactly.
    """
    suspects, others = split_duplicate_candidates(batch, key, save, turn)
    return others.unionByName(earliest_wins(suspects, key, turn))


def split_duplicate_candidates(
    batch: DataFrame,
    key: Sequence[str],
    save: CheckpointFn,
    turn: str = "run_date",
    stored: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into the rows whose key may be in another turn or in ``stored``, and those whose key is in neither.

    Only hashes of the keys are shuffled, so a key needs the same types on both sides, and an exact check has to follow.
    """
    key_hash = xxhash64(*map(expr, key))
    hashed = batch.withColumn("_hash", key_hash)
    seen = hashed.select("_hash", turn)
    repeated = F.min(turn) < F.max(turn)
    if stored is not None:
        if batch.selectExpr(*key).dtypes != stored.selectExpr(*key).dtypes:
            raise TypeError(
                f"the key {', '.join(key)} has different types on the two sides"
            )
        known = stored.select(key_hash.alias("_hash"), lit(True).alias("_stored"))
        seen = seen.withColumn("_stored", lit(False)).unionByName(
            known, allowMissingColumns=True
        )
        repeated |= F.min("_stored") < F.max("_stored")
    contested, _ = save(
        seen.groupBy("_hash")
        .agg(repeated.alias("_contested"))
        .filter("_contested")
        .select("_hash")
    )
    suspects, others = split_by_bloom_filter(hashed, contested, "_hash")
    suspects, _ = save(suspects.drop("_hash"))
    return suspects, others.drop("_hash")


def unseen_lately(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], time: str, months: int = 1
) -> DataFrame:
    """Drop a row if its key was loaded, before its run, with ``time`` at most ``months`` months before the run.

    A dropped row does not prolong the memory, so whether a run loads a key depends on what every earlier run decided.
    Only a key's distinct days are gathered for that: a set bounded by the calendar, however many rows share the key.
    """
    keyed, parts = _with_key_columns(batch, key)
    history = _with_key_columns(stored, key)[0].select(*parts, _offer(None, time))
    offers = keyed.select(*parts, _offer("run_date", time)).unionByName(history)
    per_key = (
        offers.groupBy(*parts)
        .agg(collect_set("_offer").alias("_offers"))
        .filter(size("_offers") > 1)
    )
    refused_runs = array_except(
        col("_offers")["run"], _accept_unblocked_arrivals(col("_offers"), months)["run"]
    )
    refused = per_key.select(*parts, explode(refused_runs).alias("run_date"))
    return splittable_join(
        keyed, refused, [*parts, "run_date"], "left_anti", nulls_match=True
    ).drop(*parts)


def deduplicate_arrivals(
    rows: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    months: int = 1,
) -> DataFrame:
    """:func:`unseen_lately` for rows that come one by one, ordered by arrival time and then the rest of ``order_by``.

    Only a key's first row of a day can pass, so again at most one entry per key and day is gathered.
    """
    time = order_by[0]
    keyed, parts = _with_key_columns(rows, key)
    first = min_by(struct(*rows.columns), struct(*order_by)).alias("_row")
    history = (
        _with_key_columns(stored, key)[0]
        .groupBy(*parts)
        .agg(F.max(time).alias(time))
        .select(*parts, _offer(None, time))
    )
    daily = (
        keyed.groupBy(*parts, _offer(time, time))
        .agg(first)
        .unionByName(history, allowMissingColumns=True)
    )
    offers = collect_list(col("_offer").withField("row", col("_row"))).alias("_offers")
    passed = when(size("_offers") == 1, col("_offers")).otherwise(
        _accept_unblocked_arrivals(col("_offers"), months)
    )
    decided = daily.groupBy(*parts).agg(offers).select(inline(passed))
    return decided.filter(col("run").isNotNull()).select("row.*")


def _offer(run: str | None, time: str) -> Column:
    """A key being offered to a run with a row of some day. What is already stored is an offer without a run."""
    run_date = lit(None).cast("date") if run is None else to_date(run)
    return struct(run_date.alias("run"), to_date(time).alias("day")).alias("_offer")


def _accept_unblocked_arrivals(offers: Column, months: int) -> Column:
    """Walk one key's offers, the stored ones first and then run by run, keeping those that no earlier one blocks."""

    def decide(accepted: Column, offer: Column) -> Column:
        last = try_element_at(accepted, lit(-1))
        blocked = ~last["run"].eqNullSafe(offer["run"]) & (
            last["day"] >= add_months(offer["run"], -months)
        )
        return when(blocked, accepted).otherwise(array_append(accepted, offer))

    return aggregate(sort_array(offers), F.slice(offers, 1, 0), decide)


def apply_corrections(
    rows: DataFrame,
    corrections: DataFrame,
    on: Sequence[str],
    marker: str | None = None,
) -> DataFrame:
    """Update, never insert: matched rows take the other columns of ``corrections``, nulls included.

    ``corrections`` has one row per key. A matched row's boolean column ``marker``, if there is one, is set as well.
    The added column ``changed`` tells which rows now differ, so applying the same corrections again changes none.
    """
    if marker:
        corrections = corrections.withColumn(marker, lit(True))
    edited = {name: f"_new_{name}" for name in corrections.columns if name not in on}
    side = corrections.withColumnsRenamed(edited).withColumn("_matched", lit(True))
    same = all_of(col(name).eqNullSafe(col(new)) for name, new in edited.items())
    changed = col("_matched").isNotNull() & ~same
    values = {
        name: when(changed, col(new)).otherwise(col(name))
        for name, new in edited.items()
    }
    return (
        lookup(rows, side, on)
        .withColumns({**values, "changed": changed})
        .drop("_matched", *edited.values())
    )
