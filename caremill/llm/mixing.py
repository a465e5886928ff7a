"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample for the
remaining 0.4. Each document has an inclusion probability proportional to its importance, and is ranked by the odds of
a uniform draw divided by its inclusion odds. The sample is a prefix of that ranking, with its size fixed in advance.

Draws are hashes of the seed, id and text, so they are deterministic across reruns and task retries. A null source is
treated like any other, and a null text has no words. Every row counts as a document; rows with the same id and text
are sampled together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from caremill.llm.ordering import with_prefix_sum
from caremill.llm.runtime import (
    given,
    create_broadcast_table,
    apply_arrow_udf,
    save,
    save_measured,
)
from caremill.llm.words import count_words
from caremill.operators.joins import splittable_join

Source = str | None

# Per-source tables are broadcast up to this size; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 96

# Importances are quantised to this many steps per doubling, which keeps each source's histogram small.
_STEPS_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    return apply_arrow_udf(count_words, "long", text.cast("string"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"all": lit(True), "unnamed": isnull("source")})
    )
    indexed = with_prefix_sum(sources, "place", lit(1), "all", ["unnamed", "source"])
    weight = lit([float(value) for value in pattern])[col("place") % len(pattern)]
    return indexed.select("source", weight.alias("weight"))


def allocate_capped_shares(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target``: a share of ``total`` proportional to ``weight``, redistributing any excess over a row's ``cap``.

    Each iteration runs one aggregation and caps all rows that exceeded their cap in the previous one. Weights are
    summed as decimals, so targets do not depend on row order. Null, negative and non-finite weights count as 0.
    """
    cap = col("cap")
    raw_weight = col("weight").cast("double")
    decimal_weight = (
        when((raw_weight > 0) & (raw_weight < float("inf")), raw_weight)
        .otherwise(0)
        .cast("decimal(38,18)")
    )
    share, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = share > cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, decimal_weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap.cast("double"), share))
        share = (
            decimal_weight.cast("double")
            * float(total - capped_total)
            / float(uncapped_weight)
        )
        prev_n_capped = n_capped


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan with one ``rule`` per source, which gives each document's copy count without shuffling it."""

    measure: Column
    measured: DataFrame
    rules: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[Source, float] | DataFrame,
        *,
        budget: float = 1.0,
        max_copies: int = 3,
        importance: Callable[[Column], Column] = sqrt,
        fixed_in: Literal["words", "documents"] = "words",
        seed: int = 0,
    ) -> SourceMix:
        """Allocate ``budget`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``) across sources.

        Sources missing from ``weights`` are excluded. To weight any number of sources, pass a DataFrame of ``source``
        and ``weight``; if a source appears more than once, its largest weight is used. ``importance`` is a function of
        a document's size and may read other columns; documents without a positive importance get full copies only.

        With ``fixed_in="words"``, the sample meets its target to within half a document. With ``"documents"``, the
        sample size is the sum of the inclusion probabilities, and the target is met in expectation.
        """
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
        ) / 2.0**52

        def build_doc_stats(size: Column) -> Column:
            log_weight = (
                F.round(log2(importance(size)) * _STEPS_PER_DOUBLING)
                / _STEPS_PER_DOUBLING
            )
            weight = when(
                (size > 0) & (F.abs(log_weight) < 1000), F.pow(2.0, log_weight)
            )
            return struct(
                size.alias("size"),
                weight.alias("weight"),
                (uniform / (1 - uniform)).alias("odds"),
            )

        stats_expr = given(word_count(col("text")), build_doc_stats)
        doc_stats = save(docs.select("doc_id", "source", stats_expr.alias("doc")))
        if isinstance(weights, Mapping):
            weight_rows = [
                (source, float(weight)) for source, weight in weights.items()
            ]
            weights = create_broadcast_table(
                docs.sparkSession, weight_rows, "source string, weight double"
            )
        row_bytes = coalesce(octet_length("source"), lit(0)) + _ROW_OVERHEAD_BYTES
        quotas, n_bytes = save_measured(
            _compute_quotas(doc_stats, weights, budget, max_copies), F.sum(row_bytes)
        )

        def broadcast_if_small(per_source: DataFrame) -> DataFrame:
            return (
                broadcast(per_source)
                if (n_bytes or 0) <= MAX_BROADCAST_BYTES
                else per_source
            )

        rates = broadcast_if_small(
            save(_compute_inclusion_rates(doc_stats, broadcast_if_small(quotas)))
        )
        rules = splittable_join(
            quotas,
            _compute_cutoffs(doc_stats, rates, fixed_in),
            "source",
            "left",
            nulls_match=True,
        )
        rule = struct("source_size", "target", "certain", "rate", "cutoff").alias(
            "rule"
        )
        return cls(
            stats_expr,
            doc_stats,
            broadcast_if_small(save(rules.select("source", rule))),
        )

    def report(self) -> DataFrame:
        """Return each document's ``size`` in words, source size and ``target``, words ``taken``, and ``copies``."""
        joined = splittable_join(
            self.measured, self.rules, "source", "inner", nulls_match=True
        )
        copies = _num_copies(col("doc"), col("rule")).alias("copies")
        words_taken = (copies * col("doc.size")).alias("taken")
        return joined.select(
            "doc_id",
            "doc.size",
            "rule.source_size",
            "rule.target",
            words_taken,
            "source",
            copies,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row, unchanged, by its copy count. ``docs`` must be the data the plan was built from."""
        packed = docs.select(
            "source", struct("*").alias("row"), self.measure.alias("doc")
        )
        joined = splittable_join(
            packed, self.rules, "source", "inner", nulls_match=True
        )
        return joined.select(
            inline(array_repeat("row", _num_copies(col("doc"), col("rule"))))
        )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return each source's target, split into full copies (``certain``) and words left to sample (``remain``)."""
    size = col("source_size")
    target = col("target")
    sizes = doc_stats.groupBy("source").agg(F.sum("doc.size").alias("source_size"))
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources, total_words = save_measured(
        splittable_join(sizes, weights, "source", "inner", nulls_match=True),
        F.sum(size),
    )
    allocated = allocate_capped_shares(
        sources.withColumn("cap", size * max_copies), budget * (total_words or 0)
    )
    full_copies = floor(target / greatest(size, lit(1))).cast("int")
    return allocated.select(
        "source",
        size,
        target,
        full_copies.alias("certain"),
        (target - full_copies * size).alias("remain"),
    )


def _compute_inclusion_rates(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the ``rate`` per source at which probabilities ``min(1, rate * weight)`` fill the quota in expectation.

    Treating all documents above a given weight as always included gives a lower bound on the rate, and the largest
    such bound is exact.
    """
    histogram = (
        doc_stats.filter("doc.weight > 0")
        .groupBy("source", "doc.weight")
        .agg(F.sum("doc.size").alias("words"))
    )
    weight_window = Window.partitionBy("source").orderBy("weight")
    higher_weight_words = coalesce(
        F.sum("words").over(weight_window.rowsBetween(1, Window.unboundedFollowing)),
        lit(0),
    )
    lower_bound = (col("remain") - higher_weight_words) / F.sum(
        col("weight") * col("words")
    ).over(weight_window)
    joined = splittable_join(
        histogram, quotas.filter("remain > 0"), "source", "inner", nulls_match=True
    )
    return (
        joined.withColumn("bound", lower_bound)
        .groupBy("source", "remain")
        .agg(F.max("bound").alias("rate"))
    )


def _compute_cutoffs(
    doc_stats: DataFrame, rates: DataFrame, fixed_in: str
) -> DataFrame:
    """Return the rank of the last sampled document for each source."""
    doc, rate = col("doc"), col("rate")
    eligible = splittable_join(
        doc_stats.filter("doc.weight > 0"), rates, "source", "inner", nulls_match=True
    )
    if fixed_in == "words":
        amount = col("size")
        targets = rates.select("source", "rate", col("remain").alias("wanted"))
    else:
        amount = lit(1)
        targets = eligible.groupBy("source", "rate").agg(
            F.sum(_inclusion_probability(doc, rate)).alias("wanted")
        )
    ranked = eligible.select(
        "source", "doc_id", "doc.size", _sampling_rank(doc, rate).alias("rank")
    )
    ranked = with_prefix_sum(ranked, "before", amount, "source", ["rank", "doc_id"])
    ranked = splittable_join(ranked, targets, "source", "inner", nulls_match=True)
    sampled = ranked.filter(col("before") + amount / 2 <= col("wanted"))
    return sampled.groupBy("source", "rate").agg(F.max("rank").alias("cutoff"))


def _inclusion_probability(doc: Column, rate: Column) -> Column:
    return when(rate * doc["weight"] > 1, 1.0).otherwise(rate * doc["weight"])


def _sampling_rank(doc: Column, rate: Column) -> Column:
    return try_divide(
        doc["odds"] * (1 - _inclusion_probability(doc, rate)),
        _inclusion_probability(doc, rate),
    )


def _num_copies(doc: Column, rule: Column) -> Column:
    return rule["certain"] + when(
        _sampling_rank(doc, rule["rate"]) <= rule["cutoff"], 1
    ).otherwise(0)
