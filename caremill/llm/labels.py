"""Holdout split and label sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the 20% evaluation holdout. The split is deterministic across runs and engines."""
    return crc32(col(id_col).cast("string")) % 5 == 0


def sample_labels(labels: DataFrame, label_col: str, max_labels: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``max_labels`` documents, sampled by hash, with a broadcast hint.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    sampled = (
        label_ranges.filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return broadcast(sampled.select("doc_id", "label"))
