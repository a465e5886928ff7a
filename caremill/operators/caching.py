"""Cache an intermediate DataFrame for reuse within one job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame

# Without this, AQE neither coalesces small partitions nor splits skewed ones in the last stage of a cached plan.
_ADAPTIVE_CACHE_CONFIG_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CONFIG_LOCK = Lock()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the ``with`` block. Lineage is preserved, so losing an executor only costs a recompute."""
    conf = df.sparkSession.conf
    with _CONFIG_LOCK:
        previous_value = conf.get(_ADAPTIVE_CACHE_CONFIG_KEY)
        conf.set(_ADAPTIVE_CACHE_CONFIG_KEY, "true")
        try:
            df.persist()
        finally:
            conf.set(_ADAPTIVE_CACHE_CONFIG_KEY, previous_value)
    try:
        yield df
    finally:
        df.unpersist()
