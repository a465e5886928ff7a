"""Monthly model evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql.functions import lit

from caremill.storage import Table, Warehouse

log = logging.getLogger(__name__)


def report(
    warehouse: Warehouse, table: Table, period: date, **metrics: float | None
) -> None:
    """Log the metrics and overwrite the period's data in ``table`` with a single row containing them."""
    log.info("%s for %s: %s", table.name, period, metrics)
    metric_columns = {name: lit(value) for name, value in metrics.items()}
    warehouse.replace_period(
        table,
        warehouse.spark.range(1, numPartitions=1).withColumns(metric_columns),
        period,
    )
