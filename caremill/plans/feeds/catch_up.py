"""An extract that needs no dates: it takes whatever arrived after the newest row it already holds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

ENCOUNTER_ARRIVALS = Table(
    "encounter_arrivals",
    """encounter_id bigint, run_no int, mark timestamp_ntz, ts timestamp_ntz, member_id string, service_code string,
    loaded_at timestamp_ntz""",
    gated=False,
)


def _read_watermark(warehouse: Warehouse) -> tuple[str | None, int]:
    """The newest arrival time and run number. Each load is newer than all before it, so only the last is read."""
    loads = warehouse.primary.loads(ENCOUNTER_ARRIVALS)
    if not loads:
        return None, 0
    last_load = warehouse.primary.read_load(ENCOUNTER_ARRIVALS, max(loads))
    # The time travels as text, because a Python datetime would be given the machine's time zone on its way back.
    return tuple(
        last_load.agg(F.max("loaded_at").cast("string"), F.max("run_no")).first()
    )


def load_new_arrivals(
    inputs: Inputs, warehouse: Warehouse, run_date: date, run_no: int | None = None
) -> int:
    """Append the encounters that arrived after the table's high-water mark, so missed days catch up by themselves.

    Each row records the mark its run started from, and that run's number: by default the highest stored plus one.
    """
    warehouse.recover(ENCOUNTER_ARRIVALS)
    newest, last_run_no = _read_watermark(warehouse)
    mark = lit(newest).cast("timestamp_ntz")
    arrived = inputs.encounters.filter(
        col("loaded_at") > mark if newest else col("loaded_at").isNotNull()
    )
    if run_no is None:
        run_no = last_run_no + 1
    stamps = {"run_no": lit(run_no), "mark": mark, "run_date": lit(run_date)}
    return warehouse.append(ENCOUNTER_ARRIVALS, arrived.withColumns(stamps))
