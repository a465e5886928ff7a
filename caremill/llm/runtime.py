"""Helpers for running Python on executors and checkpointing intermediate results so they survive executor loss."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, count, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import caremill
from caremill.llm.arrays import slice_by_slice
from caremill.llm.worker_memory import call_and_release, map_and_release
from caremill.storage.folders import get_checkpoint_folder

# A Python worker holds a full batch and its result in memory, plus tens of times the size of the slice being processed.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_RECIPIENTS: WeakSet = WeakSet()
_PACKAGE_LOCK = Lock()


def save(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back. They are removed when the application ends."""
    folder = get_checkpoint_folder(rows.sparkSession).session_child() / "rows"
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def save_measured(
    rows: DataFrame, measure: Column | None = None
) -> tuple[DataFrame, object]:
    """Checkpoint with :func:`save` and also return an aggregate observed during the write (default: the row count)."""
    observation = Observation()
    saved = save(
        rows.observe(
            observation, (count("*") if measure is None else measure).alias("measure")
        )
    )
    return saved, observation.get["measure"]


def create_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from driver-side rows. Reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return broadcast(spark.createDataFrame(table, spark_schema))


def given(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating an expensive ``value`` only once and without a temporary column."""
    return transform(array(value), function)[0]


def apply_arrow_udf(
    function: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF. All other columns stay in the JVM."""
    _prepare_session(SparkSession.active())
    return arrow_udf(
        lambda *arrays: call_and_release(slice_by_slice, function, *arrays), return_type
    )(*columns)


def map_arrow_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over batches of bounded size."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(lambda batches: map_and_release(function, batches), schema)


def map_arrow_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` per group. Each group is loaded fully into memory, so ``key`` must bound the group size."""
    _prepare_session(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(
        lambda group: call_and_release(function, group), schema
    )


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless it is already configured, and ship this package to the executors."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    with _PACKAGE_LOCK:
        if spark.sparkContext not in _PACKAGE_RECIPIENTS:
            archive = (
                get_checkpoint_folder(spark).session_child()
                / f"caremill-{uuid.uuid4().hex}.zip"
            )
            archive.write_bytes(_zip_package())
            spark.sparkContext.addPyFile(archive.qualified_uri)
            _PACKAGE_RECIPIENTS.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(caremill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
