"""Distributed file copy between folders that are mounted on every executor."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


def copy_files(spark: SparkSession, source: str, target: str) -> None:
    """Recursively copy all files, including checksum files, from ``source`` to the new folder ``target``.

    Files are hash-partitioned across Spark tasks by name. Each is written to a temporary file and renamed atomically,
    so tasks can safely be killed or run twice.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                target_path = Path(target, name)
                target_path.parent.mkdir(parents=True, exist_ok=True)
                temp_path = target_path.with_name(f".{uuid.uuid4().hex}")
                shutil.copyfile(Path(source, name), temp_path)
                temp_path.replace(target_path)
            yield batch

    relative_paths = [
        str(file.relative_to(source))
        for file in Path(source).rglob("*")
        if file.is_file()
    ]
    paths_df = spark.createDataFrame(
        pa.table({"name": pa.array(relative_paths, pa.string())})
    )
    partitioned_df = paths_df.repartition(spark.sparkContext.defaultParallelism, "name")
    partitioned_df.mapInArrow(copy_partition, paths_df.schema).write.format(
        "noop"
    ).mode("append").save()
