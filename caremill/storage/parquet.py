"""Tables stored as plain partitioned Parquet, readable by any engine: ``<table>/load_no=N/[period=P/]``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from caremill.session import enable_concurrent_writers
from caremill.storage.copying import copy_files
from caremill.storage.folders import HadoopPath
from caremill.storage.table import (
    OVERWRITE_LOAD_NO,
    Table,
    create_empty_df,
    write_and_count,
)

# Below this size, re-encoding a load is faster than starting Python workers to copy its files.
MIN_COPIED_BYTES = 8 << 20


class ParquetStore:
    """A file-based :class:`~caremill.storage.table.TableStore`. Assumes a single writer per table at a time."""

    def __init__(self, name: str, root: HadoopPath) -> None:
        self.name = name
        self.root = root

    def create(self, table: Table) -> None:
        (self.root / table.name).create()

    def has_rows(self, table: Table) -> bool:
        return bool(self._load_folders(table))

    def read(self, table: Table) -> DataFrame:
        if not self.has_rows(table):
            return create_empty_df(self.root.spark, table.stored_schema)
        return self.root.spark.read.schema(table.stored_schema).parquet(
            f"{self.root.uri}/{table.name}"
        )

    def read_load(self, table: Table, *load_nos: int) -> DataFrame:
        """Read the given loads without listing files in the rest of the table."""
        base_path = f"{self.root.uri}/{table.name}"
        reader = self.root.spark.read.schema(table.stored_schema).option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/load_no={load_no}" for load_no in load_nos)
        )

    def row_count(self, table: Table) -> DataFrame:
        return self.read(table).agg(count("*").alias("row_count"))

    def load_folder(self, table: Table, load_no: int) -> HadoopPath:
        return self.root / f"{table.name}/load_no={load_no}"

    def has_load(self, table: Table, load_no: int) -> bool:
        return self.load_folder(table, load_no).exists()

    def loads(self, table: Table) -> set[int]:
        return {
            int(name.removeprefix("load_no=")) for name in self._load_folders(table)
        } - {OVERWRITE_LOAD_NO}

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load_no: int,
        source_folder: HadoopPath | None = None,
    ) -> int:
        """Write the load to a staging folder, then publish it with a single rename."""
        with (self.root / "_incoming").temporary_child() as temp_folder:
            staging = temp_folder / "load"
            if (
                source_folder
                and source_folder.mounted_path
                and staging.mounted_path
                and source_folder.size_in_bytes() >= MIN_COPIED_BYTES
            ):
                written = _copy_load(table, source_folder, staging)
            else:
                written = _write_load(
                    table, rows.withColumn("load_no", lit(load_no)), staging
                )
            if written:
                self.create(table)
                staging.rename_to(self.load_folder(table, load_no))
        return written

    def overwrite(self, table: Table, rows: DataFrame) -> int:
        """Dynamically overwrite only the partitions in ``rows``, swapping them once all new files are complete."""
        partition_cols = (
            ["load_no", table.partition_by] if table.partition_by else ["load_no"]
        )

        def write(df: DataFrame) -> None:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*partition_cols).parquet(f"{self.root.uri}/{table.name}")

        return write_and_count(table.conform(rows), write)

    def clear(self, table: Table, load_no: int, partition: date) -> None:
        folder = (
            self.root
            / f"{table.name}/load_no={load_no}/{table.partition_by}={partition}"
        )
        if folder.exists():
            empty_df = create_empty_df(self.root.spark, table.stored_schema).drop(
                "load_no", table.partition_by
            )
            empty_df.write.mode("overwrite").parquet(folder.uri)

    def _load_folders(self, table: Table) -> list[str]:
        return [
            name
            for name in (self.root / table.name).names()
            if name.startswith("load_no=")
        ]


def _write_load(table: Table, rows: DataFrame, folder: HadoopPath) -> int:
    if table.clustered:
        enable_concurrent_writers(rows.sparkSession)
    partition_cols = [table.partition_by] if table.partition_by else []
    load_df = table.conform(rows).drop("load_no")
    return write_and_count(
        load_df, lambda df: df.write.partitionBy(*partition_cols).parquet(folder.uri)
    )


def _copy_load(table: Table, source_folder: HadoopPath, folder: HadoopPath) -> int:
    """Copy a load and return its row count. Counting opens every file, so a truncated copy is never published."""
    copy_files(folder.spark, source_folder.mounted_path, folder.mounted_path)
    return folder.spark.read.schema(table.stored_schema).parquet(folder.uri).count()


def materialize(rows: DataFrame, folder: HadoopPath) -> tuple[DataFrame, int]:
    """Write ``rows`` to a new, empty folder and return a DataFrame that reads them back, along with the row count."""
    written = write_and_count(rows, lambda df: df.write.parquet(f"{folder.uri}/rows"))
    return read_materialized(folder, rows.schema), written


def read_materialized(folder: HadoopPath, schema: StructType) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(f"{folder.uri}/rows")
