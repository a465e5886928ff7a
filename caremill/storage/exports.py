"""Export reports and snapshots for end users as semicolon-delimited UTF-8 CSV with a header, one folder per report."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, concat_ws, xxhash64
from pyspark.sql.types import StructType, TimestampNTZType

from caremill.storage.folders import HadoopPath
from caremill.storage.table import create_empty_df, write_and_count

# Preserve whitespace and distinguish null (empty field) from the empty string (""), so files round-trip exactly.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {"multiLine": True, "nullValue": "\x00", "mode": "FAILFAST"}

REPORTS_PER_TASK = 64
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class ReportExport:
    """A CSV export with the DDL schema ``columns``, partitioned by ``folders``. Each partition is one report."""

    name: str
    columns: str
    folders: tuple[str, ...]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def write(
        self, root: HadoopPath, df: DataFrame, owned_partitions: Iterable[tuple] = ()
    ) -> int:
        """Overwrite the report partitions present in ``df``, leaving the others unchanged.

        ``owned_partitions`` lists tuples of ``folders`` values. Any that exist but have no rows in ``df`` are emptied.
        """
        observation = Observation()
        output_df = self._as_text(df).hint("rebalance", *self.folders)
        output_df = output_df.observe(
            observation, collect_set(concat_ws("/", *self.folders)).alias("reports")
        )
        row_count = write_and_count(output_df, partial(self._save, root))
        written_partitions = set(observation.get["reports"]) if row_count else set()
        for partition in owned_partitions:
            if (
                "/".join(map(str, partition)) not in written_partitions
                and (folder := self._folder(root, partition)).exists()
            ):
                empty_df = self._as_text(create_empty_df(root.spark, self.schema)).drop(
                    *self.folders
                )
                empty_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder.uri)
        return row_count

    def write_and_check(self, root: HadoopPath, df: DataFrame) -> None:
        """Like :meth:`write`, but raise if any report is missing afterwards. ``df`` should be cheap to recompute.

        Collecting the partitions up front also lets a backfill of many small reports write its files in parallel.
        """
        partitions = df.groupBy(*self.folders).count().collect()
        if not partitions:
            return
        num_tasks = 1 + max(
            len(partitions) // REPORTS_PER_TASK,
            sum(row["count"] for row in partitions) // ROWS_PER_TASK,
        )
        self._save(
            root,
            self._as_text(df).repartitionByRange(
                num_tasks, *self.folders, xxhash64(*self.schema.names)
            ),
        )
        for partition in partitions:
            if not (folder := self._folder(root, partition)).exists():
                raise FileNotFoundError(f"the report {folder.uri} was not written")

    def read(self, root: HadoopPath) -> DataFrame:
        schema, folder = self.schema, root / self.name
        if not any(name.startswith(f"{self.folders[0]}=") for name in folder.names()):
            return create_empty_df(root.spark, schema)
        return (
            root.spark.read.schema(schema)
            .options(**_CSV_OPTIONS, **_CSV_READ_OPTIONS)
            .csv(folder.uri)
            .select(*schema.names)
        )

    def _folder(self, root: HadoopPath, partition: tuple) -> HadoopPath:
        return root / "/".join(
            [
                self.name,
                *(
                    f"{column}={value}"
                    for column, value in zip(self.folders, partition)
                ),
            ]
        )

    def _as_text(self, df: DataFrame) -> DataFrame:
        # Cast timestamps to strings, since the CSV writer would truncate them to milliseconds.
        timestamp_cols = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, TimestampNTZType)
        ]
        return df.select(*self.schema.names).withColumns(
            {name: col(name).cast("string") for name in timestamp_cols}
        )

    def _save(self, root: HadoopPath, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **_CSV_OPTIONS
        )
        writer.partitionBy(*self.folders).csv(f"{root.uri}/{self.name}")
