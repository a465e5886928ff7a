"""Relational database tables, read and written through Spark's JDBC data source."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import date
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, IntegralType

from caremill.storage.folders import HadoopPath, get_checkpoint_folder
from caremill.storage.table import (
    OVERWRITE_LOAD_NO,
    Table,
    create_empty_df,
    write_and_count,
)

INSERT_BATCH_ROWS = 20_000
MAX_STAGING_ATTEMPTS = 3
DEFAULT_CONNECTIONS = 8

_CONF_PREFIX = "spark.caremill.jdbc."


class JdbcStore:
    """A :class:`~caremill.storage.table.TableStore` backed by a JDBC database.

    Spark commits each task's inserts independently, so a failed job leaves a partial write, and a task retried after
    executor loss may insert duplicates. Rows are therefore written to a staging table first. Once its row count
    matches the number of rows written, a single transaction moves them into the target table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        name: str = "relational",
        connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.name = name
        self.connections = connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    @classmethod
    def configured(cls, spark: SparkSession) -> JdbcStore | None:
        """Create a store from ``spark.caremill.jdbc.url``, or return ``None`` if it is not set.

        Under the same prefix, ``connections`` limits concurrent read or write tasks. All other keys are JDBC options.
        """
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(_CONF_PREFIX): value
            for key, value in settings
            if key.startswith(_CONF_PREFIX)
        }
        connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
        return (
            cls(spark, options.pop("url"), options, connections=connections)
            if "url" in options
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> JdbcStore:
        """Create an embedded Derby database in the Spark JVM for local testing. No server is started.

        Executors in other processes cannot access it, so a cluster requires an external database.
        """
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "an embedded database is visible to one process only; pass the URL of a real one"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        location = urlsplit(get_checkpoint_folder(spark).session_child().qualified_uri)
        subprotocol = "directory" if location.scheme == "file" else "memory"
        return cls(
            spark, f"jdbc:derby:{subprotocol}:{location.path}/database;create=true"
        )

    def scan(self, source: str, split_by: str | None = None) -> DataFrame:
        """Read a table, view or ``(subquery) alias`` in parallel, range-partitioned on the column ``split_by``.

        The column must be numeric or a date. It defaults to the first integer or date column whose range is wide
        enough to use all connections, or else the widest. Filters and projections are pushed down to the database.
        """
        reader = self._reader().option("dbtable", source)
        unpartitioned_df = reader.load()
        candidates = [
            f.name
            for f in unpartitioned_df.schema
            if isinstance(f.dataType, (IntegralType, DateType))
        ]
        ranges = self._ranges(source, [split_by] if split_by else candidates)
        if not ranges:
            return unpartitioned_df
        split_by = split_by or max(
            ranges, key=lambda name: min(_range_width(*ranges[name]), self.connections)
        )
        bounds = dict(zip(("lowerBound", "upperBound"), map(str, ranges[split_by])))
        return reader.options(
            partitionColumn=split_by, numPartitions=self.connections, **bounds
        ).load()

    def create(self, table: Table) -> None:
        if not self._exists(table.name):
            self._insert(create_empty_df(self.spark, table.stored_schema), table.name)

    def read(self, table: Table, split_by: str | None = None) -> DataFrame:
        if not self._exists(table.name):
            return create_empty_df(self.spark, table.stored_schema)
        return table.conform(self.scan(table.name, split_by))

    def row_count(self, table: Table) -> DataFrame:
        return self.spark.range(1).select(
            lit(self._count(table.name)).cast("bigint").alias("row_count")
        )

    def has_load(self, table: Table, load_no: int) -> bool:
        return (
            self._count(
                table.name, f"{self._dialect.quoteIdentifier('load_no')} = {load_no}"
            )
            > 0
        )

    def loads(self, table: Table) -> set[int]:
        if not self._exists(table.name):
            return set()
        loads_df = self._query(
            f"SELECT DISTINCT {self._dialect.quoteIdentifier('load_no')} FROM {table.name}"
        )
        return {load_no for (load_no,) in loads_df.collect()} - {OVERWRITE_LOAD_NO}

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load_no: int,
        source_folder: HadoopPath | None = None,
    ) -> int:
        return self._publish(
            table, rows.withColumn("load_no", lit(load_no)), replace=False
        )

    def overwrite(self, table: Table, rows: DataFrame) -> int:
        return self._publish(table, rows, replace=True)

    def clear(self, table: Table, load_no: int, partition: date) -> None:
        if self._exists(table.name):
            load, part = (
                self._dialect.quoteIdentifier(name)
                for name in ("load_no", table.partition_by)
            )
            self._transaction(
                f"DELETE FROM {table.name} WHERE {load} = {load_no} AND {part} = {{d '{partition}'}}"
            )

    def _ranges(
        self, source: str, columns: Sequence[str]
    ) -> dict[str, tuple[Any, Any]]:
        """Return each column's min and max using a single database query. All-null columns are omitted."""
        if not columns:
            return {}
        quoted = enumerate(map(self._dialect.quoteIdentifier, columns))
        aggregates = ", ".join(
            f"MIN({column}) AS lo{n}, MAX({column}) AS hi{n}" for n, column in quoted
        )
        bounds = self._query(f"SELECT {aggregates} FROM {source}").first()
        return {
            name: (low, high)
            for name, low, high in zip(columns, bounds[::2], bounds[1::2])
            if low is not None
        }

    def _count(self, name: str, condition: str = "1 = 1") -> int:
        if not self._exists(name):
            return 0
        return self._query(
            f"SELECT COUNT(*) AS n FROM {name} WHERE {condition}"
        ).first()[0]

    def _publish(self, table: Table, rows: DataFrame, *, replace: bool) -> int:
        for _ in range(MAX_STAGING_ATTEMPTS):
            with self._staging_table() as staging:
                repartitioned_df = table.conform(rows).repartition(self.connections)
                written = write_and_count(
                    repartitioned_df, lambda df: self._insert(df, staging)
                )
                if self._count(staging) != written:
                    continue
                if written:
                    self.create(table)
                    delete_statements = (
                        [self._clearing(table, staging)] if replace else []
                    )
                    self._transaction(
                        *delete_statements,
                        f"INSERT INTO {table.name} SELECT * FROM {staging}",
                    )
                return written
        raise RuntimeError(
            f"repeated tasks doubled rows of {table.name} in each of {MAX_STAGING_ATTEMPTS} attempts"
        )

    def _clearing(self, table: Table, staging: str) -> str:
        """Build the DELETE statement for the rows that the staged data will overwrite."""
        if not table.partition_by:
            return f"DELETE FROM {table.name}"
        load, part = (
            self._dialect.quoteIdentifier(name)
            for name in ("load_no", table.partition_by)
        )
        tgt_load = f"{table.name}.{load}"
        tgt_part = f"{table.name}.{part}"
        return (
            f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT {load}, {part} FROM {staging}) s"
            f" WHERE s.{load} = {tgt_load} AND (s.{part} = {tgt_part} OR s.{part} IS NULL AND {tgt_part} IS NULL))"
        )

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex[:20]}"
        try:
            yield name
        finally:
            if self._exists(name):
                self._transaction(f"DROP TABLE {name}")

    def _insert(self, rows: DataFrame, name: str) -> None:
        rows.write.option("batchsize", INSERT_BATCH_ROWS).jdbc(
            self.url, name, "append", self.properties
        )

    def _reader(self) -> DataFrameReader:
        options = {
            "fetchsize": INSERT_BATCH_ROWS,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(url=self.url, **options)

    def _query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def _exists(self, name: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    def _transaction(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> closing[Any]:
        """Open a connection through Spark's connection factory, so that the same JARs and options apply."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(self.properties)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", settings
        )
        return closing(self._dialect.createConnectionFactory(options).apply(-1))


def _range_width(lower: int | date, upper: int | date) -> int:
    return (upper - lower).days if isinstance(lower, date) else upper - lower
