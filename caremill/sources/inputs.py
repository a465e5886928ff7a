"""The source tables that the jobs read."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caremill.operators.columns import conform
from caremill.sources.codebook import Codebook
from caremill.sources.schemas import SCHEMAS
from caremill.storage.folders import HadoopPath

MAX_CODEBOOK_BYTES = 4 << 20


def _source_table_property(name: str, doc: str) -> property:
    return property(lambda self: self.table(name), doc=doc)


class Inputs:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema.

    Any table can be overridden with a DataFrame, such as a catalog table, a JDBC view
    (:meth:`~caremill.storage.jdbc.JdbcStore.scan`) or a directory of landed files
    (:func:`~caremill.sources.landed.read_folder`). Overrides are cast to the declared schema.
    """

    encounters = _source_table_property("encounters", "One delivered service.")
    members = _source_table_property(
        "members", "The monthly roster with risk marks, one row per listing."
    )
    staff = _source_table_property(
        "staff", "One employment record; a provider may have several."
    )
    lab_results = _source_table_property(
        "lab_results", "One reported value, of a single test (no panel) or of a panel."
    )
    lab_lines = _source_table_property(
        "lab_lines", "One row of the lab's daily billing workbook, as text."
    )
    authorizations = _source_table_property(
        "authorizations", "One authorized lab test or specialist referral."
    )
    hospital_events = _source_table_property(
        "hospital_events", "The insurer's reports of stays and emergency visits."
    )
    dental_records = _source_table_property(
        "dental_records", "Dental visits and their procedures."
    )
    feed_records = _source_table_property(
        "feed_records", "JSON rows exported by the small source systems."
    )
    landed_files = _source_table_property(
        "landed_files", "Files as delivered: a relative path and the bytes."
    )
    lab_files = _source_table_property(
        "lab_files", "The lab's billing workbooks and cost list as delivered."
    )

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        unknown_tables = sorted(tables.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"unknown source tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._given = tables

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self.folder, **(self._given | tables))

    def table(self, name: str) -> DataFrame:
        if name in self._given:
            return conform(self._given[name], StructType.fromDDL(SCHEMAS[name]))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"the table {name} was not given, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"

    def require_columns(self, name: str) -> None:
        """Raise if the source is missing a declared column, which an explicit-schema read would fill with nulls."""
        source_df = (
            self._given[name]
            if name in self._given
            else self.spark.read.parquet(self.path(name))
        )
        expected_cols = StructType.fromDDL(SCHEMAS[name]).names
        missing_cols = [
            column for column in expected_cols if column not in source_df.columns
        ]
        if missing_cols:
            raise ValueError(
                f"{name} lacks the required columns {', '.join(missing_cols)}"
            )

    @cached_property
    def codebook(self) -> Codebook:
        """The sites and code lists, marked for broadcast only if their files are known to be small."""
        return Codebook(
            self.table("sites"),
            self.table("code_lists"),
            small=self._are_small("sites", "code_lists"),
        )

    def _are_small(self, *names: str) -> bool:
        if self._given.keys() & set(names):
            return False
        return (
            sum(
                HadoopPath(self.spark, self.path(name)).size_in_bytes()
                for name in names
            )
            <= MAX_CODEBOOK_BYTES
        )
