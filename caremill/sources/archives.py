"""Read ZIP archives of text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from caremill.sources import delimited, landed, rejects, unzipping


def read_archives(files: DataFrame) -> DataFrame:
    """Read each file entry in the archives as blocks of complete lines, with a ``reject`` column.

    Each archive is fully validated before extraction, so a corrupt archive yields a single rejected row and no data.
    If several entries have the same name, the last one is used.
    """
    archives_df = landed.repartition_by_size(files.select("file_path", "file_bytes"))
    blocks_df = archives_df.mapInArrow(
        unzipping.archive_blocks, from_arrow_schema(unzipping.ARCHIVE_BLOCK_SCHEMA)
    )
    return blocks_df.select("*", rejects.reject_file(col("entry").isNull()))


def explode_entry_lines(blocks: DataFrame, encoding: str) -> DataFrame:
    """Explode blocks into one row per ``line``, without its line terminator.

    ``line_no`` is the 1-based position within the entry. Other columns are preserved.
    """
    exploded_lines = posexplode(
        delimited.split_lines(landed.decoded(encoding, "block"))
    ).alias("_index", "line")
    numbered_df = (
        landed.repartition_by_size(blocks)
        .select("*", exploded_lines)
        .withColumn("line_no", col("first_line_no") + col("_index"))
    )
    return numbered_df.drop("block", "first_line_no", "_index")
