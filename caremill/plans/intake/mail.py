"""Detect the expected monthly file-delivery emails in the daily mailbox listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    struct,
    year,
)

from caremill.dates import ALL_DATES, Dates
from caremill.functions import times
from caremill.operators.caching import cached
from caremill.operators.incremental import earliest_wins
from caremill.operators.joins import anti_join
from caremill.operators.picks import first_per_key
from caremill.sources import landed, sheets
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

DETECTIONS = Table(
    "expected_deliveries",
    "period date, subject_id string, message_id string, thread_id string, detected_on date",
    gated=False,
)
CHECKED_MESSAGES = Table("checked_messages", "message_id string", gated=False)


def deduplicate_messages(listings: DataFrame) -> DataFrame:
    """Keep each message's record from its earliest listing, with that listing's date in ``detected_on``."""
    messages = sheets.explode_listings(
        listings, ["id", "thread_id", "subject"]
    ).withColumnRenamed("id", "message_id")
    dated_messages = messages.filter(col("message_id").isNotNull()).withColumn(
        "detected_on", landed.parse_folder_date()
    )
    return first_per_key(
        dated_messages,
        "message_id",
        ["file_path", "position"],
        ["thread_id", "subject", "detected_on"],
    )


def match_expected_subjects(messages: DataFrame, codebook: Codebook) -> DataFrame:
    """Return one row per message and matching active subject.

    The subject line must contain the expected text followed by the month of detection, e.g. ``'Egresos junio 2024'``.
    """
    active_subjects = codebook.entries("mail_subject").filter(col("amount") == 1)
    expected_subjects = active_subjects.agg(
        collect_set(struct("code", "caption"))
    ).scalar()
    month_suffix = concat_ws(
        " ", lit(""), times.month_name("detected_on"), year("detected_on")
    )

    def matches_subject(entry: Column) -> Column:
        return col("subject").contains(concat(entry["caption"], col("month")))

    candidates = messages.withColumn("month", month_suffix).filter(
        col("subject").contains(col("month"))
    )
    matched_codes = array_distinct(F.filter("expected", matches_subject)["code"])
    return candidates.withColumn("expected", expected_subjects).select(
        times.period_of("detected_on").alias("period"),
        explode(matched_codes).alias("subject_id"),
        *messages.columns,
    )


def detect_deliveries(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Scan each day's unchecked messages for subjects not yet detected that month. Return the new detection count."""
    runs = warehouse.due(DETECTIONS, run_dates)
    warehouse.recover(CHECKED_MESSAGES)
    parsed_df = sheets.read_listings(
        landed.filter_by_day_folders(inputs.landed_files, "mail", runs.days)
    )
    with warehouse.screened(DETECTIONS.name, parsed_df) as listings:
        messages = runs.take(deduplicate_messages(listings), "detected_on")
        with cached(
            anti_join(messages, warehouse.read(CHECKED_MESSAGES), "message_id")
        ) as unchecked_messages:
            subject_key = ["period", "subject_id"]
            new_matches = anti_join(
                match_expected_subjects(unchecked_messages, inputs.codebook),
                warehouse.read(DETECTIONS),
                subject_key,
            )
            # Write detections first: after a crash between the writes, a retry rechecks the messages but skips detected subjects.
            detection_count = warehouse.append(
                DETECTIONS, earliest_wins(new_matches, subject_key)
            )
            warehouse.append(CHECKED_MESSAGES, unchecked_messages)
    return detection_count
