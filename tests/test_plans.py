"""Tests for the physical plan properties that jobs need to scale to large, skewed inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    md5,
    sequence,
    when,
    xxhash64,
)

from caremill import DateRange, Inputs, Warehouse
from caremill.operators import incremental, joins, picks
from caremill.plans.chronic.publish import HYPERTENSION_TOTALS, MonthlyResults
from caremill.plans.encounters import audit
from caremill.plans.encounters import queries as encounters
from caremill.plans.intake import mail
from caremill.plans.lab import followup, invoice
from caremill.plans.lab import queries as lab
from caremill.plans.population import queries as population
from caremill.plans.population import roster_files
from caremill.plans.population.denominators import site_populations
from caremill.runs import Daily, RunSchedule
from caremill.sources import landed, rejects, sheets
from tests.support import data_files, day

RUN_DATE = day("2024-07-05")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast disabled and AQE partition size thresholds lowered to a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


SKEWED_JOINS = {
    "lookup": lambda df: joins.lookup(
        df, picks.get_last_per_key(df, "k", "id", ["run_date"]), "k"
    ),
    "flag_matching": lambda df: joins.flag_matching(df, df, "k", "seen"),
    "new_keys": lambda df: incremental.new_keys(df, df.filter("id > 59000"), ["k"]),
    "earliest_wins": lambda df: incremental.earliest_wins(df, ["k"]),
    "unseen_lately": lambda df: incremental.unseen_lately(
        df, df.limit(0), ["k"], "run_date"
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(cluster_like, name):
    facts_df = cluster_like.range(60_000, numPartitions=8).select(
        "id",
        when(col("id") % 3 == 0, "hot")
        .otherwise((col("id") % 5_000).cast("string"))
        .alias("k"),
        date_add(lit(RUN_DATE), (col("id") > 5_000).cast("int")).alias("run_date"),
        md5(col("id").cast("string")).alias("ballast"),
    )
    joined_df = SKEWED_JOINS[name](facts_df)
    joined_df.toArrow()
    assert "skew=true" in get_executed_plan(joined_df)


TRANSFORMS = {
    "audit": lambda i: audit.audited(
        i.encounters, site_populations(i.members, i.codebook), i.staff, i.codebook
    ),
    "encounter quality": lambda i: encounters.encounter_quality(i.spark, i.folder),
    "population query": lambda i: population.population_query(i.spark, i.folder),
    "projected population": lambda i: population.projected_population(
        i.spark, i.folder
    ),
    "lab attribution": lambda i: lab.lab_line_attribution(i.spark, i.folder),
    "lab follow-up": lambda i: followup.reports(
        i.lab_results, i.lab_lines, i.members, i.staff
    ),
    "diabetes registry": lambda i: MonthlyResults(i, RUN_DATE).diabetes_registry,
    "mail matching": lambda i: mail.match_expected_subjects(
        mail.deduplicate_messages(sheets.read_listings(i.landed_files)), i.codebook
    ),
}


@pytest.mark.parametrize("name", TRANSFORMS)
def test_transforms_use_equi_joins_and_no_python_udfs(
    cluster_like, small_data_dir, name
):
    plan = get_executed_plan(TRANSFORMS[name](Inputs(cluster_like, small_data_dir)))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|MapIn", plan)


def test_registry_shuffles_each_input_once_after_partial_aggregation(
    cluster_like, small_data_dir
):
    plan = get_executed_plan(
        MonthlyResults(Inputs(cluster_like, small_data_dir), RUN_DATE).diabetes_registry
    )
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#.*\n(.*)", plan)
    assert [key for key, _ in shuffles] == ["member_id"] * 5
    assert all("partial_" in child_operator for _, child_operator in shuffles)


def test_totals_prune_registry_contact_columns(spark, small_data_dir, capsys):
    MonthlyResults(Inputs(spark, small_data_dir), RUN_DATE).rows(
        HYPERTENSION_TOTALS
    ).explain("formatted")
    assert not re.search("first_name|phone|mobile", capsys.readouterr().out)


def test_band_counts_use_single_scan_with_folder_filter_pushdown(
    spark, small_data_dir, capsys
):
    inputs = Inputs(spark, small_data_dir)
    valid_df = rejects.get_valid_records(
        roster_files.read_rosters(inputs.landed_files, DateRange.of(day("2024-06-15")))
    )
    report_df = roster_files.count_bands_by_site(valid_df, inputs.codebook)
    assert (
        len(re.findall(r"FileScan parquet \[file_path", get_executed_plan(report_df)))
        == 1
    )
    report_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(file_path,roster/2024-06), LessThan(file_path,roster/2024-07)"
        in capsys.readouterr().out
    )


def test_daily_run_pushes_down_date_filter_and_prunes_columns(
    spark, small_data_dir, capsys
):
    lines_df = RunSchedule.of(Daily(lag=1), RUN_DATE).take(
        Inputs(spark, small_data_dir).lab_lines, "file_date"
    )
    lines_df.select("line_id").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(file_date,2024-07-04), LessThan(file_date,2024-07-05)"
        in plan
    )
    assert "ReadSchema: struct<line_id:bigint,file_date:date>" in plan


def test_codebook_is_broadcast_only_within_size_limit(
    cluster_like, small_data_dir, monkeypatch
):
    def get_site_filter_plan() -> str:
        inputs = Inputs(cluster_like, small_data_dir)
        return get_executed_plan(inputs.codebook.at_sites(inputs.encounters))

    assert "Broadcast" in get_site_filter_plan()
    monkeypatch.setattr("caremill.sources.inputs.MAX_CODEBOOK_BYTES", 100)
    assert "Broadcast" not in get_site_filter_plan()


def test_lab_invoice_shuffles_payload_once_and_splits_skewed_member_and_provider_keys(
    cluster_like, data_dir
):
    inputs = Inputs(cluster_like, data_dir)
    replicated_df = inputs.lab_lines.repartition(8).withColumn(
        "copy", explode(sequence(lit(0), lit(11)))
    )
    skewed_columns = {
        name: when(col("copy") % 3 == 0, "hot").otherwise(col(name))
        for name in ("member_id", "provider_id")
    }
    lines_df, _ = Warehouse.scratch(cluster_like).save(
        replicated_df.withColumns(
            {"line_id": xxhash64("line_id", "copy"), **skewed_columns}
        )
    )
    manual_sheets_df = rejects.get_valid_records(
        sheets.read_sheets(
            landed.filter_by_folders(inputs.landed_files, "allergens", "roles")
        )
    )
    facts_df = invoice.invoiced(
        lines_df, ["line_id"], inputs, manual_sheets_df, inputs.codebook, DateRange()
    )
    facts_df.toArrow()

    formatted_plan = facts_df._sc._jvm.PythonSQLUtils.explainString(
        facts_df._jdf.queryExecution(), "formatted"
    )
    final_plan = formatted_plan.split("== Initial Plan ==")[0]
    columns_by_exchange = dict(
        re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    )
    assert (
        sum(
            "test_name#" in columns_by_exchange[exchange_id]
            for exchange_id in re.findall(r" Exchange \((\d+)\)", final_plan)
        )
        == 1
    )
    skew_join_keys = re.findall(
        r"Join\(skew=true\) \[coalesce\((\w+)#", get_executed_plan(facts_df)
    )
    assert {"member_id", "provider_id"} <= set(skew_join_keys)


def test_audit_writes_one_file_per_month_partition(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    audit.load_encounter_audit(
        Inputs(session, data_dir), Warehouse(session, str(tmp_path))
    )
    files = data_files(tmp_path / "tables" / "encounter_audit")
    assert len(files) == len({file.parent for file in files})


def test_backfill_pushes_down_filter_that_skips_completed_days(
    spark, small_data_dir, capsys
):
    schedule = RunSchedule.of(Daily(), DateRange(last=RUN_DATE)).without(
        day(f"2024-06-{day_of_month:02}") for day_of_month in range(1, 31)
    )
    schedule.take(Inputs(spark, small_data_dir).lab_lines, "file_date").explain(
        "formatted"
    )
    assert (
        "Or(LessThan(file_date,2024-06-02),GreaterThanOrEqual(file_date,2024-06-30))"
        in capsys.readouterr().out
    )
