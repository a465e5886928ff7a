"""Tests for jobs that read landed files or tables written by upstream jobs."""

from __future__ import annotations

import re

from pyspark.sql.functions import col, xxhash64

from caremill import DateRange, Inputs, Warehouse
from caremill.crosscheck import load_statement
from caremill.plans.encounters import queries as encounters
from caremill.plans.encounters import roster_audit
from caremill.plans.encounters.roster_audit import ROSTER_AUDIT, RosterArrival
from caremill.plans.lab import (
    billing_files,
    call_lists,
    followup,
    invoice,
    price_review,
)
from caremill.plans.lab import queries as lab
from caremill.plans.lab.billing_files import BILLING_HEADERS, LAB_BILLING
from caremill.plans.population import queries as population
from caremill.plans.population import roster_files
from caremill.sources import rejects, workbooks
from tests.support import (
    archive,
    at,
    to_multiset,
    day,
    connect_duckdb,
    make_inputs,
    landed,
    roster,
    rows_of,
    stopping,
    collect_sorted_values,
    make_workbook,
)

MAY = day("2024-05-15")
JUNE = day("2024-06-15")
JULY = day("2024-07-15")
HEADERS = ["Notas", *reversed(BILLING_HEADERS.values()), "Orden"]


def make_billing_row(**cells: object) -> list:
    return [
        "note",
        *(cells.get(name) for name in reversed(BILLING_HEADERS)),
        "second Orden",
    ]


def test_billing_workbooks_are_validated_and_costed_from_landed_cost_list(warehouse):
    line = make_billing_row(order_no=77, authorization_no=" A1", test_code="t")
    costs_csv = '\ufeffSECCION;CODIGO;TARIFA COSTO\r\n"B; ""x""";t;30\r\nC;t;NULL\r\n\r\nshort;u\r\nD;;5\r\n;v;7;extra'
    files = {
        "billing/2024-06-03/a.xlsx": make_workbook(
            First=[HEADERS, line], Hoja=[HEADERS, line, make_billing_row(), [], line]
        ),
        "billing/2024-06-03/b.xlsx": make_workbook(
            Hoja=[
                HEADERS,
                make_billing_row(test_code="u"),
                make_billing_row(test_code="v"),
            ]
        ),
        "billing/2024-06-03/no_header.xlsx": make_workbook(
            Hoja=[[name.replace("ORDEN", "Orden") for name in HEADERS], line]
        ),
        "billing/2024-06-03/no_tab.xlsx": make_workbook(hoja=[HEADERS, line]),
        "billing/2024-06-03/cut.xlsx": b"PK",
        "billing/2024-06-04/other_day.xlsx": b"never opened",
        "costs/list.csv": costs_csv.encode(),
        "costs/failed.csv": b'{"error": 500}',
        "costs/missing.csv": None,
    }
    inputs = make_inputs(
        lab_files=landed(files),
        code_lists=[{"list_name": "test_cost", "code": "t", "amount": 999}],
    )
    with stopping(warehouse.ledger, "record"):
        billing_files.load_billing(inputs, warehouse, day("2024-06-04"))
    assert billing_files.load_billing(inputs, warehouse, day("2024-06-04")) == 0

    expected = [
        (2, "77", " A1", 30, 'B; "x"'),
        (5, "77", " A1", 30, 'B; "x"'),
        (2, None, None, 0, "short"),
    ]
    for store in (warehouse.primary, warehouse.relational):
        actual = rows_of(
            store.read(LAB_BILLING),
            "row_no",
            "order_no",
            "authorization_no",
            "cost",
            "section",
        )
        assert actual == to_multiset([*expected, (3, None, None, 7, "N.A")])
    assert {
        row.source.rpartition("/")[2]: row.reason
        for row in warehouse.rejects("lab_billing").collect()
    } == {
        "no_header.xlsx": "missing billing header",
        "no_tab.xlsx": "tab Hoja missing or empty",
        **dict.fromkeys(["cut.xlsx", "failed.csv", "missing.csv"], "unreadable file"),
    }


def test_billing_from_files_matches_invoice_for_same_lines_and_costs(
    spark, small_data_dir, warehouse
):
    inputs = Inputs(spark, small_data_dir)
    line_id = xxhash64("file_path", "row_no")
    workbooks_df = rejects.get_valid_records(
        workbooks.read_workbooks(inputs.lab_files.filter("file_path LIKE 'billing/%'"))
    )
    other_lists_df = inputs.codebook.code_lists.filter("list_name != 'test_cost'")
    costs_df = rejects.get_valid_records(
        billing_files.read_cost_lists(inputs.lab_files)
    ).select(*other_lists_df.columns)
    invoice_inputs = inputs.with_tables(
        lab_lines=warehouse.save(
            billing_files.extract_billing_lines(workbooks_df).withColumn(
                "line_id", line_id
            )
        )[0],
        code_lists=warehouse.save(other_lists_df.union(costs_df))[0],
    )
    assert invoice.load_lab_invoice(invoice_inputs, warehouse) > 300
    billing_df = lab.lab_billing_load(spark, small_data_dir).withColumn(
        "line_id", line_id
    )
    assert rows_of(invoice.LAB_INVOICE.declared(billing_df)) == rows_of(
        warehouse.read(invoice.LAB_INVOICE)
    )
    assert billing_df.filter("cost > 0").count() > billing_df.count() / 2


def test_call_lists_include_member_and_provider_details_and_log_unexported_days(
    warehouse, caplog
):
    line = {
        "authorization_no": "A",
        "member_id": "m",
        "provider_id": "p",
        "file_date": day("2024-06-03"),
    }
    result = {
        "authorization_no": "A",
        "pathology": "true",
        "result": "9",
        "ref_min": "1",
    }
    inputs = make_inputs(
        lab_lines=[
            line | {"provider_name": "too old", "entered_at": "2/5/2024 23:59:59"},
            line | {"provider_name": "first", "entered_at": "3/5/2024 00:00:00"},
            line | {"provider_name": "second", "entered_at": "2/6/2024 08:00:00"},
            line | {"provider_id": "outsider", "entered_at": "2/6/2024 08:00:00"},
        ],
        lab_results=[
            result | {"validated_at": at(f"2024-06-0{n} 12:00")} for n in (2, 3, 3, 4)
        ],
        members=[
            {"period": MAY, "member_id": "m", "first_name": name, "email": "a@x"}
            for name in ("Old", "Ana")
        ],
        staff=[
            {"provider_id": "p", "site": "NORTH", "state": state, "email": f"{state}@x"}
            for state in "12"
        ],
    )
    call_lists_df = call_lists.export_call_lists(
        inputs, warehouse, pathologies=["true"]
    )
    assert rows_of(
        call_lists_df,
        "report_date",
        "first_name",
        "email",
        "provider_name",
        "provider_email",
        "role",
        "exported",
    ) == to_multiset(
        [
            (day("2024-06-03"), "Ana", "A@X", "FIRST", "1@x", "Otro", True),
            (day("2024-06-04"), "Ana", "A@X", "SECOND", "1@x", "Otro", False),
        ]
    )
    assert collect_sorted_values(
        warehouse.read_export(call_lists.CALL_LISTS), "provider_name"
    ) == ["FIRST"]
    assert rows_of(followup.count_unexported_rows(call_lists_df)) == to_multiset(
        [(day("2024-06-04"), 1)]
    )
    assert re.search(r"held back.*2024-06-04 \(1 rows\)", caplog.text)


def test_late_roster_updates_only_facts_whose_site_population_changed(spark, warehouse):
    """The South site has two members in both June and July, so its early July fact keeps June's population counts."""
    services = [
        ("1", "03-10"),
        ("1", "05-10"),
        ("1", "07-02"),
        ("2", "07-02"),
        ("9", "07-02"),
        ("2", "07-03"),
    ]
    visits = [
        {"site_code": site, "order_no": site, "ts": at(f"2024-{month_day}")}
        for site, month_day in services
    ]
    on_time_files = {
        "roster/2024-06/n.txt": roster("NET NORTH", "a"),
        "roster/2024-06/s.txt": roster("NET SOUTH, B", *"bc"),
    }
    late_files = {
        "archive/2024-07/all.zip": archive(
            ("s.txt", roster("NET SOUTH, B", *"de")), ("n.txt", roster("NET NORTH"))
        )
    }

    def build_inputs(files: dict) -> Inputs:
        members = [
            {"period": period, "site_code": "1"}
            for period in [day("2024-04-15")] * 5 + [JUNE] * 9
        ]
        loaded_visits = [
            visit | {"loaded_at": visit["ts"].replace(day=visit["ts"].day + 1)}
            for visit in visits
        ]
        return make_inputs(
            encounters=loaded_visits, members=members, landed_files=landed(files)
        )

    arrival = RosterArrival(day("2024-07-04"), JULY)
    nightly_warehouse = Warehouse.scratch(spark)
    with stopping(warehouse.relational, "overwrite"):
        roster_audit.replay(
            build_inputs(on_time_files | late_files), warehouse, DateRange(), arrival
        )
    roster_audit.replay(
        build_inputs(on_time_files | late_files), warehouse, DateRange(), arrival
    )
    roster_audit.replay(
        build_inputs(on_time_files),
        nightly_warehouse,
        DateRange(last=day("2024-07-03")),
        arrival,
    )
    roster_audit.audit_day(
        build_inputs(on_time_files | late_files), nightly_warehouse, day("2024-07-04")
    )

    expected = [
        (0, 0, None),
        (5, 5, day("2024-04-15")),
        (0, 2, JULY),
        (2, 3, JUNE),
        (2101, 3, JUNE),
        (2, 2, JULY),
    ]
    for store in (warehouse.primary, warehouse.relational, nightly_warehouse.primary):
        actual = rows_of(
            store.read(ROSTER_AUDIT),
            "encounter_id",
            "site_population",
            "overall_population",
            "population_period",
        )
        assert actual == to_multiset(
            (encounter_id, *row) for encounter_id, row in enumerate(expected, 1)
        )


def test_july_facts_use_populations_from_july_archived_roster(spark, data_dir):
    facts_df = encounters.roster_to_audit(spark, data_dir)
    reference_audit = connect_duckdb(data_dir).sql(load_statement("encounter_audit"))
    expected = reference_audit.select("* EXCLUDE (site_population, overall_population)")
    assert rows_of(facts_df, *expected.columns) == to_multiset(expected.fetchall())
    archived_populations = set(
        rows_of(
            population.archived_population_bands(spark, data_dir),
            "period",
            "site_code",
            "all_any",
        )
    )
    july_df = Inputs(spark, data_dir).codebook.at_sites(
        facts_df.filter(col("period") == JULY), main_only=True
    )
    assert (
        set()
        < set(rows_of(july_df, "period", "site_code", "site_population"))
        < archived_populations
    )


def test_price_corrections_on_later_tabs_are_applied(warehouse):
    headers = [*price_review.CORRECTION_KEY, "price"]
    lines = [dict.fromkeys(price_review.CORRECTION_KEY, key) for key in "abc"]
    valid_workbook = make_workbook(
        one=[headers, [*"aaa", 1]],
        two=[headers[::-1], [2, *"bbb"]],
        notes=[headers[:3], [*"ccc"]],
    )
    duplicate_key_workbook = make_workbook(
        one=[headers, [*"ccc", 3]], two=[headers, [*"ccc", 3]]
    )
    files = landed(
        {
            "corrections/1.xlsx": valid_workbook,
            "corrections/2.xlsx": duplicate_key_workbook,
        }
    )
    inputs = make_inputs(
        lab_lines=[line | {"file_date": JUNE} for line in lines], landed_files=files
    )
    price_review.load_line_prices(inputs, warehouse)
    price_review.apply_price_corrections(inputs, warehouse, price_review.LINE_PRICES)
    assert rows_of(
        warehouse.read(price_review.LINE_PRICES), "order_no", "price"
    ) == to_multiset([("a", 1), ("b", 2), ("c", 0)])


def test_only_unquoted_separators_count_toward_field_limit(spark):
    name = ',""' * 50_000
    lines = [
        "header",
        f'1,"{name}",b,F,1/1/2000,x,',
        "2" + "," * 50_000,
        f'"a,"x,"{"x," * 50_000}"',
        "TOTAL",
        "END",
    ]
    inputs = make_inputs(
        landed_files=landed({"roster/2024-06/a.txt": "\n".join(lines).encode()})
    )
    parsed_df = roster_files.read_rosters(inputs.landed_files)
    assert collect_sorted_values(rejects.get_valid_records(parsed_df), "name") == [
        ',"' * 50_000
    ]
    assert collect_sorted_values(
        rejects.get_rejected_records(parsed_df), "position"
    ) == [3, 4]
