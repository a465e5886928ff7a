"""Check every query that has reference SQL against DuckDB, on both the test tables and a corrupted copy."""

from __future__ import annotations

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import caremill
from caremill import Inputs
from caremill.crosscheck import load_statement
from caremill.plans.lab import followup
from tests.damage import write_corrupted_copy
from tests.support import to_multiset, connect_duckdb, rows_of

PACKAGE_DIR = Path(caremill.__file__).parent


def find_queries_with_sql() -> dict:
    queries = {}
    for path in [
        *sorted(PACKAGE_DIR.glob("plans/*/queries.py")),
        PACKAGE_DIR / "streaming" / "queries.py",
    ]:
        module = importlib.import_module(
            ".".join(path.relative_to(PACKAGE_DIR.parent).with_suffix("").parts)
        )
        functions = inspect.getmembers(module, inspect.isfunction)
        queries |= {
            name: query
            for name, query in functions
            if path.with_name(f"{name}.sql").exists()
        }
    return queries


def followup_reports(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    return followup.reports(
        inputs.lab_results, inputs.lab_lines, inputs.members, inputs.staff
    )


QUERIES = find_queries_with_sql() | {"followup_reports": followup_reports}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "given": data_dir,
        "damaged": write_corrupted_copy(data_dir, tmp_path_factory.mktemp("damaged")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. The queries run concurrently because each uses only one core."""

    def run_query(name: str, tables: str):
        result_df = QUERIES[name](spark, folders[tables])
        return result_df.columns, rows_of(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "damaged"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = connect_duckdb(folders[tables]).sql(load_statement(name))
    columns, rows = results[name, tables].result()
    assert columns == expected.columns
    assert rows == to_multiset(expected.fetchall())
    assert rows
