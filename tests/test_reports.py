"""Tests that each report with a SQL equivalent returns the same schema and rows as DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tablelens.queries.index import REPORTS, get_sql_statement
from tests.support import assert_matches_sql

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("crowded", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
REPORTS_WITH_SQL = [name for name in REPORTS if get_sql_statement(name)]


def compare(name: str, session: SparkSession, data_dir: str) -> None:
    assert_matches_sql(
        REPORTS[name](session, data_dir), get_sql_statement(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since each uses only one core."""
    selected_cases = [
        (item.callspec.params["setup"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    fixtures_by_setup = {
        setup: list(map(request.getfixturevalue, SETUPS[setup]))
        for setup, _ in selected_cases
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            (setup, name): pool.submit(compare, name, *fixtures_by_setup[setup])
            for setup, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("setup", SETUPS)
def test_report_matches_reference_sql(comparisons, setup, name):
    comparisons[setup, name].result()


def test_only_expected_reports_lack_reference_sql():
    assert set(REPORTS) - set(REPORTS_WITH_SQL) == {
        "approx_describe",
        "approx_distinct_buyers",
        "approx_heavy_buyers",
        "approx_shop_quartiles",
        "execute_sql_scripts",
        "file_arrivals",
        "order_anomaly_scores",
        "run_duration_model",
        "run_failure_model",
        "shop_segments",
    }
