"""Test reports on small synthetic tables against hand-computed expected results."""

from __future__ import annotations

from math import nan

import pytest

from tablelens.queries.index import REPORTS
from tests.awkward_tables import HEADER, day, make_script_row, write_tables
from tests.support import assert_rows_equal

TABLES = {
    "shop_orders": [
        (1, 1, 7, 10.0, day(0)),
        (2, 1, 7, 20.0, day(0.5)),
        (3, 1, 8, 30.0, day(29)),
        (4, 1, None, 40.0, day(30)),
        (5, 1, 8, 500.0, None),
        (5, 1, 8, nan, day(30)),
        (6, 2, 9, None, day(0)),
    ],
    "order_csv_lines": [
        ("a.csv", line_no, text)
        for line_no, text in enumerate(
            [
                HEADER,
                "1,2,3,4.5,2024-01-01 00:00:00",
                "2,NA,3,1,",
                "",
                "3,2,x,2,",
                "too,few",
            ],
            start=1,
        )
    ],
    "customers": [(1, "Germany"), (2, "germany")],
    "employees": [(1, "Lee")],
    "shippers": [(1, "Van"), (2, "Van")],
    "products": [(1, "Crab"), (2, "Crab"), (3, "Apple"), (4, "Tea")],
    "sales_orders": [
        (1, 1, 1, 1),
        (2, 1, 1, 2),
        (3, 2, 1, None),
        (4, 9, 9, 1),
        (5, 9, None, 1),
    ],
    "order_details": [
        *[(1, 1, 5), (1, 1, 5), (2, 2, -3), (2, 3, 7), (2, 4, None), (2, 9, 1)],
        *[(3, 3, 50), (8, None, 2)],
    ],
    "sql_metadata": [
        make_script_row(1, None, "a, b,a", "PENDING", None, 10),
        make_script_row(2, None, None, "FAILED", None, 10),
        make_script_row(3, "2,+1,001", None, "PENDING", None, 5),
        make_script_row(4, "3,1,5", None, "PENDING", None, -1),
        make_script_row(5, None, None, "PENDING", None, 99),
        make_script_row(6, None, "c", "SUCCESS"),
        make_script_row(7, "6,77,x,1", "A"),
    ],
    "execution_history": [
        *(
            (5, "SUCCESS", duration, "", day(duration / 10))
            for duration in (10, 20, 30, 40)
        ),
        (5, "SUCCESS", 400, "", None),
        (5, "SUCCESS", 0, "", day(0)),
        (5, "FAILED", 9, "late", day(5)),
        (5, "FAILED", 9, "early", day(4)),
        (88, "FAILED", 1, "", day(1)),
    ],
    "folder_listings": [
        (file_name, day(offset), 1, None)
        for offset, file_names in ((1, "ab"), (2, "ac"), (3, "ab"))
        for file_name in file_names
    ],
}

EXPECTED_RESULTS = {
    "count_distinct": [
        *[
            ("order_id", 6),
            ("shop_id", 2),
            ("user_id", 3),
            ("order_amount", 5),
            ("created_at", 4),
        ]
    ],
    "rolling_aov": [
        (1, day(0).date(), 2, 15.0),
        (1, day(29).date(), 3, 20.0),
        (1, day(30).date(), 3, 70 / 3),
        (2, day(0).date(), 1, 0.0),
    ],
    "shop_scorecard": [(1, 6, 100.0, 30.0, 4, 25.0), (2, 1, 0.0, None, 0, None)],
    "csv_load_audit": [("a.csv", 5, 1, 2, 2, 1, 5.5)],
    "csv_column_types": [
        ("a.csv", "order_id", "bigint", 3),
        ("a.csv", "shop_id", "bigint", 2),
        ("a.csv", "user_id", "string", 3),
        ("a.csv", "order_amount", "double", 3),
        ("a.csv", "created_at", "timestamp", 1),
    ],
    "products_by_country": [(1, "Apple", 7), (2, "Crab", 7), (3, "Tea", None)],
    "sales_join_audit": [
        ("sales_orders.customer_id", 5, 0, 2, 3, 1),
        ("sales_orders.employee_id", 5, 1, 1, 3, 1),
        ("sales_orders.shipper_id", 5, 1, 0, 4, 0),
        ("order_details.order_id", 8, 0, 1, 7, 1),
        ("order_details.product_id", 8, 1, 1, 6, 1),
    ],
    "sales_summary": [
        ("Germany", "Van", "Lee", 2, 6, 15, 3),
        ("germany", None, "Lee", 1, 1, 50, 1),
        (None, "Van", None, 2, 0, None, 0),
    ],
    "json_lists": [
        (1, '["a","b","a"]', "[]", "a,b,a", ""),
        *((script_id, "[]", "[]", "", "") for script_id in (2, 5)),
        (3, "[]", "[2,1,1]", "", "2,1,1"),
        (4, "[]", "[3,1,5]", "", "3,1,5"),
        (6, '["c"]', "[]", "c", ""),
        (7, '["A"]', "[6,77,1]", "A", "6,77,1"),
    ],
    "file_deps_met": [
        (1, 2, 0, True),
        *((script_id, 0, 0, True) for script_id in (2, 3, 4, 5)),
        *((script_id, 1, 1, False) for script_id in (6, 7)),
    ],
    "downstream_scripts": [(1, 3, "3,4,7"), (2, 1, "3"), (3, 1, "4"), (5, 1, "4")],
    "blocked_reasons": [
        *(
            (child, "pending_parent", parent)
            for child, parent in zip((3, 3, 4, 4, 7), "12131")
        ),
        (7, "unproven_parent", "6"),
        (7, "unknown_parent", "77"),
        (7, "invalid_parent", "x"),
        (7, "missing_file", "A"),
    ],
    "readiness_changes": [(1, day(2), False, 1), (1, day(3), True, 0)],
    "critical_path": [
        *[
            (1, 0, 10, None),
            (2, 0, 10, None),
            (3, 10, 15, 1),
            (4, 15, 15, 3),
            (5, 0, 99, None),
        ]
    ],
    "last_success": [(5, day(4))],
    "status_conflicts": [
        (5, "reopened", 8, 6),
        (6, "unproven", 0, 0),
        (88, "unregistered", 1, 0),
    ],
    "run_statistics": [
        (5, 8, 2, 100.0, 30.0, 1, "early"),
        (88, 1, 1, None, None, 1, None),
    ],
    "slow_runs": [(5, None, 400, 70.0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_result(spark, data_dir, name):
    assert_rows_equal(REPORTS[name](spark, data_dir), EXPECTED_RESULTS[name])
