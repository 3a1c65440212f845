"""Smoke tests that run each CLI command and check its output."""

from __future__ import annotations

import shutil

import pytest

from tablelens import cli
from tests.awkward_tables import HEADER, day, report, make_script_row, write_tables

CATALOG_ARGS = "--metadata-table {metadata}"
TABLE_ARGS = CATALOG_ARGS + " --history-table {history}"
LISTINGS_ARGS = "--listings {data}/folder_listings.parquet"
ORDERS_ARGS = "--orders {data}/shop_orders.parquet"
REPORTS_ARGS = "--reports {data}/run_reports.parquet"

# Maps each command line to a full or partial row expected in its output.
COMMANDS = {
    "report naive_aov --data {data} --save {out}": "|2|10.0|",
    "load-orders --input {csv} --output {out}": "|a.csv|7|1|1|900.0|NULL|",
    f"clean-orders {ORDERS_ARGS} --output {{out}} --exclude-users 607": "|2|1|1|15.0|",
    f"auto-clean-orders {ORDERS_ARGS} --output {{out}} --factor 0.5": "|removed|2|10.0|10.0|",
    "sales-questions --data {data} --output {out} --shipper Van": "|shipper_orders|Van|0|",
    f"validate-catalog --output {{out}} {CATALOG_ARGS}": "|2|repeated_parent|1|",
    f"repair-catalog {TABLE_ARGS}": "|FAILED|",
    f"check-dependencies --listings {{csv}} --live --state {{out}} {TABLE_ARGS}": "/step_1.sql|1|",
    f"release-waves {LISTINGS_ARGS} --output {{out}} {TABLE_ARGS}": "|1|1|2|0|",
    f"execute-scripts {LISTINGS_ARGS} --scripts {{csv}} {TABLE_ARGS}": "|0|1|FAILED|",
    f"record-results {REPORTS_ARGS} --state {{out}} {TABLE_ARGS}": "|SUCCESS|1|",
    f"refresh-cycle {REPORTS_ARGS} {LISTINGS_ARGS} --output {{out}} {TABLE_ARGS}": "|2|blocked|ready|",
    "stream-orders --input {csv} --state {out}": "|7|1|1|900.0|NULL|",
    f"stream-alerts --input {{csv}} {ORDERS_ARGS} --state {{out}}": "|900.0|NULL|0.0|20.0|",
    "stream-order-value --input {data}/shop_orders --state {out} --exclude-users 607": "|15.0|",
    "stream-arrivals --input {csv} --watch --state {out}": "|a.csv|",
    f"stream-readiness --input {{data}}/folder_listings --state {{out}} {TABLE_ARGS}": "|1|0|true|",
    f"stream-results --input {{data}}/run_reports --state {{out}} {CATALOG_ARGS}": "|5|1|0|",
    f"stream-releases --input {{data}}/run_reports {LISTINGS_ARGS} --state {{out}} {TABLE_ARGS}": "|2|2025-",
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("commands")
    tables = {
        "shop_orders": [(1, 1, 607, 5.0, day(1)), (2, 1, 1, 15.0, day(1))],
        "folder_listings": [("a.csv", day(1), 1, None)],
        "run_reports": [(5, 1, day(2), report())],
    }
    write_tables(data_dir, tables)
    for name in tables:
        (data_dir / name).mkdir()
        shutil.copy(data_dir / f"{name}.parquet", data_dir / name)
    (data_dir / "csv").mkdir()
    (data_dir / "csv" / "a.csv").write_text(f"{HEADER}\n7,1,1,900,\n")
    return data_dir


@pytest.mark.parametrize("line", COMMANDS, ids=lambda line: line.split()[0])
def test_command_prints_expected_output(
    spark, data, store_scripts, tmp_path, capsys, line
):
    catalog = [make_script_row(1, files="a.csv"), make_script_row(2, "1,1")]
    table_names = (
        vars(store_scripts(catalog, [(1, "FAILED", 1, "", day(1))]))
        if "table" in line
        else {}
    )
    placeholders = {
        "data": data,
        "csv": data / "csv",
        "out": tmp_path / "out",
        **table_names,
    }
    cli.main([arg.format(**placeholders) for arg in line.split()], spark)
    assert COMMANDS[line] in capsys.readouterr().out.replace(" ", "")
