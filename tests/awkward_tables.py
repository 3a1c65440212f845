"""Small test tables covering edge cases. All rows and malformed strings are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tablelens.sources.tables import SCHEMAS, table_path
from tests.support import make_arrow_table

HEADER = "order_id,shop_id,user_id,order_amount,created_at"
MAX_ID = 2**63 - 1


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2025-02-01."""
    return datetime(2025, 2, 1) + timedelta(days=offset)


def report(
    life_cycle: object = "TERMINATED", result: object = "SUCCESS", **fields: object
) -> str:
    """Build a JSON run report with ``message`` nested in its state and other ``fields`` top-level."""
    state = {"life_cycle_state": life_cycle, "result_state": result}
    if "message" in fields:
        state["state_message"] = fields.pop("message")
    return json.dumps({"state": state, **fields})


def make_script_row(
    script_id: int,
    parents: str | None = None,
    files: str | None = None,
    status: str | None = "PENDING",
    ran_at: datetime | None = None,
    duration: int | None = None,
) -> tuple:
    """Build a script catalog row."""
    name = f"step_{script_id}"
    return script_id, name, f"/sql/{name}.sql", files, parents, status, ran_at, duration


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all twelve tables to ``folder``; any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def _shop_orders() -> list[tuple]:
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    shops = [1, 1, *range(1, 11), 42, None]
    users = [*range(9), None]
    purchases = [
        (rng.choice(shops), rng.choice(users), rng.randrange(4, 1600) / 4)
        for _ in range(300)
    ]
    purchases += [
        (1, 2, amount) for amount in (nan, inf, -inf, None, 0.0, -0.0, -900.0, 800.0)
    ]
    purchases += [(42, 607, 700_000.0)] * 3 + [(2, 607, 10.0), (None, 607, 5.0)]
    purchases += [
        (78, user, 25_000.0 * (1 + (user or 0) % 3)) for user in (None, *range(25))
    ]
    purchases += [
        (20, 1, None),
        (20, 2, nan),
        (21, None, 7.0),
        (22, 5, 3.0),
        (22, 4, 3.0),
    ]
    purchases += [(23, None, 1e6), (23, 1, 5.0), (23, 2, 6.0)]
    purchases += [(24, 30, 1.0), (24, 31, 1e5)]
    purchases += [(25, 32, 1.0), (25, 32, 2.0), (25, 33, 3e3), (25, 34, 1e5)]
    purchases += [(26, 1, float(2**power)) for power in range(12)] + [
        (27, 1, -4.0),
        (27, 2, -9.0),
    ]
    orders = [
        (
            order_id,
            *purchase,
            rng.choice([None, *[start + timedelta(rng.uniform(-40, 70))] * 9]),
        )
        for order_id, purchase in enumerate(purchases)
    ]
    boundary_times = (
        start,
        start - timedelta(microseconds=1),
        datetime(2024, 1, 31),
        datetime(1969, 5, 1),
    )
    orders += [
        (900 + i, 3, 1, 50.0, timestamp) for i, timestamp in enumerate(boundary_times)
    ]
    orders += [
        (0, None, None, nan, None),
        (0, None, None, None, None),
        (-5, 3, 1, 9.0, start),
    ]
    return orders + [orders[7]] * 60


def _order_csv_lines() -> list[tuple]:
    timestamp = "2024-04-05 01:34:38"
    edge_case_lines = [
        *(
            f"1,1,2,{amount},{timestamp}"
            for amount in ("10.5", "+10.50", '"10.5"', "-0", "0", "99999")
        ),
        *(
            f"2,1,2,{amount},{timestamp}"
            for amount in ("1e3", "5.", ".5", "$5", " 5", "5 ", "Infinity")
        ),
        *(
            f"3,{na_value},{na_value},{na_value},{na_value}"
            for na_value in ("", "NA", "N/A", "NaN", "null", "NULL")
        ),
        *(
            f"{order_id},78,607,1,{timestamp}"
            for order_id in (MAX_ID, MAX_ID + 1, "007", "7.0", "٧")
        ),
        *(f"4,1,2,3,2024-{suffix}" for suffix in ("02-29 00:00:00", "02-30 00:00:00")),
        *(
            f"4,1,2,3,2024-{suffix}"
            for suffix in ("01-01", "1-1 1:1:1", "01-01T00:00:00")
        ),
        "4,1,2,3,2024-03-10 02:30:00",
        "4,1,2,3,2024-01-01 23:59:60",
        "4,1,2,3,2024-01-01 24:00:00",
        f'5,1,2,"1,204.50",{timestamp}',
        '5,1,"2,3",4',
        f'5,1,2,3,"{timestamp}',
        f'"5"5,1,2,3,{timestamp}',
        f'"5""",1,2,3,{timestamp}',
        f"5,1,2,3,{timestamp},",
        f"5,1,2,nan,{timestamp}",
        f"#5,1,2,3,{timestamp}",
        '"","NA",,,""',
        ",,,,",
        "",
        "   ",
        HEADER,
        "x" * 50_000,
    ]
    files = {
        "odd lines+50%25 [ä].CSV": [HEADER, *edge_case_lines],
        "_hidden:name.csv": [
            HEADER,
            *(f"{n},42,{600 + n},{n}.25,{timestamp}" for n in range(30)),
        ],
        "header only.csv": [HEADER],
        "no header.csv": [
            f"9,1,1,1,{timestamp}",
            f"1,1,2,10.5,{timestamp}",
            f"10,2,1,-5000,{timestamp}",
        ],
        "widened.csv": ["", f"{MAX_ID + 1},1.5,{timestamp},7,12"],
    }
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def _sales() -> dict[str, list[tuple]]:
    rng = random.Random(2)

    def sample_id(limit: int) -> int | None:
        return rng.choice([None, 99, 1, 1, *range(1, limit + 1)])

    line_items = [
        (rng.choice([1, *range(70)]), sample_id(7), rng.randrange(-2, 9))
        for _ in range(200)
    ]
    line_items += [(100, 1, None), (101, 1, 4), (101, 3, 4), (101, 5, 4), (1, 8, None)]
    line_items += [(1, 1, 1)] * 90
    return {
        "sales_orders": [
            (n, sample_id(6), sample_id(6), sample_id(4)) for n in range(2, 60)
        ]
        + [(1, 1, 1, 1), (100, 7, 1, 1), (101, 8, 2, 2), (102, 1, 1, 1)],
        "order_details": line_items,
        "customers": list(
            enumerate(
                ["Germany", "Germany", "germany", "Germany ", None, "", "Peru", "Chad"],
                1,
            )
        ),
        "products": list(
            enumerate(["Tea", "Tea", "tea", "Édam", None, "～", "😀", "Salt"], 1)
        ),
        "employees": list(
            enumerate(["Lee", "Lee", "lee", None, "Ng", "Åberg", "Idle"], 1)
        ),
        "shippers": list(
            enumerate(["Speedy Express", "Speedy Express", None, "Van", "Idle"], 1)
        ),
    }


def _scripts() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    catalog = [
        make_script_row(1, files="a.csv", status="SUCCESS", ran_at=day(1), duration=5),
        make_script_row(2, "1", "a.csv", duration=7),
        make_script_row(
            3, "", "\u00a0a.csv\t,,\u3000 b c.csv\r\n,a.csv", None, duration=7
        ),
        make_script_row(4, "2, +3,003", "", "FAILED", day(2), -4),
        make_script_row(5, "2,4,4", duration=2**40),
        make_script_row(6, files="gone.csv,A.CSV, padded.csv"),
        make_script_row(7, "2,6"),
        make_script_row(8, "99"),
        make_script_row(9, "2,10", status="FAILED"),
        make_script_row(10, "9", "never.csv"),
        make_script_row(11, "11"),
        make_script_row(12, "12", status="FAILED"),
        make_script_row(13, f"7.0,tbd,tbd,7;7,٧,1 2,{MAX_ID + 1},1"),
        make_script_row(14, "1", status="SUCCESS"),
        make_script_row(15, "14", status="success"),
        make_script_row(16, "14,17", status="SUCCESS"),
        make_script_row(17, "16", "back.csv", "SUCCESS", day(30)),
        make_script_row(18, "500", 'new.csv,"q\\.csv', "SUCCESS "),
        make_script_row(19, files="back.csv,new.csv"),
        make_script_row(20, "15", status="SUCCESS"),
        make_script_row(21, files="back.csv"),
        make_script_row(22, files="gone.csv"),
        make_script_row(0, "-3,-0"),
        make_script_row(-3, f"{MAX_ID}"),
        make_script_row(MAX_ID, "3"),
        (23, None, None, None, None, None, None, None),
        (24, "", " \u2003", " , ", ",", "RUNNING", None, 0),
    ]
    catalog += [
        make_script_row(n, f"{n + 1 if n < 130 else 2}", duration=n)
        for n in range(100, 131)
    ]
    catalog += [
        make_script_row(
            n,
            ",".join(
                str(rng.choice([2, 2, *range(200, 260)]))
                for _ in range(rng.randrange(3))
            ),
            rng.choice([None, None, None, "a.csv", "never.csv"]),
            rng.choice(["PENDING", "PENDING", "FAILED", "SUCCESS"]),
            day(rng.randrange(9)),
            rng.randrange(3),
        )
        for n in range(200, 260)
    ]
    catalog += [make_script_row(70_000 + n, "2", "a.csv") for n in range(45)]
    history = [
        (1, "SUCCESS", 10, "", day(1)),
        (1, "FAILED", 0, 'it\'s "bad"\n\\', day(3)),
        (1, "FAILED", 3, "Zebra", None),
        (4, "FAILED", 9, "", day(2)),
        (12, "SUCCESS", 4, "", day(5)),
        (12, "FAILED", 8, "same time", day(5)),
        (12, "SUCCESS", 6, "", day(5)),
        (23, "SUCCESS", 0, "", None),
        (23, "FAILED", 1, "", day(20)),
        (500, "SUCCESS", 2**35, "", day(4)),
        (501, "FAILED", 1, "", day(4)),
        *((1, "SUCCESS", rng.randrange(1, 50) ** 3, "", day(-n)) for n in range(70)),
        *((rng.randrange(200, 260), "SUCCESS", 5, "", day(n)) for n in range(20)),
    ]
    files_by_day = {
        10: ["a.csv", "back.csv", "gone.csv"],
        11: ["a.csv", "gone.csv", "b c.csv", "e\u0301.csv"],
        12: [
            "a.csv",
            "back.csv",
            "b c.csv",
            "new.csv",
            " padded.csv",
            '"q\\.csv',
            "é.csv",
            ".hid",
        ],
    }
    listings = [
        (
            name,
            day(offset),
            rng.choice([None, 0, 5]),
            None if name == "new.csv" else day(offset - 7),
        )
        for offset, names in files_by_day.items()
        for name in names
    ]
    return {
        "sql_metadata": catalog,
        "execution_history": history * 2,
        "folder_listings": listings,
    }


def _run_reports() -> list[tuple]:
    success = report(execution_duration=12)
    invalid = [
        None,
        "",
        " ",
        "null",
        "5",
        "<h1>Down</h1>",
        success[:-1],
        success + "}",
        success + " x",
    ]
    invalid += [
        f"[{success}]",
        f"{success}]",
        f"{success},{success}",
        success.replace('"', "'"),
    ]
    invalid += [f"{success},null] junk", f'{success},{{"execution_duration": "x"}}]']
    invalid += ['{"state": "TERMINATED"}', '{"error": "too many requests"}']
    invalid += [
        report(5),
        report(None),
        report({"a": 1}),
        success.replace("state", "STATE"),
    ]
    valid = [
        report(execution_duration=value)
        for value in ("5", 5.0, -7, 2**70, None, [1], True)
    ]
    valid += [
        report(message=value)
        for value in (None, 5, {"a": 1}, ' "ü😀"\n\\ ', "x" * 30_000)
    ]
    valid += [
        report("RUNNING"),
        report(result="success"),
        report(result=["SUCCESS"]),
        report(""),
    ]
    valid += [f"\n {success}\t", report(setup={"execution_duration": 4})]
    reports = [(n, 200 + n, day(20), text) for n, text in enumerate(invalid + valid)]
    reports += [
        (100, 2, day(21), report("RUNNING", None)),
        (100, 2, day(22), success),
        (101, 2, day(20), success),
        (102, 3, day(23), success),
        (103, 3, day(23), report(result="FAILED", message="boom")),
        (104, 3, day(24), "oops"),
        (105, 1, day(0), report(result="FAILED")),
        (106, 99, day(21), success),
        (107, 99, day(21), success),
        (108, 70_001, day(21), success),
    ]
    return reports + reports[-12:] + reports[:3]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of all twelve tables, keyed by table name."""
    return {
        "shop_orders": _shop_orders(),
        "order_csv_lines": _order_csv_lines(),
        "run_reports": _run_reports(),
        **_sales(),
        **_scripts(),
    }
