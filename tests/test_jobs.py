"""Tests for batch job outputs and idempotent recovery after an interruption."""

from __future__ import annotations

import os
import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest

from tablelens import cli
from tablelens.filesystem import list_child_names
from tablelens.jobs import (
    dependencies,
    execution,
    ledger,
    orders,
    recording,
    script_catalog,
)
from tablelens.jobs.sales import answer_sales_questions
from tablelens.plans.staging import scratch_path
from tablelens.queries import runs, scripts_sql
from tablelens.queries.common_sql import SCRIPT_VIEWS
from tablelens.session import overridden
from tablelens.sources import catalog
from tablelens.sources.incremental import AppendOnlyTable
from tablelens.sources.listing import list_folder
from tablelens.sources.versions import VersionedFolder
from tests.awkward_tables import HEADER, day, report, make_script_row
from tests.support import (
    Stop,
    assert_rows_equal,
    column,
    connect_duckdb,
    make_df,
    count_shuffled_and_written_rows,
    stop,
)

CATALOG = [
    make_script_row(1, files="a.csv"),
    make_script_row(2, "1"),
    make_script_row(3, "2,tbd"),
    make_script_row(4, files="b.csv"),
]
# The malformed report is synthetic test data.
REPORTS = [
    (10, 1, day(5), report(execution_duration=7, message="it's\n\\ done")),
    (11, 1, day(5), report(execution_duration=7, message="it's\n\\ done")),
    (12, 99, day(5), report("RUNNING")),
    (13, 2, day(5), "<h1>Down</h1>"),
]


def listings(spark, **names_by_day):
    rows = [
        (name, day(int(day_key[4:])), 1, None)
        for day_key, names in names_by_day.items()
        for name in names
    ]
    return make_df(spark, "folder_listings", rows)


def run_until_step(monkeypatch, target, step_name, job):
    """Run ``job`` and interrupt it when it calls ``step_name`` on ``target``."""
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(target, step_name, stop)
        job()


def test_order_analysis_writes_all_tables_and_overwrites_on_rerun(spark, tmp_path):
    lines = [
        "1,42,607,9000,",
        "2,42,1,10,",
        "2,42,1,10,",
        "3,78,2,500,",
        "4,5,2,30,",
        "broken",
    ]
    (tmp_path / "orders.csv").write_text("\n".join([HEADER, *lines]))
    output = VersionedFolder(spark, str(tmp_path / "out"))
    args = ["analyse-orders", "--input", str(tmp_path), "--output", output.root]
    scratch_dir = os.path.dirname(scratch_path(spark, "probe"))
    staged_before = set(list_child_names(spark, scratch_dir))
    cli.main(args, spark)
    assert set(list_child_names(spark, scratch_dir)) == staged_before
    assert output.read("cleaned_orders").count() == 5

    outlier_args = [
        "--exclude-users",
        "607",
        "--exclude-shops",
        "78",
        "--suspect-shops",
        "42",
        "78",
    ]
    cli.main(args + outlier_args, spark)
    assert column(output.read("cleaned_orders"), "order_id") == [2, 2, 4]
    assert column(output.read("duplicate_rows"), "order_id") == [2]
    assert column(output.read("largest_orders"), "order_id") == [1, 2, 2, 3]
    assert column(output.read("column_profile"), "n_present") == [0, 5, 5, 5, 5]
    amount_profile_df = output.read("numeric_profile").filter(
        "column_name = 'order_amount'"
    )
    assert_rows_equal(
        amount_profile_df.select("population", "max_value"),
        [("all", 9000.0), ("cleaned", 30.0)],
    )
    assert column(output.read("shop_means"), "shop_id") == [5, 42, 78]
    assert column(output.read("shop_box_figures"), "q2") == [10, 30, 500]
    assert column(output.read("box_figures"), "q2") == [10, 30]
    assert column(output.read("buyer_spend"), "total_spend") == [20, 500, 9000]
    assert column(output.read("report"), "n_rows") == [3, 5]
    assert_rows_equal(output.read("rejected_lines"), [("orders.csv", "broken")])


def test_auto_clean_removes_flagged_buyer_from_all_shops(spark, tmp_path):
    rows = [(n, n, 1, 10.0, None) for n in range(1, 8)] + [(8, 1, 2, 10.0, None)]
    rows += [
        (20, 1, 607, 9e3, None),
        (21, None, 607, None, None),
        (22, 78, None, 500.0, None),
    ]
    orders.auto_clean_orders(make_df(spark, "shop_orders", rows), str(tmp_path))
    output = VersionedFolder(spark, str(tmp_path))
    assert_rows_equal(
        output.read("blamed").select("shop_id", "user_id"), [(1, 607), (78, None)]
    )
    assert column(output.read("removed_orders"), "order_id") == [20, 21, 22]
    assert column(output.read("cleaned_orders"), "order_id") == list(range(1, 9))


def test_sales_questions_return_rows_when_nothing_matches(spark, awkward_dir, tmp_path):
    answers_df = answer_sales_questions(
        spark, awkward_dir, str(tmp_path), "Nobody", "Nowhere"
    )
    output = VersionedFolder(spark, str(tmp_path))
    _, *top_employee = output.read("employee_ranking").filter("row_no = 1").first()
    assert output.read("product_ranking").isEmpty()
    assert_rows_equal(
        answers_df,
        [
            ("shipper_orders", "Nobody", 0),
            ("top_employee", *top_employee),
            ("top_product", None, None),
        ],
    )


def test_validation_writes_invalid_scripts_separately(spark, tmp_path):
    issues_df = script_catalog.validate_catalog(
        make_df(spark, "sql_metadata", CATALOG), str(tmp_path)
    )
    output = VersionedFolder(spark, str(tmp_path))
    assert_rows_equal(issues_df, [(3, "invalid_parent", 1)])
    assert column(output.read("faulty_scripts"), "script_id") == [3]
    assert column(output.read("sound_scripts"), "script_id") == [1, 2, 4]


def test_ledger_update_is_idempotent(spark, tmp_path):
    listings_df = listings(spark, day_1=["kept", "gone"], day_2=["kept", "new"])
    for _ in range(2):
        assert_rows_equal(
            ledger.update_ledger(listings_df, str(tmp_path / "ledger")),
            [("kept", False, True), ("gone", False, False), ("new", True, True)],
        )


def test_catalog_repair_is_idempotent(spark, store_scripts):
    tables = store_scripts(
        CATALOG, [(2, "FAILED", 9, "", day(3)), (99, "SUCCESS", 1, "", day(3))]
    )
    expected = [
        CATALOG[0],
        make_script_row(2, "1", None, "FAILED", day(3), 9),
        *CATALOG[2:],
    ]
    for n_repaired in (1, 0):
        assert (
            script_catalog.repair_catalog(spark, tables).filter("repaired").count()
            == n_repaired
        )
        assert_rows_equal(spark.table(tables.metadata), expected)


def test_recording_resumes_after_interruption_without_duplicates(
    spark, store_scripts, tmp_path, monkeypatch
):
    existing_rows = [(1, "FAILED", 0, "", None)] * 2
    tables = store_scripts(CATALOG, existing_rows)
    quarantine_dir = str(tmp_path / "quarantine")
    existing_files = set(spark.table(tables.history).inputFiles())

    def run_job():
        recording.record_run_results(
            make_df(spark, "run_reports", REPORTS * 2), tables, quarantine_dir
        )

    run_until_step(monkeypatch, recording, "replace_rows", run_job)
    assert_rows_equal(spark.table(tables.metadata), CATALOG)
    run_job()
    metadata_df, history_df = tables.read(spark)
    new_rows = [(1, "SUCCESS", 7, "it's\n\\ done", day(5))] * 2 + [
        (99, "FAILED", 0, "", day(5))
    ]
    assert_rows_equal(history_df.drop("run_id"), existing_rows + new_rows)
    assert existing_files < set(history_df.inputFiles())
    assert_rows_equal(
        metadata_df,
        [make_script_row(1, None, "a.csv", "SUCCESS", day(5), 7), *CATALOG[1:]],
    )
    assert_rows_equal(
        recording.open_quarantine(spark, quarantine_dir).read(), REPORTS[3:]
    )


@pytest.mark.parametrize(
    "layout",
    [
        "USING orc",
        "USING parquet PARTITIONED BY (execution_status)",
        "USING orc PARTITIONED BY (script_path, dependencies)",
        "USING parquet CLUSTERED BY (script_id) INTO 2 BUCKETS",
    ],
)
def test_recording_updates_any_catalog_layout_despite_interruption(
    spark, store_scripts, tmp_path, monkeypatch, layout
):
    base_tables = store_scripts(CATALOG)
    tables = catalog.ScriptTables(f"laid_out_{uuid.uuid4().hex}", base_tables.history)
    spark.sql(
        f"CREATE TABLE {tables.metadata} {layout} AS SELECT * FROM {base_tables.metadata}"
    )
    columns = spark.table(base_tables.metadata).columns
    move_partitions = catalog._move_partitions

    def fail_after_snapshot_switch(spark, table_name):
        if ".snapshot-" in catalog._describe_table(spark, table_name)["location"]:
            raise Stop
        move_partitions(spark, table_name)

    def run_job():
        recording.record_run_results(
            make_df(spark, "run_reports", REPORTS), tables, f"{tmp_path}/bad"
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(catalog, "_move_partitions", fail_after_snapshot_switch)
        run_job()
    expected = [make_script_row(1, None, "a.csv", "SUCCESS", day(5), 7), *CATALOG[1:]]
    assert_rows_equal(tables.read(spark)[0].select(*columns), expected)
    run_job()
    assert_rows_equal(spark.table(tables.metadata).select(*columns), expected)
    assert spark.table(tables.metadata).filter("script_id = 1").count() == 1


def test_recording_rejects_non_updatable_catalog_before_writing(
    spark, store_scripts, tmp_path
):
    base_tables = store_scripts(CATALOG)
    spark.table(base_tables.metadata).createOrReplaceTempView("catalog_view")
    tables = catalog.ScriptTables("catalog_view", base_tables.history)
    reports_df = make_df(spark, "run_reports", REPORTS)
    with pytest.raises(ValueError, match="can be updated: catalog_view"):
        recording.record_run_results(reports_df, tables, str(tmp_path / "bad"))
    history_df = spark.table(base_tables.history)
    assert (
        history_df.isEmpty()
        and "run_id" not in history_df.columns
        and not (tmp_path / "bad").exists()
    )


def test_dependency_check_reports_new_files_exactly_once(
    spark, store_scripts, tmp_path, monkeypatch
):
    tables = store_scripts(CATALOG)
    state_dir = str(tmp_path / "state")
    outputs = VersionedFolder(spark, f"{state_dir}/outputs")
    file_ledger = ledger.open_ledger(spark, f"{state_dir}/ledger")

    def run_first_check():
        dependencies.check_dependencies(
            listings(spark, day_1=["a.csv"]), state_dir, tables
        )

    run_until_step(monkeypatch, dependencies, "ready_scripts", run_first_check)
    assert outputs.latest() is None and file_ledger.read().isEmpty()
    run_until_step(monkeypatch, AppendOnlyTable, "append_new", run_first_check)
    assert column(outputs.read("new_files"), "file_name") == ["a.csv"]

    for _ in range(2):
        next_listings_df = listings(spark, day_2=["a.csv", "b.csv"])
        ready_df = dependencies.check_dependencies(next_listings_df, state_dir, tables)
        assert_rows_equal(ready_df.select("script_id", "n_new_files"), [(1, 0), (4, 1)])
        assert column(file_ledger.read(), "file_name") == ["a.csv", "b.csv"]
    assert column(outputs.read("pending_scripts"), "script_id") == [1, 2, 3, 4]
    assert_rows_equal(outputs.read("invalid_parents"), [(3, 2, "tbd")])
    assert_rows_equal(
        outputs.read("edges").select("script_id", "parent_id"), [(2, 1), (3, 2)]
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(recording, "replace_rows"), (dependencies, "all_complete")]
)
def test_restarted_cycle_preserves_initial_states(
    spark, store_scripts, tmp_path, monkeypatch, owner, step
):
    tables = store_scripts(CATALOG)
    cycle_dir = str(tmp_path / "cycle")

    def run_cycle():
        reports_df = make_df(spark, "run_reports", REPORTS)
        return dependencies.refresh_cycle(
            reports_df, listings(spark, day_1=["a.csv"]), cycle_dir, tables
        )

    run_until_step(monkeypatch, owner, step, run_cycle)
    unchanged = [(script_id, "blocked", "blocked") for script_id in (3, 4)]
    for _ in range(2):
        assert_rows_equal(
            run_cycle(), [(1, "ready", "done"), (2, "blocked", "ready"), *unchanged]
        )
    after_output = VersionedFolder(spark, f"{cycle_dir}/after")
    assert column(after_output.read("ready_scripts"), "script_id") == [2]
    assert_rows_equal(after_output.read("completion"), [(3, 1, 2, False)])
    assert spark.table(tables.history).count() == 3


def test_new_reports_start_new_cycle_in_existing_directory(
    spark, store_scripts, tmp_path
):
    tables = store_scripts(CATALOG)
    listings_df = listings(spark, day_1=["a.csv"])
    for reports in (REPORTS, [(20, 2, day(6), report())]):
        args = (
            make_df(spark, "run_reports", reports),
            listings_df,
            str(tmp_path / "cycle"),
            tables,
        )
        transitions_df = dependencies.refresh_cycle(*args)
    assert_rows_equal(
        transitions_df.filter("script_id < 3"),
        [(1, "done", "done"), (2, "ready", "done")],
    )
    assert spark.table(tables.history).count() == 4


def test_waves_are_released_exactly_once(spark, store_scripts, tmp_path, monkeypatch):
    tables = store_scripts(CATALOG)
    output = VersionedFolder(spark, str(tmp_path / "waves"))

    def run_job():
        return dependencies.release_waves(
            listings(spark, day_1=["a.csv"]), output.root, tables
        )

    run_until_step(monkeypatch, dependencies, "level_summary", run_job)
    assert output.latest() is None
    for _ in range(2):
        assert_rows_equal(run_job(), [(0, 1, 1, 3), (1, 1, 2, 2)])
    assert len(list(output.newest_first())) == 1
    assert_rows_equal(
        output.read("waves"), [(0, 1, "/sql/step_1.sql"), (1, 2, "/sql/step_2.sql")]
    )
    assert column(output.read("unreached"), "script_id") == [3, 4]
    catalog.append_rows(
        make_df(spark, "sql_metadata", [make_script_row(5)]), tables.metadata
    )
    with pytest.raises(ValueError, match="waves of other inputs"):
        run_job()


def test_scripts_run_in_dependency_order_and_failure_blocks_children(
    spark, store_scripts, tmp_path
):
    sql_by_script_id = {
        1: "CREATE TABLE step_log USING parquet AS SELECT 1 AS n",
        2: "BEGIN INSERT INTO step_log VALUES (2); INSERT INTO step_log VALUES (3); END",
        3: "SELECT raise_error('bad total') FROM step_log",
        4: "INSERT INTO step_log VALUES (4)",
    }
    (tmp_path / "sql").mkdir()
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "_READY").touch()
    for script_id, sql_text in sql_by_script_id.items():
        (tmp_path / "sql" / f"step_{script_id}.sql").write_text(sql_text)
    chain = [
        make_script_row(1, files="_READY"),
        make_script_row(2, "1"),
        make_script_row(3, "2"),
        make_script_row(4, "3"),
    ]
    tables = store_scripts(
        [*chain, make_script_row(5), make_script_row(6, files="absent.csv")]
    )

    def run_job():
        listings_df = list_folder(spark, str(tmp_path / "inbox"))
        script_texts_df = execution.read_script_texts(spark, str(tmp_path))
        return execution.execute_scripts(listings_df, script_texts_df, tables)

    attempts_df = run_job()
    assert_rows_equal(
        attempts_df.select("wave", "script_id", "status"),
        [(0, 1, "SUCCESS"), (0, 5, "FAILED"), (1, 2, "SUCCESS"), (2, 3, "FAILED")],
    )
    assert "bad total" in attempts_df.filter("script_id = 3").first().error_message

    (tmp_path / "sql" / "step_3.sql").write_text("SELECT sum(n) FROM step_log")
    assert column(run_job(), "script_id") == [3, 4, 5]
    assert column(spark.table("step_log"), "n") == [1, 2, 3, 4]
    assert_rows_equal(
        spark.table(tables.metadata).select("script_id", "execution_status"),
        [
            *((script_id, "SUCCESS") for script_id in sql_by_script_id),
            (5, "FAILED"),
            (6, "PENDING"),
        ],
    )


def test_additional_waves_do_not_shuffle_or_rewrite_unaffected_scripts(
    spark, store_scripts, tmp_path
):
    independent_scripts = [make_script_row(n) for n in range(1000, 1500)]
    blocked_scripts = [make_script_row(n, "1,999") for n in range(2000, 2500)]

    def measure_row_io(depth):
        chain = [
            make_script_row(1),
            *(make_script_row(n + 1, str(n)) for n in range(1, depth)),
        ]
        scripts = chain + independent_scripts + blocked_scripts
        tables = store_scripts(scripts)
        listings_df = listings(spark, day_1=["a.csv"])
        script_texts_df = make_df(
            spark, "script_texts", [(row[2], "SELECT 1") for row in scripts]
        )

        def run_job():
            execution.execute_scripts(
                listings_df, script_texts_df, tables, read_only=True
            )

        with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            n_io_rows = count_shuffled_and_written_rows(
                spark, tmp_path / f"log-{depth}", run_job
            )
        attempted_ids = column(spark.table(tables.history), "script_id")
        assert attempted_ids == [row[0] for row in chain + independent_scripts]
        return n_io_rows

    assert 0 < measure_row_io(5) - measure_row_io(2) < 100


@pytest.mark.parametrize("read_only", [False, True])
def test_script_runs_once_in_wave_after_last_parent(either, store_scripts, read_only):
    chain = [
        make_script_row(1),
        make_script_row(2, "1"),
        make_script_row(3, "2"),
        make_script_row(4, "1,3,01,50"),
        make_script_row(5, "1"),
    ]
    blocked_scripts = [
        make_script_row(6, "1,2,5"),
        make_script_row(7, "1,tbd"),
        make_script_row(8, "1,8"),
        make_script_row(9, "1", "absent.csv"),
    ]
    tables = store_scripts(
        [*chain, *blocked_scripts, make_script_row(10, "2,9")],
        [(50, "SUCCESS", 1, "", day(1))],
    )
    script_texts = [
        (row[2], "SELECT nothing" if row[0] == 5 else "SELECT 1")
        for row in chain + blocked_scripts
    ]
    inputs = (
        listings(either, day_1=["a.csv"]),
        make_df(either, "script_texts", script_texts),
        tables,
    )
    attempts_df = execution.execute_scripts(*inputs, read_only=read_only)
    assert_rows_equal(
        attempts_df.select("wave", "script_id", "status"),
        [*((wave, wave + 1, "SUCCESS") for wave in range(4)), (1, 5, "FAILED")],
    )


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    first = "-- don't; stop\nSELECT 'a;\\';', `b;`"
    second = ' /* ; */ SELECT ";"'
    assert execution.split_statements(f"{first};{second};\n-- the; end") == [
        first,
        second,
    ]
    assert execution.split_statements(" ;\n") == []


def test_execution_deduplicates_sql_and_follows_levels_unless_parent_failed(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "_attempt", Mock(wraps=execution._attempt))
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    attempts = runs.execute_sql_scripts(spark, data_dir).collect()
    succeeded_ids = {
        attempt.script_id for attempt in attempts if attempt.status == "SUCCESS"
    }
    with connect_duckdb(data_dir) as connection:
        levels = connection.sql(scripts_sql.DEPENDENCY_LEVELS).fetchall()
        unmet_dependencies = connection.sql(
            f"WITH {SCRIPT_VIEWS} SELECT * FROM unmet"
        ).fetchall()
    blocked_ids = {
        script_id
        for script_id, parent_id in unmet_dependencies
        if parent_id not in succeeded_ids
    }
    expected = [
        pair for pair in levels if pair[1] is not None and pair[0] not in blocked_ids
    ]
    assert_rows_equal(
        [(attempt.script_id, attempt.wave) for attempt in attempts], expected
    )
    assert len(attempts) / 2 < len(succeeded_ids) < len(attempts)
    assert all(
        bool(attempt.error_message) == (attempt.status == "FAILED")
        for attempt in attempts
    )
    executed_sql = [
        call.args[-1].sql_text for call in execution._attempt.call_args_list
    ]
    assert len(executed_sql) == len(set(executed_sql)) < len(attempts)
