"""Tests for dependency lists, readiness and run reports using small, hand-verifiable inputs."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import localtimestamp

from tablelens.functions.lists import split_ids, split_names
from tablelens.operators import lineage, readiness, runs, scripts
from tests.awkward_tables import day, report, make_script_row
from tests.support import assert_rows_equal, column, make_df


@pytest.fixture
def inputs(spark):
    catalog_rows = [
        make_script_row(1, status="SUCCESS"),
        make_script_row(2, "1", "a.csv"),
        make_script_row(3, "", " a.csv ,", status=None),
        make_script_row(4, "2, 3", "", status="FAILED"),
        make_script_row(5, "2,4,4"),
        make_script_row(6, files="b.csv"),
        make_script_row(7, "2,6"),
        make_script_row(8, "99"),
        make_script_row(9, "2,10"),
        make_script_row(10, "9"),
    ]
    history_rows = [(1, "SUCCESS", 1, "", day(1)), (1, "FAILED", 1, "", day(2))]
    return (
        make_df(spark, "sql_metadata", catalog_rows),
        make_df(spark, "execution_history", history_rows),
        make_df(spark, "file_name string", [("a.csv",)]),
    )


def test_list_parsing_trims_only_leading_and_trailing_unicode_whitespace(spark):
    raw_lists = [
        None,
        "",
        " ,\t,",
        "\u00a0a b\u3000,\r\nc\u2028,c",
        "\u200bx",
        "007, +7,-7,7.0,٧",
    ]
    parsed_df = make_df(spark, "text string", zip(raw_lists)).select(
        split_names("text"), split_ids("text")
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        *[([], [])] * 3,
        (["a b", "c", "c"], []),
        (["\u200bx"], []),
        (["007", "+7", "-7", "7.0", "٧"], [7, 7, -7]),
    ]


def test_strict_mode_raises_on_invalid_id(spark):
    valid_df, invalid_df = (
        make_df(spark, "sql_metadata", [make_script_row(1, ids)])
        for ids in ("2, 3,", "2,tbd")
    )
    assert column(scripts.parent_entries(valid_df, strict=True), "parent_id") == [2, 3]
    with pytest.raises(PySparkException, match="not a 64-bit integer: tbd"):
        scripts.parent_entries(invalid_df, strict=True).collect()
    with pytest.raises(PySparkException, match="tbd"):
        invalid_df.select(split_ids("sql_dependencies", strict=True)).collect()


def test_script_remains_complete_after_later_failure(inputs):
    graph = readiness.dependency_graph(*inputs)
    assert column(readiness.ready_scripts(graph), "script_id") == [2, 3]
    assert_rows_equal(readiness.all_complete(graph), [(9, 2, 7, False)])


def test_dependency_level_uses_longest_path_and_is_null_when_blocked(inputs):
    levels_df = lineage.dependency_levels(*inputs)
    assert_rows_equal(
        levels_df, [(2, 0), (3, 0), (4, 1), (5, 2), *((n, None) for n in range(6, 11))]
    )
    assert_rows_equal(
        lineage.level_summary(levels_df), [(0, 2, 2, 7), (1, 1, 3, 6), (2, 1, 4, 5)]
    )


@pytest.mark.parametrize(
    ("outcomes", "released"),
    [
        ({2: "SUCCESS"}, []),
        ({2: "SUCCESS", 3: "SUCCESS"}, [4]),
        ({2: "SUCCESS", 3: "FAILED"}, []),
    ],
)
def test_script_becomes_ready_only_when_all_parents_succeed(
    spark, inputs, outcomes, released
):
    results_df = make_df(spark, "script_id bigint, status string", outcomes.items())
    results_df = results_df.withColumn("reported_at", localtimestamp())
    assert (
        column(readiness.find_newly_ready_scripts(*inputs, results_df), "script_id")
        == released
    )


def test_report_parsing_enforces_strict_json_and_field_types(spark):
    # These reports, including the malformed ones, are synthetic test data.
    invalid_outcome = (False, None, None, None, None)
    cases = [
        (
            report(execution_duration=5, message='a"\n'),
            (True, True, "SUCCESS", 5, 'a"\n'),
        ),
        (report(execution_duration="5", message=5), (True, True, "SUCCESS", 0, "")),
        (report("RUNNING", execution_duration=5.0), (True, False, "FAILED", 0, "")),
        (report(result=None), (True, True, "FAILED", 0, "")),
        (
            report(note=1).replace('"note": 1', '"a": 1, "a": 2'),
            (True, True, "SUCCESS", 0, ""),
        ),
        (report(note=float("nan")), invalid_outcome),
        (report() + " trailing", invalid_outcome),
        (report()[:-1] + ",}", invalid_outcome),
        (report(5), invalid_outcome),
        (None, invalid_outcome),
    ]
    raw_df = make_df(
        spark,
        "run_reports",
        [(n, 1, day(1), payload) for n, (payload, _) in enumerate(cases)],
    )
    assert_rows_equal(
        runs.run_status(raw_df.union(raw_df)).drop(
            "reported_at", "script_id", "report"
        ),
        [(n, *outcome) for n, (_, outcome) in enumerate(cases)],
    )
