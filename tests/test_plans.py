"""Tests for physical plans: skew handling, pushdown, column pruning and shared staging storage."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tablelens.operators.ordering import running_totals
from tablelens.operators.relational import duplicate_rows
from tablelens.plans import staging
from tablelens.plans.concurrency import map_concurrently
from tablelens.plans.joins import join_lookup
from tablelens.plans.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tablelens.queries.index import REPORTS
from tests.support import assert_rows_equal, column, get_executed_plan


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with broadcast joins and AQE disabled so they cannot mask data skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set(TASK_ROWS_SETTING, "100")
    return session


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partitions_pdf = (
        df.select(spark_partition_id().alias("task"), *df.columns).toArrow().to_pandas()
    )
    return partitions_pdf["task"].value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(unaided, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    skewed_df = unaided.range(9_000, numPartitions=32).selectExpr("id", key_expr)
    lookup_df = unaided.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    salted_df = join_lookup(skewed_df, lookup_df, "key", how)
    assert_rows_equal(salted_df, unsalted_df.collect())
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert max_partition_fraction(salted_df) < max_partition_fraction(unsalted_df) / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("lookup_type", ["int", "decimal(9, 1)", "string"])
def test_salted_join_coerces_key_types_like_unsalted_join(unaided, how, lookup_type):
    skewed_df = unaided.range(900, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 607, id) AS key"
    )
    lookup_df = unaided.range(1, 900, 3, 1).selectExpr(
        f"CAST(id AS {lookup_type}) AS key", "1 AS _salt"
    )
    assert_rows_equal(
        join_lookup(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


def test_hot_key_in_single_input_partition_is_redistributed(unaided):
    skewed_df = unaided.range(9_000, numPartitions=3).selectExpr(
        "id", "if(id < 3000, 6, id) AS key"
    )
    lookup_df = unaided.range(9_000).selectExpr("int(id) AS key")
    assert max_partition_fraction(join_lookup(skewed_df, lookup_df, "key")) < 0.15


def test_hot_key_counts_are_cached_until_table_changes(unaided, tmp_path):
    path = str(tmp_path / "rows")
    lookup_df = unaided.range(9_000).selectExpr("id AS key")
    status_tracker = unaided.sparkContext.statusTracker()

    def append_skewed_rows(hot_key):
        skewed_df = unaided.range(9_000).selectExpr(
            "id", f"if(id % 3 > 0, {hot_key}, id) AS key"
        )
        skewed_df.write.parquet(path, mode="append")

    def join_triggers_job():
        skewed_df = unaided.read.schema("id bigint, key bigint").parquet(path)
        unaided.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids_before = set(status_tracker.getJobIdsForGroup())
        joined_df = join_lookup(skewed_df, lookup_df, "key")
        job_triggered = bool(set(status_tracker.getJobIdsForGroup()) - job_ids_before)
        assert max_partition_fraction(joined_df) < 0.15
        return job_triggered

    append_skewed_rows(6)
    assert [join_triggers_job(), join_triggers_job()] == [True, False]
    append_skewed_rows(7)
    assert join_triggers_job()


def test_running_totals_distribute_large_group_across_partitions(unaided):
    staged_table = staging.stage(unaided.range(10_000).selectExpr("'hot' AS key", "id"))
    totals_df = running_totals(staged_table, ["key"], "id", rows=lit(1))
    assert_rows_equal(totals_df, [("hot", n, n + 1, 10_000) for n in range(10_000)])
    assert max_partition_fraction(totals_df) < 0.2


def test_duplicates_of_single_row_are_distributed_across_partitions(crowded):
    duplicates_df = duplicate_rows(
        crowded.range(4_001).selectExpr("id div 10000 AS id")
    )
    assert duplicates_df.count() == 4_000
    assert max_partition_fraction(duplicates_df) < 0.25


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("filter_rows", "EqualTo(shop_id,78)"),
        ("spend_by_member", "EqualTo(shop_id,42)"),
        ("mean_value", "PushedFilters: [Or(IsNull(user_id),Not(EqualTo(user_id,607)))"),
        ("top_orders", "In(shop_id, [42,78])"),
        ("last_success", "EqualTo(status,SUCCESS)"),
        ("aov_by_group", "ReadSchema: struct<shop_id:bigint,order_amount:double>"),
        ("naive_aov", "ReadSchema: struct<order_amount:double>"),
        ("head_rows", "TakeOrderedAndProject(limit=5"),
        ("top_orders", "row_number(), 20, Partial"),
        ("top_group", "1, Partial"),
        ("approx_distinct_buyers", "ReusedExchange"),
    ],
)
def test_plan_reduces_data_before_shuffle(spark, sample_dir, name, expected):
    assert expected in get_executed_plan(REPORTS[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["ready_scripts", "all_complete"])
def test_plan_omits_unused_child_lists(spark, sample_dir, name):
    assert "collect_list" not in get_executed_plan(REPORTS[name](spark, sample_dir))


def test_report_json_is_parsed_once_when_filtering_on_outcome(spark, sample_dir):
    assert (
        get_executed_plan(REPORTS["status_update"](spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


def test_staged_tables_persist_in_shared_directory_until_discarded(spark):
    staged_table = staging.stage(spark.range(4), total=F.sum("id"))
    assert (staged_table.n_rows, staged_table.metrics) == (4, {"total": 6})
    assert column(staged_table.rows, "id") == [0, 1, 2, 3]
    files = [Path(urlparse(uri).path) for uri in staged_table.rows.inputFiles()]
    assert all(
        file.is_relative_to(urlparse(staging.get_shared_folder(spark)).path)
        for file in files
    )
    staging.discard(staged_table)
    assert not any(file.exists() for file in files)


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_and_get_properties(worker_name):
        sc.setLocalProperty("worker", worker_name)
        barrier.wait()
        return sc.getLocalProperty("team"), sc.getLocalProperty("worker")

    sc.setLocalProperty("team", "orders")
    assert map_concurrently(spark, set_and_get_properties, "ab") == [
        ("orders", "a"),
        ("orders", "b"),
    ]


def test_cluster_requires_checkpoint_directory():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
