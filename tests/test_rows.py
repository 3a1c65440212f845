"""Tests for row exclusion, deduplication, sorting and ranking."""

from __future__ import annotations

from math import nan

from pyspark.sql.functions import input_file_name

from tablelens.operators import ordering, profile, relational, sales
from tests.support import assert_rows_equal, column, make_df


def test_exclude_keys_keeps_null_ids_with_list_or_dataframe(either):
    orders_df = make_df(
        either, "shop int, user int", [(78, 1), (1, 607), (None, None), (None, 607)]
    )
    users_df = make_df(either, "user int", [(607,), (607,), (None,)])
    for exclusions in (
        {"shop": [78], "user": [607]},
        {"shop": [78, None], "user": users_df},
    ):
        assert_rows_equal(
            relational.exclude_keys(orders_df, exclusions), [(None, None)]
        )
    assert relational.exclude_keys(orders_df, {"shop": []}).count() == 4


def test_exclude_keys_removes_hot_key_with_narrower_lookup_type(crowded):
    orders_df = crowded.range(400).selectExpr("id", "if(id % 2 = 0, 607, id) AS user")
    filtered_df = relational.exclude_keys(
        orders_df, {"user": make_df(crowded, "user int", [(607,), (1,)])}
    )
    assert column(filtered_df, "user") == list(range(3, 400, 2))


def test_column_names_support_dots_and_backticks(spark):
    df = make_df(
        spark, "`unit.price` double, `a``b` int", [(nan, 1), (None, 1), (2.0, 7)]
    )
    assert_rows_equal(relational.duplicate_rows(df), [(None, 1)])
    assert relational.exclude_keys(df, {"a`b": [7], "unit.price": [3.0]}).count() == 2
    assert column(profile.table_info(df), "n_present") == [1, 3]
    assert_rows_equal(profile.count_distinct(df), [("unit.price", 1), ("a`b", 2)])
    assert column(profile.describe_table(df), "max_value") == [2.0, 7.0]


def test_duplicate_rows_match_pandas(either):
    records = [(1, nan), (1, None), (None, 2.0), (None, 2.0), (3, 0.5)] + [
        (4, 4.0)
    ] * 101
    df = make_df(either, "id int, amount double", records)
    duplicates_df = relational.duplicate_rows(df)
    assert duplicates_df.count() == df.toPandas().duplicated().sum()
    assert_rows_equal(duplicates_df, [(1, None), (None, 2.0)] + [(4, 4.0)] * 100)


def test_sort_rows_numbers_across_partitions_and_splits_skewed_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    value_expr = "CASE WHEN id % 2 = 0 THEN 500 WHEN id % 7 > 0 THEN id END AS value"
    df = session.range(4_000, numPartitions=16).selectExpr(value_expr)
    numbered_df = ordering.sort_rows(df, "value", ascending=False)
    expected = sorted(
        (row.value for row in df.collect()), key=lambda v: (v is None, -(v or 0))
    )
    assert_rows_equal(numbered_df, enumerate(expected, start=1))
    assert max(column(numbered_df.groupBy(input_file_name()).count(), "count")) < 1_000


def test_head_and_top_k_sort_nulls_last_and_respect_limit_on_ties(spark):
    df = make_df(
        spark, "shop int, amount int", [(1, None), (1, 5), (1, 5), (1, 9), (2, None)]
    )
    assert_rows_equal(
        ordering.head_rows(df, ["amount"], n=3), [(1, 1, 5), (2, 1, 5), (3, 1, 9)]
    )
    top_df = ordering.top_orders(df, "shop", None, "amount", k=2)
    assert_rows_equal(top_df, [(1, 1, 9), (2, 1, 5), (1, 2, None)])


def test_employee_ranking_groups_by_last_name_and_breaks_ties_alphabetically(spark):
    employee_ids = [1, 1, 2, 2, 3, 3, 3, 4, 4, 4, 4, None]
    tables = sales.Sales(
        sales_orders=make_df(
            spark,
            "sales_orders",
            [(n, 1, employee_id, 1) for n, employee_id in enumerate(employee_ids)],
        ),
        employees=make_df(
            spark, "employees", [(1, "Lee"), (2, "Lee"), (3, "Kim"), (4, "Ng")]
        ),
        shippers=make_df(spark, "shippers", [(1, "Van")]),
        **{
            name: make_df(spark, name)
            for name in ("order_details", "customers", "products")
        },
    )
    ranking_df = sales.rank_employees_by_orders(tables)
    assert_rows_equal(ranking_df, [(1, "Lee", 4), (2, "Ng", 4), (3, "Kim", 3)])
    assert column(
        ordering.top_group(ranking_df, "n_orders", "last_name"), "last_name"
    ) == ["Lee"]
    tied_df = ordering.top_group(ranking_df, "n_orders", "last_name", with_ties=True)
    assert column(tied_df, "last_name") == ["Lee", "Ng"]
    assert_rows_equal(sales.count_orders_for_shipper(tables, "Van"), [("Van", 12)])
    assert_rows_equal(sales.count_orders_for_shipper(tables, "van"), [("van", 0)])
