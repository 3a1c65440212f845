"""Test profiling, quantiles and outlier detection against known values, pandas and NumPy."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablelens.operators import order_value, outliers, profile, summaries
from tablelens.operators.distribution import Distribution
from tablelens.operators.trimming import iterative_outlier_trim
from tablelens.plans.in_task import trim_histograms
from tests.support import assert_rows_equal, column, make_df

AMOUNTS = [100.0, 100.0, 150.0, 200.0, 250.0, 300.0, 50_000.0, 700_000.0, None]


@pytest.fixture
def amounts(spark):
    return make_df(spark, "amount double", zip(AMOUNTS))


def test_naive_aov_counts_null_amounts_in_denominator(amounts):
    assert_rows_equal(order_value.naive_aov(amounts, "amount"), [(9, 751_100 / 9)])
    assert_rows_equal(order_value.mean_value(amounts, "amount"), [(8, 93_887.5)])
    assert_rows_equal(order_value.median_value(amounts, "amount"), [(8, 225.0)])


def test_box_stats_clamps_whiskers_to_quartiles(amounts):
    expected = (8, 137.5, 225.0, 12_725.0, -18_743.75, 31_606.25, 100.0, 12_725.0, 2)
    assert_rows_equal(outliers.box_stats(amounts, "amount"), [expected])


def test_non_null_rows_are_split_into_outliers_and_inliers(amounts):
    assert column(outliers.outlier_rows(amounts, "amount"), "amount") == AMOUNTS[6:8]
    assert (
        column(outliers.outlier_rows(amounts, "amount", keep="inliers"), "amount")
        == AMOUNTS[:6]
    )


def test_box_stats_and_outliers_are_empty_without_finite_values(spark):
    non_finite_df = make_df(spark, "amount double", zip([None, nan, inf]))
    assert outliers.box_stats(non_finite_df, "amount").isEmpty()
    assert outliers.outlier_rows(non_finite_df, "amount").isEmpty()


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    rows = [("on", v) for v in (-1, 2, 3, 4, 7)] + [
        ("off", v) for v in (-2, 2, 3, 4, 8)
    ]
    actual = outliers.outlier_rows(
        make_df(spark, "case string, v int", rows), "v", ["case"]
    )
    assert_rows_equal(
        actual.select("case", "v", "side"), [("off", -2, "low"), ("off", 8, "high")]
    )


def test_median_supports_decimal_columns(spark):
    prices = make_df(spark, "price decimal(9,2)", zip(map(Decimal, ["0.01", "0.02"])))
    assert_rows_equal(order_value.median_value(prices, "price"), [(2, 0.015)])


@pytest.mark.parametrize("size", [1, 2, 1001, 1002, 4000, 30_003])
def test_describe_matches_pandas_on_edge_case_distributions(spark, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "crowded_ids": 10**12 + rng.permutation(size),
            "spread_ids": 10**6 + rng.integers(0, 5_000, size),
            "both_signs": rng.standard_cauchy(size)
            * 10.0 ** rng.integers(-30, 30, size),
            "ties": rng.choice([-0.0, 0.0, 1.0, 1.0 + 2**-40], size),
        }
    )
    expected_rows = [
        (name, int(stats["count"]), *stats.iloc[1:])
        for name, stats in pdf.describe().items()
    ]
    stats_df = profile.describe_table(spark.createDataFrame(pa.Table.from_pandas(pdf)))
    for actual, expected in zip(
        sorted(stats_df.collect()), sorted(expected_rows), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert (actual.std_value is None) == (size == 1)
        np.testing.assert_allclose(
            np.array(actual[2:4], dtype=float), expected[2:4], rtol=1e-6
        )
        assert actual[4:] == pytest.approx(expected[4:], rel=1e-15, abs=0)


def test_describe_stages_under_two_percent_of_rows_for_large_ids(spark, monkeypatch):
    staged_counts = []
    monkeypatch.setattr(
        summaries, "discard", lambda table: staged_counts.append(table.n_rows)
    )
    stats = profile.describe_table(spark.range(10**12, 10**12 + 10**6)).first()
    assert [value - 10**12 for value in stats[4:]] == [
        0,
        249_999.75,
        499_999.5,
        749_999.25,
        999_999,
    ]
    assert 0 < sum(staged_counts) < 20_000


def test_quantiles_are_exact_with_skewed_group_sizes(either):
    rng = np.random.default_rng(0)
    groups = {size: rng.normal(size=size).round(2) for size in (1, 2, 3, 4, 19, 900)}
    df = make_df(either, "g int, v double", [(g, v) for g in groups for v in groups[g]])
    probabilities = {"low": 0.0, "p10": 0.1, "middle": 0.5, "p99": 0.99, "high": 1.0}
    assert_rows_equal(
        Distribution.of(df, "v", ["g"]).quantiles(**probabilities),
        [(g, g, *np.quantile(groups[g], list(probabilities.values()))) for g in groups],
    )


def trim_outliers_brute_force(values):
    inliers = np.array(values, dtype=float)
    n_passes = 0
    while True:
        q1, q3 = np.quantile(inliers, [0.25, 0.75])
        is_inlier = (inliers >= q1 - 1.5 * (q3 - q1)) & (
            inliers <= q3 + 1.5 * (q3 - q1)
        )
        if is_inlier.all():
            return (
                len(values),
                len(inliers),
                n_passes,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        inliers = inliers[is_inlier]
        n_passes = n_passes + 1


@given(
    st.lists(st.lists(st.integers(-9, 9).map(lambda n: n**3), min_size=1), min_size=1)
)
def test_batched_histogram_trimming_matches_brute_force(groups):
    histograms = [
        [
            {"value": float(value), "n": group.count(value)}
            for value in sorted(set(group))
        ]
        for group in groups
    ]
    batch = pa.record_batch({"group": range(len(groups)), "histogram": histograms})
    (trimmed,) = trim_histograms([batch], whis=1.5)
    assert_rows_equal(
        [tuple(row.values()) for row in trimmed.to_pylist()],
        [
            (group_id, *trim_outliers_brute_force(group))
            for group_id, group in enumerate(groups)
        ],
    )


def test_trimming_large_and_small_groups_matches_brute_force(either):
    rng = np.random.default_rng(1)
    groups = {
        f"of {n}": np.floor(rng.standard_cauchy(n) * 50) for n in (1, 2, 9, 60, 200)
    }
    df = make_df(
        either, "g string, v double", [(g, v) for g in groups for v in groups[g]]
    )
    assert_rows_equal(
        iterative_outlier_trim(df, "g", "v"),
        [(name, *trim_outliers_brute_force(group)) for name, group in groups.items()],
    )


def test_outliers_are_attributed_to_shop_only_if_median_is_also_inflated(spark):
    purchases = [(shop, 1, 10.0) for shop in range(1, 10)]
    purchases += [(78, 1, 500.0), (78, 2, 600.0), (78, 3, 10.0)]
    purchases += [(42, 607, 9_000.0), (42, 2, 10.0), (42, 3, 10.0)]
    purchases += [(50, None, 9_000.0), (50, 2, 10.0), (50, 3, 10.0)]
    orders = make_df(spark, "shop int, user int, amount double", purchases)
    assert column(outliers.outlier_groups(orders, "shop", "amount"), "shop") == [
        42,
        50,
        78,
    ]
    assert_rows_equal(
        outliers.attribute_outliers(orders, "shop", "user", "amount"),
        [(78, None, "shop", 3, 370.0), (42, 607, "user", 1, 9_000.0)],
    )


def test_mean_excluding_top_buyer_does_not_lose_precision(spark):
    purchases = [(1, 1, 7, 1e18, None), (2, 1, 8, 1.0, None), (3, 1, None, 2.0, None)]
    top_buyer = order_value.top_buyer_per_shop(
        make_df(spark, "shop_orders", purchases)
    ).first()
    assert (top_buyer.user_id, top_buyer.mean_without_user) == (7, 1.5)


def test_periods_are_start_inclusive_and_extend_before_origin(spark):
    times = [
        datetime(2024, 3, 3, 23, 59, 59),
        datetime(2024, 3, 4),
        datetime(2024, 3, 11),
    ]
    orders = make_df(
        spark, "at timestamp_ntz, amount double", [(time, 2.0) for time in times]
    )
    weekly_aov = order_value.aov_by_period(
        orders, "at", "amount", date(2024, 3, 11), days=7
    )
    assert column(weekly_aov, "period_start") == [datetime(2024, 2, 26), *times[1:]]
