"""Test that sketches stay within their error bounds and models generalize to held-out data."""

from __future__ import annotations

from itertools import product
from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from tablelens.models.anomalies import order_anomaly_scores
from tablelens.models.runs import duration_model, failure_model
from tablelens.models.segments import shop_segments
from tablelens.operators import sketches
from tablelens.queries import orders as order_reports
from tablelens.queries import runs as run_reports
from tablelens.queries.defaults import TRAINING_CUTOFF
from tablelens.sources.tables import table_path
from tests.awkward_tables import day, make_script_row
from tests.support import assert_rows_equal, column, make_df

EDGE_CASE_ORDERS = [
    (-1, None, 1, 5.0, None),
    (-2, 900, None, nan, None),
    (-3, 900, None, inf, None),
]


@pytest.fixture(scope="module")
def orders(spark):
    """Build skewed orders where one shop and one buyer each account for a third of the rows."""
    skewed_df = spark.range(120_000, numPartitions=12).selectExpr(
        "id AS order_id",
        "if(id % 3 = 0, 1, floor(200 * pow(rand(1), 3))) AS shop_id",
        "if(id % 3 = 1, 1, floor(pow(1e6, rand(2)))) AS user_id",
        "exp(5 + randn(3)) AS order_amount",
        "CAST(NULL AS timestamp_ntz) AS created_at",
    )
    return skewed_df.union(make_df(spark, "shop_orders", EDGE_CASE_ORDERS))


@pytest.fixture(scope="module")
def exact(orders):
    return orders.toArrow().to_pandas().replace(inf, nan)


def assert_rank_error(values, estimates, probabilities, relative_error):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (values < estimate).sum() <= (probability + relative_error) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (probability - relative_error) * len(
            values
        ) - 1


def test_approx_describe_is_within_rank_error(orders, exact):
    profile = sketches.approx_describe(orders).collect()
    assert len(profile) == 4
    for name, n_values, min_value, *estimates, max_value in profile:
        values = exact[name].dropna()
        assert (n_values, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_rank_error(values, estimates, [0.25, 0.5, 0.75, 0.99], 0.001)


def test_approx_quartiles_are_within_rank_error_with_exact_outlier_count(orders, exact):
    amounts_by_shop = (
        exact.dropna(subset="order_amount").groupby("shop_id").order_amount
    )
    estimates = sketches.approx_quartiles(orders, "shop_id", "order_amount").collect()
    assert len(estimates) == amounts_by_shop.ngroups
    for shop, n_amounts, q1, q2, q3, n_outliers in estimates:
        amounts = amounts_by_shop.get_group(shop)
        assert_rank_error(amounts, [q1, q2, q3], [0.25, 0.5, 0.75], 0.01)
        is_inlier = amounts.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert (n_amounts, n_outliers) == (len(amounts), (~is_inlier).sum())


def test_approx_distinct_buyers_per_shop_and_overall(orders, exact):
    orders_with_shop = exact.dropna(subset="shop_id")
    buyers = {
        None: orders_with_shop.user_id,
        **dict(list(orders_with_shop.groupby("shop_id").user_id)),
    }
    estimates = sketches.approx_distinct_buyers(orders).collect()
    assert len(estimates) == len(buyers)
    for shop, n_rows, n_buyers in estimates:
        assert n_rows == len(buyers[shop])
        assert n_buyers == pytest.approx(buyers[shop].nunique(), rel=0.03)


def test_approx_heavy_buyers_finds_all_heavy_hitters_and_no_infrequent_buyers(
    orders, exact
):
    counts = exact.user_id.value_counts()
    shares = counts / counts.sum()
    heavy_hitters = sketches.approx_heavy_buyers(orders).collect()
    users = {row.user_id for row in heavy_hitters}
    assert (
        set(shares[shares > 0.002].index) <= users <= set(shares[shares >= 0.001].index)
    )
    for user, n_orders, n_total in heavy_hitters:
        assert (
            n_total == counts.sum() and abs(n_orders - counts[user]) <= 0.001 * n_total
        )


def assert_converged(segments):
    points = segments[["log_mean", "log_median"]].to_numpy()
    centroids = segments.groupby("segment")[
        ["centre_log_mean", "centre_log_median"]
    ].first()
    means = segments.groupby("segment")[["log_mean", "log_median"]].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(len(centroids)))
    assert centroids.centre_log_mean.is_monotonic_increasing
    assert np.abs(centroids.to_numpy() - means.to_numpy()).max() <= 0.01
    assert (
        sq_distances[np.arange(len(points)), segments.segment]
        == sq_distances.min(axis=1)
    ).all()
    return sq_distances.min(axis=1).sum()


def build_shop_orders(spark, amounts_by_shop):
    rows = [
        (0, shop, 1, float(a), None)
        for shop, amounts in enumerate(amounts_by_shop)
        for a in amounts
    ]
    return make_df(
        spark, "shop_orders", [*rows, *EDGE_CASE_ORDERS, (-4, 901, 1, -5.0, None)]
    )


def test_segment_cost_matches_brute_force_optimum(spark):
    amounts = np.exp(np.random.default_rng(6).normal(5, 2, size=(8, 3)))
    segments = shop_segments(build_shop_orders(spark, amounts)).toPandas()
    points = segments[["log_mean", "log_median"]].to_numpy()
    optimal_cost = min(
        sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )
        for labels in map(np.array, product(range(3), repeat=8))
    )
    assert assert_converged(segments) == pytest.approx(optimal_cost)


@pytest.mark.parametrize(
    ("prices", "n_segments"),
    [
        ([7, 7, 7], 1),
        ([7, 7, 900], 2),
        ([7, 7.0001, 900], 3),
        ([7, 7 + 1e-12, 7 + 2e-12], 3),
    ],
)
def test_segment_count_drops_only_with_fewer_distinct_points(spark, prices, n_segments):
    segments = shop_segments(build_shop_orders(spark, zip(prices))).toPandas()
    assert_converged(segments)
    assert (len(segments), segments.segment.nunique()) == (3, n_segments)


def test_sample_segments_are_deterministic_and_separate_overpriced_shop(
    spark, crowded, sample_dir
):
    first_df, second_df = (
        order_reports.shop_segments(s, sample_dir) for s in (spark, crowded)
    )
    assert_rows_equal(first_df, second_df.collect())
    assert_converged(first_df.toPandas())
    assert first_df.filter("shop_id = 78").first().segment == 2


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    rng = np.random.default_rng(7)
    prices = dict(enumerate(rng.integers(90, 200, 30).tolist())) | {78: 25_000}
    baskets = zip(
        rng.choice(list(prices), 3_000).tolist(), rng.choice([1, 1, 2, 3], 3_000)
    )
    cases = [
        (
            shop,
            n % 300,
            prices[shop] * quantity,
            "overpriced_shop" if shop == 78 else None,
        )
        for n, (shop, quantity) in enumerate(baskets)
    ]
    cases += [(5, 607, prices[5] * 2_000, "bulk_buyer")] * 8
    cases += [(6, 1, prices[6] * 100, "unusual_amount"), (6, 2, 1.2, "unusual_amount")]
    cases += [(7, 3, -150, "non_positive_amount"), (7, 4, inf, "unusual_amount")]
    cases += [
        (None, None, 200, None),
        (7, 5, nan, None),
        (None, None, 9e6, "unusual_amount"),
    ]
    rows = [
        (n, shop, user, float(amount), None)
        for n, (shop, user, amount, _) in enumerate(cases)
    ]
    scored_df = order_anomaly_scores(make_df(spark, "shop_orders", rows))
    assert_rows_equal(
        scored_df.select("order_id", "reason"), [(n, c[3]) for n, c in enumerate(cases)]
    )
    assert scored_df.filter("anomaly_score IS NULL OR isnan(anomaly_score)").isEmpty()


@pytest.mark.parametrize(
    "name", ["order_anomaly_scores", "shop_segments", "approx_heavy_buyers"]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(order_reports, name)(spark, empty_dir).isEmpty()


def test_empty_input_returns_zero_counts(spark, empty_dir):
    assert_rows_equal(
        order_reports.approx_distinct_buyers(spark, empty_dir), [(None, 0, 0)]
    )
    profile = order_reports.approx_describe(spark, empty_dir).drop("column_name")
    assert_rows_equal(profile, [(0, *[None] * 6)] * 4)


def build_labeled_attempts(predictions, sample_dir):
    history = pd.read_parquet(table_path(sample_dir, "execution_history"))
    attempts = history.dropna(subset="execution_time").merge(
        predictions, on="script_id"
    )
    return attempts.assign(trains=attempts.execution_time < TRAINING_CUTOFF)


def test_failure_model_beats_base_rate_on_held_out_attempts(spark, sample_dir):
    predictions = run_reports.run_failure_model(spark, sample_dir).toPandas()
    attempts = build_labeled_attempts(predictions, sample_dir)
    failed = (attempts.status != "SUCCESS") * 1.0
    held_out = ~attempts.trains
    assert predictions.p_fail.between(0, 1).all()
    assert predictions[["n_train", "n_test", "n_test_failed"]].sum().tolist() == [
        attempts.trains.sum(),
        held_out.sum(),
        failed[held_out].sum(),
    ]
    brier_score = ((failed - attempts.p_fail)[held_out] ** 2).mean()
    assert (
        brier_score
        <= 0.75 * ((failed[held_out] - failed[attempts.trains].mean()) ** 2).mean()
    )


def test_duration_model_beats_geometric_mean_on_held_out_runs(spark, sample_dir):
    predictions = run_reports.run_duration_model(spark, sample_dir).toPandas()
    runs = build_labeled_attempts(predictions, sample_dir)
    runs = runs[(runs.status == "SUCCESS") & (runs.execution_duration > 0)]
    actual = np.log(runs.execution_duration)
    held_out = ~runs.trains
    assert (predictions.predicted_duration > 0).all()
    assert predictions[["n_train", "n_test"]].sum().tolist() == [
        runs.trains.sum(),
        held_out.sum(),
    ]
    log_mae = (actual - np.log(runs.predicted_duration))[held_out].abs().mean()
    assert log_mae <= 0.5 * (actual[held_out] - actual[runs.trains].mean()).abs().mean()


def test_new_script_falls_back_to_folder_estimate_without_data_leakage(spark):
    paths = [
        f"/sql/{folder}/{n}.sql" for folder in ("fast", "slow") for n in range(4)
    ] + [None]
    catalog = [
        (n, None, path, None, None, None, None, None) for n, path in enumerate(paths)
    ]
    metadata = make_df(spark, "sql_metadata", catalog)
    train_rows = [
        (n, "SUCCESS", 100 + n + k, "", day(k)) for n in (0, 1, 2) for k in (1, 2)
    ]
    train_rows += [
        (n, "SUCCESS", 9_000 + n + k, "", day(k)) for n in (4, 5, 6) for k in (1, 2)
    ]
    ignored_rows = [(3, "SUCCESS", 10**9, "", time) for time in (day(9), None)]
    ignored_rows += [(99, "SUCCESS", 10**9, "", day(1))]
    baseline, with_ignored = (
        duration_model(metadata, make_df(spark, "execution_history", history), day(9))
        .select("script_id", "predicted_duration")
        .collect()
        for history in (train_rows, train_rows + ignored_rows)
    )
    assert dict(baseline) == dict(with_ignored)
    assert [dict(baseline)[n] for n in (3, 7)] == pytest.approx([100, 9_000], rel=0.05)
    assert 100 < dict(baseline)[8] < 9_000
    untrained = failure_model(metadata, make_df(spark, "execution_history"), day(9))
    assert column(untrained, "p_fail") == [0.5] * 9


def test_frequent_high_variance_script_does_not_skew_other_predictions(spark):
    durations = {n: 10 * 2 ** (n % 12) for n in range(2, 302)}
    history = [
        (n, "SUCCESS", durations[n], "", day(k)) for n in durations for k in range(5)
    ]
    history += [(1, "SUCCESS", 10 * 2 ** (k % 12), "", day(1)) for k in range(3_000)]
    metadata = make_df(
        spark, "sql_metadata", [make_script_row(n) for n in (1, *durations)]
    )
    model = duration_model(
        metadata, make_df(spark, "execution_history", history), day(9)
    )
    predicted = dict(
        model.filter("script_id > 1")["script_id", "predicted_duration"].collect()
    )
    assert predicted == pytest.approx(durations, rel=0.1)
