"""Test models against brute-force references, synthetic patterns and holdout data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    as_pandas,
    assert_same_table,
    make_clean_df,
    kept_orders,
    session_settings,
    collect_sorted_tuples,
    measure_task_metric,
    collect_tuples,
)
from tillroll.models import baskets, daily_revenue, queries, segments
from tillroll.models.repeat_purchase import repeat_purchase_model
from tillroll.settings import ROWS_PER_SALT
from tillroll.sources.tables import read_clean_feed, read_raw_feed


def split_by_time(orders, test_days):
    dated = orders.dropna(subset="OrderDay")
    is_test = dated.OrderDay > dated.OrderDay.max() - pd.Timedelta(days=test_days)
    return dated[~is_test], dated[is_test]


def test_outliers_match_iterative_sigma_clipping(spark, data_dir):
    expected = []
    for _, remaining in kept_orders(data_dir).groupby("ProductCategory", dropna=False):
        for iteration in range(1, 11):
            x = np.log1p(remaining.NetSales)
            is_outlier = ((x - x.mean()).abs() > 3 * x.std(ddof=0)) & (x.nunique() > 1)
            for row in remaining[is_outlier].itertuples():
                side = "high" if np.log1p(row.NetSales) > x.mean() else "low"
                expected.append(
                    (row.OrderID, row.ProductCategory, row.NetSales, iteration, side)
                )
            remaining = remaining[~is_outlier]
    assert expected
    assert Counter(
        collect_tuples(queries.order_value_outliers(spark, data_dir))
    ) == Counter(expected)


def test_next_purchase_rank_matches_dense_power_iteration(spark, data_dir):
    required_cols = ["CustomerID", "OrderDate", "OrderID", "ProductName"]
    orders = (
        kept_orders(data_dir)
        .dropna(subset=required_cols)
        .sort_values(required_cols[:3])
    )
    codes, names = pd.factorize(orders.ProductName)
    same_customer = (
        orders.CustomerID.to_numpy()[:-1] == orders.CustomerID.to_numpy()[1:]
    )
    transitions = np.zeros((len(names), len(names)))
    np.add.at(transitions, (codes[:-1][same_customer], codes[1:][same_customer]), 1)
    weights = np.where(transitions.any(axis=1, keepdims=True), transitions, 1)
    scores = np.full(len(names), 1 / len(names))
    for _ in range(20):
        scores = 0.15 / len(names) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranked = as_pandas(queries.next_purchase_rank(spark, data_dir)).set_index(
        "ProductName"
    )
    assert len(ranked) == len(names)
    assert ranked.MovesIn[names].tolist() == transitions.sum(axis=0).tolist()
    assert ranked.Score[names].to_numpy() == pytest.approx(scores, rel=1e-11)


@pytest.mark.parametrize("cells_per_task", [ROWS_PER_SALT.default, 3])
def test_margin_effects_match_reference_backfitting(spark, data_dir, cells_per_task):
    orders = kept_orders(data_dir).dropna(
        subset=["CustomerID", "ProductName", "ProfitMarginPct"]
    )
    mean = orders.ProfitMarginPct.mean()
    residual = orders.ProfitMarginPct - mean
    customer_effect = 0
    for _ in range(10):
        product_effect = (
            (residual - customer_effect).groupby(orders.ProductName).transform("mean")
        )
        customer_effect = (
            (residual - product_effect).groupby(orders.CustomerID).transform("mean")
        )
    expected = pd.concat(
        {
            "product": (mean + product_effect)
            .groupby(orders.ProductName)
            .agg(["size", "first"]),
            "customer": (mean + customer_effect)
            .groupby(orders.CustomerID)
            .agg(["size", "first"]),
        }
    )

    with session_settings(spark, {ROWS_PER_SALT.key: cells_per_task}):
        actual = as_pandas(queries.margin_effects(spark, data_dir)).set_index(
            ["Factor", "Label"]
        )
    assert len(actual) == len(expected)
    assert actual.loc[expected.index].to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-8
    )


def test_segments_are_compact_converged_and_deterministic(spark, retail_dir):
    customers = as_pandas(queries.customer_segments(spark, retail_dir))
    log_features = np.log1p(customers[list(segments.FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers.Segment.to_numpy() - 1
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= (points**2).sum() / 2

    rerun_df = segments.customer_segments(
        read_clean_feed(spark, retail_dir).repartition(3)
    )
    assert set(collect_tuples(rerun_df.select("CustomerID", "Segment"))) == set(
        zip(customers.CustomerID, customers.Segment)
    )


def test_identical_customers_form_single_segment(spark):
    orders = make_clean_df(spark, *({"CustomerID": name} for name in "abc"))
    assert (
        collect_tuples(segments.customer_segments(orders).select("Segment"))
        == [(1,)] * 3
    )


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, retail_dir):
    train, holdout = split_by_time(
        kept_orders(retail_dir).dropna(subset="CustomerID"), 90
    )
    predictions = as_pandas(queries.repeat_purchase_model(spark, retail_dir)).set_index(
        "CustomerID"
    )
    last_order_day = train.groupby("CustomerID").OrderDay.max()[predictions.index]

    assert predictions.PriorOrders.to_dict() == Counter(train.CustomerID)
    assert (predictions.Reordered == predictions.index.isin(holdout.CustomerID)).all()
    assert area_under_curve(predictions.Probability, predictions.Reordered) >= (
        area_under_curve(last_order_day, predictions.Reordered) - 0.02
    )
    assert abs(predictions.Probability.mean() - predictions.Reordered.mean()) <= 0.15


def test_holdout_data_does_not_leak_into_predictions(spark, awkward_dir):
    orders = read_clean_feed(spark, awkward_dir)
    max_date = orders.agg(F.max("OrderDate").cast("date")).first()[0]
    holdout_df = orders.where(
        F.col("OrderDate").cast("date") > max_date - timedelta(days=28)
    )
    augmented_df = orders.union(holdout_df.withColumn("CustomerID", F.lit("CUST-5")))

    label_cols = {
        repeat_purchase_model: "Reordered",
        daily_revenue.revenue_forecast: "Actual_USD",
    }
    for model, label_col in label_cols.items():
        assert_same_table(
            model(augmented_df).drop(label_col), model(orders).drop(label_col)
        )


def test_holdout_data_does_not_leak_into_recommendations(spark, awkward_dir, tmp_path):
    max_date = str(
        read_clean_feed(spark, awkward_dir)
        .agg(F.max("OrderDate").cast("date"))
        .first()[0]
    )
    raw_df = read_raw_feed(spark, awkward_dir)
    overrides = {
        "OrderID": -F.col("RowSeq"),
        "OrderDate": F.lit(max_date),
        "CustomerID": F.lit("CUST-5"),
    }
    raw_df.union(raw_df.withColumns(overrides)).write.parquet(
        f"{tmp_path}/raw_orders.parquet"
    )
    assert_same_table(
        *(
            queries.product_recommendations(spark, path)
            for path in (tmp_path, awkward_dir)
        )
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.customer_segments,
        queries.daily_revenue_anomalies,
        queries.margin_effects,
        queries.next_purchase_rank,
        queries.order_value_outliers,
        queries.product_recommendations,
        queries.repeat_purchase_model,
        queries.revenue_forecast,
    ],
)
def test_large_scale_code_paths_match_default_results(spark, awkward_dir, model):
    expected = model(spark, awkward_dir).toArrow()
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_same_table(model(spark, awkward_dir), expected, tolerance=1e-8)


def test_repeat_purchase_model_handles_short_history(spark):
    orders = make_clean_df(
        spark, {"OrderDate": "2025-01-01"}, {"OrderDate": "2025-05-01"}
    )
    (customer,) = repeat_purchase_model(orders).collect()
    assert customer.Reordered and 0 < customer.Probability < 1


def test_forecast_outperforms_historical_mean_baseline(spark, retail_dir):
    orders = kept_orders(retail_dir).fillna({"CustomerRegion": ""})
    train, holdout = split_by_time(orders, 28)
    forecast = as_pandas(queries.revenue_forecast(spark, retail_dir)).fillna(
        {"CustomerRegion": ""}
    )

    assert Counter(forecast.CustomerRegion) == dict.fromkeys(train.CustomerRegion, 28)
    actual_cents = holdout.groupby(["CustomerRegion", "OrderDay"]).Net.sum()
    region_days = zip(forecast.CustomerRegion, forecast.OrderDay)
    assert forecast.Actual_USD.tolist() == [
        actual_cents.get(key, 0) / 100 for key in region_days
    ]
    assert (np.isfinite(forecast.Forecast_USD) & (forecast.Forecast_USD >= 0)).all()

    by_region = train.groupby("CustomerRegion")
    daily_mean = (
        by_region.NetSales.sum()
        / (forecast.OrderDay.min() - by_region.OrderDay.min()).dt.days
    )
    baseline_error = (
        (forecast.CustomerRegion.map(daily_mean) - forecast.Actual_USD).abs().sum()
    )
    assert (
        forecast.Forecast_USD - forecast.Actual_USD
    ).abs().sum() <= 0.95 * baseline_error


def make_seasonal_orders(region, day_count, doubled=None):
    """Generate one order per day from 2024-01-01, with strong seasonality and low noise."""
    noise = np.random.default_rng(6).uniform(0.95, 1.05, day_count)
    baseline = (
        1000 * (1 + 0.4 * np.sin(2 * np.pi * np.arange(day_count) / 365.25)) * noise
    )
    return [
        {
            "CustomerRegion": region,
            "OrderDate": str(date(2024, 1, 1) + timedelta(days=offset)),
            "NetSales": round(revenue * (2 if offset == doubled else 1), 2),
        }
        for offset, revenue in enumerate(baseline)
    ]


def collect_alerts(orders):
    scored_df = daily_revenue.daily_revenue_anomalies(orders)
    assert scored_df.where("Score is null or Expected_USD is null").isEmpty()
    return collect_sorted_tuples(
        scored_df.select("CustomerRegion", "OrderDay", "Alert").dropna()
    )


def test_forecast_decays_for_inactive_regions(spark):
    active_days = {"a": 900, "b": 860, "c": 780, "d": 300}
    orders = make_clean_df(
        spark, *(o for item in active_days.items() for o in make_seasonal_orders(*item))
    )
    forecast = as_pandas(daily_revenue.revenue_forecast(orders))
    a, b, c, d = forecast.groupby("CustomerRegion").Forecast_USD.mean()
    assert a > b > c > 10 > d >= 0


@pytest.mark.parametrize("day_count", [365, 399, 400])
def test_detects_spike_in_one_year_of_seasonal_data(spark, day_count):
    orders = make_clean_df(spark, *make_seasonal_orders("a", day_count, doubled=274))
    assert collect_alerts(orders) == [("a", date(2024, 10, 1), "high")]


def test_ongoing_outage_raises_alerts(spark):
    orders = make_clean_df(
        spark, *make_seasonal_orders("a", 366), *make_seasonal_orders("b", 352)
    )
    assert collect_alerts(orders) == [
        ("b", date(2024, 12, day), "low") for day in range(18, 32)
    ]


def test_alerts_flag_injected_anomalies_but_not_seasonality_or_trend(spark):
    rng = np.random.default_rng(4)
    start = date(2024, 1, 1)
    spike_day = date(2024, 8, 7)
    outage_day = date(2025, 3, 12)
    isolated_day = date(2019, 1, 1)
    revenue = {isolated_day: 900.0}
    for offset in range(700):
        day = start + timedelta(days=offset)
        baseline = (
            (1000 + offset)
            * (0.4 if day.weekday() > 4 else 1)
            * (1 + np.sin(offset / 58) / 5)
        )
        revenue[day] = round(
            baseline * rng.uniform(0.9, 1.1) * (2 if day == spike_day else 1), 2
        )
    del revenue[outage_day]
    orders = make_clean_df(
        spark, *({"OrderDate": str(d), "NetSales": x} for d, x in revenue.items())
    )

    alerts = {day: alert for _, day, alert in collect_alerts(orders)}
    assert alerts == {spike_day: "high", outage_day: "low", isolated_day: "stray"}


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, retail_dir
):
    orders = kept_orders(retail_dir).dropna(subset=["CustomerID", "ProductName"])
    train, holdout = (
        set(zip(df.CustomerID, df.ProductName)) for df in split_by_time(orders, 90)
    )
    customers = {customer for customer, _ in train}
    buyer_counts = Counter(product for _, product in train)

    actual = collect_tuples(queries.product_recommendations(spark, retail_dir))
    recommended_pairs = {(customer, product) for customer, _, product in actual}
    assert {row[:2] for row in actual} == {
        (c, n) for c in customers for n in range(1, 6)
    }
    assert len(recommended_pairs) == len(actual) and not recommended_pairs & train
    assert {product for _, product in recommended_pairs} <= set(buyer_counts)

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        pair
        for customer in customers
        for pair in [(customer, p) for p in best_sellers if (customer, p) not in train][
            :5
        ]
    }
    assert len(recommended_pairs & holdout) > len(baseline_pairs & holdout)


def recommend_by_brute_force(purchases: set[tuple[str, str]]) -> list[tuple]:
    buyer_counts = Counter(product for _, product in purchases)
    products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    customers = sorted({customer for customer, _ in purchases})
    interactions = np.array(
        [[(c, p) in purchases for p in products] for c in customers], np.int64
    )
    cooccurrence = interactions.T @ interactions
    scores = interactions @ (
        (cooccurrence << 30) // (cooccurrence.diagonal()[:, None] + 10)
    )
    return [
        (customer, position, products[index])
        for customer, purchased, ranking in zip(
            customers, interactions, np.argsort(-scores, kind="stable")
        )
        for position, index in enumerate(
            [i for i in ranking if not purchased[i]][:5], 1
        )
    ]


@pytest.mark.parametrize(
    "giant, settings", [(512, {}), (50, {}), (50, LARGE_SCALE_CONF), (3, {})]
)
def test_recommendations_score_all_co_purchased_products(
    spark, monkeypatch, giant, settings
):
    rng = np.random.default_rng(3)
    basket_sizes = [*rng.integers(1, 25, 80), 60, 70, 85]
    purchases = {
        (f"c{customer}", f"p{product}")
        for customer, size in enumerate(basket_sizes)
        for product in rng.choice(90, size, replace=False)
    }
    orders = spark.createDataFrame(sorted(purchases), ["CustomerID", "ProductName"])
    monkeypatch.setattr(baskets, "GIANT_BASKET", giant)
    with session_settings(spark, settings):
        actual = collect_sorted_tuples(baskets.recommend_products(orders))
    assert actual == recommend_by_brute_force(purchases)


@pytest.mark.parametrize("giant, products", [(512, 90), (20, 90), (20, 3000)])
def test_recommendations_are_independent_of_partitioning(
    spark, monkeypatch, giant, products
):
    rng = np.random.default_rng(5)
    basket_sizes = [*rng.integers(1, 5, 600), 60, 70, 85]
    purchases = {
        (f"c{customer}", f"p{product}")
        for customer, size in enumerate(basket_sizes)
        for product in rng.choice(products, size, replace=False)
    }
    orders = spark.createDataFrame(sorted(purchases), ["CustomerID", "ProductName"])
    monkeypatch.setattr(baskets, "GIANT_BASKET", giant)
    monkeypatch.setattr(baskets, "_PURCHASES_PER_SHARD", 500)
    monkeypatch.setattr(baskets, "_VOTES_PER_SECTION", 1500)
    actual = collect_sorted_tuples(baskets.recommend_products(orders))
    assert actual == recommend_by_brute_force(purchases)


def test_only_top_scores_per_customer_are_materialized(spark):
    customer_count, basket_size, top_k = 4000, 8, 5
    orders = spark.range(customer_count * basket_size).selectExpr(
        f"string(id div {basket_size}) as CustomerID",
        "string(pmod(xxhash64(id), 40)) as ProductName",
    )
    records_written = measure_task_metric(
        spark, "outputRecords", lambda: baskets.recommend_products(orders)
    )
    assert records_written < customer_count * (basket_size + top_k + 2)


def test_product_with_weak_affinity_to_every_purchase_can_rank_first(spark):
    purchases = []
    for anchor in ("Desk", "Lamp", "Rug"):
        basket = [anchor, *(f"{anchor} part {n}" for n in range(35))]
        purchases += [
            (f"{anchor} fan {n}", product) for n in range(2) for product in basket
        ]
        purchases += [
            ("a", anchor),
            (f"{anchor} guest", anchor),
            (f"{anchor} guest", "Vase"),
        ]
    orders = spark.createDataFrame(purchases, ["CustomerID", "ProductName"])
    assert ("a", 1, "Vase") in collect_tuples(baskets.recommend_products(orders))


def test_large_basket_code_path_matches_pairwise_results(
    spark, awkward_dir, monkeypatch
):
    orders = read_clean_feed(spark, awkward_dir)
    models = (baskets.product_affinity, baskets.recommend_products)
    pairwise_results = [model(orders).toArrow() for model in models]
    monkeypatch.setattr(baskets, "GIANT_BASKET", 6)
    for model, expected in zip(models, pairwise_results):
        assert_same_table(model(orders), expected)


def test_large_basket_is_not_truncated(spark):
    large_basket = spark.range(30_000).selectExpr(
        "'counter' CustomerID", "lpad(id, 5, '0') ProductName"
    )
    other_purchases = [("a", "29998"), ("a", "29999"), ("b", "29999"), ("c", "new")]
    orders = large_basket.union(
        spark.createDataFrame(other_purchases, large_basket.schema)
    )

    affinity = as_pandas(baskets.product_affinity(orders)).sort_values("Position")
    assert len(affinity) == 5 * 30_000
    first, last = (
        affinity[affinity.ProductName == name] for name in ("00001", "29999")
    )
    assert list(first.PartnerName) == ["00000", "00002", "00003", "00004", "00005"]
    assert list(last.PartnerName) == ["29998", "00000", "00001", "00002", "00003"]
    assert list(last.SharedCustomers) == [2, 1, 1, 1, 1]
    assert collect_sorted_tuples(baskets.recommend_products(orders, count=1)) == [
        ("a", 1, "00000"),
        ("b", 1, "29998"),
        ("c", 1, "29999"),
        ("counter", 1, "new"),
    ]


def test_recommendations_are_limited_to_available_candidates(spark):
    purchases = [("a", "Lamp"), ("a", "Desk"), ("b", "Lamp"), ("c", "Rug")]
    orders = make_clean_df(
        spark, *({"CustomerID": c, "ProductName": p} for c, p in purchases)
    )
    assert sorted(collect_tuples(baskets.recommend_products(orders))) == [
        ("a", 1, "Rug"),
        ("b", 1, "Desk"),
        ("b", 2, "Rug"),
        ("c", 1, "Lamp"),
        ("c", 2, "Desk"),
    ]
