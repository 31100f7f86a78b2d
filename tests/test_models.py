"""Test model outputs for completeness and validity on any store, and accuracy on held-out data."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartload.models import recommendations
from cartload.models.demand import product_demand_forecast
from cartload.models.product_types import predict_types, product_type_classifier
from cartload.models.propensity import refund_risk_model, repeat_purchase_model
from cartload.models.recommendations import product_recommendations
from cartload.models.segments import customer_segments
from cartload.models.suspicion import suspicious_order_scores
from cartload.operators import scoring
from tests.support import collect_sorted_rows, run, select, texts

CURRENT_RUN = [run(1, "incremental", "2024-12-31T00:00")]


@pytest.fixture(params=["large", "odd"])
def store(request):
    """Return the store name. Only "large" has learnable patterns and enough rows to evaluate."""
    return request.param


def days_before_latest_run(folder: str, days: int):
    return select(folder, "run_windows", "max(started_at)")[0][0] - timedelta(days=days)


def compute_auc(rows: list[tuple]) -> float:
    """Compute ROC AUC from rows whose last two fields are a boolean label and a score."""
    positive, negative = (
        np.array([r[-1] for r in rows if r[-2] is b]) for b in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_refund_risk(spark, stores, store):
    folder = stores[store]
    cutoffs = [days_before_latest_run(folder, 60), days_before_latest_run(folder, 30)]
    columns = "order_id, created_at, coalesce(len(refunds), 0) > 0"
    expected = [
        (
            order_id,
            ("train", "test", "open")[sum(created_at >= end for end in cutoffs)],
            refunded,
        )
        for order_id, created_at, refunded in select(
            folder, "sales", columns, "ORDER BY 1"
        )
        if created_at
    ]
    actual = collect_sorted_rows(refund_risk_model(spark, folder))
    assert [row[:3] for row in actual] == expected
    assert all(0 <= row[3] <= 1 for row in actual)
    if store == "large":
        assert compute_auc([row for row in actual if row[1] == "test"]) >= 0.65


def test_refund_risk_learns_from_training_labels_only(spark, make_store):
    def score_orders(recent_refunds: list[dict]) -> list[tuple]:
        train_fields = {"created_at": "2024-01-01T00:00:00Z"}
        orders = [
            {"id": 1, "source_name": "web", "refunds": [{}], **train_fields},
            {"id": 2, "source_name": "pos", **train_fields},
            {"id": 3, "created_at": "2024-11-15T00:00:00Z", "refunds": recent_refunds},
        ]
        folder = make_store(load_runs=CURRENT_RUN, paged_orders=orders)
        return collect_sorted_rows(
            refund_risk_model(spark, folder), "order_id", "score"
        )

    assert score_orders([]) == score_orders([{}])


def test_repeat_purchase(spark, stores, store):
    folder = stores[store]
    prior = (
        f"count(*) FILTER (WHERE created_at < '{days_before_latest_run(folder, 60)}')"
    )
    columns = f"customer_id, {prior}, if(customer_id % 5 = 0, 'test', 'train'), {prior} < count(*)"
    per_customer = f"GROUP BY 1 HAVING {prior} > 0 ORDER BY 1"
    expected = select(folder, "customer_sales", columns, per_customer)
    scored_df = repeat_purchase_model(spark, folder)
    actual = collect_sorted_rows(
        scored_df, "customer_id", "prior_orders", "split", "bought_again", "score"
    )
    assert [row[:4] for row in actual] == expected
    assert all(0 <= row[4] <= 1 for row in actual)
    if store == "large":
        assert compute_auc([row for row in actual if row[2] == "test"]) >= 0.6


def test_segments_form_compact_clusters(spark, stores, store):
    folder = stores[store]
    recency = (
        f"DATE '{days_before_latest_run(folder, 0).date()}' - max(created_at)::DATE"
    )
    columns = f"customer_id, {recency}, count(*), coalesce(sum(total), 0)"
    actual = collect_sorted_rows(customer_segments(spark, folder))
    expected = select(folder, "customer_sales", columns, "GROUP BY 1 ORDER BY 1")
    assert [row[:4] for row in actual] == expected

    features = np.log1p(np.array([row[1:4] for row in actual], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in actual])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_recommendations(spark, stores, store):
    folder = stores[store]
    train = defaultdict(set)
    holdout = defaultdict(set)
    cutoff = days_before_latest_run(folder, 30)
    for line in select(folder, "sold_lines", "customer_id, product_id, created_at"):
        if None not in line:
            (train if line[2] < cutoff else holdout)[line[0]].add(line[1])
    catalog = set().union(*train.values())

    rows = collect_sorted_rows(product_recommendations(spark, folder))
    by_customer = {
        customer_id: list(recs)
        for customer_id, recs in groupby(rows, lambda row: row[0])
    }
    assert by_customer.keys() <= train.keys()
    hits = random_baseline_hits = 0
    for customer_id, owned in train.items():
        recs, unowned = by_customer.get(customer_id, []), catalog - owned
        products = {row[2] for row in recs}
        scores = [row[3] for row in recs]
        assert [row[1] for row in recs] == list(range(1, min(5, len(unowned)) + 1))
        assert len(products) == len(recs) and products <= unowned
        assert scores == sorted(scores, reverse=True)
        hits += bool(products & holdout[customer_id])
        misses = math.comb(len(unowned - holdout[customer_id]), len(recs))
        random_baseline_hits += 1 - misses / math.comb(len(unowned), len(recs))
    if store == "large":
        assert hits >= 3 * random_baseline_hits


def test_demand_forecast(spark, stores, store):
    folder = stores[store]
    today = days_before_latest_run(folder, 0).date()
    weeks = [
        today - timedelta(days=today.weekday(), weeks=lag) for lag in range(8, 0, -1)
    ]
    columns = "product_id, date_trunc('week', created_at)::DATE, sum(quantity)"
    weekly_sales = select(
        folder, "sold_lines", columns, "WHERE quantity > 0 GROUP BY 1, 2"
    )
    units = {row[:2]: row[2] for row in weekly_sales if None not in row}
    train_products = sorted({product for product, week in units if week < weeks[4]})

    rows = collect_sorted_rows(product_demand_forecast(spark, folder))
    expected = [
        (p, week, units.get((p, week), 0)) for p in train_products for week in weeks[4:]
    ]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] < math.inf for row in rows)
    if store == "large":
        means = {
            p: sum(units.get((p, week), 0) for week in weeks[:4]) / 4
            for p in train_products
        }
        squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
        assert squared_error <= 2 * sum(
            (actual - means[p]) ** 2 for p, _, actual, _ in rows
        )


def test_product_types(spark, stores, store):
    folder = stores[store]
    columns = "product_id, nullif(trim(product->>'product_type', ' '), '')"
    actual = collect_sorted_rows(product_type_classifier(spark, folder))
    assert [row[:2] for row in actual] == select(
        folder, "latest_products", columns, "ORDER BY 1"
    )
    for product_id, label, split, _ in actual:
        assert split == (
            "unlabelled" if label is None else "train" if product_id % 5 else "test"
        )
    assert {row[3] for row in actual} <= {row[1] for row in actual if row[2] == "train"}
    if store == "large":
        assert np.mean([row[1] == row[3] for row in actual if row[2] == "test"]) >= 0.8


@pytest.mark.parametrize(
    "telling, entries_each",
    [("'w' || type", 3), ("'x' || type % 60, 'y' || type DIV 60", 120)],
)
def test_classifies_thousands_of_types_without_exhaustive_scoring(
    spark, monkeypatch, telling, entries_each
):
    joined, join = [], scoring.tiled_join
    monkeypatch.setattr(
        scoring, "tiled_join", lambda *args: joined.append(join(*args)) or joined[0]
    )
    labeled_df = spark.range(0, 12_000, 1, 2).selectExpr(
        "id AS product_id", "id % 3000 AS type"
    )
    words_expr = f"array('a', {telling}, 'u' || product_id) AS words"
    products_df = labeled_df.selectExpr(
        "product_id", "string(type) AS product_type", words_expr
    )
    is_test = F.col("product_id") >= 9_000
    predictions_df = predict_types(
        products_df.filter(is_test), products_df.filter(~is_test)
    )
    assert collect_sorted_rows(
        predictions_df, "predicted_type = product_type"
    ) == 3_000 * [(True,)]
    assert joined[0].count() <= 3_000 * entries_each


def test_recommendation_candidates_are_bounded_for_large_purchase_history(
    spark, monkeypatch
):
    row_counts = []
    materialize = recommendations.materialize

    def materialize_spy(df):
        result_df = materialize(df)
        row_counts.extend(
            [result_df.count()] if "customer_id" in result_df.columns else []
        )
        return result_df

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    # Each product has 100 co-purchases. The customer owns the first 30 in the top-scoring list.
    co_purchases_df = spark.range(200_000).selectExpr(
        "id DIV 100 AS given",
        "if(id < 30, id + 1, 10000 + id) AS product_id",
        "if(id < 100, 0.9D, 0.5D) - id % 100 / 1000 AS score",
    )
    owned_df = spark.range(2_000).selectExpr("1L AS customer_id", "id AS product_id")
    popularity_df = spark.range(5_000, 5_010).selectExpr(
        "id AS product_id", "0.01D AS score"
    )
    ranked_df = recommendations.rank_unowned_products(
        owned_df, co_purchases_df, popularity_df, count=5
    )
    assert collect_sorted_rows(ranked_df, "position", "product_id") == list(
        enumerate(range(10_030, 10_035), 1)
    )
    assert sum(row_counts) < 6 * 2_000


def test_models_handle_single_example(spark, make_store):
    order = {"id": 1, "created_at": "2024-01-01T00:00:00Z", "customer": {"id": 1}}
    folder = make_store(
        load_runs=CURRENT_RUN,
        paged_orders=[{**order, "line_items": [{"product_id": 1, "quantity": 1}]}],
        product_pages=texts(1, {"products": [{"id": 5, "product_type": "Tea"}]}),
    )
    assert collect_sorted_rows(refund_risk_model(spark, folder), "score < 0.5") == [
        (True,)
    ]
    assert collect_sorted_rows(repeat_purchase_model(spark, folder), "score < 0.5") == [
        (True,)
    ]
    assert collect_sorted_rows(customer_segments(spark, folder), "segment") == [(0,)]
    assert collect_sorted_rows(product_recommendations(spark, folder)) == []
    assert (
        collect_sorted_rows(
            product_demand_forecast(spark, folder), "forecast_units < 0.1"
        )
        == [(True,)] * 4
    )
    assert collect_sorted_rows(product_type_classifier(spark, folder)) == [
        (5, "Tea", "test", None)
    ]


def test_synthetic_fraud_ranks_first_for_review(spark, make_store):
    domestic = {"country_code": "XA"}
    foreign = {"country_code": "XB"}
    defaults = {"billing_address": domestic, "shipping_address": domestic}
    orders = [
        {"id": n, "total_price": str(20 + n % 30), **defaults} for n in range(1, 100)
    ]
    orders += [
        {**defaults, "id": 100, "total_price": "900", "shipping_address": foreign},
        {"id": 101},
    ]
    # Simulate card testing: successive failed payments with different synthetic card numbers.
    failed_payments = [
        {
            "id": n,
            "kind": "sale",
            "status": "failure",
            "payment_details": {"credit_card_number": n},
        }
        for n in range(4)
    ]
    responses = texts(1, {"transactions": failed_payments}, request_order_id=100)
    folder = make_store(paged_orders=orders, order_transactions=responses)
    actual = collect_sorted_rows(
        suspicious_order_scores(spark, folder), "review_rank", "order_id", "reasons"
    )
    assert [row[0] for row in actual] == list(range(1, 102))
    assert actual[0] == (
        1,
        100,
        ("high_value", "address_mismatch", "failed_payments", "many_cards"),
    )
    assert actual[-1] == (101, 101, ())


def test_every_sale_gets_a_suspicion_score(spark, stores):
    actual = collect_sorted_rows(
        suspicious_order_scores(spark, stores["odd"]), "order_id", "score >= 0"
    )
    assert actual == select(stores["odd"], "sales", "order_id, true", "ORDER BY 1")
