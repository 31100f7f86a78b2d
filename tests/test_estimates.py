"""Compare approximate results with exact values computed by brute force."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from cartload.reports.customers import approx_rolling_buyers, near_duplicate_customers
from cartload.reports.marketing import approx_audience_overlap, channel_removal_effects
from cartload.reports.products import approx_best_selling_skus
from cartload.reports.sales import approx_order_value_quantiles
from tests.support import plain, collect_sorted_rows, select, texts


@pytest.fixture(params=["sample", "odd"])
def folder(request, stores):
    return stores[request.param]


def labels(*values: str | None) -> list[str]:
    cleaned = ((value or "").strip(" ").lower() for value in values)
    return list(dict.fromkeys(filter(None, cleaned)))


def test_rolling_buyers(spark, folder):
    sales = select(folder, "customer_sales", "created_at::DATE, customer_id")
    actual = collect_sorted_rows(approx_rolling_buyers(spark, folder))
    assert {day: orders for day, orders, *_ in actual} == Counter(
        day for day, _ in sales
    )
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates):
            buyers = {
                buyer
                for sale_date, buyer in sales
                if 0 <= (day - sale_date).days < window_days
            }
            assert estimate == pytest.approx(len(buyers), rel=0.05, abs=2)


def test_order_value_quantiles(spark, folder):
    columns = "date_trunc('month', created_at)::DATE, source_name, try_cast(total_price AS DOUBLE)"
    values = defaultdict(list)
    for month, source, value in select(folder, "sales", columns, "ORDER BY 3"):
        if month is not None and value is not None:
            values[month, source].append(value)
    actual = collect_sorted_rows(approx_order_value_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values[group]) for group in values
    }
    for month, source, order_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * order_count), 1)
            assert (
                estimate
                in values[month, source][
                    min_rank - 1 : math.ceil((quantile + 0.01) * order_count)
                ]
            )


def test_best_selling_skus(spark, folder):
    clauses = "WHERE quantity > 0 AND sku <> '' GROUP BY sku ORDER BY sku"
    sku_units = select(folder, "sold_lines", "sku, sum(quantity)", clauses)
    total = sum(units for _, units in sku_units)
    expected = [(sku, units, total) for sku, units in sku_units if 200 * units >= total]
    assert collect_sorted_rows(approx_best_selling_skus(spark, folder)) == expected


def assert_overlap_estimates_close(spark, folder: str) -> None:
    audiences = defaultdict(set)
    columns = "visitor_id, ft_campaign, lt_campaign"
    orders = select(folder, "latest_attributes", columns, "WHERE visitor_id <> ''")
    for visitor, *campaigns in orders:
        for campaign in labels(*campaigns):
            audiences[campaign].add(visitor)
    actual = collect_sorted_rows(approx_audience_overlap(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, *estimates in actual:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert estimates == pytest.approx(
            [union_size, intersection_size], abs=max(0.05 * union_size, 2)
        )


def test_audience_overlap(spark, folder):
    assert_overlap_estimates_close(spark, folder)


def test_audience_overlap_above_sketch_capacity(spark, make_store):
    def make_line(n: int) -> dict:
        values = {"visitor_id": n, "ft_campaign": n % 2, "lt_campaign": 2 + n % 3 // 2}
        attributes = [
            {"key": key, "value": str(value)} for key, value in values.items()
        ]
        return {"id": str(n), "name": None, "customAttributes": attributes}

    lines = texts(1, *map(make_line, range(60_000)))
    assert_overlap_estimates_close(spark, make_store(bulk_attributes=lines))


def test_near_duplicate_customers(spark, folder):
    columns = (
        "customer_id::BIGINT, first_name, last_name, default_address1, default_zip"
    )
    customers = select(
        folder, "latest_customers", columns, "WHERE default_address1 <> ''"
    )
    trigrams = {}
    for customer_id, *parts in customers:
        text = " ".join(" ".join(filter(None, parts)).lower().split())
        trigrams[customer_id] = {
            text[start : start + 3] for start in range(len(text) - 2)
        }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    expected = {plain(pair) for pair in scored_pairs if pair[2] >= 0.75}
    actual = collect_sorted_rows(near_duplicate_customers(spark, folder))
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def test_channel_removal_effects(spark, folder):
    start, end = object(), object()
    transitions = defaultdict(Counter)
    journey_counts = Counter()
    for touchpoints in select(folder, "latest_attributes", "ft_source, lt_source"):
        journey_counts.update(labels(*touchpoints))
        for origin, target in pairwise([start, *labels(*touchpoints), end]):
            transitions[origin][target] += 1

    def compute_visit_probability(source: str) -> float:
        probabilities = defaultdict(float, {source: 1.0})
        for _ in range(300):
            for origin in transitions.keys() - {source}:
                weighted_sum = sum(
                    count * probabilities[target]
                    for target, count in transitions[origin].items()
                )
                probabilities[origin] = weighted_sum / transitions[origin].total()
        return probabilities[start]

    effects = {source: compute_visit_probability(source) for source in journey_counts}
    actual = collect_sorted_rows(channel_removal_effects(spark, folder))
    assert [row[:2] for row in actual] == sorted(journey_counts.items())
    for source, _, effect, share in actual:
        assert effect == pytest.approx(effects[source], rel=1e-8)
        assert share == pytest.approx(effects[source] / sum(effects.values()), rel=1e-8)
