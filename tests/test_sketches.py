"""Check that the approximate jobs stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pytest import approx

from staywatch.plans import features, features_sql, reports, reports_sql
from tests.comparing import create_duckdb_connection, fetch_dicts


@pytest.fixture(params=["odd rows", pytest.param("many rows", marks=pytest.mark.slow)])
def folder(request, data_dir, sample_root):
    return data_dir if request.param == "odd rows" else str(sample_root / "sf0.1")


def get_rank_error(target_rank, value, sorted_values):
    """Return the distance from the 0-based ``target_rank`` to the nearest occurrence of ``value``."""
    first = bisect_left(sorted_values, value)
    last = bisect_right(sorted_values, value) - 1
    assert first <= last
    return max(first - target_rank, target_rank - last, 0)


def test_approx_price_quantiles_within_error_bound(spark, folder):
    prices = defaultdict(list)
    lines = (
        create_duckdb_connection(folder)
        .sql(features_sql.ITEM_PRICE)
        .select("product_id", "item_price")
        .order("item_price")
    )
    for product, price in lines.fetchall():
        prices[product] += [] if price is None else [price]
    rows = features.approx_item_price_quantiles(spark, folder).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 3 * len(prices)
    for product, quantile, count, price in rows:
        assert count == len(prices[product]) and (price is None) == (count == 0)
        if count:
            assert (
                get_rank_error(
                    math.floor((count - 1) * quantile + 0.5), price, prices[product]
                )
                <= 0.005 * count + 1
            )


def test_approx_active_clients_within_error_bound(spark, folder):
    exact = {
        row[:4]: row[4]
        for row in create_duckdb_connection(folder)
        .sql(reports_sql.EXACT_ACTIVE_CLIENTS)
        .fetchall()
    }
    estimates = {
        row[:4]: row[4]
        for row in reports.approx_active_clients(spark, folder).collect()
    }
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[group] - count), count) for group, count in exact.items()]
    assert all(error <= max(0.15 * count, 4) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_approx_revenue_tiers_within_error_bound(spark, folder):
    revenues = sorted(
        row["revenue"]
        for row in fetch_dicts(
            create_duckdb_connection(folder), reports_sql.REVENUE_RANKING
        )
    )
    rows = sorted(reports.approx_revenue_tiers(spark, folder).collect())
    count = len(revenues)
    assert [row[:2] for row in rows] == [
        (percent, count) for percent in (1, 10, 20, 50)
    ]
    for row in rows:
        top_revenues = [
            revenue for revenue in revenues if revenue >= row.revenue_cutoff
        ]
        assert (
            get_rank_error(
                count - count * row.top_percent / 100, row.revenue_cutoff, revenues
            )
            <= 0.001 * count + 2
        )
        assert (row.n_top, row.percent_of_revenue) == approx(
            (len(top_revenues), 100 * sum(top_revenues) / sum(revenues))
        )
