"""Counts of periods from merged summaries against exact counts; names of products over time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from duckdb_check import data_dir

from tillroll.operators.history import product_history
from tillroll.plans import catalog, silver
from tillroll.session import run_dir
from tillroll.sources.schemas import EVENT_SCHEMA


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_periods_are_close_to_exact(spark, size):
    sold = defaultdict(lambda: (set(), set(), set()))
    for r in catalog.ledger_of(spark, data_dir(size)).filter("OrderType = 'Order'").collect():
        for country in (r.Country, None):
            for known, value in zip(sold[country, dt.date(r.Year, r.Month, 1)], (r.InvoiceNo, r.CustomerId, r.StockCode)):
                known.add(value)
    expected = {}
    for country, first in sold:
        for other, last in sold:
            if other == country and first <= last:
                months = [v for (c, m), v in sold.items() if c == country and first <= m <= last]
                expected[country, first, last] = [len(set.union(*x) - {None}) for x in zip(*months)]
    found = {(r.Country, r.FromMonth, r.ToMonth): r for r in catalog.period_customer_counts(spark, data_dir(size)).collect()}
    assert set(found) == set(expected)
    off = []
    for key, (orders, customers, products) in expected.items():
        assert found[key].Orders == orders
        off += [(abs(found[key].Customers - customers), customers), (abs(found[key].Products - products), products)]
    assert all(d <= max(2, 0.1 * n) for d, n in off)
    assert sum(d <= max(1, 0.05 * n) for d, n in off) >= 0.99 * len(off)


def event(number, day, name, code="x1", price=1.0):
    return (number, dt.datetime(2024, 1, day), None, "UK", [(code, name, 1, price)])


def test_versions_by_hand(spark):
    # Made-up events of one product.
    rows = [event("1", 1, None), event("2", 2, " red  Mug"), event("3", 3, "nan"), event("4", 4, "RED MUG"),
            event("5", 5, "BLUE MUG"), event("5", 5, "BLUE MUG"), event("6", 5, "CUP"), event("7", 7, "red mug"),
            event("8", 8, "free", price=0.0), event("A9", 9, "fee"), event("9", 9, None, code="X1")]
    found = product_history(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("Version").collect()
    day = lambda d: dt.datetime(2024, 1, d)
    assert [tuple(r) for r in found] == [("X1", 1, "RED MUG", day(2), day(5), 3), ("X1", 2, "BLUE MUG", day(5), day(7), 2),
                                         ("X1", 3, "RED MUG", day(7), None, 2)]


def test_any_order_of_increments_gives_the_same_history(spark, odd_dir):
    events = catalog.events(spark, odd_dir)
    whole = sorted(product_history(events).collect(), key=str)
    root = run_dir(spark, "test-history")
    late, early = events.filter("InvoiceDate >= '2025-02-01'"), events.filter("InvoiceDate < '2025-02-01'")
    silver.update_product_history(spark, root, late)
    assert sorted(silver.update_product_history(spark, root, late, early).collect(), key=str) == whole
    again = silver.update_product_history(spark, root, events, early.limit(50))
    assert sorted(again.collect(), key=str) == whole
