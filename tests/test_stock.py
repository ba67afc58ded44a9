"""Gross profit with the oldest stock sold first: against unit-by-unit SQL, and by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from duckdb_check import assert_same, data_dir

from tillroll.operators.reports import stock
from tillroll.plans import catalog


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_matches_unit_by_unit(spark, size):
    assert_same(catalog.monthly_gross_profit(spark, data_dir(size)), stock.MONTHLY_GROSS_PROFIT_SQL,
                data_dir(size), abs_tol=1e-5)


def test_by_hand(spark):
    # Made-up stock: four units at 1 pound, then two at 2 euros, two of unknown cost, one in dollars.
    day = lambda n, hour=0: dt.datetime(2025, 1, n, hour)
    deliveries = spark.createDataFrame(
        [(2, "a", day(2), 2, 2.0, "EUR"), (1, "A", day(1), 4, 1.0, "GBP"), (3, "A", day(3), 2, None, "GBP"),
         (4, "A", day(4), 1, 1.0, "USD"), (5, "A", day(1), -9, 1.0, "GBP"), (6, "B", day(1), 5, 1.0, "EUR")],
        "DeliveryNo long, StockCode string, DeliveredAt timestamp, Units int, UnitCost double, Currency string")
    rates = spark.createDataFrame([(day(1, 5), 0.9), (day(2), 0.5), (day(2, 1), 0.7)],
                                  "ValidFrom timestamp, GBPPerEUR double")
    sales = [("A", 1, 3), ("A", 2, 2), ("A", 3, 2), ("A", 4, 4), ("B", 1, 1), ("C", 1, 1), ("A", 5, -3)]
    ledger = spark.createDataFrame(
        [("Order", code, 2025, month, units, 10.0 * units) for code, month, units in sales],
        "OrderType string, StockCode string, Year int, Month int, Quantity int, Amount double")
    found = {(r.StockCode, r.Month): (r.Units, r.CostedUnits, r.Cost, r.Profit)
             for r in stock.monthly_gross_profit(ledger, deliveries, rates).collect()}
    assert found == {("A", 1): (3, 3, 3.0, 27.0), ("A", 2): (2, 2, 2.0, 18.0), ("A", 3): (2, 1, 1.0, None),
                     ("A", 4): (4, 0, 0.0, None), ("B", 1): (1, 0, 0.0, None), ("C", 1): (1, 0, 0.0, None)}
