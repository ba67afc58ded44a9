"""Refunds traced to their sale, on made-up ledger rows with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators.reports.returns import refund_check


def row(invoice, day, customer, code, quantity, price, hour=12):
    kind = "Cancellation" if invoice.startswith("C") else "Order"
    price = Decimal(price)
    return (invoice, kind, dt.datetime(2024, 3, day, hour), customer, code, quantity, price, quantity * price)


SCHEMA = ("InvoiceNo string, OrderType string, InvoiceDate timestamp, CustomerId string, StockCode string, "
          "Quantity int, UnitPrice decimal(12,3), Amount decimal(23,3)")


def traced(spark, rows):
    found = refund_check(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(((r.InvoiceNo, r.Units, r.RefundValue, r.SaleInvoiceNo, r.SalePrice, r.DaysSinceSale,
                    r.ExcessRefund) for r in found), key=str)


def test_latest_sale_not_after_the_return(spark):
    rows = [row("1", 1, "a", "X", 5, "2.00"), row("2", 3, "a", "X", 5, "1.50"),
            row("3", 3, "a", "X", 1, "1.255", hour=13), row("4", 9, "a", "X", 1, "9.00"),
            row("C1", 8, "a", "X", -2, "2.00"), row("C2", 3, "a", "X", -1, "1.50", hour=12),
            row("C3", 2, "a", "X", -1, "1.00")]
    assert traced(spark, rows) == [("C1", 2, 4.0, "3", 1.255, 5, 1.49), ("C2", 1, 1.5, "2", 1.5, 0, 0.0),
                                   ("C3", 1, 1.0, "1", 2.0, 1, 0.0)]


def test_ties_take_the_largest_number_in_binary_order(spark):
    rows = [row("9", 1, "a", "X", 1, "1"), row("10", 1, "a", "X", 1, "2"), row("9", 1, "a", "X", 1, "3"),
            row("C1", 4, "a", "X", -1, "4"), row("C1", 4, "a", "X", -1, "4")]
    assert traced(spark, rows) == [("C1", 1, 4.0, "9", 3.0, 3, 1.0)] * 2


def test_returns_without_a_sale(spark):
    none = (None,) * 4
    rows = [row("1", 5, "a", "X", 1, "1"), row("C1", 4, "a", "X", -1, "1"),  # before any sale
            row("C2", 6, "a", "Y", -1, "1"), row("C3", 6, "b", "X", -1, "1"),
            row("2", 1, "Unknown", "X", 1, "1"), row("C4", 6, "Unknown", "X", -1, "1"),
            row("3", 1, "a", None, 1, "1"), row("C5", 6, "a", None, -1, "1"),
            row("4", 1, "b", "Z", 0, "1"), row("5", 1, "b", "Z", -3, "1"), row("C6", 6, "b", "Z", -1, "1")]
    assert traced(spark, rows) == [(f"C{k}", 1, 1.0, *none) for k in range(1, 7)]


def test_returned_units_below_zero_give_no_excess(spark):
    rows = [row("1", 1, "a", "X", 1, "1"), row("C1", 2, "a", "X", 3, "5")]
    assert traced(spark, rows) == [("C1", -3, -15.0, "1", 1.0, 1, 0.0)]
