"""Approximate summaries stay within their stated error."""

from __future__ import annotations

from tillroll.operators.reports import products, sales
from tillroll.plans import catalog


def test_approx_summary_close_to_exact(spark, small_dir):
    led = catalog.ledger_of(spark, small_dir)
    exact = {(r.Country, r.Year, r.Month): r for r in sales.sales_summary(led).collect()}
    approx = {(r.Country, r.Year, r.Month): r for r in sales.approx_sales_summary(led).collect()}
    assert set(exact) == set(approx)
    for k, a in approx.items():
        e = exact[k]
        assert a.TotalRevenue == e.TotalRevenue
        assert abs(a.TotalOrders - e.TotalOrders) <= 0.05 * e.TotalOrders
        assert abs(a.TotalCustomers - e.TotalCustomers) <= 0.05 * e.TotalCustomers


def test_approx_median_rank(spark, small_dir):
    led = catalog.ledger_of(spark, small_dir)
    rows = led.filter("OrderType = 'Order'").select("StockCode", "UnitPrice").collect()
    prices = {}
    for r in rows:
        prices.setdefault(r.StockCode, []).append(float(r.UnitPrice))
    for r in products.approx_price_quantiles(led).collect():
        ps = sorted(prices[r.StockCode])
        n = len(ps)
        assert r.Rows == n
        middle = (n + 1) // 2
        tol = max(1, int(0.01 * n))
        ranks = [i + 1 for i, p in enumerate(ps) if p == r.ApproxMedian]
        assert any(abs(k - middle) <= tol for k in ranks)
