"""Sales reports: the monthly summary (the gold table), KPIs, trends, top-k, drill-down.

Revenue is gross: the sum of Amount over order rows, cancellations not
subtracted and special codes included. Distinct counts are taken after
pre-aggregating to one row per invoice, so each is a plain count or a single
distinct aggregate rather than an expanded multi-distinct plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_ratio, money
from tillroll.operators.warehouse import LEDGER_SQL
from tillroll.operators.reports.common import (day_spine, invoice_totals, levels,
                                               month_index, month_spine, order_rows,
                                               sql_ratio, top_k)


def sales_summary(ledger: DataFrame) -> DataFrame:
    """Monthly sales per country: revenue, orders, average order value, customers."""
    return monthly_summary(invoice_totals(order_rows(ledger)))


def sales_summary_from_star(star: dict[str, DataFrame]) -> DataFrame:
    """The monthly summary straight from the silver star.

    Detail rows are summed per order key first (a map-side partial
    aggregate), so the join to the order headers pairs one row per invoice
    on each side instead of every line. Cancellation details find no order
    header, and invoices whose items were all free have no detail rows, so
    neither counts.
    """
    det = star["fact_order_detail"].filter(F.col("OrderType") == "Order")
    per_order = det.groupBy("DimOrderKey").agg(
        F.sum(F.col("Quantity").cast("decimal(10,0)") * F.col("UnitPrice")).alias("Value"))
    inv = star["fact_order"].join(per_order, "DimOrderKey").select(
        "InvoiceNo", "InvoiceDate", "Country", "CustomerId", "Value")
    return monthly_summary(inv)


def monthly_summary(inv: DataFrame) -> DataFrame:
    """The monthly summary from one row per order with its header and ``Value``."""
    g = (inv.groupBy("Country", F.year("InvoiceDate").alias("Year"),
                     F.month("InvoiceDate").alias("Month"))
         .agg(F.sum("Value").alias("rev"), F.count(F.lit(1)).alias("orders"),
              F.countDistinct("CustomerId").alias("customers")))
    return g.select(
        "Country", F.col("Year").cast("int"), F.col("Month").cast("int"),
        money(F.col("rev")).alias("TotalRevenue"),
        F.col("orders").cast("long").alias("TotalOrders"),
        exact_ratio(F.col("rev"), F.col("orders")).alias("AverageOrderValue"),
        F.col("customers").cast("long").alias("TotalCustomers"))


def approx_sales_summary(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The monthly summary with HyperLogLog++ distinct counts (exact revenue).

    Unlike the exact form, this needs no per-invoice shuffle: sketches merge
    map-side, so a refresh costs one aggregation pass over order rows.
    """
    rows = order_rows(ledger)
    g = (rows.groupBy("Country", "Year", "Month")
         .agg(F.sum("Amount").alias("rev"),
              F.approx_count_distinct("InvoiceNo", rsd).alias("orders"),
              F.approx_count_distinct("CustomerId", rsd).alias("customers")))
    return g.select("Country", F.col("Year").cast("int"), F.col("Month").cast("int"),
                    money(F.col("rev")).alias("TotalRevenue"),
                    F.col("orders").cast("long").alias("TotalOrders"),
                    F.col("customers").cast("long").alias("TotalCustomers"))


def sales_kpis(ledger: DataFrame) -> DataFrame:
    inv = invoice_totals(order_rows(ledger))
    g = inv.agg(F.sum("Value").alias("rev"), F.count(F.lit(1)).alias("orders"),
                F.countDistinct("CustomerId").alias("customers"))
    return g.select(money(F.coalesce(F.col("rev"), F.lit(0))).alias("TotalRevenue"),
                    F.col("orders").cast("long").alias("TotalOrders"),
                    exact_ratio(F.col("rev"), F.col("orders")).alias("AverageOrderValue"),
                    F.col("customers").cast("long").alias("TotalCustomers"))


def _period_change(per: DataFrame, keys: list[str], order_col: str, out_name: str) -> DataFrame:
    w = Window.orderBy(order_col)
    prev = F.lag("rev").over(w)
    return per.select(*keys, money(F.col("rev")).alias("Revenue"),
                      money(prev).alias("PrevRevenue"),
                      F.when(prev != 0, exact_ratio(F.col("rev") - prev, prev, factor=100)
                             ).alias(out_name))


def revenue_yoy(ledger: DataFrame) -> DataFrame:
    """Yearly revenue and growth on the previous calendar year (missing years are 0)."""
    rows = order_rows(ledger)
    per = rows.groupBy("Year").agg(F.sum("Amount").alias("rev"))
    bounds = per.agg(F.min("Year").alias("lo"), F.max("Year").alias("hi"))
    years = bounds.select(F.explode(F.sequence("lo", "hi")).alias("Year"))
    # The year table has one row per calendar year, so the unpartitioned
    # window below runs over a handful of rows.
    full = years.join(per, "Year", "left").select(
        F.col("Year").cast("int"),
        F.coalesce("rev", F.lit(0).cast(per.schema["rev"].dataType)).alias("rev"))
    return _period_change(full, ["Year"], "Year", "GrowthPct")


def revenue_mom(ledger: DataFrame) -> DataFrame:
    """Monthly revenue against the previous calendar month (missing months are 0)."""
    rows = order_rows(ledger)
    per = (rows.groupBy(month_index(F.col("Year"), F.col("Month")).alias("M"))
           .agg(F.sum("Amount").alias("rev")))
    spine = month_spine(per.agg(F.min("M").alias("lo"), F.max("M").alias("hi")))
    full = spine.join(per, "M", "left").select(
        "Year", "Month", "M",
        F.coalesce("rev", F.lit(0).cast(per.schema["rev"].dataType)).alias("rev"))
    return _period_change(full, ["Year", "Month"], "M", "ChangePct")


def daily_revenue(ledger: DataFrame) -> DataFrame:
    """Exact order revenue and order count per calendar day, every day present (0 if none)."""
    inv = invoice_totals(order_rows(ledger))
    per = (inv.groupBy(F.to_date("InvoiceDate").alias("Day"))
           .agg(F.sum("Value").alias("rev"), F.count(F.lit(1)).alias("orders")))
    spine = day_spine(per.agg(F.min("Day").alias("lo"), F.max("Day").alias("hi")))
    return spine.join(per, "Day", "left").select(
        "Day", F.coalesce("rev", F.lit(0).cast(per.schema["rev"].dataType)).alias("rev"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


def revenue_trend(ledger: DataFrame) -> DataFrame:
    d = daily_revenue(ledger)
    return d.select("Day", money(F.col("rev")).alias("Revenue"),
                    F.col("orders").alias("Orders"))


def product_totals(ledger: DataFrame) -> DataFrame:
    """Per upper-cased code over order rows: exact revenue, units and description."""
    return (order_rows(ledger).groupBy("StockCode")
            .agg(F.sum("Amount").alias("rev"), F.sum("Quantity").alias("units"),
                 F.min("Description").alias("Description")))


def top_products(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes with the highest gross revenue, ties by code."""
    per = product_totals(ledger)
    top = top_k(per, [F.col("rev").desc(), F.col("StockCode").asc()], k)
    return top.select("Rank", "StockCode", "Description", money(F.col("rev")).alias("Revenue"),
                      F.col("units").cast("long").alias("Units"))


def sales_drilldown(ledger: DataFrame) -> DataFrame:
    """Revenue subtotals Country > CustomerId > StockCode, with a grand total."""
    rows = order_rows(ledger)
    grain = (rows.groupBy("Country", "CustomerId", "StockCode", "InvoiceNo")
             .agg(F.sum("Amount").alias("rev"), F.sum("Quantity").alias("units")))
    aggs = [F.sum("rev").alias("rev"), F.sum("units").alias("units"),
            F.countDistinct("InvoiceNo").alias("orders")]
    keys = ["Country", "CustomerId", "StockCode"]
    out = levels(grain, [(3, keys, aggs), (2, keys[:2], aggs), (1, keys[:1], aggs), (0, [], aggs)],
                 keys)
    return out.select("Level", *keys, money(F.col("rev")).alias("Revenue"),
                      F.col("units").cast("long").alias("Units"),
                      F.col("orders").cast("long").alias("Orders"))


# Reference SQL (DuckDB) over the ledger rows; money is rounded half away from
# zero in scaled integers so the two engines agree to the cent.
SALES_SUMMARY_SQL = LEDGER_SQL + r"""
, inv AS (
  SELECT InvoiceNo, Country, Year, Month, CustomerId, sum(Amount) AS v
  FROM ledger WHERE OrderType = 'Order' GROUP BY ALL
)
SELECT Country, Year, Month,
       CAST(round(sum(v), 2) AS DOUBLE) AS TotalRevenue,
       count(*) AS TotalOrders,
       {ratio} AS AverageOrderValue,
       count(DISTINCT CustomerId) AS TotalCustomers
FROM inv GROUP BY Country, Year, Month
""".replace("{ratio}", sql_ratio("sum(v)", "count(*)"))

SALES_KPIS_SQL = LEDGER_SQL + r"""
, inv AS (SELECT InvoiceNo, CustomerId, sum(Amount) AS v FROM ledger WHERE OrderType = 'Order' GROUP BY ALL)
SELECT CAST(round(coalesce(sum(v), 0), 2) AS DOUBLE) AS TotalRevenue, count(*) AS TotalOrders,
       {ratio} AS AverageOrderValue,
       count(DISTINCT CustomerId) AS TotalCustomers
FROM inv
""".replace("{ratio}", sql_ratio("sum(v)", "count(*)"))

_PERIOD_SQL = LEDGER_SQL + """
, per AS (SELECT {key} AS k, sum(Amount) AS rev FROM ledger WHERE OrderType = 'Order' GROUP BY 1)
, spine AS (SELECT unnest(range(min(k), max(k) + 1)) AS k FROM per)
, f AS (SELECT s.k, coalesce(p.rev, 0) AS rev FROM spine s LEFT JOIN per p USING (k))
, l AS (SELECT k, rev, lag(rev) OVER (ORDER BY k) AS prev FROM f)
SELECT {cols}, CAST(round(rev, 2) AS DOUBLE) AS Revenue, CAST(round(prev, 2) AS DOUBLE) AS PrevRevenue,
       {ratio} AS {change}
FROM l
"""

REVENUE_YOY_SQL = _PERIOD_SQL.format(
    key="Year", cols="CAST(k AS INTEGER) AS Year", change="GrowthPct",
    ratio=sql_ratio("rev - prev", "prev", 100))

REVENUE_MOM_SQL = _PERIOD_SQL.format(
    key="Year * 12 + Month - 1",
    cols="CAST(floor(k / 12) AS INTEGER) AS Year, CAST(k % 12 + 1 AS INTEGER) AS Month",
    change="ChangePct", ratio=sql_ratio("rev - prev", "prev", 100))

TOP_PRODUCTS_SQL = LEDGER_SQL + """
, p AS (SELECT StockCode, min(Description) AS Description, sum(Amount) AS rev, sum(Quantity) AS units
        FROM ledger WHERE OrderType = 'Order' GROUP BY 1)
, t AS (SELECT * FROM p ORDER BY rev DESC, StockCode LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, StockCode) AS INTEGER) AS Rank, StockCode, Description,
       CAST(round(rev, 2) AS DOUBLE) AS Revenue, CAST(units AS BIGINT) AS Units
FROM t
"""

SALES_DRILLDOWN_SQL = LEDGER_SQL + """
SELECT CAST(3 - grouping(Country) - grouping(CustomerId) - grouping(StockCode) AS INTEGER) AS Level,
       Country, CustomerId, StockCode, CAST(round(sum(Amount), 2) AS DOUBLE) AS Revenue,
       CAST(sum(Quantity) AS BIGINT) AS Units, count(DISTINCT InvoiceNo) AS Orders
FROM ledger WHERE OrderType = 'Order' GROUP BY ROLLUP (Country, CustomerId, StockCode)
"""
