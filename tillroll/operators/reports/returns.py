"""Returns reports. A return is a cancellation row; its value is minus its
Amount and its units minus its Quantity, so returns show as positive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money, percent
from tillroll.functions.rules import UNKNOWN_CUSTOMER
from tillroll.operators.reports.common import (ORDER, invoice_totals, levels, month_index,
                                               month_spine, order_rows, return_rows, sql_ratio)
from tillroll.operators.reports.rfm import RFM_BASE_SQL
from tillroll.operators.warehouse import LEDGER_SQL

# Cancellations with at least this many returned units are flagged.
HIGH_VOLUME_UNITS = 100
# Customers with at least this many cancellations are frequent returners.
MIN_CANCELLATIONS = 3


def return_kpis(ledger: DataFrame) -> DataFrame:
    inv = invoice_totals(ledger)
    is_order = F.col("OrderType") == ORDER
    g = inv.agg(F.count(F.when(is_order, 1)).alias("o"), F.count(F.when(~is_order, 1)).alias("c"),
                F.coalesce(F.sum(F.when(is_order, F.col("Value"))), F.lit(0)).alias("gross"),
                F.coalesce(-F.sum(F.when(~is_order, F.col("Value"))), F.lit(0)).alias("lost"))
    return g.select(F.col("o").cast("long").alias("Orders"),
                    F.col("c").cast("long").alias("Cancellations"),
                    percent(F.col("c"), F.col("o") + F.col("c")).alias("ReturnSharePct"),
                    money(F.col("gross")).alias("GrossRevenue"),
                    money(F.col("lost")).alias("RevenueLost"),
                    percent(F.col("lost"), F.col("gross")).alias("RevenueLostPct"))


def returns_trend(ledger: DataFrame) -> DataFrame:
    """Monthly cancellations and returned value against sales, every month present."""
    inv = invoice_totals(ledger).withColumn(
        "M", month_index(F.year("InvoiceDate"), F.month("InvoiceDate")))
    is_order = F.col("OrderType") == ORDER
    per = inv.groupBy("M").agg(
        F.count(F.when(~is_order, 1)).alias("c"),
        F.sum(F.when(~is_order, -F.col("Value"))).alias("rv"),
        F.count(F.when(is_order, 1)).alias("o"),
        F.sum(F.when(is_order, F.col("Value"))).alias("sales"))
    spine = month_spine(per.agg(F.min("M").alias("lo"), F.max("M").alias("hi")))
    zero = F.lit(0).cast(per.schema["sales"].dataType)
    f = spine.join(per, "M", "left").select(
        "Year", "Month", F.coalesce("c", F.lit(0)).alias("c"), F.coalesce("rv", zero).alias("rv"),
        F.coalesce("o", F.lit(0)).alias("o"), F.coalesce("sales", zero).alias("sales"))
    return f.select("Year", "Month", F.col("c").cast("long").alias("Cancellations"),
                    money(F.col("rv")).alias("ReturnValue"), F.col("o").cast("long").alias("Orders"),
                    money(F.col("sales")).alias("SalesRevenue"),
                    percent(F.col("rv"), F.col("sales")).alias("ReturnValuePct"))


def frequent_returners(ledger: DataFrame, min_cancellations: int = MIN_CANCELLATIONS) -> DataFrame:
    inv = invoice_totals(ledger).filter(F.col("CustomerId") != UNKNOWN_CUSTOMER)
    is_order = F.col("OrderType") == ORDER
    per = inv.groupBy("CustomerId").agg(
        F.count(F.when(~is_order, 1)).alias("c"), F.count(F.when(is_order, 1)).alias("o"),
        F.sum(F.when(~is_order, -F.col("Value"))).alias("rv"))
    per = per.filter(F.col("c") >= min_cancellations)
    return per.select("CustomerId", F.col("c").cast("long").alias("Cancellations"),
                      F.col("o").cast("long").alias("Orders"),
                      percent(F.col("c"), F.col("o")).alias("ReturnRatePct"),
                      money(F.col("rv")).alias("ReturnValue"))


def return_drilldown(ledger: DataFrame) -> DataFrame:
    """Returns StockCode > CustomerId > InvoiceNo with subtotals (all measures add up)."""
    rows = return_rows(ledger)
    grain = (rows.groupBy("StockCode", "CustomerId", "InvoiceNo")
             .agg(F.sum(-F.col("Quantity")).alias("units"), F.sum(-F.col("Amount")).alias("value"),
                  F.count(F.lit(1)).alias("lines")))
    aggs = [F.sum("units").alias("units"), F.sum("value").alias("value"),
            F.sum("lines").alias("lines")]
    keys = ["StockCode", "CustomerId", "InvoiceNo"]
    out = levels(grain, [(3, keys, aggs), (2, keys[:2], aggs), (1, keys[:1], aggs), (0, [], aggs)],
                 keys)
    return out.select("Level", *keys, F.col("units").cast("long").alias("ReturnedUnits"),
                      money(F.col("value")).alias("ReturnValue"),
                      F.col("lines").cast("long").alias("Lines"))


def cancelled_invoices(ledger: DataFrame, unit_threshold: int = HIGH_VOLUME_UNITS) -> DataFrame:
    inv = invoice_totals(return_rows(ledger))
    return inv.select("InvoiceNo", "InvoiceDate", "CustomerId", "Country",
                      F.col("Lines").cast("long"),
                      (-F.col("Units")).cast("long").alias("ReturnedUnits"),
                      money(-F.col("Value")).alias("ReturnValue"),
                      (-F.col("Units") >= unit_threshold).alias("HighVolume"))


def refund_check(ledger: DataFrame) -> DataFrame:
    """Every returned line with the sale it reverses: the customer's latest earlier order of
    the product, and how much more was refunded than paid then.

    Sales are brought to one row per customer, product and order. The latest one is looked
    up within the day of the return first, then among the last sales of earlier days. So a
    customer who buys and returns one product all the time is spread over as many tasks as
    there are days. Lines without an identified customer or product have no sale.
    """
    key = ["CustomerId", "StockCode"]
    known = (F.col("CustomerId") != UNKNOWN_CUSTOMER) & F.col("StockCode").isNotNull()
    line = F.struct("InvoiceNo", "UnitPrice", (-F.col("Quantity").cast("long")).alias("Units"),
                    (-F.col("Amount")).alias("Value"))
    sales = (order_rows(ledger).filter(known & (F.col("Quantity") > 0))
             .groupBy(*key, "InvoiceDate", "InvoiceNo").agg(F.max("UnitPrice").alias("Price"))
             .select(*key, "InvoiceDate", F.struct("InvoiceDate", "InvoiceNo", "Price").alias("Sale")))
    returned = return_rows(ledger).select(*key, "InvoiceDate", line.alias("Line"))
    moments = (sales.withColumn("Line", F.lit(None).cast(returned.schema["Line"].dataType))
               .unionByName(returned.filter(known), allowMissingColumns=True)
               .withColumn("Day", F.to_date("InvoiceDate")).checkpoint())
    in_day = Window.partitionBy(*key, "Day").orderBy("InvoiceDate")
    earlier_days = Window.partitionBy(*key).orderBy("Day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy(*key, "Day").agg(F.max("Sale").alias("Last"))
            .withColumn("Before", F.max("Last").over(earlier_days)).filter("Before IS NOT NULL"))
    traced = (moments.withColumn("Sale", F.max("Sale").over(in_day)).filter("Line IS NOT NULL")
              .join(days.select(*key, "Day", "Before"), [*key, "Day"], "left")
              .withColumn("Sale", F.coalesce("Sale", "Before")))
    rows = traced.select(*key, "InvoiceDate", "Line", "Sale").unionByName(
        returned.filter(~F.coalesce(known, F.lit(False))), allowMissingColumns=True)
    above = F.col("Line.UnitPrice") - F.col("Sale.Price")
    excess = F.when((above > 0) & (F.col("Line.Units") > 0), F.col("Line.Units") * above).otherwise(0)
    return rows.select(
        "Line.InvoiceNo", "StockCode", "CustomerId", "Line.Units",
        money(F.col("Line.Value")).alias("RefundValue"),
        F.col("Sale.InvoiceNo").alias("SaleInvoiceNo"), F.col("Sale.Price").cast("double").alias("SalePrice"),
        F.datediff(F.to_date("InvoiceDate"), F.to_date("Sale.InvoiceDate")).alias("DaysSinceSale"),
        F.when(F.col("Sale").isNotNull(), money(excess)).alias("ExcessRefund"))


def revenue_loss(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Returned value by country and by RFM segment ('Unscored' when not scored)."""
    inv = invoice_totals(return_rows(ledger))
    seg = scores.select("CustomerId", "Segment")
    tagged = inv.join(seg, "CustomerId", "left").withColumn(
        "Segment", F.coalesce("Segment", F.lit("Unscored")))
    out = None
    for dim in ("Country", "Segment"):
        part = tagged.groupBy(F.col(dim).alias("Value")).agg(
            F.sum(-F.col("Value")).alias("rv"), F.count(F.lit(1)).alias("c"))
        part = part.select(F.lit(dim).alias("Dimension"), "Value",
                           money(F.col("rv")).alias("ReturnValue"),
                           F.col("c").cast("long").alias("Cancellations"))
        out = part if out is None else out.unionByName(part)
    return out


_INV_SQL = LEDGER_SQL + """
, inv AS (SELECT InvoiceNo, OrderType, InvoiceDate, Country, CustomerId, sum(Amount) AS v,
                 sum(Quantity) AS u, count(*) AS lines FROM ledger GROUP BY ALL)
"""

RETURN_KPIS_SQL = _INV_SQL + f"""
, g AS (SELECT count(CASE WHEN OrderType = 'Order' THEN 1 END) AS o,
               count(CASE WHEN OrderType = 'Cancellation' THEN 1 END) AS c,
               coalesce(sum(CASE WHEN OrderType = 'Order' THEN v END), 0) AS gross,
               coalesce(-sum(CASE WHEN OrderType = 'Cancellation' THEN v END), 0) AS lost FROM inv)
SELECT o AS Orders, c AS Cancellations, {sql_ratio('c', 'o + c', 100)} AS ReturnSharePct,
       CAST(round(gross, 2) AS DOUBLE) AS GrossRevenue, CAST(round(lost, 2) AS DOUBLE) AS RevenueLost,
       {sql_ratio('lost', 'gross', 100)} AS RevenueLostPct
FROM g
"""

RETURNS_TREND_SQL = _INV_SQL + f"""
, per AS (SELECT year(InvoiceDate) * 12 + month(InvoiceDate) - 1 AS M,
                 count(CASE WHEN OrderType = 'Cancellation' THEN 1 END) AS c,
                 coalesce(sum(CASE WHEN OrderType = 'Cancellation' THEN -v END), 0) AS rv,
                 count(CASE WHEN OrderType = 'Order' THEN 1 END) AS o,
                 coalesce(sum(CASE WHEN OrderType = 'Order' THEN v END), 0) AS sales FROM inv GROUP BY 1)
, spine AS (SELECT unnest(range(min(M), max(M) + 1)) AS M FROM per)
, f AS (SELECT s.M, coalesce(c, 0) AS c, coalesce(rv, 0) AS rv, coalesce(o, 0) AS o, coalesce(sales, 0) AS sales
        FROM spine s LEFT JOIN per USING (M))
SELECT CAST(floor(M / 12) AS INTEGER) AS Year, CAST(M % 12 + 1 AS INTEGER) AS Month, c AS Cancellations,
       CAST(round(rv, 2) AS DOUBLE) AS ReturnValue, o AS Orders, CAST(round(sales, 2) AS DOUBLE) AS SalesRevenue,
       {sql_ratio('rv', 'sales', 100)} AS ReturnValuePct
FROM f
"""

FREQUENT_RETURNERS_SQL = _INV_SQL + f"""
, per AS (SELECT CustomerId, count(CASE WHEN OrderType = 'Cancellation' THEN 1 END) AS c,
                 count(CASE WHEN OrderType = 'Order' THEN 1 END) AS o,
                 sum(CASE WHEN OrderType = 'Cancellation' THEN -v END) AS rv
          FROM inv WHERE CustomerId <> 'Unknown' GROUP BY 1)
SELECT CustomerId, c AS Cancellations, o AS Orders, {sql_ratio('c', 'o', 100)} AS ReturnRatePct,
       CAST(round(rv, 2) AS DOUBLE) AS ReturnValue
FROM per WHERE c >= 3
"""

RETURN_DRILLDOWN_SQL = LEDGER_SQL + """
SELECT CAST(3 - grouping(StockCode) - grouping(CustomerId) - grouping(InvoiceNo) AS INTEGER) AS Level,
       StockCode, CustomerId, InvoiceNo, CAST(sum(-Quantity) AS BIGINT) AS ReturnedUnits,
       CAST(round(sum(-Amount), 2) AS DOUBLE) AS ReturnValue, count(*) AS Lines
FROM ledger WHERE OrderType = 'Cancellation' GROUP BY ROLLUP (StockCode, CustomerId, InvoiceNo)
"""

CANCELLED_INVOICES_SQL = _INV_SQL + """
SELECT InvoiceNo, InvoiceDate, CustomerId, Country, lines AS Lines, CAST(-u AS BIGINT) AS ReturnedUnits,
       CAST(round(-v, 2) AS DOUBLE) AS ReturnValue, -u >= 100 AS HighVolume
FROM inv WHERE OrderType = 'Cancellation'
"""

REVENUE_LOSS_SQL = RFM_BASE_SQL + """
, ret AS (SELECT InvoiceNo, Country, CustomerId, -sum(Amount) AS rv FROM ledger
          WHERE OrderType = 'Cancellation' GROUP BY ALL)
, t AS (SELECT ret.*, coalesce(r.Segment, 'Unscored') AS Segment FROM ret LEFT JOIN rfm r USING (CustomerId))
SELECT 'Country' AS Dimension, Country AS Value, CAST(round(sum(rv), 2) AS DOUBLE) AS ReturnValue,
       count(*) AS Cancellations FROM t GROUP BY 2
UNION ALL
SELECT 'Segment', Segment, CAST(round(sum(rv), 2) AS DOUBLE), count(*) FROM t GROUP BY 2
"""

REFUND_CHECK_SQL = LEDGER_SQL + """
, sales AS (SELECT CustomerId, StockCode, InvoiceNo, InvoiceDate, max(UnitPrice) AS Price FROM ledger
            WHERE OrderType = 'Order' AND Quantity > 0 AND CustomerId <> 'Unknown' AND StockCode IS NOT NULL
            GROUP BY ALL)
, r AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ledger WHERE OrderType = 'Cancellation')
, m AS (SELECT * FROM (
          SELECT r.id, s.*, row_number() OVER (PARTITION BY r.id ORDER BY s.InvoiceDate DESC, s.InvoiceNo DESC) AS rn
          FROM r JOIN sales s ON s.CustomerId = r.CustomerId AND s.StockCode = r.StockCode
                             AND s.InvoiceDate <= r.InvoiceDate) WHERE rn = 1)
SELECT r.InvoiceNo, r.StockCode, r.CustomerId, CAST(-r.Quantity AS BIGINT) AS Units,
       CAST(round(-r.Amount, 2) AS DOUBLE) AS RefundValue, m.InvoiceNo AS SaleInvoiceNo,
       CAST(m.Price AS DOUBLE) AS SalePrice,
       CAST(date_diff('day', CAST(m.InvoiceDate AS DATE), CAST(r.InvoiceDate AS DATE)) AS INTEGER) AS DaysSinceSale,
       CASE WHEN m.id IS NULL THEN NULL WHEN r.UnitPrice > m.Price AND r.Quantity < 0
            THEN CAST(round(-r.Quantity * (r.UnitPrice - m.Price), 2) AS DOUBLE) ELSE 0 END AS ExcessRefund
FROM r LEFT JOIN m ON m.id = r.id
"""
