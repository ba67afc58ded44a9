"""Geography reports: country metrics with regions, top-country share, monthly
country trend and the country > product drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_ratio, money, percent
from tillroll.operators.reports.common import (attach, invoice_totals, levels, month_index,
                                               order_rows, sql_ratio, top_k)
from tillroll.operators.warehouse import LEDGER_SQL


def country_metrics(ledger: DataFrame, regions: DataFrame) -> DataFrame:
    inv = invoice_totals(order_rows(ledger))
    per = inv.groupBy("Country").agg(F.sum("Value").alias("rev"), F.count(F.lit(1)).alias("orders"),
                                     F.countDistinct("CustomerId").alias("customers"))
    r = regions.select("Country", "Region").dropDuplicates(["Country"])
    # Both sides hold one row per country.
    per = per.join(r, "Country", "left")
    return per.select("Country", "Region", money(F.col("rev")).alias("Revenue"),
                      F.col("orders").cast("long").alias("Orders"),
                      exact_ratio(F.col("rev"), F.col("orders")).alias("AverageOrderValue"),
                      F.col("customers").cast("long").alias("Customers"))


def top_country_share(ledger: DataFrame, k: int = 5) -> DataFrame:
    per = order_rows(ledger).groupBy("Country").agg(F.sum("Amount").alias("rev"))
    top = top_k(per, [F.col("rev").desc(), F.col("Country").asc()], k)
    top = attach(top, per.agg(F.sum("rev").alias("total")))
    return top.select("Rank", "Country", money(F.col("rev")).alias("Revenue"),
                      percent(F.col("rev"), F.col("total")).alias("SharePct"))


def country_trend(ledger: DataFrame) -> DataFrame:
    """Monthly revenue change per country, every month from its first to its last."""
    rows = order_rows(ledger)
    per = rows.groupBy("Country", month_index(F.col("Year"), F.col("Month")).alias("M")).agg(
        F.sum("Amount").alias("rev"))
    spans = per.groupBy("Country").agg(F.min("M").alias("lo"), F.max("M").alias("hi"))
    spine = spans.select("Country", F.explode(F.sequence("lo", "hi")).alias("M"))
    zero = F.lit(0).cast(per.schema["rev"].dataType)
    full = spine.join(per, ["Country", "M"], "left").withColumn("rev", F.coalesce("rev", zero))
    prev = F.lag("rev").over(Window.partitionBy("Country").orderBy("M"))
    full = full.withColumn("prev", prev)
    trend = (F.when(F.col("prev").isNull(), None)
             .when(F.col("rev") > F.col("prev"), "up")
             .when(F.col("rev") < F.col("prev"), "down").otherwise("flat"))
    return full.select(
        "Country", (F.floor(F.col("M") / 12)).cast("int").alias("Year"),
        (F.col("M") % 12 + 1).cast("int").alias("Month"),
        money(F.col("rev")).alias("Revenue"), money(F.col("prev")).alias("PrevRevenue"),
        F.when(F.col("prev") != 0, exact_ratio(F.col("rev") - F.col("prev"), F.col("prev"), 100)
               ).alias("ChangePct"),
        trend.alias("Trend"))


def geo_drilldown(ledger: DataFrame) -> DataFrame:
    """Revenue Country > StockCode with subtotals; the data has no city level."""
    rows = order_rows(ledger)
    grain = (rows.groupBy("Country", "StockCode", "InvoiceNo", "CustomerId")
             .agg(F.sum("Amount").alias("rev"), F.sum("Quantity").alias("units")))
    aggs = [F.sum("rev").alias("rev"), F.sum("units").alias("units"),
            F.countDistinct("InvoiceNo").alias("orders")]
    keys = ["Country", "StockCode"]
    out = levels(grain, [(2, keys, aggs), (1, keys[:1], aggs), (0, [], aggs)], keys)
    custs = levels(grain.select("Country", "StockCode", "CustomerId").distinct(),
                   [(2, keys, [F.count(F.lit(1)).alias("customers")]),
                    (1, keys[:1], [F.countDistinct("CustomerId").alias("customers")]),
                    (0, [], [F.countDistinct("CustomerId").alias("customers")])], keys)
    # Keys may be NULL in the data and are NULL on subtotal rows: match null-safely.
    cond = ((out.Level == custs.Level) & out.Country.eqNullSafe(custs.Country)
            & out.StockCode.eqNullSafe(custs.StockCode))
    out = out.join(custs, cond).select(out.Level, out.Country, out.StockCode,
                                       "rev", "units", "orders", "customers")
    return out.select("Level", *keys, money(F.col("rev")).alias("Revenue"),
                      F.col("units").cast("long").alias("Units"),
                      F.col("orders").cast("long").alias("Orders"),
                      F.col("customers").cast("long").alias("Customers"))


COUNTRY_METRICS_SQL = LEDGER_SQL + f"""
, inv AS (SELECT InvoiceNo, Country, CustomerId, sum(Amount) AS v FROM ledger WHERE OrderType = 'Order' GROUP BY ALL)
, per AS (SELECT Country, sum(v) AS rev, count(*) AS orders, count(DISTINCT CustomerId) AS customers FROM inv GROUP BY 1)
SELECT p.Country, r.Region, CAST(round(rev, 2) AS DOUBLE) AS Revenue, orders AS Orders,
       {sql_ratio('rev', 'orders')} AS AverageOrderValue, customers AS Customers
FROM per p LEFT JOIN country_regions r ON r.Country = p.Country
"""

TOP_COUNTRY_SHARE_SQL = LEDGER_SQL + f"""
, per AS (SELECT Country, sum(Amount) AS rev FROM ledger WHERE OrderType = 'Order' GROUP BY 1)
, top AS (SELECT * FROM per ORDER BY rev DESC, Country LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, Country) AS INTEGER) AS Rank, Country,
       CAST(round(rev, 2) AS DOUBLE) AS Revenue, {sql_ratio('rev', '(SELECT sum(rev) FROM per)', 100)} AS SharePct
FROM top
"""

COUNTRY_TREND_SQL = LEDGER_SQL + f"""
, per AS (SELECT Country, Year * 12 + Month - 1 AS M, sum(Amount) AS rev FROM ledger WHERE OrderType = 'Order' GROUP BY 1, 2)
, spans AS (SELECT Country, unnest(range(min(M), max(M) + 1)) AS M FROM per GROUP BY 1)
, f AS (SELECT s.Country, s.M, coalesce(p.rev, 0) AS rev FROM spans s LEFT JOIN per p USING (Country, M))
, l AS (SELECT *, lag(rev) OVER (PARTITION BY Country ORDER BY M) AS prev FROM f)
SELECT Country, CAST(floor(M / 12) AS INTEGER) AS Year, CAST(M % 12 + 1 AS INTEGER) AS Month,
       CAST(round(rev, 2) AS DOUBLE) AS Revenue, CAST(round(prev, 2) AS DOUBLE) AS PrevRevenue,
       {sql_ratio('rev - prev', 'prev', 100)} AS ChangePct,
       CASE WHEN prev IS NULL THEN NULL WHEN rev > prev THEN 'up' WHEN rev < prev THEN 'down' ELSE 'flat' END AS Trend
FROM l
"""

GEO_DRILLDOWN_SQL = LEDGER_SQL + """
SELECT CAST(2 - grouping(Country) - grouping(StockCode) AS INTEGER) AS Level, Country, StockCode,
       CAST(round(sum(Amount), 2) AS DOUBLE) AS Revenue, CAST(sum(Quantity) AS BIGINT) AS Units,
       count(DISTINCT InvoiceNo) AS Orders, count(DISTINCT CustomerId) AS Customers
FROM ledger WHERE OrderType = 'Order' GROUP BY ROLLUP (Country, StockCode)
"""
