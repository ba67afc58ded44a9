"""Product reports: performance, return rate, costs and margin, Pareto, drill-down,
price anomalies.

Codes are the ledger's upper-cased StockCode. Per-product aggregates are
partial (map-side) so a best-selling product is one small group, and global
rankings use the range-partitioned ``ranked`` helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_ratio, money, percent
from tillroll.operators.reports.common import (ORDER, attach, levels,
                                               order_rows, ranked, sql_ratio, top_k)
from tillroll.operators.reports.sales import product_totals
from tillroll.operators.warehouse import LEDGER_SQL

# A line is far below a product's usual price below this share of its median.
LOW_PRICE_FRACTION = 0.5
# Cost rows in this currency apply (invoice prices are in GBP).
COST_CURRENCY = "GBP"
COST = "decimal(18,6)"


def product_performance(ledger: DataFrame) -> DataFrame:
    per = product_totals(ledger)
    per = attach(per, per.agg(F.sum("rev").alias("total")))
    return per.select("StockCode", F.col("units").cast("long").alias("Units"),
                      money(F.col("rev")).alias("Revenue"),
                      percent(F.col("rev"), F.col("total")).alias("RevenueSharePct"))


def product_return_rate(ledger: DataFrame) -> DataFrame:
    """Returned over sold units per code, ranked (NULL rates last, ties by code)."""
    is_order = F.col("OrderType") == ORDER
    per = ledger.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(is_order, F.col("Quantity"))), F.lit(0)).cast("long").alias("SoldUnits"),
        F.coalesce(-F.sum(F.when(~is_order, F.col("Quantity"))), F.lit(0)).cast("long")
        .alias("ReturnedUnits"))
    per = per.withColumn("ReturnRate", F.when(
        F.col("SoldUnits") > 0, F.col("ReturnedUnits").cast("double") / F.col("SoldUnits")))
    out = ranked(per, [F.col("ReturnRate").desc_nulls_last(), F.col("StockCode").asc()])
    return out.select("Rank", "StockCode", "SoldUnits", "ReturnedUnits", "ReturnRate")


def applicable_costs(costs: DataFrame) -> DataFrame:
    """Cost rows that apply: GBP with a known cost, code upper-cased and trimmed."""
    return (costs.filter((F.col("Currency") == COST_CURRENCY) & F.col("UnitCost").isNotNull())
            .select(F.upper(F.trim("StockCode")).alias("StockCode"), "UnitCost", "ValidFrom"))


def current_product_costs(costs: DataFrame) -> DataFrame:
    """The cost in force now per code: the latest change, ties to the smallest cost."""
    c = applicable_costs(costs)
    g = c.groupBy("StockCode").agg(
        F.max(F.struct("ValidFrom", (-F.col("UnitCost")).alias("neg"))).alias("x"),
        F.count(F.lit(1)).alias("Changes"))
    return g.select("StockCode", (-F.col("x.neg") + F.lit(0.0)).alias("UnitCost"),
                    F.col("x.ValidFrom").alias("ValidFrom"), F.col("Changes").cast("long"))


def cost_intervals(costs: DataFrame) -> DataFrame:
    """Per code, each cost with the interval [ValidFrom, ValidTo) it is in force.

    Rows with the same ValidFrom keep the smallest cost; costs are converted
    through their shortest decimal text so margins are exact decimals.
    """
    c = (applicable_costs(costs).groupBy("StockCode", "ValidFrom")
         .agg(F.min("UnitCost").alias("UnitCost")))
    nxt = F.lead("ValidFrom").over(Window.partitionBy("StockCode").orderBy("ValidFrom"))
    return c.select("StockCode", "ValidFrom", nxt.alias("ValidTo"),
                    F.col("UnitCost").cast("string").cast(COST).alias("UnitCost"))


def product_margin(ledger: DataFrame, costs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by margin, costing each line at the cost in force when sold.

    Order rows are first summed per (code, time), then joined to the cost
    intervals of their code: an equi-join on the code with the interval as an
    extra condition, so each row meets only its own code's few cost rows.
    """
    rows = (order_rows(ledger).groupBy("StockCode", "InvoiceDate")
            .agg(F.sum("Amount").alias("rev"), F.sum("Quantity").alias("units")))
    iv = cost_intervals(costs)
    cond = ((rows.StockCode == iv.StockCode) & (rows.InvoiceDate >= iv.ValidFrom)
            & (iv.ValidTo.isNull() | (rows.InvoiceDate < iv.ValidTo)))
    costed = rows.join(iv, cond).select(rows.StockCode, "rev",
                                        (F.col("units") * F.col("UnitCost")).alias("cost"))
    per = costed.groupBy("StockCode").agg(F.sum("rev").alias("rev"), F.sum("cost").alias("cost"))
    per = per.withColumn("margin", F.col("rev") - F.col("cost"))
    top = top_k(per, [F.col("margin").desc(), F.col("StockCode").asc()], k)
    return top.select("Rank", "StockCode", money(F.col("rev")).alias("Revenue"),
                      money(F.col("cost")).alias("Cost"), money(F.col("margin")).alias("Margin"),
                      F.when(F.col("rev") != 0, exact_ratio(F.col("margin"), F.col("rev"), 100, scale=6)
                             ).alias("MarginPct"))


def product_pareto(ledger: DataFrame) -> DataFrame:
    """Cumulative revenue share by rank; InTop80 marks the fewest products reaching 80%."""
    per = product_totals(ledger)
    out = ranked(per, [F.col("rev").desc(), F.col("StockCode").asc()], sums={"cum": F.col("rev")})
    out = attach(out, per.agg(F.sum("rev").alias("total")))
    before = F.col("cum") - F.col("rev")
    return out.select("Rank", "StockCode", money(F.col("rev")).alias("Revenue"),
                      percent(F.col("cum"), F.col("total")).alias("CumulativeSharePct"),
                      (before * 5 < F.col("total") * 4).alias("InTop80"))


def with_region(ledger: DataFrame, regions: DataFrame, fallback_to_country: bool) -> DataFrame:
    """Add Region from the country table (one row per country, so it is broadcast)."""
    r = regions.select("Country", "Region").dropDuplicates(["Country"])
    out = ledger.join(F.broadcast(r), "Country", "left")
    if fallback_to_country:
        out = out.withColumn("Region", F.coalesce("Region", "Country"))
    return out


def product_drilldown(ledger: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue StockCode > Region > CustomerId with subtotals and a grand total."""
    rows = order_rows(ledger)
    grain = (rows.groupBy("StockCode", "Country", "CustomerId", "InvoiceNo")
             .agg(F.sum("Amount").alias("rev"), F.sum("Quantity").alias("units")))
    grain = with_region(grain, regions, fallback_to_country=True)
    aggs = [F.sum("rev").alias("rev"), F.sum("units").alias("units"),
            F.countDistinct("InvoiceNo").alias("orders")]
    keys = ["StockCode", "Region", "CustomerId"]
    out = levels(grain, [(3, keys, aggs), (2, keys[:2], aggs), (1, keys[:1], aggs), (0, [], aggs)],
                 keys)
    return out.select("Level", *keys, money(F.col("rev")).alias("Revenue"),
                      F.col("units").cast("long").alias("Units"),
                      F.col("orders").cast("long").alias("Orders"))


def median_prices(rows: DataFrame) -> DataFrame:
    """Exact median UnitPrice per code (mean of the middle two for an even count).

    Computed from a (code, price) histogram: products sell at few distinct
    prices, so even a product with a huge number of lines is a short sorted
    list here.
    """
    hist = rows.groupBy("StockCode", "UnitPrice").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("StockCode").orderBy("UnitPrice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("StockCode")))
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    g = hist.groupBy("StockCode").agg(
        F.min(F.when(F.col("cum") >= lo_pos, F.col("UnitPrice"))).alias("lo"),
        F.min(F.when(F.col("cum") >= hi_pos, F.col("UnitPrice"))).alias("hi"))
    return g.select("StockCode", ((F.col("lo") + F.col("hi")) / 2).alias("MedianPrice"))


def low_price_lines(ledger: DataFrame, fraction: float = LOW_PRICE_FRACTION) -> DataFrame:
    """Order rows priced below ``fraction`` of their code's median, with the shortfall."""
    rows = order_rows(ledger)
    med = median_prices(rows)
    j = rows.join(med, "StockCode")
    frac = F.lit(str(fraction)).cast("decimal(10,6)")
    hit = j.filter(F.col("UnitPrice") < frac * F.col("MedianPrice"))
    return hit.select("InvoiceNo", "StockCode", "Quantity",
                      F.col("UnitPrice").cast("double").alias("UnitPrice"),
                      F.col("MedianPrice").cast("double").alias("MedianPrice"),
                      ((F.col("MedianPrice") - F.col("UnitPrice")) * F.col("Quantity"))
                      .cast("double").alias("Shortfall"))


def approx_price_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per code from mergeable quantile sketches.

    Rank error is at most Rows / accuracy, well inside 1% for the default.
    """
    rows = order_rows(ledger)
    return rows.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.percentile_approx(F.col("UnitPrice").cast("double"), 0.5, accuracy).alias("ApproxMedian"))


_PRODUCT_SQL = LEDGER_SQL + """
, pt AS (SELECT StockCode, sum(Amount) AS rev, sum(Quantity) AS units FROM ledger
         WHERE OrderType = 'Order' GROUP BY 1)
"""

PRODUCT_PERFORMANCE_SQL = _PRODUCT_SQL + f"""
SELECT StockCode, CAST(units AS BIGINT) AS Units, CAST(round(rev, 2) AS DOUBLE) AS Revenue,
       {sql_ratio('rev', '(SELECT sum(rev) FROM pt)', 100)} AS RevenueSharePct
FROM pt
"""

PRODUCT_RETURN_RATE_SQL = LEDGER_SQL + """
, p AS (SELECT StockCode,
               CAST(coalesce(sum(CASE WHEN OrderType = 'Order' THEN Quantity END), 0) AS BIGINT) AS SoldUnits,
               CAST(coalesce(-sum(CASE WHEN OrderType = 'Cancellation' THEN Quantity END), 0) AS BIGINT) AS ReturnedUnits
        FROM ledger GROUP BY 1)
, r AS (SELECT *, CASE WHEN SoldUnits > 0 THEN CAST(ReturnedUnits AS DOUBLE) / SoldUnits END AS ReturnRate FROM p)
SELECT CAST(row_number() OVER (ORDER BY ReturnRate DESC NULLS LAST, StockCode) AS INTEGER) AS Rank,
       StockCode, SoldUnits, ReturnedUnits, ReturnRate
FROM r
"""

CURRENT_PRODUCT_COSTS_SQL = """
WITH c AS (SELECT upper(trim(StockCode)) AS StockCode, UnitCost, timezone('UTC', ValidFrom) AS ValidFrom
           FROM product_costs WHERE Currency = 'GBP' AND UnitCost IS NOT NULL)
SELECT StockCode, arg_min(UnitCost, (-epoch_us(ValidFrom), UnitCost)) AS UnitCost, max(ValidFrom) AS ValidFrom,
       count(*) AS Changes
FROM c GROUP BY 1
"""

PRODUCT_MARGIN_SQL = LEDGER_SQL + f"""
, c AS (SELECT upper(trim(StockCode)) AS StockCode, timezone('UTC', ValidFrom) AS ValidFrom,
               CAST(CAST(min(UnitCost) AS VARCHAR) AS DECIMAL(18,6)) AS UnitCost
        FROM product_costs WHERE Currency = 'GBP' AND UnitCost IS NOT NULL GROUP BY 1, 2)
, iv AS (SELECT *, lead(ValidFrom) OVER (PARTITION BY StockCode ORDER BY ValidFrom) AS ValidTo FROM c)
, costed AS (SELECT l.StockCode, l.Amount AS rev, l.Quantity * iv.UnitCost AS cost
             FROM ledger l JOIN iv ON l.StockCode = iv.StockCode AND l.InvoiceDate >= iv.ValidFrom
                  AND (iv.ValidTo IS NULL OR l.InvoiceDate < iv.ValidTo)
             WHERE l.OrderType = 'Order')
, per AS (SELECT StockCode, sum(rev) AS rev, sum(cost) AS cost, sum(rev) - sum(cost) AS margin FROM costed GROUP BY 1)
, top AS (SELECT * FROM per ORDER BY margin DESC, StockCode LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY margin DESC, StockCode) AS INTEGER) AS Rank, StockCode,
       CAST(round(rev, 2) AS DOUBLE) AS Revenue, CAST(round(cost, 2) AS DOUBLE) AS Cost,
       CAST(round(margin, 2) AS DOUBLE) AS Margin,
       {sql_ratio('margin', 'rev', 100, 6)} AS MarginPct
FROM top
"""

PRODUCT_PARETO_SQL = _PRODUCT_SQL + f"""
, r AS (SELECT StockCode, rev, row_number() OVER (ORDER BY rev DESC, StockCode) AS Rank,
               sum(rev) OVER (ORDER BY rev DESC, StockCode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
        FROM pt)
SELECT CAST(Rank AS INTEGER) AS Rank, StockCode, CAST(round(rev, 2) AS DOUBLE) AS Revenue,
       {sql_ratio('cum', '(SELECT sum(rev) FROM pt)', 100)} AS CumulativeSharePct,
       (cum - rev) * 5 < (SELECT sum(rev) FROM pt) * 4 AS InTop80
FROM r
"""

PRODUCT_DRILLDOWN_SQL = LEDGER_SQL + """
, o AS (SELECT l.StockCode, coalesce(r.Region, l.Country) AS Region, l.CustomerId, l.InvoiceNo, l.Amount, l.Quantity
        FROM ledger l LEFT JOIN country_regions r ON r.Country = l.Country WHERE l.OrderType = 'Order')
SELECT CAST(3 - grouping(StockCode) - grouping(Region) - grouping(CustomerId) AS INTEGER) AS Level,
       StockCode, Region, CustomerId, CAST(round(sum(Amount), 2) AS DOUBLE) AS Revenue,
       CAST(sum(Quantity) AS BIGINT) AS Units, count(DISTINCT InvoiceNo) AS Orders
FROM o GROUP BY ROLLUP (StockCode, Region, CustomerId)
"""

LOW_PRICE_LINES_SQL = LEDGER_SQL + """
, o AS (SELECT * FROM ledger WHERE OrderType = 'Order')
, m AS (SELECT StockCode, CAST(median(UnitPrice) AS DECIMAL(18,4)) AS MedianPrice FROM o GROUP BY 1)
SELECT o.InvoiceNo, o.StockCode, o.Quantity, CAST(o.UnitPrice AS DOUBLE) AS UnitPrice,
       CAST(m.MedianPrice AS DOUBLE) AS MedianPrice,
       CAST((m.MedianPrice - o.UnitPrice) * o.Quantity AS DOUBLE) AS Shortfall
FROM o JOIN m USING (StockCode) WHERE o.UnitPrice < 0.5 * m.MedianPrice
"""
