"""Stock reports: what the units sold had cost, oldest stock first.

Sold and delivered units of a product are numbered alike, so a sale's cost comes from the
deliveries whose numbers it overlaps. All sales of a month have neighbouring numbers and
count as one stretch, which keeps the join as small as the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports.common import attach, order_rows, ranked
from tillroll.operators.warehouse import LEDGER_SQL


def pound_costs(deliveries: DataFrame, rates: DataFrame) -> DataFrame:
    """Deliveries with ``Cost``, the unit cost in pounds; NULL where it is unknown.

    Euros are changed at the latest rate valid by then. Each rate is listed under every day
    it covers, so that the join has a key.
    """
    end = deliveries.agg(F.max("DeliveredAt").alias("end"))
    # One row per rate: a calendar-sized table.
    spans = attach(rates.withColumn("until", F.lead("ValidFrom").over(Window.orderBy("ValidFrom"))), end)
    days = F.sequence(F.to_date("ValidFrom"), F.to_date(F.coalesce("until", "end")))
    daily = (spans.filter("until IS NOT NULL OR ValidFrom <= end")
             .select("ValidFrom", "until", "GBPPerEUR", F.explode(days).alias("day")))
    euros = F.col("Currency") == "EUR"
    joined = deliveries.withColumn("on", F.when(euros, F.to_date("DeliveredAt"))).join(
        daily, (F.col("on") == F.col("day")) & (F.col("ValidFrom") <= F.col("DeliveredAt"))
        & (F.col("until").isNull() | (F.col("DeliveredAt") < F.col("until"))), "left")
    cost = F.when(euros, F.col("UnitCost") * F.col("GBPPerEUR")).when(F.col("Currency") == "GBP", F.col("UnitCost"))
    return joined.select(*deliveries.columns, cost.alias("Cost"))


def delivered_stretches(deliveries: DataFrame) -> DataFrame:
    """(StockCode, start, end, Cost): which of the product's delivered units each delivery holds.

    Running totals go over all products at once, and each product's own start is taken off.
    """
    kept = deliveries.filter("Units > 0").select(
        F.upper("StockCode").alias("StockCode"), "DeliveredAt", "DeliveryNo", "Units", "Cost")
    running = ranked(kept, [F.col("StockCode"), F.col("DeliveredAt"), F.col("DeliveryNo")],
                     sums={"total": F.col("Units")}).select("StockCode", "Units", "Cost", "total").checkpoint()
    first = running.groupBy("StockCode").agg(F.min(F.col("total") - F.col("Units")).alias("before"))
    return running.join(first, "StockCode").select(
        "StockCode", (F.col("total") - F.col("before") - F.col("Units")).alias("start"),
        (F.col("total") - F.col("before")).alias("end"), "Cost")


def monthly_gross_profit(ledger: DataFrame, deliveries: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue, cost and profit per product and month, each unit costed at the oldest in stock.

    Profit is NULL where the cost of some unit is unknown.
    """
    months = Window.partitionBy("StockCode").orderBy("Year", "Month")
    sold = (order_rows(ledger).filter("Quantity > 0").groupBy("StockCode", "Year", "Month")
            .agg(F.sum("Quantity").alias("Units"), F.sum("Amount").cast("double").alias("Revenue"))
            .withColumn("sold", F.sum("Units").over(months)))
    bought = delivered_stretches(pound_costs(deliveries, rates)).filter("Cost IS NOT NULL")
    bought = bought.withColumnRenamed("StockCode", "code")
    shared = F.least("sold", "end") - F.greatest(F.col("sold") - F.col("Units"), F.col("start"))
    joined = sold.join(bought, (F.col("StockCode") == F.col("code")) & (F.col("start") < F.col("sold"))
                       & (F.col("end") > F.col("sold") - F.col("Units")), "left").withColumn("shared", shared)
    known = joined.groupBy("StockCode", "Year", "Month", "Units", "Revenue").agg(
        F.coalesce(F.sum(F.when(F.col("code").isNotNull(), F.col("shared"))), F.lit(0)).alias("CostedUnits"),
        F.coalesce(F.sum(F.col("shared") * F.col("Cost")), F.lit(0.0)).alias("Cost"))
    return known.select("StockCode", "Year", "Month", "Units", "CostedUnits", "Revenue", "Cost",
                        F.when(F.col("CostedUnits") == F.col("Units"), F.col("Revenue") - F.col("Cost")).alias("Profit"))


# Lists every single unit sold and delivered, and matches them by number.
MONTHLY_GROSS_PROFIT_SQL = LEDGER_SQL + """
, unit_costs AS (
  SELECT upper(d.StockCode) AS StockCode, d.DeliveredAt, d.DeliveryNo, d.Units,
         CASE Currency WHEN 'GBP' THEN UnitCost WHEN 'EUR' THEN UnitCost * r.GBPPerEUR END AS cost
  FROM stock_deliveries d ASOF LEFT JOIN exchange_rates r ON d.DeliveredAt >= r.ValidFrom WHERE d.Units > 0)
, units_in AS (
  SELECT StockCode, cost, row_number() OVER (PARTITION BY StockCode ORDER BY DeliveredAt, DeliveryNo) AS k
  FROM (SELECT *, unnest(range(Units)) AS u FROM unit_costs))
, orders AS (SELECT * FROM ledger WHERE OrderType = 'Order' AND Quantity > 0)
, units_out AS (
  SELECT StockCode, Year, Month, row_number() OVER (PARTITION BY StockCode ORDER BY InvoiceDate) AS k
  FROM (SELECT *, unnest(range(Quantity)) AS u FROM orders))
, matched AS (
  SELECT o.StockCode, Year, Month, count(*) AS Units, count(cost) AS CostedUnits, coalesce(sum(cost), 0) AS Cost
  FROM units_out o LEFT JOIN units_in i ON o.StockCode = i.StockCode AND o.k = i.k GROUP BY ALL)
, revenue AS (SELECT StockCode, Year, Month, CAST(sum(Amount) AS DOUBLE) AS Revenue FROM orders GROUP BY ALL)
SELECT m.StockCode, m.Year, m.Month, Units, CostedUnits, Revenue, Cost,
       CASE WHEN Units = CostedUnits THEN Revenue - Cost END AS Profit
FROM matched m JOIN revenue r ON m.StockCode IS NOT DISTINCT FROM r.StockCode AND m.Year = r.Year AND m.Month = r.Month
"""
