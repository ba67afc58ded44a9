"""Forecasting and seasonality: linear-trend forecast, seasonality indices,
demand peaks, additive decomposition, demand heatmap and per-product season.

Series are small after aggregation (one row per day, month or product-month),
so windows over them are cheap; the heavy work is the partial aggregation of
ledger rows that produces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports.common import attach, month_index, order_rows
from tillroll.operators.reports.sales import daily_revenue
from tillroll.operators.warehouse import LEDGER_SQL

FORECAST_DAYS = 90
BAND_Z = 1.96


def _weekday(day: F.Column) -> F.Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def daily_series(ledger: DataFrame) -> DataFrame:
    """Day, t (days since the first day), y (gross order revenue as double), weekday."""
    d = daily_revenue(ledger)
    first = d.agg(F.min("Day").alias("first"))
    d = attach(d, first)
    return d.select("Day", F.datediff("Day", "first").alias("t"),
                    F.col("rev").cast("double").alias("y"), _weekday(F.col("Day")).alias("k"))


def revenue_forecast(ledger: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Daily forecast for ``days`` days: OLS trend plus weekday effect, 95% band."""
    s = daily_series(ledger)
    fit = s.agg(F.regr_intercept("y", "t").alias("a"), F.regr_slope("y", "t").alias("b"),
                F.max("t").alias("last_t"), F.max("Day").alias("last_day"))
    r = attach(s, fit).withColumn("r0", F.col("y") - F.col("a") - F.col("b") * F.col("t"))
    effects = r.groupBy("k").agg(F.avg("r0").alias("w"))
    resid = r.join(F.broadcast(effects), "k").withColumn("e", F.col("r0") - F.col("w"))
    spread = resid.agg(F.stddev_pop("e").alias("s"))
    params = attach(fit, spread)
    future = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("Horizon"))
    future = future.withColumn("Day", F.date_add("last_day", F.col("Horizon"))).withColumn(
        "k", _weekday(F.col("Day")))
    future = future.join(F.broadcast(effects), "k", "left")
    fc = F.col("a") + F.col("b") * (F.col("last_t") + F.col("Horizon")) + F.col("w")
    return future.select("Day", F.col("Horizon").cast("int"), fc.alias("Forecast"),
                         (fc - BAND_Z * F.col("s")).alias("Lower"),
                         (fc + BAND_Z * F.col("s")).alias("Upper"))


def seasonality_index(ledger: DataFrame) -> DataFrame:
    s = daily_series(ledger)
    mean = s.agg(F.avg("y").alias("m"))
    out = None
    for kind, period in (("month", F.month("Day")), ("weekday", F.col("k"))):
        g = s.groupBy(period.cast("int").alias("Period")).agg(
            F.count(F.lit(1)).alias("Days"), F.avg("y").alias("MeanRevenue"))
        g = attach(g, mean).select(F.lit(kind).alias("Kind"), "Period", F.col("Days").cast("long"),
                                   "MeanRevenue", (F.col("MeanRevenue") / F.col("m")).alias("Index"))
        out = g if out is None else out.unionByName(g)
    return out


def product_months(ledger: DataFrame) -> DataFrame:
    """Units per (StockCode, Year, Month) over order rows."""
    return (order_rows(ledger).groupBy("StockCode", "Year", "Month")
            .agg(F.sum("Quantity").alias("Units")))


def demand_peaks(ledger: DataFrame, k: int = 3) -> DataFrame:
    """Each product's ``k`` highest-volume months (ties to the earlier month)."""
    pm = product_months(ledger).filter(F.col("Units") > 0)
    w = Window.partitionBy("StockCode").orderBy(F.col("Units").desc(), "Year", "Month")
    return (pm.withColumn("Rank", F.row_number().over(w).cast("int")).filter(F.col("Rank") <= k)
            .select("StockCode", "Rank", "Year", "Month", F.col("Units").cast("long")))


def monthly_series(ledger: DataFrame) -> DataFrame:
    rows = order_rows(ledger)
    per = rows.groupBy(month_index(F.col("Year"), F.col("Month")).alias("M")).agg(
        F.sum("Amount").alias("rev"))
    b = per.agg(F.min("M").alias("lo"), F.max("M").alias("hi"))
    spine = b.select(F.explode(F.sequence("lo", "hi")).alias("M"))
    return spine.join(per, "M", "left").select(
        "M", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("y"))


def seasonal_decomposition(ledger: DataFrame) -> DataFrame:
    """Additive decomposition: centred 2x12 moving-average trend, season, residual."""
    s = monthly_series(ledger)
    # One row per calendar month: the unpartitioned window spans a few dozen rows.
    w = Window.orderBy("M")
    inner = w.rowsBetween(-5, 5)
    edge = F.lag("y", 6).over(w) + F.lead("y", 6).over(w)
    trend = F.when(edge.isNotNull(), edge / 24 + F.sum("y").over(inner) / 12)
    s = s.withColumn("Trend", trend).withColumn("moy", (F.col("M") % 12 + 1).cast("int"))
    raw = (s.filter(F.col("Trend").isNotNull()).groupBy("moy")
           .agg(F.avg(F.col("y") - F.col("Trend")).alias("raw")))
    raw = attach(raw, raw.agg(F.avg("raw").alias("mr"))).select(
        "moy", (F.col("raw") - F.col("mr")).alias("Season"))
    out = s.join(F.broadcast(raw), "moy", "left")
    return out.select((F.floor(F.col("M") / 12)).cast("int").alias("Year"),
                      F.col("moy").alias("Month"), F.col("y").alias("Revenue"), "Trend", "Season",
                      (F.col("y") - F.col("Trend") - F.col("Season")).alias("Residual"))


def demand_heatmap(ledger: DataFrame) -> DataFrame:
    """Units by month and category (the product model)."""
    return (order_rows(ledger).groupBy("Year", "Month", F.col("ProductModel").alias("Category"))
            .agg(F.sum("Quantity").cast("long").alias("Units")))


def product_seasonality(ledger: DataFrame) -> DataFrame:
    """Month-of-year demand index per product over the ledger's whole month span.

    The product x month grid is never built: a product's mean over months of
    m is its units in those months over the number of span months of m, and
    the overall mean is its total over the span length.
    """
    rows = order_rows(ledger)
    m = month_index(F.col("Year"), F.col("Month"))
    span = rows.agg(F.min(m).alias("lo"), F.max(m).alias("hi"))
    moys = (span.select(F.explode(F.sequence("lo", "hi")).alias("M"))
            .groupBy((F.col("M") % 12 + 1).cast("int").alias("MonthOfYear"))
            .agg(F.count(F.lit(1)).cast("int").alias("Months")))
    span_info = attach(span.select((F.col("hi") - F.col("lo") + 1).alias("span")),
                       moys.agg(F.collect_list(F.struct("MonthOfYear", "Months")).alias("moys")))
    per = rows.groupBy("StockCode", (F.col("Month")).cast("int").alias("MonthOfYear")).agg(
        F.sum("Quantity").alias("u"))
    totals = per.groupBy("StockCode").agg(F.sum("u").alias("total")).filter(F.col("total") > 0)
    grid = attach(totals, span_info).select(
        "StockCode", "total", "span", F.explode("moys").alias("x")).select(
        "StockCode", "total", "span", "x.MonthOfYear", "x.Months")
    g = grid.join(per, ["StockCode", "MonthOfYear"], "left")
    mean_m = F.coalesce(F.col("u"), F.lit(0)).cast("double") / F.col("Months")
    overall = F.col("total").cast("double") / F.col("span")
    return g.select("StockCode", "MonthOfYear", "Months", (mean_m / overall).alias("Index"))


_DAILY_SQL = LEDGER_SQL + """
, inv AS (SELECT InvoiceNo, InvoiceDate, sum(Amount) AS v FROM ledger WHERE OrderType = 'Order' GROUP BY ALL)
, per AS (SELECT CAST(InvoiceDate AS DATE) AS Day, sum(v) AS rev, count(*) AS orders FROM inv GROUP BY 1)
, spine AS (SELECT CAST(unnest(range(min(Day), max(Day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS Day FROM per)
, daily AS (SELECT s.Day, coalesce(p.rev, 0) AS rev, coalesce(p.orders, 0) AS orders,
                   CAST(date_diff('day', (SELECT min(Day) FROM per), s.Day) AS DOUBLE) AS t,
                   CAST(coalesce(p.rev, 0) AS DOUBLE) AS y, isodow(s.Day) AS k
            FROM spine s LEFT JOIN per p USING (Day))
"""

REVENUE_TREND_SQL = _DAILY_SQL + """
SELECT Day, CAST(round(rev, 2) AS DOUBLE) AS Revenue, CAST(orders AS BIGINT) AS Orders FROM daily
"""

REVENUE_FORECAST_SQL = _DAILY_SQL + """
, fit AS (SELECT regr_intercept(y, t) AS a, regr_slope(y, t) AS b, max(t) AS last_t, max(Day) AS last_day FROM daily)
, r AS (SELECT d.*, y - a - b * t AS r0 FROM daily d, fit)
, eff AS (SELECT k, avg(r0) AS w FROM r GROUP BY k)
, s AS (SELECT stddev_pop(r0 - w) AS s FROM r JOIN eff USING (k))
, fut AS (SELECT h AS Horizon, CAST(last_day + h * INTERVAL 1 DAY AS DATE) AS Day FROM fit, range(1, 91) t(h))
SELECT f.Day, CAST(f.Horizon AS INTEGER) AS Horizon, a + b * (last_t + f.Horizon) + w AS Forecast,
       a + b * (last_t + f.Horizon) + w - 1.96 * s AS Lower, a + b * (last_t + f.Horizon) + w + 1.96 * s AS Upper
FROM fut f JOIN eff e ON e.k = isodow(f.Day), fit, s
"""

SEASONALITY_INDEX_SQL = _DAILY_SQL + """
SELECT 'month' AS Kind, CAST(month(Day) AS INTEGER) AS Period, count(*) AS Days, avg(y) AS MeanRevenue,
       avg(y) / (SELECT avg(y) FROM daily) AS Index FROM daily GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(k AS INTEGER), count(*), avg(y), avg(y) / (SELECT avg(y) FROM daily) FROM daily GROUP BY 2
"""

DEMAND_PEAKS_SQL = LEDGER_SQL + """
, pm AS (SELECT StockCode, Year, Month, sum(Quantity) AS Units FROM ledger WHERE OrderType = 'Order' GROUP BY 1, 2, 3)
, r AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY Units DESC, Year, Month) AS Rank
        FROM pm WHERE Units > 0)
SELECT StockCode, CAST(Rank AS INTEGER) AS Rank, Year, Month, CAST(Units AS BIGINT) AS Units FROM r WHERE Rank <= 3
"""

SEASONAL_DECOMPOSITION_SQL = LEDGER_SQL + """
, per AS (SELECT Year * 12 + Month - 1 AS M, sum(Amount) AS rev FROM ledger WHERE OrderType = 'Order' GROUP BY 1)
, spine AS (SELECT unnest(range(min(M), max(M) + 1)) AS M FROM per)
, s AS (SELECT M, CAST(coalesce(rev, 0) AS DOUBLE) AS y FROM spine LEFT JOIN per USING (M))
, t AS (SELECT M, y, CASE WHEN lag(y, 6) OVER w IS NOT NULL AND lead(y, 6) OVER w IS NOT NULL
                         THEN (lag(y, 6) OVER w + lead(y, 6) OVER w) / 24
                              + sum(y) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12 END AS Trend
        FROM s WINDOW w AS (ORDER BY M))
, raw AS (SELECT M % 12 + 1 AS moy, avg(y - Trend) AS raw FROM t WHERE Trend IS NOT NULL GROUP BY 1)
, season AS (SELECT moy, raw - (SELECT avg(raw) FROM raw) AS Season FROM raw)
SELECT CAST(floor(M / 12) AS INTEGER) AS Year, CAST(M % 12 + 1 AS INTEGER) AS Month, y AS Revenue, Trend, Season,
       y - Trend - Season AS Residual
FROM t LEFT JOIN season ON season.moy = t.M % 12 + 1
"""

DEMAND_HEATMAP_SQL = LEDGER_SQL + """
SELECT Year, Month, ProductModel AS Category, CAST(sum(Quantity) AS BIGINT) AS Units
FROM ledger WHERE OrderType = 'Order' GROUP BY 1, 2, 3
"""

PRODUCT_SEASONALITY_SQL = LEDGER_SQL + """
, o AS (SELECT StockCode, Year * 12 + Month - 1 AS M, Quantity FROM ledger WHERE OrderType = 'Order')
, span AS (SELECT unnest(range(min(M), max(M) + 1)) AS M FROM o)
, moys AS (SELECT M % 12 + 1 AS MonthOfYear, count(*) AS Months FROM span GROUP BY 1)
, tot AS (SELECT StockCode, sum(Quantity) AS total FROM o GROUP BY 1 HAVING sum(Quantity) > 0)
, per AS (SELECT StockCode, M % 12 + 1 AS MonthOfYear, sum(Quantity) AS u FROM o GROUP BY 1, 2)
SELECT t.StockCode, CAST(m.MonthOfYear AS INTEGER) AS MonthOfYear, CAST(m.Months AS INTEGER) AS Months,
       (CAST(coalesce(p.u, 0) AS DOUBLE) / m.Months) / (CAST(t.total AS DOUBLE) / (SELECT count(*) FROM span)) AS Index
FROM tot t CROSS JOIN moys m LEFT JOIN per p ON p.StockCode = t.StockCode AND p.MonthOfYear = m.MonthOfYear
"""
