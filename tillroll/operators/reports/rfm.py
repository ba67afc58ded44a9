"""RFM: recency, frequency and monetary scores, segments and the score matrix.

Cut points are exact: for each metric, c_k is the smallest value v such that
at least 20k% of customers have the metric at most v. They are found from a
histogram of metric values with a global running count (range-partitioned,
never one task), then broadcast to every customer as a one-row table. A
global ``ntile`` would instead put every customer into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money, percent
from tillroll.operators.reports.common import attach, customer_orders, ranked, sql_ratio
from tillroll.operators.warehouse import LEDGER_SQL

SEGMENTS = ["VIP", "Loyal", "At risk", "Churned", "Occasional"]
QUINTILES = 5


def cut_points(df: DataFrame, metric: str, prefix: str) -> DataFrame:
    """One row with ``{prefix}1..4``: the exact 20/40/60/80% cut points of ``metric``."""
    hist = df.groupBy(F.col(metric).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    cum = ranked(hist, [F.col("v").asc()], name="__r", sums={"cum": F.col("c")})
    cum = attach(cum, hist.agg(F.sum("c").alias("N")))
    return cum.agg(*[F.min(F.when(F.col("cum") * QUINTILES >= F.col("N") * k, F.col("v")))
                     .alias(f"{prefix}{k}") for k in range(1, QUINTILES)])


def _above(value: str, prefix: str) -> F.Column:
    n = F.lit(0)
    for k in range(1, QUINTILES):
        n = n + F.when(F.col(value) > F.col(f"{prefix}{k}"), 1).otherwise(0)
    return n


def rfm_scores(ledger: DataFrame) -> DataFrame:
    orders = customer_orders(ledger)
    as_of = ledger.agg(F.date_add(F.to_date(F.max("InvoiceDate")), 1).alias("as_of"))
    per = orders.groupBy("CustomerId").agg(
        F.max("InvoiceDate").alias("last"), F.count(F.lit(1)).alias("Frequency"),
        F.sum("Value").alias("mon"))
    per = attach(per, as_of).withColumn(
        "RecencyDays", F.datediff(F.col("as_of"), F.to_date("last")).cast("int"))
    # One row per customer, read three times for cut points and once to score.
    per = per.checkpoint()
    for metric, prefix in (("RecencyDays", "r"), ("Frequency", "f"), ("mon", "m")):
        per = attach(per, cut_points(per, metric, prefix))
    scored = per.select(
        "CustomerId", "RecencyDays", F.col("Frequency").cast("long"), "mon",
        (5 - _above("RecencyDays", "r")).cast("int").alias("RScore"),
        (1 + _above("Frequency", "f")).cast("int").alias("FScore"),
        (1 + _above("mon", "m")).cast("int").alias("MScore"))
    r, f, m = F.col("RScore"), F.col("FScore"), F.col("MScore")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "VIP")
               .when((r >= 3) & (f >= 3), "Loyal")
               .when((r <= 2) & (f >= 3), "At risk")
               .when(r == 1, "Churned")
               .otherwise("Occasional"))
    return scored.select("CustomerId", "RecencyDays", "Frequency",
                         money(F.col("mon")).alias("Monetary"), "RScore", "FScore", "MScore",
                         segment.alias("Segment"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    per = scores.groupBy("Segment").agg(F.count(F.lit(1)).alias("n"),
                                        F.avg("RecencyDays").alias("avg_r"))
    names = scores.sparkSession.createDataFrame([(s,) for s in SEGMENTS], "Segment string")
    full = names.join(per, "Segment", "left")
    full = attach(full, per.agg(F.sum("n").alias("total")))
    return full.select("Segment", F.coalesce("n", F.lit(0)).cast("long").alias("Customers"),
                       percent(F.coalesce("n", F.lit(0)), F.col("total")).alias("SharePct"),
                       F.col("avg_r").cast("double").alias("AvgRecencyDays"))


def rfm_matrix(scores: DataFrame) -> DataFrame:
    return (scores.groupBy("RScore", "FScore", "MScore")
            .agg(F.count(F.lit(1)).cast("long").alias("Customers")))


RFM_BASE_SQL = LEDGER_SQL + r"""
, co AS (SELECT InvoiceNo, InvoiceDate, CustomerId, sum(Amount) AS v
         FROM ledger WHERE OrderType = 'Order' AND CustomerId <> 'Unknown' GROUP BY ALL)
, per AS (SELECT CustomerId, max(InvoiceDate) AS last, count(*) AS Frequency, sum(v) AS mon,
                 CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE),
                      CAST((SELECT max(InvoiceDate) FROM ledger) AS DATE) + 1) AS INTEGER) AS RecencyDays
          FROM co GROUP BY 1)
, n AS (SELECT count(*) AS N FROM per)
, hr AS (SELECT RecencyDays AS x, sum(count(*)) OVER (ORDER BY RecencyDays) AS cum FROM per GROUP BY 1)
, hf AS (SELECT Frequency AS x, sum(count(*)) OVER (ORDER BY Frequency) AS cum FROM per GROUP BY 1)
, hm AS (SELECT mon AS x, sum(count(*)) OVER (ORDER BY mon) AS cum FROM per GROUP BY 1)
, cr AS (SELECT min(CASE WHEN cum * 5 >= N * 1 THEN x END) AS c1, min(CASE WHEN cum * 5 >= N * 2 THEN x END) AS c2,
                min(CASE WHEN cum * 5 >= N * 3 THEN x END) AS c3, min(CASE WHEN cum * 5 >= N * 4 THEN x END) AS c4
         FROM hr, n)
, cf AS (SELECT min(CASE WHEN cum * 5 >= N * 1 THEN x END) AS c1, min(CASE WHEN cum * 5 >= N * 2 THEN x END) AS c2,
                min(CASE WHEN cum * 5 >= N * 3 THEN x END) AS c3, min(CASE WHEN cum * 5 >= N * 4 THEN x END) AS c4
         FROM hf, n)
, cm AS (SELECT min(CASE WHEN cum * 5 >= N * 1 THEN x END) AS c1, min(CASE WHEN cum * 5 >= N * 2 THEN x END) AS c2,
                min(CASE WHEN cum * 5 >= N * 3 THEN x END) AS c3, min(CASE WHEN cum * 5 >= N * 4 THEN x END) AS c4
         FROM hm, n)
, sc AS (
  SELECT p.CustomerId, p.RecencyDays, p.Frequency, p.mon,
         CAST(5 - ((p.RecencyDays > cr.c1)::INT + (p.RecencyDays > cr.c2)::INT + (p.RecencyDays > cr.c3)::INT
                   + (p.RecencyDays > cr.c4)::INT) AS INTEGER) AS RScore,
         CAST(1 + (p.Frequency > cf.c1)::INT + (p.Frequency > cf.c2)::INT + (p.Frequency > cf.c3)::INT
                + (p.Frequency > cf.c4)::INT AS INTEGER) AS FScore,
         CAST(1 + (p.mon > cm.c1)::INT + (p.mon > cm.c2)::INT + (p.mon > cm.c3)::INT
                + (p.mon > cm.c4)::INT AS INTEGER) AS MScore
  FROM per p, cr, cf, cm)
, rfm AS (
  SELECT CustomerId, RecencyDays, Frequency, CAST(round(mon, 2) AS DOUBLE) AS Monetary, RScore, FScore, MScore,
         CASE WHEN RScore >= 4 AND FScore >= 4 AND MScore >= 4 THEN 'VIP'
              WHEN RScore >= 3 AND FScore >= 3 THEN 'Loyal'
              WHEN RScore <= 2 AND FScore >= 3 THEN 'At risk'
              WHEN RScore = 1 THEN 'Churned' ELSE 'Occasional' END AS Segment
  FROM sc)
"""

RFM_SCORES_SQL = RFM_BASE_SQL + "SELECT * FROM rfm"

RFM_SEGMENTS_SQL = RFM_BASE_SQL + f"""
, names AS (SELECT * FROM (VALUES ('VIP'), ('Loyal'), ('At risk'), ('Churned'), ('Occasional')) t(Segment))
, g AS (SELECT Segment, count(*) AS n, avg(RecencyDays) AS a FROM rfm GROUP BY 1)
SELECT Segment, coalesce(n, 0) AS Customers,
       {sql_ratio('coalesce(n, 0)', '(SELECT count(*) FROM rfm)', 100)} AS SharePct,
       CAST(a AS DOUBLE) AS AvgRecencyDays
FROM names LEFT JOIN g USING (Segment)
"""

RFM_MATRIX_SQL = RFM_BASE_SQL + """
SELECT RScore, FScore, MScore, count(*) AS Customers FROM rfm GROUP BY ALL
"""
