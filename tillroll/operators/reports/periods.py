"""Distinct customers and products of any period, from small monthly summaries.

Distinct counts of months cannot be added up, because whoever buys in several months counts
once. A summary therefore keeps a sketch of the customers and one of the products. Sketches
of any months and countries merge into that of their union without reading the sales again.
An invoice belongs to one month and country, so numbers of orders do add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports.common import order_rows

# A sketch has 2**SKETCH_BITS registers: a standard error of 0.7%, at most 16 KB, and small
# sets are counted almost exactly.
SKETCH_BITS = 14


def monthly_counts(ledger: DataFrame) -> DataFrame:
    """One summary per country and month: Orders and sketches of customers and products."""
    rows = order_rows(ledger).withColumn("Month", F.to_date(F.date_trunc("month", "InvoiceDate")))
    # One row per invoice first: then orders are counted without a distinct aggregate.
    per_invoice = rows.groupBy("Country", "Month", "InvoiceNo").agg(
        F.first("CustomerId").alias("CustomerId"), F.hll_sketch_agg("StockCode", SKETCH_BITS).alias("products"))
    return per_invoice.groupBy("Country", "Month").agg(
        F.count(F.lit(1)).alias("Orders"), F.hll_sketch_agg("CustomerId", SKETCH_BITS).alias("Customers"),
        F.hll_union_agg("products").alias("Products"))


def period_counts(summaries: DataFrame) -> DataFrame:
    """Orders, customers and products of every period between two months with orders, for each
    country and, with Country NULL, for all together.

    Starting from each month, one running union gives all periods that begin there. The work
    depends on the number of countries and months only.
    """
    together = summaries.groupBy("Month").agg(F.sum("Orders").alias("Orders"),
                                              F.hll_union_agg("Customers").alias("Customers"),
                                              F.hll_union_agg("Products").alias("Products"))
    months = summaries.withColumn("All", F.lit(False)).unionByName(
        together.withColumn("All", F.lit(True)), allowMissingColumns=True)
    starts = months.select(F.col("All").alias("a"), F.col("Country").alias("c"), F.col("Month").alias("FromMonth"))
    spans = months.join(starts, (F.col("All") == F.col("a")) & F.col("Country").eqNullSafe(F.col("c"))
                        & (F.col("FromMonth") <= F.col("Month")))
    running = Window.partitionBy("All", "Country", "FromMonth").orderBy("Month")
    return spans.select(
        "Country", "FromMonth", F.col("Month").alias("ToMonth"), F.sum("Orders").over(running).alias("Orders"),
        F.hll_sketch_estimate(F.hll_union_agg("Customers").over(running)).alias("Customers"),
        F.hll_sketch_estimate(F.hll_union_agg("Products").over(running)).alias("Products"))
