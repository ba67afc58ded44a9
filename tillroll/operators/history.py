"""Product names over time: every description a product has had, and when it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.operators.warehouse import star_events


def product_name(description: Column | str) -> Column:
    """Upper case, trimmed, single spaces; NULL for missing names."""
    c = F.col(description) if isinstance(description, str) else description
    name = F.trim(F.regexp_replace(F.upper(c), r"\s+", " "))
    return F.when((name != "") & (name != rules.MISSING_TEXT.upper()), name)


def product_lines(events: DataFrame) -> DataFrame:
    """Lines of each product at each time, and the name it had then, if any.

    This is a partial aggregate, so a product in every order leaves one row per second at most.
    """
    items = (star_events(events).select("InvoiceDate", F.inline("OrderList"))
             .filter((F.col("UnitPrice") != 0) & F.col("StockCode").isNotNull()))
    return items.groupBy(F.upper("StockCode").alias("StockCode"), "InvoiceDate").agg(
        F.count(F.lit(1)).alias("Lines"), F.min(product_name("Description")).alias("Name"))


def product_history(events: DataFrame) -> DataFrame:
    """One row per version of a product's name, with the lines sold while it was valid.

    A version lasts until the first time the product has another name. Lines before the first
    name belong to no version.
    """
    in_time = Window.partitionBy("StockCode").orderBy("InvoiceDate")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, -1)
    renamed = F.col("Name").isNotNull() & ~F.col("Name").eqNullSafe(F.last("Name", True).over(so_far))
    versions = (product_lines(events).withColumn("New", renamed.cast("int"))
                .withColumn("Version", F.sum("New").over(in_time).cast("int")).filter("Version > 0")
                .groupBy("StockCode", "Version")
                .agg(F.min("Name").alias("ProductName"), F.min("InvoiceDate").alias("ValidFrom"),
                     F.sum("Lines").alias("Lines")))
    following = F.lead("ValidFrom").over(Window.partitionBy("StockCode").orderBy("Version"))
    return versions.select("StockCode", "Version", "ProductName", "ValidFrom", following.alias("ValidTo"), "Lines")


def merge_history(stored: DataFrame, landed: DataFrame, increment: DataFrame) -> DataFrame:
    """The stored history with new events merged in, equal to a rebuild from all events.

    A late event can split a version or move its start, so products that the increment holds
    are rebuilt from all their events; all others stay as stored. ``landed`` is the bronze
    behind the stored history and may already hold the increment.
    """
    touched = increment.select(F.explode("OrderList.StockCode").alias("c")).select(
        F.upper("c").alias("StockCode")).filter("StockCode IS NOT NULL").distinct()
    fresh = product_history(landed.unionByName(increment)).join(touched, "StockCode", "left_semi")
    return stored.join(touched, "StockCode", "left_anti").unionByName(fresh)


# Reference SQL (DuckDB): versions as groups of naming times, lines counted by a range join.
PRODUCT_HISTORY_SQL = r"""
WITH ev AS (SELECT DISTINCT * FROM invoice_events WHERE NOT starts_with(InvoiceNo, 'A'))
, items AS (SELECT timezone('UTC', InvoiceDate) AS t, UNNEST(OrderList) AS it FROM ev)
, i AS (SELECT t, upper(it.StockCode) AS StockCode,
               trim(regexp_replace(upper(it.Description), '\s+', ' ', 'g')) AS name
        FROM items WHERE it.UnitPrice <> 0 AND it.StockCode IS NOT NULL)
, named AS (SELECT StockCode, t, min(name) AS name FROM i WHERE name NOT IN ('', 'NAN') GROUP BY 1, 2)
, marked AS (SELECT *, CASE WHEN lag(name) OVER w IS DISTINCT FROM name THEN 1 ELSE 0 END AS new
             FROM named WINDOW w AS (PARTITION BY StockCode ORDER BY t))
, numbered AS (SELECT *, sum(new) OVER (PARTITION BY StockCode ORDER BY t) AS v FROM marked)
, versions AS (SELECT StockCode, v, min(name) AS ProductName, min(t) AS ValidFrom FROM numbered GROUP BY 1, 2)
, spans AS (SELECT *, lead(ValidFrom) OVER (PARTITION BY StockCode ORDER BY v) AS ValidTo FROM versions)
SELECT s.StockCode, CAST(v AS INTEGER) AS Version, ProductName, ValidFrom, ValidTo, count(*) AS Lines
FROM spans s JOIN i ON i.StockCode = s.StockCode AND i.t >= ValidFrom AND (ValidTo IS NULL OR i.t < ValidTo)
GROUP BY ALL
"""
