"""The customer journey: which products customers buy in one order, which in the next.

A pattern is a list of product sets that successive baskets of a customer contain. Patterns
grow by one product at a time, either beside the last set's products or in the basket after
it. A pattern never starts at more baskets than the one it grew from, so only frequent ones
grow on. Where each of them starts is kept as rows keyed by basket, which spreads a customer
with very many orders over all tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rules import UNKNOWN_CUSTOMER
from tillroll.operators.reports.common import order_rows, ranked
from tillroll.sources.storage import stored

# Patterns start at this share of all baskets, or more.
MIN_SUPPORT = 0.02


def customer_baskets(ledger: DataFrame) -> DataFrame:
    """One row per identified customer and order time: ``products`` and the place ``at``.

    Places run through all customers' baskets in time, so a customer's next basket has the
    next place.
    """
    baskets = (order_rows(ledger).filter(F.col("CustomerId") != UNKNOWN_CUSTOMER)
               .groupBy("CustomerId", "InvoiceDate")
               .agg(F.collect_set("StockCode").alias("products")))
    return (ranked(baskets, [F.col("CustomerId"), F.col("InvoiceDate")], sums={"at": F.lit(1)})
            .select("at", "CustomerId", "products"))


def frequent_steps(items: DataFrame, least: int) -> DataFrame:
    """(at, newest, later, item, to): where a product can follow another in a pattern.

    The second is a later code of the same basket, or any of the next one (``later``). Two
    that do so in fewer than ``least`` baskets have no place in any frequent pattern.
    """
    other = items.select(F.col("at").alias("to"), F.col("CustomerId").alias("buyer"), "item")
    one = items.withColumnRenamed("item", "newest")
    beside = (one.withColumn("to", F.col("at")).join(other, "to").filter(F.col("item") > F.col("newest"))
              .withColumn("later", F.lit(False)))
    following = (one.withColumn("to", F.col("at") + 1).join(other, "to")
                 .filter(F.col("buyer") == F.col("CustomerId")).withColumn("later", F.lit(True)))
    steps = beside.unionByName(following).select("at", "newest", "later", "item", "to")
    frequent = (steps.groupBy("newest", "later", "item").agg(F.count("*").alias("n"))
                .filter(F.col("n") >= least).drop("n"))
    return stored(steps.join(frequent, ["newest", "later", "item"], "left_semi"), "patterns")


def next_order_patterns(ledger: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every pattern of two or more sets that starts at ``min_support`` of all baskets or more."""
    baskets = stored(customer_baskets(ledger), "patterns")
    n = baskets.count()
    least = max(1, math.ceil(Fraction(str(min_support)) * n))
    items = baskets.select("at", "CustomerId", F.explode("products").alias("item"))
    single = stored(items.groupBy("item").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
                    .select(F.monotonically_increasing_id().alias("id"), "item"), "patterns")
    items = stored(items.join(single, "item"), "patterns")
    steps = frequent_steps(items, least)
    # One row per pattern and basket it starts at: its last basket and the product it grew by.
    starts = items.withColumnRenamed("item", "newest")
    known = single.select("id", F.array(F.array("item")).alias("Pattern"))
    longer = F.when(F.col("later"), F.concat("Pattern", F.array(F.array("item")))).otherwise(
        F.concat(F.slice("Pattern", F.lit(1), F.size("Pattern") - 1),
                 F.array(F.concat(F.element_at("Pattern", -1), F.array("item")))))
    found = []
    while not known.isEmpty():
        grown = starts.join(steps, ["at", "newest"])
        frequent = (grown.groupBy("id", "later", "item").agg(F.count("*").alias("Baskets"))
                    .filter(F.col("Baskets") >= least))
        new = stored(frequent.join(known, "id").select(
            F.monotonically_increasing_id().alias("new"), "id", "later", "item", longer.alias("Pattern"),
            "Baskets"), "patterns")
        starts = stored(grown.join(new.select("new", "id", "later", "item"), ["id", "later", "item"])
                        .select(F.col("new").alias("id"), F.col("to").alias("at"), "CustomerId",
                                F.col("item").alias("newest")), "patterns")
        known = new.select(F.col("new").alias("id"), "Pattern")
        buyers = starts.groupBy("id").agg(F.count_distinct("CustomerId").alias("Customers"))
        found.append(new.select(F.col("new").alias("id"), "Pattern", "Baskets").join(buyers, "id").drop("id"))
    if not found:
        none = F.lit(0).cast("long")
        found = [known.select("Pattern", none.alias("Baskets"), none.alias("Customers"))]
    return (reduce(DataFrame.unionByName, found).filter(F.size("Pattern") > 1)
            .select("Pattern", "Baskets", "Customers", (F.col("Baskets") / F.lit(float(n or 1))).alias("Support")))
