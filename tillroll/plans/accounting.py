"""From topic records to the gold summary, with an account of every record and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.money import money
from tillroll.plans.gold import write_sales_summary
from tillroll.plans.ingest import land_bronze
from tillroll.plans.silver import build_silver_star
from tillroll.sources import messages
from tillroll.sources.schemas import EVENT_COLUMNS

# What can become of a record, and of an item of a landed event.
OUTCOMES = [("record", "malformed"), ("record", "retry"), ("record", "landed"),
            ("item", "repeat"), ("item", "adjustment"), ("item", "unpriced"),
            ("item", "cancellation"), ("item", "order")]


def record_outcomes(records: DataFrame) -> DataFrame:
    """Outcome and Count: malformed records, retries (same key and value), and the rest."""
    copies = (messages.parse_messages(records)
              .groupBy("key", F.sha2("value", 256).alias("digest"), F.col("Reason").isNull().alias("good"))
              .agg(F.count(F.lit(1)).alias("n")))
    return copies.select(F.explode(F.when(F.col("good"), F.array(
        F.struct(F.lit("landed").alias("Outcome"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit("retry").alias("Outcome"), (F.col("n") - 1).alias("n"))))
        .otherwise(F.array(F.struct(F.lit("malformed").alias("Outcome"), F.col("n").alias("n"))))).alias("o")
        ).groupBy("o.Outcome").agg(F.sum("o.n").alias("Count"))


def item_outcomes(events: DataFrame) -> DataFrame:
    """Outcome, Count and Amount of the items of landed events.

    Of events equal in all fields, all but one give repeats. Copies are counted before their
    items are unfolded.
    """
    items = (events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
             .select("InvoiceNo", "copies", F.inline("OrderList")))
    first = (F.when(rules.is_adjustment(), "adjustment").when(F.col("UnitPrice") == 0, "unpriced")
             .when(rules.is_cancellation(), "cancellation").otherwise("order"))
    amount = F.col("Quantity").cast("decimal(10,0)") * rules.float_to_money("UnitPrice")
    placed = items.select(amount.alias("amount"), F.explode(F.array(
        F.struct(first.alias("Outcome"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit("repeat").alias("Outcome"), (F.col("copies") - 1).alias("n")))).alias("o"))
    return placed.filter("o.n > 0").groupBy("o.Outcome").agg(
        F.sum("o.n").alias("Count"),
        money(F.sum(F.col("amount") * F.col("o.n").cast("decimal(12,0)"))).alias("Amount"))


def topic_to_gold(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Land topic records as bronze, build the star from bronze and the sales summary from the
    star; return how many records and items ended where, and what the items are worth.

    The amount of the outcome 'order' is the revenue that the summary covers.
    """
    bronze = land_bronze(spark, records, root)
    build_silver_star(spark, bronze, root)
    write_sales_summary(spark, root)
    found = (record_outcomes(records).withColumn("Level", F.lit("record"))
             .unionByName(item_outcomes(bronze).withColumn("Level", F.lit("item")), allowMissingColumns=True))
    none = F.when(F.col("Level") == "item", F.lit(0.0))
    return (spark.createDataFrame(OUTCOMES, "Level string, Outcome string")
            .join(found, ["Level", "Outcome"], "left")
            .select("Level", "Outcome", F.coalesce("Count", F.lit(0)).alias("Count"),
                    F.coalesce("Amount", none).alias("Amount")))
