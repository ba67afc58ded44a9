"""Who will order again: the chance of another order within the next months, per customer.

Training looks back. For several earlier dates the features of each customer are taken from
what had happened by then, and the outcome from the months that followed. Orders are brought
to one row per customer and invoice first, so adding dates repeats small rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rules import UNKNOWN_CUSTOMER
from tillroll.operators.reports.common import ORDER, invoice_totals

# Months that an outcome covers, and earlier dates to learn from, so many months apart.
MONTHS, EXAMPLE_DATES = 3, 5
# Windows before a date in which orders are counted, in days.
RECENT_DAYS = (30, 91, 182, 365)
# How much of the prediction comes from the model; the rest is the overall share.
TRUST = (0.0, 0.25, 0.5, 0.75, 1.0)
FEATURES = ["recency", "tenure", "overdue", "monthly", "spend", "returns", "season",
            *(f"orders{days}" for days in RECENT_DAYS)]


def _months_before(date: dt.datetime, months: int) -> dt.datetime:
    month = date.year * 12 + date.month - 1 - months
    return date.replace(year=month // 12, month=month % 12 + 1)


def customer_history(ledger: DataFrame) -> DataFrame:
    """One row per invoice of an identified customer."""
    return (invoice_totals(ledger).filter(F.col("CustomerId") != UNKNOWN_CUSTOMER)
            .select("CustomerId", "InvoiceDate", "Value", (F.col("OrderType") == ORDER).alias("IsOrder")))


def examples(history: DataFrame, dates: list[dt.datetime], months: int = MONTHS) -> DataFrame:
    """Features of each customer with an order before a date, and whether one followed.

    Features see only invoices before the date, the outcome only the ``months`` after it.
    """
    spans = F.array(*[F.struct(F.lit(str(d)).cast("timestamp").alias("date"),
                               F.lit(str(_months_before(d, -months))).cast("timestamp").alias("until")) for d in dates])
    rows = history.select("*", F.explode(spans).alias("s")).select("*", "s.*").filter("InvoiceDate < until")
    before = F.col("InvoiceDate") < F.col("date")
    order = before & F.col("IsOrder")
    age = F.datediff("date", "InvoiceDate")

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1)).cast("double")

    same_season = F.col("InvoiceDate").between(F.add_months("date", -12), F.add_months("until", -12))
    per = rows.groupBy("CustomerId", "date").agg(
        F.max(F.col("IsOrder") & ~before).alias("Reordered"),
        count(order).alias("orders"), F.min(F.when(order, age)).alias("last"),
        F.max(F.when(order, age)).alias("first"),
        F.sum(F.when(order, F.col("Value"))).cast("double").alias("value"),
        F.log1p(count(before & ~F.col("IsOrder"))).alias("returns"),
        F.log1p(count(order & same_season)).alias("season"),
        *[F.log1p(count(order & (age <= days))).alias(f"orders{days}") for days in RECENT_DAYS],
    ).filter("orders > 0")
    gap = (F.col("first") - F.col("last")) / F.greatest(F.col("orders") - 1, F.lit(1.0))
    return per.select(
        "CustomerId", "date", "Reordered", F.log1p("last").alias("recency"), F.log1p("first").alias("tenure"),
        F.log1p(F.col("last") / (gap + 7)).alias("overdue"),
        F.log1p(F.col("orders") / (F.col("first") / 30 + 1)).alias("monthly"),
        F.log1p(F.greatest("value", F.lit(0.0))).alias("spend"), "returns", "season",
        *(f"orders{days}" for days in RECENT_DAYS))


def _fit(rows: DataFrame) -> PipelineModel | None:
    """A model of the outcome, or None if all outcomes are the same."""
    if rows.select("Reordered").distinct().limit(2).count() < 2:
        return None
    model = LogisticRegression(labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(
        rows.withColumn("label", F.col("Reordered").cast("double")))


def _predicted(model: PipelineModel | None, rows: DataFrame, share: float) -> DataFrame:
    if model is None:
        return rows.withColumn("p", F.lit(share))
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1])


def repeat_purchase(ledger: DataFrame, date: dt.datetime, months: int = MONTHS,
                    example_dates: int = EXAMPLE_DATES) -> DataFrame:
    """Chance that each customer with an order before ``date`` orders again within ``months``.

    The latest earlier period is held back to see how far the model can be trusted: the
    prediction is mixed with the overall share as was best there. Then the model is fitted
    to all earlier periods. Reordered tells what did happen.
    """
    history = customer_history(ledger).checkpoint()
    dates = [_months_before(date, months * k) for k in range(1, example_dates + 1)]
    known = examples(history, dates, months).checkpoint()
    latest = F.col("date") == F.lit(str(dates[0])).cast("timestamp")
    share = known.filter(~latest).agg(F.avg(F.col("Reordered").cast("double"))).first()[0]
    trust = 0.0
    if share is not None:
        held_back = _predicted(_fit(known.filter(~latest)), known.filter(latest), share)
        errors = held_back.agg(*[F.avg(F.pow(F.col("p") * t + share * (1 - t) - F.col("Reordered").cast("int"), 2))
                                 for t in TRUST]).first()
        trust = min(zip(TRUST, errors), key=lambda pair: (pair[1] is None, pair[1]))[0]
    share = known.agg(F.avg(F.col("Reordered").cast("double"))).first()[0]
    share = 0.5 if share is None else share
    rows = _predicted(_fit(known), examples(history, [date], months), share)
    return rows.select("CustomerId", "Reordered", (F.col("p") * trust + share * (1 - trust)).alias("Probability"))
