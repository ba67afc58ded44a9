"""Keep the monthly country sales summary current as invoice events land.

Each micro-batch (``foreachBatch``):

1. stores its order events under ``store/batch=<id>`` (overwritten on a replay, so
   a restarted batch never lands twice). An event is kept as its header, its value and
   a digest of all its fields, by which copies are removed when the store is read, so
   items are read once and later batches do not carry them along;
2. finds the (Country, Year, Month) groups it can change: the header groups
   of the invoices it touches, both before and after the batch (a late,
   earlier event of an invoice moves its header);
3. recomputes exactly those groups from all their invoices and
   rewrites only their partitions of the summary table (dynamic partition
   overwrite). A group left with no orders keeps a marker row with
   TotalOrders 0, which readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rules import float_to_money, is_order, normalize_customer
from tillroll.operators.reports.sales import monthly_summary
from tillroll.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA, SALES_SUMMARY_COLUMNS
from tillroll.sources.storage import stored

GROUP = ["Country", "Year", "Month"]
# Type of an event's value, as that of a sum of line amounts.
VALUE = "decimal(33,3)"


def _group_of(h: F.Column) -> list[F.Column]:
    return [h["Country"].alias("Country"), F.year(h["InvoiceDate"]).cast("int").alias("Year"),
            F.month(h["InvoiceDate"]).cast("int").alias("Month")]


def order_values(events: DataFrame) -> DataFrame:
    """Order events without their items: InvoiceNo, header, digest, ``Priced`` and ``Value``.

    ``Priced`` tells whether there are priced items at all, ``Value`` is their sum.
    """
    # Adding zero makes a negative zero equal to zero, as comparing events does.
    items = F.transform("OrderList", lambda i: i.withField("UnitPrice", i["UnitPrice"] + F.lit(0).cast("float")))
    every = F.struct("InvoiceNo", F.unix_micros("InvoiceDate"), "CustomerID", "Country", items)
    priced = F.filter("OrderList", lambda i: i["UnitPrice"] != 0)
    amounts = F.filter(F.transform(priced, lambda i: i["Quantity"].cast("decimal(10,0)")
                                   * float_to_money(i["UnitPrice"])), lambda a: a.isNotNull())
    total = F.aggregate(amounts, F.lit(0).cast(VALUE), lambda total, a: (total + a).cast(VALUE))
    return events.filter(is_order("InvoiceNo")).select(
        "InvoiceNo",
        F.struct("InvoiceDate", normalize_customer("CustomerID").alias("CustomerId"), "Country").alias("Header"),
        F.sha2(F.to_json(every, {"ignoreNullFields": "false"}), 256).alias("Digest"),
        F.coalesce(F.size(priced) > 0, F.lit(False)).alias("Priced"),
        F.when(F.size(amounts) > 0, total).alias("Value"))


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    store, table = f"{root}/store", f"{root}/summary"
    order_values(batch).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
    new = F.col("batch") == batch_id
    events = (spark.read.parquet(store).groupBy("InvoiceNo", "Digest")
              .agg(F.first("Header").alias("Header"), F.first("Priced").alias("Priced"),
                   F.first("Value").alias("Value"), F.bool_or(new).alias("new"), F.bool_or(~new).alias("old")))
    # Each invoice's header with and without this batch.
    invoices = stored(events.groupBy("InvoiceNo").agg(
        F.min("Header").alias("after"), F.min(F.when(F.col("old"), F.col("Header"))).alias("before"),
        F.bool_or("new").alias("touched"), F.bool_or("Priced").alias("Priced"),
        F.sum("Value").alias("Value")), "invoices")
    touched = invoices.filter("touched")
    groups = (touched.select(*_group_of(F.col("after")))
              .unionByName(touched.filter(F.col("before").isNotNull())
                           .select(*_group_of(F.col("before")))).distinct())
    fresh = monthly_summary(invoices.filter("Priced").select("InvoiceNo", "after.*", "Value")).join(groups, GROUP)
    markers = groups.join(fresh.select(*GROUP), GROUP, "left_anti").select(
        *GROUP, F.lit(0.0).alias("TotalRevenue"), F.lit(0).cast("long").alias("TotalOrders"),
        F.lit(None).cast("double").alias("AverageOrderValue"),
        F.lit(0).cast("long").alias("TotalCustomers"))
    out = fresh.select(*SALES_SUMMARY_COLUMNS).unionByName(markers.select(*SALES_SUMMARY_COLUMNS))
    # Every group is one row and a file of its own, and files take the time: without a set
    # number of tasks, the few rows would all end up in one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (out.repartition(tasks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*GROUP).parquet(table))


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    t = spark.read.parquet(f"{root}/summary")
    return (t.filter(F.col("TotalOrders") > 0)
            .select("Country", F.col("Year").cast("int"), F.col("Month").cast("int"),
                    "TotalRevenue", "TotalOrders", "AverageOrderValue", "TotalCustomers"))


def stream_sales_summary(spark: SparkSession, source: str, root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Maintain the summary from event files under ``source``; return it read back."""
    stream = (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    q = (stream.writeStream.foreachBatch(lambda df, i: refresh_batch(spark, df, i, root))
         .option("checkpointLocation", f"{root}/_chk").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_summary(spark, root)


def stage_events(events: DataFrame, folder: str, files: int = 8) -> str:
    """Replay landed events as files for a file stream source, in no particular order."""
    events.select(*EVENT_COLUMNS).repartition(files).write.mode("overwrite").parquet(folder)
    return folder
