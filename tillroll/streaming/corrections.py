"""Assemble invoices from a stream of lines and correct them when further lines arrive late.

Lines come in deliveries. While one is read, each micro-batch only stores its lines. When it
ends, every invoice that got lines is emitted once: as version 1, or, if it was emitted
before, as the next version with all its lines. Earlier versions stay as they are, and the
highest version of an invoice always equals what the batch assembler makes of its lines.

Lines and emitted events are stored in buckets by invoice number, so a delivery of few late
lines reads only the buckets of their invoices. No line is too late: nothing is kept in
memory between batches. A stopped run goes on where it ended: a repeated micro-batch or
emission replaces its own folder, and an emission counts only once it is noted as complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ingest import assemble_invoices
from tillroll.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA, LINE_SCHEMA
from tillroll.sources.tables import list_tables

BUCKETS = 64

_INT = T.IntegerType()
_STORED_LINES = T.StructType([*LINE_SCHEMA, T.StructField("batch", _INT), T.StructField("bucket", _INT)])
_STORED_EVENTS = T.StructType([*EVENT_SCHEMA, T.StructField("Version", _INT),
                               T.StructField("emission", _INT), T.StructField("bucket", _INT)])


def _bucket() -> Column:
    return F.pmod(F.xxhash64("InvoiceNo"), F.lit(BUCKETS)).cast("int")


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``name=<number>`` folders under a folder."""
    return sorted(int(name.split("=")[1]) for name in list_tables(spark, folder))


def store_lines(spark: SparkSession, source: str, root: str) -> None:
    """Store all lines in new files under ``source``, each micro-batch in a folder of its own."""
    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("bucket", _bucket()).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{root}/lines/batch={batch_id}"))

    query = (spark.readStream.schema(LINE_SCHEMA).parquet(source).writeStream.foreachBatch(store)
             .option("checkpointLocation", f"{root}/_chk").trigger(availableNow=True).start())
    query.awaitTermination()


def _emissions(spark: SparkSession, root: str) -> DataFrame:
    """Complete emissions and the last micro-batch that each covers."""
    schema = "last_batch int, emission int"
    if not _numbers(spark, f"{root}/complete"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/complete")


def _events(spark: SparkSession, root: str) -> DataFrame:
    """Emitted versions with their bucket, those of complete emissions only."""
    if not _numbers(spark, f"{root}/events"):
        return spark.createDataFrame([], _STORED_EVENTS)
    events = spark.read.schema(_STORED_EVENTS).parquet(f"{root}/events")
    last = _emissions(spark, root).agg(F.max("emission")).first()[0]
    return events.filter(F.col("emission") <= F.lit(last or 0))


def emit_touched(spark: SparkSession, root: str) -> None:
    """Emit a new version of every invoice that got lines since the last complete emission."""
    emission, last = _emissions(spark, root).agg(F.coalesce(F.max("emission"), F.lit(0)) + 1,
                                                 F.coalesce(F.max("last_batch"), F.lit(-1))).first()
    batches = _numbers(spark, f"{root}/lines")
    if not batches or batches[-1] <= last:
        return
    lines = spark.read.schema(_STORED_LINES).parquet(f"{root}/lines")
    touched = lines.filter(F.col("batch") > last).select("InvoiceNo", "bucket").distinct()
    # At most BUCKETS numbers; the filter leaves out the folders of all other buckets.
    wanted = F.col("bucket").isin([row[0] for row in touched.select("bucket").distinct().collect()])
    events = assemble_invoices(lines.filter(wanted).join(touched.select("InvoiceNo"), "InvoiceNo", "left_semi"))
    before = _events(spark, root).filter(wanted).groupBy("InvoiceNo").agg(F.max("Version").alias("before"))
    (events.join(before, "InvoiceNo", "left")
     .select(*EVENT_COLUMNS, (F.coalesce("before", F.lit(0)) + 1).alias("Version"), _bucket().alias("bucket"))
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/events/emission={emission}"))
    (spark.createDataFrame([(batches[-1],)], "last_batch int").coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/complete/emission={emission}"))


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """All emitted versions of all invoices."""
    return _events(spark, root).select("InvoiceNo", "Version", *EVENT_COLUMNS[1:])


def assemble_delivery(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Read the lines in new files under ``source`` and emit the invoices they touch.

    ``root`` keeps lines, events and progress between calls. Without new lines nothing is
    emitted. Returns all versions emitted so far.
    """
    store_lines(spark, source, root)
    emit_touched(spark, root)
    return read_versions(spark, root)
