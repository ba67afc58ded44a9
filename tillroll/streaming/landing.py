"""Continuous landing of topic records into bronze with Structured Streaming.

Two queries read the same source: one lands decoded events into a year-
partitioned file sink, one writes malformed records to a quarantine sink.
File sinks commit each micro-batch atomically through their metadata log,
and offsets live in the checkpoint, so a stopped query resumes where it
stopped and a half-written batch is never visible to readers. Retries are
removed by streaming de-duplication on (key, value), whose state is
checkpointed too, so copies in different micro-batches land once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import messages as msg
from tillroll.sources.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from tillroll.sources.storage import BRONZE_RECORDS_PER_FILE, files_per_batch, read_bronze


def stage_records(records: DataFrame, folder: str, batches: int = 8) -> str:
    """Replay captured topic records as files for a file stream source.

    Each file holds a range of offsets in order, so a busy topic partition is spread over
    many files. ``files_per_batch`` of them make one of about ``batches`` micro-batches.
    """
    files = batches * files_per_batch(records.sparkSession, batches)
    (records.repartitionByRange(files, "partition", "offset").sortWithinPartitions("partition", "offset")
     .write.mode("overwrite").parquet(folder))
    return folder


def record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch(spark))
            .parquet(folder))


def start_landing(spark: SparkSession, source: str, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the bronze and quarantine queries over ``source`` into ``root``.

    Retries are removed exactly: the checkpointed state keeps every key with a digest
    of its value.
    """
    parsed = msg.parse_messages(record_stream(spark, source))
    good = msg.distinct_records(parsed.filter(F.col("Reason").isNull()))
    events = msg.decoded_events(good.withColumn("Reason", F.lit(None).cast("string")))
    events = events.select(*EVENT_COLUMNS).withColumn("year", F.year("InvoiceDate").cast("int"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    bronze = (events.writeStream.format("parquet").partitionBy("year")
              .option("path", f"{root}/bronze").option("checkpointLocation", f"{root}/_chk/bronze")
              .option("maxRecordsPerFile", BRONZE_RECORDS_PER_FILE)
              .outputMode("append").trigger(**trigger).start())
    bad = (msg.quarantined(parsed).writeStream.format("parquet")
           .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/_chk/quarantine")
           .outputMode("append").trigger(**trigger).start())
    return [bronze, bad]


def run_to_end(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def stream_land_bronze(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Land every record of ``source`` and return the bronze data read back."""
    run_to_end(start_landing(spark, source, root))
    return read_bronze(spark, f"{root}/bronze")


def stream_land_bronze_restart(spark: SparkSession, source: str, root: str,
                               batches_before_stop: int = 2) -> DataFrame:
    """Stop the landing stream after some micro-batches, resume it on the same
    checkpoint until all input is processed, then resume once more with no new
    input; return the bronze data read back."""
    first = start_landing(spark, source, root, available_now=False)
    bronze = first[0]
    while bronze.isActive and len(bronze.recentProgress) < batches_before_stop:
        bronze.awaitTermination(0.2)
    for q in first:
        q.stop()
    run_to_end(start_landing(spark, source, root))
    run_to_end(start_landing(spark, source, root))
    return read_bronze(spark, f"{root}/bronze")
