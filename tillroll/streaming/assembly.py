"""Streaming invoice assembly: land typed lines as they come, nest them when input ends.

Lines arrive in any order and any split into micro-batches, so no invoice is known to be
complete before the end of input. Each micro-batch therefore only stores its lines; the
batch assembler then nests all of them at once. The stream keeps no state, and no line
can come too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ingest import assemble_invoices
from tillroll.sources.schemas import LINE_SCHEMA
from tillroll.sources.storage import files_per_batch

LINE_COLUMNS = LINE_SCHEMA.fieldNames()


def stream_assemble_invoices(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Assemble the typed lines in Parquet files under ``source``.

    A micro-batch has its own folder and overwrites it on a retry, so its lines are stored
    once. Returns the assembled events read back.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/landed/batch={batch_id}")

    stream = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch(spark))
              .parquet(source))
    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/_chk")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    lines = (spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
             .parquet(f"{root}/landed"))
    assemble_invoices(lines).write.mode("overwrite").parquet(f"{root}/events")
    return spark.read.parquet(f"{root}/events")


def stage_lines(lines: DataFrame, folder: str, slices: int = 8) -> str:
    """Write typed lines as files for about ``slices`` micro-batches, in no particular order."""
    files = slices * files_per_batch(lines.sparkSession, slices)
    lines.select(*LINE_COLUMNS).repartition(files).write.parquet(folder)
    return folder
