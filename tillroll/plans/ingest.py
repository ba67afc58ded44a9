"""Ingest jobs: spreadsheet lines to events, topic records to bronze, range reads.

All jobs overwrite what they write, so rerunning over the same input into the
same folders leaves the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ingest
from tillroll.sources import messages as msg
from tillroll.sources.schemas import EVENT_COLUMNS
from tillroll.sources.storage import read_bronze, write_bronze


def type_and_quarantine(raw: DataFrame, rejects_path: str) -> DataFrame:
    """Write rejected lines (raw text and reason) and return the valid typed lines.

    Typing is deterministic, so the rejects are written by one scan and the
    valid rows come from another: two reads of the export cost less than
    materialising a typed copy of all of it.
    """
    typed = ingest.type_lines(ingest.conform_raw(raw))
    ingest.rejected_lines(typed).write.mode("overwrite").parquet(rejects_path)
    return ingest.valid_lines(typed)


def decode_and_quarantine(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Write malformed records with a reason; return the decoded well-formed ones
    (a deterministic parse, run once per output rather than materialised)."""
    parsed = msg.parse_messages(records)
    msg.quarantined(parsed).write.mode("overwrite").parquet(quarantine_path)
    return msg.decoded_events(parsed)


def land_bronze(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Land topic records once as bronze events partitioned by year; read back.

    Retries (same key and value) land once, malformed records go only to the
    quarantine, and late records land under their own event year.
    """
    msg.quarantined(msg.parse_messages(records)).write.mode("overwrite").parquet(
        f"{root}/quarantine")
    # Retries are removed on the raw (key, value) text, before parsing, so the
    # shuffle carries only the record columns.
    events = msg.decoded_events(msg.parse_messages(msg.distinct_records(records)))
    write_bronze(events.select(*EVENT_COLUMNS), f"{root}/bronze")
    return read_bronze(spark, f"{root}/bronze")


def workbook_to_bronze(spark: SparkSession, raw_lines: DataFrame, root: str) -> DataFrame:
    """Type the export, nest valid lines into events, publish them as keyed
    messages and land the published events as bronze by year; read back."""
    lines = type_and_quarantine(raw_lines, f"{root}/rejects")
    events = ingest.assemble_invoices(lines)
    published = msg.publish_events(events)
    published.write.mode("overwrite").parquet(f"{root}/topic")
    landed = msg.read_published(spark.read.parquet(f"{root}/topic"))
    write_bronze(landed, f"{root}/bronze")
    return read_bronze(spark, f"{root}/bronze")


def _utc(ts: str) -> dt.datetime:
    return dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)


def bronze_range(spark: SparkSession, bronze_path: str, start: str, end: str) -> DataFrame:
    """Events with start <= InvoiceDate < end, reading only the year partitions
    that can hold them (the ``year`` filter prunes partitions before any file
    is opened; the time filter is pushed into the file scan)."""
    lo, hi = _utc(start), _utc(end)
    last_year = (hi - dt.timedelta(microseconds=1)).year
    df = read_bronze(spark, bronze_path)
    return (df.filter((F.col("year") >= lo.year) & (F.col("year") <= last_year))
            .filter((F.col("InvoiceDate") >= F.lit(lo)) & (F.col("InvoiceDate") < F.lit(hi)))
            .select(*EVENT_COLUMNS))
