"""Streams finish with exactly the rows of their batch forms."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tillroll.operators import ingest, warehouse
from tillroll.operators.reports import sales
from tillroll.plans import catalog
from tillroll.plans import ingest as ingest_jobs
from tillroll.session import run_dir
from tillroll.sources.schemas import EVENT_COLUMNS
from tillroll.streaming import assembly, landing, summary


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _records(spark, folder):
    return spark.read.parquet(os.path.join(folder, "event_messages.parquet"))


def test_stream_landing_equals_batch(spark, odd_dir):
    records = _records(spark, odd_dir)
    batch = ingest_jobs.land_bronze(spark, records, run_dir(spark, "test-batch-land"))
    root = run_dir(spark, "test-stream-land")
    source = landing.stage_records(records, f"{root}/topic")
    streamed = landing.stream_land_bronze(spark, source, root)
    assert _same(streamed, batch)
    # Running again on the same checkpoint with no new input changes nothing.
    again = landing.stream_land_bronze(spark, source, root)
    assert _same(again, batch)


def test_restarted_stream_lands_each_event_once(spark, odd_dir):
    records = _records(spark, odd_dir)
    batch = ingest_jobs.land_bronze(spark, records, run_dir(spark, "test-batch-land2"))
    root = run_dir(spark, "test-stream-restart")
    source = landing.stage_records(records, f"{root}/topic")
    assert _same(landing.stream_land_bronze_restart(spark, source, root), batch)


def test_stream_assembly_equals_batch(spark, small_dir):
    valid = ingest.validate_lines(catalog.lines(spark, small_dir))
    root = run_dir(spark, "test-stream-assemble")
    source = assembly.stage_lines(valid, f"{root}/lines", slices=4)
    streamed = assembly.stream_assemble_invoices(spark, source, root)
    assert _same(streamed, ingest.assemble_invoices(valid))


def test_stream_summary_equals_batch(spark, odd_dir):
    events = catalog.events(spark, odd_dir)
    root = run_dir(spark, "test-stream-summary")
    source = summary.stage_events(events, f"{root}/events", files=4)
    streamed = summary.stream_sales_summary(spark, source, root)
    assert _same(streamed, sales.sales_summary(catalog.ledger_of(spark, odd_dir)))


def _partition_files(root):
    base = root.replace("file:", "") + "/summary"
    return {os.path.dirname(f): os.path.basename(f) for f in glob.glob(f"{base}/*/*/*/*.parquet")}


def test_summary_rewrites_only_touched_groups(spark, small_dir):
    events = catalog.events(spark, small_dir)
    root = run_dir(spark, "test-stream-touch")
    source = summary.stage_events(events, f"{root}/events", files=2)
    summary.stream_sales_summary(spark, source, root)
    before = _partition_files(root)
    # A made-up late event: a new order invoice in one existing group.
    one = events.filter(F.col("InvoiceNo").rlike("^[0-9]")).orderBy("InvoiceNo").limit(1)
    late = one.withColumn("InvoiceNo", F.lit("999999999")).withColumn(
        "InvoiceDate", F.col("InvoiceDate") + F.expr("INTERVAL 1 SECOND"))
    late.write.mode("append").parquet(source)
    result = summary.stream_sales_summary(spark, source, root)
    after = _partition_files(root)
    changed = {d for d in after if before.get(d) != after[d]}
    row = late.first()
    group = f"Country={row.Country}/Year={row.InvoiceDate.year}/Month={row.InvoiceDate.month}"
    assert len(changed) == 1 and next(iter(changed)).endswith(group)
    expected = sales.sales_summary(warehouse.ledger_from_events(events.unionByName(late)))
    assert _same(result, expected)


def test_summary_keeps_no_items_of_earlier_batches(spark, odd_dir):
    events = catalog.events(spark, odd_dir)
    root = run_dir(spark, "test-stream-store")
    summary.stream_sales_summary(spark, summary.stage_events(events, f"{root}/events", files=2), root)
    kept = spark.read.parquet(f"{root}/store")
    assert "array" not in kept.schema.simpleString()
    orders = events.filter(F.col("InvoiceNo").rlike("^[0-9]")).select(*EVENT_COLUMNS)
    assert kept.select("Digest").distinct().count() == orders.distinct().count()


def test_busy_topic_partition_is_staged_in_many_files(spark, small_dir, tmp_path):
    records = _records(spark, small_dir).withColumn("partition", F.lit(0))
    staged = spark.read.parquet(landing.stage_records(records, f"{tmp_path}/topic"))
    sizes = [r["count"] for r in staged.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == records.count() and max(sizes) < sum(sizes) / 4


def test_lines_are_staged_by_shuffle_partitions(spark, small_dir, tmp_path):
    valid = ingest.validate_lines(catalog.lines(spark, small_dir))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        assembly.stage_lines(valid, f"{tmp_path}/lines")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(glob.glob(f"{tmp_path}/lines/*.parquet")) == 24
